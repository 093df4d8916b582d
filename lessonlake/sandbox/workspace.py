"""Interactive sandbox for a single learner and lesson."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from lessonlake.errors import SPARK_FAILURES, BuildError, QueryError, format_error
from lessonlake.plans.build import BuildOptions, BuildResult
from lessonlake.plans.lessons import Lesson, refresh
from lessonlake.progress.scoring import merge_progress_records, aggregate_progress
from lessonlake.sandbox.adhoc import run_sql
from lessonlake.session import create_literal_df
from lessonlake.sources.keyed_table import KeyedTable
from lessonlake.sources.scratch import RollingCheckpoint
from lessonlake.sources.tables import TABLE_COLUMNS
from lessonlake.sources.warehouse import Warehouse
from lessonlake.store.layouts import ACCOUNTS, EDITS, PROGRESS
from lessonlake.store.reads import get_progress_or_defaults
from lessonlake.store.writes import STORE_SCHEMA


class Sandbox:
    """Executes a learner's actions in a lesson and updates their progress after each one.

    Relations are written to the account's schema or, without an account, to one derived from the username.
    Edits and progress are written to the store schema, so they don't count as relations the learner has built.
    Each action writes only its own record there, and any number of learners can use the warehouse concurrently.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        username: str,
        lesson: Lesson,
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        store = warehouse.schema(STORE_SCHEMA).create()
        account = (
            KeyedTable(store, ACCOUNTS)
            .get(create_literal_df(store.spark, [(username,)], "username string"))
            .first()
        )
        self.schema = (
            warehouse.schema(account.schema_name)
            if account
            else warehouse.tenant(username)
        )
        self.lesson = lesson
        self._spark = warehouse.spark
        self._key = (username, lesson.name)
        self._clock = clock
        self._edits = KeyedTable(store, EDITS)
        self._progress = KeyedTable(store, PROGRESS)
        self._last_answer = RollingCheckpoint(warehouse.spark)

    def open(self) -> None:
        """Create the learner's schema if it doesn't exist."""
        self.schema.create()
        self._record("init")

    def save_model(self, name: str, sql: str) -> None:
        """Save SQL that overrides the model's default in later runs."""
        if name not in self._model_names():
            raise BuildError(f"No such model: {name}")
        self._edits.upsert(
            create_literal_df(
                self._spark, [(*self._key, name, sql, self._clock())], EDITS.ddl()
            )
        )
        self._record("save", [name])

    def reset_model(self, name: str) -> None:
        """Revert a model to its default SQL without recording progress."""
        self._edits.delete(self._edit_keys([name]))

    def edited_lesson(self) -> Lesson:
        """Return the lesson with the learner's saved edits applied."""
        saved_edits = self._edits.get(self._edit_keys(self._model_names())).select(
            "model_name", "model_sql"
        )
        return self.lesson.with_edits(dict(saved_edits.collect()))

    def run(
        self,
        models: Sequence[str] | None = None,
        with_children: bool = False,
        csv_folder: str | None = None,
        options: BuildOptions | None = None,
    ) -> BuildResult:
        """Load any seeds and build the selected models (default: all). Progress is recorded even if a model fails."""
        result = refresh(
            self.schema,
            self.edited_lesson(),
            models,
            with_children,
            csv_folder,
            options,
        )
        self._record("run", self._model_names() if models is None else models)
        return result

    def query(self, sql: str) -> DataFrame:
        """Run SQL against the learner's schema. Progress is recorded only if the query succeeds.

        The result is checkpointed in the shared scratch directory until the next result replaces it.
        """
        result = run_sql(self.schema, sql)
        if not result.isLocal():
            try:
                result = self._last_answer.stage(_make_parquet_compatible(result)).toDF(
                    *result.columns
                )
            except SPARK_FAILURES as error:
                raise QueryError(format_error(error)) from error
        self._record("query")
        return result

    def validate(self) -> bool:
        """Return whether the schema meets the lesson's completion criteria, recording progress only if it does."""
        passed = self.lesson.is_complete(self.schema)
        if passed:
            self._record("validate")
        return passed

    def progress(self) -> DataFrame:
        """Return the learner's progress record for this lesson, or defaults if there is none."""
        key_df = create_literal_df(
            self._spark, [self._key], "username string, lesson_id string"
        )
        return get_progress_or_defaults(key_df, self._progress.get(key_df))

    def _model_names(self) -> list[str]:
        return sorted(model.name for model in self.lesson.models)

    def _edit_keys(self, names: Sequence[str]) -> DataFrame:
        keys = [(*self._key, name) for name in names]
        return create_literal_df(
            self._spark, keys, "username string, lesson_id string, model_name string"
        )

    def _record(self, action: str, models: Sequence[str] = ()) -> None:
        row = (0, self._clock(), *self._key, action, list(models), None)
        activity = create_literal_df(
            self._spark, [row], TABLE_COLUMNS["learner_activity"]
        )
        self._progress.merge(
            activity,
            lambda existing, actions: merge_progress_records(
                existing, aggregate_progress(actions)
            ),
        )


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Assign unique positional column names and cast types that Parquet doesn't support to string."""
    renamed = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    unsupported_columns = [
        name
        for name, dtype in renamed.dtypes
        if re.search(r"\b(void|interval)\b(?![ :])", dtype)
    ]
    return renamed.withColumns(
        {name: renamed[name].cast("string") for name in unsupported_columns}
    )
