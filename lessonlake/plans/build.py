"""Build seeds and models into a schema in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import astuple, dataclass, replace
from functools import partial
from graphlib import CycleError, TopologicalSorter
from typing import Any, ClassVar, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lessonlake.errors import SPARK_FAILURES, BuildError, JobError, format_error
from lessonlake.plans.dates import report_unreadable_dates, write_and_report
from lessonlake.plans.model import FrameModel, Model
from lessonlake.session import MAX_CONCURRENT_JOBS, create_literal_df, run_concurrently
from lessonlake.sources.seeds import find_seeds, load_seed
from lessonlake.sources.warehouse import Schema

log = logging.getLogger(__name__)

SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"

_REPORT_COLUMNS = "relation_name string, kind string, status string, bad_rows bigint, message string, row_count bigint"


class Step(Protocol):
    """A node in the build DAG. `date_column` is the column of its first input that it parses as a date."""

    name: str
    kind: str
    inputs: tuple[str, ...]
    date_column: str | None

    def store(self, schema: Schema, marks: Mapping[str, Any] | None = None) -> None:
        """Materialize the relation in `schema`, with `marks` as its metadata."""


@dataclass(frozen=True)
class Seed:
    """A build step that loads a CSV export and has no upstream dependencies."""

    name: str
    path: str
    kind: ClassVar[str] = "seed"
    inputs: ClassVar[tuple[str, ...]] = ()
    date_column: ClassVar[None] = None

    def store(self, schema: Schema, marks: Mapping[str, Any] | None = None) -> None:
        """Load the CSV into the schema."""
        load_seed(schema, self.path, marks=marks)


def discover_seeds(spark: SparkSession, folder: str) -> list[Seed]:
    """Return a `Seed` for each CSV file in `folder`."""
    return [Seed(name, path) for name, path in find_seeds(spark, folder).items()]


@dataclass(frozen=True)
class BuildOptions:
    """Options for handling invalid dates and resuming a build.

    `strict`: fail a model on an invalid date instead of converting the date to null.
    `audit`: the schema that rows with invalid dates are written to in non-strict mode.
    `run_id`: identifies the run. A retry with the same ID reuses the relations already built.
    `full_refresh`: rebuild every relation, including those already built under the same `run_id`.
    """

    strict: bool = False
    audit: Schema | None = None
    run_id: str | None = None
    full_refresh: bool = False


@dataclass(frozen=True)
class Outcome:
    """The result of building one relation. `bad_rows` is the number of input rows with an invalid date."""

    name: str
    kind: str
    status: str
    bad_rows: int = 0
    message: str | None = None


@dataclass(frozen=True)
class BuildResult:
    """The outcomes of a build, in dependency order."""

    schema: Schema
    outcomes: Sequence[Outcome]

    @property
    def built(self) -> list[str]:
        """The names of the successfully built relations."""
        return [outcome.name for outcome in self.outcomes if outcome.status == SUCCESS]

    def raise_on_failure(self) -> BuildResult:
        """Raise `BuildError` if any relation failed to build."""
        failures = [
            f"{outcome.name}: {outcome.message}"
            for outcome in self.outcomes
            if outcome.status == ERROR
        ]
        if failures:
            raise BuildError("; ".join(failures))
        return self

    def report(self) -> DataFrame:
        """Return one row per outcome, with a `row_count` for each successfully built relation."""
        row_counts = self.schema.row_counts(self.built)
        rows = [
            (*astuple(outcome), row_counts.get(outcome.name))
            for outcome in self.outcomes
        ]
        return create_literal_df(self.schema.spark, rows, _REPORT_COLUMNS)


def topological_sort(steps: Iterable[Step]) -> list[Step]:
    """Return the steps in dependency order. Raises `BuildError` on a cycle or a duplicate name."""
    steps = list(steps)
    steps_by_name = {step.name: step for step in steps}
    if len(steps_by_name) < len(steps):
        raise BuildError(
            f"Two relations have the same name: {sorted(step.name for step in steps)}"
        )
    try:
        sorted_names = list(
            TopologicalSorter({step.name: step.inputs for step in steps}).static_order()
        )
    except CycleError as error:
        raise BuildError(
            f"These models read each other in a cycle: {' -> '.join(error.args[1])}"
        ) from error
    return [steps_by_name[name] for name in sorted_names if name in steps_by_name]


def select_models(
    models: Sequence[Model], names: Collection[str] | None, with_children: bool = False
) -> list[Model]:
    """Return the named models (all if None), and optionally their downstream models, in dependency order."""
    unknown_names = set(names or ()) - {model.name for model in models}
    if unknown_names:
        raise BuildError(f"No such model: {', '.join(sorted(unknown_names))}")
    selected: dict[str, Model] = {}
    for model in topological_sort(models):
        if (
            names is None
            or model.name in names
            or (with_children and selected.keys() & set(model.inputs))
        ):
            selected[model.name] = model
    return list(selected.values())


def build(
    schema: Schema, steps: Iterable[Step], options: BuildOptions | None = None
) -> BuildResult:
    """Materialize the given seeds and models, leaving the schema's other relations unchanged.

    Independent branches run concurrently. If a step fails, its previous version is preserved, its
    downstream steps are skipped, and the other branches run to completion.
    """
    options = options or BuildOptions()
    schema.create()

    def run_step(step: Step, parents: list[Future[Outcome]]) -> Outcome:
        unbuilt_parents = [
            parent.result().name
            for parent in parents
            if parent.result().status != SUCCESS
        ]
        if unbuilt_parents:
            return Outcome(
                step.name,
                step.kind,
                SKIPPED,
                message=f"{', '.join(unbuilt_parents)} could not be built",
            )
        try:
            outcome = _store(schema, step, options)
        except (*SPARK_FAILURES, JobError, ValueError) as error:
            outcome = Outcome(step.name, step.kind, ERROR, message=format_error(error))
        if outcome.status == ERROR:
            log.error("%s.%s failed: %s", schema.name, step.name, outcome.message)
        return outcome

    futures: dict[str, Future[Outcome]] = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for step in topological_sort(steps):
            parents = [futures[name] for name in step.inputs if name in futures]
            futures[step.name] = pool.submit(
                inheritable_thread_target(schema.spark)(run_step), step, parents
            )
    return BuildResult(schema, [future.result() for future in futures.values()])


def _store(schema: Schema, step: Step, options: BuildOptions) -> Outcome:
    existing = schema.definition(step.name)
    is_built = (
        options.run_id
        and not options.full_refresh
        and existing
        and existing.marks.get("run_id") == options.run_id
    )
    success = Outcome(
        step.name,
        step.kind,
        SUCCESS,
        message="kept from an earlier attempt" if is_built else None,
    )

    def materialize(target_step: Step = step) -> None:
        if not is_built:
            target_step.store(schema, {"run_id": options.run_id})

    def materialize_from(first_input: DataFrame) -> None:
        materialize(
            replace(
                step,
                transform=lambda _, *other_inputs: step.transform(
                    first_input, *other_inputs
                ),
            )
        )

    if step.date_column is None:
        materialize()
        return success

    date_check_args = step.name, schema.read(step.inputs[0]), step.date_column
    check_dates = partial(report_unreadable_dates, *date_check_args)
    if options.strict:
        date_report = check_dates(audit=None)
        if date_report.rows:
            return Outcome(
                step.name, step.kind, ERROR, date_report.rows, str(date_report)
            )
        materialize()
    elif isinstance(step, FrameModel) and not is_built:
        date_report = write_and_report(
            *date_check_args, options.audit, materialize_from
        )
    else:
        date_report, _ = run_concurrently(
            schema.spark, [partial(check_dates, audit=options.audit), materialize]
        )
    return replace(success, bad_rows=date_report.rows)
