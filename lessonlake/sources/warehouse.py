"""Manage schemas of versioned Parquet tables and views in the Spark catalog.

Overwriting a Parquet table deletes the old rows before the new ones are written. To avoid this, each
table version is written to its own directory, and the catalog is updated only after the write completes.
A small definition file then records the version, so a session with an in-memory catalog can restore
its relations after a restart. Writes based on a stale version are rejected (optimistic concurrency control).
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from lessonlake.errors import SPARK_FAILURES, JobError, WriteConflict
from lessonlake.functions.text import tenant_schema_name
from lessonlake.session import run_concurrently
from lessonlake.sources import files
from lessonlake.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)

TABLE = "table"
VIEW = "view"

_IDENTIFIER_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_]*"

# Only the V2 Parquet reader can compute counts from file footers, and only when a directory is read by path.
_AGGREGATE_PUSHDOWN_OPTIONS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class RelationDefinition:
    """One version of a relation: a view's SQL, or a table's columns and directories. Empty if the relation was dropped.

    A table has one directory, unless `read_sql` defines it as a query over the placeholders `{folder_0}`,
    `{folder_1}` and so on. Such a table is read-only from SQL.
    `create_sql` is the DDL that recreates a relation created by a user's own statement.
    `marks` holds checkpoint metadata, such as the last merged batch. It is committed atomically
    with the data, so a restarted job can skip work that is already done.
    """

    view_sql: str | None = None
    columns: str | None = None
    folders: list[str] = field(default_factory=list)
    read_sql: str | None = None
    create_sql: str | None = None
    marks: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class _Version:
    """A relation definition and its file path. The file is named after the version number."""

    path: str
    definition: RelationDefinition

    @property
    def number(self) -> int:
        return int(self.path.rpartition("/")[2].removesuffix(".json"))


def validate_identifier(name: str) -> str:
    """Validate and lowercase a schema or relation name. Characters are restricted because names go into paths and SQL."""
    if not re.fullmatch(_IDENTIFIER_PATTERN, name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    return name.lower()


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Schema:
    """A catalog database and its storage directory. Obtain instances from a `Warehouse`."""

    def __init__(
        self, spark: SparkSession, name: str, database: str, folder: str
    ) -> None:
        self.spark = spark
        self.name = name
        self.database = database
        self.folder = folder
        self._own = files.PathAllocator(spark)
        self._versions: dict[str, list[_Version]] = {}
        self._folder_tables: dict[str, set[str]] = {}
        if files.exists(spark, folder):
            self._reopen()

    def create(self) -> Schema:
        """Create the schema if it does not exist.

        Each catalog gets a new location for managed tables, so files left by an earlier catalog cause no name conflicts.
        """
        location = _quote_sql_string(f"{self.folder}/managed/{uuid.uuid4().hex[:12]}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {location}"
        )
        return self

    def session(self) -> SparkSession:
        """Return a new session with the same catalog and configuration, and this schema as its current database.

        Statements run in it can neither change the caller's current database nor see the caller's temporary views.
        """
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for name, value in self.spark.conf.getAll.items():
            if inherited_conf.get(name) != value and session.conf.isModifiable(name):
                session.conf.set(name, value)
        session.catalog.setCurrentDatabase(self.database)
        return session

    def qualify(self, name: str) -> str:
        """Return a relation's quoted, fully qualified name for use in SQL."""
        return f"`{self.database}`.`{validate_identifier(name)}`"

    def localise(self, sql: str) -> str:
        """Replace this schema's logical name in `sql` with its catalog database name."""
        return sql.replace(f"`{self.name}`.", f"`{self.database}`.")

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.qualify(name))

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return each relation's row count. Plain tables are counted from Parquet footers; others are scanned."""
        session = self.session()
        for option, value in _AGGREGATE_PUSHDOWN_OPTIONS.items():
            session.conf.set(option, value)

        def build_count_df(name: str) -> DataFrame:
            df = session.table(self.qualify(name))
            definition = self.definition(name)
            if definition and definition.folders and not definition.read_sql:
                df = session.read.schema(df.schema).parquet(*definition.folders)
            return df.agg(count("*").alias("rows")).select(lit(name), "rows")

        count_dfs = [build_count_df(name) for name in names]
        counts = reduce(DataFrame.union, count_dfs).collect() if count_dfs else []
        # The pushed-down count is null for an empty table.
        return {name: row_count or 0 for name, row_count in counts}

    def relations(self) -> dict[str, str]:
        """Return the kind of each persistent relation, sorted by name. Raises if the schema does not exist."""

        def list_names(object_type: str) -> set[str]:
            rows = self.spark.sql(f"SHOW {object_type} IN `{self.database}`").collect()
            return {name for _, name, is_temporary in rows if not is_temporary}

        views = list_names("VIEWS")
        read_only = {
            name
            for name, versions in self._versions.items()
            if versions and versions[-1].definition.read_sql
        }
        return {
            name: VIEW if name in views - read_only else TABLE
            for name in sorted(list_names("TABLES") | views)
        }

    def definition(self, name: str) -> RelationDefinition | None:
        """Return a relation's current definition, or None if it is unknown or was dropped."""
        versions = self._versions.get(validate_identifier(name))
        return (
            versions[-1].definition
            if versions and versions[-1].definition != RelationDefinition()
            else None
        )

    def reload(self, name: str) -> RelationDefinition | None:
        """`definition`, after taking over any version that another writer has published since."""
        if self._load_newest(validate_identifier(name)):
            self._try_register(validate_identifier(name))
        return self.definition(name)

    def replace_table(
        self, name: str, df: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Write `df` as a table, replacing any table or view of that name, and return the stored table."""
        folder = self.new_folder(name)
        df.write.parquet(folder)
        self.publish(
            name,
            RelationDefinition(
                columns=df.schema.toNullable().toDDL(),
                folders=[folder],
                marks=marks or {},
            ),
        )
        return self.read(name)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.replace_table, name, df) for name, df in tables.items()],
        )

    def replace_view(
        self, name: str, sql: str, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Create a view, replacing any table or view of that name. An invalid query changes nothing."""
        self.publish(
            name, RelationDefinition(view_sql=self._portable(sql), marks=marks or {})
        )

    def replace_from_sql(
        self, name: str, sql: str, kind: str, marks: Mapping[str, Any] | None = None
    ) -> None:
        """Materialise a query as a `TABLE` or a `VIEW`. The SQL only runs as a subquery, so it cannot be a command."""
        if kind == VIEW:
            self.replace_view(name, sql, marks)
        else:
            self.replace_table(name, self.spark.sql(f"SELECT * FROM ({sql}\n)"), marks)

    def new_folder(self, name: str) -> str:
        """Allocate an unused path for a table's next write. It is invisible to readers until published."""
        return self._own.new(self._home(name), "rows")

    def publish(self, name: str, definition: RelationDefinition) -> None:
        """Commit `definition` as the relation's current version, in the catalog and on disk.

        Raises `WriteConflict` to prevent a lost update if another writer has published a version not yet loaded here.
        """
        name = validate_identifier(name)
        versions = self._versions.setdefault(name, [])
        current = versions[-1] if versions else None
        conflict = WriteConflict(
            f"{self.name}.{name} was changed by another writer; open the warehouse again"
        )
        if self._newest_file(name) != (current and current.path):
            raise conflict
        try:
            self._register(name, definition)
        except SPARK_FAILURES:
            if current:
                self._try_register(name)
            raise
        path = f"{self._home(name)}/{current.number + 1 if current else 1:010d}.json"
        try:
            self._own.write_text(path, json.dumps(asdict(definition)))
        except FileExistsError as error:
            self.reload(name)
            raise conflict from error
        versions.append(_Version(path, definition))
        self._release_oldest(name)

    @contextmanager
    def recording_changes(self) -> Iterator[None]:
        """Record the relations created, altered or dropped inside the block, so the changes survive a restart."""
        ddl_before = self._described()
        try:
            yield
        finally:
            ddl_after = self._described()
            changed_names = sorted(
                name
                for name in ddl_before | ddl_after
                if ddl_before.get(name) != ddl_after.get(name)
            )
            invalid_names = [
                name
                for name in changed_names
                if not re.fullmatch(_IDENTIFIER_PATTERN, name)
            ]
            for name in set(changed_names).difference(invalid_names):
                # A renamed table keeps its directory, so the directories of earlier versions are no longer safe to delete.
                self._own = files.PathAllocator(self.spark)
                self._load_newest(name)
                self.publish(name, RelationDefinition(create_sql=ddl_after.get(name)))
        if ddl_after.keys() & invalid_names:
            raise JobError(
                f"{invalid_names[0]} would be lost at a restart; give it a name that starts with a letter or digit"
            )

    def unused_paths(self) -> list[str]:
        """List the paths under this schema that no current relation references, such as those left by earlier runs."""
        used_paths, entries = set(), []
        for relation_dir in files.list_folder(self.spark, f"{self.folder}/relations"):
            self._load_newest(relation_dir.name)
            used_paths.update(
                *[
                    self._paths(latest)
                    for latest in self._versions[relation_dir.name][-1:]
                ]
            )
            entries += files.list_folder(self.spark, relation_dir.path)
        for catalog_dir in files.list_folder(self.spark, f"{self.folder}/managed"):
            entries += files.list_folder(self.spark, catalog_dir.path)
        ddl = " ".join(
            definition.create_sql or ""
            for definition in map(self.definition, self._versions)
            if definition
        )
        return [
            entry.path
            for entry in entries
            if entry.path not in used_paths and f"/{entry.name}'" not in ddl
        ]

    def _home(self, name: str) -> str:
        return f"{self.folder}/relations/{validate_identifier(name)}"

    def _portable(self, sql: str) -> str:
        return sql.replace(f"`{self.database}`.", f"`{self.name}`.")

    def _newest_file(self, name: str) -> str | None:
        entries = files.list_folder(self.spark, self._home(name))
        return max(
            (entry.path for entry in entries if entry.name.endswith(".json")),
            default=None,
        )

    def _load_newest(self, name: str) -> bool:
        """Load a relation's latest definition unless already cached, and return whether a new one was loaded."""
        versions = self._versions.setdefault(name, [])
        path = self._newest_file(name)
        is_new = path is not None and (not versions or path > versions[-1].path)
        if is_new:
            versions.append(
                _Version(
                    path,
                    RelationDefinition(**json.loads(files.read_text(self.spark, path))),
                )
            )
        return is_new

    def _described(self) -> dict[str, str]:
        """Return the DDL that recreates each catalog relation over its existing files."""
        statements = {}
        for name in self.relations():
            relation = f"`{self.database}`.`{name}`"
            ddl = self.spark.sql(f"SHOW CREATE TABLE {relation}").first()[0]
            kind, clauses = re.match(r"(?s)CREATE (\w+) \S+(.*)", ddl).groups()
            metadata = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {relation} AS JSON").first()[0]
            )
            location = (
                f" LOCATION {_quote_sql_string(metadata['location'])}"
                if metadata["type"] == "MANAGED"
                else ""
            )
            statements[name] = self._portable(
                f"CREATE {kind} {relation}{clauses}{location}"
            )
        return statements

    def _register(self, name: str, definition: RelationDefinition) -> None:
        """Register a version in the catalog, atomically where Spark allows it and otherwise by recreating the entry."""
        run_sql = self.spark.sql
        relation = self.qualify(name)
        catalog = self.spark.catalog
        existing_type = (
            catalog.getTable(relation).tableType
            if catalog.tableExists(relation)
            else None
        )
        if definition.create_sql:
            if not existing_type:
                self.session().sql(self.localise(definition.create_sql))
                if (
                    definition.create_sql.startswith("CREATE TABLE")
                    and "\nPARTITIONED BY" in definition.create_sql
                ):
                    catalog.recoverPartitions(relation)
            return
        if existing_type == "MANAGED":
            raise JobError(
                f"Replacing {self.name}.{name} would delete the files of a managed table; drop it first"
            )

        folder_tables = (
            self._tables_over_folders(name, definition) if definition.read_sql else {}
        )
        query = (
            definition.read_sql.format(**folder_tables)
            if definition.read_sql
            else definition.view_sql and self.localise(definition.view_sql)
        )
        if (
            existing_type == "EXTERNAL"
            and definition.folders
            and not query
            and self._has_columns(relation, definition.columns)
        ):
            run_sql(
                f"ALTER TABLE {relation} SET LOCATION {_quote_sql_string(definition.folders[0])}"
            )
            return
        if existing_type == "EXTERNAL":
            run_sql(f"DROP TABLE {relation}")
        elif existing_type and not query:
            run_sql(f"DROP VIEW {relation}")
        if query:
            run_sql(
                f"CREATE OR REPLACE VIEW {relation} WITH SCHEMA EVOLUTION AS {query}"
            )
        elif definition.folders:
            run_sql(
                f"CREATE TABLE {relation} ({definition.columns}) USING parquet LOCATION {_quote_sql_string(definition.folders[0])}"
            )
            if self._versions[name]:
                catalog.refreshTable(relation)
        for stale_table in self._folder_tables.get(name, set()).difference(
            folder_tables.values()
        ):
            run_sql(f"DROP TABLE IF EXISTS {stale_table}")
        self._folder_tables[name] = set(folder_tables.values())

    def _tables_over_folders(
        self, name: str, definition: RelationDefinition
    ) -> dict[str, str]:
        """Register an external table per directory for `read_sql`, in a separate database to hide them from listings."""
        database = f"`{self.database}__folders`"
        existing_tables = self._folder_tables.get(name, set())
        tables = {}
        if definition.folders and not existing_tables:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(f'{self.folder}/folders')}"
            )
        for index, folder in enumerate(definition.folders):
            digest = hashlib.sha256(
                f"{name} {definition.columns} {folder}".encode()
            ).hexdigest()[:20]
            tables[f"folder_{index}"] = table = f"{database}.folder_{digest}"
            if table not in existing_tables:
                source = f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(folder)}"
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {table} ({definition.columns}) {source}"
                )
        return tables

    def _has_columns(self, relation: str, columns_ddl: str) -> bool:
        return (
            self.spark.table(relation).schema.simpleString()
            == StructType.fromDDL(columns_ddl).simpleString()
        )

    @staticmethod
    def _paths(version: _Version) -> set[str]:
        return {version.path, *version.definition.folders}

    def _release_oldest(self, name: str) -> None:
        """Release paths used only by this run's older versions. The previous version is retained for active readers."""
        versions = self._versions[name]
        while len(versions) > 2:
            self._own.release(
                self._paths(versions.pop(0)).difference(*map(self._paths, versions))
            )

    def _reopen(self) -> None:
        """Register each relation's latest definition. This also repairs entries left incomplete by an interrupted run."""
        self.create()
        relation_dirs = files.list_folder(self.spark, f"{self.folder}/relations")
        pending = [
            relation_dir.name
            for relation_dir in relation_dirs
            if self._load_newest(relation_dir.name)
        ]
        pending.sort(key=lambda name: not self._versions[name][-1].definition.folders)
        while pending:
            failed = [name for name in pending if not self._try_register(name)]
            if failed == pending:
                log.warning(
                    "Relations of %s that could not be restored, as without inputs: %s",
                    self.name,
                    failed,
                )
                break
            pending = failed

    def _try_register(self, name: str) -> bool:
        self._folder_tables.pop(name, None)
        try:
            self._register(name, self._versions[name][-1].definition)
        except (*SPARK_FAILURES, JobError):
            return False
        return True


class Warehouse:
    """A directory of schemas. Warehouses that share a catalog use `prefix` to namespace their database names."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = "") -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.prefix = prefix
        self._schemas: dict[str, Schema] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space, which lasts until the application ends."""
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def schema(self, name: str) -> Schema:
        """Return a schema by name, whether or not it has been created."""
        name = validate_identifier(name)
        if name not in self._schemas:
            self._schemas[name] = Schema(
                self.spark,
                name,
                validate_identifier(self.prefix + name),
                f"{self.folder}/{name}",
            )
        return self._schemas[name]

    def tenant(self, name: str) -> Schema:
        """Return the schema of a learner or other tenant. It provides a namespace, not access control."""
        return self.schema(tenant_schema_name(name))


def create_scratch_schema(spark: SparkSession, name: str) -> Schema:
    """Create an empty schema in a new scratch warehouse."""
    return Warehouse.scratch(spark).schema(name).create()
