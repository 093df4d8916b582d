"""Primary-key tables with batch writes and merge-on-read semantics.

Parquet files are immutable, so each batch is written to its own directory (a layer) and rows are merged by key
at read time. Write cost therefore scales with the batch size, not the table size. The newest layers are compacted
periodically, so each row is rewritten a few times over its lifetime. Layers larger than
`spark.lessonlake.bucketBytes` are hash-bucketed on the first key column so that lookups can prune buckets.
Commits are atomic and use optimistic concurrency control: a writer retries its change on conflict.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from lessonlake.errors import WriteConflict
from lessonlake.operators.keyed import DELETED, SEQ, constraint_violations
from lessonlake.session import estimate_size_bytes, create_empty_df
from lessonlake.sources import files
from lessonlake.sources.scratch import stage
from lessonlake.sources.warehouse import RelationDefinition, Schema

BUCKET_BYTES_OPTION = "spark.lessonlake.bucketBytes"
DEFAULT_BUCKET_BYTES = 512 * 1024**2
MAX_BUCKETS = 8_192
MAX_LAYERS = 8
MAX_ATTEMPTS = 10
NOW = "current_timestamp()"

_BUCKET_COLUMN = "key_bucket"
_LAYER_COLUMN = "stored_layer"
_LAYERS_KEY = "layers"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
TableProperties = Mapping[str, Any]


@dataclass(frozen=True)
class TableLayout:
    """Column types, constraints and SQL default expressions for a keyed table.

    `hidden` columns are stored but excluded from reads by default, like every table's `deleted` tombstone flag.
    For each key, the last write wins or, if `seq` is a hidden column, the row with the highest `seq`. If `fold`
    is set, it maps each non-key column to a SQL aggregate over all rows for a key, and deletes are not supported.
    """

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    hidden: Mapping[str, str] = field(default_factory=dict)
    fold: Mapping[str, str] = field(default_factory=dict)

    @property
    def stored_columns(self) -> Mapping[str, str]:
        """All visible and hidden columns, mapped to their types."""
        return {**self.columns, **self.hidden, DELETED: "boolean"}

    def ddl(self, stored: bool = False) -> str:
        """Return the DDL string for the visible columns, or for all columns if `stored` is true."""
        return ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (self.stored_columns if stored else self.columns).items()
        )

    def conform(self, df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Conform `df` to the storage schema, applying defaults to missing columns and preserving explicit nulls.

        Tombstones have their visible non-key columns set to null. `now` overrides the current timestamp in
        defaults to make runs reproducible.
        """
        now_expr = f"'{now.isoformat()}'" if now else NOW
        exprs = {
            name: now_expr if default == NOW else default
            for name, default in self.defaults.items()
        }
        exprs |= {name: f"`{name}`" for name in df.columns}
        if DELETED in exprs:
            value_columns = exprs.keys() & self.columns.keys() - set(self.keys)
            exprs |= {
                name: f"if({DELETED}, NULL, {exprs[name]})" for name in value_columns
            }
        exprs.setdefault(DELETED, "false")
        dtypes = self.stored_columns.items()
        return df.selectExpr(
            *[
                f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
                for name, dtype in dtypes
            ]
        )

    def folded_columns(self) -> list[str]:
        """Return the SQL aggregate that merges rows by key for each stored non-key column."""
        if self.fold:
            return [
                f"{aggregate} AS `{name}`"
                for name, aggregate in {**self.fold, DELETED: "false"}.items()
            ]
        value_columns = [
            f"`{name}`" for name in self.stored_columns if name not in self.keys
        ]
        order_expr = (
            f"struct({SEQ}, {_LAYER_COLUMN})" if SEQ in self.hidden else _LAYER_COLUMN
        )
        return [
            f"max_by(struct({', '.join(value_columns)}), {order_expr}).{name} AS {name}"
            for name in value_columns
        ]


def sum_aggregates(*names: str) -> dict[str, str]:
    """Return a `TableLayout.fold` mapping that sums each named column."""
    return {name: f"sum({name})" for name in names}


class _Layer(NamedTuple):
    """A data directory with at most one row per key. `overlaps` is true if earlier layers may share its keys."""

    folder: str
    size: int
    buckets: int
    overlaps: bool


class KeyedTable:
    """A warehouse table that exposes at most one row per key. It reads as empty until the first write."""

    def __init__(self, schema: Schema, layout: TableLayout) -> None:
        self.spark = schema.spark
        self.schema = schema
        self.layout = layout
        self.keys = layout.keys

    def create(self, initial_df: DataFrame | None = None) -> KeyedTable:
        """Create the table if it does not exist, optionally populating it from `initial_df`."""
        if self.schema.reload(self.layout.name) is None:
            batches = [] if initial_df is None else [initial_df]
            with suppress(WriteConflict):
                self._publish(
                    [
                        self._write(
                            self.layout.conform(df), False, _estimate_file_bytes(df)
                        )
                        for df in batches
                    ],
                    {},
                )
        return self

    @property
    def marks(self) -> TableProperties:
        """Table properties recorded by previous commits to track the work already applied."""
        return (self.schema.definition(self.layout.name) or RelationDefinition()).marks

    def read(self, *hidden_columns: str) -> DataFrame:
        """Return the current snapshot, including any requested `hidden_columns`."""
        return (
            self._resolve(self._layers())
            .filter(~col(DELETED))
            .select(*self.layout.columns, *hidden_columns)
        )

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by full key or key prefix, scanning only the matching buckets."""
        return self.stored(keys_df).filter(~col(DELETED)).select(*self.layout.columns)

    def stored(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows like `get`, including hidden columns and tombstones."""
        return self._stored(self._layers(), keys_df)

    def add(self, df: DataFrame, properties: TableProperties | None = None) -> None:
        """Atomically commit `df` and `properties` without looking up existing rows. Rows are merged by key on read."""
        layer = self._write(
            self._fold(self.layout.conform(df).withColumn(_LAYER_COLUMN, lit(0))), True
        )
        self._change(lambda _: layer, properties)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        properties: TableProperties | None = None,
    ) -> None:
        """Write the result of `merge_fn(existing_df, changes_df)`, which must have one row per key.

        `existing_df` contains only the stored rows whose keys appear in `changes_df`.
        `changes_df` is evaluated more than once, so stage it first if it is expensive to compute.
        """

        def write_merged_layer(layers: Sequence[_Layer]) -> _Layer:
            return self._write(
                self.layout.conform(
                    merge_fn(self._stored(layers, changes_df), changes_df)
                ),
                True,
            )

        self._change(write_merged_layer, properties)

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and fully replace existing ones by key. Input rows that share a key must be identical."""
        if SEQ not in self.layout.hidden:
            self.add(df)
        else:
            # Reuse the stored `seq` so the row is ordered after all existing changes and before any later ones.
            keys = list(self.keys)
            self.merge(
                df.distinct(),
                lambda existing_df, new_df: new_df.join(
                    existing_df.select(*keys, SEQ), keys, "left"
                ),
            )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows by writing tombstones for the given keys. Missing keys are ignored."""
        self.merge(
            keys_df, lambda existing_df, _: existing_df.withColumn(DELETED, lit(True))
        )

    def append(self, df: DataFrame, now: datetime | None = None) -> None:
        """Append rows that need no merging on read. The caller must ensure their keys are new and unique."""
        layer = self._write(self.layout.conform(df, now), False)
        self._change(lambda _: layer)

    def append_unseen(self, df: DataFrame, now: datetime | None = None) -> None:
        """Idempotently append rows whose keys have never been stored. Keys in `df` must be unique."""

        def write_new_rows(layers: Sequence[_Layer]) -> _Layer:
            new_df = (
                df.join(self._resolve(layers), list(self.keys), "left_anti")
                if layers
                else df
            )
            return self._write(self.layout.conform(new_df, now), False)

        self._change(write_new_rows)

    def insert(self, df: DataFrame, now: datetime | None = None) -> DataFrame:
        """Insert a batch only if every row satisfies the constraints. Each row must have a unique `seq`.

        Parquet does not enforce constraints, so they are validated here. Returns the violations; an empty
        result means the batch was committed.
        """
        layout = self.layout
        df = replace(layout, hidden={SEQ: "bigint"}).conform(df, now)
        violations_df = stage(
            constraint_violations(
                df, self.read(), self.keys, layout.required, layout.json_columns
            )
        )
        if violations_df.isEmpty():
            self.add(df)
        return violations_df

    def _layers(self) -> list[_Layer]:
        definition = self.schema.reload(self.layout.name) or RelationDefinition()
        return [_Layer(*layer) for layer in definition.marks.get(_LAYERS_KEY, [])]

    def _change(
        self,
        build_layer: Callable[[Sequence[_Layer]], _Layer],
        properties: TableProperties | None = None,
    ) -> None:
        """Commit a new layer, retrying on conflict. Fail if a concurrent writer changed any of `properties`."""
        properties = properties or {}
        expected_values = [self.marks.get(name) for name in properties]
        for attempts_left in reversed(range(MAX_ATTEMPTS)):
            layers = self._layers()
            if [self.marks.get(name) for name in properties] != expected_values:
                raise WriteConflict(
                    f"Another writer has merged the same kind of work into {self.layout.name}"
                )
            layer = build_layer(layers)
            try:
                self._publish([*layers, layer], properties, layers)
                break
            except WriteConflict:
                if not attempts_left:
                    raise
        if len(layers) >= MAX_LAYERS:
            with suppress(WriteConflict):
                self._compact([*layers, layer])

    def _compact(self, layers: list[_Layer]) -> None:
        """Compact the two newest layers, adding older ones while each is at most twice the size selected so far."""
        start = len(layers) - 2
        while start and layers[start - 1].size <= 2 * sum(
            layer.size for layer in layers[start:]
        ):
            start -= 1
        to_compact = layers[start:]
        overlaps = any(layer.overlaps for layer in to_compact)
        size_bytes = sum(layer.size for layer in to_compact)
        self._publish(
            [
                *layers[:start],
                self._write(self._resolve(to_compact), overlaps, size_bytes),
            ],
            {},
            layers,
        )

    def _publish(
        self,
        layers: list[_Layer],
        properties: TableProperties,
        base_layers: Sequence[_Layer] = (),
    ) -> None:
        if list(map(tuple, self.marks.get(_LAYERS_KEY, []))) != list(base_layers):
            raise WriteConflict(f"{self.layout.name} was changed by another writer")
        visible_columns = ", ".join(f"`{name}`" for name in self.layout.columns)
        definition = RelationDefinition(
            columns=self.layout.ddl(stored=True),
            folders=[layer.folder for layer in layers],
            read_sql=f"SELECT {visible_columns} FROM ({self._resolving_sql(layers)}) WHERE NOT {DELETED}",
            marks={**self.marks, **properties, _LAYERS_KEY: layers},
        )
        self.schema.publish(self.layout.name, definition)

    def _resolving_sql(self, layers: Sequence[_Layer]) -> str:
        """Build SQL that merges layers by key. Unchanged rows in the base (largest) layer skip the aggregation."""
        if not layers:
            return f"SELECT none.* FROM (SELECT CAST(NULL AS struct<{self.layout.ddl(True)}>) AS none) WHERE false"
        columns = ", ".join(f"`{name}`" for name in self.layout.stored_columns)
        base, *deltas = (
            f"SELECT *, {index} AS {_LAYER_COLUMN} FROM {{folder_{index}}}"
            for index in range(len(layers))
        )
        if not any(layer.overlaps for layer in layers[1:]):
            return f"SELECT {columns} FROM ({' UNION ALL '.join([base, *deltas])})"
        deltas = " UNION ALL ".join(deltas)
        keys = ", ".join(f"`{name}`" for name in self.keys)
        join_sql = f"({deltas}) AS later ON " + " AND ".join(
            f"early.`{name}` <=> later.`{name}`" for name in self.keys
        )
        return f"""
            SELECT {columns} FROM ({base}) AS early ANTI JOIN {join_sql}
            UNION ALL
            SELECT {columns} FROM (
                SELECT {keys}, {", ".join(self.layout.folded_columns())}
                FROM (SELECT * FROM ({base}) AS early SEMI JOIN {join_sql} UNION ALL {deltas})
                GROUP BY {keys}
            )"""

    def _resolve(self, layers: Sequence[_Layer]) -> DataFrame:
        if len(layers) == 1:
            return self._read([layers[0].folder])
        layer_dfs = {
            f"folder_{index}": self._read([layer.folder])
            for index, layer in enumerate(layers)
        }
        return self.spark.sql(self._resolving_sql(layers), **layer_dfs)

    def _fold(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*self.keys).agg(*map(expr, self.layout.folded_columns()))
        return merged_df.select(*self.layout.stored_columns)

    def _stored(self, layers: Sequence[_Layer], keys_df: DataFrame) -> DataFrame:
        join_keys = [name for name in self.keys if name in keys_df.columns]
        bucket_ids = set()
        if any(layer.buckets > 1 for layer in layers):
            bucket_ids = {
                bucket_id
                for (bucket_id,) in keys_df.select(self._bucket(MAX_BUCKETS))
                .distinct()
                .collect()
            }

        def read_pruned_layer(index: int, layer: _Layer) -> DataFrame:
            paths = [layer.folder]
            if layer.buckets > 1:
                partitions = {
                    f"{_BUCKET_COLUMN}={bucket_id % layer.buckets}"
                    for bucket_id in bucket_ids
                }
                paths = [
                    entry.path
                    for entry in files.list_folder(self.spark, layer.folder)
                    if entry.name in partitions
                ]
            return self._read(paths).withColumn(_LAYER_COLUMN, lit(index))

        if not layers:
            return self._read([])
        lookup_df = keys_df.select(
            *[col(name).alias(f"wanted_{name}") for name in join_keys]
        ).distinct()
        key_match = reduce(
            and_, [col(name).eqNullSafe(col(f"wanted_{name}")) for name in join_keys]
        )
        df = reduce(
            DataFrame.union, map(read_pruned_layer, range(len(layers)), layers)
        ).join(lookup_df, key_match, "left_semi")
        return (
            self._fold(df)
            if any(layer.overlaps for layer in layers[1:])
            else df.drop(_LAYER_COLUMN)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(col(self.keys[0]).cast(self.layout.columns[self.keys[0]])),
            lit(num_buckets),
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.layout.ddl(stored=True))
        return self.spark.read.schema(self.layout.ddl(stored=True)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, overlaps: bool, size_bytes: int = 0) -> _Layer:
        """Write a layer, choosing a power-of-two bucket count from the estimated `size_bytes`."""
        layer_dir = self.schema.new_folder(self.layout.name)
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_OPTION, str(DEFAULT_BUCKET_BYTES))
        )
        num_buckets = min(MAX_BUCKETS, 1 << (size_bytes // bucket_bytes).bit_length())
        if num_buckets > 1:
            df = df.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET_COLUMN
            )
        df.write.parquet(
            layer_dir, partitionBy=_BUCKET_COLUMN if num_buckets > 1 else None
        )
        return _Layer(
            layer_dir, files.size(self.spark, layer_dir), num_buckets, overlaps
        )


def _estimate_file_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate if `df` is file-backed. Otherwise it is unreliable, so return 0."""
    return estimate_size_bytes(df) if df.inputFiles() else 0
