"""Exact top-k maximum inner product search, using cover trees over the queries and the data.

Both trees share a top level of Voronoi cells that Spark partitions by. Each query first searches its own cell,
and its kth best score becomes its pruning threshold. A query cell is then paired only with data cells whose
upper bound, derived from the two covering radii, reaches its lowest threshold. Within a task, the same bound
prunes the deeper levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from lessonlake.llm.arrays import from_list_array, parent_indices, concat_ranges
from lessonlake.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    distances,
    inner_product_upper_bound,
)
from lessonlake.llm.frames import interim_tables
from lessonlake.session import create_literal_df
from lessonlake.sources.scratch import stage

BLOCK_ROWS = 8_192
MAX_CELLS = 256

_SAMPLES_PER_CELL = 16

# Maps each non-empty cell to its row count and covering radius.
Cells = dict[int, tuple[int, float]]


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if it is null, non-finite or overflows 64 bits."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    block_rows: int = BLOCK_ROWS,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return `(query_id, rank, key, score)` for each query's top `k` rows of `data` by inner product.

    Vectors hold integers (see `quantize`), so scores are exact. Ties are broken by ascending key, a query never matches
    its own key, and all candidates are returned if there are fewer than `k`. Shorter vectors are zero-padded.
    Rows are dropped if the key, vector or any component is null, or if the squared norm exceeds 2 ** 62.
    Keys are deduplicated by keeping the smallest vector. Each task holds about `block_rows` rows from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with interim_tables(data.sparkSession) as materialize:
        points = materialize(_clean_vectors(data, key, vector))
        centres = _select_centres(
            points, min(MAX_CELLS, points.count() // block_rows + 1)
        )
        points, queries = materialize(_assign_cells(points, centres)), materialize(
            _assign_cells(_clean_vectors(queries, key, vector), centres)
        )
        data_cells = _collect_cell_stats(points)
        query_cells = _collect_cell_stats(queries)
        search = partial(
            _search_cell_pairs, points, data_cells, query_cells, k, block_rows
        )

        same_cell_pairs = [(cell, cell) for cell in query_cells if cell in data_cells]
        local_hits = materialize(
            _top_k_per_query(
                search(queries.withColumn("floor", lit(NO_SCORE)), same_cell_pairs), k
            )
        )
        thresholds = local_hits.filter(col("rank") == k).select(
            local_hits.query_id.alias("id"), local_hits.score.alias("floor")
        )
        queries = materialize(
            queries.join(thresholds, "id", "left").withColumn(
                "floor", coalesce("floor", lit(NO_SCORE))
            )
        )

        cells = list(data_cells)
        radii = np.array([radius for _, radius in data_cells.values()])
        norms, cross_cell_pairs = distances(centres, 0.0), []
        for query_cell, min_threshold in (
            queries.groupBy("cell").agg(F.min("floor")).collect()
        ):
            query_ball = norms[query_cell], query_cells[query_cell][1]
            bounds = inner_product_upper_bound(
                centres[cells] @ centres[query_cell], *query_ball, norms[cells], radii
            )
            cross_cell_pairs += [
                (query_cell, cells[i])
                for i in np.flatnonzero(bounds >= min_threshold)
                if cells[i] != query_cell
            ]
        top_k_df = _top_k_per_query(
            local_hits.drop("rank").unionByName(search(queries, cross_cell_pairs)), k
        )
        return stage(top_k_df.select("query_id", "rank", col("id").alias(key), "score"))


def _clean_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(col("id").isNotNull() & (squared_norm <= 2.0**62))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(column: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert vectors to rows of a zero-padded matrix with at least `min_width` columns."""
    values, offsets = from_list_array(column)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), np.int64)
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = values
    return matrix


def _select_centres(points: DataFrame, num_cells: int) -> np.ndarray:
    """Select centres by farthest-first traversal of a bounded sample. This affects partitioning, not the result."""
    sample = _to_matrix(
        points.orderBy(xxhash64("id"))
        .limit(_SAMPLES_PER_CELL * num_cells)
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.zeros((1, 0))
    centre_indices = []
    min_distances = np.full(len(sample), np.inf)
    while len(centre_indices) < num_cells and min_distances.any():
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, distances(sample, sample[centre_indices[-1]])
        )
    return sample[centre_indices].astype(np.float64)


def _assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of each row's nearest centre as `cell`, and the distance to it as `distance`."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"], centres.shape[1])
            padded_centres = np.pad(
                centres, ((0, 0), (0, vectors.shape[1] - centres.shape[1]))
            )
            cell = (
                vectors @ padded_centres.T - distances(padded_centres, 0.0) ** 2 / 2
            ).argmax(axis=1)
            distance = distances(vectors, padded_centres[cell])
            yield batch.append_column("cell", pa.array(cell)).append_column(
                "distance", pa.array(distance)
            )

    return df.mapInArrow(
        assign_batches, "id long, vector array<long>, cell long, distance double"
    )


def _collect_cell_stats(df: DataFrame) -> Cells:
    stats = df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    return {cell: (count, radius) for cell, count, radius in stats}


def _search_cell_pairs(
    points: DataFrame,
    data_cells: Cells,
    query_cells: Cells,
    k: int,
    block_rows: int,
    queries: DataFrame,
    visits: list[tuple[int, int]],
) -> DataFrame:
    """Search the `(query cell, data cell)` pairs in `visits`. Oversized cells are salted into blocks on each side."""
    query_counts = dict.fromkeys((cell for _, cell in visits), 0)
    for query_cell, cell in visits:
        query_counts[cell] += query_cells[query_cell][0]
    blocks = [
        (cell, -(-data_cells[cell][0] // block_rows), -(-count // block_rows))
        for cell, count in query_counts.items()
    ]
    spark = points.sparkSession
    blocks = broadcast(
        create_literal_df(spark, blocks, "cell long, data_blocks int, query_blocks int")
    )
    visits = broadcast(create_literal_df(spark, visits, "home long, cell long"))

    def group_by_block_pair(
        df: DataFrame, salt_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.join(blocks, "cell")
            .withColumn(salt_col, pmod(F.hash("id"), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .select(
                "data_block",
                "query_block",
                col("cell").alias("cell"),
                *df.drop("cell").columns,
            )
            .groupBy("cell", "data_block", "query_block")
        )

    def search_block_pair(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(data_table):
            return pa.table(
                dict.fromkeys(("query_id", "id", "score"), np.zeros(0, np.int64))
            )
        data = _to_matrix(data_table["vector"])
        query_tree = CoverTree(
            _to_matrix(query_table["vector"], data.shape[1])[:, : data.shape[1]]
        )
        query_ids = query_table["id"].to_numpy()
        thresholds = query_table["floor"].to_numpy()
        result = DualTreeSearch(
            query_tree,
            query_ids,
            thresholds,
            CoverTree(data),
            data_table["id"].to_numpy(),
            k,
        )
        hits = (result.scores > NO_SCORE) & (result.scores >= thresholds[:, None])
        return pa.table(
            {
                "query_id": query_ids[hits.nonzero()[0]],
                "id": result.ids[hits],
                "score": result.scores[hits],
            }
        )

    grouped_queries = group_by_block_pair(
        queries.withColumnRenamed("cell", "home").join(visits, "home"),
        "query_block",
        "data_block",
    )
    cogrouped = grouped_queries.cogroup(
        group_by_block_pair(points, "data_block", "query_block")
    )
    return cogrouped.applyInArrow(
        search_block_pair, "query_id long, id long, score long"
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
