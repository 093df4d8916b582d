"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce `(node, parent)` edges to one edge from each node to the smallest node in its component.

    The smallest node itself has no row. Nodes may be of any orderable type. `materialize` writes intermediate
    results to shared storage. Adjacency lists are never collected: minima are aggregated map-side, and the join
    on parent, which may have hot keys, uses two materialized tables so adaptive query execution can handle skew.
    """
    id_cols = ("node", "parent")
    edges = edges.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    ).filter("node != parent")
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges, materialize(_min_parents(edges))))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = min_parents.withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    source = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return edges.join(_min_parents(edges), "node").select(
        source.alias("node"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    has_extra_edges = (F.min("side") == 0) & (count("*") > 1)
    return (
        not endpoints.groupBy("end")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
    )
