"""Traversals over many small graphs, one graph per row.

A lesson has few models, but there can be any number of learners, each with their own version of it.
Storing each graph in a single row lets us traverse all of them, to any depth, in one pass without a shuffle.
A graph is an array of `struct(parent, child)` edges. A traversal returns an array of levels, each an array
of node names, so `posexplode` yields the level numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    concat,
    element_at,
    flatten,
    size,
    transform,
    when,
)


def downstream_levels(nodes: Column, edges: Column, start: Column) -> Column:
    """Group nodes into breadth-first levels by their shortest downstream distance from a `start` node."""

    def next_level(visited: Column) -> Column:
        outgoing_edges = F.filter(
            edges, lambda edge: array_contains(visited, edge["parent"])
        )
        return array_except(outgoing_edges["child"], visited)

    return _traverse_levels(nodes, start, next_level)


def topological_levels(nodes: Column, edges: Column) -> Column:
    """Group nodes into levels by their longest path from a root. Nodes in or downstream of a cycle are omitted."""

    def next_level(visited: Column) -> Column:
        pending_edges = F.filter(
            edges, lambda edge: ~array_contains(visited, edge["parent"])
        )
        return array_except(nodes, concat(visited, pending_edges["child"]))

    return _traverse_levels(nodes, array_except(nodes, edges["child"]), next_level)


def _traverse_levels(
    nodes: Column, first_level: Column, next_level: Callable[[Column], Column]
) -> Column:
    """Append levels until one is empty. Each non-empty level visits a new node, so one step per node is enough."""

    def step(levels: Column, _node: Column) -> Column:
        extended_levels = concat(levels, transform(array(flatten(levels)), next_level))
        return when(size(element_at(levels, -1)) > 0, extended_levels).otherwise(levels)

    return aggregate(nodes, array(first_level).cast("array<array<string>>"), step)
