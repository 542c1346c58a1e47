"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from tickerloom.operators.joins import with_totals
from tickerloom.runtime import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to its component's ``root`` (minimum node).

    Roots have no row of their own. Each iteration halves long paths, so the iteration count is
    logarithmic in path length. No step collects all of a node's neighbours in a single task.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(col("a").alias("node"), col("b").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``a > b``, and deduplicate."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        inline(
            array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_totals(
        _symmetrize_edges(edges), ["a"], spread=["b"], least=F.min("b")
    )
    larger_neighbours = neighbours.filter(col("b") > col("a"))
    return larger_neighbours.select(col("b").alias("a"), least("a", "least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_totals(edges, ["a"], spread=["b"], least=F.min("b"))
    return _canonicalize_edges(
        neighbours.select(explode(array("a", "b")).alias("a"), col("least").alias("b"))
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg((bool_or(col("b") < col("a")) & (count("*") > 1)).alias("inner"))
    )
    return nodes.filter(col("inner")).isEmpty()
