"""Connected components of an undirected graph of names.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is a grouped minimum and a join, so no task ever holds a
whole component, and the number of iterations is logarithmic in the length of the longest path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
)

from hearthbook.operators.joins import lookup_join
from hearthbook.scratch import checkpoint


def with_connected_component(
    nodes: DataFrame, id_col: str, links: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_name``, the minimum ``id_col`` value in each node's connected component.

    ``links`` is an undirected edge list with the ``keys`` columns, ``one`` and ``other``. Components are
    computed separately for each ``keys`` group. An isolated node is its own component.
    """
    edges = checkpoint(
        links.filter(col("one") != col("other"))
        .select(
            *keys,
            greatest("one", "other").alias("child"),
            least("one", "other").alias("parent")
        )
        .distinct()
    )
    while not _is_star_forest(edges, keys):
        edges = checkpoint(_small_star(_large_star(edges, keys), keys))
    roots = edges.withColumnRenamed("child", id_col)
    return (
        lookup_join(nodes, roots, [*keys, id_col], "left")
        .withColumn("group_name", coalesce("parent", id_col))
        .drop("parent")
    )


def _symmetrize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *keys, "stack(2, child, parent, parent, child) AS (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges, keys).groupBy(*keys, "node")
    degrees = by_node.agg(
        count("*").alias("degree"),
        count_if(col("neighbour") < col("node")).alias("parents"),
    )
    return degrees.filter("parents > 0 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = (
        edges.groupBy(*keys, "child")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("child", "parent")
    )
    joined = lookup_join(edges, min_parents, [*keys, "parent"], "left")
    return joined.select(*keys, "child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_parents = edges.groupBy(*keys, "child").agg(F.min("parent").alias("least"))
    return (
        lookup_join(edges, min_parents, [*keys, "child"])
        .select(*keys, explode(array("child", "parent")).alias("member"), "least")
        .filter(col("member") != col("least"))
        .toDF(*keys, "child", "parent")
        .distinct()
    )
