"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter, and a
node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.operators.joins import lookup_join
from chainwright.sources.workspace import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each node to the smallest node in its component, as (node, root) rows.

    Roots and isolated nodes have no row of their own.
    """
    oriented_edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["node"])
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check that every component is a star, with each non-root node in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "name")
    is_unconverged = (F.count("*") > 1) & F.bool_or(F.col("end") == "node")
    return (
        endpoints.groupBy("name")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
