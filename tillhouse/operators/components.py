"""Connected components: members belong to the same component if a path of shared tags connects them.

Edges are first contracted into stars by the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a path of
length n converges in about log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.columns import filter_not_null
from tillhouse.operators.slices import plan_slices
from tillhouse.operators.windows import group_min, group_sum, order_by_slices
from tillhouse.sources.scratch import Scratch, materialize, temporary_scratch


def find_connected_components(
    df: DataFrame, member_column: str, tag_column: str
) -> DataFrame:
    """Return one row per distinct member, with its component's minimum member as ``group_id`` and its ``group_size``.

    Null tags create no edges. Members sharing a tag are each connected to its minimum member, never pairwise.
    """
    with temporary_scratch(df.sparkSession) as scratch:
        tag_members = scratch.store(
            filter_not_null(df, tag_column)
            .select(tag_column, member_column)
            .toDF("node", "other")
            .distinct()
        )
        initial_edges = _with_min_neighbour(tag_members).select(
            F.col("other").alias("node"), F.col("least").alias("other")
        )
        star_edges = _contract_to_stars(
            scratch.store(_clean_edges(initial_edges)), scratch
        ).toDF(member_column, "group_id")
        self_loops = df.select(member_column, F.col(member_column).alias("group_id"))
        components = materialize(
            self_loops.unionByName(star_edges)
            .groupBy(member_column)
            .agg(F.min("group_id").alias("group_id"))
        )
    slices = plan_slices(components, ["group_id"], [member_column])
    return (
        order_by_slices(components, slices).add(group_size=group_sum(F.lit(1))).result()
    )


def _contract_to_stars(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Contract edges (``node`` to a smaller ``other``) until all point directly to their component's minimum."""
    while not _has_converged(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    symmetric_edges = edges.unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _clean_edges(
        _with_min_neighbour(edges).select(
            source_node.alias("node"), F.col("least").alias("other")
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("other", "node")).alias("leads_down", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.max("leads_down").alias("leads_down")
    )
    return degrees.where((F.col("leads_down") == 1) & (F.col("links") > 1)).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return (
        order_by_slices(edges, plan_slices(edges, ["node"], ["other"]))
        .add(least=group_min(F.col("other")))
        .result()
    )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("other")).distinct()
