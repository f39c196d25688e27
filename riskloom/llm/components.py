"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import find_skewed_keys, join_salted
from riskloom.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``high`` > ``low``) to its ``root``, the smallest node in its component.

    Each iteration is materialized, so executor loss recomputes at most one. To handle skew, edges of high-degree
    nodes are pre-aggregated before shuffles and salted in joins.
    """
    node, neighbour, high, low = (
        F.col(name) for name in ("node", "other", "high", "low")
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        adjacency_df = edges_df.select(
            F.stack(F.lit(2), high, low, low, high).alias("node", "other")
        )
        has_converged = (F.min(neighbour) > node) | (F.count("*") == 1)
        nodes_df = materialize(
            adjacency_df.groupBy(node).agg(
                F.least(node, F.min(neighbour)).alias("root"),
                has_converged.alias("settled"),
            )
        )
        if nodes_df.filter(~F.col("settled")).isEmpty():
            return nodes_df.select("node", "root")
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        joined_df = join_salted(
            edges_df,
            nodes_df.select(node.alias("low"), "root"),
            "low",
            find_skewed_keys(edges_df, "low"),
            high,
        )
        large_star_df = joined_df.select(high, F.col("root").alias("low")).distinct()
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbour = F.min(low).over(Window.partitionBy(high))
        edges_df = large_star_df.select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
