"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import salted_join
from tillhouse.operators.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum ID in its component.

    Root nodes are omitted. The steps need no adjacency lists and never increase the edge count, and the number of steps
    is logarithmic in component size. Each step is materialized to shared storage before the next begins.
    """
    directed_edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    )
    edges_df = materialize(directed_edges_df.filter("node <> root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df))).distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has an outgoing edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    role_counts_df = endpoints_df.groupBy("id").agg(
        (F.sum("points") + 1 - F.min("points")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Point every node to the minimum ID among its root and that root's neighbours."""
    min_roots_df = edges_df.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined_df = salted_join(
        edges_df.withColumnRenamed("root", "via"), min_roots_df, ["via"], "left"
    )
    return joined_df.select("node", F.coalesce("least", "via").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Point every node, and all its other roots, to its minimum root."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return salted_join(edges_df, min_roots_df, ["node"]).select(
        source_node.alias("node"), F.col("least").alias("root")
    )
