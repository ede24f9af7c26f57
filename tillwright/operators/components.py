"""Connected components using the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations is
logarithmic in the path length, and the edge count never grows. Each step is a per-node minimum and a `lookup_join`,
so the edges of a high-degree node are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.joins import lookup_join
from tillwright.storage import checkpoint


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return joined_df.select(
        child.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure: those with a smaller neighbour and a degree above 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high AND links > 1").select("node")


def _flag_unconverged(edges: DataFrame) -> DataFrame:
    """Add `tangled`: null if the edge's component is already a star, and true otherwise."""
    incident_edges = lookup_join(
        edges, _unconverged_nodes(edges).toDF("high"), ["high"], "semi"
    )
    flagged_nodes = incident_edges.select(
        F.explode(F.array("high", "low")).alias("low"), F.lit(True).alias("tangled")
    ).distinct()
    return lookup_join(edges, flagged_nodes, ["low"])


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` with its `root`, the smallest node in its component.

    Root nodes themselves are omitted. Most components are already stars and are excluded from the iterations.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = (
        edge_list.filter(src != dst)
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    edges = checkpoint(_flag_unconverged(checkpoint(edges)))
    star_edges, active_edges = (
        edges.filter(condition).drop("tangled")
        for condition in ("tangled IS NULL", "tangled")
    )
    while not _unconverged_nodes(active_edges).isEmpty():
        active_edges = checkpoint(_small_star(_large_star(active_edges)))
    return star_edges.union(active_edges).toDF("node", "root")
