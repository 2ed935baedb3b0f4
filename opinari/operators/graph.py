"""Connected components of large graphs, and the reviewer communities built on them.

Every round replaces each vertex's edges by edges to the smallest vertex it
can see (first for its larger neighbours, then for its smaller ones). Paths
shorten by a constant factor each round, so a long chain takes a number of
rounds that grows with the logarithm of its length. The loop ends when every
vertex points straight at the smallest one of its component; it has no other
limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For rows (hub, node): edges from each node, and from the hub, to the hub's smallest vertex.

    The smallest vertices are written before the join, so a hub with very many
    neighbours is split over tasks.
    """
    least = stored(pairs.groupBy("hub").agg(F.min("node").alias("low"))
                   .select("hub", F.least("hub", "low").alias("low")), "smallest")
    return pairs.join(least, "hub").select("hub", "node", "low")


def _settled(edges: DataFrame) -> bool:
    """Whether every vertex has one edge at most and points at a vertex that has none."""
    ends = (edges.select(F.col("hub").alias("vertex"), F.lit(1).alias("leaving"), F.lit(0).alias("arriving"))
            .unionByName(edges.select(F.col("node").alias("vertex"), F.lit(0).alias("leaving"), F.lit(1).alias("arriving")))
            .groupBy("vertex").agg(F.sum("leaving").alias("leaving"), F.max("arriving").alias("arriving")))
    return not ends.agg(F.max(F.col("leaving") + F.when(F.col("leaving") > 0, F.col("arriving")).otherwise(0)) > 1).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from every node that has an edge.

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats and self-loops allowed; rows with a null end are ignored.
    """
    a, b = edges.columns
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    loops = ends.where("a = b").select("a").distinct()
    current = stored(ends.where("a <> b").select(F.greatest("a", "b").alias("hub"), F.least("a", "b").alias("node"))
                     .distinct(), "edges")
    while not _settled(current):
        both = current.unionByName(current.select(F.col("node").alias("hub"), F.col("hub").alias("node")))
        large = (_to_smallest(both).where("node > hub")
                 .select(F.col("node").alias("hub"), F.col("low").alias("node")).distinct())
        low = _to_smallest(stored(large, "edges"))
        small = (low.where("node <> low").select(F.col("node").alias("hub"), F.col("low").alias("node"))
                 .unionByName(low.select("hub", F.col("low").alias("node"))).distinct())
        current = stored(small, "edges")
    joined = current.select(F.col("hub").alias("node"), F.col("node").alias("component"))
    roots = joined.select(F.col("component").alias("node"), "component")
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return joined.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def reviewer_components(edges: DataFrame) -> DataFrame:
    """username, component (smallest listing id), component_users, component_listings.

    ``edges`` has columns ``username`` and ``listing``, both non-null. Listings
    sort before reviewers, so the smallest vertex of a component is a listing.
    """
    vertex = connected_components(edges.select(F.concat(F.lit("l"), "listing").alias("listing"),
                                               F.concat(F.lit("u"), "username").alias("username")))
    named = stored(vertex.select(F.col("node").startswith("u").alias("is_user"), F.expr("substr(node, 2)").alias("name"),
                                 F.expr("substr(component, 2)").alias("component")), "communities")
    sizes = stored(named.groupBy("component").agg(F.count_if("is_user").alias("component_users"),
                                                  F.count_if(~F.col("is_user")).alias("component_listings")), "sizes")
    return (named.where("is_user").join(sizes, "component")
            .select(F.col("name").alias("username"), "component", "component_users", "component_listings"))
