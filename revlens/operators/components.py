"""Connected components by alternating large-star and small-star steps.

The method of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014): every step is a group-by-minimum and a join over the
edge table, so no vertex's neighbourhood is ever gathered in one place and
the number of rounds grows with the logarithm of the component size.  The
edge table is written anew every round, which cuts the lineage and lets a
lost executor resume from the last round; the round before is deleted.

Vertices are strings, compared by code point, or numbers; each component is
labelled by its smallest vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.rewritten import RewrittenTable

#: Safety bound on rounds; the method needs about log2 of the largest
#: component's size, so reaching it means something is wrong.
MAX_ROUNDS = 200


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a vertex to the smallest vertex of
    that vertex's closed neighbourhood."""
    both = _both_ways(edges)
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(smallest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = (down.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .where(F.col("u") != F.col("v")))
    centres = smallest.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centres).distinct()


def _settled(edges: DataFrame) -> bool:
    """True when every edge points from a vertex to its component's smallest
    vertex.  After a small-star step every edge points from a larger vertex
    to a smaller one, so that holds when every vertex has a single target
    and no target is itself the source of an edge."""
    targets = edges.groupBy(F.col("u").alias("t")).agg(F.min("v").alias("low"), F.max("v").alias("high"))
    chained = edges.select(F.col("v").alias("t")).distinct().join(targets.select("t"), "t")
    return (targets.where(F.col("low") != F.col("high")).select("t")
            .unionByName(chained).limit(1).count() == 0)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every row of ``vertices`` (column ``vertex``)
    given undirected ``edges`` (columns ``u, v``)."""
    table = RewrittenTable(edges.sparkSession, "component-edges")
    current = table.replace(edges.where(F.col("u") != F.col("v"))
                            .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    for _ in range(MAX_ROUNDS):
        current = table.replace(small_star(large_star(current)))
        if _settled(current):
            break
    else:
        raise RuntimeError("connected components did not settle")
    labels = current.select(F.col("u").alias("vertex"), F.col("v").alias("label"))
    return (vertices.select("vertex").distinct().join(labels, "vertex", "left")
            .groupBy("vertex").agg(F.min(F.coalesce("label", "vertex")).alias("component"))
            .select("vertex", F.least("vertex", "component").alias("component")))
