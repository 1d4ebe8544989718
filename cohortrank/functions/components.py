"""Connected components of large graphs, in rounds that grow with the logarithm of their diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.frames import ensure_checkpoint_dir

#: Edges that one task can take at once (16 bytes each); a graph of fewer is not shuffled at all.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node of ``edges`` the smallest node that it is linked with: (node, component).

    Alternates two steps until no edge changes: each node's larger neighbours, then its smaller
    ones, are linked to the smallest node around it.  Both keep what is connected, and the number
    of rounds grows with the logarithm of the longest chain, without a limit.  Neighbourhoods are
    only ever reduced to their minimum and joined back, so a hub with many links never has to fit
    in one task.  Null ends and links of a node with itself are left out.  Each round is cut off
    with a checkpoint in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
           .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint())
    was = None
    while True:
        # The number of edges and the sum of their 64-bit hashes tell whether the set has changed.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if was == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        was = state
        now = now.coalesce(1) if state[0] <= EDGES_PER_TASK else now
        both = now.select(F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.*")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        # Every smaller neighbour but the smallest, and the node itself, is linked to the smallest.
        links = F.array(F.struct(F.when(F.col("v") != F.col("m"), F.col("v")).alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))
        now = larger.join(least, "u").select(F.explode(links).alias("e")).select("e.*").where("u is not null").distinct().checkpoint()
