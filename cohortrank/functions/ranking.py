"""Exact ranks and positions that do not put a whole partition in one task.

A plain ``rank().over(Window.partitionBy(stream).orderBy(...))`` sorts every
student of a stream in a single task.  These helpers compute the same numbers
in parallel:

1. Rows are aggregated to distinct scores per partition (a partial aggregate,
   so a score shared by millions of rows collapses map-side).
2. Distinct scores fall into fixed-width buckets.  The bucket totals are a small
   table (bounded by the score range times ``scale``) whose running sum gives
   the number of rows above each bucket.
3. A window per (partition, bucket) ranks the distinct scores inside a bucket.

Equal scores always share a bucket, so the result is exact, not approximate.
Positions (row numbers) add one more level: ties are split into blocks of
``block`` consecutive tie-break values, each block is numbered by its own
window, and block offsets come from another small running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrank.functions.frames import join_null_safe

_LIMIT = 4.0e18


def score_bucket(score: Column, scale: float) -> Column:
    """Monotone bucket number of a score; clamped so huge scores cannot overflow."""
    return F.floor(F.least(F.greatest(score * F.lit(float(scale)), F.lit(-_LIMIT)), F.lit(_LIMIT)))


def rank_distinct(ties: DataFrame, partition_cols: list[str], score: str, count_col: str,
                  out: str = "rank", scale: float = 1024.0) -> DataFrame:
    """Competition rank of pre-aggregated scores.

    ``ties`` holds distinct (partition_cols, score) with ``count_col`` rows each
    and no NULL score.  Returns (partition_cols, score, out) where ``out`` is 1
    plus the number of rows of the partition with a strictly greater score.
    """
    keys = [*partition_cols, score]
    ties = ties.select(*keys, F.col(count_col).alias("_ties"),
                       score_bucket(F.col(score), scale).alias("_bucket"))
    per_bucket = ties.groupBy(*partition_cols, "_bucket").agg(F.sum("_ties").alias("_in_bucket"))
    above = Window.partitionBy(*partition_cols).orderBy(F.desc("_bucket")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *partition_cols, "_bucket",
        F.coalesce(F.sum("_in_bucket").over(above), F.lit(0)).alias("_above"))
    inside = Window.partitionBy(*partition_cols, "_bucket").orderBy(F.desc(score)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = join_null_safe(ties, offsets, [*partition_cols, "_bucket"])
    return ranked.select(
        *keys,
        (F.lit(1) + F.col("_above") + F.coalesce(F.sum("_ties").over(inside), F.lit(0)))
        .cast("int").alias(out),
    )


def score_counts(df: DataFrame, keys: list[str], score: str, count_col: str = "_ties") -> DataFrame:
    """Distinct (keys, score) with their row counts, NULL scores left out (a partial aggregate)."""
    return df.where(F.col(score).isNotNull()).groupBy(*keys, score).agg(
        F.count(F.lit(1)).alias(count_col))


def competition_rank(df: DataFrame, partition_cols: list[str], score: str,
                     out: str = "rank", scale: float = 1024.0) -> DataFrame:
    """Distinct (partition_cols, score) with ``out`` = 1 + rows of the partition scoring higher.

    Rows whose score is NULL take no position.  NULL partition values form a
    group of their own.  Join the result back on (partition_cols, score).
    """
    return rank_distinct(score_counts(df, partition_cols, score), partition_cols, score, "_ties", out, scale)


def with_rank(df: DataFrame, partition_cols: list[str], score: str, out: str,
              scale: float = 1024.0) -> DataFrame:
    """``df`` with a competition rank column (NULL where the score is NULL)."""
    ranks = competition_rank(df, partition_cols, score, out, scale)
    return join_null_safe(df, ranks, [*partition_cols, score], "left")


def ordered_positions(df: DataFrame, partition_cols: list[str], score: str, tiebreak: str,
                      out: str = "position", scale: float = 1024.0, block: int = 65536) -> DataFrame:
    """Rows of ``df`` with a non-NULL score and their 1-based position in the order
    (score descending, tiebreak ascending) within the partition.

    ``tiebreak`` must be a non-NULL integral column, unique within a partition.
    No task sees more than ``block`` rows of one tie group.
    """
    scored = df.where(F.col(score).isNotNull()).withColumn(
        "_block", F.floor(F.col(tiebreak) / F.lit(block)))
    ranks = competition_rank(scored, partition_cols, score, "_rank", scale)
    blocks = scored.groupBy(*partition_cols, score, "_block").agg(F.count(F.lit(1)).alias("_in_block"))
    earlier = Window.partitionBy(*partition_cols, score).orderBy("_block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = blocks.select(
        *partition_cols, score, "_block",
        F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_before"))
    rows = join_null_safe(scored, ranks, [*partition_cols, score])
    rows = join_null_safe(rows, block_offsets, [*partition_cols, score, "_block"])
    within = Window.partitionBy(*partition_cols, score, "_block").orderBy(tiebreak)
    return rows.withColumn(
        out, (F.col("_rank") + F.col("_before") + F.row_number().over(within) - 1).cast("long")
    ).drop("_rank", "_before", "_block")


def ntile_of_position(position: Column, n: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based position among ``n`` rows, as SQL NTILE assigns it:
    sizes differ by at most one and the first ``n % tiles`` tiles hold the extra row."""
    q = F.floor(n / F.lit(tiles))
    r = n - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(
        position <= big, F.floor((position - 1) / (q + 1)) + 1
    ).otherwise(r + F.floor((position - big - 1) / q) + 1).cast("int")
