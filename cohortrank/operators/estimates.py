"""Approximate and sampled views of the cohort for very large runs.

* Percentile cut-offs and approximate ranks use ``percentile_approx`` (a
  mergeable quantile sketch computed with partial aggregation), so they need
  no sort of the cohort and no shuffle of student rows.
* The audit sample ranks a seeded hash per centre with the parallel position
  helper, so a centre holding a large share of candidates is not one task.
* The boundary search reads a per-subject histogram of whole marks (at most
  ~100 rows per subject).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrank.functions.columns import literal_column
from cohortrank.functions.ranking import ordered_positions
from cohortrank.rules import GRADES, Rules

CURVE_POINTS = (0.31, 0.63, 0.85, 0.95)


def approx_percentile_cutoffs(spark: SparkSession, cohorts: DataFrame, rules: Rules,
                              points=CURVE_POINTS, accuracy: int = 10000) -> DataFrame:
    qs = [float(q) for q in points]
    agg = cohorts.groupBy("subject").agg(
        F.count("total").alias("n"),
        F.percentile_approx("total", qs, accuracy).alias("_v"))
    subjects = literal_column(spark, "subject", rules.subject_names)
    grid = subjects.select("subject", F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"))
    out = grid.join(F.broadcast(agg), "subject", "left")
    return out.select("subject", "q", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.when(F.col("n") > 0, F.col("_v")[F.col("_i")]).alias("total_at"))


def approx_island_rank(ranked: DataFrame, rules: Rules, points: int = 400, accuracy: int = 10000) -> DataFrame:
    """Approximate island rank from per-stream quantile boundaries.

    A score equal to a boundary gets its exact rank; a score strictly between
    two boundaries gets 1 + the rows at or above the upper boundary, which is
    off by at most the rows of that open interval (about n / points).
    """
    rows = ranked.where(F.col("stream").isin(rules.ranked_streams))
    scored = rows.where(F.col("zscore").isNotNull())
    qs = [i / points for i in range(1, points + 1)]
    bounds = scored.groupBy("stream").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("zscore", qs, accuracy))).alias("_b"))
    # Coarse buckets over the boundary range, about 2 * points + 1 per stream: each
    # holds the number of boundaries below it and the few boundaries inside it, so a
    # row compares its score with ~2 boundaries instead of all of them.
    span = F.greatest(F.element_at("_b", -1) - F.element_at("_b", 1), F.lit(1e-300))
    bounds = bounds.select("stream", "_b", F.size("_b").alias("_m"),
                           (F.lit(2.0 * points) / span).alias("_scale"))
    bounds = bounds.select("*", F.floor(F.element_at("_b", 1) * F.col("_scale")).alias("_cb_lo"),
                           F.floor(F.element_at("_b", -1) * F.col("_scale")).alias("_cb_hi"))
    grid = bounds.select("stream", "_b", "_scale", F.explode(F.sequence("_cb_lo", "_cb_hi")).alias("_cb"))
    grid = grid.select(
        "stream", "_cb",
        F.size(F.filter("_b", lambda b: F.floor(b * F.col("_scale")) < F.col("_cb"))).alias("_below"),
        F.filter("_b", lambda b: F.floor(b * F.col("_scale")) == F.col("_cb")).alias("_inside"))
    # ``bounds`` has one row per ranked stream and ``grid`` ~2 * points + 1 rows per
    # stream, both bounded by parameters, so both are broadcast.
    cb = F.least(F.greatest(F.floor(F.col("zscore") * F.col("_scale")), F.col("_cb_lo")), F.col("_cb_hi"))
    located = scored.join(F.broadcast(bounds.drop("_b")), "stream").withColumn("_cb", cb) \
        .join(F.broadcast(grid), ["stream", "_cb"])
    at_most = F.col("_below") + F.size(F.filter("_inside", lambda b: b <= F.col("zscore")))
    keyed = located.select(
        "index_no", "stream", "zscore",
        (F.col("_m") - at_most).alias("_k"),
        F.array_contains("_inside", F.col("zscore")).alias("_point"))
    counts = keyed.groupBy("stream", "_k", "_point").agg(F.count(F.lit(1)).alias("_c"))
    by_k = Window.partitionBy("stream").orderBy("_k").rangeBetween(Window.unboundedPreceding, -1)
    same_k_open = Window.partitionBy("stream", "_k")
    approx = counts.select(
        "stream", "_k", "_point",
        (F.lit(1) + F.coalesce(F.sum("_c").over(by_k), F.lit(0))
         + F.when(F.col("_point"), F.coalesce(
             F.sum(F.when(~F.col("_point"), F.col("_c"))).over(same_k_open), F.lit(0))).otherwise(F.lit(0)))
        .cast("int").alias("approx_rank"))
    # At most 2 * points + 1 rows per stream.
    out = keyed.join(F.broadcast(approx), ["stream", "_k", "_point"]).select("index_no", "stream", "approx_rank")
    unranked = rows.where(F.col("zscore").isNull()).select(
        "index_no", "stream", F.lit(None).cast("int").alias("approx_rank"))
    return out.unionByName(unranked)


def audit_sample(candidates: DataFrame, seed: int = 20261016, share: float = 0.01) -> DataFrame:
    """Per centre, ceil(share * m) of its m candidates with usable marks, uniformly
    without replacement: the smallest seeded hashes win."""
    pool = candidates.where(F.col("centre_id").isNotNull() & (F.col("marks_status") == "usable")) \
        .select("index_no", "centre_id",
                (F.xxhash64(F.lit(seed), F.col("index_no")).cast("double") / F.lit(-9.223372036854775808e18))
                .alias("_u"))
    placed = ordered_positions(pool, ["centre_id"], "_u", "index_no", "_pos")
    sizes = pool.groupBy("centre_id").agg(F.count(F.lit(1)).alias("_m"))
    chosen = placed.join(sizes, "centre_id").where(F.col("_pos") <= F.ceil(F.col("_m") * F.lit(share)))
    return chosen.select("index_no", "centre_id")


def grade_boundary_search(spark: SparkSession, cohorts: DataFrame, rules: Rules,
                          low: int = 0, high: int = 101) -> DataFrame:
    """Per subject and grade, the smallest whole mark m in [low, high] whose count
    of totals >= m fits the cumulative quota, and the share it gives."""
    t = F.col("total")
    # Totals >= m for whole m are exactly those with floor(total) >= m.
    bucket = F.least(F.greatest(F.floor(t), F.lit(low - 1)), F.lit(high + 1)).cast("int")
    hist = cohorts.where(t.isNotNull()).groupBy("subject", bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    subjects = literal_column(spark, "subject", rules.subject_names)
    grid = subjects.select("subject", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("m"))
    ge = grid.join(hist, "subject", "left").where(F.col("_b") >= F.col("m")) \
        .groupBy("subject", "m").agg(F.sum("_c").alias("_ge"))
    n = hist.groupBy("subject").agg(F.sum("_c").alias("n"))
    counts = grid.join(ge, ["subject", "m"], "left").join(n, "subject", "left").select(
        "subject", "m", F.coalesce(F.col("_ge"), F.lit(0)).alias("_ge"), F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    quotas = F.array(*[F.struct(F.lit(g).alias("grade"), F.lit(q).alias("quota"))
                       for g, q in zip(GRADES, rules.cumulative_quotas())])
    per_grade = counts.select("*", F.explode(quotas).alias("_q"))
    fits = per_grade.where((F.col("n") > 0) & (F.col("_ge") <= F.col("_q.quota") * F.col("n") / 100))
    best = fits.groupBy("subject", F.col("_q.grade").alias("grade")).agg(
        F.min(F.struct("m", "_ge", "n")).alias("_best"))
    keys = subjects.select("subject", F.explode(F.array(*[F.lit(g) for g in GRADES[:len(rules.curve_quotas)]]))
                           .alias("grade"))
    out = keys.join(best, ["subject", "grade"], "left")
    return out.select("subject", "grade", F.col("_best.m").cast("int").alias("cutoff"),
                      (F.col("_best._ge") / F.col("_best.n")).alias("share"))
