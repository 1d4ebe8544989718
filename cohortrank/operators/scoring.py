"""Subject scoring: cohorts, totals, statistics, z-scores and grades.

The central frame is *long*: one row per (student, subject) the student sits,
built by exploding a literal stream -> subjects map on each student row.  That
is a narrow operation, so building cohorts never shuffles.  Subject statistics
are one partial aggregate to at most one row per configured subject, which is
then broadcast back: its size is bounded by the rule set, not the data.

Moments are derived from counts and from decimal sums of ``x`` and ``x*x``, which are exact, so mean
and deviation do not depend on how rows were partitioned, and ranks built on them are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.functions.columns import (
    grade_by_marks, literal_column, integer_total, pick_slot, stream_subjects, subject_total,
)
from cohortrank.functions.ranking import ntile_of_position, ordered_positions
from cohortrank.operators.marks import candidate_marks, complete_roster
from cohortrank.rules import ABSENT, GRADES, Rules

STUDENT_COLUMNS = [
    "name", "subject_group_id", "medium", "district_id_ranking", "district_ranking",
    "centre_id", "school", "email", "telephone",
]


def subject_totals(students: DataFrame, marks: DataFrame, integer: bool = False) -> DataFrame:
    """Per candidate of the completed roster, the three slot totals."""
    roster = complete_roster(students, marks)
    total = integer_total if integer else subject_total
    return roster.select("index_no", *[
        total(F.col(f"subject{n}_part1"), F.col(f"subject{n}_part2")).alias(f"total{n}")
        for n in (1, 2, 3)])


def cohort_rows(candidates: DataFrame, rules: Rules, extra: list[str] | None = None) -> DataFrame:
    """Explode candidate rows (``candidate_marks``) to one row per subject sat.

    Keeps the student's columns, the slot's two parts, their entry times and
    the total.  Streams are matched exactly; other streams sit no subject.
    ``extra`` names further candidate columns to keep (for example all parts).
    """
    exploded = candidates.select(
        "*", F.explode(stream_subjects(F.col("subject_group_id"), rules)).alias("_sub"))
    slot = F.col("_sub.slot")
    return exploded.select(
        "index_no", *STUDENT_COLUMNS, "marks_status",
        F.col("_sub.subject").alias("subject"),
        slot.alias("slot"),
        pick_slot(slot, "subject{n}_part1").alias("part1"),
        pick_slot(slot, "subject{n}_part2").alias("part2"),
        pick_slot(slot, "sub{n}_p1_datetime").alias("entered1"),
        pick_slot(slot, "sub{n}_p2_datetime").alias("entered2"),
        *(extra or []),
    ).withColumn("total", subject_total(F.col("part1"), F.col("part2")))


def build_cohorts(students: DataFrame, marks: DataFrame, rules: Rules) -> DataFrame:
    return cohort_rows(candidate_marks(students, marks), rules)


def subject_cohorts(cohorts: DataFrame) -> DataFrame:
    return cohorts.select("index_no", "subject", "slot", "part1", "part2", "total")


def exact_sum(x: Column) -> Column:
    """The sum of numbers of up to six decimal places, the same whatever the order of the rows."""
    return F.sum(x.cast("decimal(18,6)")).cast("double")


def subject_stats(spark: SparkSession, cohorts: DataFrame, rules: Rules) -> DataFrame:
    """Per configured subject: n, mean and population deviation of non-NULL totals.

    sd = sqrt(avg(x^2) - mean^2), 0 when rounding makes the radicand negative;
    mean and sd are NULL when n = 0.  Every subject has a row.
    """
    t = F.col("total")
    sums = cohorts.groupBy("subject").agg(
        F.count(t).alias("n"), exact_sum(t).alias("_s"), exact_sum(t * t).alias("_ss"))
    subjects = literal_column(spark, "subject", rules.subject_names)
    joined = subjects.join(F.broadcast(sums), "subject", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    mean = F.when(n > 0, F.col("_s") / n)
    radicand = F.col("_ss") / n - mean * mean
    return joined.select(
        "subject", n.alias("n"), mean.alias("mean"),
        F.when(n > 0, F.sqrt(F.greatest(radicand, F.lit(0.0)))).alias("sd"))


def zscore(total: Column, mean: Column, sd: Column) -> Column:
    """(total - mean) / sd; NULL when any input is NULL or sd is 0."""
    return F.when(sd.isNotNull() & (sd != 0), (total - mean) / sd)


def with_subject_zscores(cohorts: DataFrame, stats: DataFrame, rules: Rules) -> DataFrame:
    """Cohort rows with ``zscore`` and ``grade``; stats is one row per subject, so it is broadcast."""
    s = stats.select("subject", F.col("mean").alias("_mean"), F.col("sd").alias("_sd"))
    out = cohorts.join(F.broadcast(s), "subject", "left")
    return out.withColumn("zscore", zscore(F.col("total"), F.col("_mean"), F.col("_sd"))) \
        .withColumn("grade", grade_by_marks(F.col("subject"), F.col("total"), rules)) \
        .drop("_mean", "_sd")


def grade_by_percentile(cohorts: DataFrame, rules: Rules) -> DataFrame:
    """Curve grades: NTILE(100) of totals (descending, ties by index_no) mapped
    to grades by cumulative quotas; NULL totals get tile NULL and 'AB'."""
    graded = ordered_positions(cohorts, ["subject"], "total", "index_no", "position")
    sizes = graded.groupBy("subject").agg(F.count(F.lit(1)).alias("_n"))
    tiled = graded.join(sizes, "subject").withColumn(
        "tile", ntile_of_position(F.col("position"), F.col("_n"), 100))
    grade = None
    for g, cut in zip(GRADES, [int(q) for q in rules.cumulative_quotas()]):
        cond = F.col("tile") <= cut
        grade = F.when(cond, g) if grade is None else grade.when(cond, g)
    grade = grade.otherwise(GRADES[len(rules.curve_quotas)])
    tiled = tiled.select("index_no", "subject", "tile", grade.alias("grade"))
    return cohorts.select("index_no", "subject", "total").join(
        tiled, ["index_no", "subject"], "left").select(
        "index_no", "subject", "total", "tile",
        F.coalesce(F.col("grade"), F.lit(ABSENT)).alias("grade"))
