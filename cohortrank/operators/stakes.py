"""What the next better grade would take and bring, and candidates recovered by repairing names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import grade_by_marks, literal_map, lookup, stream_slot_subject, subject_total, trim_space
from cohortrank.functions.frames import join_null_safe
from cohortrank.functions.ranking import rank_distinct, score_counts
from cohortrank.operators.composite import SLOTS
from cohortrank.operators.scoring import zscore
from cohortrank.rules import GRADES, Rules


def next_grade(subject: Column, total: Column, rules: Rules) -> Column:
    """The next better grade and its minimum mark; NULL for a total that has the best grade."""
    expr = F
    for s in rules.subjects:
        steps = F
        for grade, minimum in zip(reversed(GRADES), reversed(s.minimums)):
            steps = steps.when(total < float(minimum), F.struct(F.lit(grade).alias("grade"), F.lit(float(minimum)).alias("minimum")))
        expr = expr.when(subject == s.name, steps)
    return expr


def next_grade_stakes(ranked: DataFrame, stats: dict[str, tuple[float | None, float | None]], rules: Rules) -> DataFrame:
    """Per graded subject below the best grade: the marks missing to the next one, and the island rank with them.

    ``ranked`` is ``with_ranks``.  The rank supposes that this one total changes and all else, the
    statistics included, stays.  Supposed scores are ranked together with the real ones, without
    counting themselves, so no score is compared with every other.
    """
    means = {k: F.lit(v[0]).cast("double") for k, v in stats.items()}
    sds = {k: F.lit(v[1]).cast("double") for k, v in stats.items()}
    totals = [subject_total(F.col(f"subject{n}_part1"), F.col(f"subject{n}_part2")).alias(f"total{n}") for n in SLOTS]
    subjects = [stream_slot_subject(F.col("subject_group_id"), n, rules).alias(f"sat{n}") for n in SLOTS]
    students = ranked.select("index_no", "stream", "island_rank", "zscore", *[f"subject{n}_z" for n in SLOTS], *subjects, *totals)
    slots = [F.struct(F.lit(n).alias("slot"), F.col(f"sat{n}").alias("subject"), F.col(f"total{n}").alias("total"),
                      next_grade(F.col(f"sat{n}"), F.col(f"total{n}"), rules).alias("next")) for n in SLOTS]
    rows = students.select("*", F.explode(F.array(*slots)).alias("s")).where("s.next is not null")
    rows = rows.withColumn("changed", zscore(F.col("s.next.minimum"), lookup(means, F.col("s.subject")), lookup(sds, F.col("s.subject"))))
    # Added in slot order, as the real composites are, so equal totals give equal scores.
    terms = [F.when(F.col("s.slot") == n, F.col("changed")).when(F.col(f"sat{n}").isNull(), 0.0).otherwise(F.col(f"subject{n}_z")) for n in SLOTS]
    used = sum(F.col(f"sat{n}").isNotNull().cast("int") for n in SLOTS)
    rows = rows.select("index_no", "stream", "island_rank", "s.subject", "s.total", "s.next",
                       F.when(F.col("island_rank").isNotNull(), ((terms[0] + terms[1]) + terms[2]) / used).alias("supposed"))
    # Whoever has a rank has every score, so each supposed score of theirs exists too.
    real = score_counts(ranked.where(F.col("island_rank").isNotNull()), ["stream"], "zscore", "n")
    asked = rows.where("island_rank is not null").select("stream", F.col("supposed").alias("zscore"), F.lit(0).cast("long").alias("n"))
    scores = real.unionByName(asked).groupBy("stream", "zscore").agg(F.sum("n").alias("n"))
    ranks = rank_distinct(scores, ["stream"], "zscore", "n", "next_rank").withColumnRenamed("zscore", "supposed")
    return join_null_safe(rows, ranks, ["stream", "supposed"], "left").select(
        "index_no", "subject", "total", grade_by_marks(F.col("subject"), F.col("total"), rules).alias("grade"),
        F.col("next.grade").alias("next_grade"), (F.col("next.minimum") - F.col("total")).alias("missing"), "island_rank", "next_rank")


def plain(name: Column) -> Column:
    return F.lower(trim_space(name))


def repaired_students(students: DataFrame, exam_districts: DataFrame, rules: Rules) -> DataFrame:
    """Students with stream and district names that differ from a known one only in case or outer spaces set to it.

    ``stored_stream`` and ``stored_district`` keep the names as they were.  If several known names
    fit, the smallest is taken.
    """
    streams: dict[str, str] = {}
    for s in sorted(rules.streams, key=lambda s: s.name, reverse=True):
        streams[s.name.strip().lower()] = s.name
    stream = F.col("subject_group_id")
    known = stream.isin([s.name for s in rules.streams])
    # One row per name; the list of districts doesn't grow with the cohort.
    districts = exam_districts.groupBy(plain(F.col("district")).alias("_plain")).agg(
        F.min("district").alias("_smallest"), F.collect_set("district").alias("_names"))
    district = F.col("district_ranking")
    joined = students.withColumn("_plain", plain(district)).join(F.broadcast(districts), "_plain", "left")
    fixed = {"subject_group_id": F.when(known, stream).otherwise(F.coalesce(F.try_element_at(literal_map(streams), plain(stream)), stream)),
             "district_ranking": F.when(F.array_contains("_names", district), district).otherwise(F.coalesce("_smallest", district))}
    return joined.select(*[fixed.get(c, F.col(c)).alias(c) for c in students.columns], stream.alias("stored_stream"), district.alias("stored_district"))


def recovered_candidates(ranked: DataFrame) -> DataFrame:
    """The final results of students with a repaired name, from a run over :func:`repaired_students`."""
    changed = ~F.col("stored_stream").eqNullSafe(F.col("stream")) | ~F.col("stored_district").eqNullSafe(F.col("district_ranking"))
    return ranked.where(F.col("has_result") & changed).select(
        "index_no", "stored_stream", "stream", "stored_district", F.col("district_ranking").alias("district"), "zscore",
        *[f"subject{n}{end}" for n in SLOTS for end in ("", "_result")], "island_rank", "district_rank")
