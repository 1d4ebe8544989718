"""Marks snapshot: usable rows per candidate, roster completion and key audits.

A candidate may have no marks row, exact repeated rows (which count once) or
two or more different rows.  Differing rows cannot be resolved automatically, so
such a key is quarantined and treated as having no marks.  One aggregation per
key decides this: the minimum and maximum of the whole-row struct are equal
exactly when all of the key's rows are identical (NULL equals NULL).  It is a
partial aggregate, so a key with millions of copies still costs one row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.frames import sorted_to_join
from cohortrank.sources.tables import PART_COLUMNS, TIME_COLUMNS

MARK_COLUMNS = PART_COLUMNS + TIME_COLUMNS


def marks_by_key(marks: DataFrame) -> DataFrame:
    """One row per index_no of marks: ``rows``, ``conflicting`` and, when not
    conflicting, the key's marks columns."""
    row = F.struct(*[F.col(c) for c in MARK_COLUMNS])
    agg = marks.groupBy("index_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
    )
    conflicting = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return agg.select(
        "index_no", "rows", conflicting.alias("conflicting"),
        *[F.when(~conflicting, F.col(f"_lo.{c}")).alias(c) for c in MARK_COLUMNS],
    )


def usable_marks(marks: DataFrame, students: DataFrame | None = None) -> DataFrame:
    """One marks row per non-conflicting key; registered keys only when ``students`` is given."""
    usable = marks_by_key(marks).where(~F.col("conflicting")).select("index_no", *MARK_COLUMNS)
    if students is not None:
        usable = usable.join(sorted_to_join(students.select("index_no")), "index_no", "left_semi")
    return usable


def candidate_marks(students: DataFrame, marks: DataFrame) -> DataFrame:
    """Every students row with its marks status and usable marks.

    ``marks_status`` is 'usable', 'conflict', or NULL when marks has no row;
    marks columns are NULL unless the status is 'usable'.
    """
    keyed = marks_by_key(marks).select(
        "index_no",
        F.when(F.col("conflicting"), F.lit("conflict")).otherwise(F.lit("usable")).alias("marks_status"),
        *MARK_COLUMNS,
    )
    return students.join(keyed, "index_no", "left")


def complete_roster(students: DataFrame, marks: DataFrame) -> DataFrame:
    """One marks row for every candidate known to students or marks."""
    keyed = marks_by_key(marks)
    reg = students.select("index_no", F.lit(True).alias("_reg"))
    both = reg.join(keyed, "index_no", "full")
    return both.select(
        "index_no",
        F.coalesce(F.col("_reg"), F.lit(False)).alias("registered"),
        (F.col("conflicting").isNotNull() & ~F.col("conflicting")).alias("has_marks"),
        F.coalesce(F.col("conflicting"), F.lit(False)).alias("conflicting"),
        *PART_COLUMNS,
    )


def quarantine_marks(students: DataFrame, marks: DataFrame) -> DataFrame:
    """Per marks key with a problem: rows, distinct versions and the sorted reasons."""
    row = F.struct(*[F.col(c) for c in MARK_COLUMNS])
    out_of_range = F.greatest(*[
        F.coalesce((F.col(c) < 0) | (F.col(c) > 100), F.lit(False)) for c in PART_COLUMNS])
    per_key = marks.groupBy("index_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row).alias("versions"),
        F.max(out_of_range).alias("_oor"),
    )
    per_key = per_key.join(sorted_to_join(students.select("index_no", F.lit(True).alias("_reg"))), "index_no", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("versions") > 1, F.lit("conflict")),
        F.when(F.col("_reg").isNull(), F.lit("orphan")),
        F.when(F.col("_oor"), F.lit("out_of_range")),
        F.when(F.col("rows") > F.col("versions"), F.lit("repeat")),
    ))
    return (per_key.select("index_no", "rows", "versions", F.array_sort(reasons).alias("reasons"))
            .where(F.size("reasons") > 0))


def conflicting_marks(marks: DataFrame) -> DataFrame:
    """Per key with differing rows, each marks column whose values differ, with its value count."""
    row = F.struct(*[F.col(c) for c in MARK_COLUMNS])
    per_key = marks.groupBy("index_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"),
    ).where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("index_no", "rows")
    # Only conflicting keys reach the per-column count, which is a small set.
    sub = marks.join(per_key.select("index_no"), "index_no", "left_semi")
    stacked = sub.select(
        "index_no",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
            for c in MARK_COLUMNS])).alias("cv"))
    # NULL counts as a value of its own: count distinct over a struct keeps it.
    counts = stacked.groupBy("index_no", F.col("cv.column").alias("column")).agg(
        F.count_distinct(F.struct(F.col("cv.value"))).alias("n_values"))
    return (counts.where(F.col("n_values") > 1).join(per_key, "index_no")
            .select("index_no", "column", "n_values", "rows"))


def orphan_marks(students: DataFrame, marks: DataFrame) -> DataFrame:
    """Marks keys that no students row registers, with their marks and entry-time span."""
    orphans = marks.join(students.select("index_no"), "index_no", "left_anti")
    per_key_rows = orphans.groupBy("index_no").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = orphans.distinct()
    non_null_marks = sum(F.col(c).isNotNull().cast("long") for c in PART_COLUMNS)
    per_key = distinct_rows.groupBy("index_no").agg(
        F.sum(non_null_marks).alias("marks"),
        F.min(F.least(*[F.col(c) for c in TIME_COLUMNS])).alias("first_entry"),
        F.max(F.greatest(*[F.col(c) for c in TIME_COLUMNS])).alias("last_entry"),
    )
    return per_key_rows.join(per_key, "index_no").select(
        "index_no", "rows", F.col("marks").cast("bigint").alias("marks"), "first_entry", "last_entry")


def papers(marks: DataFrame) -> DataFrame:
    """Distinct marks rows stacked to one row per paper: index_no, slot, part, mark, entered_on."""
    items = [
        F.struct(F.lit(s).alias("slot"), F.lit(p).alias("part"),
                 F.col(f"subject{s}_part{p}").alias("mark"),
                 F.col(f"sub{s}_p{p}_datetime").alias("entered_on"))
        for s in (1, 2, 3) for p in (1, 2)
    ]
    return marks.distinct().select("index_no", F.inline(F.array(*items)))


def entry_time_audit(marks: DataFrame) -> DataFrame:
    """Papers whose mark and entry time disagree (one of them NULL)."""
    p = papers(marks)
    return p.where(F.col("mark").isNull() != F.col("entered_on").isNull()).select(
        "index_no", "slot", "part", "mark", "entered_on",
        F.when(F.col("mark").isNull(), F.lit("time_without_mark"))
        .otherwise(F.lit("mark_without_time")).alias("issue"))


def daily_entry_counts(marks: DataFrame) -> DataFrame:
    """Per entry day, slot and part: papers entered and how many of them hold a mark."""
    p = papers(marks).where(F.col("entered_on").isNotNull())
    return p.groupBy(F.to_date("entered_on").alias("day"), "slot", "part").agg(
        F.count(F.lit(1)).alias("papers"),
        F.count("mark").alias("with_mark"))
