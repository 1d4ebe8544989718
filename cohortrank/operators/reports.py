"""Report frames: mark sheets, result lists, top-k lists, rosters and summaries.

Each report is one DataFrame holding all of its groups (subject, part, stream,
district ...).  Filters on report groups are applied after statistics and ranks
are computed, so they never change the population being scored.  ``*_ORDER``
constants give the row order each report is printed in; exports sort within
the output groups instead of sorting globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrank.functions.columns import slug, trim_space
from cohortrank.functions.frames import sorted_to_join
from cohortrank.functions.ranking import competition_rank
from cohortrank.rules import ABSENT, Rules

def sort_columns(spec) -> list[Column]:
    """Columns of an order spec: names, or (name, direction) with a Column method name."""
    out = []
    for item in spec:
        if isinstance(item, str):
            out.append(F.col(item).asc())
        else:
            name, how = item
            out.append(getattr(F.col(name), how)())
    return out


SLOT_RESULT_COLUMNS = ["subject1", "subject1_result", "subject2", "subject2_result",
                       "subject3", "subject3_result"]


def report_districts(exam_districts: DataFrame) -> DataFrame:
    """Distinct district names shown in reports: telephone neither NULL nor 'NO'."""
    return exam_districts.where(F.col("telephone").isNotNull() & (F.col("telephone") != "NO")) \
        .select("district").distinct()


def stacked_parts(cohorts: DataFrame, rules: Rules) -> DataFrame:
    """Cohort rows stacked to one row per part: ``part`` ('part1'/'part2'), ``mark``, ``entered_on``."""
    items = [
        F.struct(F.lit(rules.parts[0]).alias("part"), F.col("part1").alias("mark"),
                 F.col("entered1").alias("entered_on")),
        F.struct(F.lit(rules.parts[1]).alias("part"), F.col("part2").alias("mark"),
                 F.col("entered2").alias("entered_on")),
    ]
    return cohorts.select("*", F.inline(F.array(*items)))


PART_MARKS_ORDER = ("subject", "part", ("mark", "desc"), "index_no")


def part_marks(cohorts: DataFrame, rules: Rules) -> DataFrame:
    """Cohort-wide part mark sheets: marks within 0-100 only."""
    s = stacked_parts(cohorts, rules)
    return s.where(F.col("mark").between(0, 100)).select(
        "subject", "part", "name", F.col("subject_group_id").alias("stream"), "index_no", "mark")


CENTRE_MARKS_ORDER = ("subject", "part", "centre_id", ("entered_on", "asc_nulls_first"), "index_no")


def centre_marks(cohorts: DataFrame, exam_centres: DataFrame, exam_districts: DataFrame,
                 rules: Rules, first_centre: int = 1, last_centre: int = 69) -> DataFrame:
    """Per subject, part and centre in the id range, every usable mark with centre and district.

    The district is the centre's (by its district_id), not the student's.
    Marks are not range-checked; candidates without a usable marks row are left out.
    """
    rows = cohorts.where((F.col("marks_status") == "usable")
                         & F.col("centre_id").between(first_centre, last_centre))
    s = stacked_parts(rows, rules)
    centres = exam_centres.select("centre_id", "centre_name", F.col("district_id").alias("_district_id"))
    districts = exam_districts.select(F.col("district_id").alias("_district_id"), "district").distinct()
    return s.join(centres, "centre_id").join(districts, "_district_id").select(
        "subject", "part", "centre_id", "index_no", "name", "mark", "centre_name", "district",
        "entered_on")


MARKS_SHEET_ORDER = ("subject", ("total", "desc"), "index_no")


def marks_sheet(cohorts: DataFrame) -> DataFrame:
    return cohorts.where(F.col("total").isNotNull()).select(
        "subject", "name", "index_no", "part1", "part2", "total")


RANKED_MARKS_SHEET_ORDER = (("total", "desc"), "index_no")


def ranked_marks_sheet(cohorts: DataFrame, final: DataFrame, subject: str = "maths") -> DataFrame:
    sheet = marks_sheet(cohorts).where(F.col("subject") == subject)
    return sheet.join(sorted_to_join(final.select("index_no", "district_rank", "island_rank")), "index_no").select(
        "name", "index_no", "part1", "part2", "total", "district_rank", "island_rank")


def _subjects(rows: DataFrame, rules: Rules) -> DataFrame:
    """One row per configured subject, whether or not it has data."""
    names = F.array(*[F.lit(s) for s in rules.subject_names])
    return rows.sparkSession.range(1).select(F.explode(names).alias("subject"))


def grade_summary(zscores: DataFrame, exam_districts: DataFrame, rules: Rules,
                  grand_total: str = "_Grand_Total") -> DataFrame:
    """Per subject and report district, grade counts, graded students and two media.

    District rows exist for every report district (zeros when empty); the
    grand-total row counts every cohort member, hidden and unknown districts
    included, so it can exceed the sum of the district rows.
    """
    g = F.col("grade")
    graded = g != ABSENT
    counts = [F.count_if(g == x).alias(x.lower()) for x in ("A", "B", "C", "S", "W")]
    counts.append(F.count_if(graded).alias("total"))
    counts += [F.count_if(graded & (F.col("medium") == m)).alias(m) for m in rules.media_counted]
    per_district = zscores.groupBy("subject", F.col("district_ranking").alias("district")).agg(*counts)
    grid = report_districts(exam_districts).select(
        F.explode(F.array(*[F.lit(s) for s in rules.subject_names])).alias("subject"), "district")
    names = ["a", "b", "c", "s", "w", "total", *rules.media_counted]
    rows = grid.join(per_district, ["subject", "district"], "left").select(
        "subject", "district", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    totals = zscores.groupBy("subject").agg(*counts).select(
        "subject", F.lit(grand_total).alias("district"), *[F.col(c).cast("bigint") for c in names])
    all_subjects = _subjects(zscores, rules)
    totals = all_subjects.join(totals, "subject", "left").select(
        "subject", F.lit(grand_total).alias("district"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    return rows.unionByName(totals)


DISTRICT_RESULTS_ORDER = ("stream", "district", ("island_rank", "asc_nulls_last"), "index_no")


def district_results(ranked: DataFrame, exam_districts: DataFrame, rules: Rules) -> DataFrame:
    rows = ranked.where(F.col("has_result") & F.col("stream").isin(rules.ranked_streams))
    rows = rows.join(report_districts(exam_districts).withColumnRenamed("district", "district_ranking"),
                     "district_ranking", "left_semi")
    return rows.select("stream", F.col("district_ranking").alias("district"), "name", "index_no",
                       *SLOT_RESULT_COLUMNS, "island_rank", "district_rank")


TOP_ISLAND_ORDER = ("stream", "island_rank", "index_no")


def best_ranked(composites: DataFrame, rank: str, k: int) -> DataFrame:
    """The students of each stream with a rank of at most k, boundary ties included.

    The filter on the rank lets Spark drop lower scores in each task, before they are shuffled.
    """
    order = Window.partitionBy("stream").orderBy(F.desc("zscore"))
    return composites.where("zscore is not null").withColumn(rank, F.rank().over(order)).where(F.col(rank) <= k)


def top_island(composites: DataFrame, rules: Rules, k: int = 20, streams: list[str] | None = None) -> DataFrame:
    """Everyone with island rank at most k."""
    rows = best_ranked(composites.where(F.col("stream").isin(streams or rules.ranked_streams)), "island_rank", k)
    return rows.select("name", "index_no", "stream", *SLOT_RESULT_COLUMNS, "island_rank",
                       F.col("district_ranking").alias("district"))


TOP_DISTRICT_ORDER = ("stream", "district_rank", "index_no")


def top_district(composites: DataFrame, k: int = 25, district_id: int = 5,
                 streams: tuple[str, ...] = ("MATHS", "BIO")) -> DataFrame:
    """Everyone with district rank at most k in one district, with their island rank.

    Only students from the lowest listed score of a stream up can change those island ranks.
    """
    rows = composites.where(F.col("stream").isin(list(streams))).drop("island_rank", "district_rank")
    best = best_ranked(rows.where(F.col("district_id_ranking") == district_id), "district_rank", k)
    lowest = best.groupBy("stream").agg(F.min("zscore").alias("lowest"))
    above = rows.join(F.broadcast(lowest), "stream").where("zscore >= lowest")
    return best.join(competition_rank(above, ["stream"], "zscore", "island_rank"), ["stream", "zscore"]).select(
        "index_no", "name", "medium", "stream", "district_rank", "island_rank")


def student_roster(students: DataFrame, exam_districts: DataFrame, rules: Rules) -> DataFrame:
    rows = students.where(F.col("subject_group_id").isin(rules.final_streams))
    rows = rows.join(report_districts(exam_districts).withColumnRenamed("district", "district_ranking"),
                     "district_ranking", "left_semi")
    return rows.select("index_no", "name", "school", "email", "district_ranking",
                       F.col("subject_group_id").alias("stream"), "telephone")


def centre_slugs(exam_centres: DataFrame, exam_districts: DataFrame) -> DataFrame:
    """File-name slug per centre, its district folder name and whether two centres
    of one district would write the same file."""
    names = exam_districts.groupBy("district_id").agg(F.min("district").alias("_district"))
    c = exam_centres.withColumn("slug", slug(F.col("centre_name")))
    per = c.where(F.col("slug").isNotNull() & F.col("district_id").isNotNull()) \
        .groupBy("district_id", "slug").agg(F.count(F.lit(1)).alias("_same"))
    out = c.join(names, "district_id", "left").join(per, ["district_id", "slug"], "left")
    return out.select("centre_id", "centre_name", F.lower(F.col("_district")).alias("district"), "slug",
                      F.coalesce(F.col("_same") > 1, F.lit(False)).alias("shared"))


def result_slips(ranked: DataFrame) -> DataFrame:
    """One result line per registered candidate; NULL results outside the final streams."""
    res = F.col("has_result")

    def keep(c: str) -> Column:
        return F.when(res, F.col(c)).alias(c)

    cols = []
    for n in (1, 2, 3):
        cols += [keep(f"subject{n}"), keep(f"subject{n}_total"), keep(f"subject{n}_result")]
    return ranked.select("index_no", "name", F.col("subject_group_id").alias("stream"),
                         res.alias("has_result"), *cols, keep("zscore"), keep("island_rank"),
                         keep("district_rank"))


def district_toppers(ranked: DataFrame, rules: Rules) -> DataFrame:
    rows = ranked.where(F.col("stream").isin(rules.ranked_streams) & (F.col("district_rank") == 1))
    return rows.select("index_no", "stream", "district_id_ranking", "name", "zscore", "island_rank")


def stream_counts(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("district_id_ranking", F.col("subject_group_id").alias("stream")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("marks_status") == "usable").alias("with_marks"),
        F.count("zscore").alias("with_zscore"),
        F.count("island_rank").alias("ranked"))


def grade_combinations(final: DataFrame) -> DataFrame:
    combo = F.concat_ws("-", "subject1_result", "subject2_result", "subject3_result")
    return final.groupBy("stream", combo.alias("combination")).agg(F.count(F.lit(1)).alias("students"))


def grade_summary_by_medium(zscores: DataFrame) -> DataFrame:
    g = F.col("grade")
    return zscores.groupBy("subject", "medium").agg(
        *[F.count_if(g == x).alias(x.lower()) for x in ("A", "B", "C", "S", "W", ABSENT)],
        F.count_if(g != ABSENT).alias("total"))


def population_moments(x: Column) -> list[Column]:
    return [F.count(x).alias("n"), F.sum(x).alias("_s"), F.sum(x * x).alias("_ss")]


def mean_and_sd() -> list[Column]:
    n = F.col("n")
    mean = F.when(n > 0, F.col("_s") / n)
    return [mean.alias("mean"),
            F.when(n > 0, F.sqrt(F.greatest(F.col("_ss") / n - mean * mean, F.lit(0.0)))).alias("sd")]


def stream_subject_stats(cohorts: DataFrame) -> DataFrame:
    t = F.col("total")
    agg = cohorts.groupBy("subject", F.col("subject_group_id").alias("stream")).agg(
        *population_moments(t), F.count_if(t.isNull()).alias("absent"))
    return agg.select("subject", "stream", "n", "absent", *mean_and_sd())


def district_subject_means(zscores: DataFrame) -> DataFrame:
    return zscores.groupBy("subject", "district_id_ranking").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("total").alias("n"),
        F.avg("total").alias("mean_total"),
        F.avg("zscore").alias("mean_zscore"),
        (F.count_if(F.col("grade") == "A") / F.count(F.lit(1))).alias("share_a"))


def rank_ties(ranked: DataFrame, rules: Rules) -> DataFrame:
    rows = ranked.where(F.col("stream").isin(rules.ranked_streams) & F.col("island_rank").isNotNull())
    ties = rows.groupBy("stream", "island_rank").agg(
        F.count(F.lit(1)).alias("students"), F.min("zscore").alias("zscore"))
    return ties.where(F.col("students") >= 2).select(
        "stream", "island_rank", "students", "zscore",
        (F.col("island_rank") + F.col("students")).cast("int").alias("next_rank"))


def centre_summary(ranked: DataFrame, exam_centres: DataFrame) -> DataFrame:
    per = ranked.groupBy("centre_id").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("marks_status") == "usable").alias("with_marks"),
        F.count("zscore").alias("with_zscore"),
        F.avg("zscore").alias("mean_zscore"))
    centres = exam_centres.select("centre_id", "centre_name", "district_id")
    return per.join(centres, "centre_id", "left").select(
        "centre_id", "centre_name", "district_id", "registered", "with_marks", "with_zscore", "mean_zscore")


def school_summary(ranked: DataFrame) -> DataFrame:
    res = F.col("has_result")
    a_grades = sum(F.coalesce((F.col(f"subject{n}_result") == "A").cast("long"), F.lit(0)) for n in (1, 2, 3))
    return ranked.groupBy("school").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(res).alias("with_result"),
        F.avg(F.when(res, F.col("zscore"))).alias("mean_zscore"),
        F.min(F.when(res, F.col("island_rank"))).alias("best_island_rank"),
        F.sum(F.when(res, a_grades).otherwise(F.lit(0))).cast("bigint").alias("a_grades"))


def part_correlation(cohorts: DataFrame, rules: Rules) -> DataFrame:
    p1, p2 = F.col("part1"), F.col("part2")
    rows = cohorts.where(p1.between(0, 100) & p2.between(0, 100))
    agg = rows.groupBy("subject").agg(
        F.count(F.lit(1)).alias("n"), F.avg(p1).alias("mean1"), F.avg(p2).alias("mean2"),
        F.avg(p2 - p1).alias("mean_gap"), F.corr(p1, p2).alias("_corr"),
        F.var_pop(p1).alias("_v1"), F.var_pop(p2).alias("_v2"))
    ok = (F.col("n") >= 2) & (F.col("_v1") > 0) & (F.col("_v2") > 0) & ~F.isnan(F.col("_corr"))
    return _subjects(cohorts, rules).join(agg, "subject", "left").select(
        "subject", F.coalesce("n", F.lit(0)).alias("n"), "mean1", "mean2", "mean_gap", F.when(ok, F.col("_corr")).alias("corr"))


def mark_distribution(cohorts: DataFrame, rules: Rules) -> DataFrame:
    s = stacked_parts(cohorts, rules).where(F.col("mark").between(0, 100))
    bin_start = F.least(F.floor(F.col("mark") / 5) * 5, F.lit(95)).cast("int")
    return s.groupBy("subject", "part", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("students"))


def absentees(cohorts: DataFrame) -> DataFrame:
    status = F.col("marks_status")
    cause = F.when(status.isNull(), F.lit("no_marks_row")).when(status == "conflict", F.lit("conflict")) \
        .otherwise(F.lit("absent"))
    return cohorts.where(F.col("total").isNull()).select("index_no", "subject", "centre_id", cause.alias("cause"))


def district_consistency(students: DataFrame, exam_districts: DataFrame) -> DataFrame:
    expected = exam_districts.groupBy("district_id").agg(F.min("district").alias("expected"))
    s = students.join(expected, students["district_id_ranking"] == expected["district_id"], "left")
    name, exp = F.col("district_ranking"), F.col("expected")
    issue = (F.when(F.col("district_id_ranking").isNull(), F.lit("null_id"))
             .when(F.col("district_id").isNull(), F.lit("unknown_id"))
             .when(name.isNull(), F.lit("null_name"))
             .when(name == exp, F.lit(None))
             .when(F.lower(trim_space(name)) == F.lower(trim_space(exp)), F.lit("case_or_space"))
             .otherwise(F.lit("other_name")))
    return s.select("index_no", "district_id_ranking", "district_ranking",
                    F.when(F.col("district_id").isNotNull() & F.col("district_id_ranking").isNotNull(), exp)
                    .alias("expected"), issue.alias("issue")).where(F.col("issue").isNotNull())
