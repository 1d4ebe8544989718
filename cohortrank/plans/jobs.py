"""Query entry points: each takes a SparkSession and the folder of the cohort
tables and returns the query's DataFrame.

Jobs that store tables or write files do so under a fresh folder of the session's
checkpoint folder when they are called; the others are lazy.  These are the functions a scheduler or notebook calls; the heavy lifting is in
:mod:`cohortrank.operators` and :class:`cohortrank.plans.scoring.ScoringRun`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.functions.frames import scratch_path, side_by_side
from cohortrank.operators import composite, difficulty, estimates, feed, linkage, marks as marks_ops, models, reports, scoring, stakes
from cohortrank.plans import exports, release, tables_out, weekly
from cohortrank.plans.scoring import ScoringRun
from cohortrank.rules import DEFAULT_RULES
from cohortrank.sources import sql_dump, tables as tables_mod
from cohortrank.sources.tables import Tables


def _run(spark: SparkSession, tables_dir: str) -> ScoringRun:
    return ScoringRun(Tables(spark, tables_dir), DEFAULT_RULES)


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the four typed input tables (and registers them as views)."""
    return tables_mod.load_tables(spark, tables_dir)


def complete_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marks_ops.complete_roster(t.students, t.marks)


def subject_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.subject_totals(t.students, t.marks)


def subject_totals_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.subject_totals(t.students, t.marks, integer=True)


def subject_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.subject_cohorts(_run(spark, tables_dir).cohorts)


def subject_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).stats


def subject_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).zscores.select("index_no", "subject", "total", "zscore", "grade")


def grade_by_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).zscores.select("index_no", "subject", "total", "grade")


def grade_by_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return scoring.grade_by_percentile(run.cohorts, run.rules)


def stream_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return composite.stream_zscores(_run(spark, tables_dir).composites)


def island_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return composite.island_rank(run.ranked, run.rules)


def district_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return composite.district_rank(run.ranked, run.rules)


def final_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank the cohort, store the results as a new version and publish it."""
    return tables_out.write_results(_run(spark, tables_dir), scratch_path(spark, "results"), exports.new_run_id())


# ---- reports -------------------------------------------------------------
# Each writes its files under a run id of its own and returns the rows written.


def _report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    rows = exports.write_report(_run(spark, tables_dir), name, scratch_path(spark, "reports"), exports.new_run_id())
    return exports.in_order(rows, name)


def part_mark_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort-wide sheets; the centre sheets of the same run are only files."""
    run, root, run_id = _run(spark, tables_dir), scratch_path(spark, "reports"), exports.new_run_id()
    exports.write_centre_sheets(run, root, run_id)
    return exports.in_order(exports.write_report(run, "part_mark_sheets", root, run_id), "part_mark_sheets")


def centre_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "centre_marks")


def marks_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "marks_sheet")


def ranked_marks_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "ranked_marks_sheet")


def grade_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "grade_summary")


def district_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "district_results")


def top_island(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "top_island")


def top_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "top_district")


def student_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir, "student_roster")


def report_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report but the centre sheets under one run id, and list the files with their rows."""
    root, run_id = scratch_path(spark, "reports"), exports.new_run_id()
    run = _run(spark, tables_dir).keep(os.path.join(root, run_id, "frames"), ranked_columns=exports.RANKED_COLUMNS)
    return exports.write_reports(run, root, run_id, [name for name in exports.REPORTS if name != "centre_marks"])


def centre_sheet_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the centre sheets of a release, and list them with their rows."""
    return exports.write_centre_sheets(_run(spark, tables_dir), scratch_path(spark, "reports"), exports.new_run_id())


def centre_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.centre_slugs(t.exam_centres, t.exam_districts)


def result_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.result_slips(_run(spark, tables_dir).ranked)


def district_toppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.district_toppers(run.ranked, run.rules)


def stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_counts(_run(spark, tables_dir).ranked)


def grade_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grade_combinations(_run(spark, tables_dir).final)


def grade_summary_by_medium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grade_summary_by_medium(_run(spark, tables_dir).zscores)


def stream_subject_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stream_subject_stats(_run(spark, tables_dir).cohorts)


def district_subject_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.district_subject_means(_run(spark, tables_dir).zscores)


def rank_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.rank_ties(run.ranked, run.rules)


def centre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.centre_summary(run.ranked, run.tables.exam_centres)


def school_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.school_summary(_run(spark, tables_dir).ranked)


def part_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.part_correlation(_run(spark, tables_dir).cohorts, DEFAULT_RULES)


def mark_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return reports.mark_distribution(run.cohorts, run.rules)


def absentees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.absentees(_run(spark, tables_dir).cohorts)


def district_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.district_consistency(t.students, t.exam_districts)


def subject_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return difficulty.subject_difficulty(run.candidates, run.rules)


def next_grade_stakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ranked students, whose scores are read several times, and rank the supposed scores among them."""
    run = _run(spark, tables_dir).keep(scratch_path(spark, "stakes"))
    return stakes.next_grade_stakes(run.ranked, run.stats_values, run.rules)


def recovered_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the students' stream and district names, store the repaired table and score the cohort with it."""
    t, path = Tables(spark, tables_dir), scratch_path(spark, "repaired-students")
    stakes.repaired_students(t.students, t.exam_districts, DEFAULT_RULES).write.parquet(path)
    return stakes.recovered_candidates(ScoringRun(t, DEFAULT_RULES, students=spark.read.parquet(path)).ranked)


# ---- marks snapshot audits -----------------------------------------------

def quarantine_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the marks snapshot into a table of usable rows and one of keys with problems; returns the latter."""
    paths = tables_out.write_usable_marks(Tables(spark, tables_dir), scratch_path(spark, "marks"), exports.new_run_id())
    return spark.read.parquet(paths["quarantine"])


def conflicting_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks_ops.conflicting_marks(Tables(spark, tables_dir).marks)


def orphan_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return marks_ops.orphan_marks(t.students, t.marks)


def entry_time_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks_ops.entry_time_audit(Tables(spark, tables_dir).marks)


def daily_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marks_ops.daily_entry_counts(Tables(spark, tables_dir).marks)


# ---- mark-entry feed -----------------------------------------------------

def apply_mark_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.apply_mark_entries(t.students, t.marks, t.mark_entries)


def _corrected_run(spark: SparkSession, tables_dir: str) -> ScoringRun:
    t = Tables(spark, tables_dir)
    applied = feed.apply_mark_entries(t.students, t.marks, t.mark_entries)
    return ScoringRun(t, DEFAULT_RULES, marks=applied)


def corrected_final_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the marks with the feed merged in, and the results from them, as new versions."""
    paths = tables_out.write_corrected(Tables(spark, tables_dir), scratch_path(spark, "results"), exports.new_run_id())
    return spark.read.parquet(paths["final_results"])


def result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the results without and with the feed; each run's marks are joined and stored once, as scores and ranks both start from them."""
    runs = [_run(spark, tables_dir), _corrected_run(spark, tables_dir)]
    old, new = side_by_side(lambda run: run.keep(scratch_path(spark, "compared"), ("candidates",)).final, runs)
    return composite.result_changes(old, new)


def results_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly.results_by_week(Tables(spark, tables_dir), scratch_path(spark, "weekly"))


def rescrutiny_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.rescrutiny_outcomes(t.students, t.marks, t.mark_entries)


def correction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.correction_summary(t.students, t.marks, t.mark_entries)


def marking_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.marking_backlog(t.students, t.marks, t.mark_entries, DEFAULT_RULES)


def mark_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feed.mark_history(t.students, t.marks, t.mark_entries)


def feed_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_latency_quantiles(Tables(spark, tables_dir).mark_entries)


def approx_centre_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.approx_centre_candidates(Tables(spark, tables_dir).mark_entries)


# ---- registry dumps ------------------------------------------------------


def load_sql_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dumped tables with their declared types, and return the tuples they come from."""
    tuples = sql_dump.kept_tuples(Tables(spark, tables_dir).dump_lines)
    sql_dump.write_dump_tables(tuples, scratch_path(spark, "dump-tables"))
    return sql_dump.tuple_rows(tuples)


def merge_dump_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the dumped centres, students and marks into their tables; returns the students."""
    out_dir = scratch_path(spark, "merged")
    release.merge_dumps(Tables(spark, tables_dir), out_dir)
    return spark.read.parquet(release.merged_path(out_dir, "students"))


def dump_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and rank the candidates of the dump files alone."""
    out_dir, run_id = scratch_path(spark, "dump-results"), exports.new_run_id()
    dumped = release.merge_dumps(Tables(spark, tables_dir), out_dir, into_empty=True)
    return tables_out.write_results(ScoringRun(dumped), out_dir, run_id, view="dump_results")


# ---- estimates, samples, linkage and models -------------------------------

def approx_percentile_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return estimates.approx_percentile_cutoffs(spark, run.cohorts, run.rules)


def approx_island_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return estimates.approx_island_rank(run.composites, run.rules)


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.audit_sample(_run(spark, tables_dir).candidates)


def grade_boundary_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return estimates.grade_boundary_search(spark, run.cohorts, run.rules)


def duplicate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linkage.duplicate_candidates(Tables(spark, tables_dir).students)


def _cohorts_with_parts(run: ScoringRun) -> DataFrame:
    return scoring.cohort_rows(run.candidates, run.rules, extra=list(tables_mod.PART_COLUMNS))


def predict_absence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.predict_absence(_cohorts_with_parts(_run(spark, tables_dir)))


def impute_missing_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate missing parts; training reads the candidates' marks several times, so they are joined and stored once."""
    run, path = _run(spark, tables_dir), scratch_path(spark, "candidates")
    run.candidates.write.parquet(path)
    return models.impute_missing_part(scoring.cohort_rows(spark.read.parquet(path), run.rules, extra=list(tables_mod.PART_COLUMNS)))


def flag_suspect_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _corrected_run(spark, tables_dir)
    return models.flag_suspect_marks(run.cohorts, run.tables.mark_entries)


# ---- files ---------------------------------------------------------------

def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the island top lists as CSV under a fresh run id and read the files back:
    one row per written row with the group folder it landed in."""
    root, run_id = scratch_path(spark, "export"), exports.new_run_id()
    exports.write_report(_run(spark, tables_dir), "top_island", root, run_id)
    back = spark.read.options(header=True, escape='"', multiLine=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        os.path.join(root, run_id, "top_island", "*", "*.csv"))
    return back.withColumn("file", F.regexp_extract(F.input_file_name(), r"([^/]+=[^/]+)/[^/]+$", 1))


def results_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full release run into a fresh folder; returns the committed final results."""
    _, final = release.results_release(spark, tables_dir, scratch_path(spark, "release"), "run")
    return final
