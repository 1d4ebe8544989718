"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from cohortrank.plans import jobs, jobs_sql, stream_jobs
from tests.compare import assert_same

CASES = {
    "load_tables": (jobs.load_tables, jobs_sql.LOAD_TABLES_SQL),
    "complete_roster": (jobs.complete_roster, jobs_sql.COMPLETE_ROSTER_SQL),
    "subject_totals": (jobs.subject_totals, jobs_sql.SUBJECT_TOTALS_SQL),
    "subject_totals_integer": (jobs.subject_totals_integer, jobs_sql.SUBJECT_TOTALS_INTEGER_SQL),
    "subject_cohorts": (jobs.subject_cohorts, jobs_sql.SUBJECT_COHORTS_SQL),
    "subject_stats": (jobs.subject_stats, jobs_sql.SUBJECT_STATS_SQL),
    "subject_zscores": (jobs.subject_zscores, jobs_sql.SUBJECT_ZSCORES_SQL),
    "grade_by_marks": (jobs.grade_by_marks, jobs_sql.GRADE_BY_MARKS_SQL),
    "grade_by_percentile": (jobs.grade_by_percentile, jobs_sql.GRADE_BY_PERCENTILE_SQL),
    "stream_zscores": (jobs.stream_zscores, jobs_sql.STREAM_ZSCORES_SQL),
    "island_rank": (jobs.island_rank, jobs_sql.ISLAND_RANK_SQL),
    "district_rank": (jobs.district_rank, jobs_sql.DISTRICT_RANK_SQL),
    "final_results": (jobs.final_results, jobs_sql.FINAL_RESULTS_SQL),
    "top_island": (jobs.top_island, jobs_sql.TOP_ISLAND_SQL),
    "top_district": (jobs.top_district, jobs_sql.TOP_DISTRICT_SQL),
    "part_mark_sheets": (jobs.part_mark_sheets, jobs_sql.PART_MARK_SHEETS_SQL),
    "centre_marks": (jobs.centre_marks, jobs_sql.CENTRE_MARKS_SQL),
    "marks_sheet": (jobs.marks_sheet, jobs_sql.MARKS_SHEET_SQL),
    "ranked_marks_sheet": (jobs.ranked_marks_sheet, jobs_sql.RANKED_MARKS_SHEET_SQL),
    "grade_summary": (jobs.grade_summary, jobs_sql.GRADE_SUMMARY_SQL),
    "district_results": (jobs.district_results, jobs_sql.DISTRICT_RESULTS_SQL),
    "student_roster": (jobs.student_roster, jobs_sql.STUDENT_ROSTER_SQL),
    "centre_slugs": (jobs.centre_slugs, jobs_sql.CENTRE_SLUGS_SQL),
    "result_slips": (jobs.result_slips, jobs_sql.RESULT_SLIPS_SQL),
    "district_toppers": (jobs.district_toppers, jobs_sql.DISTRICT_TOPPERS_SQL),
    "stream_counts": (jobs.stream_counts, jobs_sql.STREAM_COUNTS_SQL),
    "grade_combinations": (jobs.grade_combinations, jobs_sql.GRADE_COMBINATIONS_SQL),
    "grade_summary_by_medium": (jobs.grade_summary_by_medium, jobs_sql.GRADE_SUMMARY_BY_MEDIUM_SQL),
    "stream_subject_stats": (jobs.stream_subject_stats, jobs_sql.STREAM_SUBJECT_STATS_SQL),
    "district_subject_means": (jobs.district_subject_means, jobs_sql.DISTRICT_SUBJECT_MEANS_SQL),
    "rank_ties": (jobs.rank_ties, jobs_sql.RANK_TIES_SQL),
    "centre_summary": (jobs.centre_summary, jobs_sql.CENTRE_SUMMARY_SQL),
    "school_summary": (jobs.school_summary, jobs_sql.SCHOOL_SUMMARY_SQL),
    "part_correlation": (jobs.part_correlation, jobs_sql.PART_CORRELATION_SQL),
    "mark_distribution": (jobs.mark_distribution, jobs_sql.MARK_DISTRIBUTION_SQL),
    "absentees": (jobs.absentees, jobs_sql.ABSENTEES_SQL),
    "district_consistency": (jobs.district_consistency, jobs_sql.DISTRICT_CONSISTENCY_SQL),
    "quarantine_marks": (jobs.quarantine_marks, jobs_sql.QUARANTINE_MARKS_SQL),
    "orphan_marks": (jobs.orphan_marks, jobs_sql.ORPHAN_MARKS_SQL),
    "conflicting_marks": (jobs.conflicting_marks, jobs_sql.CONFLICTING_MARKS_SQL),
    "entry_time_audit": (jobs.entry_time_audit, jobs_sql.ENTRY_TIME_AUDIT_SQL),
    "daily_entry_counts": (jobs.daily_entry_counts, jobs_sql.DAILY_ENTRY_COUNTS_SQL),
    "grade_boundary_search": (jobs.grade_boundary_search, jobs_sql.GRADE_BOUNDARY_SEARCH_SQL),
    "apply_mark_entries": (jobs.apply_mark_entries, jobs_sql.APPLY_MARK_ENTRIES_SQL),
    "corrected_final_results": (jobs.corrected_final_results, jobs_sql.CORRECTED_FINAL_RESULTS_SQL),
    "result_changes": (jobs.result_changes, jobs_sql.RESULT_CHANGES_SQL),
    "rescrutiny_outcomes": (jobs.rescrutiny_outcomes, jobs_sql.RESCRUTINY_OUTCOMES_SQL),
    "correction_summary": (jobs.correction_summary, jobs_sql.CORRECTION_SUMMARY_SQL),
    "marking_backlog": (jobs.marking_backlog, jobs_sql.MARKING_BACKLOG_SQL),
    "next_grade_stakes": (jobs.next_grade_stakes, jobs_sql.NEXT_GRADE_STAKES_SQL),
    "recovered_candidates": (jobs.recovered_candidates, jobs_sql.RECOVERED_CANDIDATES_SQL),
    "mark_history": (jobs.mark_history, jobs_sql.MARK_HISTORY_SQL),
    "stream_backlog_live": (stream_jobs.stream_backlog_live, jobs_sql.STREAM_BACKLOG_LIVE_SQL),
    "stream_dedupe_entries": (stream_jobs.stream_dedupe_entries, jobs_sql.STREAM_DEDUPE_ENTRIES_SQL),
    "stream_late_entries": (stream_jobs.stream_late_entries, jobs_sql.STREAM_LATE_ENTRIES_SQL),
    "stream_entry_counts": (stream_jobs.stream_entry_counts, jobs_sql.STREAM_ENTRY_COUNTS_SQL),
    "stream_operator_activity": (stream_jobs.stream_operator_activity, jobs_sql.STREAM_OPERATOR_ACTIVITY_SQL),
    "stream_apply_mark_entries": (stream_jobs.stream_apply_mark_entries, jobs_sql.STREAM_APPLY_MARK_ENTRIES_SQL),
    "stream_live_top_island": (stream_jobs.stream_live_top_island, jobs_sql.STREAM_LIVE_TOP_ISLAND_SQL),
}

# The small tables run every case; the table set with nulls, repeats and
# conflicting keys runs the scoring core and the feed merge.
ODD_CASES = ["load_tables", "complete_roster", "subject_zscores", "grade_by_percentile", "final_results", "centre_marks",
             "grade_summary", "quarantine_marks", "conflicting_marks", "apply_mark_entries", "corrected_final_results",
             "stream_entry_counts", "mark_history", "stream_backlog_live",
             "next_grade_stakes", "recovered_candidates"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)
