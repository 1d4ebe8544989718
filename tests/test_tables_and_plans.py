"""Schema checks on read, and plan properties: no Python UDFs, filters reach the scan."""

import os

import pytest

from cohortrank.operators import marks
from cohortrank.plans import exports, jobs
from cohortrank.plans.scoring import ScoringRun
from cohortrank.sources.tables import SchemaMismatch, Tables, read_table
from tests.builders import marks_row, student, write_tables


def test_profile(spark, odd):
    prof = {r.tbl: r for r in jobs.load_tables(spark, odd).collect()}
    assert set(prof) == {"students", "marks", "exam_centres", "exam_districts"}
    m = prof["marks"]
    assert m.row_count >= m.distinct_rows and m.repeated_keys >= m.conflicting_keys
    assert spark.table("students").count() == prof["students"].row_count


def test_wrong_type_fails(spark, tmp_path):
    path = os.path.join(str(tmp_path), "exam_centres.parquet")
    spark.createDataFrame([("x", "c", 1)], "centre_id string, centre_name string, district_id int") \
        .write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "exam_centres")


def test_missing_column_fails(spark, tmp_path):
    path = os.path.join(str(tmp_path), "exam_centres.parquet")
    spark.createDataFrame([(1, "c")], "centre_id long, centre_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "exam_centres")


def plan_of(spark, folder, name):
    """The plan that computes a job's rows, before they are written."""
    run = ScoringRun(Tables(spark, folder))
    rows = exports.REPORTS[name].rows(run) if name in exports.REPORTS else run.final if name == "final_results" else getattr(jobs, name)(spark, folder)
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["final_results", "grade_summary", "centre_marks", "apply_mark_entries"])
def test_no_python_in_plan(spark, sf0001, name):
    plan = plan_of(spark, sf0001, name)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_task_holds_all_candidates(spark, tmp_path):
    """Joins by candidate read stored tables, whose few columns look small, without sending them whole to every task."""
    folder = write_tables(spark, str(tmp_path / "t"), exam_centres=[(1, "Oak Hall", 1)], exam_districts=[(1, "Alpha", "1")],
                          students=[student(i, "MATHS") for i in range(1, 9)], marks=[marks_row(i, *[40 + i] * 6) for i in range(1, 9)])
    run = ScoringRun(Tables(spark, folder)).keep(str(tmp_path / "frames"), ranked_columns=exports.RANKED_COLUMNS)
    for rows in (exports.REPORTS["ranked_marks_sheet"].rows(run), marks.quarantine_marks(run.students, run.marks),
                 marks.usable_marks(run.marks, run.students)):
        joins = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [index_no" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_filters_and_pruning_reach_scan(spark, sf0001):
    plan = plan_of(spark, sf0001, "top_district")
    assert "PushedFilters" in plan
    students_scan = [line for line in plan.splitlines() if "students.parquet" in line]
    assert students_scan and all("school" not in line for line in students_scan)


@pytest.mark.parametrize("name", ["final_results", "grade_by_percentile", "district_results"])
def test_score_windows_are_bucketed(spark, sf0001, name):
    """Windows that order scores always partition by a score bucket as well; windows
    partitioned by stream alone only run over the small table of bucket totals."""
    plan = plan_of(spark, sf0001, name)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        partition, order = line.rsplit("], [", 2)[-2:]
        if "zscore" in order or "total" in order:
            assert "_bucket" in partition, line
    assert " rank(" not in plan and "ntile(" not in plan


@pytest.mark.parametrize("name", ["result_changes", "next_grade_stakes"])
def test_scores_start_from_stored_marks(spark, sf0001, name):
    """Scores and ranks read the marks many times, so the marks are joined to the students once and stored."""
    read = getattr(jobs, name)(spark, sf0001).inputFiles()
    assert read and not [f for f in read if "marks.parquet" in f or "students.parquet" in f]


def test_filter_on_a_score_is_short(spark, sf0001):
    """A filter repeats the whole expression of a score; a long one is too much code for the JVM to compile."""
    scored = ScoringRun(Tables(spark, sf0001)).composites.where("zscore is not null").select("zscore")
    filters = [line for line in scored._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert sum(line.count("element_at") for line in filters) <= 10
