"""The reports of a release as files: one CSV for each group of rows, and a list of what was written.

A report's rows are computed once and kept as Parquet beside its files.  The files, their list and
the rows that a job returns all come from that one copy, so they can't disagree.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import slug
from cohortrank.functions.frames import side_by_side
from cohortrank.operators import composite, reports
from cohortrank.plans.scoring import ScoringRun
from cohortrank.sinks.csv_export import POSITION, export_csv, export_positioned_csv, with_positions


@dataclass(frozen=True)
class Report:
    """A report's rows, the values that name its files, and what the files leave out."""
    rows: Callable[[ScoringRun], DataFrame]
    order: tuple = ()
    #: Folder name of each part of a file's path, with the column that it shows, or a function of one.
    files: dict[str, str | tuple[Callable[[str], Column], str]] = field(default_factory=dict)
    omit: tuple[str, ...] = ()
    #: A few files hold the whole cohort: the rows are kept sorted, so that no task has to sort a file.
    long_files: bool = False

    def keys(self) -> list[tuple[str, Column]]:
        return [(name, F.col(value) if isinstance(value, str) else value[0](value[1])) for name, value in self.files.items()]


REPORTS = {
    "part_mark_sheets": Report(
        lambda run: reports.part_marks(run.cohorts, run.rules), reports.PART_MARKS_ORDER, {"subject": "subject", "part": "part"},
        long_files=True),
    "centre_marks": Report(
        lambda run: reports.centre_marks(run.cohorts, run.tables.exam_centres, run.tables.exam_districts, run.rules),
        reports.CENTRE_MARKS_ORDER,
        # Centres of one district whose names give one slug share a sheet, as do those without a name.
        {"subject": "subject", "part": "part", "district": (F.lower, "district"), "slug": (slug, "centre_name")}),
    "marks_sheet": Report(lambda run: reports.marks_sheet(run.cohorts), reports.MARKS_SHEET_ORDER, {"subject": "subject"}, long_files=True),
    "ranked_marks_sheet": Report(
        lambda run: reports.ranked_marks_sheet(run.cohorts, run.final), reports.RANKED_MARKS_SHEET_ORDER, long_files=True),
    "grade_summary": Report(
        lambda run: reports.grade_summary(run.zscores, run.tables.exam_districts, run.rules), ("subject", "district"), {"subject": "subject"}, ("subject",)),
    "district_results": Report(
        lambda run: reports.district_results(run.ranked, run.tables.exam_districts, run.rules), reports.DISTRICT_RESULTS_ORDER,
        {"stream": "stream", "district": (F.lower, "district")}, ("stream", "district")),
    "top_island": Report(lambda run: reports.top_island(run.composites, run.rules), reports.TOP_ISLAND_ORDER, {"stream": "stream"}),
    "top_district": Report(lambda run: reports.top_district(run.composites), reports.TOP_DISTRICT_ORDER, {"stream": "stream"}),
    "student_roster": Report(
        lambda run: reports.student_roster(run.students, run.tables.exam_districts, run.rules), ("index_no",),
        {"stream": "stream", "district": "district_ranking"}),
}
INDEX = ("subject", "part", "stream", "district")
#: What the reports and the final results read of the ranked students.
RANKED_COLUMNS = (*composite.FINAL_COLUMNS, "name", "medium", "district_id_ranking", "district_ranking", "has_result")


def new_run_id() -> str:
    """ISO-like UTC timestamp usable as a folder name."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H-%M-%S-%fZ")


def write_report(run: ScoringRun, name: str, root: str, run_id: str) -> DataFrame:
    """Write one report under ``<root>/<run id>/<name>`` and return its rows, without an order."""
    report = REPORTS[name]
    path = os.path.join(root, run_id, "rows", name)
    rows, order = report.rows(run), reports.sort_columns(report.order)
    (with_positions(rows, order) if report.long_files else rows).write.mode("errorifexists").option("compression", "zstd").parquet(path)
    rows = run.spark.read.parquet(path)
    if report.long_files:
        export_positioned_csv(rows, root, run_id, name, list(report.files))
    else:
        export_csv(rows, root, run_id, name, report.keys(), order, report.omit)
    return rows.drop(POSITION)


def in_order(rows: DataFrame, name: str) -> DataFrame:
    return rows.orderBy(*reports.sort_columns(REPORTS[name].order))


def written_files(rows: DataFrame, name: str) -> DataFrame:
    """One row for each file of a written report: the values that name it, and its data rows."""
    return rows.groupBy(*[value.alias(key) for key, value in REPORTS[name].keys()]).agg(F.count(F.lit(1)).alias("rows"))


def write_reports(run: ScoringRun, root: str, run_id: str, names: Iterable[str] = tuple(REPORTS)) -> DataFrame:
    """Write several reports under one run id and list their files: (report, subject, part, stream, district, rows).

    A column is null where the report isn't split by it.  Groups without rows have no file.
    """
    def files(name: str) -> DataFrame:
        found, split = written_files(write_report(run, name, root, run_id), name), REPORTS[name].files
        return found.where("rows > 0").select(
            F.lit(name).alias("report"), *[(F.col(c) if c in split else F.lit(None).cast("string")).alias(c) for c in INDEX], "rows")

    return reduce(DataFrame.unionByName, side_by_side(files, names))


def write_centre_sheets(run: ScoringRun, root: str, run_id: str) -> DataFrame:
    """Write the centre sheets of a run, and their list as a table under the same run id."""
    sheets = written_files(write_report(run, "centre_marks", root, run_id), "centre_marks")
    path = os.path.join(root, run_id, "centre_sheet_index")
    sheets.select(F.lit(run_id).alias("run_id"), "subject", "part", "district", "slug", "rows").write.mode("errorifexists").parquet(path)
    return run.spark.read.parquet(path)
