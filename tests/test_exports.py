"""CSV exports read back: one sorted, quoted file with a header per group."""

import csv
import glob
import os

import pyarrow as pa
import pytest

from cohortrank.plans import exports, jobs
from cohortrank.plans.scoring import ScoringRun
from cohortrank.sources.tables import Tables
from tests.builders import marks_row, student, write_tables


def read_csv(path):
    with open(path, newline="", encoding="utf-8") as f:
        return list(csv.reader(f))


@pytest.fixture(scope="module")
def written(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    return root, exports.write_reports(ScoringRun(Tables(spark, odd)), root, "r").collect()


@pytest.mark.parametrize("name", sorted(exports.REPORTS))
def test_files_hold_the_report_in_its_order(spark, odd, written, name):
    root, listed = written
    report = exports.REPORTS[name]
    files = glob.glob(os.path.join(root, "r", name, *["*"] * len(report.files), "*.csv"))
    rows = [read_csv(f) for f in files]
    want = getattr(jobs, name)(spark, odd)
    assert all(r[0] == [c for c in want.columns if c not in report.omit] for r in rows)
    counts = [x.rows for x in listed if x.report == name]
    if name == "centre_marks":
        # This list tells no slugs, so sheets of one district share a row only when they share a file.
        assert sum(counts) == want.count()
    assert sorted(counts) == sorted(len(r) - 1 for r in rows) and sum(counts) == want.count()
    key = want.columns.index("index_no") if "index_no" in want.columns else want.columns.index("district")
    place = {r[key]: i for i, r in enumerate(map(tuple, want.collect()))}
    printed = [c for c in want.columns if c not in report.omit].index(want.columns[key])
    if len(place) == want.count():
        for r in rows:
            order = [place[int(x[printed]) if want.columns[key] == "index_no" else x[printed]] for x in r[1:]]
            assert order == sorted(order)


def test_centres_with_one_slug_share_a_sheet(spark, tmp_path):
    # Made-up centres: two names with one slug, two without a name, one in another district.
    centres = [(1, "Oak Hall, A", 1), (2, "oak hall/ a", 1), (3, None, 1), (4, None, 1), (5, "Oak Hall, A", 2)]
    folder = write_tables(
        spark, str(tmp_path / "t"), exam_centres=centres, exam_districts=[(1, "Alpha", "1"), (2, "Beta", "1")],
        students=[student(i, "ICT ONLY", centre=i, name="line\nfeed") for i in range(1, 6)], marks=[marks_row(i, *[None] * 4, 50, 60) for i in range(1, 6)])
    index = exports.write_centre_sheets(ScoringRun(Tables(spark, folder)), str(tmp_path / "out"), "r").collect()
    want = {("alpha", "oak_hall__a", 2), ("alpha", None, 2), ("beta", "oak_hall__a", 1)}
    assert sorted(((r.part, r.district, r.slug, r.rows) for r in index), key=str) == sorted(((p, *w) for p in ("part1", "part2") for w in want), key=str)
    assert {r.run_id for r in index} == {"r"}
    files = glob.glob(str(tmp_path / "out" / "r" / "centre_marks" / "*" / "*" / "*" / "*" / "*.csv"))
    assert len(files) == len(index) and sum(len(read_csv(f)) - 1 for f in files) == 10
