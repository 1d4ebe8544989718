"""Hand-worked cases of the report rules: summary districts, slugs and centre sheets."""

import pytest

from cohortrank.plans import jobs
from tests.builders import marks_row, student, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("reports"))
    # Made-up districts, centres and candidates for the test.
    districts = [(1, "Alpha", "011"), (1, "Alpha", "011"), (2, "Beta", "022"), (3, "Hidden", "NO"),
                 (4, "Quiet", None), (5, "Empty", "055")]
    centres = [(1, " A/B, C ", 1), (2, "a/b, c", 1), (3, "Other Hall", 2), (70, "Far", 2)]
    students = [
        student(1, "MATHS", district_id=1, district="Alpha", centre=1, medium="english"),
        student(2, "MATHS", district_id=3, district="Hidden", centre=3, medium="tamil"),
        student(3, "MATHS", district_id=2, district="Beta", centre=70),
        student(4, "MATHS", district_id=2, district="beta", centre=3),
    ]
    marks = [
        marks_row(1, 101, 80, 50, 50, 50, 50),
        marks_row(2, 60, 60, 60, 60, 60, 60),
        marks_row(3, 70, 70, 70, 70, 70, 70),
        marks_row(4, 40, 40, 40, 40, 40, 40),
    ]
    return write_tables(spark, base, students=students, marks=marks, exam_districts=districts,
                        exam_centres=centres)


def test_grade_summary_districts(spark, folder):
    rows = {(r.subject, r.district): r for r in jobs.grade_summary(spark, folder).collect()}
    districts = {d for s, d in rows if s == "maths"}
    assert districts == {"Alpha", "Beta", "Empty", "_Grand_Total"}
    assert rows[("maths", "Empty")].total == 0
    assert rows[("maths", "Beta")].total == 1           # 'beta' does not match exactly
    assert rows[("maths", "_Grand_Total")].total == 4   # hidden and unmatched districts still count
    assert rows[("maths", "_Grand_Total")].tamil == 1 and rows[("maths", "Alpha")].english == 1


def test_centre_slugs(spark, folder):
    rows = {r.centre_id: r for r in jobs.centre_slugs(spark, folder).collect()}
    assert rows[1].slug == "a_b__c" and rows[2].slug == "a_b__c"
    assert rows[1].shared and rows[2].shared and not rows[3].shared
    assert rows[1].district == "alpha"


def test_centre_sheets(spark, folder):
    sheet = jobs.centre_marks(spark, folder).where("subject = 'maths' and part = 'part1'").collect()
    got = {r.index_no: (r.mark, r.district) for r in sheet}
    assert got[1] == (101.0, "Alpha")       # out-of-range kept, repeated district rows once
    assert got[2][1] == "Beta"              # the centre's district, not the student's
    assert 3 not in got                     # centre 70 is outside 1-69
    assert len(sheet) == len(got)
    totals = {r.index_no for r in jobs.part_mark_sheets(spark, folder).where(
        "subject = 'maths' and part = 'part1'").collect()}
    assert 1 not in totals and {2, 3, 4} <= totals
