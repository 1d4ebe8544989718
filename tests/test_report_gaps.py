"""Reports stay complete when parts of the data are missing."""


from cohortrank.operators import models
from cohortrank.plans import jobs
from cohortrank.rules import DEFAULT_RULES
from tests.builders import marks_row, student, write_tables


def test_grand_totals_without_report_districts(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), students=[student(1, "MATHS")], marks=[marks_row(1, 50, 60, 70, 80, 90, 40)],
                     exam_districts=[(1, "Alpha", "NO")])
    got = jobs.grade_summary(spark, d).collect()
    assert {r.subject for r in got} == set(DEFAULT_RULES.subject_names) and {r.district for r in got} == {"_Grand_Total"}


def test_part_correlation_has_every_subject(spark, tmp_path):
    d = write_tables(spark, str(tmp_path), students=[student(1, "MATHS")], marks=[marks_row(1, 50, 60)])
    got = {r.subject: r.n for r in jobs.part_correlation(spark, d).collect()}
    assert set(got) == set(DEFAULT_RULES.subject_names) and sum(got.values()) == 1


def test_exported_names_read_back(spark, tmp_path):
    # A made-up name with quotes and a comma.
    d = write_tables(spark, str(tmp_path), students=[student(i, "MATHS", name=f'Ann "{i}", Lee') for i in (1, 2)],
                     marks=[marks_row(i, *[40 + 9 * i] * 6) for i in (1, 2)], exam_districts=[(1, "Alpha", "011")])
    got = {(r["name"], r.index_no) for r in jobs.export_csv(spark, d).select("name", "index_no").collect()}
    assert got == {('Ann "1", Lee', "1"), ('Ann "2", Lee', "2")}


def test_bad_centre_and_operator_are_flagged(spark):
    # Made-up marks: centre 9 misreads the second part, and operator "bad" corrects most entries.
    cohort = [(i, "maths", 1, 9 if i % 50 == 0 else i % 9, 50.0, 50.0 + i % 7 + (12 if i % 50 == 0 else 0)) for i in range(1000)]
    cohorts = spark.createDataFrame(cohort, "index_no long, subject string, slot int, centre_id long, part1 double, part2 double")
    entries = spark.createDataFrame(
        [(i, i, 1, 1, f"op{i % 20}" if i % 21 else "bad", "late_entry" if i % 21 else "correction") for i in range(900)],
        "entry_id long, index_no long, slot int, part int, operator string, reason string").selectExpr(
        "*", "timestamp_ntz'2026-10-20 10:00:00' as entered_at")
    got = models.flag_suspect_marks(cohorts, entries).collect()
    assert {r.centre_id for r in got if "centre_pattern" in r.reasons} == {9}
    assert {(r.operator, r.part) for r in got if "operator_pattern" in r.reasons} == {("bad", "part1")}
