"""Hand-worked cases of the scoring and ranking rules."""

import pytest
from pyspark.sql import functions as F

from cohortrank.operators.reports import top_island
from cohortrank.operators.scoring import subject_stats
from cohortrank.plans import jobs
from cohortrank.plans.scoring import ScoringRun
from cohortrank.rules import DEFAULT_RULES
from cohortrank.sources.tables import Tables
from tests.builders import marks_row, student, write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("rules"))
    students = [
        student(1, "MATHS"), student(2, "MATHS"), student(3, "MATHS"), student(4, "MATHS"),
        student(5, "Agri (BIO)"), student(6, "Other"), student(7, "maths"), student(8, "MATHS"),
        student(9, "MATHS", district_id=None),
    ]
    marks = [
        marks_row(1, 80, None, 67, 68, 0, 0),
        marks_row(2, None, None, 10, 20, 30, 40),
        marks_row(3, -1, 0, 50, 50, 50, 50),
        marks_row(3, -1, 0, 50, 50, 50, 50),            # an exact repeat counts once
        marks_row(4, 10, 10, 10, 10, 10, 10),
        marks_row(4, 20, 20, 20, 20, 20, 20),            # differing rows: no usable marks
        marks_row(5, 70, 70, None, None, 60, 60),
        marks_row(6, None, None, None, None, 55, 45),
        marks_row(77, 1, 2, 3, 4, 5, 6),                  # no such student
    ]
    return write_tables(spark, base, students=students, marks=marks)


def rows(df, key="index_no"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_totals_real_and_integer(spark, folder):
    real = rows(jobs.subject_totals(spark, folder))
    assert real[1]["total1"] == 40 and real[1]["total2"] == 67.5 and real[1]["total3"] == 0
    assert real[2]["total1"] is None
    assert real[3]["total1"] == -0.5
    assert real[4]["total1"] is None and 77 in real
    whole = rows(jobs.subject_totals_integer(spark, folder))
    assert whole[1]["total2"] == 67 and whole[3]["total1"] == 0 and whole[1]["total1"] == 40


def test_roster_flags(spark, folder):
    r = rows(jobs.complete_roster(spark, folder))
    assert r[4]["conflicting"] and not r[4]["has_marks"] and r[4]["subject1_part1"] is None
    assert r[8]["registered"] and not r[8]["has_marks"]
    assert not r[77]["registered"] and r[77]["has_marks"]
    assert r[3]["has_marks"] and not r[3]["conflicting"]


def test_cohorts_match_streams_exactly(spark, folder):
    c = jobs.subject_cohorts(spark, folder).collect()
    by = {}
    for r in c:
        by.setdefault(r.index_no, set()).add(r.subject)
    assert by[1] == {"maths", "physics", "chemistry"}
    assert by[5] == {"bio", "chemistry"}
    assert by[6] == {"ict"}
    assert 7 not in by and 77 not in by


def test_grades_by_marks(spark):
    from cohortrank.functions.columns import grade_by_marks
    from cohortrank.rules import DEFAULT_RULES
    totals = [68.0, 67.5, 57.0, 47.0, 32.0, 31.5, 0.0, -1.0, None, 150.0]
    df = spark.createDataFrame([(t,) for t in totals], "total double")
    got = [r.g for r in df.select(grade_by_marks(F.lit("maths"), F.col("total"), DEFAULT_RULES).alias("g")).collect()]
    assert got == ["A", "B", "B", "C", "S", "W", "W", "AB", "AB", "A"]


def test_zscore_example(spark, tmp_path):
    totals = [20, 40, 40, 40, 50, 50, 70, 90, None]
    students = [student(i + 1, "ICT ONLY") for i in range(len(totals))]
    marks = [marks_row(i + 1, None, None, None, None, t, t) for i, t in enumerate(totals)]
    folder = write_tables(spark, str(tmp_path), students=students, marks=marks)
    z = {r.index_no: r.zscore for r in jobs.subject_zscores(spark, folder).collect()}
    assert [z[i + 1] for i in range(9)] == [-1.5, -0.5, -0.5, -0.5, 0.0, 0.0, 1.0, 2.0, None]
    stats = {r.subject: r for r in jobs.subject_stats(spark, folder).collect()}
    assert stats["ict"].mean == 50 and stats["ict"].sd == 20 and stats["bio"].n == 0 and stats["bio"].sd is None


def test_constant_totals_give_null_zscores(spark, tmp_path):
    students = [student(i, "ICT ONLY") for i in (1, 2)]
    marks = [marks_row(i, None, None, None, None, 50, 50) for i in (1, 2)]
    folder = write_tables(spark, str(tmp_path), students=students, marks=marks)
    z = jobs.subject_zscores(spark, folder).collect()
    assert all(r.zscore is None and r.grade == "C" for r in z)  # ict: 50 is a C


def test_composite_needs_every_slot(spark, folder):
    f = rows(jobs.final_results(spark, folder))
    assert f[2]["zscore"] is None                       # slot 1 absent voids the composite
    assert f[2]["subject2_result"] is not None
    assert f[5]["subject2"] is None and f[5]["subject2_result"] is None
    assert f[5]["island_rank"] is None           # Agri (BIO) is not ranked
    assert 6 not in f and 7 not in f
    assert f[4]["subject1_result"] == "AB"


def test_rank_example(spark, tmp_path):
    # Composite 2, 2, 1, NULL in districts 1, 2, 1, 1: built from ICT ONLY-like single subjects is not
    # ranked, so use MATHS students whose three slots carry the same z-score.
    from cohortrank.functions.ranking import competition_rank
    df = spark.createDataFrame([("MATHS", 1, 2.0), ("MATHS", 2, 2.0), ("MATHS", 1, 1.0), ("MATHS", 1, None)],
                               "stream string, d int, z double")
    isl = {r.z: r.r for r in competition_rank(df, ["stream"], "z", "r").collect()}
    dis = {(r.d, r.z): r.r for r in competition_rank(df, ["stream", "d"], "z", "r").collect()}
    assert isl == {2.0: 1, 1.0: 3}
    assert dis == {(1, 2.0): 1, (2, 2.0): 1, (1, 1.0): 2}


def test_null_district_is_its_own_group(spark, folder):
    d = rows(jobs.district_rank(spark, folder))
    assert d[9]["district_id_ranking"] is None
    if d[9]["zscore"] is not None:
        assert d[9]["district_rank"] == 1


def test_top_k_includes_ties(spark):
    from cohortrank.operators.reports import top_island
    from cohortrank.rules import DEFAULT_RULES
    cols = "name string, index_no long, stream string, subject1 string, subject1_result string, " \
           "subject2 string, subject2_result string, subject3 string, subject3_result string, " \
           "zscore double, district_ranking string"
    data = [("n", i, "MATHS", None, None, None, None, None, None, r, "D") for i, r in
            enumerate([1.5, 1.0, 1.0, -0.5, None])]
    out = top_island(spark.createDataFrame(data, cols), DEFAULT_RULES, k=2)
    assert sorted(r.island_rank for r in out.collect()) == [1, 2, 2]


def test_fine_marks_give_the_same_statistics_in_any_order(spark):
    rows = [("maths", round(0.1 * i * 7 % 100, 1)) for i in range(3000)]
    frame = spark.createDataFrame(rows, "subject string, total double")
    found = {tuple(subject_stats(spark, frame.orderBy(F.rand(seed)).repartition(seed), DEFAULT_RULES).where("n > 0").first()) for seed in range(1, 7)}
    assert len(found) == 1


def test_low_scores_are_dropped_before_the_shuffle(spark, sf0001):
    run = ScoringRun(Tables(spark, sf0001))
    plan = top_island(run.composites, run.rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
