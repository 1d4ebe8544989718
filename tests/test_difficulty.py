"""Subject eases against a dense least-squares solution."""

import random

import numpy as np
import pytest

from cohortrank.operators.difficulty import subject_difficulty
from cohortrank.operators.marks import candidate_marks
from cohortrank.operators.scoring import cohort_rows
from cohortrank.rules import DEFAULT_RULES
from cohortrank.sources.tables import Tables
from tests.builders import marks_row, student, write_tables


def dense(cohorts):
    """Eases and levels of all totals at once; the smallest solution has eases that add up to 0 in each linked set."""
    rows = [(r.index_no, r.subject, r.total) for r in cohorts.where("total is not null").collect()]
    people, names = {}, DEFAULT_RULES.subject_names
    for i, _, _ in rows:
        people.setdefault(i, len(people))
    design = np.zeros((len(rows), len(people) + len(names)))
    for k, (i, s, _) in enumerate(rows):
        design[k, people[i]] = design[k, len(people) + names.index(s)] = 1
    solution = np.linalg.lstsq(design, np.array([t for _, _, t in rows]), rcond=None)[0]
    return dict(zip(names, solution[len(people):]))


def eases(spark, folder):
    t = Tables(spark, folder)
    candidates = candidate_marks(t.students, t.marks)
    got = {r.subject: r for r in subject_difficulty(candidates, DEFAULT_RULES).collect()}
    return got, cohort_rows(candidates, DEFAULT_RULES)


def test_eases_equal_a_dense_solution(spark, tmp_path):
    rng, streams = random.Random(3), [st.name for st in DEFAULT_RULES.streams]
    students = [student(i, rng.choice([*streams, "Arts"])) for i in range(120)]
    marks = [marks_row(i, *[rng.choice([None, -1, 0, 33.5, rng.randint(0, 100)]) for _ in range(6)]) for i in range(110)]
    got, cohorts = eases(spark, write_tables(spark, str(tmp_path), students=students, marks=marks))
    want = dense(cohorts)
    mean = np.mean(list(want.values()))
    assert list(got) == DEFAULT_RULES.subject_names
    assert all(got[s].ease == pytest.approx(v - mean, abs=1e-6) for s, v in want.items())
    assert {s: r.n for s, r in got.items()} == {r.subject: r["count(total)"] for r in cohorts.groupBy("subject").agg({"total": "count"}).collect()}


def test_unlinked_and_missing_subjects(spark, tmp_path):
    # Physics and maths are linked, chemistry only by candidates with one total, nobody sat biology.
    students = [student(1, "MATHS"), student(2, "MATHS"), student(3, "MATHS"), student(4, "ICT ONLY"), student(5, "BIO")]
    marks = [marks_row(1, 60, 60, 50, 50), marks_row(2, 80, 80, 90, 90), marks_row(3, None, None, None, None, 30, 30), marks_row(4, *[None] * 4, 70, 70)]
    got, _ = eases(spark, write_tables(spark, str(tmp_path), students=students, marks=marks))
    assert {s: (r.n, r.linked, r.ease) for s, r in got.items()} == {
        "bio": (0, 0, None), "maths": (2, 2, 0.0), "physics": (2, 2, 0.0), "chemistry": (1, 0, 0.0), "ict": (1, 0, 0.0)}
    shifted = [marks_row(1, 67, 67, 57, 57), *marks[1:]]
    again, _ = eases(spark, write_tables(spark, str(tmp_path / "shifted"), students=students, marks=shifted))
    assert [r.ease for r in again.values()] == [r.ease for r in got.values()]
