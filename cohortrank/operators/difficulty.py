"""How hard the subjects were, compared through candidates who sat several of them.

Each total is described as its candidate's level plus its subject's ease, both chosen to make the
squared differences smallest.  A candidate's best level is the mean of their totals less the
subjects' eases, so the levels drop out: what is left are equations between the subjects alone.
One aggregate over the candidates gives their coefficients, at most one row per pair of subjects and
number of totals, however many candidates there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import stream_subjects, subject_total
from cohortrank.rules import Rules


def paired_totals(candidates: DataFrame, rules: Rules) -> DataFrame:
    """(subject, other, k, pairs, lead) over candidates with k totals, every subject paired with itself too.

    ``lead`` sums k times the subject's total less all totals of the candidate.  Whole and half marks
    add up exactly in it, so its value doesn't depend on the order of the rows.
    """
    sat = F.array_compact(F.transform(stream_subjects(F.col("subject_group_id"), rules), lambda s: F.struct(
        s["subject"].alias("subject"), F.element_at("totals", s["slot"]).alias("total"))))
    totals = F.array(*[subject_total(F.col(f"subject{n}_part1"), F.col(f"subject{n}_part2")) for n in (1, 2, 3)])
    rows = candidates.select("subject_group_id", totals.alias("totals")).select(F.filter(sat, lambda s: s["total"].isNotNull()).alias("sat"))
    rows = rows.select("sat", F.size("sat").alias("k"), F.aggregate("sat", F.lit(0.0), lambda a, s: a + s["total"]).alias("sum"))
    one = rows.select("sat", "k", "sum", F.inline("sat"))
    both = one.select("subject", "k", (F.col("k") * F.col("total") - F.col("sum")).alias("lead"), F.explode("sat.subject").alias("other"))
    return both.groupBy("subject", "other", "k").agg(F.count(F.lit(1)).alias("pairs"), F.sum("lead").alias("lead"))


def solve_ease(pairs: list[tuple[str, str, int, int, float]], subjects: list[str]) -> list[tuple[str, int, int, float | None]]:
    """(subject, n, linked, ease) from the rows of :func:`paired_totals`; eases add up to 0 in each linked set."""
    at = {s: i for i, s in enumerate(subjects)}
    size = len(subjects)
    weights, right, n, linked = np.zeros((size, size)), np.zeros(size), [0] * size, [0] * size
    for subject, other, k, count, lead in pairs:
        a, b = at[subject], at[other]
        if a == b:
            n[a] += count
            linked[a] += count if k > 1 else 0
            right[a] += lead / k
        else:
            weights[a, b] += count / k
    reach = (weights > 0) | np.eye(size, dtype=bool)
    for _ in range(size):
        reach = reach @ reach
    # The equations only fix differences; adding each set's sum to them makes that sum 0.
    equations = np.diag(weights.sum(1)) - weights + reach
    ease = np.linalg.solve(equations, right)
    return [(s, n[i], linked[i], float(ease[i]) + 0.0 if n[i] else None) for i, s in enumerate(subjects)]


def subject_difficulty(candidates: DataFrame, rules: Rules) -> DataFrame:
    """Per configured subject its number of totals, how many are linked to others, and its ease in marks.

    ``candidates`` is ``candidate_marks``.  A greater ease is an easier subject; it is 0 for a subject
    linked to no other, and null for one without totals.
    """
    rows = [tuple(r) for r in paired_totals(candidates, rules).collect()]
    return candidates.sparkSession.createDataFrame(solve_ease(rows, rules.subject_names), "subject string, n long, linked long, ease double")
