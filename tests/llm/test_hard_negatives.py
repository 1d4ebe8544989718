"""Mined negatives against a sort of all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortrank.functions.frames import ensure_checkpoint_dir
from cohortrank.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def plain(rows, every):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows]
    out = []
    for a, v, label in whole:
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in whole if i != a)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                out += [(a, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_negatives_equal_a_sort_of_all_scores(spark, monkeypatch, small_blocks):
    ensure_checkpoint_dir(spark)
    if small_blocks:
        for name, value in (("BLOCK_ROWS", 90), ("BLOCK_ANCHORS", 7), ("FIRST_LOOK", 8)):
            monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.3).round(2).tolist(), i % 5, "x") for i in range(400)]
    # Many equal vectors, whose scores tie, a short vector and one of zeros.
    rows += [(i, [1.0] * 8, i % 2, "x") for i in range(400, 520)] + [(520, [0.5, 1.0], 1, "x"), (521, [0.0] * 8, 1, "x")]
    unusable = [(1000, None, 1, "x"), (1010, [1.0] * 8, None, "x"), (1020, [1.0, None], 1, "x"), (1030, [float("nan")], 1, "x"),
                (1040, [float("inf")], 1, "x"), (None, [1.0] * 8, 1, "x"), rows[0], rows[7]]
    frame = spark.createDataFrame(rows + unusable, SCHEMA)
    got = sorted(map(tuple, hard_negatives.mine(frame, F.col("id") % 10 == 0).collect()))
    assert got == plain(rows, 10) and len(got) > 500


def test_empty_tables_and_anchors_without_partners(spark):
    ensure_checkpoint_dir(spark)
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 2, "x")], SCHEMA), F.lit(True)).count() == 0


def test_codebook_order_is_by_descending_sum():
    left, right = np.array([3.0, -1.0, 2.5]), np.array([0.0, 4.0])
    sums = list(hard_negatives.best_sums(left, right))
    assert [s for s, _, _ in sums] == sorted((a + b for a in left for b in right), reverse=True)
    assert all(s == left[i] + right[j] for s, i, j in sums) and len({(i, j) for _, i, j in sums}) == 6
