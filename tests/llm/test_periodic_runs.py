"""Runs of repeated words against a search of all periods."""

import random

import numpy as np
import pytest

from cohortrank.llm.periodic_runs import Catchers, find_runs, periodic_runs


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = end = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least", [1, 3, 12, 30])
@pytest.mark.parametrize("appended", [1, 5, 1000])
def test_runs_equal_a_search_of_all_periods(least, appended):
    rng = random.Random(least * appended)
    for _ in range(80):
        n, kinds = rng.randint(0, 80), rng.choice([1, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.6:
            start = rng.randrange(n)
            period = 1 + (n - start) // rng.randint(2, 5)
            words = [words[start + (i - start) % period] if i >= start else w for i, w in enumerate(words)]
        catchers = Catchers(least)
        for at in range(0, n, appended):
            catchers.append(np.array(words[at:at + appended], np.int64))
        assert catchers.runs() == all_runs(words, least)


def test_long_and_degenerate_texts():
    assert next(find_runs(["x " * 200_000])) == ([(0, 200_000, 1)], "x")
    # The Thue-Morse word deceives hashes modulo a power of two; none of its runs has more than two periods.
    words = ["ab"[i.bit_count() % 2] for i in range(1 << 11)]
    assert next(find_runs([" ".join(words)], 2))[0] == all_runs(words, 2)


def test_texts_side_by_side_do_not_mix(spark):
    line = "one two three "
    docs = spark.createDataFrame(
        [(1, line * 2, 5), (2, line * 4 + "end", 5), (2, line * 4 + "end", 5), (3, None, 5), (4, "", 5), (5, "one two\x1cx " * 12, 5)],
        "doc_id long, text string, runs int")
    rows = [(r.doc_id, [tuple(x) for x in r.runs], r.short) for r in periodic_runs(docs, collapsed="short").collect()]
    repeated = (2, [(0, 12, 3)], "one two three end")
    assert rows == [(1, [], (line * 2).strip()), repeated, repeated, (3, [], ""), (4, [], ""), (5, [(0, 12, 1)], "one two\x1cx")]
    assert periodic_runs(docs.limit(0)).count() == 0
