"""Periodic runs of words: stretches that repeat themselves at least twice in a row.

A run has a smallest period q: words q apart are the same from its first word to its last, and it
is at least two periods long.  Runs are made of squares, two equal halves side by side.  They are
caught online.  The words read so far are cut into blocks of each power of two, and every completed
block keeps a catcher.  A square whose half is p words long has a block of about p/4 to p/2 words
in its first half, so each catcher only waits for its block to come again within a few lengths of
it.  When it does, the text before both places is compared backwards, and each word appended later
advances the comparison of the two suffixes.  A comparison that has matched p words is a square;
squares that follow each other in one comparison are one run.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortrank.llm import buffers

LEAST_WORDS = 12
#: Words appended at once, which bounds the temporary arrays of a very long text.
APPENDED = 1 << 16
RUN = T.StructType([T.StructField(n, T.LongType(), False) for n in ("start", "length", "period")])

_values = np.random.default_rng(11).integers(1, 1 << 63, 1 << 16, dtype=np.uint64)


class Catchers:
    """Finds the runs of at least ``least`` words in a sequence of word numbers that grows.

    The sequence may hold several texts without a number in common; ``longest`` is the number of
    words of the longest one, if known.
    """

    def __init__(self, least: int = LEAST_WORDS, longest: float = float("inf")):
        self.least, self.longest = least, longest
        # A run of so many words matches itself over half of them, which hold a block of this level.
        self.lowest = max(0, (-(-least // 2) + 1).bit_length() - 2)
        self.words = np.zeros(0, np.int64)
        self.sums = np.zeros(1, np.uint64)
        #: The end of the matching stretch of each comparison, by its first word and period.
        self.found: dict[tuple[int, int], int] = {}
        self.open: set[tuple[int, int]] = set()
        self.covered_from, self.covered_by = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def append(self, words: np.ndarray) -> None:
        old, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        terms = buffers.mixed(words.astype(np.uint64) + _values[0]) * buffers.powers(buffers.MULTIPLIER, n)[old:]
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(terms, dtype=np.uint64)])
        self.covered_from = np.concatenate([self.covered_from, np.full(len(words), n, np.int64)])
        self.covered_by = np.concatenate([self.covered_by, np.ones(len(words), np.int64)])
        waiting, self.open = self.open, set()
        for start, period in waiting:
            self.advance(start, period, old)
        level = self.lowest
        while level == self.lowest or (3 << level) - 1 <= min(n, self.longest):
            self.catch(level, old)
            level += 1

    def catch(self, level: int, old: int) -> None:
        """Look the blocks of one level up in the words from ``old`` on, and compare where they recur."""
        size = 1 << level
        nearest, farthest = (1 if level == self.lowest else 2 * size - 1), 4 * size - 2
        ends = np.arange(max(old, size) + 1, len(self.words) + 1)
        copy = self.sums[ends] - self.sums[ends - size]
        power = buffers.powers(buffers.MULTIPLIER, farthest + 1)
        caught_at, periods = [], []
        for back in range(0, farthest - nearest + 1, size):
            block = ((ends - nearest) >> level << level) - back
            period = ends - block
            hit = np.flatnonzero((block >= size) & (period <= farthest))
            block, period = block[hit], period[hit]
            same = (self.sums[block] - self.sums[block - size]) * power[period] == copy[hit]
            caught_at.append(ends[hit[same]])
            periods.append(period[same])
        ends, periods = np.concatenate(caught_at), np.concatenate(periods)
        if not len(ends):
            return
        # In a run with a shorter period that divides this one, the comparison would give that run again.
        known = (self.covered_from[ends - 1] <= ends - size - periods) & (periods % self.covered_by[ends - 1] == 0)
        ends, periods = ends[~known], periods[~known]
        order = np.lexsort((ends, periods))
        last, reached = 0, 0
        for end, period in zip(ends[order].tolist(), periods[order].tolist()):
            if period != last or end > reached:
                last, reached = period, self.compare(end, period)

    def compare(self, end: int, period: int) -> int:
        """Compare the words before ``end`` with those a period earlier, backwards, then go on from ``end``."""
        words, at, width = self.words, end, 16
        while at > period:
            low = max(period, at - width)
            differs = np.flatnonzero(words[low:at] != words[low - period:at - period])
            if len(differs):
                at = low + int(differs[-1]) + 1
                break
            at, width = low, 2 * width
        # A hash may claim a copy that isn't one.
        return self.advance(at - period, period, end) if at < end else end

    def advance(self, start: int, period: int, at: int) -> int:
        """Move a comparison on over all words that match, and keep it open if it reaches the end."""
        words, n, width = self.words, len(self.words), 16
        while at < n:
            high = min(n, at + width)
            differs = np.flatnonzero(words[at:high] != words[at - period:high - period])
            if len(differs):
                at += int(differs[0])
                break
            at, width = high, 2 * width
        if at == n:
            self.open.add((start, period))
        if at - start >= max(self.least, 2 * period):
            self.found[start, period] = at
            earlier = self.covered_from[start:at] > start
            self.covered_from[start:at][earlier], self.covered_by[start:at][earlier] = start, period
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """All runs so far as (start, length, period), by start, then period."""
        smallest: dict[tuple[int, int], int] = {}
        for (start, period), end in self.found.items():
            smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in smallest.items())


def find_runs(texts: list[str], least: int = LEAST_WORDS) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """For each text, its runs, and the text with one period left of each run and single spaces between words."""
    at = 0
    while at < len(texts):
        # Short texts are read side by side, as many as are appended at once.
        group: list[list[bytes]] = []
        numbers, fresh = array("q"), count().__next__
        while at < len(texts) and len(numbers) < APPENDED:
            group.append(texts[at].encode().split())
            numbers.extend(map(defaultdict(fresh).__getitem__, group[-1]))
            at += 1
        catchers = Catchers(least, max(map(len, group)))
        for first in range(0, len(numbers), APPENDED):
            catchers.append(np.array(numbers[first:first + APPENDED], np.int64))
        runs, next_run, begin = catchers.runs(), 0, 0
        for words in group:
            own = []
            while next_run < len(runs) and runs[next_run][0] < begin + len(words):
                start, length, period = runs[next_run]
                own.append((start - begin, length, period))
                next_run += 1
            begin += len(words)
            if own:
                keep = np.ones(len(words), bool)
                for start, length, period in own:
                    keep[start + period:start + length] = False
                words = compress(words, keep.tolist())
            yield own, b" ".join(words).decode()


def periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str | None = None,
                  least: int = LEAST_WORDS) -> DataFrame:
    """Add each text's runs of at least ``least`` words: an array of (start, length, period), by start.

    Words are what ASCII white space separates, numbered from 0.  ``collapsed`` names a further
    column for the text without the repetitions: of each run only the first period stays.  A null
    or empty text has no words and no runs.  Repeated rows and all other columns stay as they are;
    columns with the new names are replaced.  ``collapsed`` may be the text's own name.
    """
    added = {runs: T.ArrayType(RUN, False)} | ({collapsed: T.StringType()} if collapsed else {})
    kinds = {runs: pa.list_(pa.struct([pa.field(f.name, pa.int64(), False) for f in RUN.fields]))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches, text):
            found, rest = zip(*find_runs(buffers.text_array(batch, text).to_pylist(), least))
            columns = {runs: pa.array([[dict(zip(RUN.names, r)) for r in rows] for rows in found], kinds[runs])}
            yield buffers.rebuilt(batch, columns | ({collapsed: pa.array(rest, pa.string())} if collapsed else {}))

    schema = T.StructType([T.StructField(f.name, added.get(f.name, f.dataType)) for f in docs.schema.fields]
                          + [T.StructField(n, k) for n, k in added.items() if n not in docs.columns])
    return docs.mapInArrow(run, schema)
