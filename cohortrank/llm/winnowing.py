"""Find word passages that documents share with benchmark items, by winnowed fingerprints.

Every window of ``WINDOW`` words keeps the smallest hash among its ``GRAM``-word grams.  Two equal
windows keep the same hash, so joining these fingerprints finds every shared span of ``WINDOW``
words or more.  A hit is extended to its whole window and confirmed word by word.  An item of
fewer words is a single window that keeps the hash of all its words.

The items' fingerprints go to every task, in blocks of a bounded size: a larger benchmark takes
more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.functions.frames import ensure_checkpoint_dir
from cohortrank.llm import buffers

WINDOW, GRAM = 10, 5
#: Text of benchmark items that one pass holds in each task.
BLOCK_BYTES = 8 << 20
FILTER_BITS = 20

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
#: Words are runs of digits, letters and all characters beyond ASCII.
WORD_BYTE = (_byte >= 128) | ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122))
BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each lower-cased word of all texts, and the offset of each text's first word."""
    data, offsets = buffers.flat(texts)
    inside = WORD_BYTE[data]
    starts, _ = buffers.runs(inside, offsets)
    return buffers.run_hashes(LOWER[data], inside, starts), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n words from each position that has so many after it."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = total * BASE + words[i:i + len(total)]
    return buffers.mixed(total)


def fingerprints(words: np.ndarray, n: int) -> np.ndarray:
    """What the window of n words from each position keeps: the smallest hash of its grams."""
    if n < WINDOW:
        return gram_hashes(words, n)
    kept = gram_hashes(words, GRAM)
    count = max(0, len(words) - n + 1)
    smallest = kept[:count]
    for i in range(1, n - GRAM + 1):
        smallest = np.minimum(smallest, kept[i:i + count])
    return smallest


def starts_inside(bounds: np.ndarray, n: int) -> np.ndarray:
    """Whether n words from each position lie in one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + n <= ends


class Windows:
    """All windows of one length in the benchmark: their fingerprints, words and items."""

    def __init__(self, n: int, windows: np.ndarray, items: np.ndarray):
        kept = np.array([fingerprints(w, n)[0] for w in windows], np.uint64)
        whole = np.array([gram_hashes(w, n)[0] for w in windows], np.uint64)
        self.n, (self.whole, first, group) = n, np.unique(whole, return_index=True, return_inverse=True)
        self.words = windows[first]
        pairs = np.unique(np.stack([group, items]), axis=1)
        self.items, self.bounds = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.whole) + 1))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[kept >> np.uint64(64 - FILTER_BITS)] = True
        self.kept = np.unique(kept)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in the texts, and which ones."""
        kept = fingerprints(words, self.n)
        at = np.flatnonzero(self.filter[kept >> np.uint64(64 - FILTER_BITS)] & starts_inside(bounds, self.n)[:len(kept)])
        near = np.minimum(np.searchsorted(self.kept, kept[at]), len(self.kept) - 1)
        at = at[self.kept[near] == kept[at]]
        found = words[at[:, None] + np.arange(self.n)]
        whole = np.zeros(len(at), np.uint64)
        for i in range(self.n):
            whole = whole * BASE + found[:, i]
        which = np.minimum(np.searchsorted(self.whole, buffers.mixed(whole)), len(self.whole) - 1)
        same = (self.words[which] == found).all(axis=1)
        return at[same], which[same]


def windows_of(texts: list[str]) -> list[Windows]:
    """The windows of all items, by length; items are numbered in the order given."""
    words, bounds = words_of(pa.array(texts, pa.large_string()))
    length = np.diff(bounds)
    out = []
    for n in sorted({*np.minimum(length, WINDOW).tolist()} - {0}):
        own = np.repeat(np.minimum(length, WINDOW) == n, length)
        at = np.flatnonzero(own & starts_inside(bounds, n))
        out.append(Windows(n, words[at[:, None] + np.arange(n)], np.searchsorted(bounds, at, side="right") - 1))
    return out


def mark(texts: pa.Array, index: list[Windows]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Per text: its number of words, the positions of words in shared windows, the items shared."""
    words, bounds = words_of(texts)
    edge, pairs = np.zeros(len(words) + 1, np.int64), [np.zeros((2, 0), np.int64)]
    for windows in index:
        at, which = windows.find(words, bounds)
        if len(at):
            edge += np.bincount(at, minlength=len(edge)) - np.bincount(at + windows.n, minlength=len(edge))
            text = np.searchsorted(bounds, at, side="right") - 1
            text, which = np.unique(np.stack([text, which]), axis=1)
            count = windows.bounds[which + 1] - windows.bounds[which]
            place = np.arange(count.sum()) + np.repeat(windows.bounds[which] - np.cumsum(count) + count, count)
            pairs.append(np.stack([np.repeat(text, count), windows.items[place]]))
    hit = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
    cut = np.searchsorted(hit, bounds)
    found = np.unique(np.concatenate(pairs, axis=1), axis=1)
    by = np.searchsorted(found[0], np.arange(len(texts) + 1))
    return (np.diff(bounds), [hit[i:j] - b for i, j, b in zip(cut, cut[1:], bounds)],
            [found[1][i:j] for i, j in zip(by, by[1:])])


def shared_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of words in shared windows) and ``items``.

    ``items`` lists the ids, as strings, of the benchmark items that share a window with the text,
    each once.  Null texts have no words; items without words or id match nothing.  All other
    columns and repeated rows stay as they are; columns with the new names are replaced.
    """
    added = {"n_words": T.LongType(), "hit_words": T.ArrayType(T.IntegerType()), "items": T.ArrayType(T.StringType())}
    spark = docs.sparkSession
    listed = (benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
              .where("id is not null and text is not null").distinct())
    size = listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out = docs.drop(*added)
    schema = T.StructType([*out.schema.fields, *(T.StructField(n, k) for n, k in added.items())])
    for block in range(blocks):
        items = listed.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((items["id"].to_numpy(object), windows_of(items["text"].tolist())))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, first=block == 0) -> Iterator[pa.RecordBatch]:
            ids, index = shared.value
            for batch in buffers.slices(batches, text):
                n_words, hits, items = mark(buffers.text_array(batch, text), index)
                names = [ids[x] for x in items]
                if not first:
                    before = batch.select(["hit_words", "items"]).to_pydict()
                    hits = [np.union1d(a, b) for a, b in zip(before["hit_words"], hits)]
                    names = [{*a, *b} for a, b in zip(before["items"], names)]
                yield buffers.rebuilt(batch, {
                    "n_words": pa.array(n_words, pa.int64()),
                    "hit_words": pa.array([x.astype(np.int32) for x in hits], pa.list_(pa.int32())),
                    "items": pa.array([sorted({*x}) for x in names], pa.list_(pa.string()))})

        if block:
            # Cut here, or the tasks of one stage would hold all blocks at once.
            ensure_checkpoint_dir(spark)
            out = out.checkpoint()
        out = out.mapInArrow(run, schema)
    return out if keep_text else out.drop(text)
