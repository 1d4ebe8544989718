"""How usual a text's word pairs are in the corpus, as a stupid-backoff language model.

A word w after v scores count(v w) / count(v); a word that no counted pair leads to scores ``BACKOFF``
times count(w) / all words.  The corpus scored is the corpus counted, so every pair has a count and only
a document's first word is backed off.  In the sum of logarithms the first word's count then cancels
out: what remains is the pairs' logarithms less those of the words between the first and the last.
So a gram's part depends on its own count alone, and no pair has to be joined with its words.

Counts and scores are relational: documents are exploded into grams, counts are dealt by the hash of
the gram and joined back, and the logarithms are summed per document.  Grams with a fixed share of
the corpus or more are few, whatever its size: every task holds their values, so only rarer ones,
none of which fills a partition, are exploded and shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.functions.frames import scratch_path
from cohortrank.llm import buffers

BACKOFF = 0.4
#: A gram is common if it makes up one in so many words or more; so there are no more common words, or pairs, than this.
COMMON = 1 << 22
ROWS = 200_000
_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
WORD_BYTE = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))
#: Bits that tell what a gram is: a pair, or a word that is a whole document.
PAIR, LONE = np.uint64(1 << 63), np.uint64(1 << 62)


def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of (doc_id, text): the ids, and for each word its document's place, itself and its pair.

    A word is a hash of 62 bits, above 0, so that different words hardly ever share one however large
    the corpus.  A pair is a hash of 63 bits of two words, marked by ``PAIR``; it's 0 for a document's
    first word.
    """
    for batch in buffers.slices(batches, "text", buffers.SLICE_BYTES // 2):
        data, offsets = buffers.flat(buffers.text_array(batch, "text"))
        inside = WORD_BYTE[data]
        starts, _ = buffers.runs(inside, offsets)
        word = np.maximum(buffers.run_hashes(LOWER[data], inside, starts) >> np.uint64(2), np.uint64(1))
        owner = np.searchsorted(offsets, starts, side="right") - 1
        pair = np.zeros(len(word), np.uint64)
        pair[1:] = buffers.mixed(word[:-1] * buffers.powers(buffers.MULTIPLIER, 2)[1] + word[1:]) | PAIR
        pair[1:] *= owner[1:] == owner[:-1]
        yield batch.column(0), owner, word, pair


def rows_of(columns: dict[str, np.ndarray | pa.Array]) -> Iterator[pa.RecordBatch]:
    whole = pa.table(columns)
    yield from whole.to_batches(max_chunksize=ROWS)


def tallies(docs: DataFrame, pairs: np.ndarray | None = None) -> DataFrame:
    """(gram, count) over all documents: the given pairs, or all words and such pairs as may be common.

    The latter pairs count only where a slice of text repeats them, so they may have more.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, word, pair in grams(batches):
            found, n = np.unique(pair[pair > 0], return_counts=True)
            if shared.value is None:
                words, n_words = np.unique(word, return_counts=True)
                often = n > max(1, len(word) // COMMON)
                found, n = np.concatenate([words, found[often]]), np.concatenate([n_words, n[often]])
            else:
                wanted = np.isin(found, shared.value, assume_unique=True)
                found, n = found[wanted], n[wanted]
            yield from rows_of({"gram": found.view(np.int64), "n": n})

    return docs.mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("count"))


def signs(pair: np.ndarray) -> np.ndarray:
    """How each word's own logarithm counts: -1 between two words, 1 if it is alone, else 0."""
    after = np.zeros(len(pair), bool)
    after[:-1] = pair[1:] > 0
    return np.where(pair > 0, -after.astype(np.int8), (~after).astype(np.int8))


class Values:
    """Values of common grams, looked up by binary search; a gram that isn't common has NaN."""

    def __init__(self, rows: DataFrame):
        found = rows.select("gram", "value").toArrow()
        keys = np.append(found["gram"].to_numpy().view(np.uint64), np.uint64(0))
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.append(found["value"].to_numpy(), 0.0)[order]

    def of(self, grams: np.ndarray) -> np.ndarray:
        asked, back = np.unique(grams, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, asked), len(self.keys) - 1)
        return np.where(self.keys[at] == asked, self.values[at], np.nan)[back]


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per id ``n_words`` and ``score``, the mean natural logarithm of its words' scores.

    Counts are over all documents given.  A document without words, or with a null text, has score
    null; rows with one id, or none, are scored together.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    path, is_word = scratch_path(spark, "gram-counts"), F.col("gram") > 0
    tallies(rows).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.where(is_word).agg(F.sum("count")).first()[0] or 1
    is_common = F.col("count") >= total / COMMON
    words = counts.where(is_word).withColumn("value", F.log("count"))
    pairs = np.sort(counts.where(~is_word & is_common).select("gram").toArrow()["gram"].to_numpy().view(np.uint64))
    common = spark.sparkContext.broadcast((Values(words.where(is_common)), Values(tallies(rows, pairs).withColumn("value", F.log("count")))))
    first = np.log(BACKOFF / total)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, owner, word, pair in grams(batches):
            part = signs(pair) * np.nan_to_num(common.value[0].of(word)) + np.nan_to_num(common.value[1].of(pair))
            n = np.bincount(owner, minlength=len(ids))
            yield from rows_of({"doc_id": ids, "n_words": n, "part": np.bincount(owner, part, len(ids)) + first * (n > 0)})

    def rarer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, owner, word, pair in grams(batches):
            sign = signs(pair)
            rare = [np.isnan(values.of(x)) for values, x in zip(common.value, (word, pair))]
            rare[0] &= sign != 0
            word[sign > 0] |= LONE
            of = np.concatenate([owner[x] for x in rare])
            order = np.argsort(of, kind="stable")
            yield from rows_of({"doc_id": ids.take(pa.array(of[order])), "gram": np.concatenate([word[rare[0]], pair[rare[1]]])[order].view(np.int64)})

    # Dealt by gram once, for counting and for joining the values back: a count that reads the ids
    # too needs the same columns as the join, so Spark reuses the shuffle.
    exploded = rows.mapInArrow(rarer, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("gram", T.LongType(), False)])).repartition("gram")
    counted = exploded.groupBy("gram").agg((F.count("doc_id") + F.count_if(F.col("doc_id").isNull())).alias("count"))
    rare_words = words.where(~is_common)
    own = rare_words.select("gram", (-F.col("value")).alias("own")).unionByName(
        rare_words.select(F.col("gram").bitwiseOR(F.lit(int(LONE))).alias("gram"), F.col("value").alias("own")))
    # A word's count is the one over all its places, not over those exploded.
    values = counted.join(own, "gram", "left").select("gram", F.coalesce("own", F.log("count")).alias("value"))
    rest = exploded.join(values, "gram").select("doc_id", F.lit(0).cast("long").alias("n_words"), F.col("value").alias("part"))
    sums = rows.mapInArrow(summed, "doc_id long, n_words long, part double").unionByName(rest)
    return sums.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("part").alias("part")).select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("part") / F.col("n_words")).alias("score"))
