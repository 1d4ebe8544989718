"""Near-duplicate documents by SimHash, found by meeting in the middle.

Two fingerprints at most ``2 r`` bits apart have a value in common that is at most ``r`` bits away
from each.  So every distinct fingerprint emits all values within ``r`` bits of itself, the values
are shuffled, and fingerprints that meet at one are compared.  A value is shared by at most as
many distinct fingerprints as it has such neighbours itself, whatever the data; equal documents
are one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.functions.components import connected_components
from cohortrank.functions.frames import ensure_checkpoint_dir
from cohortrank.llm import buffers

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 2, 42

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
WORD_BYTE = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))


def simhash(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprints of texts.

    Each run of so many words, joined by single spaces, is hashed; a bit is set if it is set in
    more than half of the hashes.  A text of fewer words is one shingle, one without words gives 0.
    """
    data, offsets = buffers.flat(texts)
    inside = WORD_BYTE[data]
    starts, ends = buffers.runs(inside, offsets)
    if not len(starts):
        return np.zeros(len(texts), np.uint64)
    # Keep the words and one byte after each, which becomes a space.
    length = ends - starts
    to = np.concatenate([[0], np.cumsum(length + 1)])
    joined = np.full(to[-1], 32, np.uint8)
    joined[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = LOWER[data[inside]]
    joined = joined.tobytes()
    bounds = np.searchsorted(starts, offsets)
    begins, stops = to[:-1].tolist(), (to[1:] - 1).tolist()
    digest, out = xxhash.xxh64_intdigest, np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        if a < b:
            last = min(a + shingle_words, b) - 1
            hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(begins[a:b], stops[last:b])], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            above = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
            out[i] = np.packbits(above, bitorder="little").view("<u8")[0]
    return out


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace the text by its ``simhash``, a 64-bit number; a null text counts as empty."""
    schema = T.StructType([*docs.drop(text, "simhash").schema.fields, T.StructField("simhash", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches, text):
            found = simhash(buffers.text_array(batch, text), shingle_words).view(np.int64)
            columns = {"simhash": pa.array(found, pa.int64())}
            yield buffers.rebuilt(batch.select(schema.names[:-1]), columns)

    return docs.drop("simhash").mapInArrow(run, schema)


def ball(radius: int) -> list[int]:
    """The masks that change at most ``radius`` of 64 bits, as signed numbers."""
    masks = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits of each other.

    ``prints`` has distinct values ``simhash``, each with a number ``node``.  At each shared value
    the fingerprints are linked to the smallest of them rather than in all pairs, which joins the
    same groups.  For an odd distance the balls reach one bit too far and a group may hold members
    that aren't linked; there each member is compared with the others, of which there are few.
    """
    radius = (max_distance + 1) // 2
    variants = prints.select("node", "simhash", F.explode(F.array(*map(F.lit, ball(radius)))).alias("mask")).select(
        F.col("simhash").bitwiseXOR(F.col("mask")).alias("variant"), "node", "simhash")
    together = Window.partitionBy("variant")
    if max_distance % 2 == 0:
        # All members lie within the radius of the shared value, so within the distance of each other.
        met = variants.withColumn("first", F.min(F.struct("node", "simhash")).over(together))
        pairs = met.select(F.col("first.node").alias("a"), F.col("node").alias("b"),
                           F.bit_count(F.col("simhash").bitwiseXOR(F.col("first.simhash"))).alias("distance"))
    else:
        other = variants.select("variant", F.col("node").alias("b"), F.col("simhash").alias("other"))
        pairs = variants.join(other, "variant").select(
            F.col("node").alias("a"), "b", F.bit_count(F.col("simhash").bitwiseXOR(F.col("other"))).alias("distance"))
    return pairs.where((F.col("a") < F.col("b")) & (F.col("distance") <= max_distance)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, keep: Sequence[str] = ()) -> DataFrame:
    """Per document its id, ``simhash`` and ``component_id``, and the columns to ``keep``.

    The component is the smallest id that can be reached over links of fingerprints at most
    ``max_distance`` bits apart, its own included.  Documents without words have fingerprint 0 and
    are linked like any other.  A row without an id is grouped with others but names no component;
    repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), *keep)
    marked = fingerprints(own, "_text", shingle_words).checkpoint()
    prints = marked.groupBy("simhash").agg(F.min("_id").alias("node")).where("node is not null").checkpoint()
    groups = connected_components(near_links(prints, max_distance))
    named = prints.join(groups, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "simhash", "left").select(F.col("_id").alias(doc_id), "simhash", "component_id", *keep)
