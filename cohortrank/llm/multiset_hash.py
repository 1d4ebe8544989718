"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, modulo powers of two.  So the order of paragraphs doesn't matter, and adding
or removing a paragraph adds or subtracts its vector, without reading the rest.

A vector has two parts.  ``EXACT`` 64-bit lanes are a hash of the whole paragraph; sums of them are
equal only for equal paragraphs.  ``NEAR`` 32-bit lanes hold a sketch of the paragraph's byte
grams, each adding or subtracting one in one lane; inner products of such sums estimate how much
two documents share; a gram that recurs weighs as the square of its count.  A lane holds counts up to two thousand
million, more than a text has grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.llm import buffers

EXACT, NEAR, GRAM = 8, 128, 8
WIDTH = EXACT * 8 + NEAR * 4


def vectors(texts: list[str], parts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The exact and near lanes of each text, which is cut into paragraphs at line feeds.

    An empty text has no paragraphs and gives zeros, unless the texts are ``parts`` of longer ones:
    then it is an empty paragraph.
    """
    data, offsets = buffers.flat(pa.array(texts, pa.large_string()))
    exact, near = np.zeros((len(texts), EXACT), np.uint64), np.zeros((len(texts), NEAR), np.uint32)
    whole = np.flatnonzero((np.diff(offsets) > 0) | parts)
    breaks = np.flatnonzero(data == 10)
    owner = np.concatenate([whole, np.searchsorted(offsets, breaks, side="right") - 1])
    starts = np.concatenate([offsets[whole], breaks + 1])
    ends = np.concatenate([breaks, offsets[whole + 1]])
    starts, ends, owner = np.sort(starts), np.sort(ends), np.sort(owner)
    if not len(starts):
        return exact, near
    raw, digest = data.tobytes(), hashlib.blake2b
    lanes = np.frombuffer(b"".join([digest(raw[s:e]).digest() for s, e in zip(starts.tolist(), ends.tolist())]), "<u8").reshape(-1, EXACT)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    exact[owner[first]] = np.add.reduceat(lanes, first, axis=0)

    # Grams are byte runs of one length inside a paragraph; a shorter paragraph is one gram itself.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(buffers.BYTE_VALUES[data] * buffers.powers(buffers.MULTIPLIER, len(data)))])
    inside = np.ones(len(data) + 1, bool)
    inside[breaks] = False
    for back in range(1, GRAM):
        inside[(ends - back)[ends >= back]] = False
    short = (ends - starts < GRAM) & (ends > starts)
    inverse, text_of = buffers.powers(buffers.INVERSE, len(data) + 1), np.repeat(np.arange(len(texts)), np.diff(offsets))
    whole_grams = max(0, len(data) - GRAM + 1)
    inside = inside[:whole_grams]
    value = np.concatenate([((sums[GRAM:] - sums[:whole_grams]) * inverse[:whole_grams])[inside],
                            (sums[ends[short]] - sums[starts[short]]) * inverse[starts[short]]])
    lane = (buffers.mixed(value) & np.uint64(2 * NEAR - 1)).astype(np.int64)
    lane += np.concatenate([text_of[:whole_grams][inside], owner[short]]) * (2 * NEAR)
    counts = np.bincount(lane, minlength=len(texts) * 2 * NEAR).reshape(-1, NEAR, 2)
    near[:] = (counts[..., 0] - counts[..., 1]).astype(np.uint32)
    return exact, near


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """From 0, nothing in common, to 1, row by row; equal fingerprints have 1."""
    x, y = (v[1].view(np.int32).astype(np.float64) for v in (a, b))
    both = (x * x).sum(axis=1) + (y * y).sum(axis=1)
    shared = np.clip(2 * (x * y).sum(axis=1) / np.maximum(both, 1), 0, 1)
    return np.where((a[0] == b[0]).all(axis=1) & (a[1] == b[1]).all(axis=1), 1.0, shared)


def packed(lanes: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    return [a.tobytes() + b.tobytes() for a, b in zip(lanes[0].astype("<u8"), lanes[1].astype("<u4"))]


def unpacked(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH)
    return (np.ascontiguousarray(raw[:, :EXACT * 8]).view("<u8"), np.ascontiguousarray(raw[:, EXACT * 8:]).view("<u4"))


def fingerprints(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint, as bytes; a null text counts as empty.

    All other columns and repeated rows stay as they are; a column of that name is replaced.
    """
    out = docs.drop(fingerprint)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches, text):
            yield buffers.rebuilt(batch, {fingerprint: pa.array(packed(vectors(buffers.text_array(batch, text).to_pylist())), pa.binary())})

    return out.mapInArrow(run, T.StructType([*out.schema.fields, T.StructField(fingerprint, T.BinaryType())]))


def in_order(docs: DataFrame, doc_id: str, ids: DataFrame) -> DataFrame:
    """Deal documents to tasks in ranges of their ids, sorted, so that each row is followed by the next.

    Adds ``follows``: true for a copy of the document that follows the range, which ends it; the
    first document of all follows the last.  Ranges begin at ids that occur, found as approximate
    quantiles, so which document ends a range is known beforehand.  A missing id comes first, and
    equal ids are ordered by text.  The quantiles are taken from ``ids``, which has the same ids and
    costs nothing to read.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    found = ids.agg(F.min(key).alias("least"), F.percentile_approx(key, [i / (4 * n) for i in range(1, 4 * n)], 40 * n).alias("cuts")).first()
    bounds = np.array(sorted({found["least"] or 0, *(found["cuts"] or [])}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("order")).to_numpy(zero_copy_only=False).astype(np.int64)
            place = np.searchsorted(bounds, ids, side="right") - 1
            yield buffers.rebuilt(batch, {"range": pa.array(place, pa.int64()), "follows": pa.array(np.zeros(len(ids), bool))})
            first = np.flatnonzero(bounds[place] == ids)
            if len(first):
                yield buffers.rebuilt(batch.take(pa.array(first)), {
                    "range": pa.array((place[first] - 1) % len(bounds), pa.int64()), "follows": pa.array(np.ones(len(first), bool))})

    ordered = T.StructType([*docs.schema.fields, T.StructField("order", T.LongType()), T.StructField("range", T.LongType()),
                            T.StructField("follows", T.BooleanType())])
    return (docs.withColumn("order", key).mapInArrow(deal, ordered)
            .repartition(n, "range").sortWithinPartitions("range", "follows", "order", "text"))


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document's text, and its text after an edit that takes in the next document.

    From ``doc_id`` and ``text``: the edit replaces the last quarter of the characters by as many
    from the start of the next document by id.  The edited fingerprint is updated from the first
    one: the paragraphs that the edit touches are subtracted, the new ones added.  Returns doc_id,
    n_chars, edited text, both fingerprints as bytes, and the likeness of the first to the edited
    text's and to the next document's.
    """
    schema = "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in buffers.slices(batches, "text"):
            kept += zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("doc_id", "text", "fingerprint", "follows")))
            here = [i for i in range(len(kept) - 1) if not kept[i][3]]
            if here:
                old, new, edited, inner = [], [], [], []
                for i in here:
                    text, following = kept[i][1], kept[i + 1][1]
                    cut = len(text) - len(text) // 4
                    start = text.rfind("\n", 0, cut) + 1
                    edited.append(text[:cut] + following[:len(text) - cut])
                    old.append(text[start:])
                    new.append(edited[-1][start:])
                    inner.append(start > 0)
                own, after = unpacked([kept[i][2] for i in here]), unpacked([kept[i + 1][2] for i in here])
                inner = np.array(inner)
                changed = tuple(np.empty_like(x) for x in own)
                for parts in (False, True):
                    rows = np.flatnonzero(inner == parts)
                    less, more = vectors([old[i] for i in rows], parts), vectors([new[i] for i in rows], parts)
                    for lanes, x, a, b in zip(changed, own, less, more):
                        lanes[rows] = x[rows] - a + b
                yield pa.RecordBatch.from_arrays([
                    pa.array([kept[i][0] for i in here], pa.int64()), pa.array([len(kept[i][1]) for i in here], pa.int64()),
                    pa.array(edited, pa.string()), pa.array([kept[i][2] for i in here], pa.binary()), pa.array(packed(changed), pa.binary()),
                    pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
                    ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            kept = kept[-1:]

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return in_order(fingerprints(own), "doc_id", own.select("doc_id")).mapInArrow(edit, schema)
