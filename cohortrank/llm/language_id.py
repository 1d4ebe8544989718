"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  A word may be cut
into pieces in many ways; a forward pass adds up the probabilities of all of them, so no single
segmentation has to be right.  A text's score is the product over its words.  The same passes,
run in both directions over a bounded labelled sample, train the probabilities by expectation
maximisation.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortrank.llm import buffers, samples

SAMPLE_PER_LANGUAGE, ROUNDS = 150, 2
#: Bytes of distinct words that are scored at a time; a longer word is scored alone.
BLOCK_BYTES = 1 << 17
#: Words whose scores a task keeps between batches.
KEPT_WORDS = 500_000
#: Words that count towards the certainty of a score: more evidence doesn't make it surer.
EVIDENCE = 12
UNDETERMINED = "und"

_byte = np.arange(256)
LETTER = (_byte >= 128) | ((_byte >= 97) & (_byte <= 122))


def read_pieces(path: str) -> Pieces:
    """All pieces of a file of base64 pieces and ranks, and all single bytes."""
    with open(path, "rb") as f:
        return Pieces({base64.b64decode(line.split()[0]) for line in f if line.strip()} | {bytes([i]) for i in range(256)})


class Pieces:
    """A vocabulary, kept as hashes of all beginnings of its pieces."""

    STEP = 0x9E3779B97F4A7C15

    def __init__(self, pieces: set[bytes]):
        self.count, known = len(pieces), {}
        for number, piece in enumerate(sorted(pieces)):  # a piece comes after all its beginnings
            key = 0
            for byte in piece:
                key = (key * self.STEP + byte + 1) % 2**64
                known.setdefault(key, -1)
            known[key] = number
        self.keys = np.array(sorted(known), np.uint64)
        #: The piece that each beginning is, or -1.
        self.number = np.array([known[k] for k in self.keys.tolist()], np.int64)
        #: Tells most bytes that begin no piece before they are searched for.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.slot(self.keys)] = True

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return buffers.mixed(keys) >> np.uint64(42)

    def inside(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece that lies in one of the words."""
        limit = np.repeat(bounds[1:], np.diff(bounds))
        at, key, n, out = np.arange(len(data)), np.zeros(len(data), np.uint64), 0, [np.zeros((3, 0), np.int64)]
        while len(at):
            key = key * np.uint64(self.STEP) + data[at + n] + np.uint64(1)
            n += 1
            some = np.flatnonzero(self.maybe[self.slot(key)])
            near = np.minimum(np.searchsorted(self.keys, key[some]), len(self.keys) - 1)
            same = self.keys[near] == key[some]
            at, key, number = at[some[same]], key[some[same]], self.number[near[same]]
            whole = number >= 0
            out.append(np.stack([at[whole], at[whole] + n, number[whole]]))
            more = at + n < limit[at]
            at, key = at[more], key[more]
        return tuple(np.concatenate(out, axis=1))


class Segmentations:
    """All ways to cut words into pieces.

    No segmentation crosses a place that lies inside no piece.  Such places, and so the ends of
    words, part the bytes into stretches whose probabilities multiply; this is exact for words of
    any length, and lets all stretches advance together.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, bounds: np.ndarray):
        self.start, self.end, self.piece = pieces.inside(data, bounds)
        self.bounds, places = bounds, np.arange(len(data) + 1)
        within = np.bincount(self.start + 1, minlength=len(places)) - np.bincount(self.end, minlength=len(places))
        self.parted = np.cumsum(within) == 0
        self.first = np.maximum.accumulate(np.where(self.parted, places, 0))
        self.last = np.minimum.accumulate(np.where(self.parted, places, len(data))[::-1])[::-1]

    def sums(self, chance: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log-probability, by language, of all segmentations of a stretch up to each place, or from it."""
        source, target = (self.end, self.start) if backward else (self.start, self.end)
        step = self.last[self.end] - self.start if backward else self.end - self.first[self.start]
        order = np.lexsort((target, step))
        source, target, piece, step = source[order], target[order], self.piece[order], step[order]
        total = np.zeros((len(self.parted), chance.shape[1]))
        edges = np.flatnonzero(np.diff(step, prepend=0, append=-1)).tolist()
        for i, j in zip(edges, edges[1:]):
            way = chance[piece[i:j]] + np.where(self.parted[source[i:j], None], 0, total[source[i:j]])
            new = np.diff(target[i:j], prepend=-1) != 0
            top = np.maximum.reduceat(way, np.flatnonzero(new))
            total[target[i:j][new]] = top + np.log(np.add.reduceat(np.exp(way - top[np.cumsum(new) - 1]), np.flatnonzero(new)))
        return total

    def score(self, chance: np.ndarray) -> np.ndarray:
        """The log-probability of each word in each language."""
        return np.add.reduceat(np.where(self.parted[:, None], self.sums(chance), 0)[1:], self.bounds[:-1])

    def expected(self, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of the words, in each language."""
        before, after = self.sums(chance), self.sums(chance, backward=True)
        whole = before[self.last[self.end]]
        before[self.parted] = after[self.parted] = 0
        used = np.exp(before[self.start] + chance[self.piece] + after[self.end] - whole)
        used *= weight[np.searchsorted(self.bounds, self.start, side="right") - 1]
        return np.stack([np.bincount(self.piece, u, len(chance)) for u in used.T], axis=1)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct lower-cased stretches of letters.

    Returns their hashes, ascending, the bytes of all texts, where each word starts and ends in
    them, and for each word of the texts its place among the distinct ones and its text.
    """
    data, offsets = buffers.flat(pc.utf8_lower(texts))
    inside = LETTER[data]
    starts, ends = buffers.runs(inside, offsets)
    hashes, first, row = np.unique(buffers.run_hashes(data, inside, starts), return_index=True, return_inverse=True)
    return hashes, data, starts[first], ends[first], row, np.searchsorted(offsets, starts, side="right") - 1


def blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The words, each after a space, in blocks: which ones, their bytes, and where each begins."""
    reach, i = np.cumsum(ends - starts + 1), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(reach, (reach[i - 1] if i else 0) + BLOCK_BYTES, side="right")))
        length = ends[i:j] - starts[i:j] + 1
        bounds = np.concatenate([[0], np.cumsum(length)])
        words = data[np.maximum(np.arange(bounds[-1]) + np.repeat(starts[i:j] - 1 - bounds[:-1], length), 0)]
        words[bounds[:-1]] = 32
        yield slice(i, j), words, bounds
        i = j


class PieceModels:
    """The logarithm of each piece's probability in each language."""

    def __init__(self, pieces: Pieces, languages: list[str], chance: np.ndarray):
        self.pieces, self.languages, self.chance = pieces, languages, chance

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log-probability of each word in each language."""
        return np.concatenate([np.zeros((0, len(self.languages))), *(
            Segmentations(self.pieces, *words).score(self.chance) for _, *words in blocks(data, starts, ends))])


class KnownWords:
    """The scores of the words that a task has met, up to a limit."""

    def __init__(self, models: PieceModels):
        self.models = models
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(models.languages)))

    def score(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log-probabilities of words with these ascending hashes."""
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if len(self.hashes) + new.sum() > KEPT_WORDS:
            self.hashes, self.scores, new = self.hashes[:0], self.scores[:0], np.ones(len(hashes), bool)
        merged = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.scores = np.concatenate([self.scores, self.models.score(data, starts[new], ends[new])])[order]
        return self.scores[np.searchsorted(self.hashes, hashes)]


def train(docs: DataFrame, pieces_file: str, doc_id: str = "doc_id", text: str = "text", language: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> PieceModels:
    """Learn from at most ``per_language`` documents of each language; a null language is no label."""
    rows = samples.rows_by_label(docs.where(docs[text].isNotNull()), doc_id, language, per_language).select(language, text).toPandas()
    languages = sorted(rows[language].unique())
    pieces = read_pieces(pieces_file)
    if not languages:
        return PieceModels(pieces, [], np.zeros((pieces.count, 0)))
    _, data, starts, ends, row, owner = distinct_words(pa.array(rows[text], pa.large_string()))
    spoken = np.searchsorted(languages, rows[language])[owner]
    weight = np.bincount(row * len(languages) + spoken, minlength=len(starts) * len(languages)).reshape(-1, len(languages)).astype(float)
    chance = np.full((pieces.count, len(languages)), -np.log(pieces.count))
    for _ in range(ROUNDS):
        counts = np.full(chance.shape, 0.01)
        for some, *words in blocks(data, starts, ends):
            counts += Segmentations(pieces, *words).expected(chance, weight[some])
        chance = np.log(counts / counts.sum(axis=0))
    return PieceModels(pieces, languages, chance)


def identify(docs: DataFrame, models: PieceModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the certainty of it from 0 to 1, from the text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language
    was learned.  All other columns and repeated rows stay; columns with these names are replaced.
    """
    out = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        known = KnownWords(models)
        names = np.array([*models.languages, UNDETERMINED], object)
        for batch in buffers.slices(batches, text):
            texts = buffers.text_array(batch, text)
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best, score = np.full(len(texts), len(models.languages)), np.zeros(len(texts))
            if models.languages:
                *words, row, owner = distinct_words(texts)
                by_word = known.score(*words)[row]
                total = np.stack([np.bincount(owner, by_word[:, k], len(texts)) for k in range(by_word.shape[1])], axis=1).astype(float)
                seen = np.bincount(owner, minlength=len(texts))
                total *= (np.minimum(seen, EVIDENCE) / np.maximum(seen, 1))[:, None]
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                best, score = np.where(lettered, share.argmax(axis=1), best), np.where(lettered, share.max(axis=1), 0)
            yield buffers.rebuilt(batch, {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score, pa.float64())})

    return out.mapInArrow(run, T.StructType([*out.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
