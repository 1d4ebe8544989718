"""Text quality from random-indexing word vectors, pooled per document, and a small network.

Every word form has a sparse random index vector.  Its word vector adds up the index vectors of
the forms around it in a training sample, so forms used alike lie close together.  A document is
the mean of its words' vectors; a network of two layers turns that into a probability, which a
temperature fitted on rows kept aside calibrates.

A form is the word itself if the sample holds it, else its shape: the kinds of its first two and last
characters and its closing punctuation.  A word that repeats the one before it has a form of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.llm import buffers, samples

DIMENSIONS, HIDDEN, EPOCHS = 48, 24, 400
#: Bound on the words with vectors of their own, which every task holds; a sample of more keeps the most frequent.
MOST_WORDS = 200_000
POOLED_TEXTS = 100
SAMPLE_PER_LABEL = 1500

_byte = np.arange(256)
SPACE = (_byte == 32) | ((_byte >= 9) & (_byte <= 13))
#: 0 lower case or beyond ASCII, 1 upper case, 2 digit; punctuation stands for itself.
KIND = np.where((_byte >= 48) & (_byte <= 57), 2, np.where((_byte >= 65) & (_byte <= 90), 1, np.where(
    (_byte >= 128) | ((_byte >= 97) & (_byte <= 122)), 0, _byte)))


def forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word the hash of its text, the number of its shape, and the text it is in."""
    data, offsets = buffers.flat(texts)
    inside = ~SPACE[data]
    starts, ends = buffers.runs(inside, offsets)
    words = buffers.run_hashes(data, inside, starts)
    second, before = np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts)
    shape = ((KIND[data[starts]] * 128 + KIND[data[second]]) * 128 + KIND[data[before]]) * 128 + KIND[data[ends - 1]]
    owner = np.searchsorted(offsets, starts, side="right") - 1
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    words[again], shape[again] = 0, -1
    return words, shape, owner


def index_vectors(forms: np.ndarray) -> np.ndarray:
    """Sparse random vectors: four entries of plus or minus one, drawn from the form's hash."""
    out = np.zeros((len(forms), DIMENSIONS), np.float32)
    bits = buffers.mixed(forms.astype(np.uint64) + np.uint64(1))
    for _ in range(4):
        out[np.arange(len(forms)), (bits >> np.uint64(8)) % np.uint64(DIMENSIONS)] += np.where(bits & np.uint64(1), 1, -1)
        bits = buffers.mixed(bits)
    return out


class WordVectors:
    """Vectors of all words and shapes in a sample; a shape not met there has a zero vector."""

    def __init__(self, texts: pa.Array):
        words, shape, owner = forms(texts)
        found, count = np.unique(words, return_counts=True)
        self.words = np.sort(found[np.argsort(-count, kind="stable")[:MOST_WORDS]])
        self.shapes = np.unique(shape)
        self.vectors = np.zeros((len(self.words) + len(self.shapes) + 1, DIMENSIONS), np.float32)
        if len(words):
            form = self.form(words, shape)
            own = index_vectors(np.concatenate([self.words, self.shapes.astype(np.uint64), np.zeros(1, np.uint64)]))
            beside = np.flatnonzero(owner[1:] == owner[:-1])
            for a, b in ((beside, beside + 1), (beside + 1, beside)):
                for d in range(DIMENSIONS):
                    self.vectors[:, d] += np.bincount(form[a], own[form[b], d], len(own))
            self.vectors /= np.maximum(np.linalg.norm(self.vectors, axis=1, keepdims=True), 1)
            self.vectors += own / 2
            self.vectors[-1] = 0

    def form(self, words: np.ndarray, shape: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        near = np.minimum(np.searchsorted(self.shapes, shape), len(self.shapes) - 1)
        shaped = np.where(self.shapes[near] == shape, len(self.words) + near, len(self.vectors) - 1)
        return np.where(self.words[at] == words, at, shaped)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """The mean word vector of each text; zeros for a text without words."""
        words, shape, owner = forms(texts)
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        if len(words) and len(self.words):
            form = self.form(words, shape)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            out[owner[first]] = np.add.reduceat(self.vectors[form], first, axis=0) / np.diff(first, append=len(words))[:, None]
        return out


class Network:
    """Two layers of weights, trained by full-batch Adam, and a temperature for its log-odds."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        aside = rng.random(len(x)) < 0.25
        self.weights = [rng.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        fit_x, fit_y = self.scaled(x[~aside]), y[~aside]
        m, v = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, EPOCHS + 1 if len(fit_x) else 1):
            a, b, c, d = self.weights
            hidden = np.maximum(fit_x @ a + b, 0)
            error = (1 / (1 + np.exp(-(hidden @ c + d))) - fit_y) / len(fit_y)
            back = np.outer(error, c) * (hidden > 0)
            slopes = [fit_x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, np.array([error.sum()])]
            for i, g in enumerate(slopes):
                m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                self.weights[i] = self.weights[i] - 0.02 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
        if aside.any():
            odds, truth = self.log_odds(x[aside]), y[aside]
            self.temperature = min(np.geomspace(0.5, 8, 40), key=lambda t: np.logaddexp(0, np.where(truth > 0, -odds, odds) / t).mean())

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -10, 10)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(self.scaled(x) @ a + b, 0) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x) / self.temperature, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          per_label: int = SAMPLE_PER_LABEL) -> tuple[WordVectors, Network]:
    """Learn from at most ``per_label`` documents of each label, 0 or 1; a null label is none."""
    chosen = samples.rows_by_label(labels.where(F.col(label).isin(0, 1)), doc_id, label, per_label).select(doc_id, label).toPandas()
    known = docs.where(F.col(doc_id).isin(chosen[doc_id].tolist())).dropDuplicates([doc_id]).select(doc_id, text).toPandas()
    rows = chosen.merge(known, on=doc_id)
    texts = pa.array(rows[text].fillna(""), pa.large_string())
    vectors = WordVectors(texts)
    # In parts, since pooling holds a vector for every word.
    x = np.concatenate([vectors.pooled(texts[i:i + POOLED_TEXTS]) for i in range(0, len(texts), POOLED_TEXTS)] or [np.zeros((1, DIMENSIONS))])
    return vectors, Network(x, rows[label].to_numpy(float) if len(rows) else np.full(1, 0.5))


def score(docs: DataFrame, model: tuple[WordVectors, Network], text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text has label 1.

    A null text counts as empty, and all texts without words have one score.  All other columns
    and repeated rows stay as they are; a column ``score`` is replaced.
    """
    out = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in buffers.slices(batches, text, buffers.SLICE_BYTES // 2):
            found = network.probability(vectors.pooled(buffers.text_array(batch, text)))
            yield buffers.rebuilt(batch, {"score": pa.array(found, pa.float64())})

    return out.mapInArrow(run, T.StructType([*out.schema.fields, T.StructField("score", T.DoubleType())]))
