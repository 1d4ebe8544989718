"""Find secrets in texts: known forms by pattern, and random strings by character Markov models.

Two first-order models of characters are trained on labelled samples, one on random strings and
one on ordinary identifiers.  A long token that the first explains better, by its log-likelihood
ratio per character, is taken for a key even if no pattern knows its form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.llm import buffers, samples

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
#: Tokens that the models judge: all long ones.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_RATIO = 1.0
#: Bounds of what the model of ordinary strings learns from: so many documents, and distinct words of them.
SAMPLE_DOCS, SAMPLE_WORDS = 500, 50_000

_code = np.full(128, len(ALPHABET), np.int64)
_code[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def codes(token: str) -> np.ndarray:
    return _code[np.frombuffer(token.encode("ascii", "replace"), np.uint8)]


def markov(tokens: list[str]) -> np.ndarray:
    """Log-probabilities of each character after each other, with a little added to every count."""
    n = len(ALPHABET) + 1
    counts = np.full((n, n), 0.1)
    for t in tokens:
        c = codes(t)
        np.add.at(counts, (c[:-1], c[1:]), 1)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def random_strings(n: int = 4000, seed: int = 11) -> list[str]:
    """Samples labelled as random: keys drawn evenly from the alphabets that keys are written in."""
    rng = np.random.default_rng(seed)
    alphabets = ["0123456789abcdef", ALPHABET[:62], ALPHABET[26:62], ALPHABET[:64], ALPHABET[:52], ALPHABET[:26], ALPHABET[26:52]]
    return ["".join(rng.choice(list(alphabets[i % len(alphabets)]), 32)) for i in range(n)]


def identifiers(words: list[str], n: int = 20000, seed: int = 12) -> list[str]:
    """Samples labelled as ordinary: words joined as names in code, paths and addresses are, numbers, and rules of one character."""
    rng = np.random.default_rng(seed)
    words = words or ["name", "value", "index", "table"]
    out = []
    for i in range(n):
        a, b, c = (words[j] for j in rng.integers(0, len(words), 3))
        out.append([a + b.title() + c.title(), f"{a}_{b}_{c}", f"{a}-{b}-{c}", f"{a}/{b}/{c}", f"{a}_{b}{i % 100}",
                    f"{a.upper()}_{b.upper()}_{i % 3000}", f"{a}-{2000 + i % 40}-{i % 12 + 10}-{i % 28 + 10}",
                    a + b + c, (a + b + c).upper(), "".join(map(str, rng.integers(0, 10, 24))), ALPHABET[i // 11 % len(ALPHABET)] * 24][i % 11])
    return out


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """The log-likelihood ratios of character pairs, random against ordinary.

    Ordinary words come from a sample of at most ``SAMPLE_DOCS`` documents; of more than
    ``SAMPLE_WORDS`` distinct ones, those with the smallest hashes stay.
    """
    some = samples.rows_by_label(docs.withColumn("_all", F.lit(1)), doc_id, "_all", SAMPLE_DOCS)
    words = some.select(F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit("[A-Za-z]{3,12}"), 0)))
                        .alias("w")).distinct().orderBy(F.xxhash64("w"), "w").limit(SAMPLE_WORDS).collect()
    return markov(random_strings()) - markov(identifiers([r["w"] for r in words]))


def find(text: str, ratios: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets, in this order; kinds are numbered as in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    unknown, at, covered = [], 0, 0
    for m in TOKEN.finditer(text):
        # Tokens come in order, so each known span is passed once: those before the token's end reach to ``covered``.
        while at < len(found) and found[at][0] < m.end():
            covered = max(covered, found[at][2])
            at += 1
        if covered <= m.start():
            c = codes(m[0])
            if ratios[c[:-1], c[1:]].mean() >= LEAST_RATIO:
                unknown.append((m.start(), 3, m.end()))
    return sorted(found + unknown)


def secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text", mask: str | None = None) -> DataFrame:
    """Add ``secrets``, a list of (kind, start, end) by start in characters, end exclusive.

    With ``mask``, every span in the text is replaced by it.  A null text has no secrets.  All
    other columns and repeated rows stay as they are; a column ``secrets`` is replaced.
    """
    kind = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    out = docs.drop("secrets")
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def masked(value: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        if not spans:
            return value
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [value[at:start], mask]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches, text):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            found = [find(t or "", shared.value) for t in texts]
            columns = {"secrets": pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in found], arrow)}
            if mask is not None:
                columns[text] = pa.array([masked(t, x) for t, x in zip(texts, found)], pa.string())
            yield buffers.rebuilt(batch, columns)

    return out.mapInArrow(run, T.StructType([*out.schema.fields, T.StructField("secrets", T.ArrayType(kind))]))
