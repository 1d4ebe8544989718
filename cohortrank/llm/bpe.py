"""Byte-pair encoding with word ends, driven by an index from each pair to its positions.

Texts are normalised and cut at white space; every distinct piece of a batch is cut into words
and encoded once.  All those words lie in one array of symbols.  An index maps the rank of each mergeable pair to
the positions where it occurs; ranks are applied in ascending order, each to all its positions
at once, and the pairs next to a merge move to the lists of their new ranks.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortrank.llm import buffers

WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACE = regex.compile(r"\p{White_Space}+")
NEVER = np.int32(2**31 - 1)
#: Distinct pieces whose tokens a task keeps between batches.
KEPT_PIECES = 300_000
ROWS_OUT = 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A vocabulary read from a ``tokenizers`` JSON file whose words end in a suffix."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.final = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right, made = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)))
        order = np.argsort(left << 32 | right, kind="stable")
        self.keys, self.ranks = (left << 32 | right)[order], order.astype(np.int32)
        self.left, self.right, self.made = left.astype(np.int32), right.astype(np.int32), made.astype(np.int32)

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (non-empty) words, end to end, and the offset of each word's first."""
        data, offsets = buffers.flat(pa.array(words, pa.large_string()))
        n = len(data)
        symbol = np.append(self.inner[data], np.int32(-1))
        last = offsets[1:] - 1
        symbol[last] = self.final[data[last]]
        following, previous = np.arange(1, n + 2), np.arange(-1, n)
        following[last] = n
        previous[offsets[:-1]] = n
        rank = np.full(n + 1, NEVER, np.int32)
        positions: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """List the pairs that start at these positions under their ranks."""
            found = self.rank_of(symbol[at], symbol[following[at]])
            rank[at] = found
            at, found = at[found != NEVER], found[found != NEVER]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(at)]
            for r, i, j in zip(found[cuts[:-1]].tolist(), cuts, cuts[1:]):
                if r not in positions:
                    heapq.heappush(active, r)
                positions[r].append(at[i:j])

        enter(np.arange(n))
        while active:
            r = heapq.heappop(active)
            lists = positions.pop(r)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = np.sort(at[rank[at] == r])
            at = at[np.diff(at, prepend=-1) > 0]
            if self.left[r] == self.right[r] and len(at) > 1:
                # In a run like "aaaa" every second pair is taken, from the left.
                new_run = np.concatenate([[True], at[1:] != following[at[:-1]]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = following[at]
            after = following[gone]
            symbol[at], following[at], previous[after] = self.made[r], after, at
            rank[gone], symbol[gone] = NEVER, -1
            before = previous[at]
            enter(np.concatenate([before[before != n], at]))
        stays = symbol[:n] >= 0
        counts = np.concatenate([[0], np.cumsum(stays)])
        return symbol[:n][stays], counts[offsets]

    def pieces(self, text: str) -> list[str]:
        """The composed, lower-cased text without its white space; no word spans two pieces."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split also cuts at the separators 0x1C to 0x1F, which aren't white space in Unicode.
        return [x for x in SPACE.split(text) if x] if SEPARATORS.search(text) else text.split()

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


class Encoder:
    """Encodes texts of one task; keeps the tokens of pieces it has met, up to a limit."""

    def __init__(self, vocabulary: WordBpe):
        self.vocabulary = vocabulary
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.reset()

    def reset(self) -> None:
        self.number: dict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        for token in self.vocabulary.special:
            self.number["\n" + token]
        special = np.array(list(self.vocabulary.special.values()), np.int32)
        self.flat, self.bounds = special, np.arange(len(special) + 1)
        self.decoded = [self.vocabulary.tokens[i] for i in special]

    def numbers(self, text: str) -> np.ndarray:
        look = self.number.__getitem__
        if self.special is None or "<" not in text:
            return np.fromiter(map(look, self.vocabulary.pieces(text)), np.int32)
        out: list[int] = []
        for i, part in enumerate(self.special.split(text)):
            out += [look("\n" + part)] if i % 2 else map(look, self.vocabulary.pieces(part))
        return np.array(out, np.int32)

    def encode(self, texts: list[str], decode: bool) -> Iterator[tuple[np.ndarray, str | None]]:
        """The token ids of each text and, if asked for, the text that they decode to."""
        if len(self.number) > KEPT_PIECES:
            self.reset()
        numbers = [self.numbers(t) for t in texts]
        known = len(self.decoded)
        if fresh := list(self.number)[known:]:
            words = [WORD.findall(piece) for piece in fresh]
            ids, offsets = self.vocabulary.encode_words([w for x in words for w in x])
            offsets = offsets[np.concatenate([[0], np.cumsum([len(x) for x in words])])]
            self.flat = np.concatenate([self.flat, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + offsets[1:]])
            tokens = list(map(self.vocabulary.tokens.__getitem__, ids.tolist()))
            cuts = offsets.tolist()
            self.decoded += [" ".join(tokens[i:j]) for i, j in zip(cuts, cuts[1:])] if decode else [""] * len(fresh)
        for piece in numbers:
            first, count = self.bounds[piece], self.bounds[piece + 1] - self.bounds[piece]
            ends = np.cumsum(count)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.flat[np.arange(total) + np.repeat(first - ends + count, count)]
            yield ids, " ".join(map(self.decoded.__getitem__, piece.tolist())) if decode else None


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids",
           decoded: str | None = None) -> DataFrame:
    """Add each text's token ids, packed as little-endian unsigned 32-bit integers.

    ``decoded`` names a further column for the text that the ids decode to: their tokens joined
    by spaces.  A null text is encoded as an empty one, which has no tokens.  Columns with
    these names are replaced; all others, and repeated rows, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordBpe(vocabulary_file))
    added = {ids: T.BinaryType()} | ({decoded: T.StringType()} if decoded else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in buffers.slices(batches, text, 8 * buffers.SLICE_BYTES):
            rows = encoder.encode(buffers.text_array(batch, text).to_pylist(), bool(decoded))
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                packed, back = zip(*(next(rows) for _ in range(part.num_rows)))
                columns = {ids: pa.array([x.astype("<u4").tobytes() for x in packed], pa.binary())}
                yield buffers.rebuilt(part, columns | ({decoded: pa.array(back, pa.string())} if decoded else {}))

    schema = T.StructType([T.StructField(f.name, added.get(f.name, f.dataType)) for f in docs.schema.fields]
                          + [T.StructField(n, k) for n, k in added.items() if n not in docs.columns])
    return docs.mapInArrow(run, schema)
