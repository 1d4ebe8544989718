"""Allow and block URLs by a list of host and path rules, held as a sorted array of digests.

A rule such as ``example.org/news`` fits its host, all subdomains, and every path that begins with
its own; the longest fitting rule wins.  The list is an array of sorted 64-bit XXH64 keys with the
full rules beside it.  Each executor writes it to its own Spark folder once and maps the files
into memory, so its workers share one copy and only touched pages are read.  All
candidate rules of a batch of URLs are looked up in one vectorised binary search, and each hit is
compared with the stored rule, so two texts with one digest can't be mixed up.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rules that one pass ships to the executors; a longer list takes more passes.
BLOCK_RULES = 5_000_000
HOST_END, PATH_END = re.compile("[/?#]"), re.compile("[?#]")
LOWER = {c: c + 32 for c in range(65, 91)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path of a URL; both empty without a ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = HOST_END.search(rest)
    host, rest = (rest[:end.start()], rest[end.start():]) if end else (rest, "")
    return host.translate(LOWER), PATH_END.split(rest, maxsplit=1)[0]


def digest_array(rules: Iterable[tuple[str, str]]) -> dict[str, np.ndarray]:
    """The arrays of a list of (rule, verdict), sorted by digest; of equal rules the last counts."""
    entries = sorted((xxhash.xxh64_intdigest(r), r.encode(), v == "block") for r, v in dict(rules).items())
    return {
        "keys": np.array([k for k, _, _ in entries], np.uint64),
        "ends": np.cumsum([len(r) for _, r, _ in entries], dtype=np.int64),
        "text": np.frombuffer(b"".join(r for _, r, _ in entries), np.uint8),
        "blocks": np.array([b for _, _, b in entries], bool),
        "path_lengths": np.unique([len(r.decode()) - r.decode().index("/") for _, r, _ in entries]).astype(np.int64)}


class Mapped:
    """The arrays as memory maps of files in this executor's Spark folder, written if missing."""

    def __init__(self, arrays, name: str):
        folder = os.path.join(os.path.abspath(SparkFiles.getRootDirectory()), name)
        os.makedirs(folder, exist_ok=True)
        for part in ("keys", "ends", "text", "blocks", "path_lengths"):
            path = os.path.join(folder, f"{part}.npy")
            if not os.path.exists(path):
                own = f"{path}.{uuid.uuid4().hex}.npy"
                np.save(own, arrays.value[part])
                os.replace(own, path)
            setattr(self, part, np.load(path, mmap_mode="r") if arrays.value[part].size else arrays.value[part])

    def rule(self, i: int) -> str:
        return self.text[self.ends[i - 1] if i else 0:self.ends[i]].tobytes().decode()

    def longest(self, parts: list[tuple[str, str]]) -> list[int]:
        """For each (host, path) the place of its longest rule, or -1."""
        texts, owner = [], []
        lengths = self.path_lengths.tolist()
        for i, (host, path) in enumerate(parts):
            starts = [paths for n in lengths if n <= len(path) and (paths := path[:n])]
            while host and starts:
                texts += [host + p for p in starts]
                owner += [i] * len(starts)
                host = host.partition(".")[2]
        found = [-1] * len(parts)
        if not texts or not len(self.keys):
            return found
        keys = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        first = np.searchsorted(self.keys, keys)
        best = [0] * len(parts)
        for c in np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == keys).tolist():
            place = int(first[c])
            while place < len(self.keys) and self.keys[place] == keys[c]:
                if self.rule(place) == texts[c] and len(texts[c]) > best[owner[c]]:
                    best[owner[c]], found[owner[c]] = len(texts[c]), place
                place += 1
        return found


def judge(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to each row.

    ``rules`` are pairs of a rule and ``allow`` or ``block``.  A URL that no rule fits isn't
    listed and gets ``otherwise``.  A null URL has an empty host and path, which fit no rule.  All
    other columns and repeated rows stay; columns with the new names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    out = pages.drop(*added)
    schema = T.StructType([*out.schema.fields, *(T.StructField(n, T.StringType()) for n in added)])
    rules = list(dict(rules).items())
    for at in range(0, len(rules) or 1, BLOCK_RULES):
        shared = pages.sparkSession.sparkContext.broadcast(digest_array(rules[at:at + BLOCK_RULES]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared, name=f"url-rules-{uuid.uuid4().hex}",
                first=at == 0) -> Iterator[pa.RecordBatch]:
            index = Mapped(shared, name)
            for batch in batches:
                parts = [host_and_path(u) for u in batch.column(batch.schema.get_field_index(url)).to_pylist()]
                places = index.longest(parts)
                found = [None if i < 0 else index.rule(i) for i in places]
                verdicts = [otherwise if i < 0 else "block" if index.blocks[i] else "allow" for i in places]
                if not first:
                    before = zip(*(batch.column(batch.schema.get_field_index(n)).to_pylist() for n in ("rule", "verdict")))
                    found, verdicts = zip(*(max(a, b, key=lambda x: len(x[0] or "")) for a, b in
                                            zip(before, zip(found, verdicts)))) if places else ([], [])
                names = [*batch.schema.names, *(n for n in added if n not in batch.schema.names)]
                new = dict(zip(added, [[h for h, _ in parts], [p for _, p in parts], found, verdicts]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(new[n], pa.string()) if n in new else batch.column(batch.schema.get_field_index(n)) for n in names], names)

        out = out.mapInArrow(run, schema)
    return out
