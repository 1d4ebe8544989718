"""Token counts of texts without their tokens.

A byte-level vocabulary never joins bytes across pre-tokens (a word with the space before it, a
number, a group of signs).  So each distinct pre-token is tokenized once, its number of pieces is
joined to the texts' pre-token frequencies, and the products are summed per text.

Pre-tokens that are common in a sample are counted beforehand and broadcast, so the tasks that cut
the texts resolve them at once; only rarer ones are shuffled.  Which ones those are changes the
amount shuffled, never a count.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortrank.functions.frames import scratch_path
from cohortrank.llm import buffers

#: How byte-level vocabularies cut a text.  Python's own \s has four control characters more.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Texts sampled for common pre-tokens, and how many of those, of at most so many bytes, are broadcast.
SAMPLED_TEXTS, COMMON, COMMON_BYTES = 10_000, 200_000, 40
ENCODED_AT_ONCE = 2_000


@cache
def newer_characters() -> frozenset[str]:
    """Letters and digits of later Unicode versions than the tokenizer library may know."""
    characters = "".join(map(chr, range(0x370, 0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", characters) if unicodedata.category(c) == "Cn")


def cut(text: str) -> list[str]:
    if text.isascii() or newer_characters().isdisjoint(text):
        return PRE_TOKEN.findall(text)
    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


def pre_tokens(text: str, special: re.Pattern | None) -> list[str]:
    """The pre-tokens of a text; the vocabulary's special strings are pre-tokens of their own."""
    if special is None or not special.search(text):
        return cut(text)
    return [p for i, part in enumerate(special.split(text)) for p in ([part] if i % 2 else cut(part))]


def special_strings(vocabulary: str) -> re.Pattern | None:
    found = [re.escape(t["content"]) for t in json.loads(vocabulary)["added_tokens"]]
    return re.compile(f"({'|'.join(found)})") if found else None


def pieces(tokenizer: Tokenizer, strings: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]


def with_pieces(distinct: DataFrame, vocabulary: str) -> DataFrame:
    """Distinct pre-tokens (column ``piece``) with their number of tokens, ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(vocabulary)
        for batch in buffers.slices(batches, "piece"):
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                part = batch.slice(at, ENCODED_AT_ONCE)
                yield buffers.rebuilt(part, {"size": pa.array(pieces(tokenizer, part.column(0).to_pylist()), pa.int64())})

    return distinct.select("piece").mapInArrow(run, "piece string, size long")


def common_sizes(texts: DataFrame, vocabulary: str) -> dict[str, int]:
    """The tokens of each pre-token that many of a sample of the texts hold, at most ``COMMON`` of them."""
    special = special_strings(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slices(batches, "text", buffers.SLICE_BYTES // 2):
            texts_with = Counter(p for t in buffers.text_array(batch, "text").to_pylist() for p in set(pre_tokens(t, special)))
            yield pa.RecordBatch.from_arrays([pa.array(texts_with.keys(), pa.string()), pa.array(texts_with.values(), pa.int64())], ["piece", "texts"])

    sample = texts.sample(min(1.0, SAMPLED_TEXTS / max(1, texts.count())), seed=13)
    ranked = (sample.mapInArrow(run, "piece string, texts long").where(F.octet_length("piece") <= COMMON_BYTES)
              .groupBy("piece").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "piece").limit(COMMON))
    strings = [r["piece"] for r in ranked.select("piece").toLocalIterator()]
    return dict(zip(strings, pieces(Tokenizer.from_str(vocabulary), strings)))


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Replace each text by its number of tokens under a byte-level vocabulary of the ``tokenizers`` library.

    A null or empty text has 0 tokens.  A special string of the vocabulary counts as one token where
    it occurs in a text; no special tokens are added around texts.  Repeated rows are counted one
    by one, and all other columns stay as they are, but for one named ``n_tokens``, which is
    replaced.  The texts' sums and rarer pre-tokens are written once, to the session's checkpoint folder.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    special, known = special_strings(vocabulary), spark.sparkContext.broadcast(common_sizes(docs.select(F.col(text).alias("text")), vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = known.value.get
        for batch in buffers.slices(batches, "text", buffers.SLICE_BYTES // 2):
            sums, rare = [], []
            for string in buffers.text_array(batch, "text").to_pylist():
                total, left = 0, []
                for piece, times in Counter(pre_tokens(string, special)).items():
                    if (n := size(piece)) is None:
                        left.append({"piece": piece, "times": times})
                    else:
                        total += n * times
                sums.append(total)
                rare.append(left)
            kind = pa.list_(pa.struct([("piece", pa.string()), ("times", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sums, pa.int64()), pa.array(rare, kind)], ["row", "others", "known", "rare"])

    others = [F.col(c) for c in docs.columns if c not in (text, n_tokens)]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *others).alias("others"), F.col(text).alias("text"))
    schema = f"row long, others {rows.schema['others'].dataType.simpleString()}, known long, rare array<struct<piece:string,times:long>>"
    path = scratch_path(spark, "token-counts")
    rows.mapInArrow(run, schema).write.parquet(path)
    resolved = spark.read.parquet(path)
    rare = resolved.select("row", F.inline("rare"))
    sizes = with_pieces(rare.select("piece").distinct(), vocabulary)
    sums = rare.join(sizes, "piece").groupBy("row").agg(F.sum(F.col("times") * F.col("size")).alias("rest"))
    total = F.col("known") + F.coalesce("rest", F.lit(0))
    return resolved.join(sums, "row", "left").select("others.*", total.alias(n_tokens)).drop("_")
