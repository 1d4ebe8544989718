"""Token counts against the library that owns the vocabulary."""

import os
import random

import pytest
from tokenizers import Tokenizer

from cohortrank.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pre_tokens_are_those_of_the_library(vocabulary):
    library = Tokenizer.from_file(vocabulary)
    special = token_counts.special_strings(library.to_str())
    # Every character that a text can hold up to the rarer ideographs, between letters, digits and spaces.
    chars = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(chars), 1000):
        text = "".join(f"a{c} {c}1 {c}{c}\n" for c in chars[at:at + 1000])
        parts = token_counts.pre_tokens(text, special)
        cuts = [b - a for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [len(p) for p in parts] == cuts


@pytest.mark.parametrize("common", [0, 3, 100_000])
def test_counts_equal_the_library(spark, vocabulary, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON", common)
    library, rng = Tokenizer.from_file(vocabulary), random.Random(4)
    parts = ["the ", "it's", "  ", "\n\n", "<|endoftext|>", "<|endof", "漢字", "é́", "12½", "🙂", "\x1c", " ", "_-", "unhelpfulness"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(60)] + [None, "", "z" * 5000, "the " * 20_000]
    rows = [(i // 2, t, "kept", 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "row int, text string, known string, n_tokens int").repartition(3)
    counted = token_counts.count_tokens(docs, vocabulary)
    assert counted.columns == ["row", "known", "n_tokens"]
    want = sorted((i, "kept", len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _, _ in rows)
    assert sorted(map(tuple, counted.collect())) == want
    assert token_counts.count_tokens(docs.limit(0), vocabulary).count() == 0
