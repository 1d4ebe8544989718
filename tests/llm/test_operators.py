"""All operators on rows with nulls, empty and long texts, repeats, clashing columns, and no rows at all."""

import math
import os

import pytest

import corpus_pipeline
from cohortrank.llm import backoff, bpe, language_id, licences, multiset_hash, quality, secret_scan, simhash, url_rules, winnowing

LONG = "word " * 30000
PLAIN = {"en": "the house of the man is in the town and that was good", "de": "das haus und der mann sind in der stadt und nicht gut"}
NOTICE = "Some text.\nReleased under the MIT License.\nMore text about a driver's license."


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, PLAIN[lang] + f" number {i}", lang) for i in range(12) for lang in [["en", "de"][i % 2]]]
    rows += [(20, None, "en"), (21, "", None), (22, LONG, None), (23, "1234 !!", "de"), (24, NOTICE, "en"), (24, NOTICE, "en"), (None, "no id", "en")]
    return spark.createDataFrame([(*r, "own", "own") for r in rows], "doc_id long, text string, lang string, score string, simhash string")


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_languages(docs, pieces):
    models = language_id.train(docs, pieces)
    for frame, n in ((docs, 19), (docs.limit(0), 0)):
        got = language_id.identify(frame, models).collect()
        assert len(got) == n
    by = {r.doc_id: r.lang_pred for r in language_id.identify(docs, models).collect()}
    assert [by[i] for i in (0, 1, 20, 21, 23)] == ["en", "de", "und", "und", "und"]
    assert language_id.identify(docs, language_id.train(docs.limit(0), pieces)).where("lang_pred != 'und'").count() == 0


def test_near_duplicates(spark, docs):
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == 18 and got[20] == got[21] == 20 and got[24] == 24
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    flips = [0, 1, 3, 7, 1 << 40, -1]
    prints = spark.createDataFrame([(i, f) for i, f in enumerate(flips)], "node long, simhash long")
    assert {(r.a, r.b) for r in simhash.near_links(prints, 1).collect()} == {(0, 1), (1, 2), (2, 3), (0, 4)}


def test_fingerprints_of_edits(docs):
    got = {r.doc_id: r for r in multiset_hash.with_edits(docs).collect()}
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    order = sorted(text, key=lambda i: -1 if i is None else i)
    for i, after in zip(order, order[1:] + order[:1]):
        if i != 24:
            cut = len(text[i]) - len(text[i]) // 4
            edited = text[i][:cut] + text[after][:len(text[i]) - cut]
            assert got[i].edited == edited and got[i].edited_fingerprint == multiset_hash.packed(multiset_hash.vectors([edited]))[0]
    assert multiset_hash.with_edits(docs.limit(0)).count() == 0


def test_shared_passages(spark, docs):
    # Made-up items: a passage, a short item, one without words and one without text.
    items = spark.createDataFrame([(1, PLAIN["en"]), (2, "number 3"), (3, "!"), (4, None), (5, PLAIN["en"])], "item_id long, text string")
    got = {r.doc_id: r.items for r in winnowing.shared_passages(docs, items).collect()}
    assert got[0] == ["1", "5"] and got[3] == ["2"] and got[20] == got[22] == []
    assert winnowing.shared_passages(docs, items.limit(0)).where("size(items) > 0").count() == 0


def test_shared_passages_in_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"number {i}") for i in range(8)], "item_id long, text string")
    monkeypatch.setattr(winnowing, "BLOCK_BYTES", 40)
    got = {r.doc_id: r.items for r in winnowing.shared_passages(docs, items).collect()}
    assert all(got[i] == [str(i)] for i in range(8))


def test_quality(spark, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(20, 1), (21, None)], "doc_id long, quality int")
    for given in (labels, labels.limit(0)):
        got = quality.score(docs, quality.train(docs, given)).collect()
        assert len(got) == 19 and all(0 <= r.score <= 1 for r in got)


def test_secrets_are_masked(spark):
    # Made-up credentials.
    rows = spark.createDataFrame([(1, "a token=abcdef99 b"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: (r.text, len(r.secrets)) for r in secret_scan.secrets(rows, secret_scan.train(rows), mask="[X]").collect()}
    assert got == {1: ("a [X] b", 1), 2: (None, 0), 3: ("", 0)}


def test_longest_url_rule_wins(spark, monkeypatch):
    urls = ["http://m.Example.org/es/1", "http://example.org/en/12?x", "http://example.org", "http://badexample.org/es/", "http://a.com/de/", None, "x"]
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    want = [("example.org/es/", "block"), ("example.org/en/1", "block"), (None, "allow"), ("org/", "allow"), ("com/de/", "block"), (None, "allow"), (None, "allow")]
    for size in (url_rules.BLOCK_RULES, 1):
        monkeypatch.setattr(url_rules, "BLOCK_RULES", size)
        assert [(r.rule, r.verdict) for r in url_rules.judge(pages, rules).orderBy("page_id").collect()] == want
    assert url_rules.judge(pages, []).where("verdict = 'block'").count() == 0


@pytest.mark.parametrize("common", [backoff.COMMON, 4, 1])
def test_backoff_scores(spark, monkeypatch, common):
    """Whether all grams, some or none count as common, the scores are the same."""
    monkeypatch.setattr(backoff, "COMMON", common)
    rows = {1: "a b a b", 2: "A c", 3: None, 4: "", 5: "b", 6: "d", None: "c a b"}
    words = {i: (t or "").lower().split() for i, t in rows.items()}
    flat = [w for x in words.values() for w in x]
    pairs = [p for x in words.values() for p in zip(x, x[1:])]
    frame = spark.createDataFrame([*rows.items()], "doc_id long, text string")
    got = backoff.score(frame).collect()
    assert len(got) == len(rows) and backoff.score(frame.limit(0)).count() == 0
    for r in got:
        x = words[r.doc_id]
        parts = [math.log(pairs.count((v, w)) / flat.count(v) if (v, w) in pairs
                          else backoff.BACKOFF * flat.count(w) / len(flat)) for v, w in zip([None, *x], x)]
        assert r.n_words == len(x) and (r.score is None if not x else math.isclose(r.score, sum(parts) / len(x)))


def test_licences(docs):
    trained = licences.train(docs)
    got = {r.doc_id: (r.families, r.n_notices) for r in licences.by_document(docs, licences.notices(docs, trained)).collect()}
    assert got.pop(24) == (["mit"], 2) and {x[1] for x in got.values()} == {0}


def test_tokens_of_odd_rows(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = {r.doc_id: len(r.score) // 4 for r in bpe.encode(docs, path, ids="score").collect()}
    assert got[20] == got[21] == 0 and got[22] == 30000


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None), (2, "漢字", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (" ".join(f"{x}{j}" for j in range(40)) for x in "abc")
    rows = [(2, a), (1, a), (1, a), (None, a), (1, b), (None, c), (None, c)]
    got = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(got, key=lambda r: r.text) == [(1, a), (1, b), (None, c)]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, f"{PLAIN['en']} {' '.join(f'w{i}x{j}' for j in range(40))}", "en", "s", 1) for i in range(6)]
    rows += [(6, rows[2][1], "en", "s", 1), (7, "123", "en", "s", 1), (8, " ".join(f"item{j}" for j in range(12)), "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[-1][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 1, 2, 3, 4, 5]
