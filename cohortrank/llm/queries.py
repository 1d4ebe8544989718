"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job takes a session and the folder of the Parquet tables and returns a lazy DataFrame.
Digest columns stand for long values, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.functions.frames import ensure_checkpoint_dir
from cohortrank.llm import (
    backoff, bpe, language_id, licences, multiset_hash, quality, samples, secret_scan, simhash, token_counts, url_rules, winnowing)

#: Which pages a crawl may keep: the longest rule that fits a URL decides.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
LEAST_QUALITY = 0.7
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into tokens and decode them again: token count and digests of both."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_file("word_bpe_49k.json"), decoded="text")
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages shared with benchmark items, and which items."""
    found = winnowing.shared_passages(table(spark, tables_dir, "documents").select("doc_id", "text"),
                                      table(spark, tables_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest document that chains of near copies lead to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence families that each document's notices name."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.by_document(docs, licences.notices(docs, licences.train(docs)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document before and after an edit, and compare it with its successor."""
    found = multiset_hash.with_edits(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.lower(F.hex("fingerprint")).alias("fingerprint"),
                        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = samples.held_out("doc_id")
    models = language_id.train(docs.where(~held_out).select("doc_id", "text", "lang"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), models).drop("text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from three quarters of the labelled ones."""
    docs, held_out = table(spark, tables_dir, "documents").select("doc_id", "text"), samples.held_out("doc_id")
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    scored = quality.score(docs.withColumn("held_out", held_out), quality.train(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be kept, and the rule that says so."""
    return url_rules.judge(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of known forms, and all spans."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.secrets(docs, secret_scan.train(docs)).drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual each document's word pairs are among all documents."""
    ensure_checkpoint_dir(spark)
    return backoff.score(table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document takes, and whether it is longer than a model's context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
