"""Turn raw documents into tokens: keep clean ones, mask secrets, encode.

Each stage is a function of a session, the documents that the stage before it kept, and the folder
of the input tables.  ``run`` applies all stages, writing what each returns to the shared folder.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.functions.frames import scratch_path
from cohortrank.llm import bpe, language_id, queries, secret_scan, simhash, winnowing


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or letters."""
    models = language_id.train(docs.select("doc_id", "text", "lang"), queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    if not models.languages:  # without labels nothing can be learned, which is no fault of the texts
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language_id.identify(docs, models).where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep one row: that with the smallest id, if any has one.

    Ids may repeat or be missing, so rows are told apart by numbers of their own.  The numbered rows
    are written first, since numbers given anew on a second reading could differ.
    """
    path = scratch_path(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered, "_row", keep=["doc_id"])
    kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return numbered.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    found = winnowing.shared_passages(docs, queries.table(spark, tables_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew."""
    masked = secret_scan.secrets(docs, secret_scan.train(docs.select("doc_id", "text")), mask="[SECRET]")
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; token ids are packed as little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs.select("doc_id", "text"), queries.tokenizer_file("word_bpe_49k.json")).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secret scans", masked_secrets),
    ("BPE encoding", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table and return the last one's rows."""
    docs = queries.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
