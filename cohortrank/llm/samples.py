"""Bounded samples of labelled rows, for fitting models on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 20_000


def rows_by_label(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, spread evenly and the same on every run.

    The hashes of the keys fall into as many slots, and each label keeps the smallest hash of each
    slot; that takes one partial aggregation, however common a label is.  Rows without a label
    don't count.  With more than ``MAX_ROWS`` rows over all labels, the smallest hashes stay.
    """
    spread = F.xxhash64(F.col(key), F.lit(7))
    labelled = rows.where(F.col(label).isNotNull())
    chosen = (labelled.select(F.col(label).alias("label"), spread.alias("h")).groupBy("label", F.pmod("h", F.lit(per_label)))
              .agg(F.min("h").alias("h")).orderBy("h").limit(MAX_ROWS).collect())
    return labelled.where(spread.isin([r["h"] for r in chosen])).dropDuplicates([key])


def held_out(key: str):
    """Every fourth key or so, by CRC-32 of its text: rows that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
