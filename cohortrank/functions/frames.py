"""Small DataFrame helpers: null-safe joins, lineage cuts and independent jobs side by side."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def join_null_safe(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, keeping one copy of the keys.

    Spark plans ``<=>`` keys as ordinary hash/sort-merge join keys, so this is
    still a shuffle or broadcast equi-join, not a nested loop.
    """
    from pyspark.sql import functions as F

    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(renamed, cond, how)
    full = how in ("right", "right_outer", "full", "full_outer", "outer")
    cols = []
    for c in out.columns:
        if c.startswith("__r_"):
            continue
        if full and c in on:
            cols.append(F.coalesce(left[c], renamed[f"__r_{c}"]).alias(c))
        else:
            cols.append(left[c] if c in left.columns else renamed[c])
    return out.select(*cols)


def sorted_to_join(df: DataFrame) -> DataFrame:
    """``df``, with a row per candidate, to be joined by sorting both sides instead of sending it whole to every task.

    Spark guesses a table's size from its compressed files, and a few of their columns can seem
    small enough to send when they hold millions of rows.
    """
    return df.hint("merge")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state use this folder.  A session
    that names none gets one under its warehouse, which all executors share too.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", d)
    return d


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run's intermediate data."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def side_by_side(job: Callable, items: Iterable, at_once: int = 4) -> list:
    """Run independent Spark jobs from a few threads; the last tasks of one then leave no cores idle."""
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(job, items))
