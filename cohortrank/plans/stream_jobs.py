"""Query entry points for the streaming jobs.

Each runs its stream over the whole feed with an ``availableNow`` trigger into
a fresh folder under the session's checkpoint folder and returns the resulting
table, so a scheduler can run the same code continuously with another trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortrank.functions.frames import scratch_path
from cohortrank.sources.tables import Tables, table_path
from cohortrank.streaming import alerts, backlog
from cohortrank.streaming import feed_streams as fs


def _feed(tables_dir: str) -> str:
    return table_path(tables_dir, "mark_entries")


def stream_dedupe_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-dedupe")
    sink = os.path.join(base, "entries")
    fs.dedupe_entries_stream(spark, _feed(tables_dir), sink, os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(sink)


def stream_late_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-late")
    sink = os.path.join(base, "late")
    fs.late_entries_stream(spark, _feed(tables_dir), sink, os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(sink)


def stream_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-counts")
    out = os.path.join(base, "counts")
    fs.entry_counts_stream(spark, _feed(tables_dir), out, os.path.join(base, "checkpoint")).awaitTermination()
    return fs.read_entry_counts(spark, out)


def stream_operator_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-operators")
    out = os.path.join(base, "activity")
    fs.operator_activity_stream(spark, _feed(tables_dir), out,
                                os.path.join(base, "checkpoint")).awaitTermination()
    return fs.read_operator_activity(spark, out)


def stream_apply_mark_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "stream-apply")
    out = os.path.join(base, "marks")
    fs.apply_entries_stream(spark, _feed(tables_dir), t.students, t.marks, out,
                            os.path.join(base, "checkpoint")).awaitTermination()
    return fs.maintained_marks(spark, t.students, t.marks, out)


def stream_live_top_island(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "stream-top")
    out, top = os.path.join(base, "marks"), os.path.join(base, "top")
    fs.apply_entries_stream(spark, _feed(tables_dir), t.students, t.marks, out,
                            os.path.join(base, "checkpoint"), top_lists=top).awaitTermination()
    return fs.read_latest_batch(spark, top)


def stream_backlog_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "stream-backlog")
    out = os.path.join(base, "out")
    backlog.backlog_stream(spark, _feed(tables_dir), t.students, t.marks, out, os.path.join(base, "checkpoint")).awaitTermination()
    return backlog.read_backlog(spark, out)


def stream_grade_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "stream-alerts")
    sink = os.path.join(base, "alerts")
    alerts.grade_alerts_stream(spark, _feed(tables_dir), t.students, t.marks, sink, os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.schema(alerts.ALERT).parquet(sink)
