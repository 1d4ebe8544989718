"""Structured Streaming jobs over the mark-entry feed.

Every job reads the feed with ``readStream`` (files in arrival order), keeps
its progress and state in a checkpoint folder, and writes either an
append-only Parquet sink (exactly once through the file-sink log) or a log in
which each micro-batch attempt has a fresh ``batch_id=<n>/attempt=<id>``
folder.  Nothing is ever deleted, and readers take each entry once, so a batch
replayed after a failure (which carries the same rows) changes nothing.  Restarting a job with the same
checkpoint resumes where it stopped without losing or repeating entries.

No job has a watermark: which entries are too late is a rule about the entry's own two times, so
neither a clock that runs ahead nor a file that arrives last makes another entry disappear.  The
only state is the set of entry ids seen, kept on disk by the RocksDB state store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortrank.sources.tables import MARK_ENTRIES

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def feed_source_path(path: str) -> str:
    """A stream source path for a feed folder, or for a single Parquet file
    (turned into a one-file glob, as file streams read folders or globs)."""
    if path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MARK_ENTRIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_source_path(path))


def start_stream(df: DataFrame, checkpoint: str, trigger: dict, mode: str = "append",
           sink: str | None = None, batch_fn=None, name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**trigger)
    w = w.format("parquet").option("path", sink) if batch_fn is None else w.foreachBatch(batch_fn)
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return w.start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def batch_path(out: str, batch_id: int) -> str:
    """A new folder for one attempt of one micro-batch: replays never overwrite."""
    return os.path.join(out, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")


# ---- landed feed ---------------------------------------------------------

def once(entries: DataFrame) -> DataFrame:
    """Each entry_id once, however long after the first its copies arrive."""
    return entries.dropDuplicates(["entry_id"])


def dedupe_entries_stream(spark: SparkSession, feed: str, sink: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Land the feed append-only with each entry_id once; nothing is dropped for lateness."""
    return start_stream(once(read_feed(spark, feed)), checkpoint, trigger or {"availableNow": True}, sink=sink)


LATENESS = "timestampdiff(MICROSECOND, entered_at, received_at)"


def on_time(entries: DataFrame, limit_hours: int) -> DataFrame:
    """Entries with an event time that arrived within the limit."""
    return entries.where(F.col("entered_at").isNotNull() & (F.expr(LATENESS) <= F.lit(limit_hours * 3600 * 1_000_000)))


def late_entries_stream(spark: SparkSession, feed: str, sink: str, checkpoint: str,
                        trigger: dict | None = None, limit_hours: int = 24) -> StreamingQuery:
    """Side output: entries without an event time or arriving after the lateness limit."""
    late = read_feed(spark, feed).where(
        F.col("entered_at").isNull() | (F.expr(LATENESS) > F.lit(limit_hours * 3600 * 1_000_000)))
    out = once(late).select(
        "entry_id", "index_no", "centre_id", "entered_at", "received_at",
        F.floor(F.expr(LATENESS) / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
        F.when(F.col("entered_at").isNull(), F.lit("no_event_time")).otherwise(F.lit("late")).alias("cause"))
    return start_stream(out, checkpoint, trigger or {"availableNow": True}, sink=sink)


# ---- windowed counts -----------------------------------------------------

def landed(spark: SparkSession, out: str) -> DataFrame:
    """The on-time entries landed so far; a batch written twice counts once."""
    return once(spark.read.schema(MARK_ENTRIES).option("recursiveFileLookup", "true").parquet(os.path.join(out, "entries")))


def hourly_counts(entries: DataFrame) -> DataFrame:
    """Entries, distinct candidates and absent marks per centre and hour of event time."""
    hour = F.date_trunc("hour", "entered_at").cast("timestamp_ntz")
    return entries.groupBy("centre_id", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("index_no").alias("candidates"),
        F.count_if(F.col("mark").isNull()).alias("absent_marks")).select(
        "centre_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "entries", "candidates", "absent_marks")


def entry_counts_stream(spark: SparkSession, feed: str, out: str, checkpoint: str,
                        trigger: dict | None = None, limit_hours: int = 24) -> StreamingQuery:
    """Land the on-time entries, and write each hour's counts once its lateness limit has passed.

    The clock is the latest arrival so far.  An hour goes to ``<out>/closed`` in the batch that
    moves the clock past its end plus the limit.  ``read_entry_counts`` gives the counts of all
    hours, the open ones too, and takes in entries that files out of order bring after closing.
    """
    clocks, closed = os.path.join(out, "clock"), os.path.join(out, "closed")

    def batch(df: DataFrame, batch_id: int) -> None:
        path = batch_path(os.path.join(out, "entries"), batch_id)
        df.write.parquet(path)
        # A batch that is run again must not take its own entries for earlier ones.
        before = spark.read.parquet(clocks).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0] if batch_id else None
        arrived = F.lit(before).cast("timestamp_ntz")
        spark.read.parquet(path).agg(F.greatest(F.max("received_at"), arrived).alias("clock")).write.parquet(batch_path(clocks, batch_id))
        now = spark.read.parquet(clocks).where(F.col("batch_id") == batch_id).agg(F.max("clock")).first()[0]
        # An hour that closes now began so long before the clock; the range lets the scan skip older and newer files.
        limit = F.expr(f"INTERVAL {limit_hours + 1} HOUR")
        due = F.date_trunc("hour", "entered_at").cast("timestamp_ntz") + limit <= F.lit(now).cast("timestamp_ntz")
        due &= F.col("entered_at") < F.lit(now).cast("timestamp_ntz") - limit + F.expr("INTERVAL 1 HOUR")
        if before is not None:
            due &= (F.date_trunc("hour", "entered_at").cast("timestamp_ntz") + limit > arrived) & (F.col("entered_at") > arrived - limit)
        hourly_counts(landed(spark, out).where(due)).write.parquet(batch_path(closed, batch_id))

    return start_stream(once(on_time(read_feed(spark, feed), limit_hours)), checkpoint, trigger or {"availableNow": True}, batch_fn=batch)


def read_closed_hours(spark: SparkSession, out: str) -> DataFrame:
    """The counts of each hour as it closed; a batch that was written twice counts once."""
    return spark.read.parquet(os.path.join(out, "closed")).drop("batch_id", "attempt").dropDuplicates(["centre_id", "window_start"])


def read_entry_counts(spark: SparkSession, out: str) -> DataFrame:
    return hourly_counts(landed(spark, out))


def operator_activity_stream(spark: SparkSession, feed: str, out: str, checkpoint: str,
                             trigger: dict | None = None, limit_days: int = 7) -> StreamingQuery:
    """Land the entries that count towards the operators' days."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.parquet(batch_path(os.path.join(out, "entries"), batch_id))

    return start_stream(once(on_time(read_feed(spark, feed), limit_days * 24)), checkpoint, trigger or {"availableNow": True}, batch_fn=batch)


def read_operator_activity(spark: SparkSession, out: str) -> DataFrame:
    """Daily entries, distinct papers, corrections and re-scrutiny entries per operator."""
    return landed(spark, out).groupBy("operator", F.to_date("entered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("index_no", "slot", "part").alias("papers"),
        F.count_if(F.lower(F.col("reason")) == "correction").alias("corrections"),
        F.count_if(F.col("reason") == "rescrutiny").alias("rescrutiny"))


# ---- maintained marks table and live top lists ---------------------------

def apply_entries_stream(spark: SparkSession, feed: str, students: DataFrame, marks: DataFrame,
                         out: str, checkpoint: str, trigger: dict | None = None,
                         top_lists: str | None = None, k: int = 20) -> StreamingQuery:
    """Keep the marks table current from the feed.

    Each micro-batch quarantines entries naming no valid paper, keeps the
    considered ones (event time, registered candidate, no conflicting marks
    rows) and appends the batch's per-paper winners to ``<out>/winners``.
    Winners are combined by the same maximum as the batch merge, so late
    arrivals of any delay still win, resent copies change nothing, and a
    replayed batch writes the same winners again, which the maximum absorbs.
    With ``top_lists`` set, the island top-k lists are recomputed over the
    corrected cohort after every batch and written under ``<top_lists>``.
    """
    from cohortrank.operators import feed as feed_ops

    src = read_feed(spark, feed)

    def batch(df: DataFrame, batch_id: int) -> None:
        valid = F.col("slot").between(1, 3) & F.col("part").between(1, 2)
        df.where(~valid).write.parquet(batch_path(os.path.join(out, "quarantine"), batch_id))
        winners = feed_ops.winning_entries(feed_ops.considered_entries(df.where(valid), students, marks))
        winners.write.parquet(batch_path(os.path.join(out, "winners"), batch_id))
        if top_lists:
            top = live_top_island(spark, students, marks, out, k)
            top.write.parquet(batch_path(top_lists, batch_id))

    return start_stream(src, checkpoint, trigger or {"availableNow": True}, batch_fn=batch)


def landed_winners(spark: SparkSession, out: str) -> DataFrame:
    """All winners written so far, in the feed's column layout."""
    w = spark.read.parquet(os.path.join(out, "winners"))
    return w.select("entry_id", "index_no", "slot", "part", "mark", "entered_at")


def maintained_marks(spark: SparkSession, students: DataFrame, marks: DataFrame, out: str) -> DataFrame:
    """The marks table as maintained by :func:`apply_entries_stream`."""
    from cohortrank.operators import feed as feed_ops

    return feed_ops.apply_mark_entries(students, marks, landed_winners(spark, out))


def live_top_island(spark: SparkSession, students: DataFrame, marks: DataFrame, out: str,
                    k: int = 20) -> DataFrame:
    from cohortrank.operators import reports
    from cohortrank.plans.scoring import ScoringRun
    from cohortrank.sources.tables import Tables

    class _Given(Tables):
        def __init__(self):
            super().__init__(spark, "")
            self._cache.update({"students": students, "marks": marks})

    current = maintained_marks(spark, students, marks, out)
    run = ScoringRun(_Given(), marks=current)
    return reports.top_island(run.composites, run.rules, k)


def read_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one attempt of the newest batch (attempts of one batch are identical)."""
    df = spark.read.parquet(folder)
    newest = df.agg(F.max(F.struct("batch_id", "attempt"))).first()[0]
    return df.where((F.col("batch_id") == newest["batch_id"]) & (F.col("attempt") == newest["attempt"])) \
        .drop("batch_id", "attempt")
