"""Streams stopped and restarted mid-feed give the same tables as one batch run."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cohortrank.sources.tables import MARK_ENTRIES
from cohortrank.streaming import feed_streams as fs


def split_feed(spark, src, folder, parts=4):
    """Write the feed as several files in arrival order, as a feed folder would fill."""
    t = pq.read_table(src).sort_by("received_at")
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_dedupe_and_counts_survive_restart(spark, sf0001, tmp_path):
    feed_dir = split_feed(spark, os.path.join(sf0001, "mark_entries.parquet"), str(tmp_path / "feed"))
    sink, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    counts, ck2 = str(tmp_path / "counts"), str(tmp_path / "ck2")
    # First run sees two files, the restart the rest.
    for _ in range(2):
        q = fs.dedupe_entries_stream(spark, feed_dir, sink, ck, trigger={"processingTime": "0 seconds"})
        q2 = fs.entry_counts_stream(spark, feed_dir, counts, ck2, trigger={"processingTime": "0 seconds"})
        q.processAllAvailable()
        q2.processAllAvailable()
        q.stop()
        q2.stop()
    entries = spark.read.schema(MARK_ENTRIES).parquet(feed_dir)
    landed = spark.read.parquet(sink)
    assert landed.count() == entries.distinct().count()
    assert landed.exceptAll(entries.distinct()).count() == 0
    got = fs.read_entry_counts(spark, counts)
    e = entries.distinct().where(F.col("entered_at").isNotNull()
                                 & (F.expr("timestampdiff(MICROSECOND, entered_at, received_at)") <= 86400000000))
    want = e.groupBy("centre_id", F.date_trunc("hour", "entered_at").alias("h")).agg(F.count("*").alias("n"))
    assert got.agg(F.sum("entries")).first()[0] == want.agg(F.sum("n")).first()[0]


def hours(rows):
    return sorted(((r.centre_id, r.window_start, r.entries, r.candidates, r.absent_marks) for r in rows), key=str)


def test_late_files_and_fast_clocks_lose_nothing(spark, tmp_path):
    # Made-up entries: one keyed on a clock days ahead, an old file that arrives last, a resent copy.
    def entry(i, entered, received, index=1):
        return (i, index, 1, 1, 50.0, entered, received, 7, "op", None)

    day = lambda d, h=0: dt.datetime(2026, 10, d, h, 30)
    files = [[entry(1, day(1), day(1, 1)), entry(2, day(9), day(1, 2))], [entry(3, day(2), day(2, 1), 2), entry(1, day(1), day(1, 1))],
             [entry(4, day(20), day(20, 1))], [entry(5, day(1), day(1, 3), 2), entry(6, None, day(1, 3)), entry(7, day(1), day(3))]]
    feed_dir, out = str(tmp_path / "feed"), {k: str(tmp_path / k) for k in ("landed", "late", "counts", "days")}
    for rows in files:
        spark.createDataFrame(rows, MARK_ENTRIES).coalesce(1).write.mode("append").parquet(feed_dir)
        for name, start in (("landed", fs.dedupe_entries_stream), ("late", fs.late_entries_stream),
                            ("counts", fs.entry_counts_stream), ("days", fs.operator_activity_stream)):
            start(spark, feed_dir, out[name], out[name] + "-checkpoint").awaitTermination()
    assert sorted(r.entry_id for r in spark.read.parquet(out["landed"]).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert sorted((r.entry_id, r.cause) for r in spark.read.parquet(out["late"]).collect()) == [(6, "no_event_time"), (7, "late")]
    assert hours(fs.read_entry_counts(spark, out["counts"]).collect()) == sorted([
        (7, dt.datetime(2026, 10, 1), 2, 2, 0), (7, dt.datetime(2026, 10, 9), 1, 1, 0), (7, dt.datetime(2026, 10, 2), 1, 1, 0),
        (7, dt.datetime(2026, 10, 20), 1, 1, 0)], key=str)
    closed = spark.read.parquet(out["counts"] + "/closed").select("window_start").collect()
    assert sorted(r[0].day for r in closed) == [1, 2, 9]
    assert sum(r.entries for r in fs.read_operator_activity(spark, out["days"]).collect()) == 6


def test_a_batch_stopped_between_its_writes_still_closes_its_hours(spark, tmp_path, monkeypatch):
    # Made-up entries of three days, each file closing hours of the one before.
    feed_dir, out, checkpoint = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for d in (1, 3, 5):
        rows = [(10 * d + h, h, 1, 1, 50.0, dt.datetime(2026, 10, d, h), dt.datetime(2026, 10, d, h, 5), 7, "op", None) for h in range(3)]
        spark.createDataFrame(rows, MARK_ENTRIES).coalesce(1).write.mode("append").parquet(feed_dir)
        if d == 3:
            with monkeypatch.context() as patched:
                patched.setattr(fs, "hourly_counts", lambda entries: 1 / 0)
                query = fs.entry_counts_stream(spark, feed_dir, out, checkpoint)
                with pytest.raises(Exception):
                    query.awaitTermination()
        fs.entry_counts_stream(spark, feed_dir, out, checkpoint).awaitTermination()
    closed = [(r.window_start, r.entries) for r in fs.read_closed_hours(spark, out).collect()]
    assert sorted(closed) == [(dt.datetime(2026, 10, d, h), 1) for d in (1, 3) for h in range(3)]
