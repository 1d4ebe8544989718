"""The marking backlog, kept current while mark entries stream in.

The backlog changes only when a paper without a mark gets its first entry.  So the papers that the
snapshot leaves open are listed once, the stream lets each of them through the first time it is
keyed, and every batch subtracts its few papers from the last table of counts.  No batch reads the
feed, the students or the marks again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortrank.operators.reports import stacked_parts
from cohortrank.operators.scoring import build_cohorts
from cohortrank.rules import DEFAULT_RULES, Rules
from cohortrank.sinks.tables import committed_versions, read_version, write_version
from cohortrank.streaming.feed_streams import read_feed, start_stream

GROUP = ["centre_id", "subject", "part"]


def version_number(run_id: str) -> int:
    return int(run_id.split("-")[0])


def newest_before(spark: SparkSession, base: str, number: int) -> str:
    """The committed version of the latest batch before ``number``; version 0 is the snapshot's."""
    return max((v for v in committed_versions(spark, base) if version_number(v) < number), key=version_number)


def write_start(students: DataFrame, marks: DataFrame, out: str, rules: Rules) -> None:
    """The papers that the snapshot leaves open to entries, and the backlog before any entry."""
    papers = stacked_parts(build_cohorts(students, marks, rules), rules)
    # Entries for candidates with conflicting marks rows settle nothing.
    waiting = papers.where(F.col("mark").isNull() & ~F.col("marks_status").eqNullSafe("conflict"))
    number = F.array_position(F.array(*map(F.lit, rules.parts)), F.col("part")).cast("int")
    write_version(waiting.select("index_no", "slot", number.alias("part_no"), *GROUP), os.path.join(out, "open"), f"0-{uuid.uuid4().hex}")
    start = papers.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("mark").isNull()).alias("outstanding"))
    write_version(start, os.path.join(out, "backlog"), f"0-{uuid.uuid4().hex}")


def backlog_stream(spark: SparkSession, feed: str, students: DataFrame, marks: DataFrame, out: str, checkpoint: str,
                   trigger: dict | None = None, rules: Rules = DEFAULT_RULES, max_files: int | None = None) -> StreamingQuery:
    """Keep ``<out>/backlog`` current; a stream that starts again with its checkpoint goes on where it stopped.

    Each batch writes a new version from the last one of an earlier batch, so a batch that is run
    again after a failure subtracts its papers once.
    """
    backlog = os.path.join(out, "backlog")
    if not committed_versions(spark, backlog):
        write_start(students, marks, out, rules)
    entries = read_feed(spark, feed, max_files).where(F.col("entered_at").isNotNull()).select("index_no", "slot", F.col("part").alias("part_no"))
    paper = ["index_no", "slot", "part_no"]
    settled = entries.join(read_version(spark, os.path.join(out, "open")), paper).dropDuplicates(paper)

    def batch(first_keyed: DataFrame, batch_id: int) -> None:
        before = read_version(spark, backlog, newest_before(spark, backlog, batch_id + 1))
        change = first_keyed.groupBy(*GROUP).agg((-F.count(F.lit(1))).alias("outstanding")).withColumn("members", F.lit(0).cast("long"))
        now = before.unionByName(change).groupBy(*GROUP).agg(F.sum("members").alias("members"), F.sum("outstanding").alias("outstanding"))
        write_version(now.coalesce(1), backlog, f"{batch_id + 1}-{uuid.uuid4().hex}")

    return start_stream(settled, checkpoint, trigger or {"availableNow": True}, batch_fn=batch)


def read_backlog(spark: SparkSession, out: str) -> DataFrame:
    """Per centre, subject and part: cohort members, and how many still lack a mark."""
    backlog = os.path.join(out, "backlog")
    return read_version(spark, backlog, max(committed_versions(spark, backlog), key=version_number))
