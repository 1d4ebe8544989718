"""Alerts about subject grades that a mark entry changes, while the feed streams in.

For each subject of a candidate the state holds the marks of both parts with the entries that set
them, and so the grade.  An entry that was keyed before the one in force, or a copy of it, changes
nothing, so copies need no list of entries seen.

Candidates are dealt into a fixed number of buckets.  A batch calls Python once for each bucket, not
for each candidate and subject, and a bucket's candidates share one row of state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortrank.operators.scoring import build_cohorts
from cohortrank.rules import ABSENT, DEFAULT_RULES, GRADES, Rules
from cohortrank.streaming.feed_streams import read_feed, start_stream

ALERT = "entry_id long, index_no long, subject string, received_at timestamp_ntz, old_grade string, new_grade string"
#: Buckets of candidates.  A stream's state depends on it, so it may only change for new checkpoints.
BUCKETS = 4096
#: A bucket's papers, and for each part: when its mark was keyed (microseconds), by which entry, and the mark.
STATE = "index_no array<long>, subject array<string>, " + ", ".join(
    f"keyed{p} array<long>, entry{p} array<long>, mark{p} array<double>" for p in (1, 2))


def grade(subject: str, marks: list[float | None], rules: Rules) -> str:
    if marks == [None, None]:
        return ABSENT
    total = sum(m or 0.0 for m in marks) / 2
    return next((g for g, least in zip(GRADES, rules.subject(subject).minimums) if total >= least), ABSENT)


def grade_alerts_stream(spark: SparkSession, feed: str, students: DataFrame, marks: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None, rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Append one row to ``sink`` for each entry whose arrival changes its subject's grade.

    Entries count in the order of ``received_at``, then entry_id, within each batch of files.  The
    file sink and the state move on together, so a restart repeats and loses no alert.
    """
    cohorts = build_cohorts(students, marks, rules).where(~F.col("marks_status").eqNullSafe("conflict"))
    papers = cohorts.select("index_no", "slot", "subject", "part1", "part2")
    entries = read_feed(spark, feed).where(F.col("entered_at").isNotNull() & F.col("part").between(1, 2))
    keyed = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', entered_at)")
    bucket = F.pmod(F.xxhash64("index_no"), F.lit(BUCKETS)).alias("bucket")
    arrived = entries.join(papers, ["index_no", "slot"]).select(
        bucket, "index_no", "subject", "entry_id", "part", "mark", keyed.alias("keyed"), "received_at", "part1", "part2")

    def alerts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames).sort_values(["received_at", "entry_id"])
        number = lambda x: None if pd.isna(x) else x
        papers = {(index_no, subject): list(held) for index_no, subject, *held in zip(*state.get)} if state.exists else {}
        at, grades = [], []
        columns = ("index_no", "subject", "entry_id", "part", "mark", "keyed", "part1", "part2")
        for i, (index_no, subject, entry, part, mark, keyed, part1, part2) in enumerate(zip(*[rows[c].tolist() for c in columns])):
            held = papers.get((index_no, subject))
            if held is None:
                held = papers[index_no, subject] = [None, None, number(part1), None, None, number(part2)]
            p = 3 * (part - 1)
            if held[p] is None or (keyed, entry) > (held[p], held[p + 1]):
                before = grade(subject, [held[2], held[5]], rules)
                held[p:p + 3] = keyed, entry, number(mark)
                after = grade(subject, [held[2], held[5]], rules)
                if after != before:
                    at.append(i)
                    grades.append((before, after))
        state.update(tuple(map(list, zip(*[(*paper, *held) for paper, held in papers.items()]))))
        found = rows.iloc[at][["entry_id", "index_no", "subject", "received_at"]]
        yield found.assign(old_grade=[g[0] for g in grades], new_grade=[g[1] for g in grades])

    found = arrived.groupBy("bucket").applyInPandasWithState(alerts, ALERT, STATE, "append", GroupStateTimeout.NoTimeout)
    return start_stream(found, checkpoint, trigger or {"availableNow": True}, sink=sink)
