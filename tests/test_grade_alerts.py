"""Grade alerts of a feed that is stopped and resumed, against a replay of all entries."""

import os

import pyarrow.parquet as pq

from cohortrank.operators.marks import candidate_marks
from cohortrank.operators.scoring import cohort_rows
from cohortrank.rules import DEFAULT_RULES
from cohortrank.sources.tables import Tables
from cohortrank.streaming import alerts


def test_alerts_equal_a_replay(spark, odd, tmp_path):
    t, feed_dir = Tables(spark, odd), str(tmp_path / "feed")
    entries = pq.read_table(os.path.join(odd, "mark_entries.parquet")).sort_by([("received_at", "ascending"), ("entry_id", "ascending")])
    cohorts = cohort_rows(candidate_marks(t.students, t.marks), DEFAULT_RULES)
    papers = {(r.index_no, r.slot): (r.subject, [r.part1, r.part2]) for r in cohorts.collect() if r.marks_status != "conflict"}
    want, winner = [], {}
    for e in entries.to_pylist():
        paper, key = papers.get((e["index_no"], e["slot"])), (e["index_no"], e["slot"], e["part"])
        if paper and e["entered_at"] and (key not in winner or (e["entered_at"], e["entry_id"]) > winner[key]):
            winner[key] = e["entered_at"], e["entry_id"]
            subject, marks = paper
            before = alerts.grade(subject, marks, DEFAULT_RULES)
            marks[e["part"] - 1] = e["mark"]
            after = alerts.grade(subject, marks, DEFAULT_RULES)
            if after != before:
                want.append((e["entry_id"], e["index_no"], subject, e["received_at"], before, after))
    os.makedirs(feed_dir)
    half, sink = entries.num_rows // 2, str(tmp_path / "alerts")
    for i, part in enumerate((entries.slice(0, half), entries.slice(half - 50))):
        pq.write_table(part, os.path.join(feed_dir, f"part-{i}.parquet"))
        alerts.grade_alerts_stream(spark, feed_dir, t.students, t.marks, sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(sink).collect())) == sorted(want) and want


def test_many_candidates_share_a_row_of_state(spark, odd, tmp_path):
    t = Tables(spark, odd)
    query = alerts.grade_alerts_stream(spark, os.path.join(odd, "mark_entries.parquet"), t.students, t.marks, str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    state = sum(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"])
    papers = t.mark_entries.where("entered_at is not null").join(t.students, "index_no", "left_semi").select("index_no", "slot").distinct().count()
    assert 0 < state < papers / 2 and state <= alerts.BUCKETS
