"""Weekly movements against the reference results of each week's entries."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortrank.operators.marks import candidate_marks
from cohortrank.plans import jobs_sql, scoring as scoring_plan, weekly
from cohortrank.plans.weekly import results_by_week
from cohortrank.sources.tables import Tables
from tests.compare import duck


def test_movements_equal_a_comparison_of_each_week(spark, odd, tmp_path):
    entries = pq.read_table(os.path.join(odd, "mark_entries.parquet"))
    mondays = [dt.date(2026, 10, 19), dt.date(2026, 11, 2)]
    arrived = lambda first, end: pc.and_(pc.greater_equal(entries["received_at"], dt.datetime.combine(first, dt.time())),
                                         pc.less(entries["received_at"], dt.datetime.combine(end, dt.time())))
    weeks = [entries.filter(arrived(m, m + dt.timedelta(7))) for m in mondays]

    def folder(name, rows):
        path = tmp_path / name
        path.mkdir()
        for table in ("students", "marks"):
            os.symlink(os.path.join(odd, f"{table}.parquet"), path / f"{table}.parquet")
        pq.write_table(rows, path / "mark_entries.parquet")
        return str(path)

    both = folder("both", pa.concat_tables(weeks))
    results = [duck(folder(n, rows), jobs_sql.CORRECTED_FINAL_RESULTS_SQL).set_index("index_no")
               for n, rows in (("none", entries.slice(0, 0)), ("one", weeks[0]))] + [duck(both, jobs_sql.CORRECTED_FINAL_RESULTS_SQL).set_index("index_no")]
    got = {(r.week_start, r.stream): r for r in results_by_week(Tables(spark, both), str(tmp_path / "weeks")).collect()}
    assert set(got) == {(m, s) for m in mondays for s in ("MATHS", "BIO", "ICT (MATHS)")}
    for monday, old, new in zip(mondays, results, results[1:]):
        for stream in ("MATHS", "BIO", "ICT (MATHS)"):
            a, b = (x[x.stream == stream].sort_index() for x in (old, new))
            r, move = got[monday, stream], (b.island_rank - a.island_rank).abs().dropna()
            grades = [f"subject{n}_result" for n in (1, 2, 3)]
            assert (r.ranked, r.regraded) == (b.island_rank.notna().sum(), (a[grades] != b[grades]).any(axis=1).sum())
            assert r.top_changed == ((a.island_rank <= 20) != (b.island_rank <= 20)).sum()
            assert r.largest_move == move.max() and r.mean_move == pytest.approx(move.mean())


def test_the_feed_is_merged_once_for_all_weeks(spark, odd, tmp_path, monkeypatch):
    merged = []
    monkeypatch.setattr(weekly, "candidate_marks", lambda *tables: merged.append(1) or candidate_marks(*tables))
    monkeypatch.setattr(scoring_plan.marks_ops, "candidate_marks", lambda *tables: merged.append(1) or candidate_marks(*tables))
    weeks = weekly.write_weekly_results(Tables(spark, odd), str(tmp_path / "weeks"))
    assert weeks.count() > 1 and len(merged) == 1
