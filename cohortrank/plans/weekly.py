"""How far each week of the mark-entry feed still moved the results.

The candidates' snapshot marks are stored once, each with the entries that won a paper by the end of
some week.  A week's marks follow from such a row alone, so every week scores and ranks the whole
cohort without merging the feed again.  The weeks' results are stored side by side and compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrank.functions.columns import part_column
from cohortrank.functions.frames import side_by_side
from cohortrank.functions.ranking import with_rank
from cohortrank.operators.feed import PAPERS
from cohortrank.operators.marks import candidate_marks
from cohortrank.plans.scoring import ScoringRun
from cohortrank.rules import DEFAULT_RULES, Rules
from cohortrank.sources.tables import Tables

GRADES = ["subject1_result", "subject2_result", "subject3_result"]


def with_changes(tables: Tables, weeks: list) -> DataFrame:
    """Candidates with their snapshot marks and ``changes``: per paper and week (numbered from 1), the last keyed entry received in it."""
    known = F.array(*[F.lit(w) for w in weeks]).cast("array<date>")
    step = F.array_position(known, F.date_trunc("week", "received_at").cast("date")).cast("int")
    entries = tables.mark_entries.where(F.col("entered_at").isNotNull() & F.col("slot").between(1, 3) & F.col("part").between(1, 2))
    last = entries.groupBy("index_no", "slot", "part", step.alias("step")).agg(F.max(F.struct("entered_at", "entry_id", "mark")).alias("w"))
    changes = last.groupBy("index_no").agg(F.collect_list(F.struct("slot", "part", "w", "step")).alias("_changes"))
    # Entries for candidates with conflicting marks rows change nothing.
    taken = F.when(~F.col("marks_status").eqNullSafe("conflict"), F.col("_changes")).alias("changes")
    return candidate_marks(tables.students, tables.marks).join(changes, "index_no", "left").select("*", taken).drop("_changes")


def marks_after(candidates: DataFrame, step: int) -> DataFrame:
    """Candidates with the marks that they had once the entries of the first ``step`` weeks were merged."""
    if not step:
        return candidates

    def winner(slot: int, part: int) -> Column:
        return F.array_max(F.filter("changes", lambda c: (c.slot == slot) & (c.part == part) & (c.step <= step)))

    winners = {f"_w{s}{p}": winner(s, p) for s, p in PAPERS}
    return candidates.withColumns(winners).withColumns({
        part_column(s, p): F.when(F.col(f"_w{s}{p}").isNotNull(), F.col(f"_w{s}{p}.w.mark")).otherwise(F.col(part_column(s, p))) for s, p in PAPERS})


def write_weekly_results(tables: Tables, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the ranked streams' results of the snapshot (step 0) and of each week with arrivals; returns (step, week_start)."""
    monday = F.date_trunc("week", "received_at").cast("date")
    weeks = [r[0] for r in tables.mark_entries.select(monday.alias("monday")).distinct().orderBy("monday").collect()]
    stored = os.path.join(out_dir, "candidates")
    with_changes(tables, weeks).write.parquet(stored)
    candidates = tables.spark.read.parquet(stored)

    def write(step: int) -> None:
        scores = ScoringRun(tables, rules, candidates=marks_after(candidates, step)).composites
        scores = scores.where(F.col("stream").isin(rules.ranked_streams)).select("index_no", "stream", "zscore", *GRADES)
        with_rank(scores, ["stream"], "zscore", "island_rank").drop("zscore").write.parquet(os.path.join(out_dir, "results", f"step={step}"))

    side_by_side(write, range(len(weeks) + 1))
    return tables.spark.createDataFrame(list(enumerate(weeks, 1)), "step int, week_start date")


def results_by_week(tables: Tables, out_dir: str, rules: Rules = DEFAULT_RULES, k: int = 20) -> DataFrame:
    """Per week and ranked stream: students ranked, regraded, in or out of the top k, and how far ranks moved."""
    weeks = write_weekly_results(tables, out_dir, rules)
    results = tables.spark.read.schema("index_no long, stream string, island_rank int, subject1_result string, subject2_result string, "
                                       "subject3_result string, step int").parquet(os.path.join(out_dir, "results"))
    # Every week holds the same students, so a student's row before is that of the week before.
    before = Window.partitionBy("index_no").orderBy("step")
    compared = results.select("*", F.lag(F.struct("island_rank", *GRADES)).over(before).alias("old")).where("step > 0")
    regraded = F.greatest(*[~F.col(g).eqNullSafe(F.col(f"old.{g}")) for g in GRADES])
    top = [F.coalesce(F.col(c) <= k, F.lit(False)) for c in ("island_rank", "old.island_rank")]
    move = F.abs(F.col("island_rank") - F.col("old.island_rank"))
    moved = compared.groupBy("step", "stream").agg(
        F.count("island_rank").alias("ranked"), F.count_if(regraded).alias("regraded"), F.count_if(top[0] != top[1]).alias("top_changed"),
        F.avg(move).alias("mean_move"), F.max(move).alias("largest_move"))
    grid = weeks.select("step", "week_start", F.explode(F.array(*map(F.lit, rules.ranked_streams))).alias("stream"))
    return grid.join(moved, ["step", "stream"], "left").select(
        "week_start", "stream", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ranked", "regraded", "top_changed")], "mean_move", "largest_move")
