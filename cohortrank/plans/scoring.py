"""One scoring run over a cohort: every intermediate frame, built lazily once.

Reports of one run share these frames, so the plan of each report starts from
the same candidate rows, statistics and ranks.  When several reports are
written in one application, :meth:`ScoringRun.keep` stores the frames they share.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cohortrank.operators import composite, marks as marks_ops, scoring
from cohortrank.rules import DEFAULT_RULES, Rules
from cohortrank.sources.tables import Tables


class ScoringRun:
    def __init__(self, tables: Tables, rules: Rules = DEFAULT_RULES,
                 marks: DataFrame | None = None, students: DataFrame | None = None, candidates: DataFrame | None = None):
        """``candidates`` are students with their marks already joined, as ``candidate_marks`` gives them."""
        self.tables = tables
        self.spark = tables.spark
        self.rules = rules
        self.students = students if students is not None else tables.students
        self.marks = marks if marks is not None else tables.marks
        if candidates is not None:
            self.__dict__["candidates"] = candidates

    @cached_property
    def candidates(self) -> DataFrame:
        return marks_ops.candidate_marks(self.students, self.marks)

    @cached_property
    def cohorts(self) -> DataFrame:
        return scoring.cohort_rows(self.candidates, self.rules)

    @cached_property
    def stats(self) -> DataFrame:
        return scoring.subject_stats(self.spark, self.cohorts, self.rules)

    @cached_property
    def zscores(self) -> DataFrame:
        return scoring.with_subject_zscores(self.cohorts, self.stats, self.rules)

    @cached_property
    def stats_values(self) -> dict:
        return composite.stats_by_subject(self.stats)

    @cached_property
    def composites(self) -> DataFrame:
        return composite.stream_composites(self.candidates, self.stats_values, self.rules)

    @cached_property
    def ranked(self) -> DataFrame:
        return composite.with_ranks(self.composites, self.rules)

    @cached_property
    def final(self) -> DataFrame:
        return composite.final_results(self.ranked)

    def keep(self, folder: str, names: tuple[str, ...] = ("candidates", "ranked"), ranked_columns: Sequence[str] = ("*",)) -> "ScoringRun":
        """Write the candidates' marks and the ranked students, or one of them, once for all that starts from them.

        Columns of the ranked students that nothing will read needn't be shuffled and stored: see ``ranked_columns``.
        """
        for name in names:
            path = os.path.join(folder, name)
            frame = getattr(self, name)
            (frame.select(*ranked_columns) if name == "ranked" else frame).write.mode("errorifexists").option("compression", "zstd").parquet(path)
            # The frames built from now on read the copy.
            self.__dict__[name] = self.spark.read.parquet(path)
        for name in ("cohorts", "zscores", "final"):
            self.__dict__.pop(name, None)
        if "ranked" in names:
            self.__dict__["composites"] = self.ranked
        return self
