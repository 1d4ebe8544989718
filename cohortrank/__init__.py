"""Spark-native scoring, ranking and reporting for large exam cohorts.

Marks of candidates are turned into subject totals, z-scores and grades, a
composite z-score per subject combination ("stream"), and tie-aware island
(nationwide) and district ranks.  Reports are built as DataFrames and exported
as partitioned CSV trees.  Everything is expressed with DataFrame operations so
Catalyst plans the work; subjects, streams and grade boundaries are data in
:class:`cohortrank.rules.Rules`, not code.
"""

from cohortrank.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
