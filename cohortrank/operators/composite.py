"""Stream composites and ranks.

The composite is computed on the wide student row: for each slot the stream's
subject and its statistics come from literal maps, and the slot z-scores are
added in slot order.  No shuffle is needed between the student row and its composite.

Ranks use :mod:`cohortrank.functions.ranking`: both the island and the district
rank are computed on distinct scores, combined, and joined back to the student
rows once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.columns import grade_by_marks, lookup, subject_label, subject_total
from cohortrank.functions.frames import join_null_safe
from cohortrank.functions.ranking import rank_distinct, score_counts
from cohortrank.rules import Rules

SLOTS = (1, 2, 3)

FINAL_COLUMNS = [
    "index_no", "stream", "zscore",
    "subject1", "subject1_result", "subject2", "subject2_result", "subject3", "subject3_result",
    "island_rank", "district_rank",
]


def stats_by_subject(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Collect subject statistics, one row per configured subject, as {subject: (mean, sd)}.

    The table is bounded by the rule set, so bringing it to the Spark driver is
    a few numbers; using them as literals keeps the composite plan small.
    """
    return {r["subject"]: (r["mean"], r["sd"]) for r in stats.select("subject", "mean", "sd").collect()}


def stream_composites(candidates: DataFrame, stats: dict[str, tuple[float | None, float | None]],
                      rules: Rules) -> DataFrame:
    """Every student with per-slot subject, total, z-score and grade, and the composite.

    ``candidates`` is ``candidate_marks``; ``stats`` is :func:`stats_by_subject`.
    ``has_result`` marks students of a final stream; the others get NULL slots
    and a NULL composite.  Output keeps the student columns plus ``stream``,
    ``slotN_subject``, ``subjectN`` (label), ``subjectN_total``, ``subjectN_z``,
    ``subjectN_result`` and ``zscore``.
    """
    stream = F.col("subject_group_id")
    sat = {n: {st.name: st.slots[n - 1] for st in rules.streams if st.final and st.slots[n - 1] is not None} for n in SLOTS}
    totals = [F.when(stream.isin(list(sat[n])), subject_total(F.col(f"subject{n}_part1"), F.col(f"subject{n}_part2")))
              for n in SLOTS]
    df = candidates.select(
        "*", stream.alias("stream"), F.coalesce(stream.isin(rules.final_streams), F.lit(False)).alias("has_result"),
        *[lookup(sat[n], stream).alias(f"slot{n}_subject") for n in SLOTS],
        *[total.alias(f"subject{n}_total") for n, total in zip(SLOTS, totals)])
    # Statistics are looked up by stream: a filter on a score repeats its whole expression, so that has to be short.
    per_slot, terms = [], []
    for n in SLOTS:
        subj, total = F.col(f"slot{n}_subject"), F.col(f"subject{n}_total")
        z = stream_zscore(F.col("stream"), total, sat[n], stats)
        per_slot += [
            z.alias(f"subject{n}_z"),
            subject_label(subj, rules).alias(f"subject{n}"),
            grade_by_marks(subj, total, rules).alias(f"subject{n}_result"),
        ]
        # Unused slots add an exact 0.0 so the used z-scores are summed in slot order.
        terms.append(F.when(F.col("stream").isin(list(sat[n])), F.col(f"subject{n}_z")).otherwise(F.lit(0.0)))
    used = {st.name: sum(s is not None for s in st.slots) for st in rules.streams if st.final and any(st.slots)}
    return df.select("*", *per_slot).select(
        "*", (((terms[0] + terms[1]) + terms[2]) / lookup(used, F.col("stream"))).alias("zscore"))


def stream_zscore(stream: Column, total: Column, subjects: dict[str, str],
                  stats: dict[str, tuple[float | None, float | None]]) -> Column:
    """The z-score of ``total`` in the subject that ``subjects`` gives for the stream; NULL without a deviation or with one of 0."""
    none = F.lit(None).cast("double")
    known = {name: stats.get(subject, (None, None)) for name, subject in subjects.items()}
    means = {name: none if mean is None else F.lit(float(mean)) for name, (mean, _) in known.items()}
    sds = {name: F.lit(float(sd)) if sd else none for name, (_, sd) in known.items()}
    return (total - lookup(means, stream)) / lookup(sds, stream)


def stream_zscores(composites: DataFrame) -> DataFrame:
    return composites.where(F.col("has_result")).select(
        "index_no", "stream", "zscore",
        "subject1", "subject1_result", "subject2", "subject2_result", "subject3", "subject3_result")


def rank_tables(composites: DataFrame, rules: Rules, scale: float = 1024.0) -> DataFrame:
    """Distinct (stream, district_id_ranking, zscore) of ranked streams with both ranks.

    Both ranks start from one aggregate of the student rows, so the rows are
    read and shuffled once for the two of them.
    """
    ranked = composites.where(F.col("stream").isin(rules.ranked_streams))
    by_district = score_counts(ranked, ["stream", "district_id_ranking"], "zscore", "_n")
    by_stream = by_district.groupBy("stream", "zscore").agg(F.sum("_n").alias("_n"))
    island = rank_distinct(by_stream, ["stream"], "zscore", "_n", "island_rank", scale)
    district = rank_distinct(by_district, ["stream", "district_id_ranking"], "zscore", "_n",
                             "district_rank", scale)
    return district.join(island, ["stream", "zscore"])


def with_ranks(composites: DataFrame, rules: Rules, scale: float = 1024.0) -> DataFrame:
    """Composites with ``island_rank`` and ``district_rank`` (NULL for unranked streams and NULL scores)."""
    ranks = rank_tables(composites, rules, scale)
    return join_null_safe(composites, ranks, ["stream", "district_id_ranking", "zscore"], "left")


def island_rank(ranked: DataFrame, rules: Rules) -> DataFrame:
    return ranked.where(F.col("stream").isin(rules.ranked_streams)).select(
        "index_no", "stream", "zscore", "island_rank")


def district_rank(ranked: DataFrame, rules: Rules) -> DataFrame:
    return ranked.where(F.col("stream").isin(rules.ranked_streams)).select(
        "index_no", "stream", "district_id_ranking", "zscore", "district_rank")


def final_results(ranked: DataFrame) -> DataFrame:
    return ranked.where(F.col("has_result")).select(*FINAL_COLUMNS)


def result_changes(old: DataFrame, new: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Students whose grades, ranks or composite differ between two final-results versions."""
    o = old.select("index_no", "stream", *[F.col(c).alias(f"old_{c}") for c in FINAL_COLUMNS[2:]])
    n = new.select("index_no", *[F.col(c).alias(f"new_{c}") for c in FINAL_COLUMNS[2:]])
    j = o.join(n, "index_no")
    grades_changed = sum((~F.col(f"old_subject{k}_result").eqNullSafe(F.col(f"new_subject{k}_result"))).cast("int")
                         for k in SLOTS)
    oz, nz = F.col("old_zscore"), F.col("new_zscore")
    z_changed = (oz.isNull() != nz.isNull()) | (
        oz.isNotNull() & nz.isNotNull()
        & (F.abs(oz - nz) > F.lit(rel_tol) * F.greatest(F.abs(oz), F.abs(nz))))
    changed = (grades_changed > 0) | z_changed \
        | ~F.col("old_island_rank").eqNullSafe(F.col("new_island_rank")) \
        | ~F.col("old_district_rank").eqNullSafe(F.col("new_district_rank"))
    return j.where(changed).select(
        "index_no", "stream", F.col("old_zscore"), F.col("new_zscore"),
        "old_island_rank", "new_island_rank", "old_district_rank", "new_district_rank",
        grades_changed.cast("int").alias("grades_changed"))
