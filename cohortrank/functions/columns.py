"""Column expressions: totals, grades, labels, slugs and rule lookups.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Rule lookups are literal maps compiled into the plan, which avoids a join for
data that is bounded by the configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrank.rules import ABSENT, GRADES, Rules


def subject_total(part1: Column, part2: Column) -> Column:
    """Mean of two part marks, a missing part counting as 0; NULL if both are missing."""
    return F.when(
        part1.isNotNull() | part2.isNotNull(),
        (F.coalesce(part1, F.lit(0.0)) + F.coalesce(part2, F.lit(0.0))) / 2.0,
    )


def integer_total(part1: Column, part2: Column) -> Column:
    """The halved sum truncated toward zero, as when both parts are stored as integers."""
    return subject_total(part1, part2).cast("bigint")


def literal_map(pairs: dict) -> Column:
    """A literal MAP column from a small Python dict (bounded by configuration)."""
    args = []
    for k, v in pairs.items():
        args += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.create_map(*args)


def lookup(pairs: dict, key: Column) -> Column:
    """Value of ``key`` in a literal map; NULL when the key is missing or NULL."""
    return F.try_element_at(literal_map(pairs), key)


def grade_by_marks(subject: Column, total: Column, rules: Rules) -> Column:
    """First of A, B, C, S, W whose minimum is at most the total, else 'AB'.

    A NULL or negative total falls through to 'AB'; an unknown subject gives NULL.
    """
    expr = None
    for s in rules.subjects:
        chain = None
        for grade, minimum in zip(GRADES, s.minimums):
            cond = total >= F.lit(float(minimum))
            chain = F.when(cond, grade) if chain is None else chain.when(cond, grade)
        chain = chain.otherwise(ABSENT)
        cond = subject == F.lit(s.name)
        expr = F.when(cond, chain) if expr is None else expr.when(cond, chain)
    return expr


def subject_label(subject: Column, rules: Rules) -> Column:
    return lookup({s.name: s.label for s in rules.subjects}, subject)


def stream_slot_subject(stream: Column, slot: int, rules: Rules) -> Column:
    """Subject name sat in ``slot`` (1-3) by ``stream``; NULL for unused slots or unknown streams."""
    pairs = {st.name: st.slots[slot - 1] for st in rules.streams if st.slots[slot - 1] is not None}
    return lookup(pairs, stream)


def stream_subjects(stream: Column, rules: Rules) -> Column:
    """Array of (subject, slot) structs whose cohort holds ``stream``; NULL for other streams."""
    pairs = {}
    for st in rules.streams:
        items = [
            F.struct(F.lit(subj).alias("subject"), F.lit(i + 1).alias("slot"))
            for i, subj in enumerate(st.slots) if subj is not None
        ]
        pairs[st.name] = F.array(*items)
    return lookup(pairs, stream)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def slug(name: Column) -> Column:
    """File-name slug: trimmed, lower-cased, each space, slash and comma made '_'."""
    return F.translate(F.lower(trim_space(name)), " /,", "___")


def part_column(slot: int, part: int) -> str:
    return f"subject{slot}_part{part}"


def time_column(slot: int, part: int) -> str:
    return f"sub{slot}_p{part}_datetime"


def pick_slot(slot: Column, template: str) -> Column:
    """Value of the column named ``template.format(n=slot)`` for slot 1..3."""
    return (
        F.when(slot == 1, F.col(template.format(n=1)))
        .when(slot == 2, F.col(template.format(n=2)))
        .when(slot == 3, F.col(template.format(n=3)))
    )


def literal_column(spark: SparkSession, name: str, values: list) -> DataFrame:
    """A one-column DataFrame of configuration values, planned as a JVM-side literal."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
