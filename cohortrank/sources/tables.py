"""Typed readers for the four cohort tables and the mark-entry feed.

Every table has a declared schema.  A reader checks the stored schema first
(a Parquet footer read, no data scan), fails on a missing column or a type that
cannot be widened losslessly, and then projects the declared columns with the
declared types.  Reads stay lazy, so Catalyst still prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART_COLUMNS = [f"subject{s}_part{p}" for s in (1, 2, 3) for p in (1, 2)]
TIME_COLUMNS = [f"sub{s}_p{p}_datetime" for s in (1, 2, 3) for p in (1, 2)]

STUDENTS = T.StructType([
    T.StructField("index_no", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("subject_group_id", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("district_id_ranking", T.IntegerType()),
    T.StructField("district_ranking", T.StringType()),
    T.StructField("centre_id", T.LongType()),
    T.StructField("school", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("telephone", T.StringType()),
])

MARKS = T.StructType(
    [T.StructField("index_no", T.LongType(), False)]
    + [T.StructField(c, T.DoubleType()) for c in PART_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType()) for c in TIME_COLUMNS]
)

EXAM_CENTRES = T.StructType([
    T.StructField("centre_id", T.LongType(), False),
    T.StructField("centre_name", T.StringType()),
    T.StructField("district_id", T.IntegerType()),
])

EXAM_DISTRICTS = T.StructType([
    T.StructField("district_id", T.IntegerType(), False),
    T.StructField("district", T.StringType(), False),
    T.StructField("telephone", T.StringType()),
])

MARK_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("index_no", T.LongType(), False),
    T.StructField("slot", T.IntegerType(), False),
    T.StructField("part", T.IntegerType(), False),
    T.StructField("mark", T.DoubleType()),
    T.StructField("entered_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("centre_id", T.LongType()),
    T.StructField("operator", T.StringType(), False),
    T.StructField("reason", T.StringType()),
])

DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("dump_file", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

SCHEMAS: dict[str, T.StructType] = {
    "students": STUDENTS,
    "marks": MARKS,
    "exam_centres": EXAM_CENTRES,
    "exam_districts": EXAM_DISTRICTS,
    "mark_entries": MARK_ENTRIES,
    "dump_lines": DUMP_LINES,
}

COHORT_TABLES = ("students", "marks", "exam_centres", "exam_districts")

# Lossless widenings accepted when a stored type differs from the declared one.
_WIDENINGS = {
    (T.ByteType, T.IntegerType), (T.ShortType, T.IntegerType),
    (T.ByteType, T.LongType), (T.ShortType, T.LongType), (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType), (T.IntegerType, T.DoubleType),
}


class SchemaMismatch(ValueError):
    """Raised when a stored table lacks a declared column or has a wrong type."""


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        got = by_name.get(f.name)
        if got is None:
            problems.append(f"missing column {f.name}")
        elif got != f.dataType and (type(got), type(f.dataType)) not in _WIDENINGS:
            problems.append(f"{f.name} is {got.simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table, validate it against its declared schema and cast to it."""
    declared = SCHEMAS[name]
    raw = spark.read.parquet(path)
    check_schema(raw.schema, declared, name)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


class Tables:
    """The cohort tables of one run, read lazily from a folder of Parquet files."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, table_path(self.tables_dir, name), name)
        return self._cache[name]

    @property
    def students(self) -> DataFrame:
        return self["students"]

    @property
    def marks(self) -> DataFrame:
        return self["marks"]

    @property
    def exam_centres(self) -> DataFrame:
        return self["exam_centres"]

    @property
    def exam_districts(self) -> DataFrame:
        return self["exam_districts"]

    @property
    def mark_entries(self) -> DataFrame:
        return self["mark_entries"]

    @property
    def dump_lines(self) -> DataFrame:
        return self["dump_lines"]

    def register(self, names=COHORT_TABLES) -> None:
        """Register typed tables as temporary views for SQL users."""
        for n in names:
            self[n].createOrReplaceTempView(n)


def whole_row(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Row count, distinct rows and key repeats of one table, in one aggregation.

    Grouping on the first column with a partial aggregate keeps a hot key cheap:
    exact copies collapse map-side before the shuffle.
    """
    key = df.columns[0]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row(df)).alias("versions"),
    )
    return per_key.agg(
        F.lit(name).alias("tbl"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("rows") >= 2)).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("versions") >= 2)).cast("bigint").alias("conflicting_keys"),
    )


def load_tables(spark: SparkSession, tables_dir: str, register: bool = True) -> DataFrame:
    """Read the four cohort tables with their schemas and profile them.

    Fails (``SchemaMismatch``) on a missing column or an incompatible type.  When
    ``register`` is true the typed tables are also registered as temp views.
    """
    tables = Tables(spark, tables_dir)
    profiles = [profile_table(tables[n], n) for n in COHORT_TABLES]
    if register:
        tables.register()
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out
