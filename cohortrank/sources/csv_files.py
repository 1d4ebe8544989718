"""Typed tables from CSV files, with malformed records set apart.

Spark's reader keeps the text of a record that doesn't fit the declared schema.  Only such records
are looked at again, to tell a wrong number of fields from a value of the wrong type.  Quoted values
may hold line feeds, so one file is read by one task; a large table comes in many files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrank.sources.tables import SCHEMAS

#: NULL is an empty field, empty text a quoted one; quotes inside values are doubled.
FORMAT = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
#: What the reader gives for a quoted empty field, which it would otherwise take for NULL.
EMPTY = "\0"
RECORD = "_record"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of a table's CSV files: its declared columns, ``problem`` and ``record``.

    A sound record has neither.  A malformed one keeps only its first column, if that can be read;
    ``problem`` is 'fields' for a wrong number of fields and 'type' for a value of another type, and
    ``record`` is its text.  Reading fails if a file's header isn't that of the declared columns.
    """
    declared = SCHEMAS[name]
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in declared.fields] + [T.StructField(RECORD, T.StringType())])
    read = spark.read.schema(nullable).options(
        header="true", enforceSchema="false", multiLine="true", recursiveFileLookup="true", mode="PERMISSIVE", columnNameOfCorruptRecord=RECORD, emptyValue=EMPTY, **FORMAT).csv(path)
    texts = ", ".join(f"`{f.name}` string" for f in declared.fields) + f", {RECORD} string"
    again = F.from_csv(RECORD, F.lit(texts), {**FORMAT, "multiLine": "true", "columnNameOfCorruptRecord": RECORD})
    bad, key = F.col(RECORD).isNotNull(), declared.fields[0]
    fields = [F.when(~bad, F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
              for f in declared.fields[1:]]
    first = F.when(bad, F.col(f"again.{key.name}").try_cast(key.dataType))
    return read.withColumn("again", F.when(bad, again)).select(
        first.otherwise(F.col(key.name)).alias(key.name), *fields,
        F.when(F.col(f"again.{RECORD}").isNotNull(), "fields").when(bad, "type").alias("problem"), F.col(RECORD).alias("record"))


def load_csv_files(spark: SparkSession, folders: dict[str, str], out_dir: str) -> dict[str, DataFrame]:
    """Load each table from its folder of CSV files and write it with its declared types under ``<out_dir>/<table>``.

    Malformed records go to ``<out_dir>/quarantine/<table>`` as text with their reason.  Returns the
    records of each table, sound and malformed.
    """
    records = {}
    for name, folder in folders.items():
        path = os.path.join(out_dir, "records", name)
        read_csv_table(spark, folder, name).write.parquet(path)
        records[name] = spark.read.parquet(path)
        sound = F.col("problem").isNull()
        records[name].where(sound).drop("problem", "record").write.parquet(os.path.join(out_dir, name))
        records[name].where(~sound).select("problem", "record").write.parquet(os.path.join(out_dir, "quarantine", name))
    return records
