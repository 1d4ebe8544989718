"""Small tables built inside tests (all names, numbers and contacts are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from cohortrank.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **rows) -> str:
    """Write the given rows as typed Parquet tables under ``folder``; missing tables are empty."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def student(index_no, stream, district_id=1, district="Alpha", medium="english", centre=1, name=None,
            school="S1", email=None, telephone=None):
    return (index_no, name or f"Student {index_no}", stream, medium, district_id, district, centre, school,
            email, telephone)


T0 = dt.datetime(2026, 9, 10, 9, 0, 0)


def marks_row(index_no, *parts, times=None):
    parts = list(parts) + [None] * (6 - len(parts))
    times = times or [T0 if p is not None else None for p in parts]
    return (index_no, *[None if p is None else float(p) for p in parts], *times)
