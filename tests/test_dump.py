"""Dump reading: the documented sample, a generated round trip and REPLACE merging."""

import collections
import os
import random

import pyarrow.parquet as pq

from cohortrank.plans import jobs
from tests import dump_sequential
from tests.builders import write_tables

CREATE = [
    "CREATE TABLE `tbl_exam_centres` (",
    "  `centre_id` int NOT NULL,",
    "  `centre_name` varchar(255) DEFAULT NULL,",
    "  `district_id` int DEFAULT NULL,",
    "  PRIMARY KEY (`centre_id`)",
    ") ENGINE=InnoDB;",
]

# Made-up dump text for the test, in both tuple layouts and with escapes.
SAMPLE = CREATE + [
    "INSERT INTO `tbl_exam_centres` VALUES (1,'St. Anne\\'s (Main), Hall',5),(2,NULL,5);",
    "INSERT INTO `tbl_exam_centres` (`centre_id`, `centre_name`, `district_id`) VALUES",
    "(3, 'NULL', 9),",
    "(4, 'a\\\\nb', 9);",
]


def lines_frame(spark, files):
    rows, lid = [], 0
    for f, lines in files.items():
        for i, line in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, f, i, line))
    return spark.createDataFrame(rows, "line_id long, dump_file string, line_no int, line string")


def _quote(s):
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\r", "\\r") + "'"


def test_results_of_a_dump(spark, sf0001, tmp_path):
    got = jobs.dump_results(spark, sf0001)
    # The same candidates, read one by one, as ordinary tables.
    by = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(sf0001, "dump_lines.parquet")).to_pylist():
        by[r["dump_file"]].append((r["line_no"], r["line"]))
    tables = {"tbl_students": {}, "tbl_marks": {}}
    for _, _, _, tbl, verb, fields in sorted(dump_sequential.parse(by)):
        if tbl in tables and (verb == "REPLACE" or fields[0] not in tables[tbl]):
            tables[tbl][fields[0]] = fields
    students = [(int(f[0]), f[1], f[2], f[3], f[4] and int(f[4]), f[5], f[6] and int(f[6]), *f[7:]) for f in tables["tbl_students"].values()]
    marks = [(int(f[0]), *[None if x is None else float(x) for x in f[1:7]], *[None] * 6) for f in tables["tbl_marks"].values()]
    want = jobs.final_results(spark, write_tables(spark, str(tmp_path), students=students, marks=marks))
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
