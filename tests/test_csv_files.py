"""CSV files loaded by their declared schemas."""

import pytest
from pyspark.sql import functions as F

from cohortrank.sources.csv_files import FORMAT, load_csv_files, read_csv_table
from cohortrank.sources.tables import EXAM_CENTRES, Tables

HEADER = "centre_id,centre_name,district_id\n"


def test_any_text_survives_and_bad_records_are_set_apart(spark, tmp_path):
    # Made-up names with everything that CSV has to quote.
    names = ["a, b", 'say "hi"', '"', "back\\slash", "\\", 'a\\"b', "line\nfeed", "carriage\rreturn", "\r\n", " padded ", "", None, "#x", "හල", "a b", "'", "NULL"]
    rows = [(i, n, i % 3) for i, n in enumerate(names)]
    folder = tmp_path / "centres"
    spark.createDataFrame(rows, EXAM_CENTRES).repartition(2).write.options(header="true", **FORMAT).csv(str(folder))
    (folder / "more.csv").write_text(HEADER + '100,"x\ny",many\n101,short\n102,long,1,2\nx,y,1\n103,"good, too",\n', newline="")
    loaded = load_csv_files(spark, {"exam_centres": str(folder)}, str(tmp_path / "out"))["exam_centres"]
    sound = loaded.where("problem is null").drop("problem", "record").collect()
    assert sorted(map(tuple, sound)) == sorted(rows + [(103, "good, too", None)])
    bad = {(r.centre_id, r.centre_name, r.district_id, r.problem) for r in loaded.where("problem is not null").collect()}
    assert bad == {(100, None, None, "type"), (101, None, None, "fields"), (102, None, None, "fields"), (None, None, None, "type")}
    assert spark.read.parquet(str(tmp_path / "out" / "exam_centres")).count() == len(sound)
    assert "101,short" in {r.record.strip() for r in spark.read.parquet(str(tmp_path / "out" / "quarantine" / "exam_centres")).collect()}


def test_tables_come_back_as_they_were(spark, odd, tmp_path):
    for name in ("marks", "students"):
        table = Tables(spark, odd)[name]
        table.write.options(header="true", **FORMAT).csv(str(tmp_path / name))
        back = read_csv_table(spark, str(tmp_path / name), name)
        assert back.where("problem is not null").collect() == []
        back = back.drop("problem", "record")
        assert back.count() == table.count() and back.exceptAll(table).count() == 0


def test_header_without_a_declared_column_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("centre_id,centre_name\n1,a\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, str(tmp_path), "exam_centres").agg(F.count("centre_name")).collect()
