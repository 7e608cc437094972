"""Readers and writers: declared schemas, delimited text, per-key overwrite, missing paths, sheets."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import types as T

from supplyplan.sources import sinks
from supplyplan.sources.tables import SCHEMAS, read_table


def test_tables_are_read_with_their_declared_schema(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001", "materials")
    assert df.schema == SCHEMAS["materials"]
    assert df.count() > 0


def test_delimited_text_writes_null_as_empty_field(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "1,50"), (None, "", "2,00")], "x string, y string, z string")
    out = str(tmp_path / "out")
    sinks.write_delimited(df, out, sep=";")
    parts = [p.read_text().splitlines() for p in (tmp_path / "out").glob("part-*")]
    parts = [lines for lines in parts if lines]
    assert all(lines[0] == "x;y;z" for lines in parts)
    assert sorted(line for lines in parts for line in lines[1:]) == [";;2,00", "a;;1,50"]


def test_partition_overwrite_replaces_only_the_given_keys(spark, tmp_path):
    out = str(tmp_path / "hist")
    first = spark.createDataFrame([("p1", 1), ("p2", 2)], "period string, v int")
    sinks.overwrite_partitions(first, out, ["period"])
    sinks.overwrite_partitions(spark.createDataFrame([("p2", 20)], "period string, v int"), out, ["period"])
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("period", "v").collect())
    assert got == [("p1", 1), ("p2", 20)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"


def test_missing_dataset_reads_as_empty(spark, tmp_path):
    schema = T.StructType([T.StructField("source_file", T.StringType())])
    assert sinks.read_or_empty(spark, str(tmp_path / "nothing"), schema).count() == 0


def test_sheet_drops_blank_rows_and_nulls_bad_numbers(spark, tmp_path):
    # A made-up parameter sheet with a spacer line and a mistyped number.
    (tmp_path / "sheet.csv").write_text("label,fixed_hours,day\nL1, 10.5 ,2026-01-05\n,,\nL2,abc,\n")
    schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("fixed_hours", T.DoubleType()),
                           T.StructField("day", T.DateType())])
    got = sorted(tuple(r) for r in sinks.read_sheet(spark, str(tmp_path / "sheet.csv"), schema).collect())
    assert got == [("L1", 10.5, dt.date(2026, 1, 5)), ("L2", None, None)]


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_every_table_exists_at_every_scale(spark, data_dir, name):
    for sf in ("sf0.001", "sf0.01"):
        assert read_table(spark, f"{data_dir}/{sf}", name).columns == SCHEMAS[name].fieldNames()


def test_block_of_a_sheet_with_misfits(spark, tmp_path):
    # A made-up export: a title, a block from the second column of line 3 on, and a total below it.
    (tmp_path / "sheet.csv").write_text("Booth hours,,,\n,,,\n,Booth,Hours,From\nx, B1 ,1000.5,2026-01-05\n,,,\n"
                                        ",\"B2, new\",n/a,5.1.2026\n,B3,,\n,Total,9,\n", encoding="utf-8")
    schema = T.StructType([T.StructField("booth", T.StringType()), T.StructField("hours", T.DoubleType()), T.StructField("since", T.DateType())])
    rows = sinks.read_sheet_block(spark, str(tmp_path / "sheet.csv"), schema, header_line=3, last_line=7, first_column=2).collect()
    assert [tuple(row)[:4] for row in rows] == [("B1", 1000.5, dt.date(2026, 1, 5), 4), ("B2, new", None, None, 6), ("B3", None, None, 7)]
    assert [[tuple(cell) for cell in row.misfits] for row in rows] == [
        [], [("hours", "n/a", "not a double"), ("since", "5.1.2026", "not a date")], []]
