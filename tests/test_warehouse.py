"""Warehouse occupancy and its incremental history on small hand-built snapshot files."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from supplyplan.functions.rules import Rule
from supplyplan.operators import warehouse
from supplyplan.plans import warehouse as jobs
from supplyplan.sources.tables import SCHEMAS
from supplyplan.streaming.history import stream_history

CREATED = dt.datetime(2025, 1, 6, 5, 30)


def _lines(spark, rows):
    """rows: (source_file, reporting_date, item, zone, location, licence)."""
    return spark.createDataFrame(
        [(f, CREATED, d, "W1", item, "desc", "FERT", zone, loc, lic, decimal.Decimal("1.0000"))
         for f, d, item, zone, loc, lic in rows], SCHEMAS["pallet_snapshots"])


def _attributes(spark):
    return spark.createDataFrame(
        [("F1", "desc", "FERT", "MG1", "PC1", "Group A", None, None, None, None),
         ("F2", "desc", "FERT", "MG1", "PC2", "  ", None, None, None, None)],
        "material string, master_desc string, material_type string, material_group string, profit_centre string, "
        "group_name string, purchasing_group string, market_code string, mrp_controller string, "
        "sourcing_flag string")


WEEK1 = [("a.csv", "06.01.2025", "F1", "Z1", "L1", 1), ("a.csv", "6/1/2025 06:00", "F1", "Z1", "L1", 1),
         ("a.csv", "06-01-2025", "F2", "Z1", "L2", 2), ("a.csv", "06.01.2025", "F1", "Z1", "L3", None)]
WEEK2 = [("b.csv", "13.01.2025", "F1", "Z1", "L1", 1), ("b.csv", "13.01.2025", "F1", "Z1", "L4", 3)]
OFF_DAY = [("c.csv", "15.01.2025", "F1", "Z1", "L1", 1), ("d.csv", "30.12.2024", "F1", "Z1", "L1", 1),
           ("e.csv", "not a date", "F1", "Z1", "L1", 1)]


def test_day_first_layouts_parse_to_one_day(spark):
    df = spark.createDataFrame([("06.01.2025",), ("6/1/2025 06:00",), ("06-01-2025",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(warehouse.parse_day_first(F.col("t"))).collect()]
    assert got == [dt.date(2025, 1, 6)] * 3 + [None, None]


def test_selection_takes_unprocessed_mondays_of_the_year(spark):
    lines = _lines(spark, WEEK1 + WEEK2 + OFF_DAY)
    assert sorted(r.source_file for r in warehouse.snapshot_file_selection(lines, 2025).collect()) == ["a.csv", "b.csv"]
    assert [r.source_file for r in warehouse.snapshot_file_selection(lines, 2025, ["a.csv"]).collect()] == ["b.csv"]


def test_occupancy_counts_distinct_licences_per_file(spark):
    lines = _lines(spark, WEEK1 + WEEK1)
    rows = warehouse.chosen_rows(lines, warehouse.snapshot_file_selection(lines, 2025))
    got = {r.profit_group: r.pallets for r in warehouse.pallet_occupancy(rows, _attributes(spark)).collect()}
    assert got == {"group a": 1, "pc2": 1}


def test_history_is_idempotent_and_independent_of_run_split(spark, tmp_path):
    attrs = _attributes(spark)
    first, second, once = (str(tmp_path / n) for n in ("split", "split", "once"))
    assert jobs.append_history(_lines(spark, WEEK1), attrs, first, 2025) == 1
    assert jobs.append_history(_lines(spark, WEEK1 + WEEK2 + OFF_DAY), attrs, second, 2025) == 1
    assert jobs.append_history(_lines(spark, WEEK1 + WEEK2 + OFF_DAY), attrs, second, 2025) == 0
    jobs.append_history(_lines(spark, WEEK1 + WEEK2 + OFF_DAY), attrs, once, 2025)
    split_rows = sorted(jobs.read_history(spark, first).collect())
    assert split_rows == sorted(jobs.read_history(spark, once).collect())
    assert len(split_rows) == 3
    assert sorted(r.source_file for r in jobs.read_log(spark, first).collect()) == ["a.csv", "b.csv"]


def test_logged_file_is_not_read_again_and_unlogged_rerun_does_not_double(spark, tmp_path):
    attrs = _attributes(spark)
    folder = str(tmp_path / "hist")
    jobs.append_history(_lines(spark, WEEK1), attrs, folder, 2025)
    changed = [(f, d, i, z, loc, 99) for f, d, i, z, loc, _ in WEEK1]
    jobs.append_history(_lines(spark, changed), attrs, folder, 2025)
    before = sorted(jobs.read_history(spark, folder).collect())
    assert all(r.pallets == 1 for r in before)
    # A run stopped after writing the history but before the log: the rerun overwrites, never appends.
    occupancy = warehouse.pallet_occupancy(
        warehouse.chosen_rows(_lines(spark, WEEK2), warehouse.snapshot_file_selection(_lines(spark, WEEK2), 2025)),
        attrs).withColumn("year", F.lit(2025))
    from supplyplan.sources.sinks import overwrite_partitions
    overwrite_partitions(occupancy, f"{folder}/history", ["year", "source_file"])
    jobs.append_history(_lines(spark, WEEK1 + WEEK2), attrs, folder, 2025)
    after = jobs.read_history(spark, folder).filter(F.col("source_file") == "b.csv").collect()
    assert sorted(r.pallets for r in after) == [2]


def test_last_matching_rule_wins(spark):
    lines = _lines(spark, [("a.csv", "06.01.2025", "H1", "FRZ20", "!222221", 1)])
    rules = [Rule(F.col("work_zone") == "FRZ20", "Freezer"),
             Rule(F.col("location").startswith("!2") & (F.substring("location", 7, 1) == "1"), "Freezer tank"),
             Rule(F.col("work_zone") == "NOPE", "Never")]
    assert warehouse.classify(lines, storage_rules=rules).first().storage_class == "Freezer tank"


def test_every_site_rule_finds_lines_in_a_delivered_table(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    storage = {r[0] for r in jobs.classify_storage(spark, tables).select("storage_class").distinct().collect()}
    owners = {r[0] for r in jobs.classify_owner(spark, tables).select("owner_class").distinct().collect()}
    assert storage >= {*warehouse.AREAS.values(), "High bay cold", "External cold"}
    expected = {*warehouse.CATEGORY_OWNERS.values(), *warehouse.TEXT_OWNERS.values()} - {"Packed goods"}
    assert owners >= expected and any(owner.startswith("Market ") for owner in owners)


def test_stream_equals_batch_and_resumes_without_duplicates(spark, tmp_path):
    source = tmp_path / "incoming"
    _lines(spark, WEEK1).coalesce(1).write.parquet(str(source / "part1"))
    attrs = _attributes(spark)
    folder = str(tmp_path / "stream")
    args = dict(attributes=attrs, year=2025, file_glob="*.parquet")
    first = stream_history(spark, str(source) + "/*", f"{folder}/data", f"{folder}/ckpt", **args)
    assert first.count() == 2
    _lines(spark, WEEK2 + OFF_DAY).coalesce(1).write.parquet(str(source / "part2"))
    resumed = stream_history(spark, str(source) + "/*", f"{folder}/data", f"{folder}/ckpt", **args)
    batch = str(tmp_path / "batch")
    jobs.append_history(_lines(spark, WEEK1 + WEEK2 + OFF_DAY), attrs, batch, 2025)
    assert sorted(resumed.collect()) == sorted(jobs.read_history(spark, batch).collect())


def test_stream_reads_a_snapshot_table_stored_as_a_folder(spark, data_dir, tmp_path):
    from supplyplan.sources.tables import read_table
    from supplyplan.streaming.history import warehouse_history_stream
    tables = tmp_path / "tables"
    for name in ("pallet_snapshots", "materials", "material_plants"):
        read_table(spark, f"{data_dir}/sf0.001", name).repartition(3).write.parquet(str(tables / f"{name}.parquet"))
    streamed = warehouse_history_stream(spark, str(tables), str(tmp_path / "stream"))
    batch = jobs.warehouse_history_update(spark, str(tables), str(tmp_path / "batch"))
    assert streamed.count() > 0
    from collections import Counter
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_stream_with_one_file_a_trigger_loses_no_line(spark, tmp_path):
    attrs = _attributes(spark)
    lines = [("a.csv", "06.01.2025", "H1", "HB1", "L1", licence) for licence in range(12)]
    for part in range(4):
        _lines(spark, lines[part::4]).coalesce(1).write.parquet(str(tmp_path / "in" / f"part{part}"))
    streamed = stream_history(spark, str(tmp_path / "in") + "/*", str(tmp_path / "data"), str(tmp_path / "ckpt"),
                              attributes=attrs, max_files_per_trigger=1)
    assert [r.pallets for r in streamed.collect()] == [12]


def test_a_stray_date_moves_no_file(spark):
    # The dates are made up for this test, the broken one included.
    lines = [("a.csv", day, "H1", "HB1", "L1", 1) for day in ("01.01.2024", "06.01.2025", "06.01.2025", None, "?")]
    (row,) = warehouse.snapshot_file_selection(_lines(spark, lines), 2025).collect()
    assert row.reporting_day == dt.date(2025, 1, 6)
