"""Warehouse jobs: file selection, classes, occupancy, pallets by location and the weekly history.

The weekly history is incremental. A processed log (one row per file path)
records which snapshot files were taken; each run takes the Monday files of
the year that are not in the log, counts their pallets, and overwrites the
history folder of each such file (partitioned by year and source file).
The log is written after the history, so a run stopped in between only
repeats an overwrite on the next run and never doubles rows.

The pallets of each file are kept with the history as sets, so distinct
pallets over many weeks are answered without reading a snapshot again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyplan.functions.rules import Rule
from supplyplan.operators import master, warehouse
from supplyplan.session import ensure_checkpoint_dir, materialize
from supplyplan.sources.sinks import overwrite_partitions, read_or_empty
from supplyplan.sources.tables import read_table

DEFAULT_YEAR = 2025
DEFAULT_PLANT = "PL01"

LOG_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("reporting_day", T.DateType()),
    T.StructField("processed_at", T.TimestampType()),
])
HISTORY_SCHEMA = T.StructType([
    T.StructField("reporting_day", T.DateType()),
    T.StructField("warehouse", T.StringType()),
    T.StructField("profit_group", T.StringType()),
    T.StructField("storage_class", T.StringType()),
    T.StructField("owner_class", T.StringType()),
    T.StructField("pallets", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])


SETS_SCHEMA = T.StructType([
    *[field for field in HISTORY_SCHEMA.fields if field.name not in ("pallets", "year", "source_file")],
    T.StructField("bucket", T.LongType()),
    T.StructField("pallet_set", T.BinaryType()),
    *HISTORY_SCHEMA.fields[-2:],
])


def _attributes(spark: SparkSession, tables_dir: str, plant: str) -> DataFrame:
    materials = read_table(spark, tables_dir, "materials")
    plant_rows = master.plant_materials(materials, read_table(spark, tables_dir, "material_plants"), plant)
    return warehouse.pallet_attributes(materials, plant_rows)


def snapshot_file_selection(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                            processed: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Monday files of ``year`` not yet processed."""
    return warehouse.snapshot_file_selection(read_table(spark, tables_dir, "pallet_snapshots"), year, processed)


def classify_storage(spark: SparkSession, tables_dir: str,
                     rules: Sequence[Rule] | None = None) -> DataFrame:
    """Storage class of every pallet line (site rules by default)."""
    rules = warehouse.storage_rules() if rules is None else rules
    lines = read_table(spark, tables_dir, "pallet_snapshots")
    return warehouse.classify(lines, storage_rules=rules).select(
        "source_file", "reporting_date", "warehouse", "item", "work_zone", "location", "licence_no",
        "storage_class")


def classify_owner(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                   rules: Sequence[Rule] | None = None) -> DataFrame:
    """Owning department of every pallet line (site rules by default)."""
    rules = warehouse.owner_rules() if rules is None else rules
    lines = read_table(spark, tables_dir, "pallet_snapshots")
    joined = lines.join(_attributes(spark, tables_dir, plant).withColumnRenamed("material", "item"), "item", "left")
    return warehouse.classify(joined, owner_rules=rules).select(
        "source_file", "reporting_date", "warehouse", "item", "description", "category", "licence_no",
        "owner_class")


def pallet_occupancy(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR, plant: str = DEFAULT_PLANT,
                     storage_rules: Sequence[Rule] = (), owner_rules: Sequence[Rule] = ()) -> DataFrame:
    """Distinct pallets per file, day, warehouse, profit group and classes, for the chosen files."""
    snapshots = read_table(spark, tables_dir, "pallet_snapshots")
    chosen = warehouse.snapshot_file_selection(snapshots, year)
    rows = warehouse.chosen_rows(snapshots, chosen)
    return warehouse.pallet_occupancy(rows, _attributes(spark, tables_dir, plant), storage_rules, owner_rules) \
        .select(*warehouse.OCCUPANCY_COLUMNS)


def pallets_by_location(spark: SparkSession, tables_dir: str, zone_classes: Sequence[Rule] | None = None) -> DataFrame:
    """Distinct pallets and quantity per packed or bulk item, batch and location, per file."""
    return warehouse.pallets_by_location(read_table(spark, tables_dir, "pallet_snapshots"),
                                         read_table(spark, tables_dir, "materials"),
                                         read_table(spark, tables_dir, "pallet_batches"),
                                         read_table(spark, tables_dir, "production_orders"), zone_classes)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The whole history in report column order (empty when nothing was written yet)."""
    hist = read_or_empty(spark, f"{history_dir}/history", HISTORY_SCHEMA)
    return hist.select(*warehouse.OCCUPANCY_COLUMNS)


def read_log(spark: SparkSession, history_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{history_dir}/log", LOG_SCHEMA)


def append_history(snapshots: DataFrame, attributes: DataFrame, history_dir: str, year: int,
                   storage_rules: Sequence[Rule] = (), owner_rules: Sequence[Rule] = (), recount: bool = False) -> int:
    """Process the unseen Monday files of ``year`` among ``snapshots`` into the history; returns their number.

    Each file's history folder is overwritten (never appended), then the
    file is recorded in the log; files already in the log are not read
    again, even if their rows changed, unless ``recount`` asks for it.
    """
    spark = snapshots.sparkSession
    log = None if recount else read_log(spark, history_dir)
    chosen = materialize(warehouse.snapshot_file_selection(snapshots, year, log), "snapshot-selection")
    count = chosen.count()
    if count == 0:
        return 0
    rows = warehouse.chosen_rows(snapshots, chosen)
    lines = warehouse.classified_lines(rows, attributes, storage_rules, owner_rules)
    sets = materialize(warehouse.pallet_sets(lines), "pallet-sets").withColumn("year", F.lit(year))
    # Each source file's rows go to one task, so each history folder gets one file, not one per task;
    # the explicit count (at most one task per file) keeps the writes parallel.
    writers = max(1, min(count, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    occupancy = warehouse.occupancy_of_sets(sets).withColumn("year", F.lit(year))
    for rows, part in ((sets, "pallets"), (occupancy, "history")):
        overwrite_partitions(rows.repartition(writers, "source_file"), f"{history_dir}/{part}", ["year", "source_file"])
    entries = chosen.select("source_file", "reporting_day", F.current_timestamp().alias("processed_at"))
    entries.write.mode("append").parquet(f"{history_dir}/log")
    return count


def update_history(spark: SparkSession, tables_dir: str, history_dir: str, year: int = DEFAULT_YEAR,
                   plant: str = DEFAULT_PLANT, storage_rules: Sequence[Rule] = (),
                   owner_rules: Sequence[Rule] = ()) -> DataFrame:
    """Run one weekly update into ``history_dir`` and return the whole history."""
    append_history(read_table(spark, tables_dir, "pallet_snapshots"), _attributes(spark, tables_dir, plant),
                   history_dir, year, storage_rules, owner_rules)
    return read_history(spark, history_dir)


def read_pallets_per_quarter(spark: SparkSession, history_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct pallets per quarter and class of ``year``, from the sets kept with the history alone."""
    sets = read_or_empty(spark, f"{history_dir}/pallets", SETS_SCHEMA).filter(F.col("year") == year)
    return warehouse.pallets_per_quarter(sets)


def pallets_per_quarter(spark: SparkSession, tables_dir: str, history_dir: str | None = None, year: int = DEFAULT_YEAR,
                        plant: str = DEFAULT_PLANT) -> DataFrame:
    """Bring the history up to date, then count the distinct pallets of every quarter and class of ``year``."""
    folder = history_dir or scratch_folder(spark, "warehouse-history")
    update_history(spark, tables_dir, folder, year, plant)
    return read_pallets_per_quarter(spark, folder, year)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's reliable checkpoint folder (shared by all executors)."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def warehouse_history_update(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                             year: int = DEFAULT_YEAR, plant: str = DEFAULT_PLANT) -> DataFrame:
    """The weekly history after one run; a new history folder is made when none is given."""
    folder = history_dir or scratch_folder(spark, "warehouse-history")
    return update_history(spark, tables_dir, folder, year, plant)
