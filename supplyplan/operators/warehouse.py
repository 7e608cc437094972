"""Warehouse pallet occupancy: snapshot file selection, storage and owner classes, distinct pallet counts.

The warehouse delivers one stock file a week (Monday). Each pallet line
carries a licence number (the pallet id); the same pallet shows in many
files, so pallets are counted distinct per file and never summed across
files. Storage class and owner class come from site rule lists where the
last matching rule wins, compiled to one ``CASE`` per list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyplan.functions.rules import Rule, match_rules

# Day-first layouts of the reporting date as the files deliver it.
DAY_FIRST_FORMATS = ("dd.MM.yyyy", "d/M/yyyy HH:mm", "dd-MM-yyyy")
DEFAULT_CLASS = "Other"
OCCUPANCY_KEYS = ["source_file", "reporting_day", "warehouse", "profit_group", "storage_class", "owner_class"]
OCCUPANCY_COLUMNS = [*OCCUPANCY_KEYS, "pallets"]
#: Pallet lines that one task sorts and counts at a time.
LINES_PER_PART = 250_000
FILE_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())])


def parse_day_first(text: Column) -> Column:
    """Date of a day-first text in any of the delivered layouts; null when none parses."""
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in DAY_FIRST_FORMATS]
    return F.to_date(F.coalesce(*parsed))


def file_days(snapshots: DataFrame) -> DataFrame:
    """One row per delivered file: its reporting day and creation time.

    Both are those most lines give (of equally frequent ones the earliest), so a stray date moves no file.
    """
    return snapshots.groupBy("source_file").agg(
        F.mode(parse_day_first(F.col("reporting_date")), True).alias("reporting_day"),
        F.mode("file_created", True).alias("file_created"),
    )


def processed_files(spark, processed: DataFrame | Iterable[str] | None) -> DataFrame:
    """The processed-file set as a one-column frame (``source_file``)."""
    if processed is None:
        return spark.createDataFrame([], FILE_SCHEMA)
    if isinstance(processed, DataFrame):
        return processed.select("source_file")
    return spark.createDataFrame([(p,) for p in processed], FILE_SCHEMA)


def snapshot_file_selection(snapshots: DataFrame, year: int,
                            processed: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Files whose reporting day is a Monday of ``year`` and whose path is not yet processed.

    A file re-sent late is selected like any other; a file whose dates do
    not parse is never selected.
    """
    days = file_days(snapshots)
    mondays = days.filter((F.year("reporting_day") == year) & (F.weekday("reporting_day") == 0))
    done = processed_files(snapshots.sparkSession, processed)
    return mondays.join(done, "source_file", "left_anti").select("source_file", "reporting_day", "file_created")


def is_blank(s: Column) -> Column:
    return s.isNull() | (F.trim(s) == "")


def pallet_attributes(materials: DataFrame, plant_rows: DataFrame) -> DataFrame:
    """Master and plant columns the owner rules and profit group read, one row per material.

    ``plant_rows`` are the plant's material rows with ``group_name``.
    """
    plant_cols = plant_rows.select("material", "group_name", "purchasing_group", "market_code",
                                   "mrp_controller", "sourcing_flag")
    return materials.select(
        "material", F.col("description").alias("master_desc"), "material_type", "material_group",
        "profit_centre",
    ).join(plant_cols, "material", "left")


def profit_group() -> Column:
    """Lower-case group name of the plant, else the lower-case profit centre, else null."""
    return F.when(~is_blank(F.col("group_name")), F.lower("group_name")).otherwise(F.lower("profit_centre"))


def classify(rows: DataFrame, storage_rules: Sequence[Rule] = (), owner_rules: Sequence[Rule] = ()) -> DataFrame:
    """Add ``storage_class`` and ``owner_class``; the last matching rule wins, no match is ``Other``."""
    return rows.withColumns({
        "storage_class": match_rules(storage_rules, DEFAULT_CLASS, mode="last"),
        "owner_class": match_rules(owner_rules, DEFAULT_CLASS, mode="last"),
    })


def classified_lines(rows: DataFrame, attributes: DataFrame, storage_rules: Sequence[Rule] = (),
                     owner_rules: Sequence[Rule] = ()) -> DataFrame:
    """Snapshot lines with profit group, storage class and owner class."""
    joined = rows.join(attributes.withColumnRenamed("material", "item"), "item", "left")
    return classify(joined.withColumn("profit_group", profit_group()), storage_rules, owner_rules)


def pallet_sets(lines: DataFrame) -> DataFrame:
    """The pallets of every file and class as sets that can be united: bitmaps of licence numbers.

    ``lines`` are classified. ``bucket`` numbers stretches of 32,768 licences, which are handed out in sequence, so a
    set takes few bitmaps. Lines without a licence have a null bucket and an empty set.
    """
    return lines.withColumn("bucket", F.bitmap_bucket_number("licence_no")).groupBy(*OCCUPANCY_KEYS, "bucket").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("licence_no")).alias("pallet_set"))


def occupancy_of_sets(sets: DataFrame) -> DataFrame:
    """Distinct pallets per file and class, as :func:`pallet_occupancy` counts them, from their sets."""
    return sets.groupBy(*OCCUPANCY_KEYS).agg(F.sum(F.bitmap_count("pallet_set")).alias("pallets"))


def pallets_per_quarter(sets: DataFrame) -> DataFrame:
    """Distinct pallets per quarter and class over all its files, and the most in a single file.

    Sets of the same licences are united before they are counted, so a pallet that stays for weeks counts once.
    """
    keys = ["quarter", *OCCUPANCY_KEYS[2:]]
    sets = sets.withColumn("quarter", F.quarter("reporting_day"))
    united = sets.groupBy(*keys, "bucket").agg(F.bitmap_or_agg("pallet_set").alias("pallet_set")).select(
        *keys, F.bitmap_count("pallet_set").alias("pallets"))
    in_file = sets.groupBy("source_file", *keys).agg(F.sum(F.bitmap_count("pallet_set")).alias("peak_pallets"))
    return united.unionByName(in_file.drop("source_file"), allowMissingColumns=True).groupBy(*keys).agg(
        F.coalesce(F.sum("pallets"), F.lit(0)).alias("pallets"), F.max("peak_pallets").alias("peak_pallets"))


def pallet_occupancy(rows: DataFrame, attributes: DataFrame, storage_rules: Sequence[Rule] = (),
                     owner_rules: Sequence[Rule] = ()) -> DataFrame:
    """Distinct pallets per file, day, warehouse, profit group, storage class and owner class.

    ``rows`` are snapshot lines with ``reporting_day``. Null keys are kept as
    groups; lines without a licence do not count; repeated lines change
    nothing because pallets are counted distinct.
    """
    return classified_lines(rows, attributes, storage_rules, owner_rules).groupBy(*OCCUPANCY_KEYS).agg(
        F.countDistinct("licence_no").alias("pallets"))


def chosen_rows(snapshots: DataFrame, chosen: DataFrame) -> DataFrame:
    """Snapshot lines of the chosen files, stamped with the file's reporting day."""
    return snapshots.join(chosen.select("source_file", "reporting_day"), "source_file", "inner")


# Areas of the site by the first letters of their zones and of their own locations.
AREAS = {"HB": "High bay", "EX": "External", "FR": "Freezer", "ME": "Mezzanine", "PI": "Picking", "QU": "Quarantine",
         "RC": "Dock", "SH": "Dock", "CO": "Container"}
# Areas that are partly cooled; their cooled zones end in C.
COOLED_AREAS = ("HB", "EX")
CATEGORY_OWNERS = {"FERT": "Packed goods", "HALB": "Bulk", "INTR": "Bulk", "ZPAK": "Packaging", "ZRAW": "Raw materials",
                   "EMPT": "Empties", "LAB": "Laboratory", "MAINT": "Maintenance"}
# Who owns a line without a category, by the first two characters of the purchasing group.
BUYER_OWNERS = {"P0": "Packaging", "P1": "Raw materials"}
# Stock set aside, by the first word of the description.
TEXT_OWNERS = {"OBS": "Obsolete", "TEST": "Trials", "VAL": "Trials"}


def storage_rules(areas: dict[str, str] = AREAS, cooled: Sequence[str] = COOLED_AREAS) -> list[Rule]:
    """Storage class by area: the zone decides, and the location where a line has no zone."""
    zone, location = F.col("work_zone"), F.col("location")
    return [*[Rule(zone.isNull() & location.startswith(letters), label) for letters, label in areas.items()],
            *[Rule(zone.startswith(letters), label) for letters, label in areas.items()],
            *[Rule(zone.startswith(letters) & zone.endswith("C"), f"{areas[letters]} cold") for letters in cooled]]


def owner_rules(categories: dict[str, str] = CATEGORY_OWNERS, buyers: dict[str, str] = BUYER_OWNERS,
                texts: dict[str, str] = TEXT_OWNERS) -> list[Rule]:
    """Owner by category, or by buyer without one; packed goods go to their market, stock set aside to neither."""
    category, first_word = F.col("category"), F.upper(F.split(F.trim("description"), " ")[0])
    return [*[Rule(category.isNull() & F.col("purchasing_group").startswith(group), owner) for group, owner in buyers.items()],
            *[Rule(category == name, owner) for name, owner in categories.items()],
            Rule((category == "FERT") & F.col("market_code").isNotNull(), F.concat(F.lit("Market "), F.col("market_code"))),
            *[Rule(first_word == word, owner) for word, owner in texts.items()]]


def batch_starts(orders: DataFrame) -> DataFrame:
    """First actual start of the process orders of each item and batch."""
    return orders.filter(F.col("batch").isNotNull()).groupBy(F.col("material").alias("item"), "batch").agg(
        F.min("actual_start").alias("batch_start"))


def pallets_by_location(snapshots: DataFrame, materials: DataFrame, batches: DataFrame, orders: DataFrame,
                        zone_classes: Sequence[Rule] | None = None) -> DataFrame:
    """Distinct pallets and quantity per packed or bulk item, batch, location and day, with zone classes.

    Lines that repeat in every column (extract re-runs) count once. Items need a master
    description; storage conditions and unit come from the master. ``batches`` names the batch of a
    pallet, and the batch's start comes from its process orders; either may be unknown.
    """
    rules = storage_rules() if zone_classes is None else list(zone_classes)
    # Repeated lines, a pallet's batch and distinct pallets all go by licence, so lines are dealt out once, in parts of
    # bounded size however many there are.
    parts = 1 + snapshots.count() // LINES_PER_PART
    lines = snapshots.filter(F.col("item").startswith("H") | F.col("item").startswith("F")).repartition(parts, "licence_no").distinct()
    lines = lines.withColumn("reporting_day", parse_day_first(F.col("reporting_date")))
    lines = lines.withColumn("zone_class", match_rules(rules, DEFAULT_CLASS, mode="last"))
    lines = lines.join(batches.groupBy("licence_no").agg(F.max("batch").alias("batch")), "licence_no", "left")
    counted = lines.groupBy("source_file", "reporting_day", "item", "batch", "warehouse", "work_zone", "zone_class", "location").agg(
        F.countDistinct("licence_no").alias("pallets"), F.sum("quantity").alias("quantity"))
    master = materials.filter(F.col("description").isNotNull()).select(
        F.col("material").alias("item"), "description", "base_uom", "storage_conditions", "storage_conditions_desc")
    return counted.join(master, "item", "inner").join(batch_starts(orders), ["item", "batch"], "left")
