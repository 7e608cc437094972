"""Declared schemas of the planning tables and a reader that applies them.

Every table is read with its declared schema, so a missing or retyped column
fails when the plan is built instead of producing silently wrong reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STR = T.StringType()
DEC = T.DecimalType(18, 4)
DBL = T.DoubleType()
DATE = T.DateType()
TS = T.TimestampNTZType()
INT = T.IntegerType()
LONG = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "materials": _schema(
        ("material", STR), ("description", STR), ("material_type", STR),
        ("material_group", STR), ("base_uom", STR), ("category", STR),
        ("category_text", STR), ("presentation", STR), ("storage_conditions", STR),
        ("storage_conditions_desc", STR), ("unit_price", DEC), ("max_per_pallet", DBL),
        ("median_per_pallet", DBL), ("cluster_key", STR), ("profit_centre", STR),
    ),
    "material_plants": _schema(
        ("material", STR), ("plant", STR), ("procurement_type", STR),
        ("sourcing_flag", STR), ("group_desc", STR), ("group_code", STR),
        ("purchasing_group", STR), ("market_code", STR), ("mrp_controller", STR),
        ("mrp_type", STR), ("lot_size", DEC), ("min_lot_size", DEC),
        ("receipt_days", INT), ("m2m", STR),
    ),
    "mrp_elements": _schema(
        ("material", STR), ("plant", STR), ("element", STR), ("quantity", DEC),
        ("uom", STR), ("rescheduled_date", DATE), ("finish_date", DATE),
        ("manufacturing_order", STR), ("source_number", STR), ("extracted_at", TS),
    ),
    "production_orders": _schema(
        ("order_no", STR), ("order_category", STR), ("order_type", STR),
        ("status", STR), ("plant", STR), ("material", STR), ("batch", STR),
        ("production_version", STR), ("routing", STR), ("alt_bom", STR),
        ("part_source", STR), ("quantity", DEC), ("start_date", DATE),
        ("end_date", DATE), ("netting_start", DATE), ("netting_end", DATE),
        ("actual_start", DATE), ("scheduled_release", DATE), ("scheduled_start", DATE),
    ),
    "plan_receipts": _schema(
        ("material", STR), ("location", STR), ("source_location", STR),
        ("receipt_type", STR), ("status", STR), ("order_no", STR),
        ("start_date", DATE), ("end_date", DATE), ("netting_start", DATE),
        ("available_at", TS), ("quantity", DEC), ("uom", STR), ("calendar_year", INT),
    ),
    "bom_lines": _schema(
        ("material", STR), ("parent_desc", STR), ("component", STR),
        ("component_desc", STR), ("component_uom", STR), ("base_quantity", DEC),
        ("quantity", DEC), ("fixed_indicator", STR), ("scrap_pct", DEC),
    ),
    "routing_ops": _schema(
        ("material", STR), ("recipe", STR), ("recipe_desc", STR),
        ("operation_no", STR), ("resource", STR), ("resource_desc", STR),
        ("department", STR), ("sub_department", STR), ("uom", STR),
        ("header_base_qty", DBL), ("operation_base_qty", DBL), ("mach_su", DBL),
        ("mach_cu", DBL), ("mach_rt", DBL), ("lab_su", DBL), ("lab_cu", DBL),
        ("lab_rt", DBL), ("volume_flag", STR), ("deletion_flag", STR),
    ),
    "volume_plans": _schema(
        ("plan_kind", STR), ("year", INT), ("scenario", STR), ("material", STR),
        ("description", STR), ("volume", DEC), ("lot_size", DEC), ("yield_pct", DBL),
        ("explode", STR), ("line", STR), ("profit_centre", STR),
    ),
    "pallet_snapshots": _schema(
        ("source_file", STR), ("file_created", TS), ("reporting_date", STR),
        ("warehouse", STR), ("item", STR), ("description", STR), ("category", STR),
        ("work_zone", STR), ("location", STR), ("licence_no", LONG), ("quantity", DEC),
    ),
    "stock_daily": _schema(
        ("plant", STR), ("material", STR), ("batch", STR), ("fiscal_year", INT),
        ("fiscal_period", STR), ("day", DATE), ("quantity", DEC), ("uom", STR),
        ("stock_value", DEC),
    ),
    "goods_movements": _schema(
        ("movement_id", LONG), ("plant", STR), ("material", STR), ("order_no", STR),
        ("batch", STR), ("movement_type", STR), ("posting_date", DATE),
        ("quantity", DEC), ("entered_at", TS),
    ),
    "finance_adjustments": _schema(
        ("kind", STR), ("material", STR), ("batch", STR), ("order_no", STR),
        ("quantity", DEC), ("amount", DEC), ("profit_centre", STR),
        ("group_code", STR), ("item_type", STR),
    ),
    "material_uom": _schema(("material", STR), ("alt_uom", STR), ("factor", DEC)),
    "pallet_batches": _schema(("licence_no", LONG), ("batch", STR)),
    "inventory_budget": _schema(
        ("fiscal_year", INT), ("quarter", STR), ("version", STR), ("group_code", STR),
        ("bucket", STR), ("amount", DEC),
    ),
    "capacity_sheets": _schema(
        ("sheet", STR), ("name", STR), ("resource", STR), ("line_no", INT),
        ("description", STR), ("recipe", STR), ("base_quantity", DBL), ("volume", DBL),
        ("mach_hours", DBL), ("lab_hours", DBL), ("batches", DBL), ("product", STR),
        ("label", STR), ("fixed_hours", DBL), ("variable_hours", DBL), ("weighed_lot", DBL),
        ("run1_dfb", DBL), ("run1_sol", DBL), ("run1_iso", DBL), ("run2_dfb", DBL),
        ("run2_sol", DBL), ("run2_iso", DBL), ("run2_form", DBL), ("weighing_hours", DBL),
        ("share", STR), ("hours_per_year", DBL),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table's Parquet dataset inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one planning table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_sheet_lines(spark: SparkSession, tables_dir: str, sheet: str) -> DataFrame:
    """Lines of one capacity or formulation sheet; lines delivered repeatedly come once."""
    sheets = read_table(spark, tables_dir, "capacity_sheets")
    return sheets.filter(sheets["sheet"] == sheet).dropDuplicates(["name", "resource", "line_no"])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of a table."""
    return spark.createDataFrame([], SCHEMAS[name])
