"""Volume budget jobs: seed, explosion, consolidation, capacity, order split and exceptions.

``volume_budget_run`` is the whole budget: it explodes the plans once,
checkpoints the consolidated requirements (every other output reads them),
and, given an output folder, writes the consolidated requirements, routing
hours, capacity report, upload order split with its rejects, and the
planning exceptions. Exceptions never stop the run; only a bill of
materials deeper than ``max_depth`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.operators import bom, bom_graph, capacity, master
from supplyplan.session import materialize
from supplyplan.sources.sinks import write_report
from supplyplan.sources.tables import read_sheet_lines, read_table

DEFAULT_PLANT = "PL01"
DEFAULT_MAX_DEPTH = bom.DEFAULT_MAX_DEPTH
# Upload layout defaults: the receiving plant and the due date planners enter.
DEFAULT_UPLOAD_TARGET = "PL01"
DEFAULT_UPLOAD_DUE = "29.11.2026"


def _lots(spark: SparkSession, tables_dir: str, plant: str) -> DataFrame:
    return bom.plant_lot_sizes(read_table(spark, tables_dir, "material_plants"), plant)


def _top(spark: SparkSession, tables_dir: str, plant: str) -> DataFrame:
    return bom.top_level_volumes(read_table(spark, tables_dir, "volume_plans"),
                                 read_table(spark, tables_dir, "material_plants"), plant)


def _plant_rows(spark: SparkSession, tables_dir: str, plant: str) -> DataFrame:
    """Master and plant columns per material, with the plant lot size named ``plant_lot_size``."""
    return master.plant_materials(read_table(spark, tables_dir, "materials"),
                                  read_table(spark, tables_dir, "material_plants"), plant) \
        .withColumnRenamed("lot_size", "plant_lot_size")


def top_level_volumes(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT) -> DataFrame:
    """Seed rows of the budget with cleaned keys and lot sizes."""
    return _top(spark, tables_dir, plant).select(*bom.TOP_LEVEL_COLUMNS)


def lot_size_orders(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT) -> DataFrame:
    """Seed rows rounded to whole lots."""
    return bom.lot_size_orders(_top(spark, tables_dir, plant))


def component_requirements(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT) -> DataFrame:
    """First BOM level: requirements of the exploding seed rows at raw volume."""
    parents = bom.lot_sized(bom.exploding(_top(spark, tables_dir, plant)))
    return bom.component_requirements(parents, read_table(spark, tables_dir, "bom_lines"))


def explode_bom(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Requirement rows per level, component and description."""
    return bom.explode_bom(_top(spark, tables_dir, plant), read_table(spark, tables_dir, "bom_lines"),
                           _lots(spark, tables_dir, plant), max_depth)


def layered_requirements(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT) -> DataFrame:
    """Requirement of every material below the plan, rounded to lots once; a cycle in the BOM fails the run."""
    return bom_graph.layered_requirements(_top(spark, tables_dir, plant), read_table(spark, tables_dir, "bom_lines"),
                                          _lots(spark, tables_dir, plant))


def bom_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BOM lines on cycles, with unknown components or without quantities."""
    return bom_graph.bom_defects(read_table(spark, tables_dir, "bom_lines"), read_table(spark, tables_dir, "materials"))


def _explosion(spark: SparkSession, tables_dir: str, plant: str, max_depth: int):
    top = _top(spark, tables_dir, plant)
    lots = _lots(spark, tables_dir, plant)
    bom_lines = read_table(spark, tables_dir, "bom_lines")
    levels = bom.explode_levels(top, bom_lines, lots, max_depth)
    dimension = master.material_dimension(read_table(spark, tables_dir, "materials"),
                                          read_table(spark, tables_dir, "material_plants"), plant)
    consolidated = bom.consolidate_requirements(top, levels, lots, dimension)
    return top, lots, bom_lines, levels, consolidated


def consolidate_requirements(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                             max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Requirements summed across levels per material, lot-sized again, with master data."""
    return _explosion(spark, tables_dir, plant, max_depth)[4].select(*bom.CONSOLIDATED_COLUMNS)


def planning_exceptions(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                        max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Materials missing a BOM, lot size or recipe, one row per material and reason."""
    top, lots, bom_lines, levels, consolidated = _explosion(spark, tables_dir, plant, max_depth)
    return bom.planning_exceptions(top, bom_lines, levels, lots, consolidated, capacity.in_house(),
                                   read_table(spark, tables_dir, "routing_ops"),
                                   _plant_rows(spark, tables_dir, plant))


def _volumes(spark: SparkSession, tables_dir: str, plant: str, consolidated: DataFrame) -> DataFrame:
    return capacity.budget_volumes(consolidated, _plant_rows(spark, tables_dir, plant))


def routing_hours(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                  max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Machine and labour hours per material and recipe operation for the budget volume."""
    consolidated = _explosion(spark, tables_dir, plant, max_depth)[4]
    return capacity.routing_hours(_volumes(spark, tables_dir, plant, consolidated),
                                  read_table(spark, tables_dir, "routing_ops"))


def _multipliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capacity.volume_multipliers(read_table(spark, tables_dir, "material_uom"))


def capacity_report(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                    max_depth: int = DEFAULT_MAX_DEPTH,
                    rules: capacity.CapacityRules = capacity.CapacityRules()) -> DataFrame:
    """Thirty-column capacity report of the budget."""
    # Read twice (budget volumes and report rows), so consolidated once into the checkpoint folder.
    consolidated = materialize(_explosion(spark, tables_dir, plant, max_depth)[4], "consolidated-requirements")
    return capacity.capacity_report(_volumes(spark, tables_dir, plant, consolidated), consolidated,
                                    read_table(spark, tables_dir, "routing_ops"), rules,
                                    _multipliers(spark, tables_dir))


def count_volume_once(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                      max_depth: int = DEFAULT_MAX_DEPTH,
                      rules: capacity.CapacityRules = capacity.CapacityRules()) -> DataFrame:
    """Capacity rows with the packaging volume credited to one resource per material."""
    report = capacity_report(spark, tables_dir, plant, max_depth, rules)
    return report.select("material", "description", "department", "sub_department", "resource", "volume_flag",
                         "volume_plac", "unique_volume_plac")


def split_orders(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                 max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Upload rows: each non-leaf requirement split into whole orders plus a remainder."""
    orders, _ = bom.split_orders(_explosion(spark, tables_dir, plant, max_depth)[4])
    return orders


def finance_capacity_report(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                            rules: capacity.CapacityRules = capacity.CapacityRules()) -> DataFrame:
    """The finance capacity sheet in the capacity report's columns."""
    extract = read_sheet_lines(spark, tables_dir, "finance").withColumnRenamed("name", "material").select(
        "material", "description", "recipe", "base_quantity", "resource", "volume", "mach_hours", "lab_hours", "batches")
    return capacity.finance_capacity_report(extract, read_table(spark, tables_dir, "materials"),
                                            _plant_rows(spark, tables_dir, plant),
                                            read_table(spark, tables_dir, "routing_ops"), rules,
                                            _multipliers(spark, tables_dir))


def capacity_reconciliation(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                            max_depth: int = DEFAULT_MAX_DEPTH,
                            rules: capacity.CapacityRules = capacity.CapacityRules()) -> DataFrame:
    """Hours and credited volume per material and resource: the budget's capacity against finance's."""
    return capacity.capacity_reconciliation(capacity_report(spark, tables_dir, plant, max_depth, rules),
                                            finance_capacity_report(spark, tables_dir, plant, rules))


def volume_budget_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      plant: str = DEFAULT_PLANT, max_depth: int = DEFAULT_MAX_DEPTH,
                      rules: capacity.CapacityRules = capacity.CapacityRules(),
                      upload_target: str = DEFAULT_UPLOAD_TARGET, upload_due: str = DEFAULT_UPLOAD_DUE) -> DataFrame:
    """The whole volume budget; returns the consolidated requirements.

    The explosion runs once and the consolidated rows are materialized once, since
    the capacity report, order split and exceptions all read them. With
    ``output_dir`` the run replaces ``consolidated_requirements``,
    ``routing_hours``, ``capacity_report``, ``upload_orders``,
    ``upload_rejects`` and ``planning_exceptions`` Parquet tables there.
    """
    top, lots, bom_lines, levels, consolidated = _explosion(spark, tables_dir, plant, max_depth)
    consolidated = materialize(consolidated, "consolidated-requirements")
    result = consolidated.select(
        "material", "description", "explode", "is_leaf", "volume", "orders", "lot_sized_volume", "material_type", "group_code",
    )
    if output_dir is None:
        return result
    routing_ops = read_table(spark, tables_dir, "routing_ops")
    volumes = _volumes(spark, tables_dir, plant, consolidated)
    orders, rejects = bom.split_orders(consolidated)
    exceptions = bom.planning_exceptions(top, bom_lines, levels, lots, consolidated, capacity.in_house(),
                                         routing_ops, _plant_rows(spark, tables_dir, plant))
    write_report(result, f"{output_dir}/consolidated_requirements")
    write_report(capacity.routing_hours(volumes, routing_ops), f"{output_dir}/routing_hours")
    write_report(capacity.capacity_report(volumes, consolidated, routing_ops, rules, _multipliers(spark, tables_dir)),
                 f"{output_dir}/capacity_report")
    write_report(bom.upload_rows(orders, upload_target, upload_due), f"{output_dir}/upload_orders")
    write_report(rejects, f"{output_dir}/upload_rejects")
    write_report(exceptions, f"{output_dir}/planning_exceptions")
    return result


def upload_orders(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                  max_depth: int = DEFAULT_MAX_DEPTH, upload_target: str = DEFAULT_UPLOAD_TARGET,
                  upload_due: str = DEFAULT_UPLOAD_DUE) -> DataFrame:
    """Split orders in the planning upload layout (product, target plant, quantity, due date, firmed flag)."""
    orders, _ = bom.split_orders(_explosion(spark, tables_dir, plant, max_depth)[4])
    return bom.upload_rows(orders, upload_target, upload_due)


def split_order_rejects(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                        max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Non-leaf requirements the upload cannot split: zero, negative or undefined order counts."""
    _, rejects = bom.split_orders(_explosion(spark, tables_dir, plant, max_depth)[4])
    return rejects
