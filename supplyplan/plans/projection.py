"""Daily inventory projection jobs: feeds, ledger, grid, item, cluster and aggregate reports.

The item rows are built once per run; the cluster and aggregate reports are
derived from the same rows. ``publish_projection_reports`` persists the item
rows and writes all three reports as pipe-delimited text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.functions.calendar import fiscal_week_map
from supplyplan.functions.exprs import as_date
from supplyplan.operators import flows, master, matching, projection, shortage
from supplyplan.session import materialize, materialize_buckets
from supplyplan.sources.sinks import write_delimited
from supplyplan.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 1, 5)
DEFAULT_PLANT = "PL01"

ITEM_REPORT_COLUMNS = [
    "material", "year_week", "description", "item_type", "profit_centre", "group_code",
    "stock", "demand", "receipts", "quantity", "projected", "pallets_max", "pallets_median", "value",
]
CLUSTER_REPORT_COLUMNS = [
    "material", "year_week", "description", "item_type", "profit_centre", "group_code", "uom",
    "quantity", "projected", "value", "pallets_median", "moh_fixed", "moh_rolling",
]
AGGREGATE_REPORT_COLUMNS = [
    "profit_centre", "item_type", "year_week", "moh_fixed", "moh_rolling", "pallets_median", "value",
]


def _plant_rows(spark: SparkSession, tables_dir: str, plant: str) -> DataFrame:
    return master.plant_materials(read_table(spark, tables_dir, "materials"),
                                  read_table(spark, tables_dir, "material_plants"), plant)


def material_dimension(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT) -> DataFrame:
    """Material dimension of one plant."""
    return master.material_dimension(read_table(spark, tables_dir, "materials"),
                                     read_table(spark, tables_dir, "material_plants"), plant)


def classify_item_type(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT,
                       excluded_prefixes: Sequence[str] = master.DEFAULT_EXCLUDED_PREFIXES,
                       ppm_groups: Sequence[str] = master.DEFAULT_PPM_GROUPS,
                       non_ppm_group: str = master.DEFAULT_NON_PPM_GROUP) -> DataFrame:
    """Planning item type of each material of the plant."""
    return master.classify_item_type(_plant_rows(spark, tables_dir, plant), excluded_prefixes=excluded_prefixes,
                                     ppm_groups=ppm_groups, non_ppm_group=non_ppm_group)


def opening_stock(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                  plants: Sequence[str] = (DEFAULT_PLANT,)) -> DataFrame:
    """Opening stock feed of the ledger."""
    rows = flows.opening_stock_rows(read_table(spark, tables_dir, "mrp_elements"), as_date(as_of), plants)
    return flows.sum_feed(rows)


def purchase_receipts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                      plant: str = DEFAULT_PLANT) -> DataFrame:
    """Purchase receipt feed of the ledger."""
    rows = flows.purchase_receipt_rows(read_table(spark, tables_dir, "mrp_elements"), as_date(as_of), plant)
    return flows.sum_feed(rows)


def component_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                    plant: str = DEFAULT_PLANT) -> DataFrame:
    """Packaging and raw material feed of the ledger."""
    rows = flows.component_flow_rows(read_table(spark, tables_dir, "mrp_elements"),
                                     read_table(spark, tables_dir, "production_orders"), as_date(as_of), plant)
    return flows.sum_feed(rows)


def inbound_plan_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       plant: str = DEFAULT_PLANT) -> DataFrame:
    """Planning-tool feed of elements arriving at the plant."""
    rows = flows.inbound_plan_rows(read_table(spark, tables_dir, "plan_receipts"), as_date(as_of), plant)
    return flows.sum_feed(rows)


def outbound_plan_flows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        plant: str = DEFAULT_PLANT) -> DataFrame:
    """Planning-tool feed of elements the plant ships elsewhere."""
    rows = flows.outbound_plan_rows(read_table(spark, tables_dir, "plan_receipts"), as_date(as_of), plant)
    return flows.sum_feed(rows)


def _feed_rows(spark: SparkSession, tables_dir: str, as_of: dt.date, plant: str) -> DataFrame:
    return flows.feed_rows(
        read_table(spark, tables_dir, "mrp_elements"),
        read_table(spark, tables_dir, "production_orders"),
        read_table(spark, tables_dir, "plan_receipts"),
        as_of, plant, (plant,),
    )


def weekly_flow_ledger(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       plant: str = DEFAULT_PLANT) -> DataFrame:
    """The five feeds summed per material and ISO week."""
    return flows.weekly_flow_ledger(_feed_rows(spark, tables_dir, as_date(as_of), plant))


def active_horizon(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                   weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Ledger rows inside the horizon, for materials with any movement."""
    as_of = as_date(as_of)
    return projection.active_horizon(weekly_flow_ledger(spark, tables_dir, as_of, plant), as_of, weeks)


def supply_pegging(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                   weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Which week's supply covers which week's need of each material, and how late."""
    return matching.supply_pegging(active_horizon(spark, tables_dir, as_of, plant, weeks))


def densify_weeks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                  weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Zero-filled material by week grid of the horizon."""
    as_of = as_date(as_of)
    # The active ledger feeds both the material list and the zero-fill. It is one row per material
    # and week, far smaller than the MRP extract, so it is written once, in buckets by material: the
    # grid, the lookups of attributes and the running sums that follow all work within a bucket.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ledger = weekly_flow_ledger(spark, tables_dir, as_of, plant).repartition(buckets, "material")
    active = materialize_buckets(projection.active_horizon(ledger, as_of, weeks), "projection-ledger", "material", buckets)
    return projection.densify_weeks(active, projection.horizon_weeks(as_of, weeks))


def projection_attributes(spark: SparkSession, tables_dir: str, plant: str = DEFAULT_PLANT) -> DataFrame:
    """One row per material: master attributes, item type and the plant's group name and code."""
    # One scan of the master: it is joined left to the plant rows, and the plant-based attributes
    # are set only where a plant row matched.
    plant_rows = master.plant_rows(read_table(spark, tables_dir, "material_plants"), plant) \
        .withColumn("_in_plant", F.lit(True))
    joined = read_table(spark, tables_dir, "materials").join(plant_rows, "material", "left")
    in_plant = F.col("_in_plant").isNotNull()
    return joined.select(
        "material", "description", "base_uom", "unit_price", "max_per_pallet", "median_per_pallet", "cluster_key",
        F.when(in_plant, master.item_type_expr()).alias("item_type"),
        F.when(in_plant, master.group_name()).alias("profit_centre"),
        F.when(in_plant, master.group_code()).alias("group_code"),
    )


def enrich_projection(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                      weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Dense grid with master data, item type, price, pallet sizes and fiscal period."""
    as_of = as_date(as_of)
    dense = densify_weeks(spark, tables_dir, as_of, plant, weeks)
    return projection.enrich_projection(dense, projection_attributes(spark, tables_dir, plant),
                                        fiscal_week_map(spark, as_of, weeks))


def _item_rows(spark: SparkSession, tables_dir: str, as_of: dt.date, plant: str, weeks: int) -> DataFrame:
    return projection.project_inventory(enrich_projection(spark, tables_dir, as_of, plant, weeks))


def project_inventory(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                      weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Running projected stock, pallets and value per material and week."""
    items = _item_rows(spark, tables_dir, as_date(as_of), plant, weeks)
    return items.select("material", "year_week", "quantity", "projected", "pallets_max", "pallets_median", "value")


def cluster_projection(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                       weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Clustered items regrouped with the running balance redone."""
    return projection.cluster_projection(_item_rows(spark, tables_dir, as_date(as_of), plant, weeks))


def _covered_clusters(items: DataFrame, as_of: dt.date) -> DataFrame:
    clusters = projection.cluster_projection(items)
    return projection.months_on_hand_rolling(projection.months_on_hand_fixed(clusters, as_of))


def months_on_hand_fixed(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                         weeks: int = projection.FIXED_COVER_WEEKS, months: int = projection.FIXED_COVER_MONTHS,
                         horizon: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Months of cover against the demand of the first ``weeks`` weeks, treated as ``months`` months."""
    as_of = as_date(as_of)
    clusters = projection.cluster_projection(_item_rows(spark, tables_dir, as_of, plant, horizon))
    return projection.months_on_hand_fixed(clusters, as_of, weeks, months).select(
        *projection.CLUSTER_KEYS, "window_demand", "moh_fixed")


def months_on_hand_rolling(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                           rows: int = projection.ROLLING_COVER_ROWS, months: int = projection.ROLLING_COVER_MONTHS,
                           horizon: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Months of cover against demand in this and the next ``rows - 1`` rows, treated as ``months`` months."""
    clusters = projection.cluster_projection(_item_rows(spark, tables_dir, as_date(as_of), plant, horizon))
    return projection.months_on_hand_rolling(clusters, rows, months).select(
        *projection.CLUSTER_KEYS, "rolling_demand", "moh_rolling")


def weighted_months_on_hand(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                            weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Value-weighted cover per profit centre, item type and week."""
    as_of = as_date(as_of)
    covered = _covered_clusters(_item_rows(spark, tables_dir, as_of, plant, weeks), as_of)
    return projection.weighted_months_on_hand(covered)


def shortage_impact(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, plant: str = DEFAULT_PLANT,
                    weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Packed goods that each material running out of stock stops, with their demand from then on."""
    items = materialize(_item_rows(spark, tables_dir, as_date(as_of), plant, weeks).select(
        "material", "year_week", "demand", "projected"), "projected-items")
    return shortage.shortage_impact(items, read_table(spark, tables_dir, "bom_lines"))


def item_report(items: DataFrame) -> DataFrame:
    return items.select(*ITEM_REPORT_COLUMNS)


def cluster_report(items: DataFrame, as_of: dt.date) -> DataFrame:
    return _covered_clusters(items, as_of).select(*CLUSTER_REPORT_COLUMNS)


def aggregate_report(items: DataFrame, as_of: dt.date) -> DataFrame:
    return projection.weighted_months_on_hand(_covered_clusters(items, as_of)).select(*AGGREGATE_REPORT_COLUMNS)


def inventory_projection_item_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                     plant: str = DEFAULT_PLANT, weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Item report: projected stock, pallets and value per material and week."""
    return item_report(_item_rows(spark, tables_dir, as_date(as_of), plant, weeks))


def inventory_projection_cluster_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                        plant: str = DEFAULT_PLANT,
                                        weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Cluster report: cluster-level balance with fixed and rolling months on hand."""
    as_of = as_date(as_of)
    return cluster_report(_item_rows(spark, tables_dir, as_of, plant, weeks), as_of)


def inventory_projection_aggregate_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                                          plant: str = DEFAULT_PLANT,
                                          weeks: int = projection.DEFAULT_WEEKS) -> DataFrame:
    """Aggregate report: value-weighted months on hand per profit centre, item type and week."""
    as_of = as_date(as_of)
    return aggregate_report(_item_rows(spark, tables_dir, as_of, plant, weeks), as_of)


def publish_projection_reports(spark: SparkSession, tables_dir: str, output_dir: str, as_of=DEFAULT_AS_OF,
                               plant: str = DEFAULT_PLANT, weeks: int = projection.DEFAULT_WEEKS) -> dict[str, str]:
    """Build the item rows once and write the three reports, replacing the previous run's.

    Returns the folder of each report. The item rows are persisted (memory
    and disk) because all three reports read them.
    """
    as_of = as_date(as_of)
    items = _item_rows(spark, tables_dir, as_of, plant, weeks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {
            "item": f"{output_dir}/item_report",
            "cluster": f"{output_dir}/cluster_report",
            "aggregate": f"{output_dir}/aggregate_report",
        }
        write_delimited(item_report(items), paths["item"], sep="|", order_by=["material", "year_week"])
        write_delimited(cluster_report(items, as_of), paths["cluster"], sep="|", order_by=["material", "year_week"])
        write_delimited(aggregate_report(items, as_of), paths["aggregate"], sep="|",
                        order_by=["profit_centre", "item_type", "year_week"])
        return paths
    finally:
        items.unpersist()
