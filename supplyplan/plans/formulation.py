"""Formulation capacity jobs: batches, labels, booth allocation, occupancy, weighing and chart tables.

The planners' sheets give the label and product of each packed good, the
hours and weighing steps of each label, the share of each booth in a label
and the yearly hours of each booth. The process labels of bulk items and the
ERP formulation routings come from the routing table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.functions.exprs import as_date
from supplyplan.operators import formulation as form
from supplyplan.operators import levelling, similar_items
from supplyplan.session import materialize
from supplyplan.sources.sinks import write_report
from supplyplan.sources.tables import read_sheet_lines, read_table

DEFAULT_AS_OF = dt.date(2026, 1, 5)
WEIGHING_STEPS = ("run1_dfb", "run1_sol", "run1_iso", "run2_dfb", "run2_sol", "run2_iso", "run2_form")


def fill_to_bulk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top fill items with their bulk and the bulk's components."""
    return form.fill_to_bulk(read_table(spark, tables_dir, "bom_lines"))


def _descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.material_descriptions(read_table(spark, tables_dir, "bom_lines"))


def _live_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "routing_ops").filter(~F.col("deletion_flag").eqNullSafe("X"))


def _erp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.erp_formulation_routings(_live_operations(spark, tables_dir), _descriptions(spark, tables_dir))


def _setups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return form.packed_good_setups(read_table(spark, tables_dir, "bom_lines"), _live_operations(spark, tables_dir))


def similar_routings(spark: SparkSession, tables_dir: str, max_share: float = 0.25) -> DataFrame:
    """For bulk items without a routing, the routed item with the most similar description."""
    return similar_items.similar_routings(read_table(spark, tables_dir, "materials"), read_table(spark, tables_dir, "routing_ops"),
                                          max_share)


def item_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formulation label of each item, from its first formulation operation."""
    return form.process_labels(_live_operations(spark, tables_dir))


def attach_routings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-bulk links with formulation routings (by fill description) and the bulk's process label."""
    links = fill_to_bulk(spark, tables_dir)
    return form.attach_routings(links, _descriptions(spark, tables_dir), _erp(spark, tables_dir),
                                item_labels(spark, tables_dir))


def _routing_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet_lines(spark, tables_dir, "routing").drop("label").withColumnRenamed("name", "label")


def _label_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routing_sheet(spark, tables_dir).select("label", "fixed_hours", "variable_hours", "weighed_lot")


def _booth_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet_lines(spark, tables_dir, "booth").select(F.col("name").alias("booth"), "hours_per_year")


def _share_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_sheet_lines(spark, tables_dir, "share").select(
        F.col("name").alias("label"), F.col("resource").alias("booth"), F.col("share").alias("cell"))


def allocation_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each label's batches that each booth takes."""
    return form.share_percentages(_share_cells(spark, tables_dir))


def batches_from_volume(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Formulation batches per long-range volume line of this year and later."""
    return form.batches_from_volume(read_table(spark, tables_dir, "volume_plans"), as_date(as_of)) \
        .select(*form.BATCH_COLUMNS)


def labelled_model(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   extras: DataFrame | None = None) -> DataFrame:
    """Batch lines with the formulation label of their packed good (and any fixed extra batches)."""
    labels = read_sheet_lines(spark, tables_dir, "label").select(F.col("name").alias("item"), "label")
    return form.label_model(batches_from_volume(spark, tables_dir, as_of), labels, extras)


def product_routing_map(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Planned products to formulation labels with hours, first item per product and label."""
    products = read_sheet_lines(spark, tables_dir, "label").select(F.col("name").alias("material"), "product")
    items = labelled_model(spark, tables_dir, as_of).select("material", "label").distinct().join(products, "material")
    return form.product_routing_map(items, _descriptions(spark, tables_dir), _label_hours(spark, tables_dir),
                                    _setups(spark, tables_dir))


def allocate_batches(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batch lines spread over booths by share, rounded up per booth."""
    return form.allocate_batches(labelled_model(spark, tables_dir, as_of), allocation_shares(spark, tables_dir))


def booth_occupancy(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Booth hours and occupancy percent per allocated line."""
    allocated = allocate_batches(spark, tables_dir, as_of)
    return form.booth_occupancy(allocated, _label_hours(spark, tables_dir), _setups(spark, tables_dir),
                                _booth_hours(spark, tables_dir))


def occupancy_by_profit_centre(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Planned booth occupancy against the one from ERP set-up times, per booth, year and profit centre."""
    return form.occupancy_by_profit_centre(booth_occupancy(spark, tables_dir, as_of))


def booth_levelling(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Planned batches per year, label and booth, and where they go when no booth exceeds its hours needlessly."""
    return levelling.booth_levelling(allocate_batches(spark, tables_dir, as_of), _share_cells(spark, tables_dir),
                                     _label_hours(spark, tables_dir), _booth_hours(spark, tables_dir))


def weighing_hours(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                   steps: Sequence[str] = WEIGHING_STEPS) -> DataFrame:
    """Weighing step hours per batch line, blank step times filled with column means."""
    sheet = _routing_sheet(spark, tables_dir).withColumnRenamed("weighing_hours", "total_hours")
    return form.weighing_hours(labelled_model(spark, tables_dir, as_of), sheet, steps)


def occupancy_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, years: Sequence[int] | None = None) -> DataFrame:
    """Chart tables of occupancy, batches and volume per scenario, booth, year and label."""
    occupancy = booth_occupancy(spark, tables_dir, as_of)
    return form.occupancy_summary(occupancy, years)


def occupancy_chart(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, years: Sequence[int] | None = None,
                    measure: str = "occupancy_pct") -> DataFrame:
    """Wide chart table of one measure: a row per scenario, booth and year, a column per label, row totals."""
    summary = occupancy_summary(spark, tables_dir, as_of, years)
    return form.occupancy_crosstab(summary, measure)


def model_coverage(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products missing a label or routing, with row and batch totals per stage."""
    model = labelled_model(spark, tables_dir, as_of)
    occupancy = form.booth_occupancy(form.allocate_batches(model, allocation_shares(spark, tables_dir)),
                                     _label_hours(spark, tables_dir), _setups(spark, tables_dir), _booth_hours(spark, tables_dir))
    return form.model_coverage(model, occupancy)


def formulation_capacity_model(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The formulation model: allocated batches per year and booth with hours and occupancy."""
    occupancy = booth_occupancy(spark, tables_dir, as_of)
    return occupancy.select(
        "year", "scenario", "profit_centre", "material", "line", "label", "booth", "pct", "batches",
        "allocated_batches", "volume_k", "volume_up", "hours", "erp_hours", "occupancy_pct", "erp_occupancy_pct",
    )


def publish_formulation_model(spark: SparkSession, tables_dir: str, output_dir: str, as_of=DEFAULT_AS_OF,
                              years: Sequence[int] | None = None) -> dict[str, str]:
    """Write the formulation model, its chart tables and its coverage check as Parquet tables.

    Besides the long ``summary``, one wide table per chart measure
    (``chart_occupancy_pct``, ``chart_batches``, ``chart_volume``) has a
    column per label, as the charts plot them.
    """
    model = formulation_capacity_model(spark, tables_dir, as_of)
    occupancy = booth_occupancy(spark, tables_dir, as_of)
    measures = ("occupancy_pct", "batches", "volume")
    names = ("model", "summary", "coverage", *[f"chart_{m}" for m in measures])
    paths = {name: f"{output_dir}/{name}" for name in names}
    write_report(model, paths["model"])
    summary = materialize(form.occupancy_summary(occupancy, years), "formulation-summary")
    write_report(summary, paths["summary"])
    for m in measures:
        write_report(form.occupancy_crosstab(summary, m), paths[f"chart_{m}"])
    write_report(model_coverage(spark, tables_dir, as_of), paths["coverage"])
    return paths
