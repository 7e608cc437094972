"""Formulation capacity: batches per year and booth, booth occupancy and the tables behind its charts.

Long-range volumes (in thousands) become formulation batches per line and
scenario. Each product carries a formulation label; a share matrix spreads
a label's batches over the booths validated for it, rounding up per booth.
Booth hours are a fixed part plus a part per weighed lot, per batch, and
occupancy is those hours over the booth's yearly hours. Scenarios are kept
apart: they add to the base case and may be negative, which is why batch
counts round away from zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.functions.exprs import away_from_zero, clean_key, snap, to_double

LONG_RANGE = "long_range"
MIN_LOT_SIZE = 100
# Marker of a booth that is validated for a label but gets no fixed share.
VALIDATED_ONLY = "V"
# Capacity lines drawn on the occupancy charts, in percent.
DEFAULT_CAPACITY_LINES = (70.0, 60.0, 50.0)
BATCH_COLUMNS = ["year", "scenario", "profit_centre", "material", "line", "volume_k", "lot_size", "yield_pct",
                 "batches"]


def fill_to_bulk(bom_lines: DataFrame, bulk_items: DataFrame | None = None) -> DataFrame:
    """Top fill items linked to their bulk and the bulk's own components (two hops).

    Edges are BOM lines between two bulk-type keys (both containing ``H``)
    measured in weight (``GM`` or ``KG``). A fill that is itself a component
    of a kept edge is not a top fill. The component is null when the bulk
    has no edge of its own. With ``bulk_items`` (column ``bulk``) only those
    bulks are linked.
    """
    edges = (bom_lines.filter(F.col("material").contains("H") & F.col("component").contains("H")
                              & F.col("component_uom").rlike("GM|KG"))
             .select(F.col("material").alias("fill"), F.col("component").alias("bulk"))
             .distinct())
    first = edges if bulk_items is None else edges.join(bulk_items.select("bulk").distinct(), "bulk", "inner")
    second = edges.select(F.col("fill").alias("bulk"), F.col("bulk").alias("component"))
    linked = first.join(second, "bulk", "left")
    roots = linked.join(edges.select(F.col("bulk").alias("fill")).distinct(), "fill", "left_anti")
    return roots.select("fill", "bulk", "component").distinct()


def material_descriptions(bom_lines: DataFrame) -> DataFrame:
    """One description per material as the BOM names it (parents and components), trimmed and upper-cased."""
    named = (bom_lines.select("material", F.col("parent_desc").alias("description"))
             .unionByName(bom_lines.select(F.col("component").alias("material"),
                                           F.col("component_desc").alias("description"))))
    return (named.filter(F.col("description").isNotNull())
            .groupBy("material").agg(F.max(F.upper(F.trim("description"))).alias("description")))


def erp_formulation_routings(routing_ops: DataFrame, descriptions: DataFrame,
                             resources: Sequence[str] | None = None, department: str = "FORM") -> DataFrame:
    """Formulation routing rows of bulk items with real set-up times (machine and labour above one hour).

    Resources are ``resources`` when given, else those of ``department``.
    Each row carries its material's description, the key the volume sheets
    and fill links are matched on.
    """
    if resources is None:
        on_resource = F.col("department") == department
    else:
        on_resource = F.col("resource").isin(list(resources))
    rows = routing_ops.filter(F.col("material").startswith("H") & on_resource
                              & (F.col("mach_su") > 1) & (F.col("lab_su") > 1))
    return (rows.select("material", "resource", "resource_desc", "mach_su", "lab_su", "lab_cu")
            .distinct().join(descriptions, "material", "left"))


def packed_good_setups(bom_lines: DataFrame, routing_ops: DataFrame, department: str = "FORM") -> DataFrame:
    """ERP set-up times per packed good: those of the bulk items directly in its BOM, each counted once.

    Only formulation operations with real machine and labour set-ups (above one hour) count. ``material`` is cleaned
    like a key typed by hand.
    """
    real = F.col("material").startswith("H") & (F.col("department") == department) & (F.col("mach_su") > 1) & (F.col("lab_su") > 1)
    setups = routing_ops.filter(real).groupBy(F.col("material").alias("bulk")).agg(
        F.sum("mach_su").alias("mach_su"), F.sum("lab_su").alias("lab_su"))
    holds = bom_lines.filter(F.col("component").startswith("H")).select(
        clean_key(F.col("material")).alias("material"), F.col("component").alias("bulk")).distinct()
    return holds.join(setups, "bulk").groupBy("material").agg(F.sum("mach_su").alias("mach_su"), F.sum("lab_su").alias("lab_su"))


def process_labels(routing_ops: DataFrame, department: str = "FORM") -> DataFrame:
    """Formulation process label of each material: sub-department of its first formulation operation."""
    ops = routing_ops.filter((F.col("department") == department) & F.col("sub_department").isNotNull())
    # The smallest (operation, recipe, label) per material, as an aggregate: partial minimums are
    # taken before the shuffle, so a material with very many operations never lands whole in one task.
    first = ops.groupBy("material").agg(F.min(F.struct("operation_no", "recipe", "sub_department")).alias("_first"))
    return first.select(F.col("material").alias("item"), F.col("_first.sub_department").alias("label"))


def attach_routings(links: DataFrame, descriptions: DataFrame, routings: DataFrame, labels: DataFrame) -> DataFrame:
    """Fill-bulk links with the fill item's formulation routings (by description) and the bulk's process label."""
    described = links.select("fill", "bulk").distinct().join(
        descriptions.select(F.col("material").alias("fill"), F.col("description").alias("fill_desc")), "fill", "left")
    by_desc = routings.select(F.col("description").alias("fill_desc"), "resource", "resource_desc", "mach_su",
                              "lab_su", "lab_cu").filter(F.col("fill_desc").isNotNull()).distinct()
    with_routing = described.join(by_desc, "fill_desc", "left")
    return with_routing.join(labels.select(F.col("item").alias("bulk"), F.col("label").alias("process_label")),
                             "bulk", "left")


def batches_from_volume(volume_plans: DataFrame, as_of: dt.date) -> DataFrame:
    """Batches per long-range line: ``sign(x) * ceiling(|x|)`` of ``volume_k / lot * 1000 / yield * 100``.

    Only lines of ``as_of``'s year and later with a lot size above 100 are
    taken; ``volume_k`` is the volume (thousands) rounded half to even to
    one decimal. Lines with undefined batches are dropped.
    """
    lines = volume_plans.filter((F.col("plan_kind") == LONG_RANGE) & (F.col("year") >= as_of.year)
                                & (F.col("lot_size") > MIN_LOT_SIZE))
    volume_k = to_double(F.bround(F.col("volume"), 1))
    x = F.try_divide(volume_k / to_double(F.col("lot_size")) * 1000.0, F.col("yield_pct")) * 100.0
    return (lines.select("year", "scenario", "profit_centre", "material", "line", volume_k.alias("volume_k"),
                         "lot_size", "yield_pct", away_from_zero(x).alias("batches"))
            .filter(F.col("batches").isNotNull()))


def label_model(batches: DataFrame, labels: DataFrame, extras: DataFrame | None = None) -> DataFrame:
    """Batch lines with their formulation label, plus fixed extra batches (label given) when supplied.

    ``labels`` maps ``item`` to ``label`` with one row per item, so joining
    it never repeats a volume line.
    """
    one_label = labels.groupBy("item").agg(F.min("label").alias("label"))
    model = batches.join(one_label.withColumnRenamed("item", "material"), "material", "left").select(
        *batches.columns, "label")
    if extras is not None:
        model = model.unionByName(extras, allowMissingColumns=True)
    return model


def allocation_shares(matrix: DataFrame, label_col: str = "label") -> DataFrame:
    """Long form of a label-by-booth share matrix: ``(label, booth, pct)``.

    Cells hold a share between 0 and 1, ``V`` (validated, no share) or
    nothing; every positive share is kept, as an unrounded percentage.
    """
    booths = [c for c in matrix.columns if c != label_col]
    as_text = matrix.select(F.col(label_col).alias("label"), *[F.col(c).cast("string").alias(c) for c in booths])
    return share_percentages(as_text.unpivot(["label"], booths, "booth", "cell"))


def share_percentages(cells: DataFrame) -> DataFrame:
    """``(label, booth, pct)`` of the cells of a share matrix in long form: ``(label, booth, cell)``."""
    share = F.when(F.trim("cell") == VALIDATED_ONLY, F.lit(None)).otherwise(F.expr("try_cast(cell AS double)"))
    return (cells.withColumn("share", share).filter(F.col("share") > 0)
            .select("label", "booth", (F.col("share") * 100.0).alias("pct")))


def allocate_batches(model: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per booth a label is allocated to, with ``ceil(batches * pct / 100)`` batches.

    Rounding up per booth can make the total exceed the label's batches.
    Volume is rounded up but not split. A label without shares keeps one
    row with a null booth and 0 batches.
    """
    joined = model.join(shares, "label", "left")
    allocated = F.ceil(snap(to_double(F.col("batches")) * F.col("pct") / 100.0))
    return joined.withColumns({
        "allocated_batches": F.coalesce(allocated, F.lit(0)).cast("long"),
        "volume_up": F.ceil(snap(to_double(F.col("volume_k")))).cast("long"),
    })


def booth_occupancy(allocated: DataFrame, form_routing: DataFrame, erp_routing: DataFrame,
                    capacity: DataFrame) -> DataFrame:
    """Booth hours and occupancy percent per allocated line, next to the ERP set-up estimate.

    ``hours = (fixed + variable * weighed_lot) * batches``; the ERP estimate
    is set-up hours times batches, by the line's packed good
    (``packed_good_setups``). Occupancy is hours over the booth's yearly
    hours, in percent.
    """
    erp = erp_routing.groupBy(F.col("material").alias("_packed_good")).agg(F.max("mach_su").alias("erp_setup"))
    rows = (allocated.join(form_routing, "label", "left")
            .join(erp, clean_key(F.col("material")) == F.col("_packed_good"), "left").drop("_packed_good")
            .join(capacity, "booth", "left"))
    batches = to_double(F.col("allocated_batches"))
    hours = (F.col("fixed_hours") + F.col("variable_hours") * F.col("weighed_lot")) * batches
    erp_hours = F.col("erp_setup") * batches
    return rows.withColumns({
        "hours": hours,
        "erp_hours": erp_hours,
        "occupancy_pct": F.try_divide(hours, F.col("hours_per_year")) * 100.0,
        "erp_occupancy_pct": F.try_divide(erp_hours, F.col("hours_per_year")) * 100.0,
    })


def occupancy_by_profit_centre(occupancy: DataFrame) -> DataFrame:
    """Planned booth occupancy beside the one that ERP set-ups give, per booth, year and profit centre.

    ``occupancy`` has the lines of :func:`booth_occupancy`. Undefined terms add nothing.
    """
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return occupancy.filter(F.col("booth").isNotNull()).groupBy("booth", "year", "profit_centre").agg(
        total("allocated_batches").alias("batches"), total("occupancy_pct").alias("planned_pct"),
        total("erp_occupancy_pct").alias("erp_pct")).withColumn("gap_pct", F.col("erp_pct") - F.col("planned_pct"))


def weighing_hours(model: DataFrame, weigh_routing: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Weighing hours per step for batch lines; blank step times take the column mean.

    The means are one uncorrelated scalar subquery over the routing sheet (a
    single partial-then-final aggregate returning one struct, computed once
    and reused for every column), so no row is joined to every other row.
    """
    columns = [*steps, "total_hours"]
    means = weigh_routing.agg(F.struct(*[F.avg(c).alias(c) for c in columns]).alias("means")).scalar()
    filled = weigh_routing.select("label", *[F.coalesce(F.col(c), means[c]).alias(c) for c in columns])
    rows = model.join(filled, "label", "left")
    batches = to_double(F.col("batches"))
    return rows.select(
        "year", "scenario", "profit_centre", "material", "label", "batches",
        *[(F.col(s) * batches).alias(f"hours_{s}") for s in steps],
        (F.col("total_hours") * batches).alias("hours_weighing"),
    )


def occupancy_summary(occupancy: DataFrame, years: Sequence[int] | None = None,
                      capacity_lines: Sequence[float] = DEFAULT_CAPACITY_LINES) -> DataFrame:
    """Long tables behind the booth charts, per scenario, booth, year and label.

    Measures ``occupancy_pct``, ``batches`` and ``volume`` are summed per
    (scenario, booth, year, label) with year, label and grand totals per
    scenario and booth (total rows carry a null label or year). One
    aggregation computes exactly these four grouping sets. ``label_rank``
    orders the labels of a booth by their total occupancy, largest first.
    ``capacity_line_<n>`` holds each chart line's level.
    """
    rows = occupancy.filter(F.col("booth").isNotNull())
    if years is not None:
        rows = rows.filter(F.col("year").isin(list(years)))
    sets = [["scenario", "booth", "year", "label"], ["scenario", "booth", "year"],
            ["scenario", "booth", "label"], ["scenario", "booth"]]
    summed = rows.groupingSets(sets, "scenario", "booth", "year", "label").agg(
        F.sum("occupancy_pct").alias("occupancy_pct"),
        F.sum("allocated_batches").alias("batches"),
        F.sum("volume_up").alias("volume"),
        F.grouping("year").alias("_all_years"),
        F.grouping("label").alias("_all_labels"),
    )
    totals = (summed.filter((F.col("_all_years") == 1) & (F.col("_all_labels") == 0))
              .select("scenario", "booth", "label", F.col("occupancy_pct").alias("_total")))
    rank = Window.partitionBy("scenario", "booth").orderBy(F.col("_total").desc_nulls_last(), F.col("label"))
    ranked = totals.select(F.col("scenario").alias("_scenario"), F.col("booth").alias("_booth"),
                           F.col("label").alias("_label"), F.row_number().over(rank).alias("label_rank"))
    # A missing scenario is a group of its own, so it is matched null-safe.
    same = (F.col("scenario").eqNullSafe(F.col("_scenario")) & (F.col("booth") == F.col("_booth"))
            & (F.col("label") == F.col("_label")))
    out = summed.join(ranked, same, "left").select(
        "scenario", "booth", "label", "year", "occupancy_pct", "batches", "volume", "label_rank")
    for level in capacity_lines:
        out = out.withColumn(f"capacity_line_{int(level)}", F.lit(float(level)))
    return out


def occupancy_crosstab(summary: DataFrame, measure: str = "occupancy_pct",
                       labels: Sequence[str] | None = None) -> DataFrame:
    """One wide chart table from :func:`occupancy_summary`: a row per scenario, booth and year, a column per label.

    Cells are the label's ``measure``, zero where the label has none; the
    null-year row holds the all-years totals and ``total`` sums the row's
    labels. Give ``labels`` (the chart's legend) to fix the columns and their
    order; otherwise the labels found are used, which costs one extra pass.
    """
    detail = summary.filter(F.col("label").isNotNull())
    grouped = detail.groupBy("scenario", "booth", "year")
    if labels is None:  # named to pivot, since it finds no more than ``spark.sql.pivotMaxValues`` by itself
        labels = [row.label for row in detail.select("label").distinct().sort("label").collect()]
    wide = grouped.pivot("label", list(labels)).agg(F.sum(measure))
    label_columns = [c for c in wide.columns if c not in ("scenario", "booth", "year")]
    # There can be thousands of labels. As SQL text they are sent to Spark at once, and one array holds the cells of the
    # total, since a chain of so many additions is too deep to be planned.
    cells, zero = ["`" + c.replace("`", "``") + "`" for c in label_columns], f"CAST(0 AS {dict(summary.dtypes)[measure]})"
    filled = wide.selectExpr("scenario", "booth", "year", *[f"coalesce({cell}, {zero}) AS {cell}" for cell in cells])
    return filled.selectExpr("*", f"reduce(array({', '.join(cells or [zero])}), {zero}, (sum, cell) -> sum + cell) AS total")


def model_coverage(model: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Products that miss a label or a routing, with row and batch totals per stage.

    One row per stage (``volumes``, ``labelled``, ``routed``) with its row
    count and batch total, plus one row per missing (product, description,
    reason).
    """
    stages = [
        model.select(F.lit("volumes").alias("stage"), "batches"),
        model.filter(F.col("label").isNotNull()).select(F.lit("labelled").alias("stage"), "batches"),
        occupancy.filter(F.col("fixed_hours").isNotNull())
        .select(F.lit("routed").alias("stage"), F.col("allocated_batches").alias("batches")),
    ]
    totals = stages[0]
    for s in stages[1:]:
        totals = totals.unionByName(s)
    totals = totals.groupBy("stage").agg(F.count(F.lit(1)).alias("rows"), F.sum("batches").alias("batches")) \
        .select("stage", F.lit(None).cast("string").alias("product"), F.lit(None).cast("string").alias("material"),
                F.lit(None).cast("string").alias("reason"), "rows", "batches")
    no_label = model.filter(F.col("label").isNull()).select(
        F.col("profit_centre").alias("product"), "material", F.lit("no_label").alias("reason"))
    no_routing = occupancy.filter(F.col("label").isNotNull() & F.col("fixed_hours").isNull()).select(
        F.col("profit_centre").alias("product"), "material", F.lit("no_routing").alias("reason"))
    missing = no_label.unionByName(no_routing).distinct().select(
        F.lit("missing").alias("stage"), "product", "material", "reason",
        F.lit(None).cast("long").alias("rows"), F.lit(None).cast("long").alias("batches"))
    return totals.unionByName(missing)


def product_routing_map(items: DataFrame, descriptions: DataFrame, form_routing: DataFrame,
                        erp_routing: DataFrame) -> DataFrame:
    """Products mapped to formulation labels with their hours; first item per (product, label).

    The first item is the one with the smallest description, then key. ERP
    set-ups are those of ``packed_good_setups``.
    """
    items = items.filter(F.col("label").isNotNull()).select("product", "material", "label").distinct()
    erp = erp_routing.groupBy(F.col("material").alias("_packed_good")).agg(
        F.max("mach_su").alias("erp_setup"), F.max("lab_su").alias("erp_lab_setup"))
    rows = (items.join(descriptions, "material", "left").join(form_routing, "label", "left")
            .join(erp, clean_key(F.col("material")) == F.col("_packed_good"), "left"))
    # The first row per (product, label) as an aggregate (description with nulls last, then key; the
    # remaining fields only break exact ties), so a product with very many items is pre-reduced
    # before the shuffle instead of being sorted whole in one window partition.
    values = ["description", "material", "fixed_hours", "variable_hours", "weighed_lot", "erp_setup", "erp_lab_setup"]
    first = rows.groupBy("product", "label").agg(
        F.min(F.struct(F.col("description").isNull().alias("_no_desc"), *values)).alias("_first"))
    return first.select("product", "label", "_first.material", "_first.description",
                        *[F.col(f"_first.{c}").alias(c) for c in values[2:]])
