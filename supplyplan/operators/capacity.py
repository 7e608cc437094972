"""Capacity load of the volume budget: machine and labour hours per recipe operation, and the capacity report.

Hours follow the recipe: a batch count ``n = ceiling(V / lot size)`` pays
set-up and clean-up once per batch, and run time scales with the volume
over the recipe's header base quantity. Operations whose base quantity is
above 1000 are batch-bound and pay run time per batch instead.

The capacity report lists one row per material, recipe and resource with
hours and volumes. Packaging volume must be counted once per material, not
once per packaging resource it passes, so :func:`count_volume_once` credits
each material's packaging volume to a single resource.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.functions.exprs import snap, to_double

# Operations with a base quantity above this are paid per batch, run time included.
BATCH_BOUND_BASE_QTY = 1000.0
DELETED = "X"
VOLUME_FLAG = "X"
# Department of a resource to the fill/pack class of the capacity report.
DEFAULT_FILL_PACK_CLASSES = {"PACK": "Packaging", "FORM": "Formulation", "WEIGH": "Formulation"}
PACKAGING_DEPARTMENT = "PACK"
ADMIN_DEPARTMENT = "ADMIN"

CAPACITY_COLUMNS = [
    "version", "year", "department", "sub_department", "resource", "resource_desc", "volume_flag", "fill_pack",
    "material", "description", "family", "presentation", "profit_centre", "volume", "volume_plac",
    "unique_volume_plac", "volume_sales_unit", "base_quantity", "lab_hours", "mach_hours", "batches",
    "form_batches", "lot_size", "multi_plac", "multi_sales_unit", "recipe", "nbc_total", "nbc", "volume_k",
    "lot_x_lot_size",
]


@dataclass(frozen=True)
class CapacityRules:
    """Site rules of the capacity report; every list is a parameter.

    ``excluded_resources``: resources left out of the report (dummy and
    outsourced work centres). ``zero_volume_descriptions``: description
    substrings whose credited volume is zeroed. ``zero_volume_pairs``:
    (description substring, resources) whose credited volume is zeroed.
    ``reset_descriptions``: description substrings that clear the volume
    flag and set the class to ``Other`` (after the crediting). Batches are
    doubled for formulation rows of ``doubled_presentations`` and for
    ``doubled_products`` pairs of (profit centre, description substring).
    """

    excluded_resources: tuple[str, ...] = ()
    packaging_sub_departments: tuple[str, ...] | None = None
    fill_pack_classes: dict = field(default_factory=lambda: dict(DEFAULT_FILL_PACK_CLASSES))
    zero_volume_descriptions: tuple[str, ...] = ()
    zero_volume_pairs: tuple[tuple[str, tuple[str, ...]], ...] = ()
    reset_descriptions: tuple[str, ...] = ()
    doubled_presentations: tuple[str, ...] = ()
    doubled_products: tuple[tuple[str, str], ...] = ()
    version: str = "?"
    year: str = "?"


def in_house() -> Column:
    """Made at the site: not sourced elsewhere (flag 2), procured E or X, not make-to-make, counted in units."""
    return (
        ~F.col("sourcing_flag").eqNullSafe(F.lit("2"))
        & F.col("procurement_type").isin("E", "X")
        & ~F.col("m2m").eqNullSafe(F.lit("WM2M"))
        & ~F.coalesce(F.col("base_uom").isin("GM", "KG"), F.lit(False))
    )


def batch_count(volume: Column, lot_size: Column) -> Column:
    """Whole batches for a volume: ceiling of volume over lot size; null when undefined."""
    return F.ceil(snap(F.try_divide(to_double(volume), to_double(lot_size))))


def operation_hours(batches: Column, volume: Column) -> tuple[Column, Column]:
    """(machine hours, labour hours) of one recipe operation row."""
    n = to_double(batches)
    run = F.try_divide(F.try_divide(to_double(volume), F.col("header_base_qty") / 1000.0), F.lit(1000.0))
    mach = (F.when(F.col("operation_base_qty") > BATCH_BOUND_BASE_QTY,
                   n * (F.col("mach_su") + F.col("mach_cu") + F.col("mach_rt")))
            .when(F.col("operation_base_qty").isNotNull(),
                  n * (F.col("mach_su") + F.col("mach_cu")) + run * F.col("mach_rt")))
    lab = n * (F.col("lab_su") + F.col("lab_cu")) + run * F.col("lab_rt")
    return mach, lab


def budget_volumes(consolidated: DataFrame, plant_rows: DataFrame) -> DataFrame:
    """In-house budget volume per material: lot-sized volume (else raw) of non-leaf rows, summed.

    ``plant_rows`` carries the master and plant columns of the in-house test
    and the plant lot size (``plant_lot_size``).
    """
    volume = F.coalesce(F.col("lot_sized_volume"), F.col("volume"))
    per_material = (consolidated.filter(~F.col("is_leaf"))
                    .groupBy("material").agg(F.sum(volume).alias("budget_volume")))
    return per_material.join(plant_rows, "material", "inner").filter(in_house())


def routing_hours(volumes: DataFrame, routing_ops: DataFrame) -> DataFrame:
    """Machine and labour hours per material and recipe operation for the budget volume."""
    ops = routing_ops.filter(~F.col("deletion_flag").eqNullSafe(F.lit(DELETED)))
    joined = volumes.select("material", "budget_volume", "plant_lot_size").join(ops, "material", "inner")
    batches = batch_count(F.col("budget_volume"), F.col("plant_lot_size"))
    mach, lab = operation_hours(batches, F.col("budget_volume"))
    return joined.select(
        "material", "recipe", "operation_no", "resource", batches.cast("long").alias("batches"),
        mach.alias("mach_hours"), lab.alias("lab_hours"),
    )


def _contains_any(text: Column, parts: Sequence[str]) -> Column:
    cond = F.lit(False)
    for part in parts:
        cond = cond | F.coalesce(text.contains(part), F.lit(False))
    return cond


def _packaging(rules: CapacityRules) -> Column:
    if rules.packaging_sub_departments is None:
        return F.coalesce(F.col("department") == PACKAGING_DEPARTMENT, F.lit(False))
    return F.coalesce(F.col("sub_department").isin(list(rules.packaging_sub_departments)), F.lit(False))


def count_volume_once(rows: DataFrame, rules: CapacityRules = CapacityRules()) -> DataFrame:
    """Add ``unique_volume_plac``: packaging volume credited to one resource per material.

    Among flagged packaging rows, the volume is averaged
    per (sub-department, resource, material) and only the first pair of each
    material in (sub-department, resource) order is credited; every other
    packaging row gets 0. Flagged rows outside packaging keep their volume;
    unflagged and administrative ones get 0. Description rules then zero chosen rows.
    """
    packaging = _packaging(rules)
    flagged = F.col("volume_flag") == "Y"
    candidates = rows.filter(flagged & packaging)
    averaged = candidates.groupBy("sub_department", "resource", "material").agg(
        F.avg("volume_plac").alias("_credited"))
    first = Window.partitionBy("material").orderBy(F.col("sub_department").asc_nulls_first(),
                                                   F.col("resource").asc_nulls_first())
    credited = (averaged.withColumn("_rank", F.row_number().over(first))
                .filter(F.col("_rank") == 1).drop("_rank"))
    joined = rows.join(credited, ["material", "sub_department", "resource"], "left")
    unique = (F.when(packaging, F.coalesce(F.col("_credited"), F.lit(0.0)))
              .when(flagged & ~F.col("department").eqNullSafe(F.lit(ADMIN_DEPARTMENT)), F.col("volume_plac"))
              .otherwise(F.lit(0.0)))
    unique = F.coalesce(unique, F.lit(0.0))
    zero = _contains_any(F.col("description"), rules.zero_volume_descriptions)
    for text, resources in rules.zero_volume_pairs:
        zero = zero | (F.coalesce(F.col("description").contains(text), F.lit(False))
                       & F.coalesce(F.col("resource").isin(list(resources)), F.lit(False)))
    return joined.withColumn("unique_volume_plac", F.when(zero, F.lit(0.0)).otherwise(unique)).drop("_credited")


def resource_attributes(routing_ops: DataFrame, rules: CapacityRules = CapacityRules()) -> DataFrame:
    """One row per material and resource: department, sub-department, description, volume flag and fill/pack class.

    Taken from the material's own live operations on the resource; where
    they disagree the largest value is kept, so report rows never multiply.
    """
    live = routing_ops.filter(~F.col("deletion_flag").eqNullSafe(F.lit(DELETED)))
    per_resource = live.groupBy("material", "resource").agg(
        F.max("department").alias("department"),
        F.max("sub_department").alias("sub_department"),
        F.max("resource_desc").alias("resource_desc"),
        F.max(F.when(F.col("volume_flag") == VOLUME_FLAG, F.lit("Y")).otherwise(F.lit("N"))).alias("volume_flag"),
    )
    fill_pack = F.lit("Other")
    for department, label in reversed(list(rules.fill_pack_classes.items())):
        fill_pack = F.when(F.col("department") == department, F.lit(label)).otherwise(fill_pack)
    return per_resource.withColumn("fill_pack", fill_pack)


def _finish_report(rows: DataFrame, rules: CapacityRules) -> DataFrame:
    """Shared tail of both capacity reports: credited volume, flag reset, batch doubling, derived columns."""
    rows = count_volume_once(rows, rules)
    reset = _contains_any(F.col("description"), rules.reset_descriptions)
    rows = rows.withColumn("volume_flag", F.when(reset, F.lit("N")).otherwise(F.col("volume_flag")))
    rows = rows.withColumn("fill_pack", F.when(reset, F.lit("Other")).otherwise(F.col("fill_pack")))
    formulation = F.coalesce(F.col("fill_pack") == "Formulation", F.lit(False))
    doubled = formulation & F.coalesce(F.col("presentation").isin(list(rules.doubled_presentations)), F.lit(False))
    for profit_centre, text in rules.doubled_products:
        doubled = doubled | (formulation & F.coalesce(F.col("profit_centre") == profit_centre, F.lit(False))
                             & F.coalesce(F.col("description").contains(text), F.lit(False)))
    rows = rows.withColumn("form_batches", F.when(doubled, F.col("batches") * 2).otherwise(F.col("batches")))
    return rows.select(
        F.lit(rules.version).alias("version"), F.lit(rules.year).alias("year"),
        "department", "sub_department", "resource", "resource_desc", "volume_flag", "fill_pack",
        "material", "description", "family", "presentation", "profit_centre", "volume", "volume_plac",
        "unique_volume_plac", "volume_sales_unit", "base_quantity", "lab_hours", "mach_hours", "batches",
        "form_batches", "lot_size", "multi_plac", "multi_sales_unit", "recipe",
        F.lit(0.0).alias("nbc_total"), F.lit(0.0).alias("nbc"),
        (F.col("volume") / 1000.0).alias("volume_k"),
        (to_double(F.col("batches")) * F.col("lot_size")).alias("lot_x_lot_size"),
    )


def volume_multipliers(units: DataFrame) -> DataFrame:
    """Per material: pieces per unit (``UN``) and sales units per unit (``PAC``), the report's volume multipliers."""
    def factor(unit: str) -> Column:
        return F.max(F.when(F.col("alt_uom") == unit, F.col("factor")))

    return units.groupBy("material").agg(factor("UN").alias("multi_plac"), factor("PAC").alias("multi_sales_unit"))


def capacity_reconciliation(plan: DataFrame, finance: DataFrame) -> DataFrame:
    """Both capacity reports summed per material and resource, with the gap finance minus plan.

    Rows of one side only are kept, with 0 for the other, so every column adds up to its report's total.
    """
    measures = {"mach_hours": "mach_hours", "lab_hours": "lab_hours", "volume": "unique_volume_plac"}
    zero = F.lit(0.0)

    def of(report: DataFrame, side: str) -> DataFrame:
        return report.select("material", "resource", F.lit(side).alias("side"), *[
            (F.col(source) if side == own else zero).alias(f"{own}_{name}")
            for own in ("plan", "finance") for name, source in measures.items()])

    sides = F.when(F.min("side") == F.max("side"), F.min("side")).otherwise(F.lit("both"))
    summed = of(plan, "plan").unionByName(of(finance, "finance")).groupBy("material", "resource").agg(
        sides.alias("side"), *[F.coalesce(F.sum(f"{own}_{name}"), zero).alias(f"{own}_{name}")
                               for own in ("plan", "finance") for name in measures])
    columns = [c for name in measures for c in (
        F.col(f"plan_{name}"), F.col(f"finance_{name}"), (F.col(f"finance_{name}") - F.col(f"plan_{name}")).alias(f"{name}_gap"))]
    return summed.select("material", "resource", "side", *columns)


def _multipliers(rows: DataFrame, multipliers: DataFrame | None) -> DataFrame:
    if multipliers is None:
        return rows.withColumn("multi_plac", F.lit(1.0)).withColumn("multi_sales_unit", F.lit(1.0))
    per_material = multipliers.groupBy("material").agg(
        F.max("multi_plac").alias("_mp"), F.max("multi_sales_unit").alias("_ms"))
    return (rows.join(per_material, "material", "left")
            .withColumn("multi_plac", F.coalesce(to_double(F.col("_mp")), F.lit(1.0)))
            .withColumn("multi_sales_unit", F.coalesce(to_double(F.col("_ms")), F.lit(1.0)))
            .drop("_mp", "_ms"))


def capacity_report(volumes: DataFrame, consolidated: DataFrame, routing_ops: DataFrame,
                    rules: CapacityRules = CapacityRules(), multipliers: DataFrame | None = None) -> DataFrame:
    """Thirty-column capacity report: hours and volumes per material, recipe and resource.

    ``volumes`` is :func:`budget_volumes` (in-house materials with master
    and plant columns). The profit centre falls back to the group name; the
    family is the material's category text. Hours are summed per material,
    recipe and resource; resources in ``rules.excluded_resources`` are left
    out. Packaging volume is credited once per material.
    """
    descriptions = (consolidated.filter(~F.col("is_leaf"))
                    .groupBy("material").agg(F.min("description").alias("budget_description")))
    ops = routing_ops.filter(~F.col("deletion_flag").eqNullSafe(F.lit(DELETED)))
    if rules.excluded_resources:
        ops = ops.filter(~F.coalesce(F.col("resource").isin(list(rules.excluded_resources)), F.lit(False)))
    base = volumes.join(descriptions, "material", "left").join(
        ops.drop("department", "sub_department", "resource_desc", "volume_flag"), "material", "inner")
    batches = batch_count(F.col("budget_volume"), F.col("plant_lot_size"))
    mach, lab = operation_hours(batches, F.col("budget_volume"))
    hours = base.select(
        "material", F.coalesce(F.col("budget_description"), F.col("description")).alias("description"),
        F.coalesce(F.col("profit_centre"), F.col("group_name")).alias("profit_centre"),
        to_double(F.col("plant_lot_size")).alias("lot_size"), to_double(F.col("budget_volume")).alias("volume"),
        "recipe", F.col("category_text").alias("family"), batches.cast("long").alias("batches"),
        F.col("header_base_qty").alias("base_quantity"), "resource", "presentation",
        mach.alias("mach_hours"), lab.alias("lab_hours"),
    )
    keys = ["material", "description", "profit_centre", "lot_size", "volume", "recipe", "family", "batches",
            "base_quantity", "resource", "presentation"]
    summed = hours.groupBy(*keys).agg(F.sum("mach_hours").alias("mach_hours"),
                                      F.sum("lab_hours").alias("lab_hours"))
    rows = summed.join(resource_attributes(routing_ops, rules), ["material", "resource"], "left")
    rows = _multipliers(rows, multipliers)
    rows = (rows.withColumn("volume_plac", F.col("volume") * F.col("multi_plac"))
            .withColumn("volume_sales_unit", F.col("volume") * F.col("multi_sales_unit")))
    return _finish_report(rows, rules)


def finance_capacity_report(extract: DataFrame, materials: DataFrame, plant_rows: DataFrame,
                            routing_ops: DataFrame, rules: CapacityRules = CapacityRules(),
                            multipliers: DataFrame | None = None) -> DataFrame:
    """The finance capacity extract reshaped into the capacity report's columns.

    ``extract`` holds ``material, description, recipe, base_quantity,
    resource, volume, mach_hours, lab_hours, batches`` per line. Lines join
    the master data inner (no profit-centre fallback: the finance view keeps
    the master's own profit centre); lot size is volume over batches. The
    excluded resources are removed after the volume is credited.
    """
    group = plant_rows.select("material", "group_name")
    master_cols = materials.select("material", "profit_centre", "presentation",
                                   F.col("category_text").alias("family"))
    rows = (extract.join(master_cols, "material", "inner").join(group, "material", "left")
            .join(resource_attributes(routing_ops, rules), ["material", "resource"], "left"))
    rows = _multipliers(rows, multipliers)
    rows = rows.select(
        "material", "description", "profit_centre", "presentation", "family", "recipe", "resource",
        "department", "sub_department", "resource_desc", "volume_flag", "fill_pack",
        to_double(F.col("base_quantity")).alias("base_quantity"), to_double(F.col("volume")).alias("volume"),
        to_double(F.col("mach_hours")).alias("mach_hours"), to_double(F.col("lab_hours")).alias("lab_hours"),
        to_double(F.col("batches")).alias("batches"), "multi_plac", "multi_sales_unit",
        F.try_divide(to_double(F.col("volume")), to_double(F.col("batches"))).alias("lot_size"),
    )
    rows = (rows.withColumn("volume_plac", F.col("volume") * F.col("multi_plac"))
            .withColumn("volume_sales_unit", F.col("volume") * F.col("multi_sales_unit")))
    report = _finish_report(rows, rules)
    if rules.excluded_resources:
        report = report.filter(~F.coalesce(F.col("resource").isin(list(rules.excluded_resources)), F.lit(False)))
    return report
