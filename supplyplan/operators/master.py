"""Material master for one plant, and the planning item type of each material."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.functions.exprs import starts_with_any
from supplyplan.functions.rules import Rule, match_rules

DEFAULT_PLANT = "PL01"
# Group name and code given to materials whose plant row has no group description.
DEFAULT_GROUP = ("NO GROUP", "0000000")
# Description prefixes of materials left out of the projection.
DEFAULT_EXCLUDED_PREFIXES = ("OBS ",)
# Material groups planned as primary packaging, and the one non-primary group.
DEFAULT_PPM_GROUPS = ("MG001", "MG002", "MG003", "MG004", "MG005")
DEFAULT_NON_PPM_GROUP = "MG010"

DIMENSION_COLUMNS = [
    "material", "description", "material_type", "base_uom", "procurement_type",
    "sourcing_flag", "group_name", "group_code", "profit_centre", "unit_price",
]


def plant_materials(materials: DataFrame, material_plants: DataFrame, plant: str = DEFAULT_PLANT,
                    default_group: tuple[str, str] = DEFAULT_GROUP) -> DataFrame:
    """Master rows joined to their plant row, one row per material of the plant.

    Keeps every master and plant column the rules need, plus ``group_name``,
    ``group_code`` (defaulted when the group description is null) and
    ``dim_material_type`` (``SF4S`` for bulk sourced from another site).
    Repeated plant rows are extract re-runs and count once.
    """
    joined = materials.join(plant_rows(material_plants, plant), "material", "inner")
    return joined.select(
        "*",
        F.when((F.col("material_type") == "HALB") & (F.col("sourcing_flag") == "7"), F.lit("SF4S"))
        .otherwise(F.col("material_type")).alias("dim_material_type"),
        group_name(default_group).alias("group_name"),
        group_code(default_group).alias("group_code"),
    )


def plant_rows(material_plants: DataFrame, plant: str = DEFAULT_PLANT) -> DataFrame:
    """The plant's material rows (``group_code`` named ``plant_group_code``); repeated rows count once."""
    return (
        material_plants.filter(F.col("plant") == plant)
        .select("material", "procurement_type", "sourcing_flag", "group_desc",
                F.col("group_code").alias("plant_group_code"), "purchasing_group", "market_code",
                "mrp_controller", "lot_size", "m2m")
        .distinct()
    )


def name_groups(material_plants: DataFrame, plant: str = DEFAULT_PLANT) -> DataFrame:
    """The plant's rows, with missing group descriptions filled from rows with the same group code."""
    rows = material_plants.filter(F.col("plant") == plant)
    names = (rows.filter("group_code is not null and group_desc is not null").groupBy("group_code")
             .agg(F.max("group_desc").alias("code_desc")))
    return rows.join(names, "group_code", "left").withColumn(
        "group_desc", F.coalesce("group_desc", "code_desc")).drop("code_desc")


def group_name(default_group: tuple[str, str] = DEFAULT_GROUP) -> Column:
    """Upper-cased group description; the default name when the plant row has none."""
    return F.when(F.col("group_desc").isNull(), F.lit(default_group[0])).otherwise(F.upper("group_desc"))


def group_code(default_group: tuple[str, str] = DEFAULT_GROUP) -> Column:
    """The plant's group code; the default code when the plant row has no group description."""
    return F.when(F.col("group_desc").isNull(), F.lit(default_group[1])).otherwise(F.col("plant_group_code"))


def material_dimension(materials: DataFrame, material_plants: DataFrame, plant: str = DEFAULT_PLANT,
                       default_group: tuple[str, str] = DEFAULT_GROUP) -> DataFrame:
    """Material dimension of one plant: type, procurement, group name and code, price."""
    pm = plant_materials(materials, material_plants, plant, default_group)
    return pm.select(
        "material", "description", F.col("dim_material_type").alias("material_type"), "base_uom",
        "procurement_type", "sourcing_flag", "group_name", "group_code", "profit_centre", "unit_price",
    )


def item_type_rules(excluded_prefixes: Sequence[str] = DEFAULT_EXCLUDED_PREFIXES,
                    ppm_groups: Sequence[str] = DEFAULT_PPM_GROUPS,
                    non_ppm_group: str | None = DEFAULT_NON_PPM_GROUP,
                    sourced_bulk_label: str = "SF4S") -> list[Rule]:
    """First-match item type rules over master and plant columns.

    ``excluded_prefixes`` empty drops the prefix rule (the valuation variant);
    ``sourced_bulk_label`` is the label of bulk sourced elsewhere (``SF4S`` in
    the projection, ``Saleable Goods`` in the valuation).
    """
    mtype = F.col("material_type")
    rules = []
    if excluded_prefixes:
        rules.append(Rule(starts_with_any(F.col("description"), excluded_prefixes), "EXCLUDED"))
    rules += [
        Rule(mtype == "VERP", "VERP"),
        Rule(mtype == "ZMPS", "ZMPS"),
        Rule(mtype == "FERT", "Saleable Goods"),
        Rule((mtype == "HALB") & (F.col("sourcing_flag") == "7"), sourced_bulk_label),
        Rule(mtype == "ZRAW", "Inact RM"),
        Rule(F.col("material_group").isin(list(ppm_groups)), "PPM"),
        Rule(mtype == "ZPAK", "NON PPM"),
    ]
    if non_ppm_group is not None:
        rules.append(Rule(F.col("material_group") == non_ppm_group, "NON PPM"))
    rules += [
        Rule(~F.col("base_uom").isin("EA", "VL"), "API Finished"),
        Rule(F.col("procurement_type").isin("F", "E", "X"), "Semi Finished"),
    ]
    return rules


def item_type_expr(**rule_options) -> Column:
    """The item type ``CASE`` over a frame with master and plant columns."""
    return match_rules(item_type_rules(**rule_options), "NOT VALID", mode="first")


def classify_item_type(plant_rows: DataFrame, **rule_options) -> DataFrame:
    """Item type per material, from :func:`plant_materials` rows (original master type)."""
    return plant_rows.select("material", item_type_expr(**rule_options).alias("item_type"))
