"""What a shortage stops: from materials that run out up the bill of materials to packed goods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.functions.exprs import SUM_DECIMAL
from supplyplan.session import materialize

PACKED_PREFIX = "F"


def short_materials(items: DataFrame) -> DataFrame:
    """Materials whose projected stock falls below 0: the first such week and the lowest stock."""
    return items.filter(F.col("projected") < 0).groupBy("material").agg(
        F.min("year_week").alias("first_week"), F.min("projected").alias("lowest_projected"))


def products_containing(materials: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """Every item that contains one of ``materials`` at any depth, itself included, with the fewest BOM lines between.

    Each step goes up one level from the pairs found last and keeps only new
    pairs, so repeated lines and cycles end by themselves. The pairs of a step
    are written to the checkpoint folder once.
    """
    uses = materialize(bom_lines.select(F.col("component").alias("item"), F.col("material").alias("parent"))
                       .dropna().distinct(), "bom-uses")
    steps = [materialize(materials.select("material", F.col("material").alias("item"), F.lit(0).alias("bom_steps")),
                         "containing-0")]
    while not steps[-1].isEmpty():
        known = reduce(DataFrame.unionByName, steps).select("material", "item")
        above = steps[-1].join(uses, "item").select("material", F.col("parent").alias("item")).distinct()
        new = above.join(known, ["material", "item"], "left_anti").withColumn("bom_steps", F.lit(len(steps)))
        steps.append(materialize(new, f"containing-{len(steps)}"))
    return reduce(DataFrame.unionByName, steps)


def shortage_impact(items: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """Packed goods that each short material stops, with their demand from its first short week on.

    ``items`` has one row per material and week, the same weeks for all, with
    ``demand`` (negative) and ``projected``. A short material in no packed
    good keeps one row without one.
    """
    short = materialize(short_materials(items), "short-materials")
    stopped = products_containing(short, bom_lines).filter(F.col("item").startswith(PACKED_PREFIX)).withColumnRenamed(
        "item", "packed_good")
    onwards = Window.partitionBy("material").orderBy(F.desc("year_week")).rowsBetween(Window.unboundedPreceding, 0)
    demand = items.filter(F.col("material").startswith(PACKED_PREFIX)).select(
        F.col("material").alias("packed_good"), F.col("year_week").alias("first_week"),
        (-F.sum("demand").over(onwards)).alias("demand_ahead"))
    found = short.join(stopped, "material", "left").join(demand, ["packed_good", "first_week"], "left")
    at_risk = F.when(F.col("packed_good").isNotNull(), F.coalesce("demand_ahead", F.lit(0).cast(SUM_DECIMAL)))
    return found.select("material", "first_week", F.col("lowest_projected").cast(SUM_DECIMAL).alias("lowest_projected"),
                        "packed_good", "bom_steps", at_risk.cast(SUM_DECIMAL).alias("demand_at_risk"))
