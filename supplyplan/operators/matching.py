"""What covers what: weekly supply against need, stock against orders, reversals against receipts.

Amounts that meet in a given order are laid end to end, each side along its
own running total. Where a piece of supply and a piece of need overlap on that
line, the one covers the other. Sorting both sides by where they end gives all
overlaps in one pass, so no side is joined to the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from supplyplan.functions.exprs import SUM_DECIMAL, iso_week_monday, to_double
from supplyplan.operators.bom import FIXED_QUANTITY
from supplyplan.session import materialize

STOCK_ELEMENTS = ("WB", "QM")
DECIMALS = 6
RECEIPT_KEYS = ["plant", "order_no", "material", "batch"]


def match_in_order(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """Earliest supply against earliest need: one row per ``keys`` and overlap, with its ``quantity``.

    A row of ``amounts`` has a ``quantity`` above 0, its place ``at`` among the rows of its side, and either
    ``supply`` or ``need``, which say what it is; the other is null. Supply left over and need left open come out
    with null on the other side. Null keys are equal. A key's rows are sorted once and never gathered.
    """
    so_far = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    total = {side: F.sum(F.when(F.col(side).isNotNull(), F.col("quantity"))).over(so_far) for side in ("supply", "need")}
    ends = amounts.withColumn("until", F.when(F.col("supply").isNotNull(), total["supply"]).otherwise(total["need"]))
    # Read from the end, the piece that covers a place on the line is the last one seen of each side.
    back = Window.partitionBy(*keys).orderBy(F.desc("until"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(*keys, *[F.last(side, ignorenulls=True).over(seen).alias(side) for side in ("supply", "need")],
                       (F.col("until") - F.coalesce(F.lead("until").over(back), F.lit(0))).alias("quantity")).filter("quantity > 0")


def supply_pegging(ledger: DataFrame) -> DataFrame:
    """Which week's supply covers which week's need of a material, and how many weeks late it comes.

    ``ledger`` has ``stock``, ``receipts`` and ``demand`` (negative) per material and week. Uncovered need has no
    supply week, supply left over no need week.
    """
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    amounts = F.array(
        F.struct(F.col("year_week").alias("supply"), F.lit(None).cast("int").alias("need"),
                 (known("stock") + known("receipts")).cast(SUM_DECIMAL).alias("quantity")),
        F.struct(F.lit(None).cast("int").alias("supply"), F.col("year_week").alias("need"),
                 (-known("demand")).cast(SUM_DECIMAL).alias("quantity")))
    rows = ledger.select("material", F.col("year_week").alias("at"), F.inline(amounts)).filter("quantity > 0")
    late = F.datediff(iso_week_monday(F.col("supply")), iso_week_monday(F.col("need"))) / 7
    return match_in_order(rows, ["material"]).select(
        "material", F.col("need").alias("need_week"), F.col("supply").alias("supply_week"),
        F.col("quantity").cast(SUM_DECIMAL).alias("quantity"), F.when(late > 0, late).when(late <= 0, 0).cast("int").alias("weeks_late"))


def order_components(orders: DataFrame, bom_lines: DataFrame) -> DataFrame:
    """Quantity of every component that an order needs; undefined terms and lines of no need add nothing."""
    per_base = F.try_divide(to_double(F.col("quantity")) * (1 + F.coalesce(to_double(F.col("scrap_pct")), F.lit(0.0)) / 100),
                            to_double(F.col("base_quantity")))
    fixed = F.col("fixed_indicator").eqNullSafe(FIXED_QUANTITY)
    # Lines are summed per parent first, so an order meets each of its components once.
    needs = bom_lines.groupBy("material", "component").agg(
        F.coalesce(F.sum(F.when(fixed, to_double(F.col("quantity")))), F.lit(0.0)).alias("per_order"),
        F.coalesce(F.sum(F.when(~fixed, per_base)), F.lit(0.0)).alias("per_unit"))
    return orders.join(needs, "material").withColumn(
        "required", F.col("per_order") + F.col("per_unit") * to_double(F.col("quantity"))).filter("required > 0").drop(
        "per_order", "per_unit", "quantity")


def clear_to_build(orders: DataFrame, bom_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """What each order takes of the stock of its components, first come first served, and what it lacks.

    ``orders`` are distinct, with ``quantity`` above 0; ``stock`` has ``component`` and ``on_hand``. Orders come by
    start date (null last), then number. A component used by very many orders is summed per day before its days are
    put in line, so its orders of different days are numbered by different tasks.
    """
    needs = order_components(orders.select("order_no", "material", "start_date", "quantity"), bom_lines)
    by_day = Window.partitionBy("component").orderBy(F.asc_nulls_last("start_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = needs.groupBy("component", "start_date").agg(F.sum("required").alias("of_day")).join(
        stock, "component", "left").select("component", F.col("start_date").alias("day"), F.greatest(
            F.coalesce(to_double(F.col("on_hand")), F.lit(0.0)), F.lit(0.0)).alias("on_hand"),
            F.coalesce(F.sum("of_day").over(by_day), F.lit(0.0)).alias("before_day"))
    in_day = Window.partitionBy("component", "start_date").orderBy("order_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = needs.withColumn("before", F.coalesce(F.sum("required").over(in_day), F.lit(0.0))).join(
        days.withColumnRenamed("component", "of"),
        (F.col("component") == F.col("of")) & F.col("start_date").eqNullSafe(F.col("day")))
    left = F.greatest(F.col("on_hand") - F.col("before_day") - F.col("before"), F.lit(0.0))
    rounded = placed.select("order_no", "component", "material", "start_date", F.round("required", DECIMALS).alias("required"),
                            F.round(F.least("required", left), DECIMALS).alias("covered"))
    rounded = rounded.withColumn("short", F.round(F.col("required") - F.col("covered"), DECIMALS))
    return rounded.withColumn("ready", F.max("short").over(Window.partitionBy("order_no")) == 0)


def component_stock(mrp_elements: DataFrame, plant: str) -> DataFrame:
    """Free and inspected stock of every material of a plant."""
    return mrp_elements.filter((F.col("plant") == plant) & F.col("element").isin(*STOCK_ELEMENTS)).groupBy(
        F.col("material").alias("component")).agg(F.sum("quantity").alias("on_hand"))


def receipt_reversals(lines: DataFrame) -> DataFrame:
    """Which receipt each reversal cancels, the latest first, and what remains of both.

    ``lines`` are distinct movements 101 and 102. Each turn looks at every stretch of receipts with the reversals
    right after it and cancels what these two have in common. Of either nothing or only one kind is left, so the
    stretches at least halve in number from turn to turn, whatever their length.
    """
    is_reversal = F.col("movement_type") == "102"
    line = F.struct(F.col("movement_id").alias("id"), F.col("posting_date").alias("date"))
    open_lines = lines.filter("quantity > 0").select(
        *RECEIPT_KEYS, F.struct("posting_date", "entered_at", "movement_id").alias("place"),
        F.when(~is_reversal, line).alias("supply"), F.when(is_reversal, line).alias("need"),
        F.col("quantity").cast(SUM_DECIMAL).alias("quantity"))
    in_order = Window.partitionBy(*RECEIPT_KEYS).orderBy("place")
    cancelled = []
    while True:
        starts = F.col("supply").isNotNull() & F.lag("need").over(in_order).isNotNull()
        numbered = open_lines.withColumns({"starts": starts.cast("int"), "number": F.row_number().over(in_order)})
        stretches = numbered.withColumn("stretch", F.sum("starts").over(in_order))
        carried = lambda side: F.when(F.col(side).isNotNull(), F.struct(f"{side}.*", "place")).alias(side)
        matched = match_in_order(stretches.select(
            *RECEIPT_KEYS, "stretch", carried("supply"), carried("need"), "quantity",
            F.when(F.col("supply").isNotNull(), -F.col("number")).otherwise(F.col("number")).alias("at")),
            [*RECEIPT_KEYS, "stretch"])
        both, found = F.col("supply").isNotNull() & F.col("need").isNotNull(), Observation()
        turn = materialize(matched.observe(found, F.count_if(both).alias("pairs")), "receipt-reversals")
        if not found.get["pairs"]:
            break
        cancelled.append(turn.filter(both))
        open_lines = turn.filter(~both).select(*RECEIPT_KEYS, F.coalesce("supply.place", "need.place").alias("place"),
                                               *[_line(side) for side in ("supply", "need")], "quantity")
    rows = reduce(DataFrame.unionByName, cancelled, turn)
    return rows.select(F.col("supply.id").alias("receipt_id"), F.col("need.id").alias("reversal_id"), *RECEIPT_KEYS,
                       F.col("supply.date").alias("receipt_date"), F.col("need.date").alias("reversal_date"),
                       F.col("quantity").cast(SUM_DECIMAL).alias("quantity"))


def _line(side: str) -> Column:
    return F.when(F.col(side).isNotNull(), F.struct(f"{side}.id", f"{side}.date")).alias(side)
