"""The five feeds of the weekly flow ledger, and the ledger itself.

Each feed turns one source (MRP book or planning tool) into signed weekly
rows ``(material, year_week, uom, stock, demand, receipts, quantity)`` with
demand negative. ``*_rows`` functions give the row-level form; the ledger
sums all feeds in a single aggregation, which Spark splits into a partial
(map-side) and a final stage, so a material holding a large share of the
MRP rows is combined before the shuffle instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.functions.exprs import SUM_DECIMAL, class_is, clamp_to, iso_year_week

MEASURES = ["stock", "demand", "receipts", "quantity"]
FEED_COLUMNS = ["material", "year_week", "uom", *MEASURES]

STOCK_ELEMENTS = ("WB", "QM")
PURCHASE_ELEMENTS = ("LA", "BE", "BA")

# Planning-tool receipt type codes arriving at the plant, by the date they use.
INBOUND_CLAMPED_START = ("BI", "EG", "EI")
INBOUND_AVAILABLE_IF_LATE = ("AU", "AV", "AY")
INBOUND_CLAMPED_AVAILABLE = ("AA", "AB", "AI", "AJ")
INBOUND_END_DATE = ("EQ",)
# Inbound types counted as demand, and as receipts.
INBOUND_DEMAND = ("AU", "AY", "EK", "AV", "ZT", "EQ", "EG", "AW", "BI", "EL")
INBOUND_RECEIPTS = ("AA", "AJ", "EI", "AI", "EE", "AB", "ZS")
# Planning-tool types shipped from the plant: clamped start dates, demand and receipt types.
OUTBOUND_CLAMPED_START = ("BC", "BH", "EB", "ED", "EF", "EH", "EA", "EE", "AI", "SR", "ZN")
OUTBOUND_DEMAND = ("ED", "EB", "EH", "BC", "BH")
OUTBOUND_RECEIPTS = ("EF", "EA", "ET")


def _zero() -> Column:
    return F.lit(0).cast("decimal(18,4)")


def _first_day_of_iso_year(year: int) -> dt.date:
    return dt.date.fromisocalendar(year, 1, 1)


def _before_iso_year_plus_two(d: Column, as_of: dt.date) -> Column:
    """Keep dates whose ISO week-year is below that of ``as_of`` + 2; null dates stay."""
    limit = _first_day_of_iso_year(as_of.isocalendar()[0] + 2)
    return d.isNull() | (d < F.lit(limit))


def _with_order_start(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """MRP rows with ``order_start``, the start of the order that a reservation or planned requirement belongs to.

    Only rows that name such an order take part in the join; all others get
    null and go straight on, so the bulk of the MRP book isn't shuffled here.
    """
    element, order = F.col("element"), F.col("manufacturing_order")
    starts = orders.select(
        F.col("order_no").alias("manufacturing_order"),
        F.coalesce("actual_start", "scheduled_release").alias("process_start"),
        F.col("scheduled_start").alias("planned_start"),
    ).distinct()
    ordered = rows.filter(element.isin("AR", "SB") & order.isNotNull()).join(starts, "manufacturing_order", "left")
    others = rows.filter(element.isNull() | ~element.isin("AR", "SB") | order.isNull())
    start = F.when(element == "AR", F.col("process_start")).otherwise(F.col("planned_start"))
    return ordered.select(*rows.columns, start.alias("order_start")).unionByName(
        others.withColumn("order_start", F.lit(None).cast("date")))


def _component_day(as_of: dt.date) -> Column:
    """Day of a packaging or raw material element: its order's start where it belongs to one."""
    element = F.col("element")
    return (F.when(element.isin(*STOCK_ELEMENTS), F.lit(as_of))
            .when(element.isin("AR", "SB"), F.coalesce("order_start", "finish_date"))
            .otherwise(F.coalesce("rescheduled_date", "finish_date")))


def _feed(df: DataFrame, day: Column, stock: Column, demand: Column, receipts: Column,
          quantity: Column) -> DataFrame:
    return df.select(
        "material",
        iso_year_week(day).alias("year_week"),
        "uom",
        stock.cast("decimal(18,4)").alias("stock"),
        demand.cast("decimal(18,4)").alias("demand"),
        receipts.cast("decimal(18,4)").alias("receipts"),
        quantity.cast("decimal(18,4)").alias("quantity"),
    )


def opening_stock_rows(mrp: DataFrame, as_of: dt.date, plants: Sequence[str] = ("PL01",)) -> DataFrame:
    """Stock elements (``WB``, ``QM``) of packed and bulk materials, dated ``as_of``."""
    rows = mrp.filter(
        F.col("plant").isin(list(plants))
        & F.col("element").isin(*STOCK_ELEMENTS)
        & class_is(F.col("material"), "HF")
    )
    q = F.col("quantity")
    return _feed(rows, F.lit(as_of), q, _zero(), _zero(), q)


def purchase_receipt_rows(mrp: DataFrame, as_of: dt.date, plant: str = "PL01") -> DataFrame:
    """Purchase elements of packed and bulk materials, on their rescheduled or finish date."""
    rows = mrp.filter(
        (F.col("plant") == plant)
        & F.col("element").isin(*PURCHASE_ELEMENTS)
        & class_is(F.col("material"), "HF")
    )
    day = F.coalesce("rescheduled_date", "finish_date")
    rows = rows.filter(_before_iso_year_plus_two(day, as_of))
    q = F.col("quantity")
    return _feed(rows, day, _zero(), _zero(), F.when(q >= 0, q).otherwise(0), q)


def component_flow_rows(mrp: DataFrame, orders: DataFrame, as_of: dt.date, plant: str = "PL01") -> DataFrame:
    """Packaging and raw material elements, dated by their order where there is one."""
    element = F.col("element")
    rows = mrp.filter((F.col("plant") == plant) & class_is(F.col("material"), "PR"))
    dated = _with_order_start(rows, orders).withColumn("day", _component_day(as_of)).filter(
        _before_iso_year_plus_two(F.col("day"), as_of))
    q = F.col("quantity")
    is_stock = F.coalesce(element.isin(*STOCK_ELEMENTS), F.lit(False))
    return _feed(
        dated, F.col("day"),
        F.when(is_stock, q).otherwise(0),
        F.when(~is_stock & (q < 0), q).otherwise(0),
        F.when(~is_stock & (q >= 0), q).otherwise(0),
        q,
    )


def _plan_measures(rows: DataFrame, day: Column, demand_types, receipt_types) -> DataFrame:
    rtype = F.col("receipt_type")
    q = F.col("quantity")
    demand = F.when(rtype.isin(*demand_types), -q).otherwise(0)
    receipts = F.when(rtype.isin(*receipt_types), q).otherwise(0)
    quantity = F.when(demand == 0, receipts).otherwise(demand)
    return _feed(rows, day, _zero(), demand, receipts, quantity)


def inbound_plan_rows(plan: DataFrame, as_of: dt.date, plant: str = "PL01") -> DataFrame:
    """Planning-tool elements arriving at the plant, for packed and bulk materials."""
    rows = plan.filter(
        (F.col("location") == plant)
        & class_is(F.col("material"), "HF")
        & (F.col("calendar_year") < as_of.year + 2)
    )
    rtype = F.col("receipt_type")
    start = F.col("start_date")
    available = F.to_date("available_at")
    day = (
        F.when(rtype.isin(*INBOUND_CLAMPED_START), clamp_to(start, as_of))
        .when(rtype.isin(*INBOUND_AVAILABLE_IF_LATE),
              F.when(start < F.lit(as_of), available).otherwise(start))
        .when(rtype.isin(*INBOUND_CLAMPED_AVAILABLE),
              F.when(available.isNull(), clamp_to(start, as_of)).otherwise(clamp_to(available, as_of)))
        .when(rtype.isin(*INBOUND_END_DATE), F.col("end_date"))
        .otherwise(start)
    )
    return _plan_measures(rows, day, INBOUND_DEMAND, INBOUND_RECEIPTS)


def outbound_plan_rows(plan: DataFrame, as_of: dt.date, plant: str = "PL01") -> DataFrame:
    """Planning-tool elements the plant ships to other (or unknown) locations."""
    rows = plan.filter(
        (F.col("source_location") == plant)
        & (F.col("location").isNull() | (F.col("location") != plant))
        & class_is(F.col("material"), "HF")
        & (F.col("calendar_year") < as_of.year + 2)
    )
    rtype = F.col("receipt_type")
    start = F.col("start_date")
    day = F.when(rtype.isin(*OUTBOUND_CLAMPED_START), clamp_to(start, as_of)).otherwise(start)
    return _plan_measures(rows, day, OUTBOUND_DEMAND, OUTBOUND_RECEIPTS)


def sum_feed(rows: DataFrame) -> DataFrame:
    """One feed's rows summed per material, week and unit."""
    return rows.groupBy("material", "year_week", "uom").agg(
        *[F.sum(m).cast(SUM_DECIMAL).alias(m) for m in MEASURES]
    ).select(*FEED_COLUMNS)


def mrp_flow_rows(mrp: DataFrame, orders: DataFrame, as_of: dt.date, plant: str = "PL01",
                  stock_plants: Sequence[str] = ("PL01",)) -> DataFrame:
    """The three MRP feeds: opening stock, purchase receipts and components.

    The feeds take disjoint rows (stock or purchase elements of packed and
    bulk materials, any element of packaging and raw materials), so each row
    is tagged with its feed and dated and measured by that feed's rule. The
    MRP book is read for the rows that need their order, and for the others.
    """
    element, material = F.col("element"), F.col("material")
    stock_feed = F.col("plant").isin(list(stock_plants)) & element.isin(*STOCK_ELEMENTS) & class_is(material, "HF")
    purchase_feed = (F.col("plant") == plant) & element.isin(*PURCHASE_ELEMENTS) & class_is(material, "HF")
    component_feed = (F.col("plant") == plant) & class_is(material, "PR")
    feed = (F.when(stock_feed, F.lit("stock")).when(purchase_feed, F.lit("purchase"))
            .when(component_feed, F.lit("component")))
    # Filter on the raw conditions (not on the tag) so plant and element reach the Parquet scan.
    rows = mrp.filter(stock_feed | purchase_feed | component_feed).withColumn("_feed", feed)
    kind = F.col("_feed")
    day = F.when(kind == "stock", F.lit(as_of)).when(
        kind == "purchase", F.coalesce("rescheduled_date", "finish_date")).otherwise(_component_day(as_of))
    dated = _with_order_start(rows, orders).withColumn("day", day).filter(
        (kind == "stock") | _before_iso_year_plus_two(F.col("day"), as_of))
    q = F.col("quantity")
    stock_el = F.coalesce(element.isin(*STOCK_ELEMENTS), F.lit(False))
    is_component = kind == "component"
    stock = F.when(kind == "stock", q).when(is_component & stock_el, q).otherwise(0)
    demand = F.when(is_component & ~stock_el & (q < 0), q).otherwise(0)
    receipts = (F.when(kind == "purchase", F.when(q >= 0, q).otherwise(0))
                .when(is_component & ~stock_el & (q >= 0), q).otherwise(0))
    return _feed(dated, F.col("day"), stock, demand, receipts, q)


def plan_flow_rows(plan: DataFrame, as_of: dt.date, plant: str = "PL01") -> DataFrame:
    """Both planning-tool feeds (arriving at the plant, shipped from it) from one scan.

    A row arrives when its location is the plant, and ships when its source
    is the plant and its location is another or unknown; the two never
    overlap, so each row is dated and measured by its own feed's rule.
    """
    location = F.col("location")
    inbound = location == plant
    outbound = (F.col("source_location") == plant) & (location.isNull() | (location != plant))
    rows = plan.filter(
        (inbound | outbound) & class_is(F.col("material"), "HF") & (F.col("calendar_year") < as_of.year + 2)
    ).withColumn("_inbound", F.coalesce(inbound, F.lit(False)))
    rtype = F.col("receipt_type")
    start = F.col("start_date")
    available = F.to_date("available_at")
    inbound_day = (
        F.when(rtype.isin(*INBOUND_CLAMPED_START), clamp_to(start, as_of))
        .when(rtype.isin(*INBOUND_AVAILABLE_IF_LATE),
              F.when(start < F.lit(as_of), available).otherwise(start))
        .when(rtype.isin(*INBOUND_CLAMPED_AVAILABLE),
              F.when(available.isNull(), clamp_to(start, as_of)).otherwise(clamp_to(available, as_of)))
        .when(rtype.isin(*INBOUND_END_DATE), F.col("end_date"))
        .otherwise(start)
    )
    outbound_day = F.when(rtype.isin(*OUTBOUND_CLAMPED_START), clamp_to(start, as_of)).otherwise(start)
    is_in = F.col("_inbound")
    q = F.col("quantity")
    demand = F.when(is_in & rtype.isin(*INBOUND_DEMAND), -q).when(~is_in & rtype.isin(*OUTBOUND_DEMAND), -q) \
        .otherwise(0)
    receipts = F.when(is_in & rtype.isin(*INBOUND_RECEIPTS), q).when(~is_in & rtype.isin(*OUTBOUND_RECEIPTS), q) \
        .otherwise(0)
    quantity = F.when(demand == 0, receipts).otherwise(demand)
    day = F.when(is_in, inbound_day).otherwise(outbound_day)
    return _feed(rows, day, _zero(), demand, receipts, quantity)


def feed_rows(mrp: DataFrame, orders: DataFrame, plan: DataFrame, as_of: dt.date, plant: str = "PL01",
              stock_plants: Sequence[str] = ("PL01",)) -> DataFrame:
    """All five feeds' rows in one frame (unaggregated)."""
    return mrp_flow_rows(mrp, orders, as_of, plant, stock_plants).unionByName(plan_flow_rows(plan, as_of, plant))


def weekly_flow_ledger(rows: DataFrame) -> DataFrame:
    """Feed rows summed per material and week across units; ``uom`` is the smallest unit seen.

    Summing the row-level feeds directly equals summing the per-feed sums,
    and needs one shuffle instead of six.
    """
    return rows.groupBy("material", "year_week").agg(
        F.min("uom").alias("uom"),
        *[F.sum(m).cast(SUM_DECIMAL).alias(m) for m in MEASURES],
    ).select(*FEED_COLUMNS)
