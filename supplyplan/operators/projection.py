"""Weekly inventory projection: horizon, dense grid, running balance and cover.

Windows are partitioned by material (or cluster), so each window partition
holds at most one row per week of the horizon and the work spreads over all
executors. The ledger is shuffled by material once and stored in buckets; the
grid, the lookups and the running sums then reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.functions.exprs import (
    SUM_DECIMAL,
    half_even,
    iso_year_week_of,
    plus_zero,
    safe_ratio,
    snapped_ceil,
    to_double,
)
from supplyplan.operators.flows import MEASURES

DEFAULT_WEEKS = 78
FIXED_COVER_WEEKS = 35
FIXED_COVER_MONTHS = 8
ROLLING_COVER_ROWS = 52
ROLLING_COVER_MONTHS = 12
EXCLUDED_ITEM_TYPE = "EXCLUDED"

CLUSTER_KEYS = ["material", "year_week", "uom", "description", "item_type", "profit_centre", "group_code"]


def horizon_weeks(as_of: dt.date, weeks: int = DEFAULT_WEEKS) -> list[int]:
    """The ``year_week`` keys of ``[as_of, as_of + weeks)``, in order."""
    return [iso_year_week_of(as_of + dt.timedelta(days=7 * i)) for i in range(weeks)]


def active_horizon(ledger: DataFrame, as_of: dt.date, weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Ledger weeks inside the horizon, for materials with any stock, demand or receipts.

    Weeks before ``as_of`` are dropped, not carried into the first week.
    """
    start = iso_year_week_of(as_of)
    end = iso_year_week_of(as_of + dt.timedelta(days=7 * weeks))
    inside = ledger.filter((F.col("year_week") >= start) & (F.col("year_week") < end))
    per_material = Window.partitionBy("material")
    moving = None
    for m in ("stock", "demand", "receipts"):
        total = F.coalesce(F.sum(m).over(per_material), F.lit(0))
        moving = (total != 0) if moving is None else (moving | (total != 0))
    return inside.withColumn("_moving", moving).filter("_moving").drop("_moving")


def densify_weeks(active: DataFrame, weeks_in_horizon: list[int]) -> DataFrame:
    """Every active material against every week observed for any material, zero-filled.

    Each material's weeks (at most one per horizon week) become a small map,
    its grid row per observed week looks the week up in it, and rows stay
    partitioned by material for the lookups and windows that follow. A ledger
    bucketed by material is not shuffled at all, and its buckets keep their
    number: each ledger row grows into up to one grid row per horizon week,
    which adaptive coalescing by bytes cannot foresee. The observed weeks are
    a broadcast frame of at most one row per horizon week.
    """
    observed = F.broadcast(active.select("year_week").distinct())
    per_material = active.groupBy("material").agg(
        F.map_from_entries(F.collect_list(F.struct("year_week", F.struct("uom", *MEASURES)))).alias("_weeks"))
    grid = (
        per_material.select("material", "_weeks",
                            F.explode(F.array(*[F.lit(w) for w in weeks_in_horizon])).alias("year_week"))
        .join(observed, "year_week", "inner")
    )
    found = F.try_element_at(F.col("_weeks"), F.col("year_week"))
    zero = F.lit(0).cast(SUM_DECIMAL)
    return grid.select(
        "material", "year_week", found["uom"].alias("uom"),
        *[F.when(found.isNull(), zero).otherwise(found[m]).cast(SUM_DECIMAL).alias(m) for m in MEASURES],
    )


def enrich_projection(dense: DataFrame, attributes: DataFrame, fiscal_weeks: DataFrame) -> DataFrame:
    """Attach material attributes and the fiscal period of each week.

    ``attributes`` has one row per material with description, base_uom,
    unit_price, max_per_pallet, median_per_pallet, cluster_key, item_type,
    profit_centre and group_code. Rows of the excluded item type go; rows
    without attributes stay with nulls.
    """
    enriched = (
        dense.join(attributes, "material", "left")
        .join(F.broadcast(fiscal_weeks), "year_week", "left")
        .filter(F.col("item_type").isNull() | (F.col("item_type") != EXCLUDED_ITEM_TYPE))
    )
    return enriched.select(
        "material", "year_week", "fiscal_year", "fiscal_period", "description", "base_uom", "item_type",
        "profit_centre", "group_code", "cluster_key", "unit_price", "max_per_pallet", "median_per_pallet",
        *MEASURES,
    )


def project_inventory(enriched: DataFrame) -> DataFrame:
    """Running projected stock per material, with pallets and value; undefined results are 0.

    All input columns are kept; ``projected``, ``pallets_max``,
    ``pallets_median`` and ``value`` are added and measures are made non-null.
    """
    running = Window.partitionBy("material").orderBy("year_week").rowsBetween(Window.unboundedPreceding, 0)
    filled = enriched.select(
        *[c for c in enriched.columns if c not in MEASURES],
        *[F.coalesce(F.col(m), F.lit(0).cast(SUM_DECIMAL)).alias(m) for m in MEASURES],
    )
    projected = F.sum("quantity").over(running).cast(SUM_DECIMAL)
    with_projected = filled.withColumn("projected", projected)
    p = F.col("projected")
    return with_projected.select(
        "*",
        plus_zero(F.coalesce(safe_ratio(p, F.col("max_per_pallet")), F.lit(0.0))).alias("pallets_max"),
        plus_zero(F.coalesce(safe_ratio(p, F.col("median_per_pallet")), F.lit(0.0))).alias("pallets_median"),
        F.coalesce(snapped_ceil(to_double(p) * to_double(F.col("unit_price"))), F.lit(0)).cast("long").alias("value"),
    )


def cluster_order() -> list:
    """Row order of a cluster's running balance: week, then the other group keys, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ["year_week", "uom", "item_type", "profit_centre",
                                                  "group_code", "description"]]


def cluster_projection(items: DataFrame) -> DataFrame:
    """Clustered items regrouped under their cluster key, with the running balance redone.

    A cluster mixing units or item types keeps one row per combination and
    week; the running balance steps through them one row at a time.
    """
    clustered = items.select(
        F.coalesce("cluster_key", "material").alias("material"),
        "year_week", "fiscal_year", "fiscal_period",
        F.col("base_uom").alias("uom"),
        F.when(F.col("cluster_key").isNotNull(), F.col("cluster_key")).otherwise(F.col("description")).alias("description"),
        "item_type", "profit_centre", "group_code",
        *MEASURES, "pallets_median", "value",
    )
    grouped = clustered.groupBy(
        "material", "year_week", "fiscal_year", "fiscal_period", "uom", "description", "item_type",
        "profit_centre", "group_code",
    ).agg(
        *[F.sum(m).cast(SUM_DECIMAL).alias(m) for m in MEASURES],
        F.sum("pallets_median").alias("pallets_median"),
        F.sum("value").cast("long").alias("value"),
    )
    running = Window.partitionBy("material").orderBy(*cluster_order()).rowsBetween(Window.unboundedPreceding, 0)
    return grouped.withColumn("projected", F.sum("quantity").over(running).cast(SUM_DECIMAL)).select(
        *CLUSTER_KEYS, *MEASURES, "projected", "pallets_median", "value",
    )


def _cover(projected, demand_total, months: int):
    ratio = F.try_divide(to_double(projected), F.try_divide(demand_total, F.lit(float(months))))
    return plus_zero(F.coalesce(half_even(ratio, 2), F.lit(0.0)))


def months_on_hand_fixed(clusters: DataFrame, as_of: dt.date, weeks: int = FIXED_COVER_WEEKS,
                         months: int = FIXED_COVER_MONTHS) -> DataFrame:
    """Cover against absolute demand in the first ``weeks`` weeks, treated as ``months`` months.

    Adds ``window_demand`` and ``moh_fixed`` (half-even, 2 decimals; 0 when undefined).
    """
    start = iso_year_week_of(as_of)
    end = iso_year_week_of(as_of + dt.timedelta(days=7 * weeks))
    in_window = (F.col("year_week") >= start) & (F.col("year_week") < end)
    window_demand = to_double(
        F.sum(F.when(in_window, F.abs("demand"))).over(Window.partitionBy("material"))
    )
    return (
        clusters.withColumn("window_demand", window_demand)
        .withColumn("moh_fixed", _cover(F.col("projected"), F.col("window_demand"), months))
    )


def months_on_hand_rolling(clusters: DataFrame, rows: int = ROLLING_COVER_ROWS,
                           months: int = ROLLING_COVER_MONTHS) -> DataFrame:
    """Cover against absolute demand in this and the next ``rows - 1`` rows of the material.

    The divisor stays ``months`` on a short tail. Adds ``rolling_demand`` and
    ``moh_rolling`` (half-even, 2 decimals; 0 when undefined).
    """
    ahead = Window.partitionBy("material").orderBy(*cluster_order()).rowsBetween(0, rows - 1)
    rolling = to_double(F.sum(F.abs("demand")).over(ahead))
    return (
        clusters.withColumn("rolling_demand", rolling)
        .withColumn("moh_rolling", _cover(F.col("projected"), F.col("rolling_demand"), months))
    )


def weighted_months_on_hand(covered: DataFrame) -> DataFrame:
    """Value-weighted cover per profit centre, item type and week (0 when the value sums to 0)."""
    grouped = covered.groupBy("profit_centre", "item_type", "year_week").agg(
        F.sum(F.col("moh_fixed") * F.col("value")).alias("_wf"),
        F.sum(F.col("moh_rolling") * F.col("value")).alias("_wr"),
        F.sum("value").cast("long").alias("value"),
        F.sum("pallets_median").alias("pallets_median"),
    )

    def weighted(total):
        return plus_zero(F.coalesce(half_even(F.try_divide(total, to_double(F.col("value"))), 2), F.lit(0.0)))

    return grouped.select(
        "profit_centre", "item_type", "year_week",
        weighted(F.col("_wf")).alias("moh_fixed"),
        weighted(F.col("_wr")).alias("moh_rolling"),
        "pallets_median", "value",
    )
