"""Fiscal calendar helpers.

The site's fiscal calendar is the civil one: fiscal year and period are the
calendar year and month of a day. The weekly projection needs one fiscal
period per ISO week; a week that spans two months takes the lowest period
number among its days, so the week spanning a year end takes period 1 of
the new year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyplan.functions.exprs import iso_year_week


def fiscal_week_map(spark: SparkSession, as_of: dt.date, weeks: int) -> DataFrame:
    """One row per ISO week from the start of the ISO year of ``as_of`` to the horizon end.

    Columns ``year_week int, fiscal_year int, fiscal_period int``. The frame is
    derived from a date sequence; its size is bounded by the horizon (a few
    hundred days), so joining it by broadcast is safe at any data volume.
    """
    iso_year = as_of.isocalendar()[0]
    first_day = dt.date.fromisocalendar(iso_year, 1, 1)
    last_day = as_of + dt.timedelta(days=7 * weeks + 7)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))).alias("day")
    )
    by_day = days.select(
        iso_year_week(F.col("day")).alias("year_week"),
        F.year("day").alias("fiscal_year"),
        F.month("day").alias("fiscal_period"),
    )
    lowest = by_day.groupBy("year_week").agg(
        F.min(F.struct("fiscal_period", "fiscal_year")).alias("p")
    )
    return lowest.select(
        "year_week",
        F.col("p.fiscal_year").cast("int").alias("fiscal_year"),
        F.col("p.fiscal_period").cast("int").alias("fiscal_period"),
    )
