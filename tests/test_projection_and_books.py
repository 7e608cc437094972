"""Hand-worked cases of the projection, valuation and order book operators."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from supplyplan.functions.exprs import decimal_comma, iso_year_week, period_key, quarter_of
from supplyplan.operators import projection
from supplyplan.sources.tables import SCHEMAS

D = decimal.Decimal
AS_OF = dt.date(2026, 1, 5)


def test_iso_year_week_keys(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    assert [r[0] for r in df.select(iso_year_week(F.col("d"))).collect()] == [202053, 202501]


def _four_weeks(spark):
    weeks = [202602, 202603, 202604, 202605]
    stock, demand, receipts = [100, 0, 0, 0], [-20, -30, 0, -70], [0, 0, 40, 0]
    rows = [("M1", w, 2026, 1, "item", "EA", "PPM", "PC", "101", None, D("1.25"), 40.0, 40.0,
             D(s), D(d), D(r), D(s + d + r)) for w, s, d, r in zip(weeks, stock, demand, receipts)]
    return spark.createDataFrame(rows, "material string, year_week int, fiscal_year int, fiscal_period int, "
                                       "description string, base_uom string, item_type string, profit_centre string, "
                                       "group_code string, cluster_key string, unit_price decimal(18,4), "
                                       "max_per_pallet double, median_per_pallet double, stock decimal(38,4), "
                                       "demand decimal(38,4), receipts decimal(38,4), quantity decimal(38,4)")


def test_projected_balance_value_pallets_and_cover(spark):
    items = projection.project_inventory(_four_weeks(spark))
    got = [(float(r.projected), r.value, r.pallets_max) for r in items.orderBy("year_week").collect()]
    assert got == [(80.0, 100, 2.0), (50.0, 63, 1.25), (90.0, 113, 2.25), (20.0, 25, 0.5)]
    clusters = projection.cluster_projection(items)
    fixed = projection.months_on_hand_fixed(clusters, AS_OF)
    covered = projection.months_on_hand_rolling(fixed)
    rows = covered.orderBy("year_week").collect()
    assert [r.moh_fixed for r in rows] == [5.33, 3.33, 6.0, 1.33]
    assert [r.moh_rolling for r in rows] == [8.0, 6.0, 15.43, 3.43]
    assert float(rows[-1].projected) == float(sum(r.quantity for r in rows))


def test_value_weighted_cover(spark):
    covered = spark.createDataFrame(
        [("PC", "PPM", 202602, 2.0, 2.0, 100, 1.0), ("PC", "PPM", 202602, 6.0, 6.0, 300, 1.0),
         ("PC", "PPM", 202603, 6.0, 6.0, 0, 1.0)],
        "profit_centre string, item_type string, year_week int, moh_fixed double, moh_rolling double, "
        "value long, pallets_median double")
    got = {r.year_week: r.moh_fixed for r in projection.weighted_months_on_hand(covered).collect()}
    assert got == {202602: 5.0, 202603: 0.0}


def test_period_keys_quarters_and_decimal_comma(spark):
    assert (period_key("003.2024"), quarter_of(3)) == (2024003, "Q1")
    assert (period_key("013.2024"), quarter_of(13)) == (2024013, None)
    df = spark.createDataFrame([(D("1234.5"),), (D("-0.125"),), (None,)], "x decimal(18,4)")
    assert [r[0] for r in df.select(decimal_comma(F.col("x"))).collect()] == ["1234,50", "-0,13", None]


def _movements(spark, rows):
    return spark.createDataFrame(
        [(i, "PL01", "F1", "O1", "B1", t, day, D(q), dt.datetime(2026, 3, 5)) for i, t, day, q in rows],
        SCHEMAS["goods_movements"])


def _orders(spark, status):
    fields = SCHEMAS["production_orders"].fieldNames()
    row = dict.fromkeys(fields)
    row.update(order_no="O9", order_category="process", order_type="Work", status=status, plant="PL01",
               material="F1", batch="B1")
    return spark.createDataFrame([tuple(row[f] for f in fields)], SCHEMAS["production_orders"])


@pytest.mark.parametrize("mode,expected", [("first", "a"), ("last", "b")])
def test_rule_order(spark, mode, expected):
    from supplyplan.functions.rules import Rule, match_rules
    df = spark.createDataFrame([(1,)], "x int")
    rules = [Rule(F.col("x") > 0, "a"), Rule(F.col("x") == 1, "b"), Rule(F.lit(None).cast("boolean"), "c")]
    assert df.select(match_rules(rules, "none", mode=mode)).first()[0] == expected
