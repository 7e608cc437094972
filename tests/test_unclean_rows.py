"""Rows that extracts rarely hold but the rules cover: keys typed by hand, movements sent twice, missing elements."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from supplyplan.functions.exprs import clean_key
from supplyplan.operators import bom, flows
from supplyplan.sources.tables import SCHEMAS, empty_table


def row(table, **values):
    return tuple(values.get(name) for name in SCHEMAS[table].names)


def test_keys_lose_every_kind_of_white_space(spark):
    keys = spark.createDataFrame([("f1  ",), ("　F\t1",), ("F1",)], "material string")
    assert {r[0] for r in keys.select(clean_key(F.col("material"))).collect()} == {"F1"}


def test_an_element_without_a_code_is_demand_or_receipt(spark):
    rows = [row("mrp_elements", material="P1", plant="PL01", quantity=Decimal(n), finish_date=dt.date(2026, 2, 2)) for n in (-3, 4)]
    mrp, none = spark.createDataFrame(rows, SCHEMAS["mrp_elements"]), empty_table(spark, "production_orders")
    for feed in (flows.component_flow_rows, flows.mrp_flow_rows):
        total = flows.sum_feed(feed(mrp, none, dt.date(2026, 1, 5))).first()
        assert (total.stock, total.demand, total.receipts, total.quantity) == (0, -3, 4, 1)


def test_exceptions_compare_cleaned_keys(spark):
    top = spark.createDataFrame([("pack", "F1", None, 5.0, 1.0, None), ("semi", "F2", None, 5.0, None, None)],
                                "plan_kind string, material string, description string, volume double, lot_size double, explode string")
    keys = spark.createDataFrame([(" f1",), ("F2 ",)], "material string")
    levels = spark.createDataFrame([("h1 ", False)], "component string, is_leaf boolean")
    lots = spark.createDataFrame([("H1", 5.0)], "material string, plant_lot_size double")
    consolidated = spark.createDataFrame([("F1", False), ("F2", False)], "material string, is_leaf boolean")
    found = bom.planning_exceptions(top, keys, levels, lots, consolidated, F.lit(True), keys.limit(1), keys)
    assert {tuple(r) for r in found.collect()} == {("F2", "no_lot_size"), ("F2", "no_recipe")}
