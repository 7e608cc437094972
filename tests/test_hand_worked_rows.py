"""Hand-worked rows of the ledger's feeds, the order book, the valuation's parts, the budget's seed and the capacity models.

All keys, dates and amounts are made up for the tests.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

from supplyplan.operators import bom, capacity, flows, formulation, projection
from supplyplan.sources.tables import SCHEMAS

AS_OF = dt.date(2026, 1, 5)  # Monday of ISO week 2


def table(spark, name, rows):
    """Rows of a planning table from dicts; columns left out are null."""
    fields = SCHEMAS[name].fields
    exact = lambda field, value: Decimal(str(value)) if value is not None and field.dataType.typeName() == "decimal" else value
    return spark.createDataFrame([tuple(exact(f, row.get(f.name)) for f in fields) for row in rows], SCHEMAS[name])


def weekly(rows):
    """Measures (stock, demand, receipts, quantity) by material, week and unit."""
    found = {(r.material, r.year_week, r.uom): (r.stock, r.demand, r.receipts, r.quantity) for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def element(material, kind, quantity, uom="KG", plant="PL01", **dates):
    return {"material": material, "element": kind, "quantity": quantity, "uom": uom, "plant": plant, **dates}


def test_opening_stock(spark):
    mrp = table(spark, "mrp_elements", [
        element("H1", "WB", 10), element("H1", "QM", -3), element("H1", "WB", None), element("H1", "WB", 4, None),
        element("F1", "WB", None, "EA"), element("F2", "WB", 2), element("F2", "WB", 2),
        element("h1", "WB", 90), element("P1", "WB", 90), element("H1", "AR", 90), element("H1", "WB", 90, plant="PL02")])
    assert weekly(flows.sum_feed(flows.opening_stock_rows(mrp, AS_OF))) == {
        ("H1", 202602, "KG"): (7, 0, 0, 7), ("H1", 202602, None): (4, 0, 0, 4), ("F1", 202602, "EA"): (None, 0, 0, None),
        ("F2", 202602, "KG"): (4, 0, 0, 4)}


def test_purchase_receipts(spark):
    mrp = table(spark, "mrp_elements", [
        element("H1", "LA", 5, rescheduled_date=dt.date(2026, 2, 2), finish_date=dt.date(2026, 3, 2)),
        element("H1", "BE", -2, finish_date=dt.date(2026, 2, 8)),
        element("H1", "BA", 10, finish_date=dt.date(2028, 1, 1)),  # still in week 52 of 2027
        element("H1", "BA", 90, finish_date=dt.date(2028, 1, 3)),
        element("H1", "BA", 4), element("H1", "WB", 90), element("R1", "LA", 90), element("H1", "LA", 90, plant="PL02")])
    assert weekly(flows.sum_feed(flows.purchase_receipt_rows(mrp, AS_OF))) == {
        ("H1", 202606, "KG"): (0, 0, 5, 3), ("H1", 202752, "KG"): (0, 0, 10, 10), ("H1", None, "KG"): (0, 0, 4, 4)}


def test_component_flows(spark):
    started = {"order_no": "O1", "order_category": "process", "actual_start": dt.date(2026, 2, 2),
               "scheduled_release": dt.date(2026, 3, 2)}
    book = table(spark, "production_orders", [
        started, started, {"order_no": "O2", "order_category": "process", "scheduled_release": dt.date(2026, 2, 9)},
        {"order_no": "O3", "order_category": "planned", "scheduled_start": dt.date(2026, 2, 16)}])
    late = dt.date(2026, 2, 23)
    mrp = table(spark, "mrp_elements", [
        element("R1", "WB", 100, finish_date=late), element("R1", "AR", -10, manufacturing_order="O1", finish_date=late),
        element("R1", "AR", -20, manufacturing_order="O2", finish_date=late),
        element("R1", "SB", -30, manufacturing_order="O3", finish_date=late),
        element("R1", "AR", -40, manufacturing_order="none", finish_date=late), element("R1", "SB", -1, finish_date=late),
        element("R1", "PA", 7, manufacturing_order="O3", rescheduled_date=dt.date(2026, 2, 2), finish_date=late),
        element("H1", "WB", 90), element("R1", "PA", 90, finish_date=dt.date(2028, 1, 3))])
    assert weekly(flows.sum_feed(flows.component_flow_rows(mrp, book, AS_OF))) == {
        ("R1", 202602, "KG"): (100, 0, 0, 100), ("R1", 202606, "KG"): (0, -10, 7, -3), ("R1", 202607, "KG"): (0, -20, 0, -20),
        ("R1", 202608, "KG"): (0, -30, 0, -30), ("R1", 202609, "KG"): (0, -41, 0, -41)}


def planned(material, kind, start, end=None, available=None, year=2026, location="PL01", source="DC01"):
    return {"material": material, "receipt_type": kind, "start_date": start, "end_date": end, "available_at": available,
            "calendar_year": year, "location": location, "source_location": source, "quantity": 5, "uom": "EA"}


PAST, WEEK_6, WEEK_7 = dt.date(2025, 12, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 9)  # PAST lies in week 49


def test_inbound_plan_flows(spark):
    plan = table(spark, "plan_receipts", [
        planned("F1", "BI", PAST), planned("F2", "AU", PAST, available=dt.datetime(2026, 2, 2, 23)),
        planned("F3", "AU", WEEK_7, available=dt.datetime(2026, 2, 2)), planned("F4", "AA", WEEK_7),
        planned("F5", "AA", WEEK_7, available=dt.datetime(2025, 11, 3)), planned("F6", "EQ", WEEK_6, end=WEEK_7),
        planned("F7", "ZS", PAST), planned("F8", "??", WEEK_6), planned("F9", "BI", WEEK_6, year=2028),
        planned("F9", "BI", WEEK_6, location="DC01"), planned("F9", "BI", WEEK_6, location=None), planned("R1", "BI", WEEK_6)])
    need, supply, nothing = (0, -5, 0, -5), (0, 0, 5, 5), (0, 0, 0, 0)
    assert weekly(flows.sum_feed(flows.inbound_plan_rows(plan, AS_OF))) == {
        ("F1", 202602, "EA"): need, ("F2", 202606, "EA"): need, ("F3", 202607, "EA"): need, ("F4", 202607, "EA"): supply,
        ("F5", 202602, "EA"): supply, ("F6", 202607, "EA"): need, ("F7", 202549, "EA"): supply, ("F8", 202606, "EA"): nothing}


def test_outbound_plan_flows(spark):
    ship = lambda material, kind, start, location="DC01", source="PL01": planned(material, kind, start, location=location, source=source)
    plan = table(spark, "plan_receipts", [
        ship("F1", "ED", PAST), ship("F1", "ED", PAST), ship("F2", "EF", WEEK_6, None), ship("F3", "ET", PAST),
        ship("F4", "SR", PAST), ship("F5", "ED", WEEK_6, "PL01"), ship("F5", "ED", WEEK_6, source="DC02")])
    assert weekly(flows.sum_feed(flows.outbound_plan_rows(plan, AS_OF))) == {
        ("F1", 202602, "EA"): (0, -10, 0, -10), ("F2", 202606, "EA"): (0, 0, 5, 5), ("F3", 202549, "EA"): (0, 0, 5, 5),
        ("F4", 202602, "EA"): (0, 0, 0, 0)}


def test_ledger_sums_all_feeds_across_units_and_keeps_moving_materials(spark):
    mrp = table(spark, "mrp_elements", [
        element("F1", "WB", 10, "KG"), element("F1", "LA", 6, None, finish_date=AS_OF), element("F1", "LA", 1, finish_date=PAST),
        element("R1", "PA", 3, finish_date=WEEK_6), element("R1", "PA", -3, finish_date=WEEK_6), element("H1", "LA", 2),
        element("R2", "WB", 0), element("R3", "PA", 8, finish_date=dt.date(2027, 7, 5))])  # 78 weeks on
    plan = table(spark, "plan_receipts", [planned("F1", "BI", AS_OF), planned("F1", "ED", AS_OF, location=None, source="PL01")])
    ledger = flows.weekly_flow_ledger(flows.feed_rows(mrp, table(spark, "production_orders", []), plan, AS_OF))
    kept = {("F1", 202602, "EA"): (10, -10, 6, 6), ("R1", 202606, "KG"): (0, -3, 3, 0)}
    assert weekly(ledger) == kept | {
        ("F1", 202549, "KG"): (0, 0, 1, 1), ("H1", None, "KG"): (0, 0, 2, 2), ("R2", 202602, "KG"): (0, 0, 0, 0),
        ("R3", 202727, "KG"): (0, 0, 8, 8)}
    assert weekly(projection.active_horizon(ledger, AS_OF)) == kept


def test_top_level_volumes(spark):
    plan = lambda kind, material, volume, lot=None: {
        "plan_kind": kind, "year": 2026, "material": material, "volume": volume, "lot_size": lot, "explode": "Y"}
    plans = table(spark, "volume_plans", [
        plan("pack", " f 1\t", 10, 5), plan("pack", "F1", 10), plan("semi", "h1 ", -2, 5), plan("semi", "h1 ", -2, 5),
        plan("stock_build", "H2", 3, 5), plan("pack", "F1", 0, 5), plan("semi", "H1", None, 5), plan("long_range", "F1", 9, 5)])
    plants = table(spark, "material_plants", [
        {"material": "H1", "plant": "PL01", "lot_size": 300}, {"material": "H1", "plant": "PL01", "lot_size": 300},
        {"material": "F1", "plant": "PL01", "lot_size": 70}, {"material": "H2", "plant": "PL02", "lot_size": 80}])
    found = Counter((r.plan_kind, r.material, r.volume, r.lot_size) for r in bom.top_level_volumes(plans, plants).collect())
    assert found == {("pack", "F1", 10, 5): 1, ("pack", "F1", 10, None): 1, ("semi", "H1", -2, 300): 2, ("stock_build", "H2", 3, None): 1}


def test_capacity_reports_side_by_side(spark):
    columns = "material string, resource string, mach_hours double, lab_hours double, unique_volume_plac double"
    plan = spark.createDataFrame([("F1", "L1", 1.0, 2.0, 10.0), ("F1", "L1", 2.0, None, 0.0), ("F2", None, 5.0, 5.0, 5.0)], columns)
    finance = spark.createDataFrame([("F1", "L1", 7.0, 1.0, 10.0), ("F3", "L1", 4.0, None, None)], columns)
    found = {(r[0], r[1]): tuple(r[2:]) for r in capacity.capacity_reconciliation(plan, finance).collect()}
    assert found == {("F1", "L1"): ("both", 3, 7, 4, 2, 1, -1, 10, 10, 0), ("F2", None): ("plan", 5, 0, -5, 5, 0, -5, 5, 0, -5),
                     ("F3", "L1"): ("finance", 0, 4, 4, 0, 0, 0, 0, 0, 0)}


def test_products_missing_from_the_formulation_model(spark):
    model = spark.createDataFrame([("PC", "F1", "A", 3), ("PC", "F2", "B", 4), ("PC", "F3", None, 5), ("PC", "F3", None, 6)],
                                  "profit_centre string, material string, label string, batches long")
    occupancy = spark.createDataFrame([("PC", "F1", "A", 2, 1.5), ("PC", "F1", "A", 1, 1.5), ("PC", "F2", "B", 4, None), ("PC", "F3", None, 5, None)],
                                      "profit_centre string, material string, label string, allocated_batches long, fixed_hours double")
    found = {tuple(r) for r in formulation.model_coverage(model, occupancy).collect()}
    assert found == {("volumes", None, None, None, 4, 18), ("labelled", None, None, None, 2, 7), ("routed", None, None, None, 2, 3),
                     ("missing", "PC", "F3", "no_label", None, None), ("missing", "PC", "F2", "no_routing", None, None)}
