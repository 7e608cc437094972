"""Formulation capacity on small hand-built rows: batches, shares, allocation, hours and links."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from supplyplan.operators import formulation as form
from supplyplan.sources.tables import SCHEMAS


def _plans(spark, rows):
    return spark.createDataFrame(
        [("long_range", year, scen, mat, "desc", decimal.Decimal(str(vol)), decimal.Decimal(str(lot)), yld, "Y",
          "L1", "PC1") for year, scen, mat, vol, lot, yld in rows], SCHEMAS["volume_plans"])


def test_batches_round_away_from_zero_per_scenario(spark):
    plans = _plans(spark, [(2026, "BASE", "F1", 50, 20000, 90.0), (2026, "DOWNSIDE", "F1", -50, 20000, 90.0),
                           (2025, "BASE", "F1", 50, 20000, 90.0), (2026, "BASE", "F2", 50, 100, 90.0),
                           (2026, "BASE", "F3", 50, 20000, None)])
    got = sorted((r.scenario, r.batches) for r in form.batches_from_volume(plans, dt.date(2026, 1, 5)).collect())
    assert got == [("BASE", 3), ("DOWNSIDE", -3)]


def test_share_matrix_skips_validated_and_blank_cells_and_snaps(spark):
    matrix = spark.createDataFrame([("L1", "0.29", "V", None), ("L2", "0", "1", "-0.5")],
                                   "label string, B1 string, B2 string, B3 string")
    got = sorted((r.label, r.booth, round(r.pct, 9)) for r in form.allocation_shares(matrix).collect())
    assert got == [("L1", "B1", 29), ("L2", "B2", 100)]


def test_allocation_rounds_up_per_booth_and_hours_follow_routing(spark):
    model = spark.createDataFrame([("F1", "L1", 3, 0.05), ("F1", "L1", -3, -0.05), ("F2", "NONE", 4, 1.2)],
                                  "material string, label string, batches long, volume_k double")
    shares = spark.createDataFrame([("L1", "B1", 50)], "label string, booth string, pct int")
    allocated = form.allocate_batches(model, shares)
    got = sorted((r.label, r.booth, r.allocated_batches) for r in allocated.collect())
    assert got == [("L1", "B1", -1), ("L1", "B1", 2), ("NONE", None, 0)]
    routing = spark.createDataFrame([("L1", 10.0, 0.01, 200.0)],
                                    "label string, fixed_hours double, variable_hours double, weighed_lot double")
    erp = spark.createDataFrame([("F1", 2.0)], "material string, mach_su double")
    capacity = spark.createDataFrame([("B1", 8000.0)], "booth string, hours_per_year double")
    occ = {r.allocated_batches: r for r in form.booth_occupancy(allocated, routing, erp, capacity).collect()}
    assert occ[2].hours == pytest.approx(24.0) and occ[2].occupancy_pct == pytest.approx(0.3)
    assert occ[2].erp_hours == pytest.approx(4.0)


def test_weighing_blank_steps_take_the_column_mean(spark):
    model = spark.createDataFrame([(2026, "BASE", "PC1", "F1", "L1", 2), (2026, "BASE", "PC1", "F2", "L2", 1)],
                                  "year int, scenario string, profit_centre string, material string, label string, "
                                  "batches long")
    weigh = spark.createDataFrame([("L1", 1.0, 4.0), ("L2", None, 2.0), ("L3", 3.0, None)],
                                  "label string, s1 double, total_hours double")
    got = {r.label: (r.hours_s1, r.hours_weighing) for r in form.weighing_hours(model, weigh, ["s1"]).collect()}
    assert got == {"L1": (2.0, 8.0), "L2": (2.0, 2.0)}


def test_fill_to_bulk_keeps_top_fills_and_two_hops(spark):
    lines = spark.createDataFrame(
        [("H1", "fill", "H2", "bulk", "KG", None, None, None, None),
         ("H1", "fill", "H2", "bulk", "KG", None, None, None, None),
         ("H2", "bulk", "H3", "comp", "GM", None, None, None, None),
         ("H4", "fill2", "H5", "bulk2", "KG", None, None, None, None),
         ("H6", "fill3", "H7", "liquid", "L", None, None, None, None),
         ("F1", "pack", "H1", "fill", "KG", None, None, None, None)],
        SCHEMAS["bom_lines"])
    got = sorted(tuple(r) for r in form.fill_to_bulk(lines).collect())
    assert got == [("H1", "H2", "H3"), ("H4", "H5", None)]


def test_first_item_per_product_and_label_has_the_smallest_description(spark):
    model = spark.createDataFrame(
        [("P1", "F3", "GRAN"), ("P1", "F2", "GRAN"), ("P1", "F1", "GRAN"), ("P1", "F1", "GRAN"),
         ("P1", "F4", "MIX"), (None, "F5", "GRAN"), ("P2", "F6", None)],
        "product string, material string, label string")
    descriptions = spark.createDataFrame([("F1", "TABLET"), ("F2", "DROPS"), ("F3", "DROPS"), ("F4", None)],
                                         "material string, description string")
    form_routing = spark.createDataFrame([("GRAN", 1.5, 0.25, 100.0), ("MIX", 2.0, 0.5, 50.0)],
                                         "label string, fixed_hours double, variable_hours double, weighed_lot double")
    erp = spark.createDataFrame([("F2", 3.0, 1.0), ("F2", 4.0, 0.5)], "material string, mach_su double, lab_su double")
    got = sorted((tuple(r) for r in form.product_routing_map(model, descriptions, form_routing, erp).collect()),
                 key=repr)
    assert got == sorted([
        ("P1", "GRAN", "F2", "DROPS", 1.5, 0.25, 100.0, 4.0, 1.0),
        ("P1", "MIX", "F4", None, 2.0, 0.5, 50.0, None, None),
        (None, "GRAN", "F5", None, 1.5, 0.25, 100.0, None, None),
    ], key=repr)


def test_process_label_is_the_first_formulation_operation(spark):
    names = [f.name for f in SCHEMAS["routing_ops"].fields]

    def op(**values):
        return tuple(values.get(n) for n in names)

    ops = spark.createDataFrame([
        op(material="H1", recipe="R2", operation_no="0010", department="FORM", sub_department="MIX"),
        op(material="H1", recipe="R1", operation_no="0010", department="FORM", sub_department="GRAN"),
        op(material="H1", recipe="R1", operation_no="0005", department="PACK", sub_department="LINE"),
        op(material="H2", recipe="R1", operation_no="0020", department="FORM", sub_department=None),
        op(material="H2", recipe="R1", operation_no="0030", department="FORM", sub_department="COAT"),
    ], SCHEMAS["routing_ops"])
    got = sorted(tuple(r) for r in form.process_labels(ops).collect())
    assert got == [("H1", "GRAN"), ("H2", "COAT")]


def test_chart_tables_hold_details_and_totals_per_scenario_and_booth(spark):
    occupancy = spark.createDataFrame(
        [("BASE", "B1", 2026, "GRAN", 10.0, 3, 5), ("BASE", "B1", 2027, "GRAN", 5.0, 2, 4),
         ("BASE", "B1", 2026, "MIX", 20.0, 4, 1), ("BASE", "B2", 2026, "MIX", 1.0, 1, 1),
         (None, "B1", 2026, "GRAN", 7.0, 1, 1), ("BASE", None, 2026, "GRAN", 99.0, 9, 9)],
        "scenario string, booth string, year int, label string, occupancy_pct double, "
        "allocated_batches long, volume_up long")
    got = {(r.scenario, r.booth, r.label, r.year): (r.occupancy_pct, r.batches, r.volume, r.label_rank)
           for r in form.occupancy_summary(occupancy).collect()}
    assert got[("BASE", "B1", "GRAN", 2026)] == (10.0, 3, 5, 2)
    assert got[("BASE", "B1", "GRAN", None)] == (15.0, 5, 9, 2)
    assert got[("BASE", "B1", "MIX", None)] == (20.0, 4, 1, 1)
    assert got[("BASE", "B1", None, 2026)] == (30.0, 7, 6, None)
    assert got[("BASE", "B1", None, None)] == (35.0, 9, 10, None)
    assert got[(None, "B1", "GRAN", None)] == (7.0, 1, 1, 1)
    assert got[("BASE", "B2", None, None)] == (1.0, 1, 1, None)
    assert not any(key[1] is None for key in got)
    assert len(got) == 5 + 4 + 4 + 3


def test_wide_chart_table_holds_the_long_form_numbers(spark):
    occupancy = spark.createDataFrame(
        [("BASE", "B1", 2026, "GRAN", 10.0, 3, 5), ("BASE", "B1", 2027, "GRAN", 5.0, 2, 4),
         ("BASE", "B1", 2026, "MIX", 20.0, 4, 1), (None, "B1", 2026, "GRAN", 7.0, 1, 1)],
        "scenario string, booth string, year int, label string, occupancy_pct double, "
        "allocated_batches long, volume_up long")
    summary = form.occupancy_summary(occupancy)
    wide = form.occupancy_crosstab(summary, "batches", labels=["MIX", "GRAN", "COAT"])
    assert wide.columns == ["scenario", "booth", "year", "MIX", "GRAN", "COAT", "total"]
    got = {(r.scenario, r.booth, r.year): (r.MIX, r.GRAN, r.COAT, r.total) for r in wide.collect()}
    assert got == {
        ("BASE", "B1", 2026): (4, 3, 0, 7), ("BASE", "B1", 2027): (0, 2, 0, 2), ("BASE", "B1", None): (4, 5, 0, 9),
        (None, "B1", 2026): (0, 1, 0, 1), (None, "B1", None): (0, 1, 0, 1),
    }
    found = form.occupancy_crosstab(summary, "occupancy_pct")
    assert found.columns == ["scenario", "booth", "year", "GRAN", "MIX", "total"]
    totals = {(r.scenario, r.year): r.occupancy_pct for r in summary.filter("label is null").collect()}
    assert {(r.scenario, r.year): r.total for r in found.collect()} == totals


def test_wide_chart_table_takes_thousands_of_labels(spark):
    summary = spark.range(4000).select(F.lit("BASE").alias("scenario"), F.lit("B1").alias("booth"), F.lit(2026).alias("year"),
                                       F.format_string("L`%04d", "id").alias("label"), F.col("id").alias("batches"))
    wide = form.occupancy_crosstab(summary, "batches")
    assert wide.columns == ["scenario", "booth", "year", *[f"L`{n:04}" for n in range(4000)], "total"]
    assert tuple(wide.first()) == ("BASE", "B1", 2026, *range(4000), 3999 * 2000)


def test_erp_setups_reach_the_packed_good_through_its_bulk(spark):
    bom = spark.createDataFrame([("F1", "H1"), (" f1", "H1"), ("F1", "H2"), ("F1", "P1"), ("F2", "H3"), ("H1", "H2")],
                                "material string, component string")
    operations = spark.createDataFrame(
        [("H1", "FORM", 2.0, 3.0), ("H1", "FORM", 2.0, 3.0), ("H2", "FORM", 4.0, 1.5), ("H2", "FORM", 9.0, 1.0), ("H2", "PACK", 9.0, 9.0),
         ("H3", "FORM", None, 5.0), ("P1", "FORM", 9.0, 9.0)], "material string, department string, mach_su double, lab_su double")
    setups = form.packed_good_setups(bom, operations)
    assert {tuple(r) for r in setups.collect()} == {("F1", 8.0, 7.5), ("H1", 4.0, 1.5)}
    lines = spark.createDataFrame(
        [("B1", 2026, "PC1", "f1 ", "L", 10), ("B1", 2026, "PC1", "F2", "L", 5), ("B1", 2026, None, "F1", None, 2), (None, 2026, "PC1", "F1", "L", 0)],
        "booth string, year int, profit_centre string, material string, label string, allocated_batches long")
    hours = spark.createDataFrame([("L", 1.0, 1.0, 3.0)], "label string, fixed_hours double, variable_hours double, weighed_lot double")
    occupancy = form.booth_occupancy(lines, hours, setups, spark.createDataFrame([("B1", 400.0)], "booth string, hours_per_year double"))
    assert {tuple(r) for r in form.occupancy_by_profit_centre(occupancy).collect()} == {
        ("B1", 2026, "PC1", 15, 15.0, 20.0, 5.0), ("B1", 2026, None, 2, 0.0, 4.0, 4.0)}
