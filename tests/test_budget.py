"""Volume budget: lot sizing, explosion, hours and order split on small hand-built rows."""

import pytest
from pyspark.sql import types as T

from supplyplan.operators import bom, capacity, master
from supplyplan.sources.tables import SCHEMAS

TOP_SCHEMA = T.StructType([
    T.StructField("plan_kind", T.StringType()), T.StructField("material", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("volume", T.DecimalType(18, 4)),
    T.StructField("lot_size", T.DecimalType(18, 4)), T.StructField("explode", T.StringType()),
])
LOT_SCHEMA = T.StructType([T.StructField("material", T.StringType()),
                           T.StructField("plant_lot_size", T.DecimalType(18, 4))])


def _d(x):
    import decimal
    return None if x is None else decimal.Decimal(str(x))


def _top(spark, rows):
    return spark.createDataFrame([(k, m, desc, _d(v), _d(lot), e) for k, m, desc, v, lot, e in rows], TOP_SCHEMA)


def _bom(spark, rows):
    return spark.createDataFrame(
        [(p, None, c, cd, "KG", _d(base), _d(q), fixed, _d(scrap)) for p, c, cd, base, q, fixed, scrap in rows],
        SCHEMAS["bom_lines"])


def test_lot_size_orders_rounds_packed_half_even_and_bulk_to_tenths(spark):
    top = _top(spark, [("pack", "F1", "a", 250, 100, "Y"), ("pack", "F2", "b", 350, 100, "Y"),
                       ("pack", "F3", "c", 40, 100, "Y"), ("pack", "H1", "d", 231, 100, "Y"),
                       ("pack", "F4", "e", 10, 0, "Y"), ("pack", "F5", "f", 10, None, None)])
    got = {r.material: (r.orders, r.lot_sized_volume) for r in bom.lot_size_orders(top).collect()}
    assert got == {"F1": (2.0, 200.0), "F2": (4.0, 400.0), "F3": (0.0, 0.0), "H1": (2.4, 240.0),
                   "F4": (None, None), "F5": (None, None)}


def test_explosion_rounds_each_level_before_the_next(spark):
    top = _top(spark, [("pack", "F1", "packed", 250, 100, "Y"), ("pack", "F9", "kept out", 100, 100, "N")])
    lines = _bom(spark, [("F1", "H1", "bulk", 1, 2, None, None), ("F1", "P1", "pack", 1, 5, "X", None),
                         ("H1", "R1", "raw", 100, 10, None, 25), ("F9", "R9", "never", 1, 1, None, None)])
    lots = spark.createDataFrame([("H1", _d(300))], LOT_SCHEMA)
    rows = {(r.level, r.component): r for r in bom.explode_bom(top, lines, lots).collect()}
    assert set(rows) == {(1, "H1"), (1, "P1"), (2, "R1")}
    h1, p1, r1 = rows[(1, "H1")], rows[(1, "P1")], rows[(2, "R1")]
    assert (h1.requirement, h1.orders, h1.lot_sized_volume, h1.is_leaf) == (500.0, 1.7, 510.0, False)
    assert (p1.requirement, p1.is_leaf, p1.orders) == (10.0, True, None)
    assert r1.requirement == pytest.approx(63.75) and r1.is_leaf


def test_lines_of_a_large_parent_are_dealt_out_in_parts(spark, monkeypatch):
    top = _top(spark, [("pack", "F1", "packed", 250, 100, "Y"), ("pack", "F2", "packed", 10, 5, "Y")])
    rows = [("F1", f"P{n}", "pack", 1, n, "X" if n % 3 == 0 else None, None) for n in range(1, 60)]
    table = _bom(spark, [*rows, *rows[:5], ("F1", "H1", "bulk", 1, 2, None, None), ("F2", "H1", "bulk", 1, 1, None, None),
                         *[("H1", f"R{n}", "raw", 10, n, None, 5) for n in range(1, 9)]])
    lots = spark.createDataFrame([("H1", _d(300))], LOT_SCHEMA)
    explode = lambda: sorted(bom.explode_bom(top, table, lots).collect(), key=lambda r: (r.level, r.component))
    whole = explode()
    monkeypatch.setattr(bom, "LINES_PER_PART", 6)
    parts = {r.component: r.parts for r in bom.bom_parents(table).collect()}
    assert parts == {"F1": 11, "F2": 1, "H1": 2}
    lines = bom.lines_by_parent(table, bom.bom_parents(table))
    assert lines.count() == table.count() and lines.filter("material = 'F1'").select("part").distinct().count() > 5
    lines.unpersist()
    assert len(whole) == 68 and explode() == whole


def test_explosion_fails_past_max_depth_naming_open_materials(spark):
    top = _top(spark, [("pack", "H1", "loop", 10, 1, "Y")])
    lines = _bom(spark, [("H1", "H2", "x", 1, 1, None, None), ("H2", "H1", "y", 1, 1, None, None)])
    lots = spark.createDataFrame([("H1", _d(1)), ("H2", _d(1))], LOT_SCHEMA)
    with pytest.raises(bom.BomDepthExceeded) as err:
        bom.explode_bom(top, lines, lots, max_depth=3).collect()
    assert err.value.remaining == ["H2"]


def test_consolidation_sums_leaves_of_all_seed_rows(spark):
    top = _top(spark, [("pack", "F1", "a", 250, 100, "Y"), ("semi", "F2", "b", 100, 100, None)])
    lines = _bom(spark, [("F1", "R1", "raw", 1, 1, None, None), ("F2", "R1", "raw", 1, 2, None, None)])
    lots = spark.createDataFrame([("F1", _d(100)), ("F2", _d(100))], LOT_SCHEMA)
    levels = bom.explode_levels(top, lines, lots)
    dim = spark.createDataFrame([("F1", "FERT", "101")], "material string, material_type string, group_code string")
    got = {(r.material, r.explode, r.is_leaf): (r.volume, r.orders) for r in
           bom.consolidate_requirements(top, levels, lots, dim).collect()}
    assert got == {("F1", "Y", False): (250.0, 2.0), ("F2", None, False): (100.0, 1.0),
                   ("R1", "N", True): (450.0, None)}


def test_split_orders_adds_up_and_rejects_zero_counts(spark):
    rows = spark.createDataFrame(
        [("H1", "bulk", "Y", False, 240.0, 2.4, 240.0, _d(100)), ("F1", "none", "Y", False, 10.0, 0.0, 0.0, _d(100)),
         ("F2", "undefined", None, False, 10.0, None, None, None), ("R1", "leaf", "N", True, 5.0, None, None, None)],
        "material string, description string, explode string, is_leaf boolean, volume double, orders double, "
        "lot_sized_volume double, lot_size decimal(18,4)")
    orders, rejects = bom.split_orders(rows)
    got = sorted((r.seq, round(r.order_qty, 9)) for r in orders.collect())
    assert got == [(1, 100.0), (2, 100.0), (3, 40.0)]
    assert sorted((r.material, r.reason) for r in rejects.collect()) == [("F1", "zero_orders"),
                                                                         ("F2", "undefined_orders")]


def test_operation_hours_follow_batch_bound_rule(spark):
    ops = spark.createDataFrame(
        [("M", "R", "0010", "RES1", 800.0, 1000.0, 2.0, 1.0, 4.0, 1.0, 1.0, 8.0, None),
         ("M", "R", "0020", "RES2", 800.0, 5000.0, 2.0, 1.0, 4.0, 1.0, 1.0, 8.0, None),
         ("M", "R", "0040", "RES4", 800.0, None, 2.0, 1.0, 4.0, 1.0, 1.0, 8.0, None),
         ("M", "R", "0030", "RES3", 800.0, 5000.0, 2.0, 1.0, 4.0, 1.0, 1.0, 8.0, "X")],
        "material string, recipe string, operation_no string, resource string, header_base_qty double, "
        "operation_base_qty double, mach_su double, mach_cu double, mach_rt double, lab_su double, "
        "lab_cu double, lab_rt double, deletion_flag string")
    volumes = spark.createDataFrame([("M", 2500.0, _d(1000))],
                                    "material string, budget_volume double, plant_lot_size decimal(18,4)")
    got = {r.operation_no: (r.batches, r.mach_hours, r.lab_hours)
           for r in capacity.routing_hours(volumes, ops).collect()}
    assert got == {"0010": (3, 21.5, 31.0), "0020": (3, 21.0, 31.0), "0040": (3, None, 31.0)}


def test_volume_flag_is_that_of_the_materials_own_operations(spark):
    ops = spark.createDataFrame(
        [("A", "RES", "PACK", "FILL", "Line", "X", None), ("B", "RES", "PACK", "FILL", "Line", None, None),
         ("B", "RES", "ADMIN", "DESK", "Line", "X", "X")],
        "material string, resource string, department string, sub_department string, resource_desc string, "
        "volume_flag string, deletion_flag string")
    got = {r.material: (r.department, r.volume_flag) for r in capacity.resource_attributes(ops).collect()}
    assert got == {"A": ("PACK", "Y"), "B": ("PACK", "N")}


def test_packaging_volume_is_credited_to_one_resource(spark):
    rows = spark.createDataFrame(
        [("M", "desc", "PACK", "FILL", "RA", "Filling", "Y", 100.0),
         ("M", "desc", "PACK", "LABL", "RB", "Labeller", "Y", 100.0),
         ("M", "desc", "FORM", "MIXL", "RC", "Mixer", "Y", 100.0),
         ("M", "desc", "FORM", "MIXS", "RD", "Mixer", "N", 100.0),
         ("M", "desc", "ADMIN", "DESK", "RE", "Desk", "Y", 100.0)],
        "material string, description string, department string, sub_department string, resource string, "
        "resource_desc string, volume_flag string, volume_plac double")
    got = {r.resource: r.unique_volume_plac for r in capacity.count_volume_once(rows).collect()}
    assert got == {"RA": 100.0, "RB": 0.0, "RC": 100.0, "RD": 0.0, "RE": 0.0}


def test_split_of_a_huge_requirement_is_complete_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(bom, "ORDER_CHUNK", 7)
    rows = spark.createDataFrame([("H1", "bulk", "Y", False, 2505.0, 25.05, 2505.0, _d(100))],
                                 "material string, description string, explode string, is_leaf boolean, volume double, "
                                 "orders double, lot_sized_volume double, lot_size decimal(18,4)")
    orders, _ = bom.split_orders(rows)
    got = sorted((r.seq, r.order_qty) for r in orders.collect())
    assert [s for s, _ in got] == list(range(1, 27))
    assert sum(q for _, q in got) == pytest.approx(2505.0)
    assert got[-1][1] == pytest.approx(5.0)


def test_missing_group_names_come_from_the_same_code(spark):
    rows = spark.createDataFrame(
        [("A", "PL01", "101", "Vials"), ("B", "PL01", "101", None), ("C", "PL01", "102", None), ("D", "PL02", "102", "Bags")],
        "material string, plant string, group_code string, group_desc string")
    got = {r.material: r.group_desc for r in master.name_groups(rows, "PL01").collect()}
    assert got == {"A": "Vials", "B": "Vials", "C": None}
