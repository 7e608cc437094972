"""What a shortage stops, on small bills of materials."""

from supplyplan.operators import shortage

ITEMS = "material string, year_week int, demand decimal(38,4), projected decimal(38,4)"


def _impact(spark, items, uses):
    from decimal import Decimal
    rows = spark.createDataFrame([(m, w, Decimal(d), Decimal(p)) for m, w, d, p in items], ITEMS)
    bom = spark.createDataFrame(uses, "material string, component string")
    return sorted([(r.material, r.first_week, int(r.lowest_projected), r.packed_good, r.bom_steps,
                    None if r.demand_at_risk is None else int(r.demand_at_risk))
                   for r in shortage.shortage_impact(rows, bom).collect()], key=str)


def test_shortest_way_up_and_demand_from_the_first_short_week(spark):
    items = [("R1", 202601, 0, 5), ("R1", 202602, -9, -4), ("R1", 202603, 0, -7),
             ("F1", 202601, -1, 90), ("F1", 202602, -2, 80), ("F1", 202603, -3, 70)]
    uses = [("F1", "H1"), ("H1", "R1"), ("F1", "R1"), ("F1", "R1"), ("F2", "H1")]
    assert _impact(spark, items, uses) == [("R1", 202602, -7, "F1", 1, 5), ("R1", 202602, -7, "F2", 2, 0)]


def test_short_packed_goods_unused_materials_and_cycles(spark):
    items = [("F1", 202601, -6, -6), ("P9", 202601, 0, -1), ("R2", 202601, 0, -2)]
    uses = [("H1", "R2"), ("H2", "H1"), ("H1", "H2"), ("F1", "H2"), (None, "P9"), ("F3", None)]
    assert _impact(spark, items, uses) == [("F1", 202601, -6, "F1", 0, 6), ("P9", 202601, -1, None, None, None),
                                           ("R2", 202601, -2, "F1", 3, 6)]


def test_nothing_short(spark):
    assert _impact(spark, [("F1", 202601, -6, 6)], [("F1", "H1")]) == []
