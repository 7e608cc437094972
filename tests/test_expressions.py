"""Property tests of expressions and core operators against plain Python.

Each example is a whole list of values checked in one Spark job, so many
values are tried cheaply. The Python side states the rule directly:
half-even rounding of the scaled double (as NumPy rounds), a ceiling after
snapping float noise, decimal text rounded half away from zero with a
decimal comma, ISO week keys from ``date.isocalendar``, rule lists
where the first (or last) true rule wins and a null input matches nothing,
order splits whose rows are numbered 1..n and add up to the volume, and the
zero-filled weekly grid with its running balance against a Python ledger.
"""

import datetime as dt
import decimal
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplyplan.functions import exprs

DOUBLES = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
# Values with few decimals, where ties and float noise actually occur.
SHORT = st.builds(lambda n, d: n / 10 ** d, st.integers(-10 ** 9, 10 ** 9), st.integers(0, 4))
VALUES = st.lists(st.one_of(DOUBLES, SHORT), min_size=1, max_size=200)


def _column(spark, values, dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")


@settings(max_examples=8, deadline=None)
@given(values=VALUES, decimals=st.integers(0, 3))
def test_half_even_rounds_the_scaled_double_like_numpy(spark, values, decimals):
    got = _column(spark, values).select("i", exprs.half_even(F.col("x"), decimals).alias("r")).collect()
    for row in got:
        assert row.r == float(np.round(values[row.i], decimals))


@settings(max_examples=8, deadline=None)
@given(values=VALUES)
def test_ceilings_ignore_float_noise_and_round_away_from_zero(spark, values):
    got = _column(spark, values).select(
        "i", exprs.snapped_ceil(F.col("x")).alias("c"), exprs.away_from_zero(F.col("x")).alias("a")).collect()
    for row in got:
        snapped = float(np.round(values[row.i], 6))
        assert row.c == math.ceil(snapped)
        assert row.a == int(math.copysign(math.ceil(abs(snapped)), snapped))


DECIMALS = st.decimals(min_value=-10 ** 12, max_value=10 ** 12, places=8, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.one_of(DECIMALS, st.none()), min_size=1, max_size=200))
def test_decimal_comma_text_rounds_half_away_from_zero(spark, values):
    got = _column(spark, values, "decimal(38,8)").select("i", exprs.decimal_comma(F.col("x")).alias("t")).collect()
    for row in got:
        v = values[row.i]
        if v is None:
            assert row.t is None
            continue
        expected = v.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        text = format(expected, "f").replace(".", ",")
        assert row.t == ("0,00" if text == "-0,00" else text)


@settings(max_examples=5, deadline=None)
@given(days=st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2100, 12, 31)),
                     min_size=1, max_size=200))
def test_iso_week_keys_follow_the_iso_calendar(spark, days):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date")
    for row in df.select("i", exprs.iso_year_week(F.col("d")).alias("k")).collect():
        year, week, _ = days[row.i].isocalendar()
        assert row.k == year * 100 + week == exprs.iso_year_week_of(days[row.i])


def test_ties_and_noise_cases():
    # Known cases: a tie rounds to even on the scaled double, and 1.1 * 100 is not above 110.
    assert float(np.round(2.5)) == 2.0 and float(np.round(0.125, 2)) == 0.12
    assert math.ceil(float(np.round(1.1 * 100, 6))) == 110


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.integers(0, 9))),
                     min_size=1, max_size=100),
       thresholds=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 9)), min_size=0, max_size=6),
       mode=st.sampled_from(["first", "last"]))
def test_rule_lists_pick_the_first_or_last_true_rule_and_nulls_never_match(spark, rows, thresholds, mode):
    from supplyplan.functions.rules import Rule, match_rules
    rules = [Rule(F.col(c) >= t, f"r{i}") for i, (c, t) in enumerate(thresholds)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a int, b int")
    got = {r.i: r.label for r in df.select("i", match_rules(rules, "none", mode).alias("label")).collect()}
    for i, (a, b) in enumerate(rows):
        values = {"a": a, "b": b}
        hits = [f"r{k}" for k, (c, t) in enumerate(thresholds) if values[c] is not None and values[c] >= t]
        expected = (hits[0] if mode == "first" else hits[-1]) if hits else "none"
        assert got[i] == expected


@settings(max_examples=6, deadline=None)
@given(counts=st.lists(st.one_of(st.none(), st.integers(-20, 2500).map(lambda n: n / 10)), min_size=1, max_size=40),
       lot=st.integers(1, 5000))
def test_order_split_rows_are_contiguous_and_add_up(spark, counts, lot):
    from supplyplan.operators import bom
    rows = [(f"M{i}", "d", "Y", False, 1.0, k, None if k is None else lot * k, decimal.Decimal(lot))
            for i, k in enumerate(counts)]
    df = spark.createDataFrame(rows, "material string, description string, explode string, is_leaf boolean, volume double, "
                                     "orders double, lot_sized_volume double, lot_size decimal(18,4)")
    orders, rejects = bom.split_orders(df)
    split = {}
    for r in orders.collect():
        split.setdefault(r.material, []).append((r.seq, r.order_qty))
    rejected = {r.material for r in rejects.collect()}
    for material, _, _, _, _, k, total, _ in rows:
        if k is None or k <= 0:
            assert material in rejected and material not in split
            continue
        assert material not in rejected
        got = sorted(split[material])
        whole, fraction = math.floor(k), round(k - math.floor(k), 6)
        assert [s for s, _ in got] == list(range(1, whole + (1 if fraction > 0 else 0) + 1))
        assert math.isclose(sum(q for _, q in got), total, rel_tol=1e-9)


@settings(max_examples=5, deadline=None)
@given(cells=st.dictionaries(st.tuples(st.sampled_from(["A", "B", "C", "D"]), st.integers(0, 11)),
                             st.integers(-50, 50), min_size=1, max_size=30))
def test_zero_filled_grid_and_running_balance_match_a_python_ledger(spark, cells):
    from supplyplan.operators import projection
    weeks = projection.horizon_weeks(dt.date(2026, 1, 5), 12)
    ledger = spark.createDataFrame(
        [(m, weeks[w], "EA", decimal.Decimal(0), decimal.Decimal(min(q, 0)), decimal.Decimal(max(q, 0)),
          decimal.Decimal(q)) for (m, w), q in cells.items()],
        "material string, year_week int, uom string, stock decimal(18,4), demand decimal(18,4), "
        "receipts decimal(18,4), quantity decimal(18,4)")
    dense = projection.densify_weeks(ledger, weeks)
    enriched = dense.select("*", F.lit(None).cast("decimal(18,4)").alias("unit_price"),
                            F.lit(10.0).alias("max_per_pallet"), F.lit(None).cast("double").alias("median_per_pallet"))
    got = {(r.material, r.year_week): float(r.projected) for r in projection.project_inventory(enriched).collect()}

    observed = sorted({weeks[w] for _, w in cells})
    expected = {}
    for material in sorted({m for m, _ in cells}):
        balance = 0
        for week in observed:
            balance += next((q for (m, w), q in cells.items() if m == material and weeks[w] == week), 0)
            expected[(material, week)] = float(balance)
    assert got == expected
