"""Pegging, stock in line and reversals, against plain queues and stacks. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from supplyplan.operators import matching

LEDGER = "material string, year_week int, stock decimal(18,4), demand decimal(18,4), receipts decimal(18,4)"


def pegged(spark, rows):
    found = matching.supply_pegging(spark.createDataFrame(rows, LEDGER)).collect()
    return sorted(((r.material, r.need_week, r.supply_week, r.quantity, r.weeks_late) for r in found), key=str)


def test_supply_covers_need_in_order(spark):
    rows = [("A", 202602, Decimal(100), Decimal(-80), None), ("A", 202603, None, Decimal(-50), Decimal(0)),
            ("A", 202605, Decimal(0), None, Decimal(40)), ("B", 202553, Decimal(-5), Decimal(3), Decimal(2)),
            ("C", 202552, None, Decimal(-4), None), ("C", 202602, None, None, Decimal(3)), ("D", 202602, None, None, None)]
    want = [("A", 202602, 202602, Decimal(80), 0), ("A", 202603, 202602, Decimal(20), 0), ("A", 202603, 202605, Decimal(30), 2),
            ("A", None, 202605, Decimal(10), None), ("C", 202552, 202602, Decimal(3), 2), ("C", 202552, None, Decimal(1), None)]
    assert pegged(spark, rows) == sorted(((m, n, s, q.quantize(Decimal("0.0001")), late) for m, n, s, q, late in want), key=str)


def first_in_first_out(rows):
    supply, need, out = defaultdict(list), defaultdict(list), []
    for material, week, stock, demand, receipts in sorted(rows):
        for side, amount in ((supply, stock + receipts), (need, -demand)):
            if amount > 0:
                side[material].append([week, amount])
    for material in supply.keys() | need.keys():
        has, wants = supply[material], need[material]
        while has or wants:
            amount = min(side[0][1] for side in (has, wants) if side)
            out.append((material, wants[0][0] if wants else None, has[0][0] if has else None, amount))
            for side in (has, wants):
                if side:
                    side[0][1] -= amount
                    if not side[0][1]:
                        side.pop(0)
    return sorted(out, key=str)


def test_pegging_matches_queues(spark):
    draw = random.Random(3)
    rows = [(f"M{m}", 202601 + week, *[Decimal(draw.choice([0, 0, 5, 12, 40])) * sign for sign in (1, -1, 1)])
            for m in range(40) for week in range(20)]
    assert [row[:4] for row in pegged(spark, rows)] == [
        (m, n, s, q.quantize(Decimal("0.0001"))) for m, n, s, q in first_in_first_out(rows)]


def movements(spark, rows):
    day = dt.date(2026, 1, 1)
    return spark.createDataFrame(
        [(at, "PL01", "F1", order, None, kind, day + dt.timedelta(days=at // 3), Decimal(amount) if amount is not None else None,
          dt.datetime(2026, 1, 1)) for at, (order, kind, amount) in enumerate(rows, 1)],
        "movement_id long, plant string, material string, order_no string, batch string, movement_type string, "
        "posting_date date, quantity decimal(18,4), entered_at timestamp_ntz")


def stacked(rows):
    stacks, out = defaultdict(list), []
    for at, (order, kind, amount) in enumerate(rows, 1):
        if amount is None or amount <= 0:
            continue
        if kind == "101":
            stacks[order].append([at, amount])
            continue
        while amount and stacks[order]:
            taken = min(amount, stacks[order][-1][1])
            out.append((stacks[order][-1][0], at, taken))
            amount -= taken
            stacks[order][-1][1] -= taken
            if not stacks[order][-1][1]:
                stacks[order].pop()
        if amount:
            out.append((None, at, amount))
    return sorted(out + [(at, None, amount) for stack in stacks.values() for at, amount in stack], key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_reversals_match_a_stack(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.choice(["1", "2", "3", None]), draw.choice(["101", "101", "102"]), draw.choice([None, -3, 0, 1, 2, 7, 30]))
            for _ in range(400)]
    rows += [("deep", kind, 5) for kind in ["101"] * 30 + ["102"] * 20 + ["101"] * 10 + ["102"] * 25]
    found = matching.receipt_reversals(movements(spark, rows)).collect()
    assert sorted(((r.receipt_id, r.reversal_id, int(r.quantity)) for r in found), key=str) == stacked(rows)
    assert all((r.receipt_id is None) == (r.receipt_date is None) for r in found)


def test_last_receipt_is_cancelled_first(spark):
    found = matching.receipt_reversals(movements(spark, [("1", "101", 100), ("1", "101", 50), ("1", "102", 70)])).collect()
    assert {(r.receipt_id, r.reversal_id, int(r.quantity)) for r in found} == {(2, 3, 50), (1, 3, 20), (1, None, 80)}


def test_orders_take_stock_in_line(spark):
    day = dt.date(2026, 1, 5)
    draw = random.Random(5)
    dates = [None, *[day + dt.timedelta(days=n) for n in range(4)]]
    orders = [(f"{n:03}", draw.choice("AB"), draw.choice(dates), draw.choice([10, 25])) for n in range(80)]
    bom = [("A", "X", 1, 2, None, None), ("A", "X", 1, 2, None, None), ("A", "Y", 0, 3, "X", 50), ("B", "X", 10, 5, None, 10),
           ("B", "Z", 0, 5, None, None), ("B", "W", 1, None, "X", None), ("A", "V", 1, 1, None, None)]
    stock = {"X": 900.0, "Y": 1000.0, "V": -3.0}
    found = matching.clear_to_build(
        spark.createDataFrame(orders, "order_no string, material string, start_date date, quantity int"),
        spark.createDataFrame(bom, "material string, component string, base_quantity int, quantity int, fixed_indicator string, scrap_pct int"),
        spark.createDataFrame(list(stock.items()), "component string, on_hand double")).collect()
    per_unit = {"A": {"X": 4.0, "V": 1.0}, "B": {"X": 0.55}}
    want = {}
    for number, material, start, quantity in sorted(orders, key=lambda order: (order[2] is None, order[2] or day, order[0])):
        needs = {part: size * quantity for part, size in per_unit[material].items()} | ({"Y": 3.0} if material == "A" else {})
        rows = {}
        for part, required in needs.items():
            covered = min(required, max(stock[part], 0))
            stock[part] -= covered
            rows[number, part] = (round(required, 6), round(covered, 6), round(required - covered, 6))
        want |= {key: (*row, all(abs(short) < 1e-9 for _, _, short in rows.values())) for key, row in rows.items()}
    got = {(r.order_no, r.component): (r.required, r.covered, r.short, r.ready) for r in found}
    assert len(found) == len(got) and got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], abs=2e-6) for key in want)
    assert {row[3] for row in want.values()} == {True, False}
