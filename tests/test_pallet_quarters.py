"""Distinct pallets over many weeks from the sets kept with the history, and the stream that feeds it."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from supplyplan.plans import warehouse as jobs
from supplyplan.sources.tables import SCHEMAS
from supplyplan.streaming.history import stream_history

ATTRIBUTES = ("material string, master_desc string, material_type string, material_group string, profit_centre string, "
              "group_name string, purchasing_group string, market_code string, mrp_controller string, sourcing_flag string")


@pytest.fixture(scope="module")
def attributes(spark):
    rows = [(f"F{n}", None, None, None, f"PC{n}", [None, "Skin "][n % 2], None, None, None, None) for n in range(3)]
    return spark.createDataFrame(rows, ATTRIBUTES)


def weekly_lines():
    """Made-up lines of 30 weekly files: pallets stay for some weeks, some lines repeat and some have no licence."""
    draw, rows = random.Random(2), []
    for week in range(30):
        day = dt.date(2025, 1, 6) + dt.timedelta(weeks=week)
        for _ in range(40):
            licence = draw.choice([None, 32_768 * draw.randint(0, 2) + 5 * week + draw.randint(0, 60)])
            line = (f"wh/{week}.csv", dt.datetime(2025, 1, 1), day.strftime("%d.%m.%Y"), draw.choice(["W1", None]),
                    f"F{draw.randint(0, 3)}", None, None, None, None, licence, None)
            rows += [line] * draw.choice([1, 1, 2])
    return rows


def snapshots(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pallet_snapshots"])


def plain_quarters(rows):
    group, in_quarter, in_file = {"F0": "pc0", "F1": "skin ", "F2": "pc2"}, defaultdict(set), defaultdict(set)
    for path, _, date, house, item, *_, licence, _ in rows:
        key = ((int(date[3:5]) + 2) // 3, house, group.get(item), "Other", "Other")
        in_quarter[key] |= {licence} - {None}
        in_file[key, path] |= {licence} - {None}
    return {(*key, len(found), max(len(pallets) for (other, _), pallets in in_file.items() if other == key))
            for key, found in in_quarter.items()}


def test_quarters_from_several_runs(spark, attributes, tmp_path):
    rows = weekly_lines()
    for size in (400, 900, len(rows)):
        whole = {row[0] for row in rows[:size]} - {rows[min(size, len(rows) - 1)][0]} if size < len(rows) else None
        some = [row for row in rows if whole is None or row[0] in whole]
        jobs.append_history(snapshots(spark, some), attributes, str(tmp_path), 2025)
    assert {tuple(row) for row in jobs.read_pallets_per_quarter(spark, str(tmp_path)).collect()} == plain_quarters(rows)
    assert jobs.append_history(snapshots(spark, rows), attributes, str(tmp_path), 2025) == 0


def test_stream_counts_files_that_arrive_in_parts(spark, attributes, tmp_path):
    rows, out = weekly_lines(), str(tmp_path / "out")
    run = lambda: stream_history(spark, str(tmp_path / "in"), out, str(tmp_path / "checkpoint"), attributes, 2025,
                                 file_glob="*.parquet", max_files_per_trigger=1)
    for start in range(0, len(rows), 700):
        snapshots(spark, rows[start:start + 700]).coalesce(2).write.mode("append").parquet(str(tmp_path / "in"))
        found = run()
    batch = str(tmp_path / "batch")
    jobs.append_history(snapshots(spark, rows), attributes, batch, 2025)
    want = {tuple(row) for row in jobs.read_history(spark, batch).collect()}
    assert {tuple(row) for row in found.collect()} == want and {tuple(row) for row in run().collect()} == want
    assert {tuple(row) for row in jobs.read_pallets_per_quarter(spark, out).collect()} == plain_quarters(rows)
