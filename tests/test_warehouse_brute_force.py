"""Warehouse jobs without reference SQL, checked against brute-force pandas on the sf0.01 tables.

The storage classes are recomputed from the first letters of the zone, or of
the location where a line has no zone.
Pallets by location are recomputed row by row with pandas grouping.
"""

import datetime as dt
import os
import re

import numpy as np
import pandas as pd
import pytest

from supplyplan.operators import warehouse as pallets
from supplyplan.plans import warehouse


@pytest.fixture(scope="module")
def snapshots(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "sf0.01", "pallet_snapshots.parquet"))


def _storage_class(lines: pd.DataFrame) -> pd.Series:
    zone = lines["work_zone"]
    place = zone.where(zone.notna(), lines["location"])
    area = place.str[:2].map({"HB": "High bay", "EX": "External", "FR": "Freezer", "ME": "Mezzanine", "PI": "Picking",
                              "QU": "Quarantine", "RC": "Dock", "SH": "Dock", "CO": "Container"}).fillna("Other")
    cold = zone.fillna("").str.fullmatch("(HB|EX).*C")
    return area.where(~cold, area + " cold")


def test_storage_classes_match_pandas(spark, data_dir, snapshots):
    got = warehouse.classify_storage(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    expected = snapshots.assign(storage_class=_storage_class(snapshots))
    keys = ["source_file", "reporting_date", "warehouse", "item", "work_zone", "location", "licence_no",
            "storage_class"]

    def bag(df):
        return df[keys].astype(str).value_counts().sort_index()

    assert len(got) == len(snapshots)
    pd.testing.assert_series_equal(bag(got), bag(expected), check_names=False)
    assert set(got["storage_class"]) - {"Other"}


def _day_first(text: pd.Series) -> pd.Series:
    parsed = [pd.to_datetime(text, format=fmt, errors="coerce") for fmt in ("%d.%m.%Y", "%d/%m/%Y %H:%M", "%d-%m-%Y")]
    day = parsed[0].combine_first(parsed[1]).combine_first(parsed[2])
    return day.dt.date


def test_pallets_by_location_match_pandas(spark, data_dir, snapshots):
    tables = os.path.join(data_dir, "sf0.01")
    got = warehouse.pallets_by_location(spark, tables).toPandas()

    lines = snapshots[snapshots["item"].str[:1].isin(["H", "F"])].drop_duplicates()
    batches = pd.read_parquet(os.path.join(tables, "pallet_batches.parquet")).drop_duplicates()
    lines = lines.assign(reporting_day=_day_first(lines["reporting_date"]), zone_class=_storage_class(lines),
                         batch=lines["licence_no"].map(batches.set_index("licence_no")["batch"]))
    keys = ["source_file", "reporting_day", "item", "batch", "warehouse", "work_zone", "zone_class", "location"]
    grouped = lines.groupby(keys, dropna=False).agg(
        pallets=("licence_no", "nunique"),
        quantity=("quantity", lambda q: q.dropna().sum() if q.notna().any() else None)).reset_index()
    materials = pd.read_parquet(os.path.join(tables, "materials.parquet"))
    master = materials[materials["description"].notna()].rename(columns={"material": "item"})[["item", "description"]]
    expected = grouped.merge(master, on="item", how="inner")

    def value(v):
        if v is None or (not isinstance(v, (str, dt.date)) and pd.isna(v)):
            return None
        return round(float(v), 4) if not isinstance(v, (str, dt.date, int, np.integer)) else v

    def rows(df):
        out = df[[*keys, "pallets", "quantity", "description"]]
        return sorted(repr(tuple(value(v) for v in r)) for r in out.itertuples(index=False, name=None))

    assert len(got) == len(expected) > 0
    assert rows(got) == rows(expected)


def test_pallet_lines_are_dealt_out_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(pallets, "LINES_PER_PART", 10)
    lines = spark.createDataFrame([("w1", "F1", f"HB{n % 3}", n % 40, 1) for n in range(95)] * 2,
                                  "source_file string, item string, location string, licence_no long, quantity long")
    lines = lines.selectExpr("*", "'02.06.2025' AS reporting_date", "'W' AS warehouse", "'HB' AS work_zone")
    materials = spark.createDataFrame([("F1", "Cream", "EA", "C", "Cold")],
                                      "material string, description string, base_uom string, storage_conditions string, storage_conditions_desc string")
    batches = spark.createDataFrame([(1, "B")], "licence_no long, batch string")
    orders = spark.createDataFrame([("F1", "B", None)], "material string, batch string, actual_start date")
    found = pallets.pallets_by_location(lines, materials, batches, orders)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(licence_no#\d+L, 20\)", plan)
    assert sum(row.quantity for row in found.collect()) == 95
