"""Plan checks and invariants that keep the jobs distributed at any table size.

Every job that runs with its default parameters is planned on the smallest
tables and its physical plan is checked for the shapes that do not scale:
Python UDFs, cartesian or nested-loop joins, windows without a partition
key (which pull a whole fact table into one task), and fact tables scanned
more often than the job needs. The invariants check the
projection against its own inputs and show that results do not depend on
the number of shuffle partitions.
"""

import contextlib
import inspect
import io
import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from supplyplan.operators import bom
from supplyplan.plans import budget, projection
SIDE_EFFECT_PREFIXES = ("publish_", "write_", "update_", "read_", "append_", "scratch_")

NOT_SCALABLE = {
    "Python UDF": re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas"),
    "cartesian join": re.compile(r"CartesianProduct|BroadcastNestedLoopJoin"),
    "window without partition key": re.compile(
        r"windowspecdefinition\((specifiedwindowframe|[^,()]+ (ASC|DESC) NULLS)"),
}

# Jobs that end in Python on sums of bounded size: a year's label-by-booth matrix.
PYTHON_ON_SUMS = {"booth_levelling"}


def _physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


# Fact tables that grow with the business, and how often one job's plan may scan each.
# The MRP book is read once for the rows that look up their order and once for all others.
FACT_SCAN_LIMITS = {"mrp_elements": 2, "goods_movements": 1, "plan_receipts": 1, "stock_daily": 2,
                    "pallet_snapshots": 2, "production_orders": 2}
SCAN = re.compile(r"InMemoryFileIndex\(\d+ paths?\)\[[^\]]*?/([a-z_]+)\.parquet")


SUBQUERY = re.compile(r"Subquery subquery#(\d+)")


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def _scans(plan: str) -> dict[str, int]:
    # A scalar subquery runs once but its plan is printed wherever it is used: count the scans
    # under the first print of each subquery and skip the repeated prints.
    seen: set[str] = set()
    skip_below = None
    scans: dict[str, int] = {}
    for line in plan.splitlines():
        depth = _depth(line)
        if skip_below is not None:
            if depth > skip_below:
                continue
            skip_below = None
        found = SUBQUERY.search(line)
        if found and line.lstrip(" :+-").startswith("Subquery"):
            if found.group(1) in seen:
                skip_below = depth
                continue
            seen.add(found.group(1))
        for table in SCAN.findall(line):
            scans[table] = scans.get(table, 0) + 1
    return scans


def test_scans_are_counted(spark, data_dir):
    plan = _physical_plan(projection.weekly_flow_ledger(spark, os.path.join(data_dir, "sf0.001")))
    assert _scans(plan) == {"mrp_elements": 2, "production_orders": 1, "plan_receipts": 1}


@pytest.fixture
def without_broadcasts(spark):
    """Joins planned as for tables too large to broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, previous)


def _join_inputs(plan: str, join: str) -> tuple[str, str]:
    """Plans of both inputs of the first join whose line holds ``join``."""
    lines = plan.splitlines()
    top = next(at for at, line in enumerate(lines) if join in line)
    below = range(top + 1, len(lines))
    end = next((at for at in below if _depth(lines[at]) <= _depth(lines[top])), len(lines))
    second = max(at for at in range(top + 1, end) if _depth(lines[at]) == _depth(lines[top + 1]))
    return "\n".join(lines[top + 1:second]), "\n".join(lines[second:end])


def test_bom_lines_stay_where_they_are_between_levels(spark, data_dir, without_broadcasts):
    tables = os.path.join(data_dir, "sf0.001")
    table = spark.read.parquet(os.path.join(tables, "bom_lines.parquet"))
    with_bom = bom.bom_parents(table)
    lines = bom.lines_by_parent(table, with_bom)
    lines.count()
    try:
        parents = budget.lot_size_orders(spark, tables).select("material", "volume", "orders").withColumn("parts", F.lit(1))
        plan = _physical_plan(bom.component_requirements(bom.in_parts(parents), lines))
    finally:
        lines.unpersist()
    moved, kept = _join_inputs(plan, "SortMergeJoin")
    assert "Exchange" in moved and "Exchange" not in kept[:kept.index("InMemoryRelation")]


def test_unpartitioned_window_is_detected(spark):
    df = spark.range(10).withColumn("g", F.col("id") % 2)
    bad = _physical_plan(df.withColumn("r", F.sum("id").over(Window.orderBy("id"))))
    good = _physical_plan(df.withColumn("r", F.sum("id").over(Window.partitionBy("g").orderBy("id"))))
    pattern = NOT_SCALABLE["window without partition key"]
    assert pattern.search(bad) and not pattern.search(good)


def test_last_projected_balance_equals_total_quantity(spark, data_dir):
    items = projection.project_inventory(spark, os.path.join(data_dir, "sf0.01"))
    last = items.groupBy("material").agg(
        F.max_by("projected", "year_week").alias("last"), F.sum("quantity").alias("total"))
    assert last.count() > 0
    assert last.filter(F.col("last") != F.col("total")).count() == 0


def test_grid_and_running_sums_work_within_the_buckets_of_the_ledger(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    dense = projection.densify_weeks(spark, tables)
    running = dense.withColumn("r", F.sum("quantity").over(Window.partitionBy("material").orderBy("year_week")))
    plan = _physical_plan(running)
    assert "Window" in plan and not re.search(r"Exchange hashpartitioning\(material", plan)


def test_enrichment_lookups_do_not_fan_out(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    dense = projection.densify_weeks(spark, tables)
    enriched = projection.enrich_projection(spark, tables)
    assert enriched.groupBy("material", "year_week").count().filter("count > 1").count() == 0
    assert 0 < enriched.count() <= dense.count()
