"""The reliable checkpoint folder and the compute-once copies written into it."""

import contextlib
import io

from pyspark.sql import functions as F

from supplyplan.session import ensure_checkpoint_dir, materialize, materialize_buckets


def test_copies_go_to_the_session_checkpoint_folder_and_cut_the_lineage(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(100).withColumn("g", F.col("id") % 7).write.parquet(source)
    grouped = spark.read.parquet(source).groupBy("g").agg(F.sum("id").alias("s"))

    folder = ensure_checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    copy = materialize(grouped, "grouped")

    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        copy.explain()
    assert folder.split(":", 1)[-1] in plan.getvalue()
    assert "source" not in plan.getvalue() and "HashAggregate" not in plan.getvalue()
    assert sorted(map(tuple, copy.collect())) == sorted(map(tuple, grouped.collect()))
    assert copy.schema == grouped.schema


def test_each_copy_gets_its_own_folder(spark):
    first = materialize(spark.range(3), "same-name")
    second = materialize(spark.range(5), "same-name")
    assert first.inputFiles() and set(first.inputFiles()).isdisjoint(second.inputFiles())
    assert (first.count(), second.count()) == (3, 5)


def test_bucketed_copy_is_grouped_without_a_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") % 50).cast("string").alias("g"), "id")
    copy = materialize_buckets(rows.repartition(6, "g"), "bucketed", "g", 6)
    grouped = copy.groupBy("g").agg(F.sum("id").alias("s"))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        grouped.explain()
    assert "Exchange" not in plan.getvalue()
    assert len(copy.inputFiles()) <= 6 and not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed")]
    assert sorted(map(tuple, grouped.collect())) == sorted(map(tuple, rows.groupBy("g").agg(F.sum("id")).collect()))
    assert materialize_buckets(rows.filter("id < 0"), "bucketed", "g", 6).groupBy("g").count().count() == 0
