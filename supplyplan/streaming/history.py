"""The weekly pallet history fed by a file stream.

Snapshot files dropped into a folder are read as a stream, and every
micro-batch stores its lines by warehouse file. The lines of one such file may
come in several micro-batches, or the last of them only in a later run, so
pallets are counted when ``availableNow`` has drained the files present: each
run counts just the files that got new lines since the last count, and
overwrites their history. The stream's checkpoint records which files were
read, so a restart resumes where it stopped, and a replayed micro-batch only
repeats an overwrite.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyplan.functions.rules import Rule
from supplyplan.plans import warehouse as jobs
from supplyplan.sources.sinks import overwrite_partitions, read_or_empty
from supplyplan.sources.tables import SCHEMAS, table_path

BATCH_ID = T.StructField("batch_id", T.LongType())


def stream_history(spark: SparkSession, source_dir: str, history_dir: str, checkpoint_location: str,
                   attributes: DataFrame, year: int = jobs.DEFAULT_YEAR, file_glob: str = "*.parquet",
                   storage_rules: Sequence[Rule] = (), owner_rules: Sequence[Rule] = (),
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the snapshot files in ``source_dir`` into the history and return the whole history."""
    reader = spark.readStream.schema(SCHEMAS["pallet_snapshots"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    lines, counted = f"{history_dir}/lines", f"{history_dir}/counted"

    def keep(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), lines, ["batch_id", "source_file"])

    query = (stream.writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint_location)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    stored = read_or_empty(spark, lines, T.StructType([*SCHEMAS["pallet_snapshots"].fields, BATCH_ID]))
    last = read_or_empty(spark, counted, T.StructType([BATCH_ID])).agg(F.max("batch_id")).first()[0]
    # Both filters are on partition columns: lines of files counted before are not read.
    new = [row[0] for row in stored.filter(F.col("batch_id") > (-1 if last is None else last)).select("source_file").distinct().collect()]
    if new:
        newest = stored.agg(F.max("batch_id").alias("batch_id"))
        jobs.append_history(stored.filter(F.col("source_file").isin(new)).drop("batch_id"), attributes, history_dir, year,
                            storage_rules, owner_rules, recount=True)
        newest.write.mode("append").parquet(counted)
    return jobs.read_history(spark, history_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files (its files sit below its own name)."""
    files = spark.read.schema(SCHEMAS["pallet_snapshots"]).parquet(path).inputFiles()
    inside = f"/{os.path.basename(path.rstrip('/'))}/"
    return any(inside in f for f in files)


def warehouse_history_stream(spark: SparkSession, tables_dir: str, history_dir: str | None = None,
                             year: int = jobs.DEFAULT_YEAR, plant: str = jobs.DEFAULT_PLANT) -> DataFrame:
    """The pallet history built by streaming the snapshot table's files of ``tables_dir``.

    A table stored as a folder of part files is streamed file by file; a
    table stored as a single file is picked out of ``tables_dir`` by name.
    """
    folder = history_dir or jobs.scratch_folder(spark, "warehouse-history-stream")
    table = table_path(tables_dir, "pallet_snapshots")
    if _is_folder(spark, table):
        source, glob = table, "*.parquet"
    else:
        source, glob = tables_dir, os.path.basename(table)
    return stream_history(spark, source, f"{folder}/data", f"{folder}/stream-checkpoint",
                          jobs._attributes(spark, tables_dir, plant), year, file_glob=glob)
