"""Report sinks: delimited text, Parquet reports and per-key partition overwrites.

All writers are distributed: each task writes its own part files, nothing is
collected to the driver. Overwrites of one period or one source file use
dynamic partition overwrite, so re-running a period replaces only that
period's folder and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_delimited(df: DataFrame, path: str, sep: str = "|", partition_by: Sequence[str] = (),
                    mode: str = "overwrite", order_by: Sequence[str] = ()) -> None:
    """Delimited text with a header; null is written as an empty field.

    With ``order_by`` the part files, read by name, hold the rows in that
    order: rows are dealt out by ranges, so every task sorts its own part.
    """
    writer = (
        (df.orderBy(*order_by) if order_by else df).write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("emptyValue", "")
        .option("nullValue", "")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Replace a Parquet report (or error table) with ``df``, sorted by ``order_by`` across its files."""
    (df.orderBy(*order_by) if order_by else df).write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                         **options) -> None:
    """Write ``df`` replacing only the partitions it contains."""
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        writer = df.write.mode("overwrite").partitionBy(*partition_by)
        for name, value in options.items():
            writer = writer.option(name, value)
        writer.format(fmt).save(path)
    finally:
        spark.conf.set(key, previous)


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a dataset that may not exist yet; a missing path gives an empty frame."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as exc:  # only a missing path is expected here
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_sheet(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True) -> DataFrame:
    """A hand-kept sheet exported as delimited text, read with a declared schema.

    Rows where every column is blank (spacer lines between sheet blocks) are
    dropped; a value that does not fit its column's type is read as null.
    """
    df = (spark.read.schema(schema).option("header", header).option("sep", sep)
          .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", True)
          .option("ignoreTrailingWhiteSpace", True).csv(path))
    return df.dropna(how="all")


def read_sheet_block(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header_line: int = 1,
                     last_line: int | None = None, first_column: int = 1) -> DataFrame:
    """One block of a hand-kept sheet exported as delimited text, with the cells that don't fit.

    The block's column names stand on ``header_line`` (0: there are none) and its rows below it, down to ``last_line``
    or the end. ``schema`` gives the block's columns from ``first_column`` on, in their order. Blank rows are left out.

    Every row has its ``line`` in the sheet and ``misfits``: ``column``, ``text`` and ``reason`` of each cell that holds
    text its type can't take. Such a cell is null. A line with an open quote spans no further line.
    """
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split("value", r"\r\n|\n|\r")).alias("at", "text")).withColumn("line", F.col("at") + 1)
    lines = lines.filter((F.col("line") > header_line) & (F.col("line") <= (last_line or 2**31 - 1)))
    before = [f"_{n}" for n in range(1, first_column)]
    texts = ", ".join(f"`{name}` string" for name in [*before, *schema.names])
    cells = lines.select("line", F.from_csv("text", texts, {
        "sep": sep, "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}).alias("cell"))
    text = {name: F.when(F.trim(F.col(f"cell.`{name}`")) != "", F.col(f"cell.`{name}`")) for name in schema.names}
    value = {field.name: text[field.name].try_cast(field.dataType) for field in schema.fields}
    misfits = F.array_compact(F.array(*[
        F.when(text[f.name].isNotNull() & value[f.name].isNull(), F.struct(
            F.lit(f.name).alias("column"), text[f.name].alias("text"), F.lit(f"not a {f.dataType.simpleString()}").alias("reason")))
        for f in schema.fields]))
    return cells.filter(F.coalesce(*text.values()).isNotNull()).select(
        *[value[name].alias(name) for name in schema.names], "line", misfits.alias("misfits"))
