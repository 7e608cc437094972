"""Session settings the jobs rely on, and the reliable checkpoint folder.

Jobs do not create their own session; a caller (scheduler task, notebook,
test) passes one in. ``build_session`` is a convenience for local runs and
tests with the settings the jobs were tuned for.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesces small shuffles, converts joins whose
    # measured side is small into broadcast joins, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "supplyplan",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Folder for reliable checkpoints, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder; a job that needs to
    cut lineage fails early when it is missing. In local mode, where every
    task runs on this machine, a fresh private folder is made when unset and
    removed when the program ends.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    local_dir = tempfile.mkdtemp(prefix="supplyplan-checkpoint-")
    atexit.register(shutil.rmtree, local_dir, ignore_errors=True)
    sc.setCheckpointDir(local_dir)
    return sc.getCheckpointDir() or local_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and return it read back.

    Cuts the lineage like a reliable checkpoint, but computes the frame a
    single time (an eager checkpoint counts the rows, then recomputes them
    to write). The Parquet copy lives in a fresh sub-folder named after
    ``name``; metrics observed on ``df`` are filled by the same write.
    """
    spark = df.sparkSession
    base = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{base}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_buckets(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Like :func:`materialize`, but read back as a table bucketed by ``key``.

    Grouping, windows and joins by ``key`` then need no shuffle of these rows,
    however often they follow. ``df`` should lie in ``buckets`` partitions by
    ``key`` already (``repartition(buckets, key)``): each task then writes one
    file, otherwise one per bucket. The table's catalog entry is removed at
    once; the frame and its files stay.
    """
    spark = df.sparkSession
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{table}"
    df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    stored = spark.table(table)
    stored.schema  # resolves the files and buckets while the entry exists
    spark.sql(f"DROP TABLE {table}")
    return stored
