"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from supplyplan.session import ensure_checkpoint_dir


#: Where tables written inside ``temporary_tables`` are noted, if there is such a block.
_noted: ContextVar[list[tuple[Scratch, str]] | None] = ContextVar("noted", default=None)
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def _batches_of(spark: SparkSession, rows: int | None) -> Iterator[None]:
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows or before))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove all tables that were written inside the block when it ends.

    Frames made in the block can't be read afterwards, so their result must be written elsewhere by then: by a
    ``Scratch`` made before the block, whose tables stay.
    """
    outer, inside = _noted.get(), []
    _noted.set(inside)
    try:
        yield
    finally:
        _noted.set(outer)
        for scratch, step in inside:
            if step in scratch._written:
                scratch.drop(step)


class Scratch:
    """Tables that one operator call writes to cut its lineage.

    They lie in a fresh folder under ``spark.checkpoint.dir``, so executors
    can be lost without computing them again. Only tables written through
    the same object can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._written: set[str] = set()
        self._noted_in = _noted.get()

    def path(self, step: str) -> str:
        """A path of this object's own that ``drop`` may remove."""
        if step not in self._written and self._noted_in is not None:
            self._noted_in.append((self, step))
        self._written.add(step)
        return f"{self._base}/{step}"

    def write(self, df: DataFrame, step: str, python_rows: int | None = None) -> DataFrame:
        """Compute ``df`` once and return it read back from its Parquet copy.

        ``python_rows`` is how many rows Python functions in ``df`` are handed
        at a time. Whole texts need fewer than the session's setting, as each
        batch lies in the memory of both processes.
        """
        path = self.path(step)
        with _batches_of(self._spark, python_rows):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, step: str) -> None:
        """Remove a table of this object that no later frame reads."""
        if step not in self._written:
            raise ValueError(f"{step} was not written here")
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self._base}/{step}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(step)
