"""Placement of rows on shards by a permutation-filled lookup table.

The table has a prime number of slots. Every shard has a permutation of them
as its order of preference, and the shards take turns: each claims the first
slot on its list that is still free. Shards so get equal shares, and most rows
stay where they are when a shard is added or removed. A row is placed by one
look at the slot its key hashes to. The table's size is fixed by the number of
slots, so it is broadcast whatever the size of the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that a shard's rows are dealt out to.
FILES_PER_SHARD = 2

SLOTS = 65537


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that holds each slot; ``slots`` is a prime above the number of shards."""
    if not 0 < len(shards) < slots:
        raise ValueError(f"{len(shards)} shards need a table of more than {len(shards)} slots, and at least one shard")
    first = [xxhash.xxh64_intdigest(shard, 1) % slots for shard in shards]
    stride = [xxhash.xxh64_intdigest(shard, 2) % (slots - 1) + 1 for shard in shards]
    table, left = np.full(slots, -1, np.int32), slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[first[shard]] >= 0:
                first[shard] = (first[shard] + stride[shard]) % slots
            table[first[shard]] = shard
            left -= 1
    return table


def place(rows: DataFrame, shards: list[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``row`` (a struct of all columns of ``rows``), ``slot`` and ``shard``, the name of its shard.

    Rows with equal keys share a shard, those without a key too.
    """
    table = pd.DataFrame({"slot": np.arange(slots), "shard": np.array(shards, object)[fill_slots(shards, slots)]})
    slot = F.pmod(F.xxhash64(F.col(f"`{key_col}`")), F.lit(slots)).alias("slot")
    placed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), slot)
    return placed.join(F.broadcast(rows.sparkSession.createDataFrame(table, "slot long, shard string")), "slot").select(
        "row", "slot", "shard")


def write_shards(rows: DataFrame, shards: list[str], path: str, key_col: str = "doc_id", slots: int = SLOTS) -> None:
    """Write whole rows to one folder per shard under ``path``, with their ``slot``.

    A shard's rows come from a few tasks each, so it has few files. Rows must not have a column ``slot`` or ``shard``.
    """
    placed = place(rows, shards, key_col, slots).select("row.*", "slot", "shard")
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(FILES_PER_SHARD))
    placed.repartition(len(shards) * FILES_PER_SHARD, "shard", part).write.partitionBy("shard").parquet(path)
