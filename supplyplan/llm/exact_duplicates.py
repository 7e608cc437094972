"""Groups of equal documents by distributed MSD radix partitioning.

Texts are split by successive digits, most significant first: the byte
length, then runs of bytes whose width grows from step to step. A group that
has one member, or whose texts have ended, is done; the others are split by
their next bytes. Texts are compared by their bytes only, so equality rests
on no digest.

A group is never gathered: each step counts its groups with map-side partial
sums, writes the groups that still have several members, and joins them back
to the documents, where adaptive execution splits a hot group. Widths grow 32
times per step, so a corpus whose longest text has 2 GB takes six steps, and
most texts leave after the first.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.scratch import Scratch
from supplyplan.llm.text import ascii_lower

FIRST_BYTES = 64
GROWTH = 32
#: No text is longer, so no step needs to look further.
LONGEST = 2**31 - 2


def digits() -> Iterator[tuple[int, int]]:
    """First byte and width of the digit that each step splits by, up to the end of the longest text."""
    start, width = 0, FIRST_BYTES
    while start < LONGEST:
        width = min(width, LONGEST - start)
        yield start, width
        start, width = start + width, width * GROWTH


def find_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when they are identical after lower-casing A-Z. Returns
    ``row`` (a struct of ``id_col`` and the columns ``carry``, default all),
    ``keep_id`` (largest ``id_col`` of the group), ``group_size`` (its rows)
    and ``kept`` (whether this row's id is ``keep_id``).

    A null text counts as empty. A null id is smaller than any other; in a
    group without ids every row is marked as kept. Rows that repeat an id
    within a group get the same verdict. An empty table gives no rows.
    """
    names = list(dict.fromkeys([id_col, *(docs.columns if carry is None else carry)]))
    scratch = Scratch(docs.sparkSession, "copies")
    text = ascii_lower(F.coalesce(F.col("row")[text_col], F.lit(""))).cast("binary")
    active = docs.select(F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([*names, text_col])]).alias("row"),
                         F.lit(0).cast("long").alias("group"))
    leaving = F.struct(*[F.col("row")[c].alias(c) for c in names])
    done = None
    for step, (start, width) in enumerate(digits()):
        split = active.select("row", "group", F.octet_length(text).alias("n_bytes"),
                              F.substring(text, start + 1, width).alias("digit"))
        groups = scratch.write(
            split.groupBy("group", "n_bytes", "digit")
            .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.col("row")[id_col]).alias("keep_id"))
            .filter("group_size > 1").withColumn("next_group", F.monotonically_increasing_id()), f"groups-{step}")
        is_open = F.col("next_group").isNotNull() & (F.col("n_bytes") > start + width)
        # Texts travel on only with the rows that need another split. The join is a sort-merge join at every
        # size: the groups grow with the corpus, and adaptive execution splits a hot one.
        members = scratch.write(
            split.join(groups.hint("merge"), ["group", "n_bytes", "digit"], "left")
            .select(F.when(is_open, F.col("row")).alias("row"), F.when(~is_open, leaving).alias("leaving"),
                    F.col("next_group").alias("group"), "group_size", "keep_id"), f"members-{step}")
        own_id, alone = F.col("row")[id_col], F.col("group_size").isNull()
        left = members.filter("leaving is not null").select(F.col("leaving").alias("row"), "group_size", "keep_id").select(
            "row", F.when(alone, own_id).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (alone | own_id.eqNullSafe(F.col("keep_id"))).alias("kept"))
        done = left if done is None else done.unionByName(left)
        active = members.filter("row is not null").select("row", "group")
        if active.isEmpty():
            break
    return done


def drop_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest id.

    Nulls and empty tables as in ``find_copies``; of rows that repeat the
    largest id, or of a group without ids, any one stays.
    """
    found = find_copies(docs, text_col, id_col)
    text = ascii_lower(F.coalesce(F.col("row")[text_col], F.lit("")))
    one = found.filter("group_size > 1 and kept").groupBy(text.alias("key")).agg(F.first("row").alias("row"))
    return found.filter("group_size = 1").select("row.*").unionByName(one.select("row.*")).select(
        *[F.col(f"`{c}`") for c in docs.columns])
