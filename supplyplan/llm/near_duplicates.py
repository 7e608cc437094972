"""Groups of near copies by SimHash fingerprints.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of its word shingles. Documents whose fingerprints differ in
few bits are linked, and linked documents form a group.

Links are found by a segment-popcount embedding. A fingerprint is mapped to
the number of bits set in each of 32 segments. Changing one bit moves one of
these counts by one, so the Manhattan distance between two count vectors is a
lower bound of the bit distance, and the grid cells of two fingerprints that
differ in two bits are at most two steps apart. Each fingerprint is therefore
sent to its own cell and to those one step away, some 49 in all, and partners
meet half-way; candidates are verified on their exact bit distance. Cells are
so many that candidates stay rare in a corpus of any size. Equal fingerprints
are merged first, so copies cost one row however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.components import connect
from supplyplan.llm.scratch import Scratch
from supplyplan.llm.text import TEXTS_PER_BATCH

SEGMENTS = 32
#: The lower bit of every two-bit segment, as a signed 64-bit integer.
LOWER_BITS = 0x5555555555555555
MOST_BITS = 2
SEED = 42
#: One byte per bit of a byte, so that eight counters add up in one 64-bit sum.
SPREAD = sum(((np.arange(256, dtype=np.uint64) >> np.uint64(bit)) & np.uint64(1)) << np.uint64(8 * bit)
             for bit in range(8))
BLOCK = 255 * 256


def _votes(digests: bytes) -> np.ndarray:
    """How many of the 8-byte little-endian hashes set each bit, lowest bit first."""
    lanes = SPREAD[np.frombuffer(digests, np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)  # a counter holds 255 at most
    return np.ascontiguousarray(sums).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), SEED)).astype(np.int64))
    total = len(words) - shingle_words + 1
    votes = np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, total, BLOCK):
        runs = zip(*[words[at + k: min(at + BLOCK, total) + k] for k in range(shingle_words)])
        votes += _votes(np.array([digest(join(run), SEED) for run in runs], np.uint64).tobytes())
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a long.

    A-Z are lower-cased, words are runs of non-white-space characters, and
    every shingle of ``shingle_words`` words votes, repeats included. A text
    with fewer words is one shingle; one without words, or null, has 0.
    """
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return F.arrow_udf(prints, "long")(text)


def _both_bits(value: Column) -> Column:
    """The segments of a 64-bit value whose two bits are both set, marked in their lower bit."""
    return value.bitwiseAND(F.shiftrightunsigned(value, 1)).bitwiseAND(F.lit(LOWER_BITS))


def grid_steps() -> list[int]:
    """What to flip in a cell number to stay (0) or to move one segment's count by one.

    Flipping 01 leads from 0 to 1 and from 2 (binary 10) to no count at all,
    flipping 11 from 1 to 2 and from 0 to no count; both also lead back. Step
    2k + 1 and step 2k + 2 belong to segment k.
    """
    flips = [flip << 2 * segment for segment in range(SEGMENTS) for flip in (1, 3)]
    return [0, *(flip - (1 << 64) if flip >> 63 else flip for flip in flips)]


def near_pairs(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints ``fp`` that differ in ``max_bits`` bits or fewer.

    ``max_bits`` is at most 2. Every pair comes out once, with ``a`` below ``b``.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"fingerprints are linked at 0 to {MOST_BITS} differing bits, not {max_bits}")
    odd = F.col("fp").bitwiseXOR(F.shiftrightunsigned("fp", 1)).bitwiseAND(F.lit(LOWER_BITS))
    counts = odd.bitwiseOR(F.shiftleft(_both_bits(F.col("fp")), 1))
    sent = (prints.select("fp", counts.alias("counts"))
            .select("fp", "counts", F.posexplode(F.array(*[F.lit(step).cast("long") for step in grid_steps()])).alias("step", "flip"))
            .select("fp", F.col("counts").bitwiseXOR(F.col("flip")).alias("cell"), "step")
            .filter(_both_bits(F.col("cell")) == 0))
    a, b = sent.alias("a"), sent.alias("b")
    # Two fingerprints can meet in several cells. Only one counts: b's own cell or, where both have
    # moved, the one that a reached through the lower segment. If both moved in one segment, they
    # came from its counts 0 and 2 by different steps; by the same step they share their own cell too.
    segment = lambda step: F.shiftright(step + 1, 1)
    step_a, step_b = F.col("a.step"), F.col("b.step")
    once = (step_b == 0) | ((step_a > 0) & (step_a != step_b) & (segment(step_a) <= segment(step_b)))
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    # Spark judges a table by its size before the cells are added, and would send some 49 rows a fingerprint to every executor.
    return (a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.fp") < F.col("b.fp")) & once & near)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))


def near_copy_groups(prints: DataFrame, id_col: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """Group of every fingerprint: ``fp``, ``group_id`` (smallest id in the group) and ``group_fp``.

    ``prints`` has ``id_col`` and ``fp``. Fingerprints are linked when they
    differ in ``max_bits`` bits or fewer, and a group is all that links
    reach. ``group_fp`` is the smallest fingerprint that has ``group_id``.
    Rows with repeated ids count once; null ids are ignored unless the group
    has no other. An empty table gives no rows.
    """
    scratch = Scratch(prints.sparkSession, "near-copies")
    nodes = scratch.write(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "nodes")
    roots = connect(near_pairs(nodes, max_bits), scratch)
    rooted = scratch.write(nodes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
                           .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "roots")
    smallest = F.struct(F.col("first_id").isNull().alias("no_id"), F.col("first_id").alias("id"), "fp")
    groups = rooted.groupBy("root").agg(F.min(smallest).alias("first"))
    return rooted.join(groups.hint("merge"), "root").select(
        "fp", F.col("first.id").alias("group_id"), F.col("first.fp").alias("group_fp"))


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the smallest id.

    Of rows that repeat this id and its fingerprint, any one stays. Texts
    that are null or have no words are copies of each other.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    marked = scratch.write(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                       fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fp")),
                           "documents", TEXTS_PER_BATCH)
    own_id = F.col("row")[id_col]
    groups = near_copy_groups(marked.select(own_id.alias("id"), "fp"), "id", max_bits)
    first = groups.filter("fp = group_fp").select("fp", "group_id")
    sized = scratch.write(marked.groupBy("fp", own_id.alias("id")).agg(F.count(F.lit(1)).alias("rows"))
                          .join(first.hint("merge"), "fp").filter("id <=> group_id").select("fp", "group_id", "rows"), "first")
    kept = marked.join(sized.hint("merge"), (marked["fp"] == sized["fp"]) & own_id.eqNullSafe(F.col("group_id"))).select(
        "row", sized["fp"].alias("fp"), "rows")
    one = kept.filter("rows > 1").groupBy("fp").agg(F.first("row").alias("row"))
    return kept.filter("rows = 1").select("row.*").unionByName(one.select("row.*"))
