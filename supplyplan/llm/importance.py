"""Resampling of a corpus towards a target distribution by importance weights.

Texts are described by hashed runs of one or two words. How much more common a
bucket is in the target texts than in the corpus is its gain, and a document
weighs the mean gain of its features. Gains are one small array, so scoring is
a look-up per feature.

Documents are drawn without replacement by the Gumbel-top-k trick: weight plus
noise that depends on the id alone, and the highest scores win. The k-th
highest score is found without a sort, by quickselect: random rows become
pivots, one pass counts exactly how many rows lie above each, and only the
rows between the two nearest pivots stay in question. Then the winners alone
are sorted and ranked.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from supplyplan.llm.scratch import Scratch
from supplyplan.llm.text import plain_words

BUCKETS = 10_000
LEAST_WORDS = 20
#: Pivots per pass; each makes the passes fewer and the aggregation wider.
PIVOTS = 24
SCORED = "n_words long, n_features long, weight long"


def feature_hashes(text: str | None) -> tuple[list[int], list[int]]:
    """CRC-32 of every word and of every two words joined by a space."""
    words = plain_words(text)
    single = list(map(crc32, words))
    return single, list(map(crc32, [b" " + word for word in words[1:]], single))


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts per bucket. Every task sends one row per bucket at most."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                single, double = feature_hashes(text.as_py())
                total += np.bincount(np.array(single + double, np.int64) % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "bucket long, n long").groupBy(
        "bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"]] = counted["n"]
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target over corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score_features(text: Column, gain: np.ndarray) -> Column:
    """Struct ``n_words``, ``n_features`` and ``weight``: the mean gain rounded down, 0 without features."""
    def score(texts: pa.Array) -> pa.Array:
        rows = np.zeros((3, len(texts)), np.int64)
        for at, text in enumerate(texts):
            single, double = feature_hashes(text.as_py())
            if single:
                hashes = np.array(single + double, np.int64)
                rows[:, at] = len(single), len(hashes), int(gain[hashes % len(gain)].sum()) // len(hashes)
        return pa.StructArray.from_arrays([pa.array(row) for row in rows], ["n_words", "n_features", "weight"])

    return F.arrow_udf(score, SCORED)(text)


def gumbel_noise(key: Column, seed: int = 7) -> Column:
    """Thousandths of Gumbel noise, rounded down, that depends on ``seed`` and ``key`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0 ** 32)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def _above(key: dict[str, int]) -> Column:
    """Whether a row comes before ``key``: higher score, then smaller id (null first), then earlier row."""
    same_id = F.col("id").eqNullSafe(F.lit(key["id"]))
    lower_id = F.lit(False) if key["id"] is None else F.col("id").isNull() | (F.col("id") < key["id"])
    return (F.col("score") > key["score"]) | ((F.col("score") == key["score"]) & (
        lower_id | (same_id & (F.col("place") < key["place"]))))


def select_kth(keys: DataFrame, k: int, pivots: int = PIVOTS) -> dict[str, int] | None:
    """The key of the k-th row of ``keys`` in the order of ``_above``, counted from 1; null if there is none.

    ``keys`` holds ``score``, ``id`` and ``place`` (distinct) and is read twice in every step, so it should be
    a written table. A step leaves about one row in ``pivots`` in question.
    """
    if k < 1:
        return None
    open_rows, before, turn = keys.select("score", "id", "place"), 0, 0
    while True:
        drawn = [row.asDict() for row in open_rows.orderBy(F.xxhash64(F.lit(turn), "place"), "place").limit(pivots).collect()]
        if not drawn:
            return None
        drawn.sort(key=lambda key: (-key["score"], key["id"] is not None, key["id"] or 0, key["place"]))
        ahead = open_rows.agg(*[F.count_if(_above(key)).alias(f"n{at}") for at, key in enumerate(drawn)],
                              F.count(F.lit(1)).alias("all")).first()
        lower, upper, passed = None, None, before
        for at, key in enumerate(drawn):
            rank = before + ahead[at] + 1
            if rank == k:
                return key
            if rank > k:
                upper = key
                break
            lower, passed = key, rank
        if upper is None and before + ahead["all"] < k:
            return None
        if lower:
            open_rows = open_rows.filter(~_above(lower) & (F.col("place") != lower["place"]))
        if upper:
            open_rows = open_rows.filter(_above(upper))
        before, turn = passed, turn + 1


def ranked(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """``rows`` with ``rank`` from 1 on in ``order``: sorted by ranges, counted per range, numbered within."""
    placed = scratch.write(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, before = [], 0
    for number, size in sizes:
        starts.append(Row(part=number, before=before))
        before += size
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND(F.lit(2**33 - 1)) + 1).drop("part", "before", "at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = LEAST_WORDS, seed: int = 7,
             text_col: str = "text", id_col: str = "doc_id", target_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, likelier the more they resemble ``target``.

    Returns every row as ``row`` (a struct of ``carry``, by default all columns of ``docs``) with ``n_features``,
    ``weight``, ``score`` and ``rank`` (from 1 for the highest score; null if not drawn). Equal scores go by the
    smaller id, which must be an integer; null ids come first, and repeated ids in any fixed order. A null text has
    no words: weight 0, never drawn. An empty table gives no rows; an empty target makes rare features likelier.
    """
    scratch = Scratch(docs.sparkSession, "resample")
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    row = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row")
    own_id = F.col(f"`{id_col}`")
    scored = docs.select(row, own_id.cast("long").alias("id"), gumbel_noise(own_id, seed).alias("noise"),
                         score_features(F.col(f"`{text_col}`"), gain).alias("found"))
    scored = scratch.write(scored.select("row", "id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"),
                                         F.monotonically_increasing_id().alias("place")), "scored")
    eligible = scored.filter(F.col("n_words") >= least_words)
    last = select_kth(eligible, eligible.count() * percent // 100)
    drawn = F.lit(False) if last is None else (F.col("n_words") >= least_words) & (
        _above(last) | (F.col("place") == last["place"]))
    winners = ranked(scored.filter(drawn), [F.desc("score"), F.asc("id"), F.asc("place")], scratch)
    return winners.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))).select(
        "row", "n_features", "weight", "score", "rank")
