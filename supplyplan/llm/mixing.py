"""Mixing of sources to target weights by entropy balancing.

Every source gets a target in words. The mix takes each document at some
rate, and of all rates that meet the targets it wants those with the least
relative entropy against the corpus as it is. In this measure a document
weighs its words and those of a mean document of its source, so neither many
short nor a few long ones bear the whole change. The convex dual has one
multiplier per source, and the best rate of a document is exponential in the
multiplier times its tilt, the share of its own words in its weight. Newton's
method finds the multipliers: every step sums gradient and Hessian over the
documents of all sources at once, by their lengths.

Rates become whole copies: every document gets the whole part of its rate, and
an order by hash and remainder decides which get one more, such that the words
taken meet the target. Long documents are decided first, so that short ones can
fill what is left. Nothing is drawn at random, so reruns agree. Documents never
move: only narrow per-document sizes are aggregated, a hot source by hash
buckets, and the finished multipliers are joined back by source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from supplyplan.llm.importance import ranked
from supplyplan.llm.scratch import Scratch
from supplyplan.llm.text import word_count

BUCKET_BITS = 12
NEWTON_STEPS = 60
#: Share of a source's target that the rates may miss; whole copies make up for it.
CLOSE = 1e-6
FILL_STEPS = 3
#: Documents of at most this share of their source's target are short; a miss of one of them is allowed.
SHORT_SHARE = 0.01
LOOKED_AT = 4
#: Bits of the order that the remainder and the hash decide; the hash alone decides the others.
PLACE_BITS = 40
#: What rates and order of a source's documents follow from, with its size and target.
PLAN = ["source", "words", "target", "mean", "most", "multiplier", "extra"]


def measure(text_col: str = "text", source_col: str = "source", id_col: str = "doc_id") -> list[Column]:
    """Columns ``source``, ``size`` (words) and ``draw`` (place in the hash order) of a document."""
    return [F.col(f"`{source_col}`").alias("source"), word_count(F.col(f"`{text_col}`")).alias("size"),
            F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("draw")]


def cycled_weights(sizes: DataFrame, scratch: Scratch, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``words`` and ``weight``: sources in code point order, null last, weigh ``cycle`` over and over."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"))
    placed = ranked(totals, [F.col("source").isNull(), F.col("source")], scratch)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), ((F.col("rank") - 1) % len(cycle) + 1).cast("int"))
    return placed.select("source", "words", weight.alias("weight"))


def share_targets(weights: DataFrame, max_copies: int = 3) -> DataFrame:
    """``weights`` with ``target``: the words of all sources shared out by weight.

    No target exceeds ``max_copies`` times its source's words; what is above
    goes to the other sources by weight, until none is above.
    """
    most, level = F.col("words") * max_copies, 0.0
    while True:
        above = F.col("weight") * F.lit(level) > most
        total, held, open_weight = weights.agg(
            F.sum("words"), F.sum(F.when(above, most).otherwise(0)), F.sum(F.when(~above, F.col("weight")))).first()
        raised = (total - held) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    return weights.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))


def _own(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def _tilt() -> Column:
    return F.col("size") / (F.col("size") + F.col("mean"))


def _rate() -> Column:
    """Rate of a document whose ``size`` and source's plan are in the same row."""
    return F.least(F.col("most"), F.exp(F.col("multiplier") * _tilt()))


def _base() -> Column:
    """Copies that a document gets in any case; one more is always possible."""
    return F.least(F.floor(_rate() + 1e-9), F.col("most") - 1).cast("long")


def _order() -> Column:
    """Place of a document among those that may get one more copy, as a long.

    The larger the remainder of its rate, the earlier it comes on average. Where the remainders are the shares of
    documents wanted, the order is cut at about the share ``extra`` of a source's words.
    """
    uniform = F.col("draw") / F.lit(2.0 ** 64) + 0.5
    late = F.try_divide(F.col("extra") * uniform, F.greatest(_rate() - _base(), F.lit(0.0)))
    place = F.coalesce(late / (1 + late), F.lit(1.0)) * F.lit(2.0 ** PLACE_BITS - 1)
    rest = 64 - PLACE_BITS
    return F.shiftleft(F.floor(place).cast("long") - 2 ** (PLACE_BITS - 1), rest).bitwiseOR(
        F.col("draw").bitwiseAND(F.lit(2**rest - 1)))


def balance(lengths: DataFrame, targets: DataFrame, scratch: Scratch, max_copies: int = 3) -> DataFrame:
    """``targets`` with the ``multiplier`` of every source, its ``mean`` size and ``most``, the highest rate.

    ``lengths`` has the number ``n`` of documents per source and size. The gradient of the dual is the words taken
    less the target, which grows with the multiplier. A Newton step that leaves the bounds found so far is replaced by
    half the way between them. A source without words keeps its documents as they are.
    """
    counted = lengths.groupBy("source").agg(F.sum("n").alias("docs"))
    highest = math.log(max_copies) * (1 + F.col("mean"))
    plan = targets.join(counted, _own(targets, counted)).select(
        targets["source"], "words", "target", F.greatest(F.col("words") / F.col("docs"), F.lit(1.0)).alias("mean"),
        F.lit(float(max_copies)).alias("most"))
    start = F.when(F.col("words") == 0, 0.0).when(F.col("target") >= F.col("most") * F.col("words") * (1 - CLOSE), highest).otherwise(
        F.log(F.greatest(F.col("target") / F.col("words"), F.lit(1e-12))))
    plan = scratch.write(plan.select("*", start.alias("multiplier"), (-60 * (1 + F.col("mean"))).alias("low"), highest.alias("high")),
                         "multipliers-0")
    for turn in range(1, NEWTON_STEPS + 1):
        words = F.col("n") * F.col("size") * _rate()
        sums = lengths.join(plan, _own(lengths, plan)).groupBy(lengths["source"].alias("of")).agg(
            F.sum(words).alias("taken"), F.sum(F.when(_rate() < F.col("most"), words * _tilt()).otherwise(0.0)).alias("hessian"))
        miss = F.col("taken") - F.col("target")
        is_close = F.abs(miss) <= CLOSE * F.col("target") + 0.5
        low, high = F.when(miss < 0, F.col("multiplier")).otherwise(F.col("low")), F.when(miss > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - F.try_divide(miss, F.col("hessian"))
        step = F.when(is_close, F.col("multiplier")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        still_open = Observation()
        plan = scratch.write(
            plan.join(sums, F.col("source").eqNullSafe(F.col("of"))).observe(still_open, F.count_if(~is_close).alias("n")).select(
                "source", "words", "target", "mean", "most", step.alias("multiplier"), low.alias("low"), high.alias("high")),
            f"multipliers-{turn}")
        if not still_open.get["n"]:
            break
    return plan.drop("low", "high")


def choose_long(sizes: DataFrame, rates: DataFrame, scratch: Scratch) -> DataFrame:
    """``rates`` with ``long``, the draws of the long documents that get one more copy, and ``open`` less their words.

    Long documents get their share of the open words in hash order, or more
    where the short ones can't fill the rest. If that leaves words open, the
    order from the longest down is tried too. Only as much of the hash order
    is looked at as holds ``LOOKED_AT`` times the open words, which bounds the
    documents gathered of a source.
    """
    fits = sizes.join(rates, _own(sizes, rates)).filter(F.col("size") <= F.col("open") + 0.5)
    is_long = F.col("size") > F.col("short")
    parts = fits.groupBy(sizes["source"].alias("of")).agg(
        F.sum(F.when(is_long, F.col("size")).otherwise(0)).alias("long_words"),
        F.sum(F.when(is_long, 0).otherwise(F.col("size"))).alias("short_words"))
    rates = scratch.write(rates.join(parts, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(
        0, ["long_words", "short_words"]), "parts")
    place = F.col("draw") / F.lit(2.0 ** 64) + 0.5
    near = sizes.join(rates, _own(sizes, rates)).filter(
        is_long & (F.col("size") <= F.col("open") + 0.5)
        & (place * (F.col("long_words") + F.col("short_words")) <= LOOKED_AT * F.col("open")))
    near = near.groupBy(sizes["source"].alias("of"), "draw").agg(F.sum("size").alias("size")).groupBy("of").agg(
        F.collect_list(F.struct("draw", "size")).alias("near"))
    least = F.col("open") - F.col("short_words")
    share = F.col("open") * F.col("long_words") / (F.col("long_words") + F.col("short_words"))

    def take(taken: Column, doc: Column) -> Column:
        words = taken["words"] + doc["size"]
        wanted = (words <= F.col("open") + 0.5) & ((taken["words"] < least) | (words - doc["size"] / 2 <= share))
        return F.when(wanted, F.struct(words.alias("words"), F.concat(taken["draws"], F.array(doc["draw"])).alias("draws"))
                      ).otherwise(taken)

    none = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<bigint>").alias("draws"))
    longest = F.sort_array(F.transform("near", lambda doc: F.struct(doc["size"].alias("size"), doc["draw"].alias("draw"))), asc=False)
    tried = [F.aggregate(order, none, take) for order in (F.array_sort("near"), longest)]
    chosen = rates.join(near, F.col("source").eqNullSafe(F.col("of")), "left").withColumns(
        {f"way{at}": F.coalesce(way, none) for at, way in enumerate(tried)})
    missed = lambda way: F.greatest(F.lit(0.0), least - F.col(f"{way}.words"))
    best = F.when(missed("way1") < missed("way0") - 0.5, F.col("way1")).otherwise(F.col("way0"))
    return scratch.write(chosen.withColumn("best", best).select(
        *PLAN, "short", F.col("best.draws").alias("long"),
        (F.col("open") - F.col("best.words")).alias("open")), "long")


def plan_copies(sizes: DataFrame, rates: DataFrame, scratch: Scratch) -> DataFrame:
    """Per source, the rule that turns rates into whole copies.

    ``sizes`` has the ``size`` and ``draw``, the place in the order, of every document, and ``rates`` the words still
    ``open`` after the whole parts of all rates. Which documents longer than ``short`` get one more copy is decided
    first. Of the others, those whose draw is ``last_draw`` or lower get one more: their order is cut where the words
    reach the target, so at most one short document is missing. A few documents make up for that. ``switched`` has them
    and the long ones chosen, for which the rule by ``last_draw`` is turned round.
    """
    rates = choose_long(sizes, rates, scratch)
    bucket = F.shiftright("draw", 64 - BUCKET_BITS)
    in_order = Window.partitionBy("source").orderBy("bucket")
    short = sizes.join(rates, _own(sizes, rates)).filter(F.col("size") <= F.col("short"))
    filled = (short.groupBy(sizes["source"], bucket.alias("bucket"))
              .agg(F.sum("size").alias("n"), F.first("open").alias("open"), F.first("short").alias("short"))
              .withColumn("until", F.sum("n").over(in_order)))
    cut = filled.groupBy("source").agg(
        F.max(F.when(F.col("until") <= F.col("open") + 0.5, F.struct("bucket", "until"))).alias("full"),
        F.min(F.when(F.col("until") > F.col("open") + 0.5, F.struct("bucket", F.col("until") - F.col("n")))).alias("part"),
        F.first("short").alias("short"))
    cut = scratch.write(cut, "cut")
    part = sizes.join(cut, _own(sizes, cut) & (bucket == F.col("part.bucket"))).filter(F.col("size") <= F.col("short")).select(
        sizes["source"], "size", "draw", F.col("part.col2").alias("before"))
    upto = part.select("source", "draw", (F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("draw"))).alias("until"))
    inside = upto.join(rates, _own(upto, rates)).filter(F.col("until") <= F.col("open") + 0.5).groupBy(
        upto["source"]).agg(F.max(F.struct("draw", "until")).alias("inside"))
    full_draw = F.shiftleft(F.col("full.bucket").cast("long"), 64 - BUCKET_BITS).bitwiseOR(F.lit(2 ** (64 - BUCKET_BITS) - 1))
    plan = rates.join(cut, _own(rates, cut), "left").select(rates["*"], "full").alias("r")
    plan = plan.join(inside, _own(plan, inside), "left").select(
        *[plan[name] for name in PLAN], "short", "long", "open",
        F.coalesce("inside.draw", F.when(F.col("full").isNotNull(), full_draw)).alias("last_draw"),
        F.coalesce("inside.until", "full.until", F.lit(0)).alias("until"))
    plan = scratch.write(plan.select(*PLAN, "short", "last_draw",
                                     (F.col("open") - F.col("until")).alias("gap"), F.col("long").alias("switched")), "plan-0")
    for turn in range(FILL_STEPS):
        change = F.when(_one_more(F.col("draw")), -F.col("size")).otherwise(F.col("size"))
        left = F.abs(F.col("gap") - change)
        best = sizes.join(plan, _own(sizes, plan)).filter(left < F.abs("gap") - 0.5).groupBy(sizes["source"]).agg(
            F.min(F.struct(left.alias("left"), change.alias("change"), "draw")).alias("best"))
        plan = scratch.write(plan.join(best, _own(plan, best), "left").select(
            *[plan[name] for name in PLAN], "short", "last_draw",
            (F.col("gap") - F.coalesce("best.change", F.lit(0))).alias("gap"),
            F.when(F.col("best").isNull(), F.col("switched")).otherwise(
                F.concat("switched", F.array("best.draw"))).alias("switched")), f"plan-{turn + 1}")
    return plan


def _one_more(draw: Column) -> Column:
    in_cut = (F.col("size") <= F.col("short")) & (draw <= F.col("last_draw"))
    return F.coalesce(in_cut, F.lit(False)) != F.array_contains("switched", draw)


def copies() -> Column:
    """Copies of a document whose ``size``, ``draw`` (as measured) and source's plan are in the same row."""
    return F.when(F.col("size") > 0, _base() + _one_more(_order()).cast("long")).otherwise(1)


def plan_mix(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """The plan of the mix for rows of ``source``, ``size`` and ``draw``: one row per source.

    Documents without a source form a source of their own. An empty table
    gives an empty plan.
    """
    scratch = Scratch(sizes.sparkSession, "mix")
    weights = scratch.write(cycled_weights(sizes, scratch, cycle), "weights")
    lengths = scratch.write(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    rates = balance(lengths, share_targets(weights, max_copies), scratch, max_copies)
    whole = lengths.join(rates, _own(lengths, rates)).groupBy(lengths["source"].alias("of")).agg(
        F.sum(F.col("n") * F.col("size") * _base()).alias("whole"))
    still_open = F.greatest(F.lit(0.0), F.col("target") - F.col("whole"))
    rates = scratch.write(rates.join(whole, F.col("source").eqNullSafe(F.col("of"))).select(
        *rates.columns, F.coalesce(F.try_divide(still_open, F.col("words")), F.lit(0.0)).alias("extra"), still_open.alias("open"),
        (F.col("target") * SHORT_SHARE).alias("short")), "rates")
    ordered = scratch.write(sizes.join(rates, _own(sizes, rates)).select(sizes["source"], "size", _order().alias("draw")), "ordered")
    return plan_copies(ordered, rates, scratch)


def mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id",
        cycle: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, which may be never.

    Documents without words, null texts included, stay once. Rows that
    repeat an id and text share one place in the order.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    sized = docs.select(row, *measure(text_col, source_col, id_col))
    sizes = Scratch(docs.sparkSession, "mix-sizes").write(sized.select("source", "size", "draw"), "sizes")
    plan = plan_mix(sizes, cycle, max_copies)
    return (sized.join(plan, _own(sized, plan)).select("row", copies().alias("times"))
            .filter("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*"))
