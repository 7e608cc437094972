"""Items with similar descriptions, by an inverted index of pieces of text.

A text cut into more pieces than it has edits keeps one of them whole. Two
texts within a given number of edits therefore share a piece, and only texts
that do are compared letter by letter. Few edits leave long pieces, which few
texts share. The nearest text is therefore looked for within few edits first,
and within more only for texts that have found none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.session import materialize

#: Share of edits up to which a text always has more characters than edits.
LARGEST_SHARE = 1 / 3
#: Parts of the edits allowed within which the nearest text is looked for, one after the other.
NEARER = (1 / 6, 1 / 3, 2 / 3, 1)
#: Texts with a common piece are dealt out in groups of about this size.
GROUP = 100


def plain_description(text: Column) -> Column:
    """Upper-cased, trimmed and with single blanks; null if nothing is left."""
    single = F.trim(F.regexp_replace(F.upper(text), r"(?U)[\s\x1C-\x1F]+", " "))
    return F.when(single != "", single)


def _most_edits(length: Column, max_share: float) -> Column:
    """Edits allowed against the longest text that can still be similar."""
    return F.floor(F.floor(length / (1 - max_share) + 1e-9) * max_share + 1e-9)


def _allowed(asked: Column, known: Column, max_share: float, part: float) -> Column:
    """Edits allowed between texts of these lengths."""
    return F.least(F.ceil(_most_edits(asked, max_share) * part - 1e-9), F.floor(F.greatest(asked, known) * max_share + 1e-9)).cast("int")


def _pieces(width: Column, step: Column) -> Column:
    """Pieces of ``text`` of a width, one from every ``step``-th character on."""
    return F.transform(F.sequence(F.lit(1), F.char_length("text") - width + 1, step), lambda at: F.substring("text", at, width))


def _pair_marks(text: Column) -> Column:
    """A bit for every two neighbouring characters of a text; different pairs may share one."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - 1, F.lit(1))), lambda at: F.substring(text, at, F.lit(2)))
    bit = lambda pair: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(pair), F.lit(64)))
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda marks, pair: marks.bitwiseOR(bit(pair)))


def similar_texts(asked: DataFrame, known: DataFrame, max_share: float, part: float = 1) -> DataFrame:
    """``asked``, ``known`` and ``distance`` of all similar texts of two tables of distinct ``text``, none of them empty.

    Texts are similar if at most ``max_share`` of the longer one's characters must be inserted, deleted or replaced.
    With a ``part`` below 1, only pairs within that part of the most edits that the asked text may have are returned.
    """
    if not 0 <= max_share <= LARGEST_SHARE:
        raise ValueError(f"a share of edits between 0 and {LARGEST_SHARE:.2f} is needed, not {max_share}")
    asked, known = [texts.select("text", F.char_length("text").alias("length"), _pair_marks(F.col("text")).alias("marks"))
                    for texts in (asked, known)]
    lengths = [texts.select(F.col("length").alias(name)).distinct() for texts, name in ((asked, "asked"), (known, "known"))]
    edits = _allowed(F.col("asked"), F.col("known"), max_share, part)
    widths = lengths[0].join(F.broadcast(lengths[1]), F.abs(F.col("asked") - F.col("known")) <= edits).select(
        "asked", "known", edits.alias("edits"), F.floor(F.col("known") / (edits + 1)).cast("int").alias("width"))

    # Every piece of an asked text, wherever it starts, and how many asked texts have it.
    of_asked = F.broadcast(widths.groupBy(F.col("asked").alias("length")).agg(F.collect_set("width").alias("widths")))
    text = F.struct("text", "length", "marks")
    sought = asked.join(of_asked, "length").select(text.alias("asked"), "text", F.explode("widths").alias("width")).select(
        "asked", F.explode(F.array_distinct(_pieces(F.col("width"), F.lit(1)))).alias("piece"))
    counts = sought.groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))

    # Known texts are cut once. Of their pieces those with the fewest asked texts are enough.
    of_known = F.broadcast(widths.groupBy(F.col("known").alias("length"), "width").agg((F.max("edits") + 1).alias("wanted")))
    cut = known.join(of_known, "length").select(
        text.alias("known"), "width", "wanted", F.explode(_pieces(F.col("width"), F.col("width"))).alias("piece"))
    rare = cut.join(counts, "piece", "left").groupBy("known", "width", "wanted").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "piece"))).alias("pieces"))
    shared = F.array_distinct(F.filter(F.slice("pieces", F.lit(1), F.col("wanted")), lambda piece: piece.texts > 0))
    kept = rare.select("known", shared.alias("pieces")).select(
        "known", "pieces", F.posexplode("pieces").alias("rank", "own")).select(
        "known", F.slice("pieces.piece", F.lit(1), F.col("rank")).alias("rarer"), "own.piece",
        F.explode(F.sequence(F.lit(0), _groups(F.col("own.texts")) - 1)).alias("group"))
    left = sought.join(counts, "piece").select("asked", "piece", F.pmod(F.hash("asked"), _groups(F.col("texts"))).alias("group"))

    # The few rows of both sides are spread by number, as they may meet in very many pairs.
    tasks = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = left.repartition(tasks, "piece", "group").join(kept.repartition(tasks, "piece", "group"), ["piece", "group"])
    allowed = _allowed(F.col("asked.length"), F.col("known.length"), max_share, part)
    lost = [F.bit_count(F.col(f"{one}.marks").bitwiseAND(F.bitwise_not(f"{other}.marks")))
            for one, other in (("asked", "known"), ("known", "asked"))]
    # An edit changes at most two pairs of characters. Texts with several common pieces are compared at the rarest only.
    near = met.filter(F.greatest(*lost) <= 2 * allowed).filter(F.abs(F.col("asked.length") - F.col("known.length")) <= allowed).filter(
        ~F.exists("rarer", lambda piece: F.contains(F.col("asked.text"), piece)))
    # Beyond the third argument the comparison stops early and gives -1.
    distance = F.call_function("levenshtein", F.col("asked.text"), F.col("known.text"), allowed)
    return near.select(F.col("asked.text").alias("asked"), F.col("known.text").alias("known"), distance.alias("distance")).filter(
        "distance >= 0").distinct()


def _groups(texts: Column) -> Column:
    return F.ceil(texts / GROUP).cast("int")


def nearest_texts(asked: DataFrame, known: DataFrame, max_share: float) -> DataFrame:
    """Like ``similar_texts``, but pairs farther apart than an asked text's nearest may be missing."""
    found = []
    for part in NEARER:
        found.append(materialize(similar_texts(asked, known, max_share, part), "similar-texts"))
        asked = asked.join(found[-1].select(F.col("asked").alias("text")), "text", "left_anti")
    return reduce(DataFrame.unionByName, found)


def similar_routings(materials: DataFrame, routing_ops: DataFrame, max_share: float = 0.25) -> DataFrame:
    """For every bulk item without a live routing, the routed one with the most similar description.

    Of equally similar items the one with the smallest key is taken. Items without a description are similar to none.
    """
    live = routing_ops.filter(F.col("deletion_flag").isNull()).select("material").distinct().withColumn("routed", F.lit(True))
    bulk = materialize(materials.filter(F.col("material").startswith("H")).join(live, "material", "left").select(
        "material", "description", plain_description(F.col("description")).alias("text"), F.col("routed").isNotNull().alias("routed")),
        "bulk-items")
    known = bulk.filter("routed and text is not null").groupBy("text").agg(
        F.min(F.struct("material", "description")).alias("item"))
    asked = bulk.filter("not routed")
    found = nearest_texts(asked.filter("text is not null").select("text").distinct(), known.select("text"), max_share)
    best = found.join(known.withColumnRenamed("text", "known"), "known").groupBy(F.col("asked").alias("text")).agg(
        F.min(F.struct("distance", "item")).alias("best"))
    return asked.join(best, "text", "left").select(
        "material", "description", F.col("best.item.material").alias("similar_material"),
        F.col("best.item.description").alias("similar_description"), F.col("best.distance").cast("int").alias("distance"))
