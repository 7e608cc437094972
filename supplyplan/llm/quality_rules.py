"""Document rules, with a verdict for whole hosts.

Each text is measured once, in the row. A document that breaks a base rule
goes. Failures of every rule are then counted per host, and the rates are
shrunk towards the corpus-wide rate by a beta prior fitted to the hosts, so a
host with few documents isn't judged by chance. A host whose shrunk rate is
above the limit for any rule loses its other documents too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.scratch import Scratch

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Document rules, over the measures of ``measures``; the first two drop a document by themselves.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3",
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur more than once in ``words``."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        again = lambda p: F.filter(p, lambda x, i: (
            x["h"].eqNullSafe(F.get(p, i - 1)["h"]) | x["h"].eqNullSafe(F.get(p, i + 1)["h"])))
        starts = _with(placed, lambda p: F.sort_array(F.transform(again(p), lambda x: x["at"])))
        gaps = lambda s: F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3))))
        return _with(starts, lambda s: F.aggregate(gaps(s), F.lit(0), lambda total, gap: total + gap))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    return F.when(F.size(words) < 3, 0).otherwise(_with(
        hashes, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def measures(text: Column) -> list[Column]:
    """The counts the rules use, of a text column; all are 0 for a null or empty text.

    ``n_words`` and ``word_chars``: runs of characters other than ASCII white
    space, and the code points in them. ``n_symbols``: characters of
    ``SYMBOLS``. ``n_dup_lines``: lines with a word that equal an earlier
    line. ``n_repeat_words``: words in three-word windows found more than
    once in the text, the first one included.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = _with(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return [counts.alias("counts"), F.char_length(_without(text, SPACES)).cast("long").alias("word_chars"),
            (F.octet_length(text) - F.octet_length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")]


def host_verdicts(measured: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """``host`` and ``host_kept``: whether the host's shrunk failure rate is ``max_rate`` or lower for every rule.

    The prior of a rule is the beta distribution whose mean and variance are
    those of the hosts' rates, each host weighing as much as it has
    documents. Hosts that all fail equally often share one rate.
    """
    hosts = measured.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()])
    rate = lambda name: F.col(name) / F.col("n")
    # One row, whatever the number of hosts: mean and mean square of each rule's rates.
    fitted = hosts.agg(*[F.sum(name) / F.sum("n") for name in HOST_RULES],
                       *[F.sum(rate(name) * F.col(name)) / F.sum("n") for name in HOST_RULES]).first()
    kept = F.lit(True)
    for place, name in enumerate(HOST_RULES):
        mean, square = fitted[place] or 0.0, fitted[place + len(HOST_RULES)] or 0.0
        spread = square - mean**2
        strength = max(1.0, mean * (1 - mean) / spread - 1) if spread > 1e-12 else 1e9
        kept = kept & ((F.col(name) + mean * strength) / (F.col("n") + strength) <= max_rate)
    return hosts.select("host", kept.alias("host_kept"))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source", id_col: str = "doc_id",
          max_rate: float = 0.5) -> DataFrame:
    """The measures and verdict of every document.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (it breaks a base
    rule) and ``kept`` (it breaks none and its host is kept). Documents
    without a host form a host of their own; repeated rows count each.
    """
    measured = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{host_col}`").alias("host"),
                           *measures(F.col(f"`{text_col}`")))
    measured = Scratch(docs.sparkSession, "quality").write(measured.select(
        "id", "host", F.col("counts.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        F.col("counts.n_repeat_words").cast("long").alias("n_repeat_words")), "measures")
    hosts = host_verdicts(measured, max_rate)
    failed = F.expr(" or ".join(f"({rule})" for rule in BASE_RULES.values()))
    return measured.join(hosts, measured["host"].eqNullSafe(hosts["host"]), "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("host_kept")).alias("kept"))
