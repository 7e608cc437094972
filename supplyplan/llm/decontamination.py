"""Benchmark passages in training documents.

Test questions and answers are cut into windows of ten words, all of which go
into one Aho-Corasick automaton. A document is scanned once, whatever the
number of windows, and every window that occurs in it is found. Texts are
compared by their words alone, so letter case, punctuation and line breaks
don't hide a copy; places found are mapped back to the text as it was.

The automaton goes to every executor, so its size is checked: a benchmark above
``BYTES_PER_SCAN`` is dealt into parts of about that size, and documents are
scanned once for each part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.scratch import Scratch
from supplyplan.llm.text import TEXTS_PER_BATCH, plain_words

WINDOW = 10
#: Benchmark texts held by one automaton. It takes some 400 bytes for each of these.
BYTES_PER_SCAN = 500_000
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("words", pa.list_(SPAN)), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN))])
SPANS = "array<struct<start: long, stop: long>>"


class Scanner:
    """Finds the windows of ``items``, pairs of id and text, in documents."""

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window: int):
        owners: dict[str, set[str]] = defaultdict(set)
        for item, text in items:
            words = [word.decode("utf-8") for word in plain_words(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[f" {' '.join(words[start:start + window])} "].update([item] if item is not None else [])
        self._windows = [(len(text) - 1, found) for text, found in owners.items()]
        self._automaton = ahocorasick.Automaton()
        for number, text in enumerate(owners):
            self._automaton.add_word(text, number)
        self._automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """First word and the word after the last of every window that occurs in ``words``, and the items they are from."""
        normal = f" {b' '.join(words).decode('utf-8')} "
        # An automaton without windows can't be searched.
        found = list(self._automaton.iter(normal)) if self._windows else []
        if not found:
            return np.empty((0, 2), np.int64), set()
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), np.uint32) == 32)
        ends = np.array([end for end, _ in found])
        starts = ends - np.array([self._windows[number][0] for _, number in found])
        return (np.searchsorted(spaces, np.stack([starts, ends], 1)),
                set().union(*[self._windows[number][1] for number in {number for _, number in found}]))


@lru_cache(maxsize=1)
def _scanner(items: tuple[tuple[str | None, str | None], ...], window: int) -> Scanner:
    return Scanner(items, window)


def united(spans: np.ndarray, size: int) -> np.ndarray:
    """Spans of numbers below ``size`` joined where they overlap or touch."""
    inside = np.zeros(size + 1, np.int64)
    np.add.at(inside, spans[:, 0], 1)
    np.add.at(inside, spans[:, 1], -1)
    hit = np.concatenate([[False], np.cumsum(inside) > 0])
    return np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2)


def original_spans(text: str, spans: np.ndarray) -> list[tuple[int, int]]:
    """Characters of ``text`` that spans of its words take up, with what stands between the words."""
    words = [match.span() for match in PLAIN_WORD.finditer(text)]
    return [(words[first][0], words[after - 1][1]) for first, after in spans]


def scan(text: Column, earlier: Column, items: tuple[tuple[str | None, str | None], ...], window: int = WINDOW) -> Column:
    """What an automaton of ``items`` finds in a text column, together with what ``earlier`` ones (or null) found."""
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows, scanner = [], _scanner(items, window)
        for text, known in zip(texts.to_pylist(), before.to_pylist()):
            words = plain_words(text)
            spans, found = scanner.scan(words)
            if known and known["words"]:
                spans = np.concatenate([spans, [(span["start"], span["stop"]) for span in known["words"]]])
                found |= set(known["items"])
            spans = united(spans, len(words)) if len(spans) else spans
            rows.append((len(words), _pairs(spans.tolist()), sorted(found), _pairs(original_spans(text, spans) if len(spans) else [])))
        return pa.array([dict(zip(FOUND.names, row)) for row in rows], FOUND)

    return F.arrow_udf(find, f"n_words long, words {SPANS}, items array<string>, spans {SPANS}")(text, earlier)


def _pairs(spans: list) -> list[dict[str, int]]:
    return [{"start": start, "stop": stop} for start, stop in spans]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", bytes_per_scan: int = BYTES_PER_SCAN) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) with the passages of ``benchmark`` in its text.

    A passage is any ``window`` words in a row of an item, or a whole item that has fewer. ``n_words`` and ``n_hit``
    count the words of the text and those inside passages, ``items`` lists the items found in code point order, and
    ``words`` and ``spans`` say where: from a word (or character) up to before another, overlapping passages as one.

    Null texts have no words, and items without words are found nowhere. An item without an id marks words but isn't
    listed. Repeated rows are rows like any other. Either table may be empty.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // bytes_per_scan) or 1
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.lit(None).cast(f"struct<words: {SPANS}, items: array<string>>").alias("found"))
    scratch = Scratch(docs.sparkSession, "passages")
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).distinct()
        patterns = tuple(sorted(map(tuple, own.collect()), key=str))
        found = found.select("row", scan(F.col("row")[text_col], F.col("found"), patterns, window).alias("found"))
        if part < parts - 1:
            found = scratch.write(found, f"part-{part}", TEXTS_PER_BATCH)
    n_hit = F.aggregate("found.words", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select("row", "found.n_words", n_hit.alias("n_hit"), "found.items", "found.words", "found.spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that hold any passage of ``benchmark``; arguments and nulls as in ``find_passages``."""
    return find_passages(docs, benchmark, **options).filter("n_hit = 0").select("row.*")
