"""Passages in which the same words come round again and again.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends. Shifted by its period, a run matches
itself, and that match can be made longer on neither side: it is a maximal
pair. Conversely, a maximal pair whose distance is short against its length is
a whole run, so runs are found by listing such pairs, and nothing is extended.

The pairs come from the tree of LCP intervals, built bottom-up from the suffix
array of a text's words. An interval stands for all places of one repeated word
sequence; two places in different children differ in the word after it, and two
places of different classes in the word before it. Every interval keeps its
places in text order with their classes, the smaller child is merged into the
larger, and only neighbours are compared: were there a third place between the
two ends of a period, the period would be shorter.

Suffix arrays of many texts are sorted at once, with the text as the first
part of the key. Most texts repeat few long sequences, so most of the tree is
never built. Texts never leave their row, and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_EXPONENT = 4
#: Texts whose words are sorted at once.
SLICE = 1000
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def suffix_order(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and the words that neighbours in it have in common.

    ``words`` are word numbers from 1 on, with a 0 after every text;
    ``texts`` says which text each belongs to. Suffixes are sorted by their first word, then by twice
    as many words in every step, where only those not yet told apart are sorted.
    """
    key = texts * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    slots, sorted_key = np.arange(len(order)), key[order]
    rank, ranks, width = np.empty(len(order), np.int32), [], 1
    while len(slots):
        first = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
        rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
        is_open = ~(first & np.concatenate([first[1:], [True]]))
        slots = slots[is_open]
        if len(slots):
            ranks.append(rank.copy())
            active = order[slots]
            key = rank[active].astype(np.int64) << 32 | rank[active + width]
            sort = np.argsort(key, kind="stable")
            order[slots], sorted_key, width = active[sort], key[sort], width * 2
    common = np.zeros(max(0, len(order) - 1), np.int64)
    open_pairs = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) if ranks else np.arange(0)
    left, right, length = order[open_pairs], order[open_pairs + 1], np.zeros(len(open_pairs), np.int64)
    for step in reversed(range(len(ranks))):
        length += (ranks[step][left + length] == ranks[step][right + length]) * 2**step
    common[open_pairs] = length
    return order, common


class RunFinder:
    """Runs of at least ``least_length`` words and ``least_exponent`` periods in numbered words."""

    def __init__(self, words: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT):
        if least_exponent < 3:
            raise ValueError("runs of fewer than three periods can hide between other places of the same words")
        self._before = words[np.arange(-1, len(words) - 1)].tolist() if len(words) else []
        self._length, self._exponent = least_length, least_exponent
        #: No pair shorter than this is a run, whatever its distance.
        self.least_common = min(max(least_length, least_exponent * d) - d for d in range(1, least_length + 1))
        self.found: dict[tuple[int, int], int] = {}

    def _compare(self, common: int, a: int, b: int) -> None:
        """Keep the places ``a`` and ``b`` of ``common`` equal words if they make a run."""
        a, b = min(a, b), max(a, b)
        length, distance = common + b - a, b - a
        if (length >= self._exponent * distance and length >= self._length and self._before[a] != self._before[b]
                and distance < self.found.get((a, length), length)):
            self.found[a, length] = distance

    def _merge(self, common: int, children: list[list[int]]) -> list[int]:
        """Places of an interval in text order, after comparing neighbours from different children."""
        places = max(children, key=len)
        others = sorted((place, at) for at, child in enumerate(children) if child is not places for place in child)
        for (a, of_a), (b, of_b) in pairwise(others):
            if of_a != of_b:
                self._compare(common, a, b)
        for place, _ in others:
            at = bisect_left(places, place)
            for near in places[max(0, at - 1):at + 1]:
                self._compare(common, near, place)
        if len(others) > 8:
            places.extend(place for place, _ in others)
            places.sort()
        else:
            for place, _ in others:
                insort(places, place)
        return places

    def add(self, places: list[int], common: list[int]) -> None:
        """Search the suffixes ``places``; ``common`` has the words each shares with the next, all at least ``least_common``."""
        open_intervals: list[tuple[int, list[list[int]]]] = []
        for place, shared in zip(places, [*common, 0]):
            node = [place]
            while open_intervals and open_intervals[-1][0] > shared:
                ended, children = open_intervals.pop()
                node = self._merge(ended, [*children, node])
            if open_intervals and open_intervals[-1][0] == shared:
                open_intervals[-1][1].append(node)
            else:
                open_intervals.append((shared, [node]))


def runs_of(words: np.ndarray, texts: np.ndarray, least_length: int = LEAST_LENGTH,
            least_exponent: int = LEAST_EXPONENT) -> np.ndarray:
    """Rows of start, length and period of all runs, by start, then period; arguments as in ``suffix_order``."""
    finder = RunFinder(words, least_length, least_exponent)
    order, common = suffix_order(words, texts)
    near = np.concatenate([[False], common >= finder.least_common, [False]])
    edges = np.flatnonzero(near[1:] != near[:-1])
    for first, last in edges.reshape(-1, 2):
        finder.add(order[first:last + 1].tolist(), common[first:last].tolist())
    return np.array(sorted((start, period, length) for (start, length), period in finder.found.items()),
                    np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _describe(texts: pa.Array, least_length: int, least_exponent: int) -> pa.Array:
    split = pc.ascii_split_whitespace(texts)
    flat, is_word = split.flatten(), pc.not_equal(split.flatten(), "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(is_word)])
    ends = before[split.offsets.to_numpy() - split.offsets[0].as_py()]
    flat, sizes = flat.filter(pa.array(is_word)), np.diff(ends)
    coded = flat.dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    # A 0 after every text moves its words on by the number of texts before.
    numbers = np.zeros(len(coded) + len(sizes), np.int64)
    numbers[np.arange(len(coded)) + text_of] = coded
    runs = runs_of(numbers, np.repeat(np.arange(len(sizes)), sizes + 1), least_length, least_exponent)
    starts = ends[:-1] + np.arange(len(sizes))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    again = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(again)[np.arange(len(coded)) + text_of] == 0
    kept_ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), flat.filter(pa.array(kept))), " ")
    columns = pa.StructArray.from_arrays(
        [pa.array(column) for column in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
    run_ends = np.searchsorted(owner, np.arange(len(sizes) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(sizes), pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), columns), collapsed],
        ["n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
              least_exponent: int = LEAST_EXPONENT) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``) with the runs of its text.

    Words are stretches without ASCII white space, numbered from 0. ``runs``
    has the start, length and period of every run, by start, then period.
    ``collapsed`` is the text with each run cut down to its first period and
    one space between words. ``n_words`` counts all words.

    A null text has no words, no runs and an empty ``collapsed``. Repeated
    rows and null ids are rows like any other, and an empty table gives no
    rows. Memory grows with the longest text.
    """
    def describe(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_describe(texts.slice(start, SLICE), least_length, least_exponent)
                                 for start in range(0, len(texts), SLICE)])

    found = F.arrow_udf(describe, FOUND)(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found")).select(
        "row", "found.*")
