"""Runs found through the suffix array, against trying every period at every word."""

import random
import re

import numpy as np
import pytest

from supplyplan.llm import periodic_runs
from tests.llm.rows import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least_length=6, least_exponent=4):
    runs, numbers = {}, np.unique(words or [""], return_inverse=True)[1]
    for period in range(1, len(words) // least_exponent + 1):
        equal = np.concatenate([[False], numbers[:-period] == numbers[period:], [False]])
        for start, end in np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).tolist():
            if end - start + period >= max(least_length, least_exponent * period):
                runs.setdefault((start, end - start + period), period)
    return sorted((start, length, period) for (start, length), period in runs.items())


def collapse(words, runs):
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def check(docs, **options):
    rows = periodic_runs.find_runs(docs, **options).collect()
    for found in rows:
        words = WORD.findall(found.row.text or "")
        runs = plain_runs(words, **options)
        assert ([tuple(run) for run in found.runs], found.collapsed, found.n_words) == (runs, collapse(words, runs), len(words))
    return rows


def test_runs_of_odd_texts(spark):
    docs = documents(spark)
    rows = check(docs)
    assert len(rows) == docs.count() and sum(len(row.runs) for row in rows) > 1


def test_runs_of_made_up_periodic_texts(spark):
    draw = random.Random(11)
    texts = ["a " * 4000, "a b " * 900 + "a", "x\x1fy " * 6, " ".join(["a b c a b c a"] * 40), ("a " * 7 + "b ") * 30]
    for _ in range(150):
        parts = [" ".join(draw.choice("abcd") for _ in range(draw.randint(1, 9))) for _ in range(draw.randint(1, 6))]
        texts.append(" ".join(" ".join([part] * draw.choice([1, 1, 2, 4, 7])) for part in parts * draw.randint(1, 3)))
    rows = check(documents(spark, texts))
    assert sum(len(row.runs) for row in rows) > 100
    check(documents(spark, texts[5:60]), least_length=3, least_exponent=3)


def test_many_places_of_one_line_in_a_long_text(spark):
    texts = [" ".join(f"{at} {prose(1, 8)}" for at in range(20_000)), " ".join([prose(2, 5000)] * 4)]
    found = [row.runs for row in periodic_runs.find_runs(documents(spark, texts).limit(2)).orderBy("row.doc_id").collect()]
    assert found == [[], [(0, 20_000, 5000)]]


def test_empty_table_and_short_exponents(spark):
    assert periodic_runs.find_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.RunFinder(np.zeros(1, int), least_exponent=2)
