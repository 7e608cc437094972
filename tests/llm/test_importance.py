"""Importance resampling against plain counting and a full sort."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from supplyplan.llm import importance
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, prose(5, 100)), (2, "Hello World"), (3, None), (3, "")]


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return len(words), [crc32(feature.encode()) % 10_000 for feature in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, items):
    described = [(doc_id, *features(text)) for doc_id, text in docs]
    corpus = Counter(bucket for _, _, found in described for bucket in found)
    target = Counter(bucket for _, text in items for bucket in features(text)[1])
    ratio = lambda b: (target[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (target.total() + 10_000))
    gain = [math.floor(1000 * math.log(ratio(bucket))) for bucket in range(10_000)]
    rows = []
    for doc_id, n_words, found in described:
        weight = sum(gain[bucket] for bucket in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append((doc_id, n_words, len(found), weight, weight + noise))
    return rows


def test_weights_scores_and_ranks(spark):
    docs = documents(spark, odd_texts() + [prose(seed, seed) for seed in range(10, 130)])
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = importance.resample(docs, items).collect()
    want = plain_resample([(row.doc_id, row.text) for row in docs.collect()], ITEMS)
    key = lambda row: tuple((value is not None, value or 0) for value in row)
    assert sorted([(r.row.doc_id, r.n_features, r.weight, r.score) for r in found], key=key) == sorted(
        [(row[0], *row[2:]) for row in want], key=key)
    eligible = sorted(((-row[4], row[0] is not None, row[0] or 0) for row in want if row[1] >= 20))
    drawn = sorted((r.rank, (-r.score, r.row.doc_id is not None, r.row.doc_id or 0)) for r in found if r.rank)
    assert drawn == list(enumerate(eligible[:len(eligible) // 4], 1))


def test_kth_key_among_ties(spark):
    keys = spark.range(3000).select((F.col("id") % 7 % 3).alias("score"), (F.col("id") % 50).alias("id"),
                                    F.col("id").alias("place")).cache()
    in_order = sorted(((row.score, row.id, row.place) for row in keys.collect()), key=lambda key: (-key[0], key[1], key[2]))
    for k in (1, 2, 1499, 3000):
        assert tuple(importance.select_kth(keys, k, pivots=5).values()) == in_order[k - 1]
    assert importance.select_kth(keys, 0) is None and importance.select_kth(keys, 3001) is None


def test_empty_tables(spark):
    none, items = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert importance.resample(none, items).count() == 0
    assert importance.resample(documents(spark), items).filter("rank is not null").count() > 0
