"""Similar descriptions by the index, against comparing all pairs. Descriptions are made up for the tests."""

import random

import pytest

from supplyplan.operators import similar_items

WORDS = ["TUBE", "CREAM", "Gel", "5ML", "50ML", "café", "ÖL", "base", "x", "10"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain(text):
    return " ".join((text or "").upper().split())


def test_best_match_of_all_pairs(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(WORDS) for _ in range(draw.randint(1, 6))) for _ in range(160)]
    texts = ["".join(letter for letter in text if draw.random() > 0.06) for text in texts]
    texts += [None, "", "   ", "a", "A", "ab", "  tube \t cream 5ml", "TUBE CREAM 5ML", "TUBE CREAM 5M" * 20, "TUBE CREAM 5N" * 20]
    rows = [(f"H{n:03}", text) for n, text in enumerate(texts)] + [("F1", "TUBE"), ("R1", "TUBE")]
    routed = {key for key, _ in rows if draw.random() < 0.5} | {"F1"}
    operations = [(key, None) for key in routed for _ in range(2)] + [(key, "X") for key, _ in rows]
    found = similar_items.similar_routings(spark.createDataFrame(rows, "material string, description string"),
                                           spark.createDataFrame(operations, "material string, deletion_flag string")).collect()
    want = []
    for key, text in rows:
        if key[0] != "H" or key in routed:
            continue
        near = [(distance(plain(text), plain(other)), name, other) for name, other in rows
                if name[0] == "H" and name in routed and plain(text) and plain(other)]
        near = [(d, name, other) for d, name, other in near if d <= 0.25 * max(len(plain(text)), len(plain(other)))]
        best = min(near, default=(None, None, None))
        want.append((key, text, best[1], best[2], best[0]))
    assert sorted(map(tuple, found)) == sorted(want)
    assert 10 < sum(row.distance is not None for row in found) < len(found)


def test_a_share_beyond_the_index_is_refused(spark):
    rows = spark.createDataFrame([("A",)], "text string")
    with pytest.raises(ValueError):
        similar_items.similar_texts(rows, rows, 0.5)


def test_nearest_texts_are_looked_for_within_few_edits_first(spark):
    draw = random.Random(5)
    sizes = ["5ML", "50ML", "250ML", "10G"]
    texts = sorted({f"{draw.choice(WORDS)} {draw.choice(WORDS)} {draw.choice(sizes)}".upper() for _ in range(150)}
                   | {"GEL TUBE 5ML " * n + draw.choice(WORDS).upper() for n in (9, 10, 11, 12)})
    asked, known = texts[::3], [text for n, text in enumerate(texts) if n % 3]
    frames = [spark.createDataFrame([(text,) for text in side], "text string") for side in (asked, known)]
    pairs = {(a, k): distance(a, k) for a in asked for k in known}
    pairs = {pair: edits for pair, edits in pairs.items() if edits <= 0.25 * max(map(len, pair))}
    assert {(row.asked, row.known): row.distance for row in similar_items.similar_texts(*frames, 0.25).collect()} == pairs

    nearest = {a: min(edits for (one, _), edits in pairs.items() if one == a) for a, _ in pairs}
    found = {(row.asked, row.known): row.distance for row in similar_items.nearest_texts(*frames, 0.25).collect()}
    assert found.items() >= {pair: edits for pair, edits in pairs.items() if edits == nearest[pair[0]]}.items()
    assert found.items() < pairs.items()
