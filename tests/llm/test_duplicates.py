import string
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from supplyplan.llm import exact_duplicates, near_duplicates
from supplyplan.llm.components import connect
from supplyplan.llm.scratch import Scratch
from tests.llm.rows import documents, odd_texts, prose

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def normal(text):
    return (text or "").translate(LOWER)


def highest(ids):
    return max((i for i in ids if i is not None), default=None)


def test_copies_match_a_dictionary_of_texts(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[normal(row.text)].append(row.doc_id)
    expected = sorted(((i, highest(ids), len(ids), i == highest(ids)) for ids in groups.values() for i in ids), key=str)
    found = exact_duplicates.find_copies(docs, carry=["fp"]).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == expected


def test_one_row_of_each_text_is_left(spark):
    docs = documents(spark)
    left = exact_duplicates.drop_copies(docs)
    assert left.columns == docs.columns
    texts = [normal(row.text) for row in left.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {normal(text) for text in odd_texts()}


def test_texts_that_part_late_stay_apart(spark):
    start = "y" * 70_000
    docs = documents(spark, [start + "a", start + "b", start + "a", start])
    ids = {row.doc_id for row in exact_duplicates.drop_copies(docs.filter("doc_id is not null")).collect()}
    assert ids == {1, 2, 3}


def test_steps_cover_the_longest_text_within_an_int():
    steps = list(exact_duplicates.digits())
    assert [start for start, _ in steps] == [0, *np.cumsum([width for _, width in steps])[:-1]]
    assert sum(steps[-1]) == exact_duplicates.LONGEST and all(start + 1 + width < 2**31 for start, width in steps)


def test_narrow_digits_find_the_same_copies(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "FIRST_BYTES", 1)
    monkeypatch.setattr(exact_duplicates, "GROWTH", 2)
    monkeypatch.setattr(exact_duplicates, "LONGEST", 40)
    docs = documents(spark, ["z" * 40, "z" * 39 + "y", "z" * 40, "z" * 39, "Z" * 40])
    assert {row.doc_id for row in exact_duplicates.drop_copies(docs).collect()} == {1, 3, 4}


@pytest.mark.parametrize("drop", [exact_duplicates.drop_copies, near_duplicates.drop_near_copies])
def test_empty_table(spark, drop):
    assert drop(documents(spark, [])).count() == 0


def plain_fingerprint(text):
    words = [w.encode() for w in normal(text).replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [b" ".join(words[at:at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes) > 0)


def test_fingerprints_match_a_bit_by_bit_vote():
    for text in odd_texts():
        assert near_duplicates.text_fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_pairs_match_all_comparisons(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 60)
    prints = {int(p) for p in base} | {int(p ^ sum(1 << int(b) for b in draw.choice(63, bits))) for p in base for bits in (1, 2, 3)}
    prints |= {0, -1, 1, 3, 7, -(1 << 63), -2}
    expected = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = near_duplicates.near_pairs(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert len(found) == len(expected) and {frozenset(pair) for pair in found} == expected


def test_every_flip_of_two_bits_is_found_once(spark):
    base = 0x0123456789ABCDEF
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    flipped = [signed(base ^ (1 << i | 1 << j)) for i in range(64) for j in range(i, 64)]
    pairs = near_duplicates.near_pairs(spark.createDataFrame([(p,) for p in [signed(base), *flipped]], "fp long"))
    found = [pair for pair in map(tuple, pairs.collect()) if signed(base) in pair]
    assert len(found) == len(flipped) and {p for pair in found for p in pair} == {signed(base), *flipped}
    with pytest.raises(ValueError):
        near_duplicates.near_pairs(pairs.select(pairs["a"].alias("fp")), 3)


def test_cells_of_fingerprints_are_not_sent_to_every_executor(spark):
    prints = Scratch(spark, "t").write(spark.createDataFrame([(1, 5), (3, 6), (1 << 40, 7)], "id long, fp long"), "prints")
    for frame in (near_duplicates.near_pairs(prints), near_duplicates.near_copy_groups(prints, "id")):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 340)] + [(700, 701), (701, 702), (702, 700), (9, 9)]
    roots = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "t")).collect()}
    groups = defaultdict(set)
    for node, root in roots.items():
        groups[root].add(node)
    assert sorted(map(len, groups.values())) == [3, 41, 61]


def test_one_document_of_each_near_group_is_left(spark):
    long = prose(8, 5000)
    docs = documents(spark, [long, long + " end", prose(9, 400), long.replace("b", "B"), None, "", prose(10, 300)])
    left = near_duplicates.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == [0, 2, 4, 6]
