"""Benchmark passages found by one scan, against looking up every window of words."""

import re

from supplyplan.llm import decontamination
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, prose(2, 40)), (2, prose(3, 10)), (3, "Hello world"), (4, None), (5, "..."), (6, prose(3, 12)), (7, "日本語"),
         (None, prose(4, 30)), (1, prose(5, 11))]


def words(text):
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in WORD.findall(text or "")]


def plain_search(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        size = min(window, len(other))
        windows = {tuple(other[at:at + size]) for at in range(len(other) - size + 1)} if other else set()
        for at in range(len(own) - size + 1 if windows else 0):
            if tuple(own[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found |= {str(item)} if item is not None else set()
    return len(own), sorted(hit), sorted(found)


def check(spark, **options):
    texts = odd_texts() + [f"{prose(7, 30)}. {prose(2, 40).upper().replace(' ', ' - ')}\n!{prose(3, 12)}", prose(2, 9)]
    found = decontamination.find_passages(documents(spark, texts), spark.createDataFrame(ITEMS, "item_id long, text string"),
                                          **options).collect()
    assert len(found) == documents(spark, texts).count()
    for row in found:
        in_spans = [at for span in row.words for at in range(span.start, span.stop)]
        assert (row.n_words, in_spans, row["items"]) == plain_search(row.row.text, ITEMS) and row.n_hit == len(in_spans)
        passages = [row.row.text[span.start:span.stop] for span in row.spans]
        assert [word for passage in passages for word in words(passage)] == [words(row.row.text)[at] for at in in_spans]
    assert sum(row.n_hit > 0 for row in found) > 5


def test_passages_in_odd_texts(spark):
    check(spark)


def test_a_large_benchmark_is_scanned_in_parts(spark):
    check(spark, bytes_per_scan=300)


def test_clean_documents_stay_and_tables_may_be_empty(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, prose(4, 30))], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontamination.find_passages(documents(spark, []), items).count() == 0
