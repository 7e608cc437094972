"""Results of the corpus queries over whole tables, against plain Python versions."""

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from tokenizers import Tokenizer

from supplyplan.llm import queries
from tests.llm.test_duplicates import plain_fingerprint
from tests.llm.test_corpus_rules import plain_measures, plain_targets

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows_of(tables, table, *columns):
    return duckdb.sql(f"select {', '.join(columns)} from '{tables}/{table}.parquet'").fetchall()


def same(frame, columns, expected):
    assert Counter(map(tuple, frame.select(*columns).collect())) == Counter(expected)


def test_near_copies(spark, tables):
    docs = [(doc, plain_fingerprint(text)) for doc, text in rows_of(tables, "documents", "doc_id", "text")]
    prints = sorted({fp for _, fp in docs})
    root = {fp: fp for fp in prints}

    def find(fp):
        while root[fp] != fp:
            fp = root[fp]
        return fp

    for at, a in enumerate(prints):
        for b in prints[at + 1:]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    smallest = {}
    for doc, fp in docs:
        if doc is not None:
            smallest[find(fp)] = min(doc, smallest.get(find(fp), doc))
    same(queries.near_copies(spark, tables), ["doc_id", "fingerprint", "component_id"],
         [(doc, f"{fp:016x}", smallest.get(find(fp))) for doc, fp in docs])


def test_archived_pages(spark, tables):
    pages = [(page, (html or "").encode()) for page, html in rows_of(tables, "pages", "page_id", "html")]
    largest = {}
    for page, payload in pages:
        if page is not None:
            largest[payload] = max(page, largest.get(payload, page))
    expected = []
    for page, payload in pages:
        again = len(payload) >= 1000 and largest.get(payload, page) != page
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response",
                         largest[payload] if again else None))
    same(queries.archived_pages(spark, tables), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], expected)


def test_exact_copies(spark, tables):
    docs = [(doc, (text or "").translate(LOWER)) for doc, text in rows_of(tables, "documents", "doc_id", "text")]
    groups = defaultdict(list)
    for doc, text in docs:
        groups[text].append(doc)
    keep = {text: max((doc for doc in group if doc is not None), default=None) for text, group in groups.items()}
    same(queries.exact_copies(spark, tables), ["doc_id", "keep_id", "group_size", "text_sha256"],
         [(doc, keep[text], len(groups[text]), hashlib.sha256(text.encode()).hexdigest()) for doc, text in docs])
    kept = queries.exact_copies(spark, tables).filter("kept").select("keep_id", "text_sha256").collect()
    assert len(kept) == len(groups) and {row.keep_id for row in kept} == set(keep.values())


def test_toxic_documents(spark, tables):
    found = queries.toxic_documents(spark, tables).collect()
    assert Counter((row.doc_id, row.held_out) for row in found) == Counter(
        (doc, doc is not None and zlib.crc32(str(doc).encode()) % 4 == 2) for doc, in rows_of(tables, "documents", "doc_id"))
    assert all(0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3) for row in found)


def test_document_tokens(spark, tables):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    count = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    same(queries.document_tokens(spark, tables), ["doc_id", "n_bytes", "n_tokens", "over_limit"],
         [(doc, len((text or "").encode()), count(text), count(text) > 1024) for doc, text in rows_of(tables, "documents", "doc_id", "text")])


def test_document_quality(spark, tables):
    docs = [(doc, plain_measures(text)) for doc, text in rows_of(tables, "documents", "doc_id", "text")]
    found = queries.document_quality(spark, tables)
    same(found, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
         [(doc, *counts, counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) for doc, counts in docs])
    assert found.filter("kept and base_failed or kept is null").count() == 0


def test_sharded_documents(spark, tables):
    placed = queries.sharded_documents(spark, tables)
    same(placed, ["doc_id", "text", "source"], rows_of(tables, "documents", "doc_id", "text", "source"))
    assert placed.filter("shard is null").count() == 0


def test_mixed_documents(spark, tables):
    docs = [(doc, source, len(WORD.findall(text or ""))) for doc, source, text in rows_of(tables, "documents", "doc_id", "source", "text")]
    words = Counter()
    for _, source, size in docs:
        words[source] += size
    targets = plain_targets(words)
    found = queries.mixed_documents(spark, tables).collect()
    assert Counter((row.doc_id, row.size, row.source_size, round(row.target, 2)) for row in found) == Counter(
        (doc, size, words[source], round(targets[source], 2)) for doc, source, size in docs)
    assert all(row.taken <= 3 * row.size for row in found)
    assert sum(row.taken for row in found) == pytest.approx(sum(words.values()), rel=0.05)


def test_packed_sequences(spark, tables):
    tokenizer, pieces = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")), queries.packed_sequences(spark, tables).collect()
    sizes = Counter((doc, len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1)
                    for doc, text in rows_of(tables, "documents", "doc_id", "text"))
    assert Counter((row.doc_id, row.doc_tokens) for row in pieces if row.start == 0) == sizes
    assert sum(row.length for row in pieces) == sum(size * n for (_, size), n in sizes.items())
    filled = Counter()
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 4096
