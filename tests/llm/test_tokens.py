import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplyplan.llm import packing, token_counts
from supplyplan.llm.queries import pack, tokenizer_file
from tests.llm.rows import documents, odd_texts, prose


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def counter():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.PrefixCounter(file.read())


def test_counts_match_the_tokenizer(spark, byte_tokenizer):
    docs = documents(spark).select("text", token_counts.token_budget(F.col("text"), tokenizer_file("byte_bpe_50k.json"), 100).alias("t")).select("text", "t.*")
    for row in docs.withColumnRenamed("n_tokens", "n").collect():
        assert row.n == len(byte_tokenizer.encode(row.text or "", add_special_tokens=False).ids), (row.text or "")[:80]
        fits = lambda size: len(byte_tokenizer.encode((row.text or "")[:size], add_special_tokens=False).ids) <= 100
        assert fits(row.fitting_chars) and (row.fitting_chars == len(row.text or "") or not fits(row.fitting_chars + 1))


@settings(max_examples=150, deadline=None)
@given(text=st.text(st.sampled_from("ab e'srelt.,! \n\té日🎉1<|>") | st.characters(codec="utf-8"), max_size=25))
@example(text=" \x850")
@example(text="so \u2003\x850 it")
def test_every_prefix_matches_the_tokenizer(counter, byte_tokenizer, text):
    encode = lambda t: len(byte_tokenizer.encode(t, add_special_tokens=False).ids)
    assert counter.prefixes(text).tolist() == [encode(text[:size]) for size in range(len(text) + 1)]
    assert counter.totals(pa.array([text]))[0] == encode(text)
    for budget in range(len(text)):
        fits = max(size for size in range(len(text) + 1) if encode(text[:size]) <= budget)
        assert counter.fitting(text, budget) == fits
        # The second of two texts starts in the middle of the words of both.
        totals, fitting = counter.within(pa.array(["so it is", text]), budget)
        assert (totals[1], fitting[1]) == (encode(text), fits if encode(text) > budget else len(text))


def test_truncation_needs_no_encoding(spark, byte_tokenizer):
    text = prose(3, 50)
    counts = token_counts.prefix_counts(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    size = spark.createDataFrame([(text,)], "text string").select(token_counts.longest_prefix(counts, 20)).first()[0]
    fits = [n for n in range(len(text) + 1) if len(byte_tokenizer.encode(text[:n]).ids) <= 20]
    assert size == max(fits)


def test_frequent_words_are_looked_at_once():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter, seen = token_counts.PrefixCounter(file.read()), []
    counter._words = token_counts.WordCache(lambda word: seen.append(word) or counter._chunk(" " + word))
    totals = [counter.totals(pa.array([prose(3, 50)]))[0] for _ in range(3)]
    assert len(set(totals)) == 1 and len(seen) == len(set(seen)) > 0


def test_a_slice_of_texts_gives_the_same_ids():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    texts = pa.array([text or "" for text in odd_texts()])
    ids, ends = encoder.encode(texts)
    part, part_ends = encoder.encode(texts.slice(2))
    assert part.tolist() == ids[ends[1]:].tolist() and part_ends.tolist() == (ends[2:] - ends[1]).tolist()
    for empty in ([], ["", ""]):
        assert [part.tolist() for part in encoder.encode(pa.array(empty, pa.string()))] == [[], [0] * len(empty)]


def test_word_ids_match_the_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        ids, ends = packing.WordEncoder(file.read()).encode(pa.array([text or "" for text in odd_texts()]))
    plain, start = Tokenizer.from_file(path), 0
    for text, end in zip(odd_texts(), ends):
        assert ids[start:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids
        start = end


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=30))
def test_patterns_hold_every_piece_once(histogram):
    patterns, found = packing.fill_patterns(histogram, 64), Counter()
    for count, pattern in patterns:
        assert count > 0 and sum(pattern) <= 64
        found.update({length: count * times for length, times in Counter(pattern).items()})
    assert found == histogram


def test_packed_pieces_cover_documents_and_sequences(spark):
    docs = documents(spark).filter("doc_id is not null").dropDuplicates(["doc_id"])
    tokenizer, sequences, pieces = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), defaultdict(list), defaultdict(list)
    for row in pack(docs).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for row in docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[row.doc_id], key=lambda piece: piece.start)
        assert [piece.start for piece in own] == np.cumsum([0] + [piece.length for piece in own[:-1]]).tolist()
        assert sum(piece.length for piece in own) == len(ids) == own[0].doc_tokens
        for piece in own:
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert sorted(sequences) == list(range(len(sequences)))


def test_packing_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark)
    placed = pack(docs).select("sequence_id", "offset").collect()
    assert len(placed) == len(set(placed)) >= docs.count()
    assert pack(documents(spark, [])).count() == 0


