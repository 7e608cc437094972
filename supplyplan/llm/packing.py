"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut into full sequences and one shorter piece each. The pieces
are packed over their length histogram, which has at most one row per length:
lengths are placed from the longest to the shortest, each into the open
packing patterns with the most room left, and only the number of sequences
that follow a pattern is updated. Patterns become sequences again by rank: the
k-th piece of a length takes the k-th place that the patterns have for it.

Ranks need no global sort. Every task numbers its own pieces of each length,
and the counts per task and length are added up to find where it starts.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from supplyplan.llm.scratch import Scratch
from supplyplan.llm.word_cache import LATIN_WORD, WordCache, spell

BATCH_BYTES = 8_000_000


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of texts for a lower-casing tokenizer with word ends, which joins nothing across white space.

    Words repeat, so the ids of each are remembered.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._stems: WordCache[bytes] = WordCache(
            lambda stem: _packed([token.id for token in self._model.tokenize(spell(stem))]))
        self._marks = {mark: self._encode(mark) if mark else b"" for mark in ("", ",", ".")}

    def _encode(self, word: str) -> bytes:
        return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def _of_words(self, words: list[str]) -> list[bytes]:
        latin = list(map(LATIN_WORD.fullmatch, words))
        stems = iter(self._stems.of([match[1].lower() for match in latin if match]))
        return [next(stems) + self._marks[match[2]] if match else self._encode(word) for word, match in zip(words, latin)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids end."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        ids = self._of_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        # Laid out in text order, the words' ids lie end to end.
        in_order = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, offsets, gathered = in_order.buffers()
        ends = np.frombuffer(offsets, np.int64, len(in_order) + 1) // 4
        return np.frombuffer(gathered, "<u4", ends[-1]), ends[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``BATCH_BYTES`` of text, so that few texts are expanded at once."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) if batch.num_rows else []
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BATCH_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096,
               text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Pieces of at most ``max_tokens`` tokens of every document, followed by ``end_id``.

    Returns the columns ``carry`` as a struct ``doc``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens``, ``ids`` (unsigned
    little-endian 32-bit token ids), and ``task`` and ``task_rank``, which
    number the pieces of one length. A null text counts as empty, so it gives
    one piece that holds ``end_id`` alone. Repeated rows give pieces each.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_json), TaskContext.get().partitionId()
        seen = np.zeros(max_tokens + 1, np.int64)
        for batch in _small_batches(batches):
            ids, ends = encoder.encode(pc.fill_null(batch["text"], ""))
            source, rows, start = [], [], 0
            for row, end in enumerate(ends.tolist()):
                own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                for at in range(0, len(own), max_tokens):
                    piece = own[at:at + max_tokens]
                    source.append(row)
                    rows.append((at, len(piece), len(own), piece.tobytes(), task, int(seen[len(piece)])))
                    seen[len(piece)] += 1
                start = end
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()])]
            yield pa.RecordBatch.from_arrays([batch["doc"].take(pa.array(source)), *columns], names=schema.names)

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), F.col(f"`{text_col}`").alias("text"))
    schema = StructType([rows.schema["doc"]])
    for name, kind in [("start", "long"), ("length", "long"), ("doc_tokens", "long"), ("ids", "binary"),
                       ("task", "long"), ("task_rank", "long")]:
        schema = schema.add(name, kind)
    return rows.mapInArrow(cut, schema)


def fill_patterns(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns with the number of sequences that follow each.

    ``histogram`` has the number of pieces of each length. A pattern lists
    the lengths in a sequence, longest first.
    """
    patterns: dict[int, list[tuple[int, tuple[int, ...]]]] = {}  # by room left
    rooms: list[int] = []  # heap of the rooms that occur, largest first

    def open_pattern(room: int, count: int, pattern: tuple[int, ...]) -> None:
        if not patterns.get(room):
            heapq.heappush(rooms, -room)
        patterns.setdefault(room, []).append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left, changed = histogram[length], []
        while left and rooms and -rooms[0] >= length:
            room = -rooms[0]
            count, pattern = patterns[room].pop()
            if not patterns[room]:
                heapq.heappop(rooms)
            placed = min(count, left)
            if count > placed:
                open_pattern(room, count - placed, pattern)
            # As many of this length as are left for each sequence, so that a frequent length needs few patterns.
            each = max(1, min(room // length, left // placed))
            changed.append((room - each * length, placed, pattern + (length,) * each))
            left -= placed * each
        if left:
            each = max_tokens // length
            whole, rest = divmod(left, each)
            if whole:
                changed.append((max_tokens - each * length, whole, (length,) * each))
            if rest:
                changed.append((max_tokens - rest * length, 1, (length,) * rest))
        for room, count, pattern in changed:
            open_pattern(room, count, pattern)
    return [entry for room in sorted(patterns) for entry in patterns[room]]


def places(patterns: list[tuple[int, tuple[int, ...]]], max_tokens: int) -> dict[str, np.ndarray]:
    """Where the k-th piece of a length goes, as runs sorted by ``key``.

    ``key`` is the length and the first rank of a run in one number; pieces
    of the run lie at ``offset`` in the sequences from ``sequence`` on.
    """
    used = np.zeros(max_tokens + 1, np.int64)
    runs, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in pattern:
            runs.append(((length << 48) + used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    key, sequences, offsets = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return {"key": key, "sequence": sequences, "offset": offsets}


def assign_sequences(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``task`` and ``task_rank``.

    ``pieces`` is read more than once, so it should be a written table.
    Sequences are numbered from 0, and the pieces of one lie end to end.
    """
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counted = Scratch(pieces.sparkSession, "packing").write(counts.select("length", "task", "n", before.alias("before")), "counts")
    histogram = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(places(fill_patterns(histogram, max_tokens), max_tokens))

    def find(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        run = np.searchsorted(runs.value["key"], (length << 48) + rank, "right") - 1
        sequence = runs.value["sequence"][run] + (length << 48) + rank - runs.value["key"][run]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(runs.value["offset"][run])], ["sequence_id", "offset"])

    place = F.arrow_udf(find, "sequence_id long, offset long")(F.col("length"), F.col("task_rank") + F.col("before"))
    kept = [c for c in pieces.columns if c not in ("task", "task_rank")]
    return (pieces.join(counted.drop("n"), ["length", "task"]).withColumn("place", place)
            .select(*kept, "place.sequence_id", "place.offset"))
