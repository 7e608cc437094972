"""Token counts of texts at every prefix, for byte-level BPE tokenizers.

For every prefix of a piece of text there is exactly one last token that fits
both the bytes and the last token of the prefix before it. Walking through the
piece once therefore gives the token count of all its prefixes, each one more
than that of a shorter prefix. With these counts stored, questions about
truncation and budgets are lookups; the text isn't encoded again.

Pieces are what the tokenizer's own splitting rule gives: it never joins a word
to what stands before the white space in front of it, so counts of pieces add up.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from supplyplan.llm.word_cache import LATIN_WORD, WordCache, spell

#: How byte-level BPE splits text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space in front of a word with the word, or at the end of the text: what is split independently.
CHUNK = regex.compile(r"\s*\S+|\s+")
#: White space at the end of a text, if there are at least two characters of it.
SPACES = regex.compile(r"(?r)\s{2,}\Z")
PAIRS = 2_000_000
SLICE = 1000


class PrefixCounter:
    """Token counts at the prefixes of texts, as the library for ``tokenizer_json`` gives them."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model, self._vocabulary = tokenizer.model, frozenset(tokenizer.get_vocab())
        self._starts = frozenset(token[:size] for token in self._vocabulary for size in range(1, len(token) + 1))
        self._endings: dict[str, tuple[str, ...]] = {}
        special = [regex.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self._special = regex.compile("|".join(special) or r"(?!)")
        self._pairs: dict[tuple[str, str], bool] = {}
        self._stems: WordCache[array] = WordCache(lambda stem: array("i", self.piece(spell(stem))))
        self._words: WordCache[int] = WordCache(lambda word: self._chunk(" " + word))

    def _adjoin(self, left: str, right: str) -> bool:
        """Whether the encoding of ``left + right`` is these two tokens."""
        fits = self._pairs.get((left, right))
        if fits is None:
            if len(self._pairs) >= PAIRS:
                self._pairs.clear()
            fits = self._pairs[left, right] = [t.value for t in self._model.tokenize(left + right)] == [left, right]
        return fits

    def _tokens_ending(self, text: str) -> tuple[str, ...]:
        """Tokens with which the start of a token ends, the longest first."""
        tokens = self._endings.get(text)
        if tokens is None:
            tokens = self._endings[text] = tuple(text[at:] for at in range(len(text)) if text[at:] in self._vocabulary)
        return tokens

    def piece(self, spelled: str) -> list[int]:
        """Token count of every prefix of a piece in the byte alphabet, the empty one first."""
        starts, pairs = self._starts, self._pairs
        counts, last, tail = [0], [""], ""
        for end, character in enumerate(spelled, 1):
            # The last token lies within the longest ending with which a token starts.
            tail += character
            while tail not in starts:
                tail = tail[1:]
            for token in self._endings.get(tail) or self._tokens_ending(tail):
                start = end - len(token)
                if not start or pairs.get((last[start], token)) or self._adjoin(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def _chunk(self, chunk: str) -> int:
        """Tokens in a word with the white space in front of it."""
        latin = LATIN_WORD.fullmatch(chunk, 1 if chunk[:1] == " " else 0)
        if latin:
            return self._stems[chunk[:latin.end(1)]][-1] + len(latin[2])
        return sum(self._stems[piece][-1] for piece in PIECE.findall(chunk))

    def total(self, text: str) -> int:
        """Tokens in a whole text; each special token in it counts as one."""
        parts = self._special.split(text)
        return len(parts) - 1 + sum(self._chunk(chunk) for part in parts for chunk in CHUNK.findall(part))

    def totals(self, texts: pa.Array) -> np.ndarray:
        """``total`` of every text, looking at each different word once."""
        return self.within(texts, None)[0]

    def within(self, texts: pa.Array, budget: int | None) -> tuple[np.ndarray, np.ndarray]:
        """``total`` of every text and, given a budget, its ``fitting`` characters, looking at each different word once."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        used, of_word = coded.indices.to_numpy(), np.array(self._words.of(distinct), np.int64)
        ends = np.concatenate([[0], np.cumsum(of_word[used])])
        at = words.offsets.to_numpy() - words.offsets[0].as_py()
        totals, fitting = ends[at[1:]] - ends[at[:-1]], pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        # Single spaces split words apart exactly; only the first word has none in front of it.
        plain = pc.invert(pc.or_(pc.match_substring_regex(texts, r"^ |  | $|^$"), pc.match_substring(texts, "<|")))
        for row, (is_plain, first, end) in enumerate(zip(plain.to_pylist(), at[:-1], at[1:])):
            if not is_plain:
                text = texts[row].as_py()
                totals[row] = self.total(text)
                if budget is not None and totals[row] > budget:
                    fitting[row] = self.fitting(text, budget)
                continue
            less = of_word[used[first]] - self._chunk(distinct[used[first]])
            totals[row] -= less
            if budget is not None and totals[row] > budget:
                # The words that fit are found by their sums; only the next one is looked into.
                whole = int(np.searchsorted(ends[first + 1:end + 1], ends[first] + less + budget, "right"))
                before, word = [distinct[n] for n in used[first:first + whole]], distinct[used[first + whole]]
                if word[-1:].isspace() or before and before[-1][-1:].isspace():
                    fitting[row] = self.fitting(texts[row].as_py(), budget)
                    continue
                left = budget - (int(ends[first + whole] - ends[first] - less) if whole else 0)
                inside = self.prefixes(" " + word if whole else word)
                fitting[row] = len(" ".join(before)) + int(np.flatnonzero(inside <= left)[-1])
        return totals, fitting

    def prefixes(self, text: str) -> np.ndarray:
        """Token count of every prefix of ``text``, by code points, the empty one first."""
        counts, before = [0], 0
        for part, special in zip(self._special.split(text), [*self._special.findall(text), ""]):
            tail, tail_before = "", before
            for match in PIECE.finditer(part):
                tail, tail_before = match[0], before
                ends = np.cumsum([len(character.encode()) for character in tail])
                own = self._stems[tail]
                for size, end in enumerate(ends, 1):
                    # A cut contraction is no contraction: the apostrophe then stands alone.
                    cut = size < len(tail) and tail[0] == "'" and tail[1].isalpha() and size > 1
                    counts.append(before + (2 if cut else own[end]))
                run = match.start() and tail[0].isspace() and SPACES.search(part, 0, match.start() + 1)
                if run:
                    # Cut after its first space, a piece leaves that space to the white space before it.
                    counts[-len(tail)] = counts[-len(tail) - len(run[0])] + self._stems[run[0]][-1]
                before += own[-1]
            for size in range(1, len(special)):
                counts.append(tail_before + sum(self._stems[piece][-1] for piece in PIECE.findall(tail + special[:size])))
            if special:
                before += 1
                counts.append(before)
        return np.array(counts, np.int32)

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix of at most ``budget`` tokens, from the counts stored for its words.

        Counts of chunks add up, so only the chunk in which the budget runs out is looked into.
        """
        if self._special.search(text):
            return int(np.flatnonzero(self.prefixes(text) <= budget)[-1])
        at, left = 0, budget
        for match in CHUNK.finditer(text):
            own = self._chunk(match[0])
            if own > left:
                return at + int(np.flatnonzero(self.prefixes(match[0]) <= left)[-1])
            at, left = match.end(), left - own
        return len(text)


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json)


def token_budget(text: Column, tokenizer_file: str, budget: int) -> Column:
    """Struct of ``n_tokens``, the tokens in a text column, and ``fitting_chars``, its longest prefix within ``budget``.

    A null text counts as empty; begin, end and padding tokens don't count.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_json)
        parts = [counter.within(texts.slice(start, SLICE), budget) for start in range(0, max(1, len(texts)), SLICE)]
        totals, fitting = map(np.concatenate, zip(*parts))
        return pa.StructArray.from_arrays([pa.array(totals), pa.array(fitting)], ["n_tokens", "fitting_chars"])

    return F.arrow_udf(count, "n_tokens long, fitting_chars long")(F.coalesce(text, F.lit("")))


def prefix_counts(text: Column, tokenizer_file: str) -> Column:
    """Array with the token count of every prefix of a text: element n + 1 is for its first n characters."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_json)
        return pa.array([counter.prefixes(text) for text in texts.to_pylist()], pa.list_(pa.int32()))

    return F.arrow_udf(count, "array<int>")(F.coalesce(text, F.lit("")))


def longest_prefix(counts: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, given ``prefix_counts``."""
    return F.array_max(F.transform(counts, lambda count, size: F.when(count <= budget, size)))
