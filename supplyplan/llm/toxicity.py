"""Toxic documents, by a recurrent classifier over overlapping windows of words.

Every word is given by how much more often it stands in toxic than in clean
training documents, and by the same figure for its three-character sequences,
which also covers words never seen whole. A bidirectional gated recurrent
network reads windows of words, pools them by attention and scores each
window. A document is as toxic as its worst window.

The network is fitted on the driver to a bounded sample of labelled documents.
Scoring covers all windows of whole texts, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyplan.llm.recurrent import RecurrentClassifier

WINDOW, STRIDE, HIDDEN = 32, 16, 8
TABLE_BITS = 18
SLICE_BYTES = 500_000
CHUNK = 2048
FIT_SLICE = 100
#: Largest number of labelled documents the classifier is fitted to.
TRAINING_DOCUMENTS = 4000
#: Size in bytes of the longest document it is fitted to; with the number above, this bounds what the fit holds.
LONGEST_TRAINED = 200_000

#: Lower-cased byte for letters and digits, 0 for whatever separates words.
LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 0 for b in range(256)], np.uint8)
MIX = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))


@dataclass
class Words:
    """Words of many texts end to end: table places of words and of their characters' sequences."""

    text: np.ndarray  # number of the text of each word
    word: np.ndarray
    first: np.ndarray  # where each word's characters start
    characters: np.ndarray

    def of_character(self) -> np.ndarray:
        """Number of the text of each character."""
        return np.repeat(self.text, np.diff(self.first, append=len(self.characters)))


def _places(values: np.ndarray) -> np.ndarray:
    return (values * MIX >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def find_words(texts: list[bytes]) -> Words:
    """Runs of letters and digits in ``texts``, A-Z lower-cased."""
    letters = LETTERS[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    at = np.flatnonzero(letters)
    starts = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    lengths = np.diff(starts, append=len(at))
    inside = np.minimum(np.arange(len(at)) - np.repeat(starts, lengths), len(POWERS) - 1)
    own = letters[at].astype(np.uint64)
    around = (letters[at - 1].astype(np.uint64) << np.uint64(16)) | (own << np.uint64(8)) | letters[at + 1]
    ends = np.cumsum([len(text) + 1 for text in texts])
    sums = np.add.reduceat(own * POWERS[inside], starts) if len(starts) else np.empty(0, np.uint64)
    return Words(np.searchsorted(ends, at[starts], "right"), _places(sums), starts, _places(around))


@dataclass
class Evidence:
    """In how many toxic and clean training documents each table place occurs."""

    toxic: np.ndarray
    clean: np.ndarray
    n_toxic: int
    n_clean: int

    @classmethod
    def start(cls, labels: np.ndarray) -> Evidence:
        none = np.zeros(1 << TABLE_BITS, np.int64)
        return cls(none, none.copy(), int(labels.sum()), int((1 - labels).sum()))

    def add(self, text: np.ndarray, places: np.ndarray, labels: np.ndarray) -> None:
        """Count texts not seen before; ``labels`` are those of text 0, 1, and so on."""
        pairs = np.unique(text.astype(np.int64) << TABLE_BITS | places)
        of, toxic = pairs & (1 << TABLE_BITS) - 1, labels[pairs >> TABLE_BITS] == 1
        self.toxic += np.bincount(of[toxic], minlength=len(self.toxic))
        self.clean += np.bincount(of[~toxic], minlength=len(self.clean))

    def ratios(self, places: np.ndarray | slice = slice(None), own: np.ndarray | None = None) -> np.ndarray:
        """Log ratio of the shares of toxic and clean documents; ``own`` labels the document that is left out."""
        toxic, clean, least = self.toxic[places], self.clean[places], 2 / max(1, self.n_toxic)
        if own is not None:
            toxic, clean = toxic - own, clean - (1 - own)
        return np.log((toxic / max(1, self.n_toxic) + least) / (clean / max(1, self.n_clean) + least)).astype(np.float32)


def _inputs(words: Words, of_word: np.ndarray, of_characters: np.ndarray) -> np.ndarray:
    """Vectors of all words, and one of zeros that stands for the end of a text."""
    vectors = np.zeros((len(words.word) + 1, 4), np.float32)
    if len(words.word):
        lengths = np.diff(words.first, append=len(words.characters))
        vectors[:-1] = np.stack([of_word, np.add.reduceat(of_characters, words.first) / lengths,
                                 np.minimum.reduceat(of_characters, words.first), np.ones(len(of_word))], axis=1)
    return vectors


def _windows(text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all overlapping windows (steps, windows), and the text of each window."""
    counts = np.bincount(text, minlength=n_texts)
    n = np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1
    owner, first = np.repeat(np.arange(n_texts), n), np.cumsum(counts) - counts
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    at = first[owner] + turn * STRIDE + np.arange(WINDOW)[:, None]
    return np.where(at < (first + counts)[owner], at, len(text)), owner


@dataclass
class ToxicityModel:
    """Fitted tables, network and the logistic scale from the worst window to a probability."""

    of_word: np.ndarray
    of_characters: np.ndarray
    network: RecurrentClassifier
    slope: float
    shift: float

    def worst(self, texts: list[bytes]) -> np.ndarray:
        """Score of the worst window of each text."""
        words = find_words(texts)
        vectors = _inputs(words, self.of_word[words.word], self.of_characters[words.characters])
        return _worst(self.network, vectors, *_windows(words.text, len(texts)), len(texts))

    def probabilities(self, texts: Iterator[str | None]) -> np.ndarray:
        """Toxicity from 0 to 1 of whole texts; a null text counts as empty."""
        found: list[float] = []
        slices: list[bytes] = []
        owners: list[int] = []
        size = 0

        def score() -> None:
            for owner, worst in zip(owners, self.worst(slices) if slices else ()):
                found[owner] = max(found[owner], float(worst))
            slices.clear()
            owners.clear()

        for text in texts:
            found.append(-np.inf)
            for part in _parts((text or "").encode("utf-8", "surrogatepass")):
                slices.append(part)
                owners.append(len(found) - 1)
                size += len(part)
                if size >= SLICE_BYTES:
                    score()
                    size = 0
        score()
        return 1 / (1 + np.exp(-np.clip(self.slope * np.array(found) + self.shift, -30, 30)))


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` in slices of whole words that have exactly the windows of the uncut text."""
    if len(text) <= SLICE_BYTES:
        yield text
        return
    letters = LETTERS[np.frombuffer(b"\n" + text + b"\n", np.uint8)] > 0
    starts = np.append(np.flatnonzero(letters[1:-1] & ~letters[:-2]), len(text))
    first, n_words = 0, len(starts) - 1
    while first == 0 or n_words - first > WINDOW - STRIDE:
        near = int(np.searchsorted(starts, starts[first] + SLICE_BYTES)) - first
        windows = max(1, (near - WINDOW) // STRIDE + 1)
        yield text[starts[first]:starts[min(n_words, first + (windows - 1) * STRIDE + WINDOW)]]
        first += windows * STRIDE


def _worst(network: RecurrentClassifier, vectors: np.ndarray, at: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    worst = np.full(n_texts, -np.inf, np.float32)
    for start in range(0, len(owner), CHUNK):
        chunk = slice(start, start + CHUNK)
        np.maximum.at(worst, owner[chunk], network.scores(vectors[at[:, chunk]]))
    return worst


def fit(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """The classifier for labelled texts (1: toxic).

    A document's own words don't count as evidence while it is learned from.
    Each document is first represented by the window with most evidence, then
    by the one the network finds worst. Without both labels every text gets
    the share of toxic ones.
    """
    raw = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    network, by_word, by_characters = RecurrentClassifier.start(4, HIDDEN), Evidence.start(labels), Evidence.start(labels)
    parts = [(find_words(raw[at:at + FIT_SLICE]), labels[at:at + FIT_SLICE]) for at in range(0, len(raw), FIT_SLICE)]
    for words, own in parts:
        by_word.add(words.text, words.word, own)
        by_characters.add(words.of_character(), words.characters, own)
    tables = by_word.ratios(), by_characters.ratios()
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0, 1e-3, 1 - 1e-3))
        return ToxicityModel(*tables, network, 0.0, float(np.log(share / (1 - share))))
    vectors = np.concatenate([
        _inputs(words, by_word.ratios(words.word, own[words.text]),
                by_characters.ratios(words.characters, own[words.of_character()]))[:-1] for words, own in parts
    ] + [np.zeros((1, 4), np.float32)])
    at, owner = _windows(np.concatenate([words.text + turn * FIT_SLICE for turn, (words, _) in enumerate(parts)]), len(raw))
    evidence = np.maximum(vectors[:, 0], 0)[at].sum(axis=0)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32) ** 0.5
    for turn in range(2):
        order = np.lexsort((evidence, owner))
        chosen = order[np.flatnonzero(np.diff(owner[order], append=-1))]
        some = np.random.default_rng(turn).permutation(np.flatnonzero(labels[owner] == 0))[:len(raw)]
        chosen = np.concatenate([chosen, some])
        network.fit(vectors[at[:, chosen]], labels[owner[chosen]].astype(np.float32), weight[owner[chosen]], seed=turn)
        evidence = np.concatenate([network.scores(vectors[at[:, start:start + CHUNK]]) for start in range(0, len(owner), CHUNK)])
    worst = np.full(len(raw), -np.inf)
    np.maximum.at(worst, owner, evidence)
    return ToxicityModel(*tables, network, *_logistic(worst, labels))


def _logistic(x: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic regression with a weak prior, by Newton's method."""
    inputs, found = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        found = found - np.clip(np.linalg.solve(hessian, inputs.T @ (p - labels) + 0.1 * found), -1, 1)
    return float(found[0]), float(found[1])


def train(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id", label_col: str = "toxic",
          most: int = TRAINING_DOCUMENTS, longest: int = LONGEST_TRAINED) -> ToxicityModel:
    """The classifier for at most ``most`` of the labelled documents, chosen by a hash of their ids.

    Rows without an id or label and texts of more than ``longest`` bytes are
    left out; an id with several labels is toxic if one of them says so.
    """
    known = labels.groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.max(f"`{label_col}`").alias("label")).filter(
        "id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(most)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).filter(
        F.coalesce(F.octet_length("text"), F.lit(0)) <= longest).join(F.broadcast(known), "id")
    rows = sorted(texts.groupBy("id").agg(F.max("text").alias("text"), F.max("label").alias("label")).collect())
    return fit([row["text"] for row in rows], np.array([row["label"] for row in rows], np.int64))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1 of a text column; a null text counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(value.as_py() for value in texts), pa.float64())

    return F.arrow_udf(score, "double")(text)
