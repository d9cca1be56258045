"""A quality classifier that needs no labelled texts.

Heuristic labellers look at every text and vote good or junk, or abstain. Their votes
overlap, so expectation-maximisation can estimate how accurate each of them is. The
posterior labels of a bounded sample train a linear scorer on hashed words and token
shapes, which then scores every text, those on which all labellers abstain included.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.batches import LOWER, as_bytes, slices, with_columns
from lendmart.llm.linear import fit_logistic, sigmoid
from lendmart.llm.weak_labels import ABSTAIN, GOOD, JUNK, VoteModel, fit_votes

SHAPES = WORDS = 256
SAMPLE_DOCS = 20_000
HASH_RANGE = 1 << 40
# Bytes by what they are in a token's shape: capitals, other letters, digits, themselves.
_KIND = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))
_CAPITALS = bytes(range(65, 91))
_RUNS = re.compile(rb"(.)\1+")
_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?\"'()" + _SYMBOLS
_PLAIN_SHAPES = {letters + mark for letters in (b"a", b"A", b"Aa") for mark in (b"", b".", b",", b"?", b":", b";")}
_SENTENCE_ENDS = [mark + space for mark in (b".", b"?") for space in (b" ", b"\n")]
_SHORT, _PLAIN = 1 << 16, 1 << 17


class Tokens(dict):
    """What a word is, in one number: its hashed shape (``Word,`` has the shape ``Aa,``), above it
    the hash of the word itself without case and punctuation, and above both whether it is a
    plain word (letters, then one mark at most) and a short one. Remembers words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        shape = _RUNS.sub(rb"\1", word.translate(_KIND))
        bare = word.strip(_MARKS)
        plain = shape in _PLAIN_SHAPES
        short = plain and len(bare.decode(errors="replace")) <= 3
        self[word] = found = zlib.crc32(shape) % SHAPES + SHAPES * (zlib.crc32(bare.translate(LOWER)) % WORDS) + _SHORT * short + _PLAIN * plain
        return found


class Text:
    """A text's words and their tokens, which labellers and features share."""

    def __init__(self, text: bytes, tokens: Tokens):
        self.text, self.words = text, text.split()
        self.n = len(self.words)
        self.tokens = np.fromiter(map(tokens.__getitem__, self.words), np.int64, self.n)
        # The share of words that equal the one before, and that of different words.
        self.repeated = sum(map(eq, self.words, self.words[1:])) / max(1, self.n)
        self.distinct = len(set(self.words)) / max(1, self.n)


def label(text: Text) -> list[int]:
    """The labellers' votes on a text. Each looks at one property only, so they can contradict
    each other: the first ones for signs of junk, weak ones among them, the others for signs
    of writing."""
    n = text.n
    if not n:
        return [JUNK] + [ABSTAIN] * (N_LABELLERS - 1)
    count = text.text.count
    per_word = lambda marks: sum(map(count, marks)) / n
    plain, short = (np.count_nonzero(text.tokens & bit) / n for bit in (_PLAIN, _SHORT))
    junk = [
        n < 5, per_word([bytes([s]) for s in _SYMBOLS]) >= 0.15, count(b"!") / n >= 0.3,
        1 - len(text.text.translate(None, _CAPITALS)) / len(text.text) >= 0.3, text.repeated >= 0.2,
        text.distinct < 0.2 and n >= 20, n >= 20 and not count(b","), n < 10 * (count(b"\n") + 1)]
    good = [0.03 <= per_word(_SENTENCE_ENDS) <= 0.25, text.distinct >= 0.4]
    return [JUNK if found else ABSTAIN for found in junk] + [GOOD if found else ABSTAIN for found in good] + [
        GOOD if plain >= 0.8 else JUNK if plain < 0.6 else ABSTAIN,
        GOOD if short >= 0.2 else JUNK if short < 0.1 and n >= 20 else ABSTAIN]


N_LABELLERS = 12
N_FEATURES = SHAPES + WORDS + 2


def features(text: Text) -> np.ndarray:
    """Square roots of shares: of each hashed shape and word, and of repeated and distinct words."""
    if not text.n:
        return np.zeros(N_FEATURES, np.float32)
    shapes = np.bincount(text.tokens % SHAPES, minlength=SHAPES)
    words = np.bincount(text.tokens // SHAPES % WORDS, minlength=WORDS)
    return np.sqrt(np.concatenate([shapes / text.n, words / text.n, [text.repeated, text.distinct]])).astype(np.float32)


def _votes(batches):
    tokens = Tokens()
    for batch in slices(batches):
        patterns, counts = np.unique([label(Text(t, tokens)) for t in as_bytes(batch.column(0))], axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(patterns.tolist(), pa.list_(pa.int32())), pa.array(counts, pa.int64())],
                                         names=["votes", "n"])


def _examples(model: VoteModel):
    def run(batches):
        tokens = Tokens()
        for batch in slices(batches):
            texts = [Text(t, tokens) for t in as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t).tobytes() for t in texts], pa.binary()),
                 pa.array([model.probability(label(t)) for t in texts], pa.float64())], names=["features", "good"])

    return run


def train(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Weights of the scorer. The labellers' accuracies come from all texts, the scorer from
    ``sample_docs`` of them at most, give or take a few, chosen by a hash of the text. Copies
    count once, so a text with very many of them can't swell the sample."""
    votes = docs.select(text_col).mapInArrow(_votes, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    patterns = [(tuple(row.votes), row.n) for row in votes.collect()]
    model = fit_votes(patterns, N_LABELLERS)
    share = min(1.0, sample_docs / max(1, sum(n for _, n in patterns)))
    chosen = F.pmod(F.xxhash64(text_col), F.lit(HASH_RANGE)) < int(share * HASH_RANGE) + 1
    sample = docs.select(text_col).where(chosen).distinct().mapInArrow(_examples(model), "features binary, good double").toArrow()
    if not sample.num_rows:
        return np.zeros(N_FEATURES + 1)
    rows = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    return fit_logistic(rows, sample["good"].to_numpy())


def _scored(weights: np.ndarray, text_col: str) -> Callable:
    def run(batches):
        tokens = Tokens()
        for batch in slices(batches):
            rows = np.array([features(Text(t, tokens)) for t in as_bytes(batch.column(text_col))]).reshape(-1, N_FEATURES)
            empty = ~rows.any(axis=1)
            scores = np.where(empty, 0.0, sigmoid(rows @ weights[:-1] + weights[-1]))
            yield with_columns(batch, quality=pa.array(scores, pa.float64()))

    return run


def score_quality(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` with quality, the probability that a text is good; null and texts without
    words have 0. Equal texts score alike, and an existing quality column is replaced."""
    docs = docs.drop("quality")
    weights = train(docs, text_col, sample_docs)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scored(weights, text_col), f"{columns}, quality double")
