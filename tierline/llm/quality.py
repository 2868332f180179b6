"""Document quality by logistic regression over hashed word n-grams.

A text gives one- and two-word n-grams and the shape of each word (its signs
and capitals); a word that repeats the one before gives a mark of its own, so
that stuttering text is told by unseen words too. Each n-gram is hashed to a
weight. The weights are learned one document at a time by
follow-the-regularised-leader updates, which keep n-grams without evidence at
zero. A score is the sparse dot product of weights and n-gram shares, made a
probability.

Defined results: null and empty texts have no n-grams and score as the learned
base rate does. Without any labelled document every score is 0.5.
Repeated rows get equal scores; a document labelled twice is learned twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.labelled import fit_in_one_task
from tierline.llm.shared import few

#: Weights, the last of which is the base rate's.
BUCKETS = 1 << 18
#: An n-gram's value is its share of the text's n-grams times this.
SCALE = 24.0
REPEATED = 1
REMEMBERED = 1_000_000

_letters, _signs = re.compile(r"\w+"), re.compile(r"[\W_]+")


class WordHashes(dict):
    """For each word: hash of its lower-case letters, and hash of its shape, in one number."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        shape = _letters.sub("a", word) + ("A" if len(word) > 2 and word.isupper() else "")
        core = crc32(_signs.sub("", word).lower().encode("utf-8", "replace")) >> 1
        packed = self[word] = core << 31 | crc32(b"shape " + shape.encode("utf-8", "replace")) >> 1
        return packed


def ngrams(text: str, hashes: WordHashes) -> np.ndarray:
    """Buckets of the text's n-grams, repeats included."""
    words = text.split()
    packed = np.fromiter(map(hashes.__getitem__, words), dtype=np.int64, count=len(words))
    core = packed >> 31
    pairs = core[:-1] * 40_503 + core[1:] * 30_011
    pairs[core[:-1] == core[1:]] = REPEATED
    return np.concatenate([core, packed & 0x7FFFFFFF, pairs]) % (BUCKETS - 1)


def fit(texts: list[str], labels: list[int], epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights after `epochs` passes of follow-the-regularised-leader updates."""
    z, n, hashes = np.zeros(BUCKETS), np.zeros(BUCKETS), WordHashes()

    def weights(at: np.ndarray | slice) -> np.ndarray:
        lean = np.maximum(np.abs(z[at]) - l1, 0) * -np.sign(z[at])
        return lean / ((beta + np.sqrt(n[at])) / alpha + l2)

    rows = []
    for text in texts:
        found, count = np.unique(ngrams(text, hashes), return_counts=True)
        rows.append((np.append(found, BUCKETS - 1), np.append(count * (SCALE / max(1, count.sum())), 1.0)))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[i]) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def score(texts: list[str], weights: np.ndarray, hashes: WordHashes) -> np.ndarray:
    sums = np.array([weights[found].sum() * SCALE / len(found) if len(found := ngrams(t, hashes)) else 0.0 for t in texts])
    return 1 / (1 + np.exp(-np.clip(sums + weights[-1], -35, 35)))


def train(sample: DataFrame) -> np.ndarray:
    """Weights learned from a bounded sample with `doc_id`, `text` and `label`."""
    return np.frombuffer(fit_in_one_task(sample, lambda texts, labels: fit(texts, labels).tobytes()), dtype=np.float32)


def quality_score(text: Column, weights) -> Column:
    """Probability (0 to 1) that a text is of good quality; `weights` is a Spark broadcast of `train`."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in few(batches):
            yield pd.Series(score(["" if t is None else t for t in texts], weights.value, hashes))

    return scored(text)
