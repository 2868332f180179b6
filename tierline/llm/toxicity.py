"""Toxic documents, and the sentences that make them so.

Only documents are labelled, so each is a bag of sentences (multiple-instance
learning): every sentence has a probability of being offensive, and by noisy-or
the document is toxic unless all its sentences are harmless,
`1 - prod(1 - p)`. Sentence weights over hashed words and word beginnings are
learned from the document labels through that formula.

Defined results: null and empty texts have no sentence and score 0. Without a
labelled toxic document every score is near 0. Repeated rows get equal scores; a
document labelled twice is learned twice.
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

BITS = 20
BUCKETS = 1 << BITS
#: Letters of the word beginnings that stand for inflected forms.
STEMS = (4,)
ENDS_SENTENCE = 1 << 60
REMEMBERED = 1_000_000

_signs = re.compile(r"[\W_]+")


class WordHashes(dict):
    """For each word: the buckets of the word and of its beginnings, and whether a sentence ends here."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        core = _signs.sub("", word).lower()
        packed = crc32(core.encode("utf-8", "replace")) % BUCKETS
        for k, letters in enumerate(STEMS, 1):
            start = core[:letters] if len(core) >= letters else ""
            packed |= crc32(f"{letters} {start}".encode("utf-8", "replace")) % BUCKETS << BITS * k
        if word.rstrip("\"')»”’")[-1:] in ".!?…。！？":
            packed |= ENDS_SENTENCE
        self[word] = packed
        return packed


def sentences(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets by word (one row for each), and the first word of every sentence."""
    words = text.split()
    packed = np.fromiter(map(hashes.__getitem__, words), dtype=np.int64, count=len(words))
    buckets = np.stack([packed >> BITS * k & BUCKETS - 1 for k in range(len(STEMS) + 1)], axis=1)
    starts = np.flatnonzero(np.append(True, packed[:-1] & ENDS_SENTENCE != 0)) if len(words) else np.zeros(0, int)
    return buckets, starts


def log_harmless(logits: np.ndarray) -> np.ndarray:
    """Logarithm of `1 - sigmoid(logits)`."""
    return -np.logaddexp(0, logits)


def telling(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], least: float) -> np.ndarray:
    """Which buckets toxic documents hold more often than others, by `least` standard errors of the log ratio."""
    held = np.full((2, BUCKETS), 0.5)
    for (buckets, _), label in zip(rows, labels, strict=True):
        held[label][np.unique(buckets)] += 1
    total = np.bincount(labels, minlength=2)[:, None] + 1.0
    ratio = np.log(held[1] / total[1]) - np.log(held[0] / total[0])
    return ratio >= least * np.sqrt(1 / held[0] + 1 / held[1])


def fit(texts: list[str], labels: list[int], epochs: int = 30, rate: float = 1.0, bias: float = -8.0, least: float = 2.5) -> np.ndarray:
    """Weights (0 or more) by adaptive gradient steps on the noisy-or likelihood, one document at a time.

    Only `telling` buckets take part: chance companions of a few toxic documents stay at zero.
    """
    w, seen, hashes = np.zeros(BUCKETS), np.full(BUCKETS, 1e-2), WordHashes()
    rows = [sentences(t, hashes) for t in texts]
    part = telling(rows, labels, least)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            buckets, starts = rows[i]
            used = part[buckets]
            if not used.any():
                continue
            logit = np.add.reduceat(w[buckets].sum(axis=1), starts) + bias
            p = 1 / (1 + np.exp(-np.clip(logit, -35, 35)))
            clean = log_harmless(logit).sum()
            slope = p * (-np.exp(clean) / max(-np.expm1(clean), 1e-12) if labels[i] else 1.0)
            lengths = np.diff(np.append(starts, len(buckets)))
            at, back = np.unique(buckets[used], return_inverse=True)
            step = np.bincount(back, np.repeat(slope, lengths * buckets.shape[1]).reshape(buckets.shape)[used])
            seen[at] += step**2
            w[at] = np.maximum(w[at] - rate / np.sqrt(seen[at]) * step, 0)
    return np.append(w, bias).astype(np.float32)


def score(text: str, weights: np.ndarray, hashes: WordHashes) -> tuple[float, np.ndarray, np.ndarray]:
    """Document probability, sentence probabilities and the first word of each sentence."""
    buckets, starts = sentences(text, hashes)
    if not len(starts):
        return 0.0, np.zeros(0), starts
    logit = np.add.reduceat(weights[buckets].sum(axis=1, dtype=np.float64), starts) + weights[-1]
    return float(-np.expm1(log_harmless(logit).sum())), 1 / (1 + np.exp(-np.clip(logit, -35, 35))), starts


def spans(text: str, starts: np.ndarray, chosen: np.ndarray) -> list[tuple[int, int]]:
    """Character spans of the chosen sentences."""
    words = [m.span() for m in re.finditer(r"\S+", text)]
    ends = np.append(starts[1:], len(words))
    return [(words[starts[i]][0], words[ends[i] - 1][1]) for i in chosen]


def train(sample: DataFrame) -> np.ndarray:
    """Weights learned from a bounded sample with `doc_id`, `text` and `label`."""
    return np.frombuffer(fit_in_one_task(sample, lambda texts, labels: fit(texts, labels).tobytes()), dtype=np.float32)


def toxicity(text: Column, weights, offensive: float = 0.5) -> Column:
    """Struct of the document's `score` and its `offending` sentences: `start`, `stop` (characters) and `score`.

    A sentence offends at a probability of `offensive` or more. `weights` is a
    Spark broadcast of `train`.
    """

    @F.pandas_udf("score double, offending array<struct<start: int, stop: int, score: double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in few(batches):
            rows = []
            for text in ("" if t is None else t for t in texts):
                whole, each, starts = score(text, weights.value, hashes)
                chosen = np.flatnonzero(each >= offensive)
                found = spans(text, starts, chosen) if len(chosen) else []
                rows.append((whole, [{"start": a, "stop": b, "score": float(each[i])} for (a, b), i in zip(found, chosen, strict=True)]))
            yield pd.DataFrame(rows, columns=["score", "offending"])

    return scored(text)
