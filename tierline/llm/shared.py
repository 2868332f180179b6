"""Small helpers of several operators: stored intermediate tables and hashed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

REMEMBERED = 1_000_000


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The rows, written below the shared run folder and read back, so that no lost executor asks for them again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def spare_name(df: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def few(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The same values in smaller batches, so that results of long texts leave the worker sooner."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows]


class WordHashes(dict):
    """64-bit hashes of words (bytes, lower-cased A-Z) that a worker has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """64-bit hashes of the text's runs of `words` words, in order, repeats included.

    Words are runs of characters other than space, tab and line breaks of
    ASCII, with A-Z lower-cased. A text of fewer words gives its whole
    sequence as one shingle; a text without words gives none.
    """
    found = text.encode("utf-8", "replace").lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(words, len(each))
    run = each[:len(each) - size + 1].copy()
    for i in range(1, size):
        run = mixed(run, i) + each[i:len(each) - size + 1 + i]
    return mixed(run, size)
