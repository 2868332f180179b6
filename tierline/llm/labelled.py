"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Remainder of the CRC-32 of the id as text, which deals documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, bound: int) -> DataFrame:
    """Text and label (0 or 1) of at most `bound` labelled documents, the same ones on every run.

    Only ids pass through the selection; the bound also holds for the join's
    broadcast side. Rows without a label are not used; an id labelled twice
    counts twice.
    """
    chosen = (
        labels.where(usable & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(bound)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_in_one_task(sample: DataFrame, fit, order: str = "doc_id") -> bytes:
    """The model that `fit(texts, labels)` gives as bytes; a bounded sample is fitted by one task in id order.

    Without labelled texts it is what `fit` makes of none.
    """

    def run(batches):
        rows = [*batches]
        rows = pd.concat(rows) if rows else pd.DataFrame({"doc_id": [], "text": [], "label": []})
        rows = rows.sort_values([order, "label"], kind="stable")
        yield pd.DataFrame({"model": [fit(rows.text.fillna("").tolist(), rows.label.astype(int).tolist())]})

    fitted = sample.select("doc_id", "text", "label").repartition(1).mapInPandas(run, "model binary").first()
    return bytes(fitted[0] if fitted else fit([], []))
