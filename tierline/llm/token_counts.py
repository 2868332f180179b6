"""Token counts of a document's sections.

Encoding sections one by one gives other tokens than encoding the document, so
the whole document is encoded once and its tokens are attributed: the tokens'
byte spans are joined with the sections' spans. Both run in order, so each
token's sections are found by binary search. A token that crosses a boundary
counts for one section only, by rule:

* "first": where its first byte stands;
* "most": where most of its bytes stand, the earlier section if two have as many.

So the counts of a document's sections always sum to its token count.

Defined results: a null or empty text has one empty section without tokens.
Repeated rows are counted like any other row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.llm.bpe import shared_encoder
from tierline.llm.shared import few

#: A section ends after each line break.
LINES = r"\n"


def attributed(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ends are byte offsets in order, and the last of both is the text's length."""
    if not len(token_ends):
        return np.zeros(len(section_ends), dtype=np.int64)
    starts = np.concatenate([[0], token_ends[:-1]])
    own = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends, side="left")
        for i in np.flatnonzero(last > own):
            cuts = np.clip([starts[i], *section_ends[own[i]:last[i]], token_ends[i]], starts[i], token_ends[i])
            own[i] += int(np.argmax(np.diff(cuts)))
    elif rule != "first":
        raise ValueError(f"rule must be 'first' or 'most', not {rule!r}")
    return np.bincount(own, minlength=len(section_ends))


def section_tokens(text: Column, vocabulary, ends: str = LINES, rule: str = "first") -> Column:
    """Array of each section's `start` and `stop` (characters) and `n_tokens`, in text order.

    A section ends with each match of `ends`; `vocabulary` is a Spark broadcast of `bpe.read_ranks`.
    """

    @F.pandas_udf("array<struct<start: int, stop: int, n_tokens: int>>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(vocabulary)
        boundary = re.compile(ends)
        for texts in few(batches):
            texts = ["" if t is None else t for t in texts]
            out = []
            for text, ids in zip(texts, encoder.encode(texts), strict=True):
                stops = [m.end() for m in boundary.finditer(text) if m.end()]
                stops = stops if stops and stops[-1] == len(text) else [*stops, len(text)]
                starts = [0, *stops[:-1]]
                sizes = stops if text.isascii() else np.cumsum([len(text[a:b].encode("utf-8", "replace")) for a, b in zip(starts, stops, strict=True)])
                tokens = attributed(np.cumsum(encoder.lengths[np.frombuffer(ids, dtype="<u4")]), np.asarray(sizes), rule)
                out.append([{"start": a, "stop": b, "n_tokens": n} for a, b, n in zip(starts, stops, tokens.tolist(), strict=True)])
            yield pd.Series(out)

    # Otherwise a filter on the result, such as the one that `explode` implies, would encode every text again.
    return count.asNondeterministic()(text)
