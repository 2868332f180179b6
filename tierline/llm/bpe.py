"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern and every piece is
merged on its own: as long as two neighbouring tokens form a known token, the
pair of lowest rank is joined, the leftmost first. The ranks of all pairs stand
in a segment tree over the byte positions, so the root names the next merge and
each merge changes three leaves and their ancestors.

Pieces repeat a lot, so a worker keeps the ids of words it has seen. New short
pieces are merged side by side, one tree per row of an array; a long piece
(such as a text without spaces) has a tree of its own.

Defined results: a null text counts as empty, and an empty text has no tokens.
Repeated rows are encoded like any other row.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.llm.shared import few

#: How the rank files cut a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces up to this many bytes are merged side by side.
LANE_BYTES = 128
#: Pieces merged in one array.
LANES = 16_384
#: Texts whose new pieces are merged together.
TOGETHER = 300
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 250_000

NONE = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line. It is read where the session runs, and sent on by broadcast."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}


def tokens_by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class PairTree:
    """Segment trees over byte positions, one for each row; `root` is the leftmost pair of lowest rank."""

    def __init__(self, leaves: np.ndarray):
        rows, self.width = leaves.shape
        self.nodes = np.full((rows, 2 * self.width), NONE, dtype=np.int32)
        self.nodes[:, self.width:] = leaves
        level = self.width
        while level > 1:
            below = self.nodes[:, level:2 * level]
            self.nodes[:, level // 2:level] = np.minimum(below[:, ::2], below[:, 1::2])
            level //= 2

    def root(self, rows: np.ndarray) -> np.ndarray:
        return self.nodes[rows, 1]

    def put(self, rows: np.ndarray, position: np.ndarray, value: np.ndarray) -> None:
        node = position + self.width
        self.nodes[rows, node] = value
        for _ in range(self.width.bit_length() - 1):
            node = node >> 1
            self.nodes[rows, node] = np.minimum(self.nodes[rows, 2 * node], self.nodes[rows, 2 * node + 1])


class Encoder:
    """Encodes with one vocabulary; holds the worker's memory of words."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.lengths = np.array([len(t) for t in tokens_by_rank(ranks)])
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pair_rank = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pair_keys = np.array(sorted(self.pair_rank), dtype=np.int64)
        self.pair_values = np.array([self.pair_rank[k] for k in self.pair_keys.tolist()], dtype=np.int64)
        self.words: dict[str, bytes | None] = {}

    # merging -----------------------------------------------------------------

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Rank of each pair, then its position, as one number; NONE where the pair is no token."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.pair_values[at] * width + position, NONE).astype(np.int32)

    def merge_side_by_side(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids (little-endian unsigned 32-bit) of pieces of at most `width` bytes, a power of two."""
        count = len(pieces)
        size = np.fromiter(map(len, pieces), dtype=np.int64, count=count)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(count, width)
        column = np.arange(width + 1)
        token = np.full((count, width + 1), -1, dtype=np.int64)
        token[:, :width] = np.where(column[:width] < size[:, None], self.of_byte[raw], -1)
        after = np.tile(np.minimum(column + 1, width), (count, 1))
        before = np.tile(column - 1, (count, 1))
        tree = PairTree(self._keys(token[:, :-1], token[:, 1:], column[:width], width))
        rows = np.arange(count)
        while True:
            best = tree.root(rows)
            rows, best = rows[best < NONE], best[best < NONE].astype(np.int64)
            if not len(rows):
                break
            rank, at = best // width, best % width
            gone = after[rows, at]
            then = after[rows, gone]
            token[rows, at] = rank
            token[rows, gone] = -1
            after[rows, at] = then
            before[rows, then] = at
            tree.put(rows, gone, NONE)
            tree.put(rows, at, self._keys(rank, token[rows, then], at, width))
            had = before[rows, at] >= 0
            left_rows, left = rows[had], before[rows[had], at[had]]
            tree.put(left_rows, left, self._keys(token[left_rows, left], rank[had], left, width))
        kept = token >= 0
        ids = token[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece of any length, with a tree of plain numbers."""
        size, rank_of, none = len(piece), self.pair_rank.get, 1 << 62
        width = 1 << (size - 1).bit_length()
        token = [*self.of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist(), -1]
        after, before = list(range(1, size + 2)), list(range(-1, size))

        def pair(at: int) -> int:
            then = after[at]
            rank = rank_of((token[at] << 32) | token[then]) if then < size else None
            return none if rank is None else rank * width + at

        tree = [none] * width + [pair(i) for i in range(size)] + [none] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            token[at], token[gone] = rank, -1
            after[at] = after[gone]
            before[after[at]] = at
            put(gone, none)
            put(at, pair(at))
            if before[at] >= 0:
                put(before[at], pair(before[at]))
        return np.array([t for t in token if t >= 0], dtype="<u4").tobytes()

    def merged(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of each piece."""
        ids: dict[str, bytes] = {}
        lanes: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                ids[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LANE_BYTES:
                ids[piece] = self.merge_long(raw)
            else:
                lanes.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append(piece)
        for width, group in lanes.items():
            for i in range(0, len(group), LANES):
                part = group[i:i + LANES]
                ids.update(zip(part, self.merge_side_by_side([p.encode() for p in part], width), strict=True))
        return ids

    # texts -------------------------------------------------------------------

    def encode_pieces(self, text: str) -> bytes:
        """Ids of a text by the split pattern alone."""
        parts = self.split(text)
        return b"".join(map(self.merged(set(parts)).__getitem__, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers.

        The pattern never joins characters across a single space that stands
        between two non-spaces, except that the space opens the next piece. So
        such words are looked up whole (None marks words whose own white space
        touches the space before or after); a text with other runs of white
        space goes through the pattern.
        """
        out = []
        for i in range(0, len(texts), TOGETHER):
            self.words = {} if len(self.words) > REMEMBERED else self.words
            cut = [text.split(" ") for text in texts[i:i + TOGETHER]]
            firsts = [self.split(words[0]) for words in cut]
            new = {
                w: None if not w or w[0].isspace() or w[-1].isspace() else self.split(" " + w)
                for w in set().union(*cut).difference(self.words)
            }
            ids_of = self.merged({p for parts in (*firsts, *new.values()) if parts for p in parts})
            self.words.update((w, None if parts is None else b"".join([ids_of[p] for p in parts])) for w, parts in new.items())
            for text, first, (start, *rest) in zip(texts[i:i + TOGETHER], firsts, cut, strict=True):
                ids = [*map(self.words.__getitem__, rest)]
                if None in ids or start[-1:].isspace() or (rest and not start):
                    out.append(self.encode_pieces(text))
                else:
                    out.append(b"".join([*map(ids_of.__getitem__, first), *ids]))
        return out


_encoders: dict[int, Encoder] = {}


def shared_encoder(vocabulary) -> Encoder:
    """The worker's encoder of a broadcast vocabulary, kept between tasks."""
    key = hash(frozenset(vocabulary.value.items()))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary.value)
    return _encoders[key]


def encode_column(text: Column, vocabulary) -> Column:
    """Token ids of a text column as binary, little-endian unsigned 32-bit integers.

    `vocabulary` is a Spark broadcast of `read_ranks`.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(vocabulary)
        for texts in few(batches):
            yield pd.Series(encoder.encode(["" if t is None else t for t in texts]), dtype=object)

    return encode(text)


def round_trip_column(text: Column, vocabulary) -> Column:
    """Struct of the token `ids` (as from `encode_column`) and the `bytes` that they decode to, in one pass."""

    @F.pandas_udf("ids binary, bytes binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, tokens = shared_encoder(vocabulary), tokens_by_rank(vocabulary.value)
        for texts in few(batches):
            ids = encoder.encode(["" if t is None else t for t in texts])
            yield pd.DataFrame({"ids": ids, "bytes": [decode(i, tokens) for i in ids]})

    return run(text)


def decode_column(ids: Column, vocabulary) -> Column:
    """The bytes that binary token ids stand for; null ids count as none."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = tokens_by_rank(vocabulary.value)
        for rows in few(batches):
            yield pd.Series([decode(b"" if r is None else bytes(r), tokens) for r in rows], dtype=object)

    return run(ids)
