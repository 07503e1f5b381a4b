"""Byte-level byte-pair encoding and decoding from a published rank file.

A text is cut into pieces by a pattern, and the bytes of each piece are merged:
the adjacent pair whose joined bytes have the lowest rank goes first, the
leftmost one among equals. A segment tree over the piece's byte positions holds
the rank and position of the pair that starts at each live position, so its
root is the next merge and each merge updates the three changed positions in
logarithmic time, however long the piece.

Short pieces are merged many at a time, a row of tree nodes for each.

Token ids are packed as little-endian unsigned 32-bit integers in a binary
column, the layout that training loaders map into memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustlens.llm.batches import in_parts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 62
PLACE = (1 << 32) - 1
SHORT = 64
GROUP_CHARS = 1 << 19
CACHED_PIECES = 200_000
SIDE_BY_SIDE = 1 << 12


class Vocabulary:
    """Token ids and pair ranks of one rank file, and the pieces encoded lately."""

    def __init__(self, rank_file: bytes):
        self.ids = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {i: t for t, i in self.ids.items()}
        missing = [b for b in range(256) if bytes([b]) not in self.ids]
        if missing:
            raise ValueError(f"the rank file lacks {len(missing)} single bytes")
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)
        self.packed: dict[str, bytes] = {}

    @cached_property
    def _sorted_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of two tokens' ids that join to a third, in order, and the ranks they join to."""
        ids = self.ids
        keys, ranks = (np.fromiter(x, np.int64) for x in zip(*(
            ((ids[t[:k]] << 32) | ids[t[k:]], i) for t, i in ids.items()
            for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)))
        order = np.argsort(keys)
        return keys[order], ranks[order]

    def encode(self, texts: Iterable[str], pattern: str) -> Iterator[bytes]:
        """Packed ids of each text."""
        cut, group, held = regex.compile(pattern), [], 0
        for text in texts:
            group.append(text)
            held += len(text)
            if held >= GROUP_CHARS:
                yield from self._encode_group(group, cut)
                group, held = [], 0
        yield from self._encode_group(group, cut)

    def _encode_group(self, texts: list[str], cut: regex.Pattern) -> Iterator[bytes]:
        pieces = [cut.findall(t) for t in texts]
        new = set().union(*pieces).difference(self.packed)
        if len(self.packed) + len(new) > CACHED_PIECES:
            self.packed.clear()
            new = set().union(*pieces)
        self._learn(new)
        for p in pieces:
            yield b"".join(map(self.packed.__getitem__, p))

    def _learn(self, pieces: Iterable[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ids:
                self.packed[piece] = self.ids[raw].to_bytes(4, "little")
            elif len(raw) > SHORT:
                self.packed[piece] = np.array(self.merge(raw), "<u4").tobytes()
            else:
                by_width.setdefault(max(4, 1 << (len(raw) - 1).bit_length()), []).append((piece, raw))
        for width, found in by_width.items():
            for a in range(0, len(found), SIDE_BY_SIDE):
                part = found[a:a + SIDE_BY_SIDE]
                self.packed.update(zip([p for p, _ in part], self.merge_many([r for _, r in part], width)))

    def merge(self, raw: bytes) -> list[int]:
        """Token ids of one piece."""
        n, width = len(raw), 1 << (len(raw) - 1).bit_length()
        ids = [*self.byte_ids[np.frombuffer(raw, np.uint8)].tolist(), -1]
        after, before = list(range(1, n + 2)), list(range(-1, n))
        tree = [NO_PAIR] * (2 * width)

        def pair_at(i: int) -> int:
            rank = self.ids.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < n else None
            return NO_PAIR if rank is None else (rank << 32) | i

        for i in range(n - 1):
            tree[width + i] = pair_at(i)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < NO_PAIR:
            at = tree[1] & PLACE
            ids[at], gone = tree[1] >> 32, after[at]
            after[at], ids[gone] = after[gone], -1
            before[after[at]] = at
            for i, pair in ((gone, NO_PAIR), (at, pair_at(at)), *([(before[at], pair_at(before[at]))] if before[at] >= 0 else [])):
                node = width + i
                tree[node] = pair
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [i for i in ids if i >= 0]

    def _pairs_at(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        keys, ranks = self._sorted_pairs
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[place] == key) & (right >= 0), (ranks[place] << 32) | at, NO_PAIR)

    def merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of many pieces of at most ``width`` bytes (a power of two), merged side by side."""
        n = len(pieces)
        size = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        places = np.arange(width)
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(places < size[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self._pairs_at(ids[:, :-1], ids[:, 1:], places)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        rows = np.arange(n)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best < NO_PAIR], best[best < NO_PAIR]
            if not len(rows):
                break
            at = best & PLACE
            gone = after[rows, at]
            beyond = after[rows, gone]
            ids[rows, at], ids[rows, gone] = best >> 32, -1
            after[rows, at], before[rows, beyond] = beyond, at
            first = before[rows, at]
            here = self._pairs_at(ids[rows, at], ids[rows, beyond], at)
            there = np.where(first < 0, here, self._pairs_at(ids[rows, first], ids[rows, at], first))
            each = np.concatenate([rows, rows, rows])
            node = width + np.concatenate([gone, at, np.where(first < 0, at, first)])
            tree[each, node] = np.concatenate([np.full(len(rows), NO_PAIR), here, there])
            while node[0] > 1:
                node = node >> 1
                tree[each, node] = np.minimum(tree[each, 2 * node], tree[each, 2 * node + 1])
        live = ids >= 0
        ends = np.cumsum(live.sum(axis=1)) * 4
        packed = ids[live].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """Built once in each Python worker and used by all its tasks."""
    return Vocabulary(rank_file)


def encode(docs: DataFrame, rank_file: str, text_col: str = "text", out: str = "tokens",
           pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the packed token ids of each whole text in ``out`` (replaced if there).

    A null or empty text has no tokens. Special tokens' strings are ordinary text.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def packed(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary(ranks).encode((t.as_py() or "" for t in texts), pattern), pa.binary())

    tokens = F.arrow_udf(in_parts(packed), T.BinaryType())
    return docs.withColumn(out, tokens.asNondeterministic()(F.col(text_col)))


def decode(encoded: DataFrame, rank_file: str, tokens_col: str = "tokens", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its packed token ids stand for in ``out``; null stays null."""
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def joined(tokens: pa.Array) -> pa.Array:
        known = vocabulary(ranks)
        return pa.array((known.decode(t.as_py()) if t.is_valid else None for t in tokens), pa.binary())

    text_bytes = F.arrow_udf(in_parts(joined), T.BinaryType())
    return encoded.withColumn(out, text_bytes.asNondeterministic()(F.col(tokens_col)))
