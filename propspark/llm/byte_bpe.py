"""Byte-level byte-pair encoding and decoding by a file of ranks.

Every piece of a text starts as single bytes.  The neighbours whose joined
bytes have the lowest rank merge first, the leftmost among equals, until no
neighbours form a token.  A segment tree over the byte positions holds the rank
of each live pair with its position, so its root names the next merge, and a
merge changes three leaves and the nodes above them.  Pieces of similar length
go through the same steps side by side in one numpy array.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.pieces import Known, split
from propspark.llm.words import chunks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A leaf is rank << _PLACE_BITS | position: the smallest is the leftmost pair of the lowest rank.
_PLACE_BITS = 40
_NO_PAIR = np.int64(2**62)
# Byte positions that one array of segment trees covers.
_BLOCK_PLACES = 1 << 19


def ranks_file(path: str | None = None) -> bytes:
    """The rank file at ``path``, or the one in the folder that ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).read_bytes()


class Vocabulary:
    """Ids by token, and the id that each pair of neighbours merges into."""

    def __init__(self, ranks: bytes):
        self.ids = {token: rank for rank, token in enumerate(self.spellings(ranks)) if token}
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)

    @staticmethod
    def spellings(ranks: bytes) -> list[bytes]:
        """The bytes of every id."""
        ids = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        return [ids.get(i, b"") for i in range(max(ids) + 1)]

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaf values of the pairs ``left, right``; an id of -1 stands for no neighbour."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.merged[at] << _PLACE_BITS | place, _NO_PAIR)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        data = [piece.encode() for piece in pieces]
        widths = np.array([1 << max(0, len(d) - 1).bit_length() for d in data], np.int64)
        out: list[bytes] = [b""] * len(data)
        for width in np.unique(widths).tolist():
            members = np.flatnonzero(widths == width).tolist()
            step = max(1, _BLOCK_PLACES // width)
            for i in range(0, len(members), step):
                block = members[i : i + step]
                for n, ids in zip(block, self._merge([data[n] for n in block], width)):
                    # A piece that is a token stands for itself, also where merges do not lead to it.
                    whole = self.ids.get(data[n]) if len(ids) > 4 else None
                    out[n] = ids if whole is None else whole.to_bytes(4, "little")
        return out

    def _merge(self, data: list[bytes], width: int) -> Iterator[bytes]:
        """``data``: byte strings of at most ``width`` bytes, a power of two."""
        n, row = len(data), width + 1  # the last place of a row is never filled: what stands before the first byte
        sizes = np.array([len(d) for d in data], np.int64)
        places = np.arange(row)
        token = self.of_byte[np.frombuffer(b"".join(d.ljust(row, b"\0") for d in data), np.uint8)].reshape(n, row)
        token[places >= sizes[:, None]] = -1
        tree = np.full((n, 2 * width), _NO_PAIR)
        tree[:, width:] = self.leaves(token[:, :-1], token[:, 1:], places[:-1])
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        before, after = np.tile(places - 1, n), np.tile(places + 1, n)
        before[::row] = width
        token, tree = token.ravel(), tree.ravel()
        live = np.arange(n)
        while width > 1:
            top = tree[live * 2 * width + 1]
            live, top = live[top < _NO_PAIR], top[top < _NO_PAIR]
            if not len(live):
                break
            base, root = live * row, live * 2 * width
            place, new = top & ((1 << _PLACE_BITS) - 1), top >> _PLACE_BITS
            gone = after[base + place]
            behind, ahead = after[base + gone], before[base + place]
            token[base + place], token[base + gone] = new, -1
            after[base + place], before[base + behind] = behind, place
            none_ahead = ahead == width
            leaf = np.where(none_ahead, place, ahead)
            tree[root + width + leaf] = self.leaves(token[base + ahead], new, leaf)
            tree[root + width + gone] = _NO_PAIR
            tree[root + width + place] = self.leaves(new, token[base + behind], place)
            node = np.stack([leaf, gone, place]) + width
            while node[0, 0] > 1:
                node >>= 1
                left = root + 2 * node
                tree[root + node] = np.minimum(tree[left], tree[left + 1])
        alive = token >= 0
        ends = np.cumsum(alive.reshape(n, row).sum(axis=1)) * 4
        ids = token[alive].astype("<u4").tobytes()
        return (ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist()))


@functools.lru_cache(maxsize=1)
def _encoded_pieces(ranks: bytes) -> Known:
    return Known(Vocabulary(ranks).encode_pieces)


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: bytes | None = None) -> DataFrame:
    """``doc`` (the id) and ``tokens`` for every row: its token ids as little-endian 32-bit integers.

    Null and empty texts have no tokens.  Strings of special tokens are plain
    text.  Rows do not depend on each other, so repeated ids stay repeated.
    """
    ranks = ranks or ranks_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoded_pieces(ranks)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [split(text) for text in part.column("text").fill_null("").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(map(b"".join, known.look_up(texts)), pa.binary())], ["doc", "tokens"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"doc {texts.schema['doc'].dataType.simpleString()}, tokens binary")


def decode(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``encoded`` (``doc, tokens``) with ``decoded``, the bytes that the ids stand for; null for null."""
    ranks = ranks or ranks_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = pa.array(Vocabulary.spellings(ranks), pa.large_binary())
        for batch in batches:
            for part in chunks(batch, "tokens"):
                tokens = part.column("tokens")
                ids = np.frombuffer(b"".join(tokens.drop_null().to_pylist()), "<u4")
                spelled = spelling.take(pa.array(ids))
                ends = np.cumsum(np.asarray(pc.binary_length(tokens).fill_null(0)), dtype=np.int64) // 4
                # The spelled tokens lie one after the other; a text ends where its last token does.
                bounds = np.frombuffer(spelled.buffers()[1], np.int64)[np.concatenate([[0], ends])] if len(ids) else np.zeros(len(ends) + 1, np.int64)
                texts = pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(bounds), spelled.buffers()[2] or pa.py_buffer(b"")])
                texts = pc.if_else(tokens.is_valid(), texts, None).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc"), tokens, texts], ["doc", "tokens", "decoded"])

    return encoded.mapInArrow(run, f"doc {encoded.schema['doc'].dataType.simpleString()}, tokens binary, decoded binary")
