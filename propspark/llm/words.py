"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

Words are runs of non-blank characters with A-Z lower-cased.  A word's hash is a
polynomial over its bytes modulo 2^64, read off running sums, then mixed.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text worked on at once; a longer single text is taken whole.
CHUNK_BYTES = 1 << 20
# Bits of a hash that select its place in the filters sent to tasks: a fixed 4 MB.
FILTER_BITS = 22
# Of the characters below U+10000.
PUNCTUATION = "".join(c for c in map(chr, range(1 << 16)) if c in string.punctuation or unicodedata.category(c)[0] == "P")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes of text each."""
    sizes = np.asarray(pc.binary_length(batch.column(text)).fill_null(0)).astype(np.int64)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to characters of ``PUNCTUATION``."""
    known = np.zeros(1 << 16, bool)
    known[[ord(c) for c in PUNCTUATION]] = True
    out = known[data] & (data < 128)
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0)):
        at = np.flatnonzero((data >= low) & (data < high))
        code = data[at].astype(np.int64) - low
        for i in range(1, size):
            code = code << 6 | data[at + i] & 63
        for i in range(size):
            out[at[known[code]] + i] = True
    return out


def word_hashes(texts: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the first word of every text (with the end appended).

    ``bare`` words are hashed without the punctuation at their ends, unless they have nothing else.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(bounds[0]), int(bounds[-1])) if len(texts) else (0, 0)
    if high == low:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    bounds = bounds - low
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    filled = bounds[1:] > bounds[:-1]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    firsts = np.searchsorted(starts, bounds)
    if bare:
        core = np.flatnonzero(solid & ~_is_punctuation(data))
        low, high = np.searchsorted(core, starts), np.searchsorted(core, ends)
        some = high > low
        starts[some], ends[some] = core[low[some]], core[high[some] - 1] + 1
    lowered = data + (((data >= 65) & (data <= 90)) * np.uint8(32)) + np.uint8(1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(lowered * _power_table(_BASE, len(data)), out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data))[starts]
    return mix(raw + (ends - starts).astype(np.uint64)), firsts


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and each run's text.

    A text with fewer words gives its whole sequence as one run; one without words gives none.
    """
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - firsts[:-1][owner]
    total = np.zeros(len(words), np.uint64)
    for j in range(size):
        ahead = np.zeros(len(words), np.uint64)
        ahead[: max(0, len(words) - j)] = words[j:]
        total += np.where(place + j < counts[owner], mix(ahead + np.uint64(j + 1)), np.uint64(0))
    keep = (place + size <= counts[owner]) | (place == 0)
    return mix(total)[keep], owner[keep]


def hash_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """Which of ``2 ** bits`` places the hashes take; what it lets through is to be joined exactly."""
    places = hashes.select(F.shiftrightunsigned(column, 64 - bits).alias("p")).distinct().toArrow()["p"]
    out = np.zeros(1 << bits, bool)
    out[np.asarray(places, np.int64)] = True
    return out
