"""Documents that hold passages of evaluation sets, also when their parts are reordered.

Documents and benchmark items meet at shared runs of ``min_match`` words (the
seeds).  Greedy string tiling then compares each such pair: the longest common
run of unmarked words is marked in both, again and again, until no run of
``min_match`` words is left.  Runs are compared by Karp-Rabin hashes of their
seeds.  A document is contaminated when the marked words cover at least
``coverage`` of an item, in whatever order they stand.

The benchmark goes to the tasks in blocks of bounded size; every block is
compared with all documents.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm import words
from propspark.llm.text import stored

MIN_MATCH = 5
COVERAGE = 0.5
# Benchmark text sent to the tasks at once.
BLOCK_CHARS = 16_000_000


def tiled(seeds: list[tuple[int, int]], size: int, min_match: int) -> int:
    """Words of an item (of ``size`` words) that greedy string tiling marks.

    ``seeds`` are the places (document, item) where runs of ``min_match`` words
    agree.  Neighbours on a diagonal make one long match.  A match that meets
    marked words goes back to the queue as its unmarked pieces.
    """
    runs, queue = {}, []
    for at, of in sorted(seeds, key=lambda s: (s[0] - s[1], s[1])):
        diagonal = at - of
        if diagonal in runs and runs[diagonal][1] == of - 1:
            runs[diagonal][1] = of
        else:
            if diagonal in runs:
                queue.append(runs[diagonal] + [diagonal])
            runs[diagonal] = [of, of]
    queue += [run + [diagonal] for diagonal, run in runs.items()]
    heap = [(first - last - min_match, first, diagonal) for first, last, diagonal in queue]
    heapq.heapify(heap)
    in_item, in_doc = bytearray(size), set()
    marked = 0
    while heap and marked < size:
        length, first, diagonal = heapq.heappop(heap)
        free = [not in_item[i] and i + diagonal not in in_doc for i in range(first, first - length)]
        if all(free):
            for i in range(first, first - length):
                in_item[i] = 1
                in_doc.add(i + diagonal)
            marked -= length
            continue
        start = None
        for i, ok in enumerate([*free, False]):
            if ok and start is None:
                start = i
            elif not ok and start is not None:
                if i - start >= min_match:
                    heapq.heappush(heap, (start - i, first + start, diagonal))
                start = None
    return marked


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _matches(texts: DataFrame, block: list[tuple[int, str]], min_match: int, coverage: float) -> DataFrame:
    found, owner = _seeds(pa.array([text for _, text in block]), min_match)
    order = np.argsort(found, kind="stable")
    hashes, firsts = found[order], np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(found) else np.zeros(0, int)
    start_of = dict(zip(owner[firsts].tolist(), firsts.tolist()))
    sizes = np.diff(words.word_hashes(pa.array([text for _, text in block]))[1]).tolist()
    place = np.array([i - start_of[o] for i, o in enumerate(owner.tolist())], np.int64)[order] if len(found) else np.zeros(0, np.int64)
    item = owner[order]
    # One bit per hash prefix rules out nearly all runs before the exact search.
    known = np.zeros(1 << 22, bool)
    known[(hashes >> np.uint64(42)).astype(np.int64)] = True
    ids = [item_id for item_id, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                runs, doc = _seeds(part.column("text"), min_match)
                maybe = np.flatnonzero(known[(runs >> np.uint64(42)).astype(np.int64)])
                low, high = np.searchsorted(hashes, runs[maybe], "left"), np.searchsorted(hashes, runs[maybe], "right")
                pairs = defaultdict(list)
                for at, a, b in zip(maybe[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                    for i in range(a, b):
                        pairs[int(doc[at]), int(item[i])].append((at, int(place[i])))
                rows = [(d, i, tiled(seeds, sizes[i], min_match) / sizes[i]) for (d, i), seeds in pairs.items()]
                rows = [r for r in rows if r[2] >= coverage]
                if rows:
                    d, i, c = zip(*rows)
                    yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(d)), part.column("body").take(pa.array(d)), pa.array([ids[x] for x in i], pa.int64()), pa.array(c)], ["doc", "body", "item", "coverage"])

    return texts.mapInArrow(search, "doc bigint, body bigint, item bigint, coverage double")


def _seeds(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of exactly ``size`` words; shorter texts have none."""
    hashed, firsts = words.word_hashes(texts)
    found, owner = words.shingles(hashed, firsts, size)
    long = np.diff(firsts)[owner] >= size
    return found[long], owner[long]


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", min_match: int = MIN_MATCH, coverage: float = COVERAGE
) -> DataFrame:
    """``doc, body, item, coverage`` per document and benchmark item it covers; ``body`` is the hash of the text.

    Words are compared with A-Z in lower case.  Null texts match nothing, and
    neither do items of fewer than ``min_match`` words.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    found = texts.sparkSession.createDataFrame([], "doc bigint, body bigint, item bigint, coverage double")
    for n, block in enumerate(_blocks(benchmark, item_col, item_text_col)):
        part = _matches(texts, block, min_match, coverage)
        found = part if n == 0 else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that cover no benchmark item."""
    found = stored(contaminated(docs, benchmark, id_col, text_col, **options).select("doc", "body").distinct(), "contaminated-documents")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("own"))
    clean = rows.join(found, F.col("id").eqNullSafe(F.col("doc")) & (F.col("own") == F.col("body")), "left_anti")
    return clean.select(*[F.col("row")[c].alias(c) for c in docs.columns])
