"""Language of whole texts from a bidirectional gated recurrent network over bytes.

Texts are read in stretches of ``STRETCH`` bytes, many at a time.  One network
reads each stretch forwards and one backwards; both states together label every
byte, and a document's probabilities are the mean over its bytes.  The network
is trained in numpy by backpropagation through time on pieces of a bounded
sample of labelled documents.  Gates are piecewise linear, which keeps whole
texts affordable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm import words

STRETCH = 64
# Text labelled at once, small enough for its states to stay in the processor's cache.
BLOCK_BYTES = 1 << 17
UNITS = 8
# Labelled documents per language that training reads, and the length of the piece taken from each.
SAMPLE_DOCS = 600
PIECE_CHARS = 400
STEPS = 300
BATCH = 256
RATE = 0.02
UNKNOWN = "und"


def _new(classes: int, units: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Weights; arrays are laid out feature by feature, so that long runs of stretches lie together."""
    draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    model = {"bias": np.zeros((classes, 1), np.float32)}
    for way in "fb":
        table = draw(3 * units, 256)
        table[: 2 * units] += 0.5
        model |= {f"in_{way}": table, f"re_{way}": draw(3 * units, units), f"out_{way}": draw(classes, units)}
    return model


def _run(x: np.ndarray, table: np.ndarray, again: np.ndarray, out: np.ndarray, logits: np.ndarray, keep: list | None = None) -> None:
    """Read the bytes ``x`` (time, stretch) in order and add each state's say to ``logits`` (time, class, stretch)."""
    units = again.shape[1]
    h = np.zeros((units, x.shape[1]), np.float32)
    for t in range(len(x)):
        a, m = np.take(table, x[t], axis=1), again @ h
        gates = a[: 2 * units]
        gates += m[: 2 * units]
        np.clip(gates, 0, 1, out=gates)
        z, r = gates[:units], gates[units:]
        new = a[2 * units :]
        new += r * m[2 * units :]
        np.clip(new, -1, 1, out=new)
        step = new - h
        if keep is not None:
            keep.append((h, gates, m[2 * units :], new))
        step *= z
        h = h + step
        logits[t] += out @ h


def _back(x: np.ndarray, again: np.ndarray, out: np.ndarray, kept: list, d_logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the input table, the recurrent and the output weights."""
    units = again.shape[1]
    d_table, d_again, d_out = np.zeros((256, 3 * units), np.float32), np.zeros_like(again), np.zeros_like(out)
    dh = np.zeros_like(kept[0][0])
    for t in range(len(x) - 1, -1, -1):
        h, gates, m, new = kept[t]
        z, r = gates[:units], gates[units:]
        d_out += d_logits[t] @ (h + z * (new - h)).T
        dh = dh + out.T @ d_logits[t]
        d_new = dh * z * (np.abs(new) < 1)
        d_gates = np.concatenate([dh * (new - h), d_new * m]) * ((gates > 0) & (gates < 1))
        d_m = np.concatenate([d_gates, d_new * r])
        np.add.at(d_table, x[t], np.concatenate([d_gates, d_new]).T)
        d_again += d_m @ h.T
        dh = dh * (1 - z) + again.T @ d_m
    return d_table.T, d_again, d_out


def _label(x: np.ndarray, model: dict[str, np.ndarray], kept: tuple[list | None, list | None] = (None, None)) -> np.ndarray:
    """Class probabilities (time, class, stretch) of every byte."""
    p = np.broadcast_to(model["bias"], (len(x), *model["bias"].shape)).repeat(x.shape[1], axis=2)
    for way, order, keep in (("f", 1, kept[0]), ("b", -1, kept[1])):
        _run(x[::order], model[f"in_{way}"], model[f"re_{way}"], model[f"out_{way}"], p[::order], keep)
    p -= p.max(axis=1, keepdims=True)
    np.exp(p, out=p)
    p /= p.sum(axis=1, keepdims=True)
    return p


def fit(pieces: list[tuple[str, int]], classes: int, units: int = UNITS, steps: int = STEPS, seed: int = 5) -> dict[str, np.ndarray]:
    """Train on ``(text, class)`` pieces, every class equally often, with Adam."""
    rng = np.random.default_rng(seed)
    model = _new(classes, units, rng)
    data = [[text.encode() for text, label in pieces if label == c] for c in range(classes)]
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1):
        x, y = np.full((STRETCH, BATCH), 32, np.uint8), rng.integers(0, classes, BATCH)
        for i, c in enumerate(y):
            text = data[c][rng.integers(len(data[c]))]
            at = rng.integers(max(1, len(text) - STRETCH // 2))
            part = np.frombuffer(text[at : at + STRETCH], np.uint8)
            x[: len(part), i] = part
        kept: tuple[list, list] = ([], [])
        d = _label(x, model, kept)
        d[:, y, np.arange(BATCH)] -= 1
        d /= STRETCH * BATCH
        grads = {"bias": d.sum(axis=(0, 2))[:, None]}
        for way, order, states in (("f", 1, kept[0]), ("b", -1, kept[1])):
            found = _back(x[::order], model[f"re_{way}"], model[f"out_{way}"], states, d[::order])
            grads |= dict(zip((f"in_{way}", f"re_{way}", f"out_{way}"), found))
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            rate = RATE * (1 - step / (steps + 1))
            model[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def probabilities(texts: pa.Array, model: dict[str, np.ndarray]) -> np.ndarray:
    """Mean class probabilities over all bytes of every text; equal shares for empty texts."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    sizes = np.array([len(t) for t in raw], np.int64)
    data = np.frombuffer(b"".join(raw) + b" ", np.uint8)
    ends = np.cumsum(sizes)
    pieces = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(raw)), pieces)
    start = (ends - sizes)[owner] + STRETCH * (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner])
    at = start + np.arange(STRETCH)[:, None]
    inside = at < ends[owner]
    x = np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(32))
    p = _label(x, model)
    p *= inside[:, None]
    summed = p.sum(axis=0)
    total = np.stack([np.bincount(owner, s, minlength=len(raw)) for s in summed], axis=1)
    return np.where(sizes[:, None] > 0, total / np.maximum(sizes, 1)[:, None], 1 / len(summed))


def sample(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, docs: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """About ``docs`` pieces of text per language, chosen by hash of the id."""
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = usable.groupBy(F.col(lang_col).alias("of")).agg(F.count(F.lit(1)).alias("n"))
    draw = F.pmod(F.xxhash64(F.lit(1), F.col(id_col)), F.lit(1_000_000))
    start = F.pmod(F.xxhash64(F.lit(2), F.col(id_col)), F.greatest(F.length(text_col) - PIECE_CHARS, F.lit(1))) + 1
    # One row per language, as many as the network has outputs; texts stay where they are.
    rows = usable.join(F.broadcast(counts), F.col(lang_col) == F.col("of")).where(draw < 1_000_000.0 * docs / F.col("n"))
    return [(r[0], r[1]) for r in rows.select(F.substring(F.col(text_col), start.cast("int"), F.lit(PIECE_CHARS)), lang_col).collect()]


def predict(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc, lang_pred, score`` for every row of ``docs``, learned from ``labelled`` alone.

    Texts that are null or hold no letter, and all texts when nothing is
    labelled, are ``und`` with score 0.
    """
    pieces = sorted(sample(labelled, id_col, text_col, lang_col))
    names = sorted({lang for _, lang in pieces})
    texts = docs.select(F.col(id_col).alias("doc"), F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).alias("text"))
    if not names:
        return texts.select("doc", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = fit([(text, names.index(lang)) for text, lang in pieces], len(names))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text", BLOCK_BYTES):
                text = part.column("text")
                p = probabilities(text, model)
                none = np.asarray(text.is_null())
                best = [UNKNOWN if n else names[i] for n, i in zip(none, p.argmax(axis=1))]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(best, pa.string()), pa.array(np.where(none, 0.0, p.max(axis=1)))], ["doc", "lang_pred", "score"])

    kind = dict(texts.dtypes)["doc"]
    return texts.mapInArrow(label, f"doc {kind}, lang_pred string, score double")
