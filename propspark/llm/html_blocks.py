"""Main text of web pages, found by a recurrent network that labels every block.

A page is cut into its leaf blocks of text, each with the path of tags, classes
and ids above it.  A bidirectional LSTM in numpy reads the sequence of blocks,
path tokens and hashed words, so each label depends on the whole page.  It
learns from a bounded sample of pages whose markup names the parts of the page
plainly; copies with other containers, and with further boilerplate put in,
teach it the usual names for the same parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm import words

SAMPLE_PAGES = 400
UNITS = 8
STEPS = 250
BATCH = 32
RATE = 0.03
PATH_CELLS, WORD_CELLS = 1024, 32
PAGES_AT_ONCE = 256

# A tag ends before the next "<" outside quotes, so that reading a page of unclosed tags takes linear time.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|select|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+(?:>|\Z)|[^<]++|<",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_BLANKS = re.compile(r"[\x20\x09-\x0D]+")
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
# Tag, class, id and role names that mark what is not the article.
BOILERPLATE = (
    "nav header footer aside form head button menu dialog navigation navbar breadcrumb sidebar widget ad ads advert advertisement sponsor promo banner "
    "cookie consent notice alert popup modal comment comments respond reply disqus related recommended share social newsletter subscribe login search copyright"
).split()
MAIN = "article main content post entry story article-body post-content entry-content main-content".split()


@lru_cache(maxsize=100_000)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    found = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)) if attributes else ""
    return (tag, *re.findall(r"[a-z0-9]+(?:-[a-z0-9]+)*", found.lower()))


def blocks(html: str) -> list[tuple[tuple[tuple[str, ...], ...], str]]:
    """The page's leaf blocks in order: names of the elements above, and text with blanks made single.

    Inline elements do not end a block; line breaks count as blanks.
    """
    out, path, text = [], [], []

    def end() -> None:
        joined = _BLANKS.sub(" ", unescape("".join(text))).strip(" ") if text else ""
        if joined:
            out.append((tuple(names for tag, names in path if tag not in INLINE), joined))
        text.clear()

    for m in _TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            piece = m[0]
            if piece[0] != "<" or piece == "<":
                text.append(piece)
            continue
        tag = tag.lower()
        if tag in VOID:
            text.append(" ")
            continue
        if tag not in INLINE:
            end()
        if m[2]:
            at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if at is not None:
                del path[at:]
        else:
            if tag in SELF_CLOSING:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag or path[i][0] not in INLINE), None)
                if at is not None and path[at][0] == tag:
                    del path[at:]
            if not m[4].endswith("/"):
                path.append((tag, _names(tag, m[4])))
    end()
    return out


def taught(path: tuple[tuple[str, ...], ...]) -> int | None:
    """1 for article text, 0 for boilerplate, None where the markup does not say."""
    names = {name for element in path for name in element}
    if names & set(BOILERPLATE):
        return 0
    return 1 if names & set(MAIN) else None


def _cells(path: tuple[tuple[str, ...], ...]) -> list[int]:
    return [crc32(name.encode()) % PATH_CELLS for element in path for name in element]


def _word_vectors(texts: list[str]) -> np.ndarray:
    hashed, firsts = words.word_hashes(pa.array(texts, pa.string()))
    counts = np.diff(firsts)
    cell = np.repeat(np.arange(len(texts)), counts) * WORD_CELLS + (hashed % np.uint64(WORD_CELLS)).astype(np.int64)
    bags = np.bincount(cell, minlength=len(texts) * WORD_CELLS).reshape(-1, WORD_CELLS)
    return (bags / np.maximum(counts, 1)[:, None]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, inside: np.ndarray, again: np.ndarray, kept: list | None = None) -> np.ndarray:
    """States (time, page, unit) for projected inputs ``x``; places outside a page leave the state empty."""
    units = again.shape[0]
    h = c = np.zeros((x.shape[1], units), np.float32)
    out = np.empty((*x.shape[:2], units), np.float32)
    for t in range(len(x)):
        a = x[t] + h @ again
        gates, new = _sigmoid(a[:, : 3 * units]), np.tanh(a[:, 3 * units :])
        i, f, o = np.split(gates, 3, axis=1)
        before, c_before = h, c
        c = (f * c + i * new) * inside[t][:, None]
        h = o * np.tanh(c)
        if kept is not None:
            kept.append((before, c_before, i, f, o, new, c))
        out[t] = h
    return out


def _lstm_back(inside: np.ndarray, again: np.ndarray, kept: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_x, d_again = np.empty((*grad.shape[:2], again.shape[1]), np.float32), np.zeros_like(again)
    dh = dc = np.zeros_like(grad[0])
    for t in range(len(grad) - 1, -1, -1):
        before, c_before, i, f, o, new, c = kept[t]
        dh = dh + grad[t]
        squashed = np.tanh(c)
        dc = (dc + dh * o * (1 - squashed**2)) * inside[t][:, None]
        da = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        d_x[t] = da
        d_again += before.T @ da
        dh, dc = da @ again.T, dc * f
    return d_x, d_again


def _batch(pages: list[list[tuple[list[int], np.ndarray]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Padded inputs: place of every path cell (time, page, cell), word vectors and which places are filled."""
    longest = max(len(p) for p in pages)
    bags, inside = np.zeros((longest, len(pages), WORD_CELLS), np.float32), np.zeros((longest, len(pages)), np.float32)
    at, cells = [], []
    for j, page in enumerate(pages):
        inside[: len(page), j] = 1
        for t, (path, bag) in enumerate(page):
            bags[t, j] = bag
            at += [t * len(pages) + j] * len(path)
            cells += path
    return np.array(at, np.int64), np.array(cells, np.int64), bags, inside


def _project(at: np.ndarray, cells: np.ndarray, bags: np.ndarray, model: dict[str, np.ndarray], way: str) -> np.ndarray:
    x = bags @ model[f"word_{way}"] + model[f"bias_{way}"]
    flat = x.reshape(-1, x.shape[2])
    np.add.at(flat, at, model[f"path_{way}"][cells])
    return flat.reshape(x.shape)


def _states(batch, model: dict[str, np.ndarray], kept: tuple[list | None, list | None] = (None, None)) -> np.ndarray:
    at, cells, bags, inside = batch
    ahead = _lstm(_project(at, cells, bags, model, "f"), inside, model["re_f"], kept[0])
    behind = _lstm(_project(at, cells, bags, model, "b")[::-1], inside[::-1], model["re_b"], kept[1])[::-1]
    return np.concatenate([ahead, behind], axis=2)


def _varied(page: list[tuple[tuple, str, int]], rng: np.random.Generator) -> list[tuple[tuple, str, int]]:
    """The page with its containers renamed and, often, more boilerplate around and inside the article."""
    plain = ("div", "section", "ul", "td")
    renamed: dict[tuple, tuple] = {}

    def rename(path: tuple, label: int) -> tuple:
        known = set(MAIN if label else BOILERPLATE)
        out = []
        for element in path:
            if known & set(element) and element not in renamed:
                name = str(rng.choice(MAIN if label else BOILERPLATE))
                renamed[element] = element if rng.random() < 0.3 else (str(rng.choice(plain)), name)
            out.append(renamed.get(element, element))
        return tuple(out)

    page = [(rename(path, label), text, label) for path, text, label in page]
    for _ in range(rng.integers(0, 4)):
        at, top = int(rng.integers(0, len(page) + 1)), page[int(rng.integers(len(page)))][0][:3]
        added = (*top, (str(rng.choice(plain)), str(rng.choice(BOILERPLATE))), ("p",))
        texts = [page[int(rng.integers(len(page)))][1] for _ in range(rng.integers(1, 4))]
        page[at:at] = [(added, text, 0) for text in texts]
    return page


def fit(pages: list[str], steps: int = STEPS, seed: int = 3) -> dict[str, np.ndarray]:
    """Train on pages of which the markup names every part."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    model = {"out": draw(2 * UNITS), "bias": np.zeros(1, np.float32)}
    for way in "fb":
        model |= {f"path_{way}": draw(PATH_CELLS, 4 * UNITS), f"word_{way}": draw(WORD_CELLS, 4 * UNITS), f"re_{way}": draw(UNITS, 4 * UNITS), f"bias_{way}": np.zeros(4 * UNITS, np.float32)}
    data = [[(path, text, taught(path)) for path, text in blocks(html)][:200] for html in pages]
    data = [[b for b in page if b[2] is not None] for page in data]
    data = [page for page in data if {b[2] for b in page} == {0, 1}]
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    for step in range(1, steps + 1 if data else 1):
        chosen = [_varied(data[i], rng) for i in rng.integers(0, len(data), BATCH)]
        bags = iter(_word_vectors([text for page in chosen for _, text, _ in page]))
        batch = _batch([[(_cells(path), next(bags)) for path, _, _ in page] for page in chosen])
        at, cells, bag, inside = batch
        kept: tuple[list, list] = ([], [])
        both = _states(batch, model, kept)
        truth = np.zeros_like(inside)
        for j, page in enumerate(chosen):
            truth[: len(page), j] = [label for _, _, label in page]
        d = (_sigmoid(both @ model["out"] + model["bias"]) - truth) * inside / inside.sum()
        grads = {"out": np.einsum("tp,tpu->u", d, both), "bias": d.sum(keepdims=True)[0]}
        d_both = d[:, :, None] * model["out"]
        for way, order, keep, part in (("f", 1, kept[0], slice(0, UNITS)), ("b", -1, kept[1], slice(UNITS, None))):
            d_x, grads[f"re_{way}"] = _lstm_back(inside[::order], model[f"re_{way}"], keep, d_both[::order, :, part])
            d_x = d_x[::order]
            grads[f"word_{way}"], grads[f"bias_{way}"] = np.einsum("tpw,tpg->wg", bag, d_x), d_x.sum(axis=(0, 1))
            grads[f"path_{way}"] = np.zeros_like(model[f"path_{way}"])
            np.add.at(grads[f"path_{way}"], cells, d_x.reshape(-1, d_x.shape[2])[at])
        for k, g in grads.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            model[k] -= (RATE * (1 - step / (steps + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def main_texts(pages: list[str | None], model: dict[str, np.ndarray]) -> list[str]:
    """The article of every page: its blocks in order, joined by a space."""
    parts = [blocks(html or "") for html in pages]
    out = [""] * len(pages)
    filled = sorted((i for i, p in enumerate(parts) if p), key=lambda i: len(parts[i]))
    known: dict[tuple, list[int]] = {}
    for k in range(0, len(filled), PAGES_AT_ONCE):
        group = filled[k : k + PAGES_AT_ONCE]
        bags = iter(_word_vectors([text for i in group for _, text in parts[i]]))
        rows = [[(known.get(path) or known.setdefault(path, _cells(path)), next(bags)) for path, _ in parts[i]] for i in group]
        score = _states(_batch(rows), model) @ model["out"] + model["bias"]
        for j, i in enumerate(group):
            out[i] = " ".join(text for t, (_, text) in enumerate(parts[i]) if score[t, j] > 0)
    return out


def extract(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", sample: int = SAMPLE_PAGES) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, the article of the whole page; null pages give an empty text.

    ``sample`` pages, chosen by hash of the id, teach the network.
    """
    total = pages.where(F.col(html_col).isNotNull()).count()
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < 1_500_000.0 * sample / max(total, 1)
    model = fit(sorted(r[0] for r in pages.where(F.col(html_col).isNotNull() & draw).select(F.col(html_col)).limit(sample).collect()))

    @F.pandas_udf("string")
    def article(html):
        texts = html.astype(object).where(html.notna(), None).tolist()
        return type(html)(main_texts(texts, model), dtype=object)

    return pages.withColumn("text", article(F.col(html_col))).drop(html_col)
