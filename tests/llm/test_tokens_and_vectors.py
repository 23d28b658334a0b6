"""Tokenizer operators and whitening on small rows made up here, compared with plain computations."""

import base64
import math
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers

from propspark.llm import byte_bpe, pieces, token_alignment, whitening

# Made up: blanks of all kinds, letters of several scripts, control strings and long runs.
TEXTS = [
    "It's 12 o'clock,  she'll   come\n\n\tsoon  ",
    "héllo wörld 日本語 😀😀 ﬁn\x1c\x1d  x",
    "<|endoftext|></s><s> plain",
    "a" * 3000,
    " ",
    "odd ▁ sign",
    "",
    None,
]


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices("abcst  \n1'é,", k=rng.randrange(120))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + random_texts(300))] + [(0, TEXTS[0], None), (None, "no id", "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, tokens string")


def test_byte_pairs_equal_the_library_and_decode_to_the_text(texts):
    ranks = {t: i for i, t in enumerate(byte_bpe.Vocabulary.spellings(byte_bpe.ranks_file())) if t}
    library = tiktoken.Encoding("plain", pat_str=pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(texts)).collect()
    want = [(r["doc_id"], library.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()) for r in texts.collect()]
    assert sorted(((r["doc"], np.frombuffer(r["tokens"], "<u4").tolist(), bytes(r["decoded"])) for r in got), key=str) == sorted(want, key=str)


def test_a_piece_that_merges_cannot_reach_is_still_its_own_token():
    letters = {bytes([b]): b for b in range(256)}
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in (letters | {b"bc": 256, b"ab": 257, b"abcd": 258}).items())
    vocabulary = byte_bpe.Vocabulary(ranks)
    ids = [np.frombuffer(x, "<u4").tolist() for x in vocabulary.encode_pieces(["abc", "abcd", "abab", "bcbc"])]
    assert ids == [[97, 256], [258], [257, 257], [256, 256]]


def aligned_plainly(text: str | None, library: tokenizers.Tokenizer, tools: token_alignment.Tokenizers):
    """Groups and links of one text with sets and loops; None without tokens."""
    whole = b" " + (text or "").encode()
    a = library.encode(" " + (text or ""), add_special_tokens=False).ids
    b = tools.second.encode(text or "")
    spelled = [[spelling[i].as_py() for i in ids] for ids, spelling in ((a, tools.first_bytes), (b, tools.second_bytes))]
    if not text or any(b"".join(s) != whole for s in spelled):
        return None
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
    groups, links, last = [], Counter(), 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        sides = [[i for i, end in zip(ids, e) if last < end <= cut] for ids, e in zip((a, b), ends)]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        links.update((x, y) for x in sides[0] for y in sides[1])
        last = cut
    return len(a), len(b), groups, links


def test_alignment_equals_plain_loops(texts):
    files = token_alignment.vocabulary_files()
    library = tokenizers.Tokenizer.from_buffer(files[0])
    library.encode_special_tokens = True
    tools = token_alignment.Tokenizers(*files)
    plain = [(r["doc_id"], aligned_plainly(r["text"], library, tools)) for r in texts.collect()]
    docs = Counter(pair for _, p in plain if p for pair in p[3])
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    want = []
    for doc, p in plain:
        n_a, n_b, groups, links = p or (0, 0, [], Counter())
        best = sum(n for pair, n in links.items() if docs[pair] == most[pair[0]])
        want.append((doc, n_a, n_b, len(groups), links.total(), ";".join(groups), best, sum(n * docs[pair] for pair, n in links.items())))
    got = token_alignment.weigh_links(token_alignment.align(texts))
    assert got.columns == ["doc", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(p is None for _, p in plain) >= 3


def test_token_operators_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_bpe.decode(byte_bpe.encode(empty)).count() == 0
    assert token_alignment.weigh_links(token_alignment.align(empty)).count() == 0


def vectors(n: int) -> list[list[float]]:
    rng = np.random.default_rng(3)
    return (rng.standard_normal((n, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()


def test_whitening_equals_an_eigen_decomposition(spark):
    kept = vectors(200)
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(kept + kept[:50] * 3 + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n string")).collect()
    x = np.floor(np.array(kept + kept[:50] * 3, dtype=float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(x) and {r["n"] for r in got} == {len(fit)}
    signs = {}
    for r in got:
        k, row = r["component"], x[r["vec"]]
        want = (row - fit.mean(axis=0)) @ axes[:, -k] / math.sqrt(values[-k])
        sign = signs.setdefault(k, 1 if want * r["whitened"] > 0 else -1)
        assert math.isclose(sign * r["whitened"], want, abs_tol=1e-9)
        assert r["deviation"] == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0)))
        assert math.isclose(r["explained"], values[-k] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).count() == 0


def test_slicing_finds_repeated_and_tiny_eigenvalues():
    rng = np.random.default_rng(8)
    for spectrum in ([5, 5, 2, 1], [7, 1e-3, 1e-3, 1e-6, 0], [1, 1, 1, 1, 1], [3, 3 - 1e-9, 1], [0, 0]):
        turn = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0]
        matrix = (turn * spectrum) @ turn.T
        values, axes = whitening.leading_eigenpairs((matrix + matrix.T) / 2, 4)
        want = [e for e in spectrum[:4] if e]
        assert np.allclose(values, want, rtol=0, atol=1e-12) and np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-10)


def test_a_shift_that_equals_an_eigenvalue_is_moved():
    # The first step away meets another eigenvalue.
    matrix = np.diag([1.0, 1 + whitening._EPS, 0.5])
    turned = whitening._solve_shifted(matrix, 1.0, np.ones(3))
    assert np.isfinite(turned).all() and abs(turned[2]) < 1e-10 * np.abs(turned[:2]).max()
