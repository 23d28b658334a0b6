"""Two tokenizers' tokens of the same texts, aligned by the bytes that they cover.

Where a token of each vocabulary ends at the same byte, the text is cut; the
tokens between two cuts form a group, and every token of one side of a group is
linked with every token of its other side.  An id pair counts once for each
document that holds it linked, so the counts tell which ids of the two
vocabularies stand for each other.

Tokens are worked on in Arrow tables: lists are flattened with their parents,
running sums of byte lengths give the ends of all tokens of a stretch of
text, and hash joins on those ends find the cuts.  Both tokenizers end a token
before every word, so a word is aligned once and not at every place.  Counts are summed per
block of documents first, and Spark merges the blocks' counts.  Each block then
looks up only its own distinct pairs.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.pieces import SPLIT_PATTERN, Known
from propspark.llm.text import stored
from propspark.llm.words import chunks

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Bytes of text whose distinct id pairs are looked up together; a longer single text is a block of its own.
BLOCK_BYTES = 4 << 20
_PAIR_BITS = 32
# Characters of aligned words that a worker keeps; each takes some 60 bytes.
KNOWN_WORD_CHARS = 3_000_000
# Neither tokenizer joins other characters with a blank or line end after them, so texts are aligned word by
# word: a word starts at such a place, and all blanks up to its first other character belong to it.
_WORDS = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")


def vocabulary_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The byte-level and the piece vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    at = Path(folder or os.environ["TOKENIZER_DIR"])
    return (at / BYTE_LEVEL_FILE).read_bytes(), (at / PIECE_FILE).read_bytes()


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, byte_level: bytes, piece: bytes):
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece)
        alphabet = _byte_alphabet()
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        spelled = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items() if all(c in alphabet for c in token)}
        # Ids rise in the order of merges, so they serve as ranks.  Strings of special tokens are plain text.
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={token: i for i, token in spelled.items()}, special_tokens={})
        self.first_bytes = pa.array([spelled.get(i, b"") for i in range(max(vocabulary.values()) + 1)], pa.binary())
        self.second_bytes = pa.array([self._piece_bytes(i) for i in range(self.second.vocab_size())], pa.binary())
        if any(re.search(rb"[^ ] |.\n|\n.", token, re.DOTALL) for token in self.second_bytes.to_pylist()):
            raise ValueError("a piece of the vocabulary crosses the start of a word, so words can't be encoded one by one")

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return b"" if self.second.is_control(i) or self.second.is_unknown(i) else piece.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Token ids of ``words``, each as it is encoded inside a text."""
        first = list(map(self.first.encode_ordinary, words))
        # The second tokenizer puts a blank before what it gets; a line end keeps it apart from the word, and both go again.
        second = [ids[2:] for ids in self.second.encode(["\n" + word for word in words], num_threads=1)]
        return tuple(_lists(np.fromiter(itertools.chain.from_iterable(side), np.int64), [len(ids) for ids in side]) for side in (first, second))


@functools.lru_cache(maxsize=1)
def aligned_words(byte_level: bytes, piece: bytes) -> Known:
    return Known(functools.partial(align_words, tools=Tokenizers(byte_level, piece)), KNOWN_WORD_CHARS)


def _lists(values: np.ndarray | pa.Array, sizes: list[int] | np.ndarray) -> pa.ListArray:
    ends = np.cumsum(sizes, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def _joined(values: pa.Array, owner: pa.Array, separator: str) -> pa.Array:
    """The strings of each run of equal ``owner`` joined; owners rise."""
    ends = pc.run_end_encode(owner, run_end_type=pa.int64()).run_ends
    return pc.binary_join(pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())]), values), separator)


def _grouped(word: pa.Array, ids: pa.Array, end: pa.Array, cuts: pa.Array) -> pa.Table:
    """Tokens with the number of the ``group`` that they fall in; ``cut`` marks the last token of each group."""
    cut = pc.is_in(end, value_set=cuts)
    closes = cut.cast(pa.int64())
    return pa.table({"word": word, "id": ids, "cut": cut, "group": pc.subtract(pc.cumulative_sum(closes), closes)})


def align_words(words: list[str], tools: Tokenizers) -> list[tuple[int, int, str, bytes, bytes] | None]:
    """Per word: tokens of either side, its groups, and its linked id pairs with how often each is linked.

    None for a word that one of the vocabularies does not spell exactly.
    """
    sides = list(zip(tools.encode(words), (tools.first_bytes, tools.second_bytes)))
    spelled = [pc.binary_join(pa.ListArray.from_arrays(lists.offsets, spelling.take(lists.flatten())), b"") for lists, spelling in sides]
    written = pa.array([word.encode() for word in words], pa.binary())
    exact = pc.and_(pc.equal(spelled[0], written), pc.equal(spelled[1], written))
    which = pc.indices_nonzero(exact)
    if not len(which):
        return [None] * len(words)

    # These words follow each other, and both sides cover the same bytes: one running sum places every token.
    sides, placed = [(lists.take(which), spelling) for lists, spelling in sides], []
    for lists, spelling in sides:
        ids = pc.list_flatten(lists)
        placed.append((pc.list_parent_indices(lists), ids, pc.cumulative_sum(pc.binary_length(spelling).cast(pa.int64()).take(ids))))
    cuts = pa.table({"end": placed[0][2]}).join(pa.table({"end": placed[1][2]}), "end", join_type="inner", use_threads=False)
    a, b = (_grouped(*side, cuts["end"].combine_chunks()) for side in placed)
    groups = pc.binary_join_element_wise(*(_joined(t["id"].combine_chunks().cast(pa.string()), t["group"].combine_chunks(), ",") for t in (a, b)), "|")
    groups = _joined(groups, a.filter(a["cut"])["word"].combine_chunks(), ";")

    # Equal ids of a group are counted before they meet the other side.
    counted = [t.group_by(["word", "group", "id"], use_threads=False).aggregate([("id", "count")]) for t in (a, b)]
    met = counted[0].join(counted[1].drop_columns("word"), "group", join_type="inner", right_suffix="_b", use_threads=False)
    pair = pc.bit_wise_or(pc.shift_left(met["id"], _PAIR_BITS), met["id_b"])
    met = _linked(pa.table({"owner": met["word"], "pair": pair, "links": pc.multiply(met["id_count"], met["id_count_b"])}))

    ends = (8 * np.cumsum(np.bincount(np.asarray(met["owner"]), minlength=len(which)))).tolist()
    pairs, links = (np.asarray(met[c]).tobytes() for c in ("pair", "links"))
    spans = [slice(*span) for span in zip([0, *ends], ends)]
    sizes = [pc.list_value_length(lists).to_pylist() for lists, _ in sides]
    out: list = [None] * len(words)
    for at, *found, span in zip(which.to_pylist(), *sizes, groups.to_pylist(), spans):
        out[at] = (*found, pairs[span], links[span])
    return out


def _linked(rows: pa.Table) -> pa.Table:
    """The ``links`` of equal ``owner, pair`` summed, in order of their owners."""
    sums = rows.group_by(["owner", "pair"], use_threads=False).aggregate([("links", "sum")])
    return sums.rename_columns(["owner", "pair", "links"]).sort_by("owner")


def align_texts(texts: list[str], words: Known) -> dict[str, pa.Array]:
    """``n_a, n_b, n_groups, n_links, groups, pairs, links`` of every text; ``words`` knows ``align_words``."""
    counts, groups, pairs, links = np.zeros((3, len(texts)), np.int64), [], [], []
    for at, found in enumerate(words.look_up([_WORDS.findall(" " + text) if text else [] for text in texts])):
        first, second, grouped, paired, linked = zip(*found) if found and None not in found else ((), (), (), (), ())
        groups.append(";".join(grouped))
        pairs.append(b"".join(paired))
        links.append(b"".join(linked))
        counts[:, at] = sum(first), sum(second), groups[-1].count("|")
    owners = np.repeat(np.arange(len(texts)), [len(p) // 8 for p in pairs])
    met = _linked(pa.table({"owner": owners, "pair": np.frombuffer(b"".join(pairs), np.int64), "links": np.frombuffer(b"".join(links), np.int64)}))
    owners = np.asarray(met["owner"])
    sizes = np.bincount(owners, minlength=len(texts))
    n_links = np.bincount(owners, np.asarray(met["links"]), minlength=len(texts)).astype(np.int64)
    lists = {c: _lists(met[c].combine_chunks(), sizes) for c in ("pair", "links")}
    return {**dict(zip(("n_a", "n_b", "n_groups"), map(pa.array, counts))), "n_links": pa.array(n_links), "groups": pa.array(groups, pa.string()), "pairs": lists["pair"], "links": lists["links"]}


def align(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", files: tuple[bytes, bytes] | None = None) -> DataFrame:
    """Groups and linked id pairs of every row, under ``doc`` (the id).

    ``groups`` writes the groups as ``a1,a2|b1;a3|b2,b3``, with ids of the first
    vocabulary before the bar.  ``pairs`` lists the distinct linked id pairs,
    ``links`` how often each is linked.  A text that is null, empty or not
    spelled exactly by both vocabularies has no tokens.  ``block`` names the
    documents whose pairs are looked up together.
    """
    files = files or vocabulary_files()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = aligned_words(*files), 0
        for batch in batches:
            for part in chunks(batch, "text"):
                found = align_texts(part.column("text").fill_null("").to_pylist(), words)
                block = TaskContext.get().partitionId() << 32 | seen // BLOCK_BYTES
                seen += pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
                yield pa.RecordBatch.from_pydict({"doc": part.column("doc"), "block": pa.array([block] * len(part), pa.int64()), **found})

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    return texts.mapInArrow(run, f"doc {kind}, block bigint, {counts}, groups string, pairs array<bigint>, links array<bigint>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``block, pair, docs``: in how many documents of a block each id pair is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            rows = pa.table({"block": batch.column("block").take(pc.list_parent_indices(lists)), "pair": pc.list_flatten(lists)})
            rows = rows.append_column("docs", pa.array(np.ones(len(rows), np.int64)))
            yield from rows.group_by(["block", "pair"], use_threads=False).aggregate([("docs", "sum")]).rename_columns(["block", "pair", "docs"]).to_batches()

    partial = aligned.select("block", "pairs").mapInArrow(count, "block bigint, pair bigint, docs bigint")
    return partial.groupBy("block", "pair").agg(F.sum("docs").alias("docs"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, and with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up the corpus-wide document counts of a document's links;
    ``n_best`` counts the links whose count is the highest of their first id.
    """
    aligned = stored(aligned, "aligned-tokens")
    partial = stored(pair_counts(aligned), "pair-counts")
    counts = stored(partial.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair-totals")
    first = F.shiftright("pair", _PAIR_BITS)
    # One row per id of the first vocabulary, however large the corpus.
    best = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    counts = counts.join(F.broadcast(best), first == F.col("first")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    looked_up = partial.select("block", "pair").join(counts, "pair")
    kept = [c for c in aligned.columns if c not in ("block", "pairs", "links")]

    def weigh(docs: pa.Table, totals: pa.Table) -> pa.Table:
        lists = docs["pairs"].combine_chunks()
        links = pa.table({"row": pc.list_parent_indices(lists), "pair": pc.list_flatten(lists), "links": pc.list_flatten(docs["links"].combine_chunks())})
        links = links.join(totals.select(["pair", "docs", "best"]), "pair", join_type="inner", use_threads=False)
        links = pa.table({"row": links["row"], "n_best": pc.multiply(links["links"], links["best"].cast(pa.int64())), "count_sum": pc.multiply(links["links"], links["docs"])})
        sums = links.group_by("row", use_threads=False).aggregate([("n_best", "sum"), ("count_sum", "sum")])
        out = docs.select(kept)
        for name in ("n_best", "count_sum"):
            column = np.zeros(len(docs), np.int64)
            column[np.asarray(sums["row"])] = np.asarray(sums[f"{name}_sum"])
            out = out.append_column(name, pa.array(column))
        return out

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(weigh, f"{schema}, n_best bigint, count_sum bigint")
