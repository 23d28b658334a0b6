"""Documents linked by the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Sets are grouped into bands of
similar size; inside a band, a Jaccard similarity of at least ``similarity``
bounds the number k of elements in which two sets differ.  The shingle domain is
split by hash into parts, so that in at least one part two such sets differ in
at most one element; each part is split again into ``SECTIONS`` sections, and
every subset that leaves out one section gives a signature.  Two similar sets
therefore always share a signature, and every pair that is compared is then
checked exactly.

Only classes are reported, so groups of copies are never expanded into pairs.
Equal sets are one node.  In each signature group all sets are compared with
one of them; where that leaves several components, also with the set whose
shingles are the most common.  What then still lies apart is compared only with
sets of its groups that share one of its rarest shingles early enough to leave
room for the necessary overlap, as every similar pair does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.llm import words
from propspark.llm.graph import components
from propspark.llm.text import stored
from propspark.llm.words import FILTER_BITS, hash_filter

SECTIONS = 3
# One part in so many is added to the necessary number: similar sets then share more signatures, and sets with few empty ones can leave those out.
SPARE_SHARE = 16
# Cells of the parity sketch; sets whose sketches differ in more cells than similar sets can are not compared in full.
SKETCH_WORDS = 16
# Signature rows that a task groups before they are shuffled.
BLOCK_ROWS = 1 << 20


def size_bands(similarity: float, largest: int) -> list[int]:
    """First set size of each band; two similar sets lie in the same band or in neighbours."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(floor(starts[-1] / similarity + 1e-9) + 1)
    return starts


def max_difference(similarity: float, sizes: np.ndarray) -> np.ndarray:
    """Most elements in which two similar sets can differ, from the sum of their sizes."""
    return np.floor((1 - similarity) / (1 + similarity) * sizes + 1e-9).astype(np.int64)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted by text, and their texts."""
    found, owner = words.shingles(*words.word_hashes(texts), size)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]


def _set_ids(found: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and content hash of each set."""
    sizes = np.bincount(owner, minlength=n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(found + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sizes, words.mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).astype(np.int64)


def signatures(found: np.ndarray, owner: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of all sets and the set of each; every set joins its own size band and the next."""
    starts = np.array(size_bands(similarity, int(sizes.max(initial=1))))
    band = np.maximum(np.searchsorted(starts, sizes, side="right") - 1, 0)
    # A tag serves pairs across its lower edge; pairs inside a band meet at the tag of the next one.
    tops = np.floor(starts / similarity + 1e-9)
    differences = max_difference(similarity, np.concatenate([[0], tops[:-1]]) + tops)
    out, of = [], []
    spread = words.mix(found ^ np.uint64(0x5851F42D4C957F2D))
    for step in (0, 1):
        tag = band + step
        k = differences[tag]
        spare = np.where(k > 3, 2 + k // (2 * SPARE_SHARE), 0)
        parts = np.where(sizes > 0, (k + 2) // 2 + spare, 0)
        cells = np.concatenate([[0], np.cumsum(parts * SECTIONS)])
        cell = cells[:-1][owner] + (spread % (parts[owner] * SECTIONS).astype(np.uint64)).astype(np.int64)
        content = np.zeros(cells[-1], np.uint64)
        np.add.at(content, cell, words.mix(found + np.uint64(11)))
        content = content.reshape(-1, SECTIONS)
        whose = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(len(whose)) - (cells[:-1] // SECTIONS)[whose]
        label = words.mix((tag[whose].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64))
        subsets = list(combinations(range(SECTIONS), SECTIONS - 1))
        empty = np.stack([(content[:, s] == 0).all(axis=1) for s in subsets])
        # Parts with an empty subset; similar sets share more good parts than a set with few of them can lose.
        weak = np.bincount(whose, weights=empty.any(axis=0), minlength=len(sizes))
        needs_empty = ((weak > spare) | (k <= 3))[whose]
        for i, s in enumerate(subsets):
            value = words.mix(label + np.uint64(i)) + content[:, s].sum(axis=1, dtype=np.uint64) * np.uint64(2 * i + 3)
            keep = ~empty[i] | needs_empty
            out.append(words.mix(value)[keep])
            of.append(whose[keep])
    return np.concatenate(out), np.concatenate(of)


def sketches(found: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per set, whether each of 64 * ``SKETCH_WORDS`` cells holds an odd number of elements.

    Two sets differ in at least as many elements as their sketches have different bits.
    """
    cell = words.mix(found + np.uint64(23)) % np.uint64(64 * SKETCH_WORDS)
    out = np.zeros((n, SKETCH_WORDS), np.uint64)
    np.bitwise_xor.at(out, (owner, (cell // np.uint64(64)).astype(np.int64)), np.uint64(1) << (cell % np.uint64(64)))
    return out


def _grouped(sig: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """One row per signature with its smallest set and number of sets, and one per pair of that set and another (``other``) of the block."""
    order = np.lexsort((node, sig))
    sig, node = sig[order], node[order]
    fresh = np.ones(len(sig), bool)
    fresh[1:] = (sig[1:] != sig[:-1]) | (node[1:] != node[:-1])
    sig, node = sig[fresh], node[fresh]
    new = np.ones(len(sig), bool)
    new[1:] = sig[1:] != sig[:-1]
    group = np.cumsum(new) - 1
    sets = np.bincount(group)
    least, many = node[new][group], (sets > 2)[group]
    pairs = np.unique(np.stack([least, node, ~many], axis=1)[least != node], axis=0)
    # Of equal pairs the one from a larger group comes first.
    once = np.ones(len(pairs), bool)
    once[1:] = (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1)
    pairs = pairs[once]
    own = words.mix(pairs[:, 0].astype(np.uint64) ^ words.mix(pairs[:, 1].astype(np.uint64)))
    n = len(sets)
    columns = [
        pa.array(np.concatenate([sig[new], own]).astype(np.int64)),
        pa.array(np.concatenate([node[new], pairs[:, 0]])),
        pa.array(np.concatenate([sets, 3 - pairs[:, 2]]).astype(np.int32)),
        pa.array(np.concatenate([np.zeros(n, np.int64), pairs[:, 1]]), mask=np.arange(n + len(pairs)) < n),
    ]
    return pa.RecordBatch.from_arrays(columns, ["sig", "node", "sets", "other"])


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc, n_shingles, component``: every document with the smallest id of its class.

    Two documents link when their sets of ``shingle``-word runs (A-Z in lower
    case) have a Jaccard similarity of at least ``similarity``; a class holds
    everything reachable over links.  Documents without words, and all null
    texts, are classes of their own.  Rows without an id keep a null component
    unless their class has a document with one.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                found, owner = distinct_shingles(part.column("text"), shingle)
                sizes, nodes = _set_ids(found, owner, part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sizes.astype(np.int64)), pa.array(nodes, mask=sizes == 0)], ["doc", "n_shingles", "node"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sigs, nodes, held = [], [], 0
        for batch in batches:
            for part in words.chunks(batch, "text"):
                found, owner = distinct_shingles(part.column("text"), shingle)
                sizes, ids = _set_ids(found, owner, part.num_rows)
                sig, whose = signatures(found, owner, sizes, similarity)
                sigs.append(sig)
                nodes.append(ids[whose])
                held += len(sig)
                if held >= BLOCK_ROWS:
                    yield _grouped(np.concatenate(sigs), np.concatenate(nodes))
                    sigs, nodes, held = [], [], 0
        if held:
            yield _grouped(np.concatenate(sigs), np.concatenate(nodes))

    members = stored(texts.mapInArrow(describe, "doc bigint, n_shingles bigint, node bigint"), "shingle-sets")
    # At most one row per signature and block of some ten thousand documents meets here.
    groups = texts.mapInArrow(sign, "sig bigint, node bigint, sets int, other bigint")
    of_sig = Window.partitionBy("sig")
    near = groups.withColumns({"least": F.min("node").over(of_sig), "sets": F.sum("sets").over(of_sig)}).where("other is not null or node != least")
    ends = F.inline(F.array(F.struct(F.col("least").alias("a"), F.col("node").alias("b")), F.struct(F.col("node").alias("a"), F.col("other").alias("b"))))
    pairs = near.select(ends, (F.col("sets") > 2).alias("many")).where("a != b")
    pairs = stored(pairs.groupBy("a", "b").agg(F.max("many").alias("many")), "candidate-pairs")

    sets = _sets_of(texts, members, pairs, shingle)
    links = stored(_checked(pairs, sets, similarity), "checked-pairs")
    labels = components(links.where("similar"))
    crowded = _crowded(pairs)
    if not links.where(~F.col("similar")).isEmpty() and not crowded.isEmpty():
        labels = _join_components(sets.join(crowded, "node", "left_semi"), labels, links, similarity)

    classed = members.join(labels.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    classed = stored(classed.select("doc", "n_shingles", F.coalesce("label", "node").alias("class")), "classed-documents")
    names = classed.where("class is not null").groupBy(F.col("class").alias("named")).agg(F.min("doc").alias("component"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return classed.join(names, F.col("class") == F.col("named"), "left").select("doc", "n_shingles", F.coalesce("component", "doc").alias("component"))


def _sets_of(texts: DataFrame, members: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """``node, shingles`` of the sets that occur in ``pairs``, each computed from one document that has it."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("wanted")).distinct()
    holders = members.groupBy("node").agg(F.min("doc").alias("holder")).join(wanted, F.col("node") == F.col("wanted"))
    holders = stored(holders.select("holder").distinct(), "set-holders")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                found, owner = distinct_shingles(part.column("text"), shingle)
                sizes, nodes = _set_ids(found, owner, part.num_rows)
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                sketch = pa.array(sketches(found, owner, part.num_rows).astype(np.int64).ravel())
                rows = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * SKETCH_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array(sizes), pa.ListArray.from_arrays(rows, sketch), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int64)))],
                    ["node", "size", "sketch", "shingles"],
                )

    held = texts.join(holders, F.col("doc") == F.col("holder"), "left_semi").select("text")
    sets = held.mapInArrow(collect, "node bigint, size bigint, sketch array<bigint>, shingles array<bigint>")
    return stored(sets.join(wanted, F.col("node") == F.col("wanted"), "left_semi"), "shingle-sets")


def _checked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``a, b, similar``: sketches rule out most pairs, the rest are compared element by element in whole percent."""
    percent = round(100 * similarity)
    side = lambda name, *columns: sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])
    both = pairs.join(side("a", "size", "sketch"), "a").join(side("b", "size", "sketch"), "b")
    apart = reduce(lambda x, y: x + y, [F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)])
    close = (100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    sifted = stored(both.select("a", "b", close.alias("close")), "sifted-pairs")
    full = sifted.where("close").select("a", "b").join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    compared = full.select("a", "b", (100 * common >= percent * union).alias("similar"))
    return compared.union(sifted.where(~F.col("close")).select("a", "b", F.lit(False).alias("similar")))


def _crowded(pairs: DataFrame) -> DataFrame:
    """Sets of signature groups with three or more sets; a pair that was alone in its groups is settled.

    A task sees only its own part of a group, so the partners of these sets count too.
    """
    core = stored(pairs.where("many").select(F.explode(F.array("a", "b")).alias("node")).distinct(), "crowded-sets")
    ends = pairs.select("a", "b").union(pairs.select("b", "a"))
    near = ends.join(core, F.col("a") == F.col("node"), "left_semi").select(F.col("b").alias("node"))
    return stored(core.union(near).distinct(), "crowded-sets")


def _join_components(sets: DataFrame, labels: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """``labels`` after all links between components that meet in a signature group."""
    groups = _mixed_groups(sets, labels, similarity)
    ranked = _rare_first(sets.join(groups.select("node").distinct(), "node", "left_semi"), similarity)
    for candidates in (_with_central_sets, _with_rare_shingles):
        found = candidates(groups, ranked, labels, similarity)
        fresh = stored(found.join(links.select("a", "b"), ["a", "b"], "left_anti"), "candidate-pairs")
        more = stored(_checked(fresh, sets, similarity), "checked-pairs")
        links = links.union(more)
        if not more.where("similar").isEmpty():
            labels = components(links.where("similar"))
    return labels


def _mixed_groups(sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """``sig, node, label`` of the signature groups that hold several components."""
    named = labels.withColumnRenamed("node", "of")
    labelled = sets.join(named, F.col("node") == F.col("of"), "left").select("node", F.coalesce("label", "node").alias("label"), "shingles")
    labelled = stored(labelled, "labelled-sets")

    def signed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lists = batch.column("shingles")
        sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
        found = np.asarray(lists.flatten()).astype(np.uint64)
        sig, whose = signatures(found, np.repeat(np.arange(len(sizes)), sizes), sizes, similarity)
        return sig.astype(np.int64), np.asarray(batch.column("node"))[whose], np.asarray(batch.column("label"))[whose]

    def components_met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sig, _, label = signed(batch)
            order = np.lexsort((label, sig))
            sig, label = sig[order], label[order]
            new = np.ones(len(sig), bool)
            new[1:] = (sig[1:] != sig[:-1]) | (label[1:] != label[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(sig[new]), pa.array(label[new])], ["sig", "label"])

    met = labelled.mapInArrow(components_met, "sig bigint, label bigint")
    mixed = met.groupBy(F.col("sig").alias("s")).agg(F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = stored(mixed.where("low != high").select("s"), "mixed-signatures")
    wanted = hash_filter(mixed, "s")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sig, node, label = signed(batch)
            hit = wanted[(sig.astype(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(sig[hit]), pa.array(node[hit]), pa.array(label[hit])], ["sig", "node", "label"])

    rows = labelled.mapInArrow(members, "sig bigint, node bigint, label bigint")
    return stored(rows.join(mixed, F.col("sig") == F.col("s"), "left_semi").distinct(), "mixed-sets")


def _rare_first(sets: DataFrame, similarity: float) -> DataFrame:
    """``node, size, usual, rare``: how common the shingles of a set are on average, and its rarest ones in order.

    Two similar sets share one of these: the others are fewer than the necessary overlap.
    """
    percent = round(100 * similarity)
    held = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    # A set may come from several rows with one id.
    ranked = held.join(counts, "shingle").groupBy("node", "size").agg(F.avg("n").alias("usual"), F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("all"))
    first = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1
    return stored(ranked.select("node", "size", "usual", F.slice("all", F.lit(1), first)["shingle"].alias("rare")), "ranked-sets")


def _with_central_sets(groups: DataFrame, ranked: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: the set with the most common shingles in each group, with all sets of other components there."""
    rows = groups.join(ranked.select("node", "usual"), "node")
    central = rows.groupBy("sig").agg(F.max(F.struct("usual", "node", "label")).alias("central"))
    pairs = groups.join(central, "sig").where("label != central.label")
    return pairs.select(F.least("node", "central.node").alias("a"), F.greatest("node", "central.node").alias("b")).distinct()


def _with_rare_shingles(groups: DataFrame, ranked: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: sets of different components that share a signature, and a rare shingle with enough others after it."""
    percent = round(100 * similarity)
    named = labels.withColumnRenamed("node", "of")
    rows = ranked.join(named, F.col("node") == F.col("of"), "left").select("node", "size", F.coalesce("label", "node").alias("label"), F.posexplode("rare").alias("place", "shingle"))
    # Overlap that is still possible when this shingle is the first common one.
    rows = stored(rows.select("node", "size", "label", "shingle", (F.col("size") - F.col("place")).alias("room")), "rare-shingles")
    met = rows.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    met = met.agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    outside = rows.join(met.select("shingle", "main"), "shingle").where("label != main")
    outside = outside.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "label", "room")])
    enough = (100 + percent) * F.least("room", "other_room") >= percent * (F.col("size") + F.col("other_size"))
    near = rows.alias("r").join(outside.alias("o"), (F.col("r.shingle") == F.col("o.shingle")) & (F.col("label") != F.col("other_label")) & enough)
    near = stored(near.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct(), "near-pairs")
    side = lambda name: groups.select("sig", F.col("node").alias(name))
    return near.join(side("a"), "a").join(side("b"), ["b", "sig"]).select("a", "b").distinct()


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its class; rows without an id stay."""
    linked = link_documents(docs, id_col, text_col, shingle, similarity)
    copies = stored(linked.where("doc != component").select("doc").distinct(), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("id"))
    return rows.join(copies, F.col("id") == F.col("doc"), "left_anti").select(*[F.col("row")[c].alias(c) for c in docs.columns])
