"""Personal data in texts, with the words that give it away.

Emails, IP addresses, card and phone numbers are protected entities.  Words
that stand near an entity may reveal it even where it is blanked out.  How much
a word discloses is measured on the whole corpus: the information it gives
about the entity, as a share of all the information the entity holds,

    1 - log p(entity | word) / log p(entity).

It is 1 when the word occurs with this entity alone and 0 when it says nothing.
p(entity | word) is the lower end of its confidence interval, so a word seen once
or twice is judged, too, but needs a rarer entity than one seen often.  Words
above a threshold are removed wherever they occur.  All counts are of distinct
texts, so copies change nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.llm import words
from propspark.llm.text import stored

KINDS = ("email", "ip", "card", "phone", "term")
# Words on either side of an entity that may reveal it.
REACH = 5
MAX_DISCLOSURE = 0.8
# Standard deviations below the estimate: one-sided 95 % confidence.
CAUTION = 1.645
# At most 128 MB per task.
MAX_FILTER_BITS = 27

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@`` back over the local part and on over the domain: linear in any text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """Entities as (start, number of the kind, end), sorted."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or "0") <= 255 for p in (g.lstrip("0") for g in m.groups())):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _hash(values: list[str]) -> np.ndarray:
    """Hashes of whole values; blanks inside are left out."""
    return words.word_hashes(pa.array([re.sub(r"[\x20\x09-\x0D]+", "", v) for v in values], pa.string()))[0].astype(np.int64)


def _contexts(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[str, list[str]]]:
    """Per entity: its value, and the words near it that touch no entity, without punctuation at their ends."""
    places = [m.span() for m in _WORD.finditer(text)]
    starts, ends = [a for a, _ in places], [b for _, b in places]
    # Per entity, the first word that it touches and the first after it.
    touched = [(bisect_right(ends, start), bisect_left(starts, end)) for start, _, end in found]
    taken = {i for first, after in touched for i in range(first, after)}
    for (start, kind, end), (first, after) in zip(found, touched):
        around = [*range(max(0, first - REACH), first), *range(after, min(after + REACH, len(places)))]
        near = [w for i in around if i not in taken and (w := text[slice(*places[i])].strip(words.PUNCTUATION))]
        if near:
            yield KINDS[kind] + text[start:end], near


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, contexts = [], []
        for text in batch.column("text").to_pylist():
            found = entities(text) if text else []
            spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
            rows = defaultdict(set)
            for entity, near in _contexts(text, found) if found else ():
                hashed = _hash([entity, *near]).tolist()
                rows[hashed[0]].update(hashed[1:])
            contexts.append([{"entity": entity, "near": sorted(near)} for entity, near in rows.items()])
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        near = pa.list_(pa.struct([("entity", pa.int64()), ("near", pa.list_(pa.int64()))]))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("body"), pa.array(spans, kinds), pa.array(contexts, near)], ["doc", "body", "spans", "contexts"])


def _document_counts(texts: DataFrame, terms: DataFrame, copied: DataFrame) -> DataFrame:
    """``term, docs``: the distinct texts that hold each of ``terms``; ``copied`` has the ``body`` of texts that occur again.

    Words of texts without copies are counted where they are read; the others keep their text's hash until copies have met.
    """
    wanted, again = words.hash_filter(terms, "term"), words.hash_filter(copied, "body")
    place = lambda hashed: (hashed >> np.uint64(64 - words.FILTER_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                hashed, firsts = words.word_hashes(part.column("text"), bare=True)
                hit = np.flatnonzero(wanted[place(hashed)])
                owner = np.searchsorted(firsts, hit, side="right") - 1
                term, owner = np.unique(np.stack([hashed[hit], owner.astype(np.uint64)], axis=1), axis=0).T
                body = np.asarray(part.column("body")).view(np.uint64)[owner.astype(np.int64)]
                shared = again[place(body)]
                single, n = np.unique(term[~shared], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([single, term[shared]]).view(np.int64)),
                        pa.array(np.concatenate([np.zeros(len(single), np.uint64), body[shared]]).view(np.int64), mask=np.arange(len(single) + shared.sum()) < len(single)),
                        pa.array(np.concatenate([n, np.ones(shared.sum(), np.int64)])),
                    ],
                    ["term", "body", "n"],
                )

    counts = texts.select("body", "text").mapInArrow(count, "term bigint, body bigint, n bigint").groupBy("term", "body").agg(F.sum("n").alias("n"))
    return counts.groupBy("term").agg(F.sum(F.when(F.col("body").isNull(), F.col("n")).otherwise(1)).alias("docs"))


def least_share(hits: Column, trials: Column) -> Column:
    """Lower end of the Wilson interval of ``hits / trials``."""
    square = CAUTION**2
    spread = CAUTION * F.sqrt(hits * (trials - hits) / trials + square / 4)
    return (hits + square / 2 - spread) / (trials + square)


def disclosing_terms(texts: DataFrame, found: DataFrame, threshold: float = MAX_DISCLOSURE) -> DataFrame:
    """``term`` hashes that reveal an entity more than the threshold allows."""
    bodies = stored(found.groupBy("body").agg(F.count(F.lit(1)).alias("copies")), "texts")
    near = found.where(F.size("contexts") > 0).groupBy("body").agg(F.first("contexts").alias("contexts")).select(F.explode("contexts").alias("c"))
    near = stored(near.select("c.entity", "c.near"), "entity-texts")
    total = near.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_n"))
    pairs = near.select("entity", F.explode("near").alias("term")).groupBy("entity", "term").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs.join(total, "entity"), "entity-terms")
    if pairs.isEmpty():
        return pairs.select("term")
    share = pairs.join(_document_counts(texts, pairs, bodies.where("copies > 1")), "term")
    given = least_share(F.col("n"), F.col("docs"))
    prior = F.col("entity_n") / F.lit(bodies.count())
    # 1 - log(given) / log(prior) >= threshold, without dividing by the zero of an entity that is everywhere.
    return stored(share.where(F.log(given) >= (1 - threshold) * F.log(prior)).select("term").distinct(), "disclosing-terms")


def _bare(text: str, start: int, end: int) -> tuple[int, int]:
    """The place of a word without the punctuation at its ends."""
    word = text[start:end].lstrip(words.PUNCTUATION)
    return end - len(word), end - len(word) + len(word.rstrip(words.PUNCTUATION))


def _term_spans(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc, body, terms``: where words of ``terms`` stand."""
    # About one place in 64 taken, so that few other words reach the join.
    bits = min(max(words.FILTER_BITS, (64 * terms.count()).bit_length()), MAX_FILTER_BITS)
    wanted = words.hash_filter(terms, "term", bits)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.chunks(batch, "text"):
                hashed, firsts = words.word_hashes(part.column("text"), bare=True)
                hit = np.flatnonzero(wanted[(hashed >> np.uint64(64 - bits)).astype(np.int64)])
                owner = np.searchsorted(firsts, hit, side="right") - 1
                ends, last = [], -1
                for word, row in zip(hit.tolist(), owner.tolist()):
                    if row != last:
                        text, last = part.column("text")[row].as_py(), row
                        places = [m.span() for m in _WORD.finditer(text)]
                    ends.append(_bare(text, *places[word - int(firsts[row])]))
                start, end = zip(*ends) if ends else ((), ())
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(rows), part.column("body").take(rows), pa.array(hashed[hit].astype(np.int64)), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                    ["doc", "body", "hash", "start", "end"],
                )

    hits = texts.mapInArrow(locate, "doc bigint, body bigint, hash bigint, start int, end int")
    exact = hits.join(terms, F.col("hash") == F.col("term"), "left_semi").distinct()
    return exact.groupBy("doc", "body").agg(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end")).alias("terms"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, body, base, spans`` for every row: entity spans, and those with disclosing terms added.

    Offsets count code points, ends are exclusive, and spans are sorted by start,
    then kind.  Terms that touch an entity are left out.  Null texts have none.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.xxhash64(text_col).alias("body"), F.col(text_col).cast("string").alias("text"))
    found = stored(texts.mapInArrow(_find, f"doc bigint, body bigint, spans {_SPANS}, contexts array<struct<entity:bigint,near:array<bigint>>>"), "entities")
    terms = disclosing_terms(texts, found)
    base = found.select("doc", "body", F.col("spans").alias("base"))
    if terms.isEmpty():
        return base.withColumn("spans", F.col("base"))
    hits = stored(_term_spans(texts, terms), "term-spans").withColumnsRenamed({"doc": "d", "body": "b"})
    joined = base.join(hits, F.col("doc").eqNullSafe(F.col("d")) & (F.col("body") == F.col("b")), "left")
    apart = F.filter("terms", lambda t: ~F.exists("base", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s.alias("s"))
    every = F.concat("base", F.coalesce(apart, F.array().cast(_SPANS)))
    return joined.select("doc", "body", "base", F.transform(F.array_sort(F.transform(every, order)), lambda x: x["s"]).alias("spans"))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with entities generalised to ``[KIND]`` and disclosing terms removed; overlapping spans merge."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out.append(text[done:start])
            out.append("" if kind == "term" else f"[{kind.upper()}]")
        done = max(done, end)
    return "".join(out) + text[done:]


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data generalised and disclosing terms removed from the text."""
    spans = stored(personal_spans(docs, id_col, text_col).where(F.size("spans") > 0).select("doc", "body", "spans").dropDuplicates(["doc", "body"]), "spans")

    @F.udf("string", useArrow=True)
    def clean(text, found):
        return redacted(text, [(s["kind"], s["start"], s["end"]) for s in found]) if found else text

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("own"))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("doc")) & (F.col("own") == F.col("body")), "left")
    text = F.when(F.col("spans").isNull(), F.col("row")[text_col]).otherwise(clean(F.col("row")[text_col], F.col("spans")))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
