"""URL verdicts from host and path rules, and from a character model where no rule fits.

URLs that a rule decides teach two variable-order Markov models of characters,
one of accepted and one of rejected URLs.  Each order is smoothed with the next
lower one.  An undecided URL is rejected when its log-likelihood per character
under the rejected model exceeds that under the accepted one by more than a
margin, set on held-out URLs so that few accepted ones are lost.

The counts are exact and live in a table that grows with the URLs.  URLs are
scored by joining their runs of characters to it; the few runs that most URLs
share are looked up where the URLs are read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.llm.text import stored

ORDERS = 5
# Bits per character in the code of a run; 0 stands before the start.
WIDTH = 9
SMOOTHING = 2.0
# Share of accepted held-out URLs that the margin may reject.
LOSS = 0.01
HELD_OUT = 5
# Runs with at least this share of all characters are common: there are at most as many as its inverse.
COMMON = 1 / 65_536
# Log-likelihoods are summed as whole multiples of this, so that their order does not matter.
UNIT = 1e-9
REJECTED, ACCEPTED, SCORED = range(3)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """Between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits the host or a parent domain and starts the path; else null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        inside = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits = F.when(inside & F.startswith(path, F.lit(slash + rest)), rule).otherwise(fits)
    return fits


def _runs(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per character: the code of the run of ``ORDERS`` characters that it ends (itself in the lowest bits), and its URL."""
    texts = [(u or "").encode() for u in urls.to_pylist()]
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(data)) - (np.cumsum(sizes) - sizes)[owner]
    code = data.copy()
    for back in range(1, min(ORDERS, len(data))):
        code[back:] += np.where(place[back:] >= back, data[:-back], 0) << (WIDTH * back)
    return code, owner


def _count(urls: DataFrame) -> DataFrame:
    """``run, rejected, accepted, scored``: how often each run occurs in the URLs of each ``part``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, owner = _runs(batch.column("url"))
            found, n = np.unique(code * 4 + np.asarray(batch.column("part"))[owner], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 2), pa.array((found & 3).astype(np.int32)), pa.array(n)], ["run", "part", "n"])

    of = lambda part: F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0))
    counts = urls.select("url", "part").mapInArrow(count, "run bigint, part int, n bigint").groupBy("run")
    return counts.agg(of(REJECTED).alias("rejected"), of(ACCEPTED).alias("accepted"), of(SCORED).alias("scored"))


def _values(counts: DataFrame) -> DataFrame:
    """``run, scored, value``: log-likelihood of the last character under the accepted less the rejected model, in units."""
    lower = None
    for order in range(ORDERS):
        end = lambda length: F.col("run").bitwiseAND(F.lit((1 << (WIDTH * length)) - 1))
        level = counts.groupBy(end(order + 1).alias("run")).agg(*[F.sum(c).alias(c) for c in ("rejected", "accepted", "scored")])
        # At most 256 characters follow a context.
        context = Window.partitionBy(F.shiftright("run", WIDTH))
        level = level.withColumns({f"{c}_context": F.sum(c).over(context) for c in ("rejected", "accepted")}).where("scored > 0")
        if lower is None:
            level = level.withColumns({"p_rejected": F.lit(1 / 256), "p_accepted": F.lit(1 / 256)})
        else:
            level = level.withColumn("end", end(order)).join(lower, "end")
        p = {c: (F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"{c}_context") + SMOOTHING) for c in ("rejected", "accepted")}
        level = level.select("run", "scored", *[v.alias(f"p_{c}") for c, v in p.items()])
        lower = level.select(F.col("run").alias("end"), "p_rejected", "p_accepted")
    return level.select("run", "scored", F.round((F.log("p_accepted") - F.log("p_rejected")) / UNIT).cast("bigint").alias("value"))


def scores(urls: DataFrame) -> DataFrame | None:
    """``url_hash, url_score`` of the URLs to be scored: log-likelihood per character under the accepted less the rejected model.

    ``urls`` has ``url`` and ``part``.  None unless both classes have URLs.
    """
    counts = stored(_count(urls), "url-runs")
    total = counts.agg(F.sum("rejected"), F.sum("accepted"), F.sum("scored")).first()
    if not total[REJECTED] or not total[ACCEPTED]:
        return None
    values = stored(_values(counts), "url-run-values")
    common = values.where(F.col("scored") >= COMMON * (total[SCORED] or 0)).orderBy("run").toArrow()
    runs, known = np.append(np.asarray(common["run"]), -1), np.append(np.asarray(common["value"]), 0)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, owner = _runs(batch.column("url"))
            at = np.searchsorted(runs[:-1], code)
            hit = runs[at] == code
            value = np.zeros(batch.num_rows, np.int64)
            np.add.at(value, owner[hit], known[at[hit]])
            bounds = np.searchsorted(owner[~hit], np.arange(batch.num_rows + 1)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(bounds), pa.array(code[~hit]))
            size = np.bincount(owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("url_hash"), pa.array(value), pa.array(size), rare], ["url_hash", "value", "size", "rare"])

    asked = urls.where(F.col("part") == SCORED).select(F.xxhash64("url").alias("url_hash"), "url")
    sums = stored(asked.mapInArrow(look_up, "url_hash bigint, value bigint, size bigint, rare array<bigint>"), "url-sums")
    rare = sums.select("url_hash", F.explode("rare").alias("run")).join(values, "run").select("url_hash", "value", F.lit(0).cast("bigint").alias("size"))
    # Copies of a URL add the same to both sums.
    every = sums.select("url_hash", "value", "size").unionByName(rare).groupBy("url_hash").agg(F.sum("value").alias("value"), F.sum("size").alias("size"))
    return stored(every.select("url_hash", (F.col("value") * UNIT / F.greatest("size", F.lit(1))).alias("url_score")), "url-scores")


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule``, ``verdict`` and ``score`` (null where a rule decides).

    Null and empty URLs, and all undecided URLs when the rules decide none or
    only one way, are allowed.  Existing columns of these names are replaced.
    """
    url = F.col(url_col)
    ruled = pages.withColumns({"host": host(url), "path": path(url)})
    ruled = ruled.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isin(*allow), "allow").when(F.col("rule").isNotNull(), "block")
    text, accepted = url.cast("string"), F.col("rule").isin(*allow)
    held_out = F.pmod(F.xxhash64(text), F.lit(HELD_OUT)) == 0
    part = F.when(F.col("rule").isNull() | (held_out & accepted), SCORED).when(~held_out, F.when(accepted, ACCEPTED).otherwise(REJECTED))
    found = scores(ruled.select(text.alias("url"), part.alias("part")).where("url is not null and part is not null"))
    if found is None:
        return ruled.withColumn("score", F.lit(None).cast("double")).withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))
    known = ruled.where(held_out & accepted).select(F.xxhash64(text).alias("url_hash")).join(found, "url_hash")
    margin = min(known.agg(F.percentile_approx("url_score", F.lit(LOSS), F.lit(10_000))).first()[0] or 0.0, 0.0)
    scored = ruled.join(found, F.xxhash64(text) == found["url_hash"], "left")
    scored = scored.withColumn("score", F.when(F.col("rule").isNull(), F.coalesce("url_score", F.lit(0.0)))).drop("url_hash", "url_score")
    return scored.withColumn("verdict", F.coalesce(by_rule, F.when(F.col("score") < margin, "block").otherwise("allow")))
