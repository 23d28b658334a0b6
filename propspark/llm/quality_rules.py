"""Rejection of documents whose statistics are outliers for their language and source.

Each document becomes a vector of transformed rates (word length, symbols,
capitals, repeated lines, repeated phrases).  A minimum-covariance-determinant
estimate per language and source describes the bulk of that group: starting
from medians and quartile ranges, concentration steps refit mean and covariance
on the ``CORE`` share of documents nearest to the last estimate, which lowers
the determinant with every step.  A document is rejected when its Mahalanobis
distance from the estimate exceeds the cut-off.

Concentration steps never move rows: distances are counted in fine logarithmic
bins, each bin carries its sums, and the nearest bins are merged per group.
Groups with few documents lean on the estimate over all documents, which
counts as ``PRIOR`` extra rows of each group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.llm.text import BLANK_CHARS, let, stored, word_array

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
# Share of a group's documents that the estimates rest on.
CORE = 0.75
# Scatter of the nearest 75 % understates that of all rows of a normal population by this factor (5 dimensions).
CONSISTENCY = 1.41
STEPS = 4
PRIOR = 100
# Deviations below these are never unusual, in the units of the transformed rates.
TOLERANCE = {"length": 0.12, "symbols": 0.04, "capitals": 0.05, "lines": 0.1, "repeats": 0.05}
# Squared distance beyond which a document is rejected: one in 10,000 rows of a normal population (5 dimensions).
CUT = 25.7
_BINS_PER_OCTAVE = 8
AXES = tuple(TOLERANCE)


def statistics(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """One row per document: ``doc, body, lang, source`` and the counts the rules rest on; null text counts as empty.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    twice or more in the text, the first occurrence included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    counts = lambda w, x: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        let(F.transform(w, lambda y: F.xxhash64(y)), _windows).alias("windows"),
        F.size(x).cast("bigint").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )
    # inline() makes the optimizer compute the counts once, however often they are used.
    rows = docs.select(
        F.col(id_col).alias("doc"),
        row_hash(lang_col, source_col, text_col).alias("body"),
        F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}{2}").alias("n_capital_pairs"),
        F.inline(F.array(let(word_array(text), lambda w: let(lines, lambda x: counts(w, x))))),
    )
    win = F.col("windows")
    repeats = F.when(F.size(win) == F.size(F.array_distinct(win)), 0).otherwise(_covered(win))
    return rows.withColumn("n_repeat_words", repeats.cast("bigint")).drop("windows")


def row_hash(*columns: str) -> Column:
    return F.xxhash64(*columns)


def _windows(words: Column) -> Column:
    """A hash of every five consecutive words, from the hashes of the words."""
    last = F.size(words) - WINDOW
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)]))
    return F.when(last < 0, F.array().cast("array<bigint>")).otherwise(hashed)


def _covered(win: Column) -> Column:
    """Words under windows that occur twice or more: sort by hash, keep equal neighbours, add up their spans."""
    by_hash = F.array_sort(F.transform(win, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(s: Column) -> Column:
        hash_at = lambda i: F.get(s, i)["h"]
        before = lambda x, i: F.when(i > 0, hash_at(F.greatest(i - 1, F.lit(0))) == x["h"]).otherwise(False)
        after = lambda x, i: F.coalesce(hash_at(i + 1) == x["h"], F.lit(False))
        return F.array_sort(F.transform(F.filter(s, lambda x, i: before(x, i) | after(x, i)), lambda x: x["i"]))

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    step = lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end"))
    return F.aggregate(let(by_hash, repeats), zero, step, lambda a: a["n"])


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _vector() -> dict[str, Column]:
    """Transformed rates; short texts are drawn towards ordinary values by a few pseudo-words."""
    words = F.col("n_words").cast("double")
    return {
        "length": F.log((F.col("word_chars") + 300.0) / (words + 50.0)),
        "symbols": F.log1p(F.col("n_symbols") / (words + 20.0)),
        "capitals": F.log1p(F.col("n_capital_pairs") / (words + 20.0)),
        "lines": F.col("n_dup_lines") / (F.col("n_lines") + 5.0),
        "repeats": F.col("n_repeat_words") / (words + 20.0),
    }


def _moments() -> dict[str, Column]:
    sums = {f"s_{a}": F.col(a) for a in AXES}
    sums |= {f"s_{a}_{b}": F.col(a) * F.col(b) for i, a in enumerate(AXES) for b in AXES[: i + 1]}
    return sums


def _whitened(estimates: DataFrame) -> DataFrame:
    """Per group the means and the inverse Cholesky factor of its covariance, one column per entry."""
    df = estimates
    low = lambda i, j: F.col(f"l_{i}_{j}")
    inv = lambda i, j: F.col(f"w_{i}_{j}")
    total = lambda xs: reduce(lambda a, b: a + b, xs, F.lit(0.0))
    for i, a in enumerate(AXES):
        for j, b in enumerate(AXES[: i + 1]):
            rest = F.col(f"c_{a}_{b}") - total(low(i, k) * low(j, k) for k in range(j))
            df = df.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / low(j, j))
    for i in range(len(AXES)):
        for j in range(i + 1):
            df = df.withColumn(f"w_{i}_{j}", 1 / low(i, i) if i == j else -total(low(i, k) * inv(k, j) for k in range(j, i)) / low(i, i))
    keep = [f"m_{a}" for a in AXES] + [f"w_{i}_{j}" for i in range(len(AXES)) for j in range(i + 1)]
    return stored(df.select("g_lang", "g_source", *keep), "group-estimates")


def distance() -> Column:
    """Squared Mahalanobis distance of the row's vector from its group's estimate."""
    parts = []
    for i in range(len(AXES)):
        y = reduce(lambda a, b: a + b, [F.col(f"w_{i}_{j}") * (F.col(a) - F.col(f"m_{a}")) for j, a in enumerate(AXES[: i + 1])])
        parts.append(y * y)
    return reduce(lambda a, b: a + b, parts)


def _spread(df: DataFrame) -> DataFrame:
    """Covariance from merged sums, widened to the whole population and by the tolerances."""
    means = {f"m_{a}": F.col(f"s_{a}") / F.col("n") for a in AXES}
    df = df.withColumns(means)
    cov = {}
    for i, a in enumerate(AXES):
        for b in AXES[: i + 1]:
            c = CONSISTENCY * (F.col(f"s_{a}_{b}") / F.col("n") - F.col(f"m_{a}") * F.col(f"m_{b}"))
            cov[f"c_{a}_{b}"] = c + TOLERANCE[a] ** 2 if a == b else c
    return df.withColumns(cov)


def _same_group(a: str = "lang", b: str = "source") -> Column:
    return F.col(a).eqNullSafe(F.col("g_lang")) & F.col(b).eqNullSafe(F.col("g_source"))


def group_estimates(stats: DataFrame) -> DataFrame:
    """Robust estimates per ``lang`` and ``source`` of ``stats`` (columns of the vector included)."""
    median = {f"m_{a}": F.percentile_approx(a, F.lit(0.5), F.lit(1000)) for a in AXES}
    quarts = {f"q_{a}": F.percentile_approx(a, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000)) for a in AXES}
    start = stats.groupBy(F.col("lang").alias("g_lang"), F.col("source").alias("g_source")).agg(*[c.alias(k) for k, c in (median | quarts).items()])
    zero = {f"c_{a}_{b}": F.lit(0.0) for i, a in enumerate(AXES) for b in AXES[:i]}
    wide = {f"c_{a}_{a}": F.pow((F.col(f"q_{a}")[1] - F.col(f"q_{a}")[0]) / 1.35, 2) + TOLERANCE[a] ** 2 for a in AXES}
    estimates = _whitened(start.withColumns(zero | wide))

    sums = _moments()
    for _ in range(STEPS):
        d = stats.join(estimates, _same_group()).withColumn("bin", F.floor(_BINS_PER_OCTAVE * F.log2(distance() + 1e-6)))
        bins = d.groupBy("g_lang", "g_source", "bin").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(k) for k, c in sums.items()])
        group = Window.partitionBy("g_lang", "g_source")
        nearer = F.coalesce(F.sum("n").over(group.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        core = bins.withColumns({"nearer": nearer, "all": F.sum("n").over(group)}).where(F.col("nearer") < CORE * F.col("all"))
        core = stored(core.groupBy("g_lang", "g_source").agg(*[F.sum(k).alias(k) for k in ("n", *sums)]), "core-sums")
        pooled = core.agg(*[(PRIOR * F.sum(k) / F.sum("n")).alias(f"p_{k}") for k in ("n", *sums)])
        mixed = core.crossJoin(F.broadcast(pooled)).select("g_lang", "g_source", *[(F.col(k) + F.col(f"p_{k}")).alias(k) for k in ("n", *sums)])
        estimates = _whitened(_spread(mixed))
    return estimates


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc``, ``body`` (hash of the row), its counts, ``base_failed``, ``distance`` and ``kept``.

    Null languages and sources form groups of their own.  Documents that fail
    the base rules shape no estimate and have no distance.
    """
    stats = stored(statistics(docs, id_col, text_col, lang_col, source_col), "text-statistics")
    stats = stats.withColumn("base_failed", base_failed()).withColumns(_vector())
    estimates = group_estimates(stats.where(~F.col("base_failed")))
    scored = stats.join(estimates, _same_group(), "left").withColumn("distance", F.when(~F.col("base_failed"), distance()))
    kept = F.coalesce(F.col("distance") <= CUT, F.lit(False))
    return scored.select("doc", "body", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", kept.alias("kept"))


def keep_ordinary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns; equal rows share their verdict."""
    verdicts = judge(docs, id_col, text_col, lang_col, source_col)
    rejected = stored(verdicts.where(~F.col("kept")).select("doc", "body").distinct(), "rejected-documents")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), row_hash(lang_col, source_col, text_col).alias("own"))
    passed = rows.join(rejected, F.col("id").eqNullSafe(F.col("doc")) & (F.col("own") == F.col("body")), "left_anti")
    return passed.select(*[F.col("row")[c].alias(c) for c in docs.columns])
