"""Deletion of line runs that repeat an earlier passage of the corpus.

The corpus is read as sequences of line ids.  Prefix doubling ranks the
suffixes of those sequences: round k gives every position the rank of the
2^k lines that start there, from the ranks of its two halves.  Suffixes that
share a prefix of n lines form one longest-common-prefix interval of the
suffix array; the ranks of its first and last 2^k lines (2^k <= n < 2^(k+1))
name that interval exactly.  Every interval with two or more suffixes is a
repeated run, and all copies but the first are deleted.

A passage counts when it has ``min_words`` words.  The shortest qualifying
runs from each start and up to each end cover exactly the lines of all maximal
qualifying runs, so ranks are needed only up to the length of the longest of
those short runs: a bound that follows from ``min_words``, however long the
repeated passages are.

Only lines that occur more than once take part, so after the first count the
work follows the amount of repetition, not the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.llm.text import BLANK_CHARS, stored, word_count

MIN_WORDS = 50


def _ranked(names: DataFrame, keys: list[str], rank: str) -> DataFrame:
    """Order-preserving ranks of the distinct ``keys``: sorted ranges, then the position inside each."""
    return stored(names.orderBy(*keys).withColumn(rank, F.monotonically_increasing_id()), "suffix-ranks")


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with words: document, its text hash, ordinal among such lines, place, words and line id."""
    text = F.col(text_col)
    numbered = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(F.btrim(line, F.lit(BLANK_CHARS)).alias("line"), i.alias("place")))
    with_words = F.filter(numbered, lambda x: x["line"] != "")
    return (
        docs.where(text.isNotNull())
        .select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("body"), F.posexplode(with_words).alias("ord", "x"))
        .select("doc", "body", "ord", F.col("x.place").alias("place"), word_count(F.col("x.line")).alias("words"), F.xxhash64("x.line").alias("a"), F.hash("x.line").alias("b"))
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs: ``doc, body, place`` of every line to delete.

    The first copy is the one with the smallest id (then text hash, then
    position).  Overlapping copies inside one document count too, so a run
    repeated on the spot keeps its first period.
    """
    lines = _lines(docs, id_col, text_col)
    names = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a", "b")
    seq = lines.join(_ranked(names, ["a", "b"], "r0"), ["a", "b"]).drop("a", "b").dropDuplicates(["doc", "body", "ord"])

    in_doc = Window.partitionBy("doc", "body").orderBy("ord")
    seq = seq.withColumn("seg", F.col("ord") - F.row_number().over(in_doc))
    seg = Window.partitionBy("doc", "body", "seg")
    seq = seq.withColumn("upto", F.sum("words").over(seg.orderBy("ord"))).withColumn("before", F.col("upto") - F.col("words"))
    ahead = seg.orderBy("before").rangeBetween(0, min_words - 1)
    behind = seg.orderBy("upto").rangeBetween(-(min_words - 1), 0)
    seq = seq.withColumns(
        {
            "ahead": F.when(F.sum("words").over(ahead) >= min_words, F.count(F.lit(1)).over(ahead)),
            "behind": F.when(F.sum("words").over(behind) >= min_words, F.count(F.lit(1)).over(behind)),
        }
    ).drop("upto", "before", "words")
    seq = stored(seq, "repeated-lines")
    longest = seq.agg(F.max(F.greatest("ahead", "behind"))).first()[0] or 0

    level = 0
    by_place = seg.orderBy("ord")
    while 2 ** (level + 1) <= longest:
        now, new = f"r{level}", f"r{level + 1}"
        halves = seq.withColumn("then", F.lead(now, 2**level).over(by_place))
        pairs = halves.where(F.col(now).isNotNull() & F.col("then").isNotNull()).groupBy(now, "then").agg(F.count(F.lit(1)).alias("n"))
        ranks = _ranked(pairs.where("n > 1").select(now, "then"), [now, "then"], new)
        seq = stored(halves.join(ranks, [now, "then"], "left").drop("then"), "repeated-lines")
        level += 1

    runs = stored(_candidate_runs(seq, level), "candidate-runs")
    interval = ["n_lines", "head", "tail"]
    firsts = runs.groupBy(*interval).agg(F.min(F.struct("doc", "body", "start")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    later = runs.join(firsts.drop("copies"), interval).where(F.struct("doc", "body", "start") > F.col("first"))
    return later.select("doc", "body", F.explode("places").alias("place")).distinct()


def _candidate_runs(seq: DataFrame, top: int) -> DataFrame:
    """The short qualifying runs with the two ranks that name their interval.

    Runs whose halves occur once have a null rank and cannot repeat.
    """
    fields = ["ord", "place", "ahead", "behind", *[f"r{k}" for k in range(top + 1)]]
    segs = seq.groupBy("doc", "body", "seg").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("s"))

    def run(start: Column, size: Column) -> Column:
        head, tail = F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
        for k in range(top, -1, -1):
            fits = (size >= 2**k) & (size < 2 ** (k + 1))
            head = F.when(fits, F.get(F.col("s"), start)[f"r{k}"]).otherwise(head)
            tail = F.when(fits, F.get(F.col("s"), start + size - 2**k)[f"r{k}"]).otherwise(tail)
        return F.struct(F.get(F.col("s"), start)["ord"].alias("start"), size.alias("n_lines"), head.alias("head"), tail.alias("tail"), F.slice(F.col("s.place"), start + 1, size).alias("places"))

    from_start = F.transform("s", lambda x, i: F.when(x["ahead"].isNotNull(), run(i, x["ahead"].cast("int"))))
    to_end = F.transform("s", lambda x, i: F.when(x["behind"].isNotNull(), run(i - x["behind"].cast("int") + 1, x["behind"].cast("int"))))
    both = segs.select("doc", "body", F.explode(F.array_distinct(F.concat(from_start, to_end))).alias("run"))
    return both.select("doc", "body", "run.*").where(F.col("head").isNotNull() & F.col("tail").isNotNull())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from the text, plus ``n_lines_removed``.

    Every row stays.  A text with no word left becomes empty; null stays null.
    Lines are compared without blanks at their ends.  Rows equal in id and text
    count as one document.  Other columns pass through, whatever their names.
    """
    gone = repeated_runs(docs, id_col, text_col, min_words).groupBy("doc", "body").agg(F.collect_set("place").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("own"))
    joined = rows.join(gone, F.col("id").eqNullSafe(F.col("doc")) & (F.col("own") == F.col("body")), "left")
    lines = F.split(F.col("row")[text_col], "\n", -1)
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i))
    text = F.array_join(kept, "\n")
    text = F.when(F.col("gone").isNull(), F.col("row")[text_col]).when(F.btrim(text, F.lit(BLANK_CHARS)) == "", "").otherwise(text)
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_removed"]
    return joined.select(*columns, F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_lines_removed"))
