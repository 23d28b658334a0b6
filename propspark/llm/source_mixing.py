"""A training mix that gives every source its share of words.

Weights 1, 2, 3 repeat over the sources in code-point order.  A source gives at
most ``MAX_EPOCHS`` times its own size; what it cannot give is shared again by
weight.  Whole epochs of a source come first.  The rest of its budget is filled
by weighted sampling without replacement: each document draws an exponential
key divided by its quality weight (Efraimidis and Spirakis), and documents join
in key order until their summed sizes reach the budget.

Draws come from a hash of id and seed, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.llm.text import stored, word_count

MAX_EPOCHS = 3
WEIGHT_CYCLE = 3
SEED = 17
# Documents per stretch of the key axis that one task sorts.
STRETCH_ROWS = 50_000


def quality_weight(text: Column) -> Column:
    """Share of plain lower-case letters, digits and blanks in the text, between 0.1 and 1."""
    odd = F.regexp_count(text, F.lit(r"[\p{Lu}\p{Punct}]")).cast("double")
    return F.greatest(F.lit(0.1), F.coalesce(1 - odd / F.greatest(F.length(text), F.lit(1)), F.lit(0.1)))


def targets(sizes: DataFrame) -> DataFrame:
    """``target`` and ``source_size`` per source from ``source, source_size``.

    Capped shares fill up like vessels under a common level: sources are sorted
    by the level at which they are full, and the level follows from the sums
    before and after each of them.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    df = sizes.withColumn("weight", F.pmod(F.row_number().over(by_name) - 1, F.lit(WEIGHT_CYCLE)) + 1)
    df = df.withColumns({"cap": MAX_EPOCHS * F.col("source_size"), "full_at": MAX_EPOCHS * F.col("source_size") / F.col("weight")})
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    df = df.withColumn("level", (F.sum("source_size").over(everyone) - capped) / open_weight)
    # The level is right at the first source that it does not fill.
    df = df.withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", F.col("source").isNull(), "source", "level"))).over(everyone)["level"])
    return df.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _draws(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``row`` with its size and its exponential key; ``tie`` separates rows of equal key."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row")[id_col]), 11) + 0.5) * 2.0**-53
    return docs.select(F.struct("*").alias("row")).select(
        "row",
        F.col("row")[source_col].alias("source"),
        word_count(F.col("row")[text_col]).alias("size"),
        (-F.log(uniform) / quality_weight(F.col("row")[text_col])).alias("key"),
        F.xxhash64(F.col("row")[id_col], F.col("row")[text_col]).alias("tie"),
    )


def _cutoffs(draws: DataFrame) -> DataFrame:
    """Per source: size, target, whole ``epochs`` and the ``last`` (key, tie) inside the fractional budget.

    Sources may be very large, so each is cut along its key axis into stretches
    of about ``STRETCH_ROWS`` documents; sums of earlier stretches are added to
    the running sum inside a stretch.
    """
    sizes = draws.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    goals = targets(sizes.drop("docs")).withColumnRenamed("source", "name")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")
    goals = goals.withColumn("epochs", epochs).withColumn("budget", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
    counts = sizes.select(F.col("source").alias("counted"), F.ceil(F.col("docs") / STRETCH_ROWS).alias("stretches"))
    goals = stored(goals.join(counts, F.col("name").eqNullSafe(F.col("counted"))).drop("counted"), "source-targets")

    placed = draws.join(goals.select("name", "stretches", "budget"), F.col("source").eqNullSafe(F.col("name")))
    placed = placed.withColumn("stretch", F.least(F.floor((1 - F.exp(-F.col("key"))) * F.col("stretches")), F.col("stretches") - 1))
    sums = placed.groupBy("name", "stretch").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("name").alias("of"), F.col("stretch").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("name", "stretch").orderBy("key", "tie")
    placed = placed.withColumn("upto", F.sum("size").over(inside))
    summed = placed.join(sums, F.col("name").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
    # A document joins when at least half of it fits.
    fits = F.col("offset") + F.col("upto") - F.col("size") / 2 <= F.col("budget")
    last = summed.where(fits & (F.col("size") > 0)).groupBy(F.col("name").alias("filled")).agg(F.max(F.struct("key", "tie")).alias("last"))
    return goals.join(last, F.col("name").eqNullSafe(F.col("filled")), "left").select("name", "source_size", "target", "epochs", "last")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """Every input row as ``row`` with its ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` says how often the mix repeats the document (0: left out).  Null
    text has size 0 and is left out; a null source is a source, the last one.
    Rows equal in id and text are in or out together.  Texts are never moved:
    each source's last key is enough to decide on every document where it lies.
    """
    draws = _draws(docs, id_col, text_col, source_col, seed)
    cutoffs = stored(_cutoffs(stored(draws.drop("row"), "document-draws")), "source-cutoffs")
    joined = draws.join(cutoffs, F.col("source").eqNullSafe(F.col("name")))
    extra = F.coalesce(F.struct("key", "tie") <= F.col("last"), F.lit(False)).cast("int")
    copies = F.when(F.col("size") > 0, F.col("epochs") + extra).otherwise(0)
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))
