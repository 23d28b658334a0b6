"""Exact stratified holdouts and contiguous stratified folds.

There are only a handful of strata, so a window partitioned by stratum would
put each whole stratum in one task.  Ranking within a stratum is therefore
done in two phases: a range-partitioned sort, per-partition counts turned into
offsets (a table with one row per partition and stratum), and the row's
position inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propspark.session import ensure_checkpoint_dir

# Lower 33 bits of monotonically_increasing_id() hold the row's position in its partition.
_ROW_BITS = 33
# Largest offsets table (partitions + groups) sent to every task.
MAX_BROADCAST_OFFSETS = 100_000
# Up to this many rows of a group, a window keeps only the first ones of every partition before the shuffle
# (default of spark.sql.optimizer.windowGroupLimitThreshold).
MAX_FIRST_ROWS = 1_000


def seeded_hash(seed: int, key: Column | str) -> Column:
    """A deterministic 60-bit hash of ``seed:key`` (MD5), for seed-dependent orders."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _sort_keys(cols: Sequence[Column | str]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    out: str = "rank",
    n_groups: int | None = None,
) -> DataFrame:
    """0-based position of each row inside its group, in ``order_cols`` order.

    Scale-safe for a few very large groups: no task ever holds a whole group.
    ``order_cols`` must make the order total (end with a unique key).

    The offsets table has one row per (sort partition, group) pair; since the
    rows are sorted by group first, that is at most partitions + groups − 1.
    When the caller knows ``n_groups`` and that bound is small, the table is
    broadcast; otherwise the join strategy is left to adaptive execution.
    """
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + _sort_keys(order_cols)
    sorted_df = df.orderBy(*keys).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.withColumns(
        {"_pid": F.shiftright("_mid", _ROW_BITS), "_local": F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)}
    )
    # Sorting twice may cut the ranges at other rows, so offsets and ranks both read this stored copy.
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = sorted_df.checkpoint()
    counts = sorted_df.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    offsets = (
        counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        .drop("_n")
        .withColumnsRenamed(renamed)
        .withColumnRenamed("_pid", "_opid")
    )
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in renamed.items()]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounded = n_groups is not None and partitions + n_groups <= MAX_BROADCAST_OFFSETS
    joined = sorted_df.join(F.broadcast(offsets) if bounded else offsets, cond).withColumn(out, F.col("_offset") + F.col("_local") - F.col("_first"))
    return joined.drop("_mid", "_pid", "_local", "_opid", "_offset", "_first", *renamed.values())


def stratum_sizes(df: DataFrame, stratum: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per stratum and ``offset``: rows in earlier strata (by name, null last) of the same ``by`` group."""
    sizes = df.groupBy(*by, stratum).agg(F.count(F.lit(1)).alias("size"))
    w = Window.partitionBy(*by).orderBy(F.col(stratum).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("offset", F.coalesce(F.sum("size").over(w), F.lit(0)))


def largest_remainder_quotas(sizes: DataFrame, stratum: str, n: int) -> DataFrame:
    """Quota per stratum: floor(n·size/total), the rest one each by largest fraction (ties by name, nulls last)."""
    total = sizes.agg(F.sum("size").alias("_total"))
    with_total = sizes.crossJoin(F.broadcast(total))
    # Whole remainders, so that equal fractions tie exactly.
    rest = F.pmod(F.col("size") * F.lit(n), F.col("_total"))
    base = with_total.withColumns({"_floor": ((F.col("size") * F.lit(n) - rest) / F.col("_total")).cast("bigint"), "_frac": rest})
    leftover = base.agg((F.lit(n) - F.sum("_floor")).alias("_left"))
    w = Window.orderBy(F.col("_frac").desc(), F.col(stratum).asc_nulls_last())
    ranked = base.crossJoin(F.broadcast(leftover)).withColumn("_r", F.row_number().over(w))
    return ranked.select(
        stratum,
        "size",
        (F.col("_floor") + F.when(F.col("_r") <= F.col("_left"), 1).otherwise(0)).cast("bigint").alias("quota"),
        F.col("_total"),
    )


def stratified_holdout(df: DataFrame, key: str, stratum: str, n: int = 70, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows shared among strata by largest remainder; members depend on ``seed``.

    Asking for more rows than there are raises.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The quotas read the few sizes several times.
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("size")).checkpoint()
    quotas = largest_remainder_quotas(sizes, stratum, n)
    total = quotas.agg(F.max("_total")).first()[0] or 0
    if n > total:
        raise ValueError(f"holdout of {n} rows requested from {total} rows")
    order = [seeded_hash(seed, key), F.col(key)]
    if n <= MAX_FIRST_ROWS:
        first = F.row_number().over(Window.partitionBy(stratum).orderBy(*_sort_keys(order)))
        ranked = df.withColumn("_r", first).where(F.col("_r") <= n).withColumn("_r", F.col("_r") - 1)
    else:
        ranked = rank_within(df, [stratum], order, "_r", quotas.count())
    picked = ranked.join(F.broadcast(quotas.select(stratum, "quota")), ranked[stratum].eqNullSafe(quotas[stratum]))
    return picked.where(F.col("_r") < F.col("quota")).select(*[ranked[c] for c in df.columns])


def fold_bounds(sizes: DataFrame, stratum: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Per stratum and fold: [start, end) of its block of ranks.

    Fold f holds size div k rows, plus one if (f − offset) mod k < size mod k,
    where offset counts rows of earlier strata.
    """
    folds = sizes.select(*by, stratum, "size", "offset", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    extra = F.when(F.pmod(F.col("fold") - F.col("offset"), F.lit(k)) < F.pmod(F.col("size"), F.lit(k)), 1).otherwise(0)
    folds = folds.withColumn("fold_size", F.floor(F.col("size") / k).cast("bigint") + extra)
    w = Window.partitionBy(*by, stratum).orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    folds = folds.withColumn("start", F.coalesce(F.sum("fold_size").over(w), F.lit(0)))
    return folds.select(*by, stratum, F.col("fold").cast("int"), "start", (F.col("start") + F.col("fold_size")).alias("end"))


def stratified_kfold(df: DataFrame, stratum: str, order_by: Sequence[str], k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Assign ``fold`` in 0..k-1: consecutive blocks per stratum in ``order_by`` order.

    ``by`` columns split the input into independent groups (e.g. one per run),
    each with its own strata and offsets.  The block table has k rows per
    stratum and group and is joined by key and rank range.
    """
    sizes = stratum_sizes(df, stratum, by)
    n_groups = sizes.count()
    bounds = fold_bounds(sizes, stratum, k, by)
    ranked = rank_within(df, [*by, stratum], list(order_by), "_rank", n_groups)
    keys = [ranked[c].eqNullSafe(bounds[c]) for c in [*by, stratum]]
    cond = keys + [ranked["_rank"] >= bounds["start"], ranked["_rank"] < bounds["end"]]
    # The block table has k rows per stratum and group, counted above.
    right = F.broadcast(bounds) if n_groups * k <= MAX_BROADCAST_OFFSETS else bounds
    joined = ranked.join(right, cond)
    return joined.select(*[ranked[c] for c in df.columns], bounds["fold"])


def fold_views(df: DataFrame, fold_col: str = "fold", views: int = 10) -> DataFrame:
    """One row per view f < ``views`` and input row; role is valid when fold = f, else train."""
    exploded = df.withColumn("view", F.explode(F.sequence(F.lit(0), F.lit(views - 1))))
    return exploded.withColumn("role", F.when(F.col(fold_col) == F.col("view"), "valid").otherwise("train"))
