"""Exact and approximate quantiles, and regression error aggregates.

Exact quantiles are computed by ranking, not by holding a group's values in
one task: rows are ranked inside their group with a distributed sort
(``splits.rank_within``), and only the two order statistics around each
wanted position are kept and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.operators.splits import rank_within

# percentile_approx accuracy giving a rank error well below 0.1 % of n.
APPROX_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Per group: ``n`` and one column per name in ``probs``, interpolated linearly
    between order statistics at position p·(n−1).  Null values are ignored.
    """
    values = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    counts = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    wanted = counts.select(
        *group_cols,
        "n",
        F.explode(F.array(*[F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p")) for name, p in probs.items()])).alias("_w"),
    ).select(*group_cols, "n", "_w.q", (F.col("_w.p") * (F.col("n") - 1)).alias("_pos"))
    wanted = wanted.withColumns(
        {"_lo": F.floor("_pos").cast("bigint"), "_hi": F.ceil("_pos").cast("bigint"), "_frac": F.col("_pos") - F.floor("_pos")}
    )
    # Each wanted position pulls its lower and upper order statistic.
    positions = wanted.select(*group_cols, "q", "_frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("r")),
        F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("r")),
    )).alias("_s")).select(*group_cols, "q", "_frac", "_s.side", "_s.r")
    ranked = rank_within(values, group_cols, ["_v"], "r", counts.count())
    renamed = {c: f"_g{i}" for i, c in enumerate(group_cols)}
    positions = positions.withColumnsRenamed(renamed).withColumnRenamed("r", "_r")
    cond = [F.col("r") == F.col("_r")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in renamed.items()]
    picked = ranked.join(positions, cond).select(*group_cols, "q", "_frac", "side", "_v")
    interp = picked.groupBy(*group_cols, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("side") == "hi", F.col("_v"))).alias("_b"),
        F.max("_frac").alias("_f"),
    ).withColumn("_val", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_f"))
    wide = interp.groupBy(*group_cols).pivot("q", list(probs)).agg(F.first("_val")).withColumnsRenamed(renamed)
    joined = counts.join(wide, [F.col(c).eqNullSafe(F.col(g)) for c, g in renamed.items()], "left")
    return joined.select(*group_cols, "n", *list(probs))


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles (values that occur in the group)."""
    q = F.percentile_approx(F.col(value_col), [float(p) for p in probs.values()], accuracy)
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*group_cols, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def error_aggregates(label: Column | str, pred: Column | str) -> list[Column]:
    """Aggregates behind MAE, RMSE and R² over pairs where both values are present."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(pred) if isinstance(pred, str) else pred
    paired = y.isNotNull() & p.isNotNull()
    e = F.when(paired, p - y)
    yy = F.when(paired, y)
    return [
        F.count(e).alias("_n"),
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(yy).alias("_var"),
    ]


def error_metrics(n: str = "_n") -> dict[str, Column]:
    """MAE, RMSE and R² = 1 − SSE/SST from ``error_aggregates``.

    R² is null below two pairs; with constant labels it is 1 for a perfect fit, else 0.
    """
    sst = F.col("_var") * F.col(n)
    r2 = (
        F.when(F.col(n) < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("_sse") / sst)
    )
    return {
        "n": F.col(n).cast("bigint"),
        "mae": F.col("_mae"),
        "rmse": F.sqrt("_mse"),
        "r2": r2,
    }


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str]) -> DataFrame:
    """n, MAE, RMSE and R² per group over labelled, predicted rows."""
    agg = df.groupBy(*by).agg(*error_aggregates(label, pred))
    m = error_metrics()
    return agg.select(*by, m["n"].alias("n"), m["mae"].alias("mae"), m["rmse"].alias("rmse"), m["r2"].alias("r2"))
