"""Distribution reports: shared-bin histograms, medians and quartiles, box statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.operators import stats

ALL = "all"


def long_values(df: DataFrame, props: Sequence[str], class_col: str) -> DataFrame:
    """``(property, class, value)`` for rows where both class and value are present."""
    cells = F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).cast("double").alias("value")) for p in props])
    out = df.select(F.col(class_col).alias("report_type"), F.inline(cells))
    return out.where(F.col("report_type").isNotNull() & F.col("value").isNotNull())


def with_overall(values: DataFrame, class_col: str = "report_type") -> DataFrame:
    """Add every row once more under the class ``'all'``."""
    return values.unionByName(values.withColumn(class_col, F.lit(ALL)))


def shared_bin_histogram(values: DataFrame, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal bins between each property's overall min and max.

    The last bin includes the max; when min = max everything is in bin 0.
    Empty bins are listed for every class that has values of the property.
    """
    bounds = values.groupBy("property").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per property: a small, bounded table.
    binned = values.join(F.broadcast(bounds), "property").withColumn(
        "bin",
        F.when(F.col("w") == 0, F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1))
        ),
    )
    binned = with_overall(binned.select("property", "report_type", "bin"))
    counts = binned.groupBy("property", "report_type", "bin").agg(F.count(F.lit(1)).alias("n"))
    classes = binned.select("property", "report_type").distinct()
    grid = classes.join(F.broadcast(bounds), "property").withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    out = grid.join(counts, ["property", "report_type", "bin"], "left")
    return out.select(
        "property",
        "report_type",
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def group_medians(values: DataFrame) -> DataFrame:
    """Exact median per property and class, and over all classes."""
    both = with_overall(values)
    med = stats.exact_quantiles(both, ["property", "report_type"], "value", {"median": 0.5})
    return med.select("property", "report_type", F.col("n").cast("bigint"), "median")


def group_quartiles_approx(values: DataFrame, accuracy: int = stats.APPROX_ACCURACY) -> DataFrame:
    both = with_overall(values)
    q = stats.approx_quantiles(both, ["property", "report_type"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)
    return q.select("property", "report_type", F.col("n").cast("bigint"), "q25", "q50", "q75")


def box_stats(values: DataFrame, group_cols: Sequence[str], value_col: str = "value", whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    q = stats.exact_quantiles(values, group_cols, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumns({"_lo": F.col("q1") - whisker * iqr, "_hi": F.col("q3") + whisker * iqr})
    joined = values.where(F.col(value_col).isNotNull()).join(q, list(group_cols))
    inside = (F.col(value_col) >= F.col("_lo")) & (F.col(value_col) <= F.col("_hi"))
    agg = joined.groupBy(*group_cols).agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col(value_col))).alias("whisker_lo"),
        F.max(F.when(inside, F.col(value_col))).alias("whisker_hi"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"),
    )
    return agg.select(*group_cols, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")
