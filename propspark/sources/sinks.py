"""Writers for result tables and metric documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Write a table; ``sort_by`` gives the files a global ascending order (nulls last).

    Ordering is applied only here, at the sink, so that upstream plans stay
    free to pick their own partitioning.
    """
    if sort_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in sort_by])
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_feature_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("split", "fold")) -> None:
    """Store featurised rows partitioned by split and fold, so later stages prune by path.

    Only partitions that ``df`` has rows for are replaced.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def write_property_csv(df: DataFrame, path: str, names: dict[str, str]) -> None:
    """Write headed CSV files under the column names of the source; text keeps white space, quotes and backslashes."""
    renamed = df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    renamed.write.mode("overwrite").options(header=True, escape='"', emptyValue='""', **keep).csv(path)


def write_rounded_csv(df: DataFrame, path: str, places: int = 4, sort_by: Sequence[str] | None = None) -> None:
    """Write a CSV copy with every double column rounded half-even to ``places``."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    rounded = df.withColumns({c: F.bround(c, places) for c in doubles})
    write_table(rounded.coalesce(1), path, fmt="csv", sort_by=sort_by)


def write_metrics(long_metrics: DataFrame, path: str, settings: dict[str, str] | None = None,
                  group_cols: Sequence[str] = ("task", "model")) -> None:
    """One JSON document per run: property -> {metric -> value} at the top level, plus the run's ``model`` settings.

    ``long_metrics`` has ``group_cols``, ``property``, ``metric`` and ``value``.
    Documents are assembled by aggregation and written partitioned by the run
    columns, one small file per run.
    """
    per_prop = long_metrics.groupBy(*group_cols, "property").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")
    )
    entries = F.map_from_entries(F.collect_list(F.struct("property", "metrics")))
    doc = per_prop.groupBy(*group_cols).agg(F.to_json(entries).alias("value"))
    if settings:
        extra = F.to_json(F.create_map(*[F.lit(x) for kv in settings.items() for x in kv]))
        doc = doc.withColumn("value", F.concat(F.expr("left(value, length(value) - 1)"), F.lit(',"model":'), extra, F.lit("}")))
    doc.repartition(*group_cols).write.mode("overwrite").partitionBy(*group_cols).text(path)
