"""Jobs over the metric documents of finished runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.operators import reports, runs
from propspark.session import scratch_path
from propspark.sources import sinks, tables


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return runs.metric_entries(runs.parse_documents(tables.read_run_docs(spark, root)))


def read_run_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All runs' metric documents as ``(doc_id, task, model, property, metric, fold, value)``.

    Documents that are not valid JSON are written with their path to ``out_dir`` (default: a new scratch folder).
    """
    parsed = runs.parse_documents(tables.read_run_docs(spark, root))
    sinks.write_table(runs.invalid_documents(parsed), f"{out_dir or scratch_path(spark, 'run-documents')}/invalid_documents")
    return runs.metric_entries(parsed)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard: per model label and mode, mean MAE and RMSE of four properties."""
    return runs.leaderboard(_entries(spark, root))


def model_size_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Average, spread and ensemble MAE per property, neural model size and setting."""
    return runs.model_size_comparison(_entries(spark, root)).select(
        "property", "size", "setting", "avg_mae", "std_mae", "ensemble_mae", "n_docs"
    )


def fold_error_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of per-fold test MAE per model label and property."""
    entries = _entries(spark, root)
    values = entries.where(
        (F.col("metric") == "mae") & F.col("fold").isNotNull() & F.col("value").isNotNull()
        & ~F.startswith(F.col("model"), F.lit("svr"))
    ).select(runs.model_label().alias("model"), "property", "value")
    return reports.box_stats(values, ["model", "property"], "value")


def best_fold(spark: SparkSession, root: str) -> DataFrame:
    """Per document and property, the fold with the lowest MAE (lowest fold on ties)."""
    return runs.best_fold(_entries(spark, root), "mae")
