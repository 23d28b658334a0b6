"""Metric documents of finished runs, as one long table, and the reports built on it.

A document is a JSON object: property -> {metric -> number}, plus settings
(``data``, ``model``) and ``best_fold``.  Bodies are parsed with ``from_json``
inside the JVM; a body that is not valid JSON parses to null and is reported
instead of failing the job.  A bare ``NaN`` number is read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propspark import presets

SETTINGS_KEYS = ("data", "model", "best_fold")
_FOLD_METRIC = r"^raw_(.+)_fold([0-9]+)$"
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def parse_documents(docs: DataFrame) -> DataFrame:
    """Deduplicated documents with ``top`` (key -> raw JSON text) or null when invalid."""
    deduped = docs.dropDuplicates(["doc_id"])
    top = F.from_json(F.col("body"), T.MapType(T.StringType(), T.StringType()), _JSON_OPTIONS)
    return deduped.withColumn("top", top)


def invalid_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("top").isNull()).select("doc_id", "path", "task", "model")


def metric_entries(parsed: DataFrame) -> DataFrame:
    """Long table ``(doc_id, task, model, property, metric, fold, value)``."""
    props = parsed.where(F.col("top").isNotNull()).select(
        "doc_id", "task", "model", F.explode("top").alias("property", "raw")
    )
    props = props.where(~F.col("property").isin(*SETTINGS_KEYS))
    inner = F.from_json(F.col("raw"), T.MapType(T.StringType(), T.DoubleType()), _JSON_OPTIONS)
    entries = props.withColumn("inner", inner).where(F.col("inner").isNotNull())
    entries = entries.select("doc_id", "task", "model", "property", F.explode("inner").alias("key", "value"))
    is_fold = F.col("key").rlike(_FOLD_METRIC)
    return entries.select(
        "doc_id",
        "task",
        "model",
        "property",
        F.when(is_fold, F.regexp_extract("key", _FOLD_METRIC, 1)).otherwise(F.col("key")).alias("metric"),
        F.when(is_fold, F.regexp_extract("key", _FOLD_METRIC, 2).cast("int")).alias("fold"),
        F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"),
    )


def model_label(task: Column | str = "task", model: Column | str = "model") -> Column:
    """Leaderboard label: the model, or model-multi / model-all for neural multi-target runs."""
    t = F.col(task) if isinstance(task, str) else task
    m = F.col(model) if isinstance(model, str) else model
    neural = F.startswith(m, F.lit("attfp"))
    return F.when(neural & t.isin("multi", "all"), F.concat(m, F.lit("-"), t)).otherwise(m)


LEADERBOARD_PROPERTIES = ("pCMC", "AW_ST_CMC", "Gamma_max", "pC20")
LEADERBOARD_MODES = ("avg", "ensemble")


def leaderboard_cells(entries: DataFrame, modes=LEADERBOARD_MODES, props=LEADERBOARD_PROPERTIES) -> DataFrame:
    """``(label, mode, column, value)``: the document values a leaderboard averages (svr runs left out)."""
    kept = entries.where(~F.startswith(F.col("model"), F.lit("svr")) & F.col("fold").isNull())
    wanted = [f"{mode}_{m}" for mode in modes for m in ("mae", "rmse")]
    kept = kept.where(F.col("metric").isin(*wanted) & F.col("property").isin(*props))
    return kept.select(
        model_label().alias("label"),
        F.regexp_extract("metric", r"^(.+)_(mae|rmse)$", 1).alias("mode"),
        F.concat(
            F.lower(F.col("property")), F.lit("_"), F.regexp_extract("metric", r"_(mae|rmse)$", 1)
        ).alias("column"),
        "value",
    )


def leaderboard_sums(cells: DataFrame) -> DataFrame:
    """Sum and count of present values per label, mode and column; sums of parts add up."""
    return cells.groupBy("label", "mode", "column").agg(
        F.sum("value").alias("total"), F.count("value").alias("n")
    )


def leaderboard_from_sums(sums: DataFrame, modes=LEADERBOARD_MODES, props=LEADERBOARD_PROPERTIES) -> DataFrame:
    """Wide leaderboard: every label seen, each mode, the mean of each column (null when never present)."""
    columns = [f"{p.lower()}_{m}" for p in props for m in ("mae", "rmse")]
    grid = sums.select("label").distinct().crossJoin(
        sums.sparkSession.createDataFrame([(m,) for m in modes], "mode string")
    )
    mean = F.when(F.col("n") > 0, F.col("total") / F.col("n"))
    wide = sums.groupBy("label", "mode").pivot("column", columns).agg(F.first(mean))
    out = grid.join(wide, ["label", "mode"], "left")
    return out.select(F.col("label").alias("model"), "mode", *[F.col(c).cast("double").alias(c) for c in columns])


def leaderboard(entries: DataFrame, modes=LEADERBOARD_MODES, props=LEADERBOARD_PROPERTIES) -> DataFrame:
    """One row per label and mode with the mean MAE and RMSE of each property (svr runs left out)."""
    return leaderboard_from_sums(leaderboard_sums(leaderboard_cells(entries, modes, props)), modes, props)


def model_size_comparison(entries: DataFrame) -> DataFrame:
    """Per property, neural model size and setting: mean avg/std/ensemble MAE over documents."""
    neural = entries.where(F.col("model").rlike(r"^attfp-[0-9]+d$") & F.col("fold").isNull())
    neural = neural.withColumns(
        {
            "size": F.regexp_extract("model", r"^attfp-([0-9]+)d$", 1).cast("int"),
            "setting": F.when(F.col("task").isin(*presets.SINGLE_TASKS), F.lit("single")).otherwise(F.col("task")),
        }
    )
    return neural.groupBy("property", "size", "setting").agg(
        F.avg(F.when(F.col("metric") == "avg_mae", F.col("value"))).alias("avg_mae"),
        F.avg(F.when(F.col("metric") == "std_mae", F.col("value"))).alias("std_mae"),
        F.avg(F.when(F.col("metric") == "ensemble_mae", F.col("value"))).alias("ensemble_mae"),
        F.count_distinct("doc_id").cast("bigint").alias("n_docs"),
    )


def best_fold(entries: DataFrame, metric: str = "mae") -> DataFrame:
    """Per document and property: the fold with the lowest value, lowest fold on ties."""
    folds = entries.where((F.col("metric") == metric) & F.col("fold").isNotNull() & F.col("value").isNotNull())
    best = folds.groupBy("doc_id", "property").agg(F.min(F.struct("value", "fold")).alias("_b"))
    return best.select("doc_id", "property", F.col("_b.fold").alias("fold"), F.col("_b.value").alias(metric))
