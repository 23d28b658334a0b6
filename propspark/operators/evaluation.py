"""Predictions in long form, ensembles, error metrics and imputation.

Predictions stay long: ``(task, model, smiles, split, type, fold, property,
pred)``.  Folds and properties are then plain grouping keys, so every report
is one aggregation instead of a loop over folds and properties.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark import presets
from propspark.operators import stats

RUN = ["task", "model"]


def task_properties() -> Column:
    """Literal map: task name -> array of its target columns."""
    pairs = []
    for name, task in presets.TASKS.items():
        pairs += [F.lit(name), F.array(*[F.lit(t) for t in task.targets])]
    return F.create_map(*pairs)


def to_model_units(df: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """Rescale columns into model units (surface excess × 10⁶)."""
    factors = factors if factors is not None else presets.MODEL_UNIT_FACTORS
    return df.withColumns({c: F.col(c) * F.lit(f) for c, f in factors.items() if c in df.columns})


def long_predictions(preds: DataFrame, props: Sequence[str] = presets.PROPERTIES) -> DataFrame:
    """One row per prediction row and property of its task with a non-null prediction."""
    cells = F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).alias("pred")) for p in props])
    owned = F.filter(cells, lambda c: F.array_contains(F.try_element_at(task_properties(), F.col("task")), c["property"]) & c["pred"].isNotNull())
    keep = [c for c in preds.columns if c not in props]
    return preds.select(*keep, F.inline(owned))


def with_labels(preds_wide: DataFrame, labels: DataFrame, props: Sequence[str] = presets.PROPERTIES, how: str = "left") -> DataFrame:
    """Join wide predictions to wide labels on smiles, then go long: pred and label per property.

    Joining before unpivoting keeps the shuffle to one row per prediction row.
    """
    lab = labels.select("smiles", *[F.col(p).alias(f"_y_{p}") for p in props])
    joined = preds_wide.join(lab, "smiles", how)
    cells = F.array(
        *[F.struct(F.lit(p).alias("property"), F.col(p).alias("pred"), F.col(f"_y_{p}").alias("label")) for p in props]
    )
    owned = F.filter(cells, lambda c: F.array_contains(F.try_element_at(task_properties(), F.col("task")), c["property"]) & c["pred"].isNotNull())
    keep = [c for c in preds_wide.columns if c not in props]
    return joined.select(*keep, F.inline(owned))


def ensemble(long_preds: DataFrame, key: Sequence[str] = ("task", "model", "smiles", "property")) -> DataFrame:
    """Mean, population std and count of the fold predictions per key."""
    return long_preds.groupBy(*key).agg(
        F.min("split").alias("split"),
        F.min("type").alias("type"),
        F.count("pred").cast("bigint").alias("n_folds"),
        F.avg("pred").alias("pred"),
        F.stddev_pop("pred").alias("pred_std"),
    )


def metrics_by(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "pred") -> DataFrame:
    return stats.regression_metrics(df, label, pred, by)


def masked_loss(cells: DataFrame, by: Sequence[str], missing: str = "skip", delta: float = 1.0) -> DataFrame:
    """Huber loss, MAE and RMSE per ``by`` + property, plus a pooled row with property null.

    ``missing='skip'`` uses labelled cells only; ``'zero'`` also counts
    unlabelled cells as zero error.
    """
    if missing not in ("skip", "zero"):
        raise ValueError("missing must be 'skip' or 'zero'")
    e = F.col("pred") - F.col("label")
    if missing == "zero":
        e = F.coalesce(e, F.lit(0.0))
    else:
        cells = cells.where(F.col("label").isNotNull())
    ae = F.abs(e)
    huber = F.when(ae <= delta, e * e / 2).otherwise(F.lit(delta) * (ae - F.lit(delta / 2)))
    prepared = cells.select(*by, "property", e.alias("_e"), huber.alias("_h"))
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("_h").alias("huber"),
        F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
    ]
    return prepared.groupingSets([[*by, "property"], list(by)], *by, "property").agg(*aggs)


def fill_missing(labels: DataFrame, ens_wide: DataFrame, props: Sequence[str], key: str = "smiles") -> DataFrame:
    """Measured values stay (std 0); a missing one takes the ensemble mean and std.

    ``ens_wide`` holds ``{p}_mean`` and ``{p}_sd`` per key; both results are
    null when neither a measurement nor an ensemble value exists.
    """
    joined = ens_wide.join(labels.select(key, *props), key, "left")
    out = []
    for p in props:
        out.append(F.coalesce(F.col(p), F.col(f"{p}_mean")).alias(p))
        out.append(
            F.when(F.col(p).isNotNull(), F.lit(0.0)).otherwise(F.col(f"{p}_sd")).alias(f"{p}_std")
        )
    keep = [c for c in ens_wide.columns if not (c.endswith("_mean") or c.endswith("_sd"))]
    return joined.select(*keep, *out)


def slice_errors(pairs: DataFrame) -> DataFrame:
    """MAE and RMSE by split, by split and type, and by split and property.

    Per-split and per-class figures are the mean over properties of the
    per-property figures; a property without pairs in a slice is left out,
    and slices without pairs are omitted.
    """
    e = F.col("pred") - F.col("label")
    per_prop = pairs.groupingSets(
        [["split", "property"], ["split", "type", "property"]], "split", "type", "property"
    ).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.grouping("type").alias("_all_types"),
    )
    by_property = per_prop.where(F.col("_all_types") == 1).select(
        "split", F.lit(None).cast("string").alias("type"), "property", "mae", "rmse"
    )
    by_class = (
        per_prop.where(F.col("_all_types") == 0)
        .groupBy("split", "type")
        .agg(F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"))
        .select("split", "type", F.lit(None).cast("string").alias("property"), "mae", "rmse")
    )
    by_split = (
        by_property.groupBy("split")
        .agg(F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"))
        .select("split", F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("property"), "mae", "rmse")
    )
    return by_split.unionByName(by_class).unionByName(by_property)


def parity_stats(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Per property, per split and overall ('all'): n, MAE, RMSE, R² and the axis range.

    ``groups`` lists every ``property, split`` to report; those without pairs have n = 0.
    """
    both = pairs.select("property", "split", "label", "pred").unionByName(
        pairs.select("property", F.lit("all").alias("split"), "label", "pred")
    )
    agg = both.groupBy("property", "split").agg(
        *stats.error_aggregates("label", "pred"),
        F.least(F.min("label"), F.min("pred")).alias("_lo"),
        F.greatest(F.max("label"), F.max("pred")).alias("_hi"),
    )
    m = stats.error_metrics()
    agg = groups.join(agg, ["property", "split"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    small = F.col("_n") <= 1
    return agg.select(
        "property",
        "split",
        m["n"].alias("n"),
        F.when(small, 0.0).otherwise(m["mae"]).alias("mae"),
        F.when(small, 0.0).otherwise(m["rmse"]).alias("rmse"),
        F.when(small, 0.0).otherwise(m["r2"]).alias("r2"),
        F.when(small, 0).otherwise(F.floor("_lo")).cast("bigint").alias("lo"),
        F.when(small, 1).otherwise(F.ceil("_hi")).cast("bigint").alias("hi"),
    )


def unit_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(mapping.items())])


def folds_to_columns(long_preds: DataFrame, keys: Sequence[str], targets: Sequence[str], k: int = 10) -> DataFrame:
    """``keys`` and a column ``{property}_fold{f}`` for every target and fold; null where a model has no prediction."""
    cells = [((F.col("property") == t) & (F.col("fold") == f), f"{t}_fold{f}") for t in targets for f in range(k)]
    return long_preds.groupBy(*keys).agg(*[F.max(F.when(test, F.col("pred"))).alias(name) for test, name in cells])


def columns_to_folds(wide: DataFrame, keys: Sequence[str], targets: Sequence[str], k: int = 10) -> DataFrame:
    """The inverse of ``folds_to_columns``: ``keys, property, fold, pred``, nulls kept; a missing column raises."""
    cells = [F.struct(F.lit(t).alias("property"), F.lit(f).alias("fold"), F.col(f"{t}_fold{f}").alias("pred")) for t in targets for f in range(k)]
    return wide.select(*keys, F.inline(F.array(*cells)))
