"""Shared first steps of the jobs: curated views of the literature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark import presets
from propspark.functions import classes
from propspark.operators import curation, evaluation
from propspark.sources import tables


def latest_literature(spark: SparkSession, root: str) -> DataFrame:
    """One row per structure string: its latest-entered row (NaN read as null)."""
    return curation.latest_per_key(tables.read_literature(spark, root), "smiles", "entered_at")


def typed_literature(spark: SparkSession, root: str) -> DataFrame:
    """Latest rows with the coarse ``type`` column."""
    return latest_literature(spark, root).withColumn("type", classes.split_class("surfactant_type"))


def non_mixtures(spark: SparkSession, root: str) -> DataFrame:
    """Latest rows with ``type``, mixtures dropped and unknown classes kept."""
    return curation.drop_category(typed_literature(spark, root), "type", presets.MIXTURE)


def model_labels(spark: SparkSession, root: str) -> DataFrame:
    """Latest measured values per structure in model units (surface excess × 10⁶)."""
    latest = latest_literature(spark, root)
    return evaluation.to_model_units(latest.select("smiles", "surfactant_type", *presets.PROPERTIES))


def task_rows(spark: SparkSession, root: str, task: str | None = "all", keep: tuple[str, ...] = ()) -> DataFrame:
    """Structures, class and targets of a task, mixtures dropped, surface excess rescaled.

    Single-target tasks keep only rows where the target is present; columns
    outside the task are null.  The columns ``keep`` come along.
    """
    spec = presets.resolve_task(task)
    df = evaluation.to_model_units(non_mixtures(spark, root))
    if spec.single:
        df = df.where(F.col(spec.targets[0]).isNotNull())
    cols = [F.col(p) if p in spec.targets else F.lit(None).cast("double").alias(p) for p in presets.PROPERTIES]
    return df.select("smiles", "type", *cols, *keep)
