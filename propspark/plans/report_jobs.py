"""Distribution reports over the literature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark import presets
from propspark.functions import classes
from propspark.operators import evaluation, reports
from propspark.sources import tables


def _report_values(spark: SparkSession, root: str) -> DataFrame:
    """Every literature row (repeats included), surface excess in µmol/m², with its report class."""
    lit = evaluation.to_model_units(tables.read_literature(spark, root))
    lit = lit.withColumn("report_type", classes.report_class("surfactant_type"))
    return reports.long_values(lit, presets.PROPERTIES, "report_type")


def property_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Counts in 30 shared bins per property, per report class and over all classes."""
    return reports.shared_bin_histogram(_report_values(spark, root), bins)


def class_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median per property, per report class and over all classes."""
    return reports.group_medians(_report_values(spark, root))


def approx_class_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles per property and report class for very large tables."""
    return reports.group_quartiles_approx(_report_values(spark, root))
