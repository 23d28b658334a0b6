"""Readers for the property tables, with declared schemas.

Every reader takes the folder that holds ``{name}.parquet`` files (or a full
path) and returns a DataFrame whose double columns carry NULL for "not
measured": NaN is turned into NULL on read, because ``avg`` propagates NaN and
``count`` counts it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LITERATURE_SCHEMA = T.StructType(
    [
        T.StructField("smiles", T.StringType()),
        T.StructField("surfactant_type", T.StringType()),
        T.StructField("temp_celsius", T.DoubleType()),
        T.StructField("pcmc", T.DoubleType()),
        T.StructField("aw_st_cmc", T.DoubleType()),
        T.StructField("gamma_max", T.DoubleType()),
        T.StructField("area_min", T.DoubleType()),
        T.StructField("pi_cmc", T.DoubleType()),
        T.StructField("pc20", T.DoubleType()),
        T.StructField("ref_cmc", T.StringType()),
        T.StructField("ref_gamma_max", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)
LITERATURE_COLUMNS = tuple(f.name for f in LITERATURE_SCHEMA.fields)

REVISIONS_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("smiles", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("revised_at", T.TimestampType()),
    ]
)

REVISION_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FOLD_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("task", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("smiles", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("pcmc", T.DoubleType()),
        T.StructField("aw_st_cmc", T.DoubleType()),
        T.StructField("gamma_max", T.DoubleType()),
        T.StructField("area_min", T.DoubleType()),
        T.StructField("pi_cmc", T.DoubleType()),
        T.StructField("pc20", T.DoubleType()),
    ]
)

RUN_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

COUNTERIONS_SCHEMA = T.StructType(
    [
        T.StructField("fragment", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("charge", T.IntegerType()),
    ]
)

ELEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("atomic_number", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("mass", T.DoubleType()),
        T.StructField("valence", T.IntegerType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """``root`` may be a folder of ``{name}.parquet`` tables or a table path itself."""
    if root.endswith(".parquet") or root.endswith(os.sep + name):
        return root
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all double) columns."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    targets = [c for c in (columns or doubles) if c in doubles]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in targets})


def read_declared(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table under a declared schema, with NaN read as NULL."""
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return nan_to_null(df)


def read_literature(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "literature", LITERATURE_SCHEMA)


def read_revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "revisions", REVISIONS_SCHEMA)


def read_revision_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of raw correction-log files, one row per line."""
    return read_declared(spark, root, "revision_lines", REVISION_LINES_SCHEMA)


def read_fold_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold predictions; identical repeated rows count once."""
    return read_declared(spark, root, "fold_predictions", FOLD_PREDICTIONS_SCHEMA).dropDuplicates()


def read_run_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "run_docs", RUN_DOCS_SCHEMA)


def read_counterions(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "counterions", COUNTERIONS_SCHEMA)


def read_elements(spark: SparkSession, root: str) -> DataFrame:
    return read_declared(spark, root, "elements", ELEMENTS_SCHEMA)


# Stands for an empty text, written as "", while a file is read: a field with nothing in it is missing.
_EMPTY_TEXT = "\x00"


def read_property_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files as ``sinks.write_property_csv`` writes them, line breaks in texts included; an empty field is missing."""
    reader = spark.read.schema(schema).options(header=True, escape='"', emptyValue=_EMPTY_TEXT, nanValue="NaN", multiLine=True)
    df = reader.csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return nan_to_null(df.withColumns({c: F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts}))
