"""Jobs around a new release of the literature table: what changed, and the published files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propspark import presets
from propspark.functions import classes
from propspark.operators import curation
from propspark.plans import curation_jobs, revision_jobs, split_jobs
from propspark.session import scratch_path
from propspark.sources import sinks, tables

NUMBERS = ("temp_celsius", *presets.PROPERTIES)
TEXTS = ("surfactant_type", "ref_cmc", "ref_gamma_max")


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``smiles, change, field, old_value, new_value, old_text, new_text`` between two tables keyed by smiles.

    A structure in one table only gives one ``added`` or ``removed`` row; one in
    both gives a ``changed`` row per field that differs.
    """
    side = lambda df, name: df.select("smiles", F.struct(*NUMBERS, *TEXTS).alias(name))
    both = side(old, "old").join(side(new, "new"), "smiles", "full_outer")

    def entry(change: str, field: str | None = None):
        value = lambda table, wanted, kind: (F.col(f"{table}.{field}") if field in wanted else F.lit(None)).cast(kind)
        return F.struct(
            F.lit(change).alias("change"), F.lit(field).cast("string").alias("field"),
            value("old", NUMBERS, "double").alias("old_value"), value("new", NUMBERS, "double").alias("new_value"),
            value("old", TEXTS, "string").alias("old_text"), value("new", TEXTS, "string").alias("new_text"),
        )

    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    differing = [F.when(kept & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), entry("changed", c)) for c in (*NUMBERS, *TEXTS)]
    whole = F.when(F.col("old").isNull(), entry("added")).when(F.col("new").isNull(), entry("removed"))
    return both.select("smiles", F.inline(F.array_compact(F.array(whole, *differing))))


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Structures and values that the correction log added, removed or changed."""
    curated = curation_jobs.ingest_literature(spark, root)
    return table_changes(curated, revision_jobs.apply_revisions(spark, root, curated=curated))


def publish_release(spark: SparkSession, root: str, n: int = 70, seed: int = 42, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Write the corrected literature, train and test tables as CSV and count what each file holds.

    The files go to ``out_dir`` (default: a new scratch folder); the counts come
    from the files as read back.
    """
    out_dir = out_dir or scratch_path(spark, "release")
    revised = revision_jobs.apply_revisions(spark, root)
    typed = revised.withColumn("type", classes.split_class("surfactant_type"))
    test, train = split_jobs.hold_out_and_fold(curation.drop_category(typed, "type", presets.MIXTURE), n, seed, k)
    text = ["ref_cmc", "ref_gamma_max"]
    values = ["temp_celsius", *presets.PROPERTIES]
    files = {
        "literature": revised.select("smiles", "surfactant_type", *values, *text),
        "train": train.select("smiles", "type", *values, "fold"),
        "test": test.select("smiles", "type", *values),
    }
    back = {}
    for name, df in files.items():
        sinks.write_property_csv(df, f"{out_dir}/{name}", presets.FILE_COLUMNS)
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields])
        back[name] = tables.read_property_csv(spark, f"{out_dir}/{name}", schema)
    split_jobs.check_disjoint(back["train"], back["test"])
    return reduce(DataFrame.unionByName, [_file_counts(df, name) for name, df in back.items()])


def _file_counts(df: DataFrame, name: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("structures"),
        *[F.count(p).alias(p) for p in ("pcmc", "aw_st_cmc", "gamma_max")],
        F.count_if(curation.missing_pattern(presets.PROPERTIES, [])).alias("complete"),
    ).select(F.lit(name).alias("file"), "*")
