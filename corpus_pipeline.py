"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder
of the tables, and returns what it keeps, with the columns of ``documents``;
the last one adds ``copies``, how often the mix repeats a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.llm import decontamination, jaccard_join, line_dedup, quality_rules, source_mixing
from propspark.llm.text import stored
from propspark.sources.tables import table_path


def reject_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_ordinary(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages from the texts; ``n_chars`` follows the text."""
    cut = line_dedup.drop_repeated_lines(docs).drop("n_lines_removed")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold evaluation passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their ``copies``."""
    mixed = source_mixing.mix(docs).where("copies > 0")
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("quality rules", reject_outliers),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
