"""Streaming jobs run to the end of the input that is available, returning the table they keep.

Each call uses fresh output and checkpoint folders under the session's shared
checkpoint folder, so it processes its input from the start.  A long-running
deployment calls the functions in :mod:`propspark.streaming.upserts` with
fixed folders instead, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.operators import curation
from propspark.session import scratch_path
from propspark.sources import tables
from propspark.streaming import upserts


def _folders(spark: SparkSession, label: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    out = out_dir or scratch_path(spark, f"{label}-out")
    return out, checkpoint or f"{out}/_progress"


def literature_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                             checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Curated literature table kept by the streaming ingest of the literature files."""
    out, ckpt = _folders(spark, "literature-stream", out_dir, checkpoint)
    query = upserts.ingest_literature_stream(spark, tables.table_path(root, "literature"), out, ckpt, max_files)
    query.awaitTermination()
    return upserts.curated_from_changes(spark, out)


def leaderboard_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run leaderboard kept by the streaming reader of metric documents."""
    out, ckpt = _folders(spark, "leaderboard-stream", out_dir, checkpoint)
    query = upserts.leaderboard_stream(spark, tables.table_path(root, "run_docs"), out, ckpt, max_files)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/leaderboard")


def revisions_stream_upsert(spark: SparkSession, root: str, out_dir: str | None = None,
                            checkpoint: str | None = None, max_files: int | None = None) -> DataFrame:
    """Curated table after the streamed correction log, starting from the ingested literature table."""
    out, ckpt = _folders(spark, "revisions-stream", out_dir, checkpoint)
    base = curation.merge_repeats(tables.read_literature(spark, root)).checkpoint(eager=True)
    query = upserts.revisions_upsert_stream(
        spark, base, tables.table_path(root, "revisions"), out, ckpt, max_files,
        checkpoint_fn=lambda df: df.checkpoint(eager=True),
    )
    query.awaitTermination()
    return tables.read_declared(spark, f"{out}/revised", "revised", tables.LITERATURE_SCHEMA)
