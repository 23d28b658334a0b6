"""Structured Streaming jobs that keep curated tables current as input files arrive.

All three jobs give the same final table as their batch counterparts, whatever
the arrival order, batch sizes, re-deliveries or restarts:

* Progress (source offsets and operator state) lives in a checkpoint folder,
  so a restarted query resumes after the last committed micro-batch.
* Every micro-batch writes to a folder named by its batch id with
  ``overwrite``; a batch replayed after a failure replaces its own output
  instead of adding to it.
* The merges are order-independent: the literature merge is a ``max`` over
  ``(time, value)`` structs per column, kept in Spark's state store; the
  leaderboard keeps sums and counts; revisions are re-applied from the
  full, deduplicated change log, so a late change lands at its own time.

No watermark is set: late rows must still take part, so state is kept for
every key.  On large tables use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk rather than in executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.operators import curation, revisions, runs
from propspark.sources import tables

BATCH_COL = "batch_id"


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH_COL}={batch_id}"


def _file_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    """Parquet files arriving under the folder ``source``; a single file is followed in its folder by name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.rstrip("/").endswith(".parquet") and os.path.isfile(source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _start(stream: DataFrame, handler, checkpoint: str, output_mode: str):
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    return writer.trigger(availableNow=True).start()


def literature_file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Rows of parquet files arriving under ``source``, read under the declared schema."""
    stream = _file_stream(spark, source, tables.LITERATURE_SCHEMA, max_files)
    return tables.nan_to_null(stream)


def ingest_literature_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None
):
    """Start the streaming ingest; returns the started query (run to the end of the available input).

    Writes ``{out_dir}/changes/batch_id=N`` (the merged rows of every
    structure the batch touched) and ``{out_dir}/quarantine/batch_id=N``
    (their range violations).  :func:`curated_from_changes` reads the table.
    """
    rows = literature_file_stream(spark, source, max_files)
    state = rows.groupBy("smiles").agg(*curation.merge_state_aggs(rows))
    columns = [f.name for f in tables.LITERATURE_SCHEMA.fields]

    def upsert(changed: DataFrame, batch_id: int) -> None:
        merged = curation.merge_state_to_rows(changed, columns)
        merged.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/changes", batch_id))
        checks = curation.range_checks(merged)
        checks.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))

    return _start(state, upsert, checkpoint, "update")


def curated_from_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated table: for each structure the row written by the latest batch that touched it.

    Each change row already carries the full merged state of its structure,
    so the newest one is the answer.  One aggregation, combined per partition
    before the shuffle.
    """
    changes = spark.read.parquet(f"{out_dir}/changes")
    columns = [f.name for f in tables.LITERATURE_SCHEMA.fields]
    best = changes.groupBy("smiles").agg(F.max_by(F.struct(*columns), F.col(BATCH_COL)).alias("_row"))
    return best.select("_row.*")


def run_docs_file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Rows of parquet files arriving under ``source``, read under the declared schema."""
    stream = _file_stream(spark, source, tables.RUN_DOCS_SCHEMA, max_files)
    return stream


def leaderboard_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int | None = None):
    """Start the streaming leaderboard; ``{out_dir}/leaderboard`` is rewritten after every batch.

    Documents are deduplicated by ``doc_id`` in the state store, parsed in the
    JVM (invalid JSON parses to null and is skipped), and reduced to sums and
    counts per label, mode and column.  Complete output mode hands every batch
    the full sums, so the rewrite is idempotent.
    """
    docs = run_docs_file_stream(spark, source, max_files).dropDuplicates(["doc_id"])
    cells = runs.leaderboard_cells(runs.metric_entries(runs.parse_documents(docs)))
    sums = cells.groupBy("label", "mode", "column").agg(F.sum("value").alias("total"), F.count("value").alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        runs.leaderboard_from_sums(batch).write.mode("overwrite").parquet(f"{out_dir}/leaderboard")

    return _start(sums, publish, checkpoint, "complete")


def revisions_file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Rows of parquet files arriving under ``source``, read under the declared schema."""
    stream = _file_stream(spark, source, tables.REVISIONS_SCHEMA, max_files)
    return tables.nan_to_null(stream)


def revisions_upsert_stream(
    spark: SparkSession, base: DataFrame, source: str, out_dir: str, checkpoint: str, max_files: int | None = None,
    checkpoint_fn=None,
):
    """Start the streaming revision upsert over the curated table ``base``.

    Re-delivered revisions are dropped by ``revision_id`` in the state store.
    Each batch appends its new revisions to the change log
    (``{out_dir}/log/batch_id=N``), then re-applies the whole log to ``base``
    in (revised_at, revision_id) order and rewrites ``{out_dir}/revised`` and
    ``{out_dir}/rejected_revisions``.  Because the log is replayed in time
    order, a late change is placed at its own time and a change rejected only
    because of arrival order is reconsidered.
    """
    new_revisions = revisions_file_stream(spark, source, max_files).dropDuplicates(["revision_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/log", batch_id))
        log = spark.read.schema(tables.REVISIONS_SCHEMA).parquet(f"{out_dir}/log")
        revised, rejected = revisions.apply_revisions(base, log, checkpoint_fn)
        revised.write.mode("overwrite").parquet(f"{out_dir}/revised")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected_revisions")

    return _start(new_revisions, apply, checkpoint, "append")
