"""Streaming jobs against their batch counterparts under reordering, re-delivery and restarts."""

import os

from pyspark.sql import functions as F

from propspark.operators import curation, revisions, runs
from propspark.sources import tables
from propspark.streaming import upserts


def cut(df):
    return df.checkpoint(eager=True)


def _same(a, b):
    cols = sorted(b.columns)
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _write_parts(df, folder, parts, salt_col):
    """Write ``df`` as ``parts`` files in a shuffled order: part i holds rows hashed to bucket i."""
    bucket = F.abs(F.hash(F.col(salt_col))) % parts
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i}"))
    return [os.path.join(folder, f"part-{i}") for i in range(parts)]


def _stage(src_parts, landing, names):
    """Move the chosen staged parts into the landing folder the stream watches (one file per part)."""
    for name in names:
        src = src_parts[name]
        for f in sorted(os.listdir(src)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{name}-{f}"))


def test_literature_stream_matches_batch_with_restart(spark, root, tmp_path):
    lit = tables.read_literature(spark, root)
    # Re-deliver a slice of rows in a later file to exercise repeats across batches.
    again = lit.where(F.abs(F.hash("smiles")) % 5 == 0)
    staged = _write_parts(lit.unionByName(again), str(tmp_path / "staged"), 4, "entered_at")
    parts = {f"p{i}": p for i, p in enumerate(staged)}
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    _stage(parts, landing, ["p3", "p1"])
    upserts.ingest_literature_stream(spark, str(landing), out, ckpt, max_files=1).awaitTermination()
    # Restart with the same checkpoint after more files arrive.
    _stage(parts, landing, ["p0", "p2"])
    upserts.ingest_literature_stream(spark, str(landing), out, ckpt, max_files=1).awaitTermination()

    got = upserts.curated_from_changes(spark, out)
    _same(got, curation.merge_repeats(lit))


def test_leaderboard_stream_matches_batch(spark, root, tmp_path):
    docs = tables.read_run_docs(spark, root)
    staged = _write_parts(docs.unionByName(docs.limit(3)), str(tmp_path / "staged"), 3, "doc_id")
    parts = {f"p{i}": p for i, p in enumerate(staged)}
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, landing, ["p2"])
    upserts.leaderboard_stream(spark, str(landing), out, ckpt, max_files=1).awaitTermination()
    _stage(parts, landing, ["p0", "p1"])
    upserts.leaderboard_stream(spark, str(landing), out, ckpt, max_files=1).awaitTermination()

    got = spark.read.parquet(f"{out}/leaderboard")
    expected = runs.leaderboard(runs.metric_entries(runs.parse_documents(docs)))
    _same(got, expected)


def test_revisions_stream_matches_batch_out_of_order(spark, root, tmp_path):
    base = curation.merge_repeats(tables.read_literature(spark, root)).checkpoint(eager=True)
    log = tables.read_revisions(spark, root)
    # Bucket by revision time so later files can hold older changes.
    staged = _write_parts(log, str(tmp_path / "staged"), 3, "revised_at")
    parts = {f"p{i}": p for i, p in enumerate(staged)}
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, landing, ["p1", "p2"])
    upserts.revisions_upsert_stream(spark, base, str(landing), out, ckpt, 1, cut).awaitTermination()
    _stage(parts, landing, ["p0"])
    upserts.revisions_upsert_stream(spark, base, str(landing), out, ckpt, 1, cut).awaitTermination()

    got = spark.read.schema(tables.LITERATURE_SCHEMA).parquet(f"{out}/revised")
    expected, _ = revisions.apply_revisions(base, log, cut)
    _same(got, expected)
