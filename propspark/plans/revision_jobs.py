"""Apply the correction log to the curated literature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propspark.operators import correction_lines, curation, revisions
from propspark.session import ensure_checkpoint_dir, scratch_path
from propspark.sources import sinks, tables


def _checkpoint(df: DataFrame) -> DataFrame:
    """Store a table that is read several times (reliable checkpoint in the shared folder)."""
    return df.checkpoint(eager=True)


def apply_revisions(spark: SparkSession, root: str, out_dir: str | None = None, curated: DataFrame | None = None) -> DataFrame:
    """The curated table after every set, clear, retype, restructure and retract in the log.

    Writes the revised table keyed by smiles (``revised``) and the rejected
    revisions with their reasons (``rejected_revisions``) to ``out_dir``
    (default: a new scratch folder) and returns the written table.  ``curated``
    is the stored table of ``ingest_literature``; without it, it is made here.
    """
    ensure_checkpoint_dir(spark)
    if curated is None:
        # Several joins read the curated table, and sorting the result reads it again.
        curated = _checkpoint(curation.merge_repeats(tables.read_literature(spark, root)))
    revised, rejected = revisions.apply_revisions(curated, tables.read_revisions(spark, root), _checkpoint)
    out_dir = out_dir or scratch_path(spark, "revised")
    sinks.write_table(revised, f"{out_dir}/revised", sort_by=["smiles"])
    sinks.write_table(rejected, f"{out_dir}/rejected_revisions")
    return tables.read_declared(spark, f"{out_dir}/revised", "revised", tables.LITERATURE_SCHEMA)


def ingest_revisions_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Correction-log files, line by line, turned into rows of the revisions table.

    Unreadable lines go to ``{out_dir}/rejected_lines`` with their path, line
    number and reason (default: a new scratch folder).
    """
    out_dir = out_dir or scratch_path(spark, "correction-lines")
    lines = tables.read_revision_lines(spark, root).dropDuplicates(["line_id"])
    accepted, rejected = correction_lines.parse(lines)
    sinks.write_table(rejected, f"{out_dir}/rejected_lines")
    return accepted
