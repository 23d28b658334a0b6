"""Apply a correction log (set, clear, retype, restructure, retract) to a keyed table.

Changes apply in order of (revised_at, revision_id), each to the row keyed by
its structure at that moment.  Two paths keep this distributed:

* A key that no restructure touches evolves on its own.  Its final row is an
  aggregation: the last set/clear of each field and the last retype before
  the first retract.  These are ``max``/``min`` over ordering structs, which
  Spark combines per partition before the shuffle, so a heavily revised key
  does not pile up in one task.
* Keys linked by restructures (a row moving to another key, possibly merging
  with it) form connected components, found by iterative label propagation.
  Components are replayed in order, one after the other within a task.  They
  hold only the restructured keys, a small share of the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark import presets
from propspark.session import ensure_checkpoint_dir
from propspark.sources.tables import LITERATURE_SCHEMA, nan_to_null

VALUE_FIELDS = presets.PROPERTIES
ROW_COLUMNS = [f.name for f in LITERATURE_SCHEMA.fields]
REVISION_COLUMNS = {"revision_id": "bigint", "action": "string", "field": "string", "value": "double", "text": "string", "revised_at": "timestamp"}


def prepare(revisions: DataFrame) -> DataFrame:
    """Drop re-delivered rows and add the ordering key and the normalised field name."""
    deduped = revisions.dropDuplicates(["revision_id"])
    return deduped.withColumns(
        {"ord": F.struct("revised_at", "revision_id"), "field_col": F.lower(F.col("field"))}
    )


def restructure_edges(rev: DataFrame) -> DataFrame:
    return rev.where((F.col("action") == "restructure") & F.col("text").isNotNull() & (F.col("text") != F.col("smiles"))).select(
        F.col("smiles").alias("a"), F.col("text").alias("b")
    )


def components(edges: DataFrame, checkpoint=None) -> DataFrame:
    """``(node, comp)``: each node of the restructure graph labelled by the least key it connects to.

    Each round takes the least label among neighbours, then the label of that
    label, so the rounds grow with the logarithm of the longest chain.
    """
    checkpoint = checkpoint or _stored
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = checkpoint(both)
    labels = checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("comp")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "comp"), "b").select(F.col("a").alias("node"), "comp", F.lit(None).cast("string").alias("old"))
        own = labels.select("node", "comp", F.col("comp").alias("old"))
        updated = checkpoint(own.unionByName(near).groupBy("node").agg(F.min("comp").alias("comp"), F.min("old").alias("old")))
        if updated.where("comp != old").isEmpty():
            return labels
        above = updated.select(F.col("node").alias("comp"), F.col("comp").alias("up"))
        labels = checkpoint(updated.join(above, "comp").select("node", F.least("comp", "up").alias("comp")))


def _stored(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _with_retracts(rev: DataFrame) -> DataFrame:
    """``rev`` with ``_live``: whether a change comes no later than the first retract of its key."""
    first = rev.where(F.col("action") == "retract").groupBy("smiles").agg(F.min("ord").alias("_retract"))
    return rev.join(first, "smiles", "left").withColumn("_live", F.col("_retract").isNull() | (F.col("ord") <= F.col("_retract"))).drop("_retract")


def _last_changes(live: DataFrame) -> DataFrame:
    """Per key: the last change of each field (``_new_*``) and of the class (``_retype``), and whether it is retracted (``_gone``)."""
    valued = F.col("action").isin("set", "clear")
    new_value = F.struct("ord", F.when(F.col("action") == "set", F.col("value")).alias("v"))
    return live.where("_live").groupBy("smiles").agg(
        *[F.max(F.when(valued & (F.col("field_col") == f), new_value)).alias(f"_new_{f}") for f in VALUE_FIELDS],
        F.max(F.when(F.col("action") == "retype", F.struct("ord", F.col("text").alias("v")))).alias("_retype"),
        F.max(F.col("action") == "retract").alias("_gone"),
    )


def _apply_simple(curated: DataFrame, rev: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final rows and rejected changes for keys no restructure touches; ``rev`` has no others.

    The table is joined once, with one row per changed or ``touched`` key.
    """
    live = _with_retracts(rev)
    marks = _last_changes(live).unionByName(touched.select("smiles", F.lit(True).alias("_gone")), allowMissingColumns=True)
    newest = lambda change, c: F.when(F.col(change).isNotNull(), F.col(f"{change}.v")).otherwise(F.col(c)).alias(c)
    changed = {"surfactant_type": "_retype"} | {f: f"_new_{f}" for f in VALUE_FIELDS}
    final = curated.join(marks, "smiles", "left").where(~F.coalesce("_gone", F.lit(False))).select(
        *[newest(changed[c], c) if c in changed else c for c in ROW_COLUMNS]
    )
    known_field = F.col("field_col").isin(*VALUE_FIELDS)
    reason = (
        F.when(F.col("_exists").isNull(), F.lit("no such structure"))
        .when(~F.col("_live"), F.lit("structure retracted"))
        .when(F.col("action").isin("set", "clear") & ~known_field, F.lit("unknown field"))
        .when(~F.col("action").isin("set", "clear", "retype", "retract", "restructure"), F.lit("unknown action"))
    )
    exists = curated.select("smiles", F.lit(True).alias("_exists"))
    rejected = live.join(exists, "smiles", "left").select("revision_id", "smiles", "action", reason.alias("reason"))
    return final, rejected.where(F.col("reason").isNotNull())


def _replay_one(state: dict[str, dict], ev: dict) -> str | None:
    """Apply one change to the rows of its component, keyed by structure; the reason if it is rejected."""
    key, action = ev["smiles"], ev["action"]
    if key not in state:
        return "no such structure"
    row = state[key]
    if action in ("set", "clear"):
        field = (ev["field"] or "").lower()
        if field not in VALUE_FIELDS:
            return "unknown field"
        row[field] = ev["value"] if action == "set" else None
    elif action == "retype":
        row["surfactant_type"] = ev["text"]
    elif action == "retract":
        del state[key]
    elif action == "restructure":
        target = ev["text"]
        if target is None or target == key:
            return None
        moved = state.pop(key)
        moved["smiles"] = target
        kept = state.setdefault(target, moved)
        for c in ROW_COLUMNS:
            if kept[c] is None:
                kept[c] = moved[c]
        kept["entered_at"] = max(kept["entered_at"], moved["entered_at"])
    else:
        return "unknown action"
    return None


def _replay(linked: DataFrame) -> DataFrame:
    """Final rows of every component, and its rejected changes: those have a ``revision_id`` and a ``reason``.

    A component's rows come first, then its changes in order.  Only its rows are held in memory.
    """
    columns = [*ROW_COLUMNS, "revision_id", "action", "reason"]
    out = linked.withColumn("reason", F.lit(None).cast("string")).select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, state, schema = None, {}, None
        for batch in batches:
            if schema is None:
                kinds = {f.name: f.type for f in batch.schema} | {"reason": pa.string()}
                schema = pa.schema([(c, kinds[c]) for c in columns])
            done = []
            for item in batch.to_pylist():
                if item["comp"] != component:
                    done += state.values()
                    component, state = item["comp"], {}
                if item["revision_id"] is None:
                    state[item["smiles"]] = item
                elif reason := _replay_one(state, item):
                    done.append({"revision_id": item["revision_id"], "smiles": item["smiles"], "action": item["action"], "reason": reason})
            yield pa.RecordBatch.from_pylist(done, schema)
        if state:
            yield pa.RecordBatch.from_pylist(list(state.values()), schema)

    in_order = [F.col("revision_id").isNotNull(), F.col("revised_at").asc_nulls_last(), "revision_id"]
    # As a number, a time needs no time zone in the tasks.
    numbered = linked.withColumn("entered_at", F.unix_micros("entered_at"))
    replayed = numbered.repartition("comp").sortWithinPartitions("comp", *in_order).mapInArrow(
        run, ", ".join(f"{f.name} {'bigint' if f.name == 'entered_at' else f.dataType.simpleString()}" for f in out.schema.fields)
    )
    return replayed.withColumn("entered_at", F.timestamp_micros("entered_at"))


def apply_revisions(curated: DataFrame, revisions: DataFrame, checkpoint=None) -> tuple[DataFrame, DataFrame]:
    """Return ``(revised table, rejected revisions with a reason)``."""
    # Grouping, replaying and rejecting all read the log.
    rev = (checkpoint or _stored)(prepare(revisions))
    edges = restructure_edges(rev)
    comps = components(edges, checkpoint)
    touched = comps.select(F.col("node").alias("smiles"), "comp")
    simple_final, simple_rejects = _apply_simple(curated, rev.join(touched, "smiles", "left_anti"), touched)

    linked_rows = curated.join(touched, "smiles").select(
        "comp", *ROW_COLUMNS, *[F.lit(None).cast(kind).alias(c) for c, kind in REVISION_COLUMNS.items()]
    )
    linked_rev = rev.join(touched, "smiles").select(
        "comp", "smiles",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in LITERATURE_SCHEMA.fields if f.name != "smiles"],
        *REVISION_COLUMNS,
    )
    # Rows and rejected changes both come from this stored copy, so the replay runs once.
    replayed = (checkpoint or _stored)(_replay(nan_to_null(linked_rows.unionByName(linked_rev))))
    final = simple_final.unionByName(replayed.where("revision_id is null").select(*ROW_COLUMNS))
    rejects = simple_rejects.unionByName(replayed.where("revision_id is not null").select("revision_id", "smiles", "action", "reason"))
    return final, rejects
