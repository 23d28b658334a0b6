"""Curation of the literature table: one row per structure, audits and gap filling.

All operators are single aggregations keyed by the structure string.  They
use hash aggregation with map-side partial aggregation, so a structure that
is repeated very often is collapsed before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark import presets
from propspark.functions import classes, physics


def _nulls_last_key(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def latest_per_key(df: DataFrame, key: str = "smiles", time_col: str = "entered_at") -> DataFrame:
    """One row per key: the latest by ``time_col``, ties to the row sorting first
    over all columns (ascending, nulls last).

    Implemented as ``min`` over an ordering struct, which Spark aggregates
    partially on each partition before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    order_fields = [F.col(time_col).isNull().alias("_t_null"), (-F.unix_micros(F.col(time_col))).alias("_t")]
    for i, c in enumerate(others):
        order_fields.append(F.col(c).isNull().alias(f"_n{i}"))
        order_fields.append(F.col(c).alias(f"_v{i}"))
    best = F.min(F.struct(*order_fields)).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(others)]).select(*df.columns)


DEFAULT_FOLLOWERS = {"ref_cmc": "pcmc", "ref_gamma_max": "gamma_max"}
MERGED_COLUMNS = ("surfactant_type", "temp_celsius") + presets.PROPERTIES


def merge_state_aggs(
    df: DataFrame,
    time_col: str = "entered_at",
    value_cols: Sequence[str] = MERGED_COLUMNS,
    followers: dict[str, str] | None = None,
) -> list[Column]:
    """Aggregations whose results are the merge state of a key.

    Each value column keeps ``max(struct(time, value, followers...))`` over
    rows where it is present, and the time column keeps its max.  Both are
    associative and commutative, so states of parts of the input merge into
    the state of the whole in any order (see :func:`combine_merge_states`).
    """
    followers = followers if followers is not None else DEFAULT_FOLLOWERS
    aggs = [F.max(time_col).alias(time_col)]
    for c in value_cols:
        led = [f for f, leader in followers.items() if leader == c]
        picked = F.struct(F.col(time_col).alias("t"), F.col(c).alias("v"), *[F.col(f).alias(f) for f in led])
        aggs.append(F.max(F.when(F.col(c).isNotNull(), picked)).alias(f"_m_{c}"))
    return aggs


def combine_merge_states(states: DataFrame, key: str = "smiles", time_col: str = "entered_at") -> DataFrame:
    """Merge state rows of the same key (for example an old state and a new batch's state)."""
    cols = [c for c in states.columns if c != key]
    return states.groupBy(key).agg(*[F.max(c).alias(c) for c in cols])


def merge_state_to_rows(
    state: DataFrame,
    columns: Sequence[str],
    value_cols: Sequence[str] = MERGED_COLUMNS,
    followers: dict[str, str] | None = None,
) -> DataFrame:
    """Project a merge state back to the row layout ``columns``."""
    followers = followers if followers is not None else DEFAULT_FOLLOWERS
    projected = {c: F.col(f"_m_{c}.v") for c in value_cols}
    for f, leader in followers.items():
        projected[f] = F.col(f"_m_{leader}.{f}")
    return state.withColumns(projected).select(*columns)


def merge_repeats(
    df: DataFrame,
    key: str = "smiles",
    time_col: str = "entered_at",
    value_cols: Sequence[str] = MERGED_COLUMNS,
    followers: dict[str, str] | None = None,
) -> DataFrame:
    """Merge repeated rows of a key column by column.

    Each value column takes its value from the latest row where it is not
    null; ties on time go to the larger value.  A follower column (such as a
    reference) comes from the row that supplied its leader's value.  The time
    column becomes the latest time of the key.
    """
    state = df.groupBy(key).agg(*merge_state_aggs(df, time_col, value_cols, followers))
    return merge_state_to_rows(state, df.columns, value_cols, followers)


def range_checks(df: DataFrame, key: str = "smiles", rules: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Rows ``(key, rule, value)`` for each value outside its open bounds.

    Missing values are not violations.  The result keeps repeats; callers
    deduplicate where the contract asks for distinct rows.
    """
    rules = rules or presets.RANGE_RULES
    cells = F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("double").alias("value")) for c in rules])
    exploded = df.select(key, F.inline(cells))
    bad = None
    for c, (low, high) in rules.items():
        cond = (F.col("rule") == c) & ~physics.in_open_range(F.col("value"), low, high)
        bad = cond if bad is None else bad | cond
    return exploded.where(F.col("value").isNotNull() & bad)


def range_violations(df: DataFrame, key: str = "smiles", rules: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Distinct ``(key, rule, value)`` rows that break an open bound."""
    return range_checks(df, key, rules).distinct()


def duplicate_structures(
    df: DataFrame, key: str = "smiles", compare_cols: Sequence[str] = ("surfactant_type",) + presets.PROPERTIES
) -> DataFrame:
    """Keys with two or more rows: row count, distinct rows and whether values conflict.

    Two aggregations: distinct rows first (partially aggregated, so exact
    copies collapse early), then per key.  A conflict is two different
    non-missing values in one column, tested as ``min <> max``.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")]
    conflict = None
    for c in compare_cols:
        cond = F.coalesce(F.min(c) != F.max(c), F.lit(False))
        conflict = cond if conflict is None else conflict | cond
    aggs.append(conflict.alias("conflicting"))
    per_key = distinct_rows.groupBy(key).agg(*aggs)
    return per_key.where(F.col("n_rows") >= 2).select(
        key, F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"), "conflicting"
    )


def source_coverage(
    df: DataFrame, key: str = "smiles", sources: dict[str, str] | None = None
) -> DataFrame:
    """Per source: distinct keys for which it supplies a present value of each column.

    ``sources`` maps an output count name to ``(source column, value column)``.
    Sources appearing without any present value get a count of 0.
    """
    sources = sources or {"n_cmc": ("ref_cmc", "pcmc"), "n_gamma": ("ref_gamma_max", "gamma_max")}
    parts = None
    for name, (src, val) in sources.items():
        part = df.where(F.col(src).isNotNull()).select(
            F.col(src).alias("source"), F.lit(name).alias("measure"), F.col(key), F.col(val).isNotNull().alias("present")
        )
        parts = part if parts is None else parts.unionByName(part)
    per_key = parts.groupBy("source", "measure", key).agg(F.max("present").alias("present"))
    aggs = [
        F.sum(F.when((F.col("measure") == name) & F.col("present"), 1).otherwise(0)).cast("bigint").alias(name)
        for name in sources
    ]
    return per_key.groupBy("source").agg(*aggs)


def property_counts(df: DataFrame, props: Sequence[str] = presets.PROPERTIES) -> DataFrame:
    """Per measure: keys with each property present, complete, incomplete and all."""
    present = [F.col(p).isNotNull() for p in props]
    complete = present[0]
    for p in present[1:]:
        complete = complete & p
    aggs = [F.count(p).alias(p) for p in props]
    aggs += [
        F.count_if(complete).alias("complete"),
        F.count_if(~complete).alias("incomplete"),
        F.count(F.lit(1)).alias("structures"),
    ]
    wide = df.agg(*aggs)
    measures = list(props) + ["complete", "incomplete", "structures"]
    wide = wide.select(*[F.col(m).cast("bigint").alias(m) for m in measures])
    return wide.unpivot([], measures, "measure", "n")


def class_shares(df: DataFrame, class_col: str = "type") -> DataFrame:
    """Rows per class (null is a class) and its share of all rows, to 2 places."""
    counts = df.groupBy(class_col).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        class_col, F.col("n").cast("bigint").alias("n"), F.bround(F.col("n") / F.col("_total"), 2).alias("share")
    )


def with_split_class(df: DataFrame, source: str = "surfactant_type", target: str = "type") -> DataFrame:
    return df.withColumn(target, classes.split_class(source))


def drop_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop rows equal to ``value``; rows with a null class are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.dropna(how="any", subset=list(cols))


def missing_pattern(present: Sequence[str], absent: Sequence[str]) -> Column:
    """Predicate: every ``present`` column is set and every ``absent`` one is null."""
    cond = F.lit(True)
    for c in present:
        cond = cond & F.col(c).isNotNull()
    for c in absent:
        cond = cond & F.col(c).isNull()
    return cond


def derive_missing_properties(df: DataFrame, charge_col: str = "charge") -> DataFrame:
    """Fill derivable gaps from measured values only, and record each value's origin.

    A derived value that is null or out of its open bound stays null; measured
    values never change.
    """
    derived = {
        "pi_cmc": physics.surface_pressure("aw_st_cmc", "temp_celsius"),
        "aw_st_cmc": physics.surface_tension("pi_cmc", "temp_celsius"),
        "area_min": physics.molecular_area("gamma_max"),
        "pc20": physics.adsorption_efficiency("aw_st_cmc", "gamma_max", "pcmc", "temp_celsius", charge_col),
    }
    bounds = dict(presets.RANGE_RULES)
    bounds["aw_st_cmc"] = (0.0, float("inf"))
    out = {}
    for c, expr in derived.items():
        low, high = bounds[c]
        valid = F.when(physics.in_open_range(expr, low, high), expr)
        out[c] = F.coalesce(F.col(c), valid)
        out[f"{c}_origin"] = (
            F.when(F.col(c).isNotNull(), F.lit("measured")).when(valid.isNotNull(), F.lit("derived"))
        )
    return df.withColumns(out)
