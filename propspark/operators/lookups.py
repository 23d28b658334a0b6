"""Size-checked use of small lookup tables.

A lookup is only shipped to every task when its row count is below a bound
that is checked at run time; above it, callers take a shuffle-join path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is packed into one broadcast array row.
MAX_BROADCAST_LOOKUP_ROWS = 100_000


def lookup_as_array(lookup: DataFrame, value_col: str, alias: str, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame | None:
    """One row holding the distinct values of ``value_col`` as an array, or None if too big."""
    if lookup.count() > max_rows:
        return None
    return lookup.agg(F.array_sort(F.collect_set(value_col)).alias(alias))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row, without shuffling ``df``."""
    return df.crossJoin(F.broadcast(one_row))
