"""Category mappings as map-lookup expressions."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from propspark import presets


def map_category(c: Column | str, mapping: dict[str, str]) -> Column:
    """Exact-text lookup in a literal map; unknown values and null give null."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in itertools.chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, col)


def split_class(c: Column | str) -> Column:
    """Coarse class used for strata and splits (mixtures kept)."""
    return map_category(c, presets.SPLIT_CLASS_MAP)


def report_class(c: Column | str) -> Column:
    """Class used by distribution reports (mixtures and unknown give null)."""
    return map_category(c, presets.REPORT_CLASS_MAP)


def fold_class(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Fold gemini and sugar classes onto their plain class; other names unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    mapping = mapping or presets.COARSE_CLASS_MAP
    return F.coalesce(map_category(col, mapping), col)
