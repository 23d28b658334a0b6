"""Lines of comma-separated correction logs turned into typed rows.

A field is either plain text without commas that does not start with a double
quote, or text in double quotes with inner quotes doubled; a backslash has no
special meaning.  Every check is a column expression, so a rejected line keeps
its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.sources.tables import REVISIONS_SCHEMA

_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _unquoted(field: Column) -> Column:
    """The text of a field; null if it is empty, quoted or not."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(text != "", text)


def parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)`` from ``lines (path, line_no, line)``.

    Line 1 of a file is its header; it and blank lines (null ones too) give
    nothing.  Equal records count once, however they were quoted.
    """
    names = [f.name for f in REVISIONS_SCHEMA.fields]
    whole = "^" + ",".join([_FIELD] * len(names)) + r"\z"
    body = lines.where((F.col("line_no") != 1) & F.col("line").rlike(r"\S"))
    raw = {n: _unquoted(F.regexp_extract("line", whole, i + 1)) for i, n in enumerate(names)}
    fields = body.select("path", "line_no", F.col("line").rlike(whole).alias("whole"), F.struct(*[c.alias(n) for n, c in raw.items()]).alias("f"))
    number = F.when(F.col("f.revision_id").rlike(_INTEGER), F.col("f.revision_id").try_cast("bigint"))
    value = F.when(F.col("f.value").rlike(_DECIMAL), F.col("f.value").try_cast("double"))
    time = F.when(F.col("f.revised_at").rlike(_UTC_TIME), F.col("f.revised_at").try_cast("timestamp"))
    typed = fields.withColumns({"revision_id": number, "value": value, "revised_at": time})
    reason = (
        F.when(~F.col("whole"), F.lit(f"not {len(names)} fields"))
        .when(F.col("revision_id").isNull(), F.lit("revision_id is not a 64-bit integer"))
        .when(F.col("f.smiles").isNull(), F.lit("no smiles"))
        .when(F.col("f.action").isNull(), F.lit("no action"))
        .when(F.col("f.value").isNotNull() & F.col("value").isNull(), F.lit("value is not a number"))
        .when(F.col("revised_at").isNull(), F.lit("revised_at is not a UTC time"))
    )
    judged = typed.withColumn("reason", reason)
    plain = [F.col(n) if n in ("revision_id", "value", "revised_at") else F.col(f"f.{n}").alias(n) for n in names]
    rows = judged.where("reason is null").select(*plain).distinct()
    return rows, judged.where("reason is not null").select("path", "line_no", "reason")
