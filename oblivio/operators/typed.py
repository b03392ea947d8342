"""The typed view: raw text columns converted to their declared types.

A row with a value that cannot be converted becomes NULL in every declared column, as Spark's
permissive CSV reading of a typed schema used to do; the row count never changes. Integer keys must be ASCII
``[+-]?digits`` within the type's range; a ``dd/MM/yyyy`` timestamp must name a real calendar day.
Everything stays a single projection, so it fuses into the scan's code-generated stage and
column pruning still reaches the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oblivio.functions.dates import day_first_date
from oblivio.functions.keys import parse_key
from oblivio.sources.schemas import SUBSCRIPTION_SCHEMA, DeclaredColumn, DeclaredSchema


def convert(raw: Column, column: DeclaredColumn) -> Column:
    """``raw`` text converted to the column's declared type; NULL when it does not convert."""
    t = column.spark_type
    if t == "string":
        return raw
    if t in ("bigint", "int"):
        return parse_key(raw, t)
    if t in ("timestamp_ntz", "date"):
        if column.fmt in ("dd/MM/yyyy", "date"):
            return day_first_date(raw).cast(t)
        if column.fmt:
            return F.try_to_date(raw, column.fmt).cast(t)
    return raw.try_cast(t)


def typed_view(raw: DataFrame, schema: DeclaredSchema = SUBSCRIPTION_SCHEMA) -> DataFrame:
    """Declared columns converted, other columns of ``raw`` kept unchanged after them."""
    converted = {c.name: convert(F.col(c.name), c) for c in schema.columns}
    checks = [
        F.col(c.name).isNotNull() & converted[c.name].isNull()
        for c in schema.columns
        if c.spark_type != "string"
    ]
    bad = reduce(lambda a, b: a | b, checks) if checks else F.lit(False)
    extra = [c for c in raw.columns if c not in converted]
    return raw.select(
        *[F.when(~bad, converted[c.name]).alias(c.name) for c in schema.columns], *extra
    )


null_malformed_rows = typed_view
