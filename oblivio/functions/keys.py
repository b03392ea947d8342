"""Customer-key parsing.

A key is valid when it is ASCII ``[+-]?digits`` and fits the declared integer type, so ``+7`` and
``007`` both mean 7, while `` 7``, ``7.0``, ``1e9``, full-width digits and values beyond the type's
range are malformed. ``\\A`` and ``\\z`` anchor the whole text: Java's ``$`` would also accept a
trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"\A[+-]?[0-9]+\z"

_INTEGRAL = {"bigint": "bigint", "long": "bigint", "int": "int", "integer": "int"}


def parse_key(raw: Column | str, spark_type: str = "bigint") -> Column:
    """The key as ``spark_type`` when the text is a valid key, else NULL (NULL stays NULL)."""
    col = F.col(raw) if isinstance(raw, str) else raw
    target = _INTEGRAL.get(spark_type, spark_type)
    return F.when(col.rlike(KEY_PATTERN), col.try_cast(target))


def is_malformed_key(raw: Column | str, spark_type: str = "bigint") -> Column:
    """True for a non-NULL key text that is not a valid key (empty text included)."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return col.isNotNull() & parse_key(col, spark_type).isNull()
