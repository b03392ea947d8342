"""MD5 digests of column values.

The digest is unsalted MD5 over the value's UTF-8 bytes, as 32 lowercase hex digits, with no
trimming or case folding; NULL stays NULL. Non-text values are hashed as their text form. An
unsalted digest of a name can be reversed with a dictionary, so the result is pseudonymous, not
anonymous.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def md5_text(value: Column | str) -> Column:
    return F.md5(_col(value).cast("string"))


def md5_repeated(value: Column | str, times: Column) -> Column:
    """``md5`` applied ``times`` times; 0 or NULL leaves the value as it is."""
    text = _col(value).cast("string")
    chained = F.aggregate(F.sequence(F.lit(1), times), text, lambda acc, _: F.md5(acc))
    return F.when(times > 0, chained).otherwise(text)
