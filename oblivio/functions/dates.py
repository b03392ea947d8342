"""Subscription dates written day first, ``dd/MM/yyyy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def day_first_date(text: Column | str) -> Column:
    """The date when the text is exactly two digits, '/', two digits, '/', four digits and names a
    real calendar day, else NULL. Spark's parser is strict, so 31/02/2019 gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, "dd/MM/yyyy"))


def is_day_first_date(text: Column | str) -> Column:
    return day_first_date(text).isNotNull()
