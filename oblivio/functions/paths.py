"""Text rules for the paths of a request: trailing slashes do not count, scheme, host and case do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_slashes(path: Column | str) -> Column:
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(col, r"/+\z", "")


def lies_inside(inner: Column | str, outer: Column | str) -> Column:
    """True when ``inner`` starts with ``outer`` followed by '/', after stripping trailing '/'."""
    a = strip_trailing_slashes(inner)
    b = strip_trailing_slashes(outer)
    return a.startswith(F.concat(b, F.lit("/")))
