"""Column expressions shared by every job; all of them are built-in Spark functions."""

from oblivio.functions.dates import is_day_first_date, day_first_date
from oblivio.functions.digests import md5_text, md5_repeated
from oblivio.functions.keys import KEY_PATTERN, parse_key, is_malformed_key
from oblivio.functions.paths import strip_trailing_slashes, lies_inside

__all__ = [
    "KEY_PATTERN",
    "day_first_date",
    "is_day_first_date",
    "is_malformed_key",
    "lies_inside",
    "md5_repeated",
    "md5_text",
    "parse_key",
    "strip_trailing_slashes",
]
