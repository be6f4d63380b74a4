"""Text helpers with Python-compatible white space semantics.

Python's ``str.strip`` and ``str.split`` treat every Unicode white space
character as white space, plus the information separators U+001C..U+001F.
Java's ``(?U)\\s`` covers the former, so the class below adds the latter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it.
WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"
_FIRST_TOKEN = r"(?U)^" + WS_CLASS + r"*([^\s\x1c-\x1f]+)"

# Placeholder values that mean "missing" in directory records.
SENTINELS = ("", "N/A", "Unknown")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _STRIP, "")


def utc_timestamp(text: Column) -> Column:
    """ISO date and time as a timestamp, in UTC if it names no zone; NULL for other text."""
    zoned = F.when(text.rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def first_token(c: Column) -> Column:
    """First white-space-separated token, or NULL when there is none."""
    tok = F.regexp_extract(c, _FIRST_TOKEN, 1)
    return F.when(tok != "", tok)


def null_if_sentinel(c: Column, sentinels: tuple[str, ...] = SENTINELS) -> Column:
    """NULL for exact (case-sensitive, untrimmed) placeholder values."""
    return F.when(~c.isin(*sentinels), c)
