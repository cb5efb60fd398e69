"""Timestamp parsing for the loosely formatted publication times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date or date-time: T or space separator, optional seconds and
# fraction, then Z or a numeric offset.
ISO_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)
NO_SECONDS = r"([T ]\d{2}:\d{2})(?=Z|[+-])()"
ZONED = r"\d{2}:\d{2}.*(?:Z|[+-]\d{2}(?::?\d{2})?)$"


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO text to a timestamp; anything else (relative phrases, empty
    text, ``sem data``) gives null. Texts without an offset are in UTC,
    whatever the session's time zone."""
    c = F.col(text) if isinstance(text, str) else text
    c = F.trim(c)
    zoned = F.when(c.rlike(ZONED), c).when(F.length(c) == 10, F.concat(c, F.lit("T00:00:00Z"))).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_TIMESTAMP), F.try_to_timestamp(F.regexp_replace(zoned, NO_SECONDS, "$1:00$2")))


def month_of(text: Column | str) -> Column:
    """Calendar month ``yyyy-MM`` in UTC of ISO timestamp text, null if unparsable."""
    return F.date_format(F.to_utc_timestamp(parse_iso_timestamp(text), F.current_timezone()), "yyyy-MM")
