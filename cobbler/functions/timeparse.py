"""Strict parsing of the date and time strings found in the feeds.

Landed files carry times in mixed ISO forms (``T`` or a space, with or without
fractions and zone) next to junk such as ``soon`` or ``31/12/2026``. Spark's own
cast is lenient about some forms and raises on others under ANSI mode, so the
string is first matched against the accepted shape and then cast with
``try_cast``: an impossible date (``2026-02-30``) or any other shape becomes NULL
instead of failing the job. Everything is a built-in expression, so parsing stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD', then optionally 'T' or a space and 'HH:MM:SS' with an optional
# fraction, then optionally 'Z' or a '+HH:MM' / '-HH:MM' offset.
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_literal(moment: dt.datetime) -> Column:
    """A timestamp literal; a moment without a zone is UTC, whatever zone the driver runs in."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))


def parse_iso_timestamp(col: Column | str) -> Column:
    """Parse an ISO-like string to a timestamp; no zone means UTC, other shapes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    day = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 2)
    zone = F.regexp_extract(c, ISO_TIMESTAMP_PATTERN, 3)
    normalised = F.concat(
        day,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), normalised.try_cast("timestamp"))


def parse_iso_date(col: Column | str) -> Column:
    """Parse a 'YYYY-MM-DD' string to a date; anything else, or an impossible date, is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
