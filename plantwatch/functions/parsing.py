"""Parsing of landed text: event times, installation dates and numbers.

Landed cells are text. Parsing never raises (Spark's ANSI mode stays on): a value
that does not match one of the accepted shapes becomes NULL and the row's
quality rules report it. Shapes are checked with a pattern first so that the
result never depends on the clock (Spark's cast reads ``10:00`` as today) or on
lenient parsers (Java accepts ``1.5d`` as a number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first event time with two-digit fields, e.g. 03/02/2026 10:00.
DAY_FIRST_TS = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
# ISO event time: date, space or T, HH:mm with optional seconds and fraction, optional Z or offset.
ISO_TS = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
# Day-first date with two-digit day and month, e.g. 05/01/2025.
DAY_FIRST_DATE = r"^\d{2}/\d{2}/\d{4}$"
# Text starting with an ISO date, e.g. 2025-01-05 or 2025-01-05 00:00.
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"
# Decimal or exponent number, or NaN / Infinity, with blanks around.
NUMBER_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Event time in UTC from ``dd/MM/yyyy HH:mm`` or ISO text; NULL otherwise.

    Cheap positional checks pick the branch, so the pattern test runs only on
    rows that already look like ISO text: parsing sits in the scan's filter
    and projection of every reading. Text without a zone is read in UTC.
    """
    c = _col(c)
    day_first = F.when(
        (F.length(c) == 16) & (F.substring(c, 3, 1) == "/"),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("dd/MM/yyyy HH:mmX")),
    )
    looks_iso = (F.substring(c, 5, 1) == "-") & (F.substring(c, 14, 1) == ":")
    tail = F.substring(c, 17, 64)
    # A minute-only time with a zone gets explicit seconds; a missing zone means UTC.
    with_secs = F.when(tail.startswith(":"), c).otherwise(F.concat(F.substring(c, 1, 16), F.lit(":00"), tail))
    has_zone = tail.endswith("Z") | tail.rlike(r"[+-]\d{2}:\d{2}$")
    norm = F.when(has_zone, with_secs).otherwise(F.concat(with_secs, F.lit("Z")))
    iso = F.when(looks_iso & c.rlike(ISO_TS), norm.try_cast("timestamp"))
    return F.coalesce(day_first, iso)


def parse_date(c: Column | str) -> Column:
    """Date from ``dd/MM/yyyy`` (two-digit day and month) or text starting ``yyyy-MM-dd``."""
    c = _col(c)
    return F.coalesce(
        F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "dd/MM/yyyy")),
        F.when(c.rlike(ISO_DATE_PREFIX), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")),
    )


# Non-finite spellings Spark's cast reads as numbers.
SPECIAL_NUMBERS = ("nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")


def parse_number(c: Column | str) -> Column:
    """The text read as a double, else NULL. NaN and Infinity are numbers."""
    t = F.trim(_col(c))
    plain = (F.length(t) > 0) & (F.length(F.translate(t, "0123456789+-.eE", "")) == 0)
    return F.when(plain | F.lower(t).isin(*SPECIAL_NUMBERS), t.try_cast("double"))


def parse_declared(c: Column | str, formats: tuple[str, ...], timezone: str = "UTC") -> Column:
    """Event time in UTC from text in one of the declared formats; NULL otherwise.

    Text must look exactly as its format writes it. Times without a zone are read in
    ``timezone`` (a region or an offset such as ``+05:30``); ``iso`` stands for ISO text.
    """
    c = _col(c)
    tried = []
    for f in formats:
        if f == "iso":
            read = F.when(c.rlike(ISO_TS), parse_event_time(c))
            tried.append(F.when(c.rlike(r"(Z|[+-]\d{2}:\d{2})$"), read).otherwise(F.to_utc_timestamp(read, timezone)))
        else:
            read = F.try_to_timestamp(c, F.lit(f))
            tried.append(F.when(F.date_format(read, f) == c, F.to_utc_timestamp(read, timezone)))
    return F.coalesce(*tried)
