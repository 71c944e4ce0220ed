"""Column expressions used across the jobs.

All of these compose built-in ``pyspark.sql.functions``, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens import params

# A review, tip or join time is usable only when written exactly as
# yyyy-MM-dd HH:mm:ss, with T allowed instead of the space. ``\z`` anchors at the
# very end, so a trailing newline does not pass as it would with ``$``.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A listed opening day, yyyy-MM-dd.
CALENDAR_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A usable state code: exactly two capital letters, nothing trimmed.
STATE_PATTERN = r"^[A-Z]{2}\z"
# Leading or trailing Unicode whitespace, as str.strip() removes it.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def parse_event_time(c: str | Column) -> Column:
    """Text to a zone-less timestamp; anything but a real calendar time is null.

    The pattern fixes the layout; the cast then rejects impossible values such
    as 2019-02-29, month 13 or hour 25.
    """
    c = _col(c)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_calendar_day(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(CALENDAR_DAY_PATTERN), c.try_cast("date"))


def is_event_time(c: str | Column) -> Column:
    """True when the text parses as an event time (never null)."""
    return parse_event_time(c).isNotNull()


def clean_code(c: str | Column, pattern: str = STATE_PATTERN,
               default: str = params.UNKNOWN_STATE) -> Column:
    """Keep a code matching ``pattern``; replace anything else, null included."""
    c = _col(c)
    return F.when(c.rlike(pattern), c).otherwise(F.lit(default))


def clean_state(c: str | Column = "state") -> Column:
    """Two capital letters, else ``XX``; case-sensitive and untrimmed."""
    return clean_code(c)


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and newlines too)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def primary_category(c: str | Column = "categories",
                     default: str = params.UNKNOWN_CATEGORY) -> Column:
    """The text before the first comma, stripped; null gives ``Unknown``.

    An empty list stays an empty string, and case is kept.
    """
    return F.coalesce(strip_edges(F.substring_index(_col(c), ",", 1)), F.lit(default))


def token_count(c: str | Column, sep: str, null_as: int) -> Column:
    """Items of a delimited string; an empty string is one item.

    ``sep`` is a literal separator without regular-expression characters.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(null_as)).otherwise(F.size(F.split(c, sep, -1))).cast("bigint")


def friends_count(c: str | Column = "friends") -> Column:
    """Friend ids separated by ``", "``; null, empty and ``None`` each count as 1."""
    return token_count(c, ", ", 1)


def elite_years(c: str | Column = "elite") -> Column:
    """Elite years separated by ``","``; null counts 0 and empty counts 1."""
    return token_count(c, ",", 0)


def member_years(joined: Column, as_of: datetime = params.AS_OF) -> Column:
    """Calendar years of membership, ``year(as_of) - year(joined) + 1``."""
    return (F.lit(as_of.year) - F.year(joined) + 1).cast("bigint")


def text_length(c: str | Column) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.length(_col(c)).cast("bigint")


def year_month(c: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def activity_band(c: str | Column, edges: Sequence[float] = params.ACTIVITY_EDGES,
                  labels: Sequence[str] = params.ACTIVITY_LABELS) -> Column:
    """Right-closed bins ``(e[i], e[i+1]]``; values outside every bin are null."""
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def quartile_bin(c: str | Column, e1: Column, e2: Column, e3: Column) -> Column:
    """``Q1``..``Q4`` against three edges; a value goes to the lowest bin that fits."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c <= e1, F.lit("Q1"))
            .when(c <= e2, F.lit("Q2"))
            .when(c <= e3, F.lit("Q3"))
            .otherwise(F.lit("Q4")))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in doubles, null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den``, 0 when the denominator is 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))
