"""Calendar-date parsing and month helpers, all native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = r"^\d{4}-\d{2}-\d{2}$"
_MONTH = r"^\d{4}-\d{2}$"
_YEAR = r"^\d{4}$"
_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_date(c: Column | str, strict: bool = False) -> Column:
    """Read delivered date text as a calendar date.

    The text is trimmed and accepted as ``YYYY-MM-DD``, ``YYYY-MM`` (first day of the
    month), ``YYYY`` (1 January) or ``YYYY-MM-DDTHH:MM:SS`` (that day). Anything else,
    including impossible days such as 2020-02-30, gives null; with ``strict=True`` such
    non-null text raises instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_space(c)
    parsed = (
        F.when(t.rlike(_DAY), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_MONTH), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
        .when(t.rlike(_YEAR), F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
        .when(
            t.rlike(_DATETIME),
            F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
        )
    )
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable date text: "), c)),
    ).otherwise(parsed)


def names_month(c: Column) -> Column:
    """Whether date text says more than a year; null for null."""
    return ~strip_space(c).rlike(_YEAR)


def month_of_year(c: Column | str) -> Column:
    """Month number 1 to 12 of a date, null for a null date."""
    return F.month(c)


def month_label(c: Column | str) -> Column:
    """A month as ``YYYY-MM`` text."""
    return F.date_format(c, "yyyy-MM")
