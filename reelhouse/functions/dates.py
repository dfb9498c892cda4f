"""Date handling for catalogue text and event timestamps.

All results are independent of the session time zone: calendar days of instants
are computed from epoch microseconds, and date text is read as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000

# Release dates the catalogue writes: a full day, a year-month or a bare year, and nothing after it.
FULL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YEAR_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
YEAR_PATTERN = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_date(text: Column | str) -> Column:
    """The date of a valid ``yyyy-MM-dd`` text, else null (impossible days give null)."""
    t = _col(text)
    return F.when(t.rlike(FULL_DATE_PATTERN), t.try_cast("date"))


def release_date(text: Column | str) -> Column:
    """Lenient release date: ``yyyy-MM-dd`` as written, ``yyyy-MM`` and ``yyyy`` as the
    first day of the period, anything else (empty text, impossible days, stray spaces)
    null."""
    t = _col(text)
    return (F.when(t.rlike(FULL_DATE_PATTERN), t.try_cast("date"))
            .when(t.rlike(YEAR_MONTH_PATTERN), F.concat(t, F.lit("-01")).try_cast("date"))
            .when(t.rlike(YEAR_PATTERN), F.concat(t, F.lit("-01-01")).try_cast("date")))


def release_year(text: Column | str) -> Column:
    """Year of a valid full, year-month or year-only release date text, else null."""
    return F.year(release_date(text))


def leading_date(text: Column | str, what: str = "timestamp text") -> Column:
    """Calendar date written at the start of an ISO-8601 text, ignoring time of day and
    offset (``2021-06-23T23:58:32-05:00`` gives 2021-06-23).

    Null stays null; any other text that is not a date fails the job, whatever the
    session's ANSI setting, so that malformed input is never silently dropped.
    """
    t = _col(text)
    parsed = F.substring(t, 1, 10).try_cast("date")
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$")
    return (F.when(t.isNull(), F.lit(None).cast("date"))
            .when(ok & parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"not a date in {what}: "), t)).cast("date")))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    delta = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(delta / F.lit(MICROS_PER_SECOND)).cast("bigint")
