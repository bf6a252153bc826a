"""Column expressions shared by the jobs: time literals, look-back rules, text normalisation and
the arithmetic of the alert report. All are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LOOKBACK_DAYS = 30
DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 100

# Characters that Python's str.strip() removes: Unicode white space plus the four information
# separators U+001C..U+001F. Java's \s matches the former under the (?U) flag.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def to_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def ntz(value: datetime | date | str) -> Column:
    """A `timestamp_ntz` literal; no session time zone is involved."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast(T.TimestampNTZType())


def lookback_days(days: int | None) -> int:
    """The look-back in days; a value below 1 (or none) means the default of 30."""
    return DEFAULT_LOOKBACK_DAYS if days is None or days < 1 else int(days)


def lookback_cutoff(as_of: datetime | date | str, days: int | None) -> datetime:
    """`as_of` minus the look-back, not truncated to midnight."""
    return to_datetime(as_of) - timedelta(days=lookback_days(days))


def page_number(page: int | None) -> int:
    return 1 if page is None or page < 1 else int(page)


def page_size(per_page: int | None) -> int:
    """Rows per page; outside 1..100 it resets to the default of 50."""
    if per_page is None or per_page < 1 or per_page > MAX_PAGE_SIZE:
        return DEFAULT_PAGE_SIZE
    return int(per_page)


def strip_space(c: Column) -> Column:
    """Remove Unicode white space (and U+001C..U+001F) at both ends, like Python's strip()."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def stock_ratio(quantity: Column, threshold: Column) -> Column:
    """Stock over threshold as a double; null on a zero threshold, so it sorts last."""
    return quantity.cast("double") / F.nullif(threshold, F.lit(0)).cast("double")


def days_until_stockout(stock: Column, total_sold: Column, days: int) -> Column:
    """Stock over the daily sales rate, rounded up, in floating point; null when nothing sold."""
    rate = total_sold.cast("double") / F.lit(float(days))
    return F.when(total_sold > 0, F.ceil(stock.cast("double") / rate).cast("long"))


def supplier_struct(supplier_id: Column, name: Column, email: Column) -> Column:
    """The nested supplier `{id, name, contact_email}`, or null as a whole without a supplier."""
    return F.when(
        supplier_id.isNotNull(),
        F.struct(supplier_id.alias("id"), name.alias("name"), email.alias("contact_email")),
    )


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def whole_units_between(start: Column, end: Column, unit_seconds: int) -> Column:
    """Whole units (days, hours) from `start` to `end`, rounded down."""
    micros = _micros_between(start, end)
    return F.floor(micros / F.lit(unit_seconds * 1_000_000)).cast("long")


def day_before(moment: Column, as_of: Column) -> Column:
    """k for a moment in [as_of - k days, as_of - (k - 1) days): its age in days, rounded up."""
    return F.ceil(_micros_between(moment, as_of) / F.lit(86_400 * 1_000_000)).cast("long")


def fractional_days_between(start: Column, end: Column) -> Column:
    return _micros_between(start, end).cast("double") / F.lit(86_400_000_000.0)


def _micros_between(start: Column, end: Column) -> Column:
    # On timestamp_ntz values the difference is wall-clock time, free of any session time zone.
    return F.timestamp_diff("MICROSECOND", start, end)
