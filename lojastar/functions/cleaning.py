"""Column expressions that clean landed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation. Bad values become null rather than failing the job; the
validation rules then decide what a null means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojastar.functions.numeric import MONEY

# A local sale time: date, a space or 'T', time, and at most six fraction digits.
SALE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# A registration date, with or without a time of day.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing space characters; tabs and other blanks stay."""
    return F.trim(c)


def lower_trimmed(c: Column) -> Column:
    return F.lower(F.trim(c))


def upper_trimmed(c: Column) -> Column:
    return F.upper(F.trim(c))


def money(c: Column) -> Column:
    """A double amount as ``decimal(10,2)``, rounded half up; NaN and overflow become null."""
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def local_timestamp(c: Column) -> Column:
    """Parse zone-less sale time text into ``timestamp_ntz``.

    Accepts ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` with an optional
    fraction of up to six digits. Other shapes and impossible dates give null.
    The pattern ends in ``\\z`` because ``$`` would also match before a
    trailing newline.
    """
    return F.when(c.rlike(SALE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def registration_time(c: Column) -> Column:
    """The local time of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.when(c.rlike(DATE_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def date_from_text(c: Column) -> Column:
    """The date of ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.to_date(registration_time(c))


def two_letter_code(c: Column) -> Column:
    """True when the value is exactly two letters A-Z; null stays null."""
    return c.rlike(r"^[A-Z]{2}\z")


def not_blank(c: Column) -> Column:
    """True when the value is not null and not the empty string."""
    return c.isNotNull() & (F.length(c) > 0)


def date_key(d: Column) -> Column:
    """``yyyymmdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(ts: Column) -> Column:
    """First day of the month of a date or local time."""
    return F.trunc(F.to_date(ts), "month")
