"""Building blocks as Spark Column expressions.

All helpers return ``Column`` objects, so they run inside whole-stage code generation and
never cross into Python at execution time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The day all reports are computed against unless a caller passes another one. Passing the
# day explicitly keeps results reproducible; reading the clock would make them drift.
AS_OF = dt.date(2026, 6, 1)

# Placeholder values vendors use for "unknown".
EPOCH_DATE = dt.date(1970, 1, 1)
EPOCH_TS = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
INT_MAX = 2147483647
INT_MIN = -2147483648


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """NULL, or the empty string for text columns. A value of spaces is not missing."""
    c = col(c)
    if dtype is None or isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def idiv(a: Column, b: Column) -> Column:
    """Exact integer division of longs (floor for non-negative operands)."""
    return F.call_function("div", a, b)


def pct(x: str | Column, n: str | Column) -> Column:
    """100 * x / n rounded half up to two decimals, as a double; NULL when n is 0.

    Integer arithmetic gives the same answer on every engine and at any row count:
    (20000x + n) div 2n is 10000x/n rounded half up, and dividing by 100 gives the percent
    with two decimals. (A floating-point quotient could round up across an integer once
    tables reach hundreds of billions of rows.)
    """
    x = col(x).cast("long")
    n = col(n).cast("long")
    cents = idiv(x * F.lit(20000) + n, n * F.lit(2))
    return F.when(n == 0, F.lit(None).cast("double")).otherwise(cents.cast("double") / F.lit(100.0))


def rounded_mean_pct(pct_col: str | Column) -> Column:
    """Aggregate: mean of two-decimal percents, rounded half up to two decimals.

    The percents are turned into whole hundredths first, so the mean is exact.
    """
    cents = F.round(col(pct_col) * 100).cast("long")
    total = F.sum(cents)
    cnt = F.count(cents)
    return F.when(cnt == 0, F.lit(None).cast("double")).otherwise(
        idiv(total * 2 + cnt, cnt * 2).cast("double") / F.lit(100.0)
    )


def round_half_up_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den rounded half up to a whole number, for non-negative integers; NULL if den is 0."""
    num = col(num).cast("decimal(38,0)")
    den = col(den).cast("long")
    return F.when(den == 0, F.lit(None).cast("long")).otherwise(idiv(num * 2 + den, den * 2))


def hash_bucket(key: str | Column, n: int) -> Column:
    """Bucket 0..n-1 from a 64-bit hash of the key's text; NULL hashes like ''.

    Equal keys get equal buckets in any table and any run, because only the text of the key
    enters the hash (an int 7 and a long 7 share a bucket).
    """
    text = F.coalesce(col(key).cast("string"), F.lit(""))
    return F.pmod(F.xxhash64(text), F.lit(n)).cast("int")


def md5_bucket(key: str | Column, modulus: int) -> Column:
    """First 15 hex digits of MD5 of the UTF-8 text, as an integer, modulo ``modulus``.

    This bucket is portable: any SQL engine with md5 computes the same one, so two systems
    sample the same keys.
    """
    head = F.substring(F.md5(col(key).cast("string")), 1, 15)
    return F.pmod(F.conv(head, 16, 10).cast("long"), F.lit(modulus)).cast("int")


def norm_text(c: str | Column) -> Column:
    """Trim spaces and lower-case (Unicode)."""
    return F.lower(F.trim(col(c)))


def all_digits(c: str | Column, min_len: int = 1, max_len: int | None = None) -> Column:
    """True when the whole value is ASCII digits, with a length in [min_len, max_len].

    ``\\z`` anchors at the very end, so a trailing newline fails (``$`` would accept it).
    """
    upper = "" if max_len is None else str(max_len)
    return col(c).rlike(rf"^[0-9]{{{min_len},{upper}}}\z")


def typed_lit(value, dtype: T.DataType) -> Column:
    """A literal in the column's own type, so comparisons never cast dirty data."""
    return F.lit(value).cast(dtype)


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal for an instant in UTC; a date means its midnight UTC.

    Built from epoch microseconds, so it does not depend on the session time zone.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - EPOCH_TS) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
