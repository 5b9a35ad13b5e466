"""The vendor landing feed: every field arrives as text and is typed at ingestion.

A line is accepted, or quarantined with the first reason that applies: a header line, a
missing record id, or a birth date, income or registration date that is present but
unparseable. Placeholders (1970-01-01 dates, all-zero phones, numeric states) are accepted
as they are; removing them is a later cleaning job. A line delivered twice is one line:
copies of a (file_name, line_no) are identical.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwash.functions.exprs import pct

LINE_KEY = ["file_name", "line_no"]
TEXT_COLUMNS = [
    "file_name", "line_no", "received_at", "extracted_at", "vendor", "record_id", "first_name", "last_name",
    "email", "phone", "zip", "state",
]
TYPED_COLUMNS = TEXT_COLUMNS + ["dob", "hhincome", "registration_date", "consent"]
REASONS = ["header", "missing_id", "bad_dob", "bad_hhincome", "bad_registration_date"]

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
GROUPED_DIGITS = r"^[0-9]{1,3}(,[0-9]{3})+\z|^[0-9]+\z"


def parse_date(c: str) -> tuple[Column, Column]:
    """(missing, parsed) for 'YYYY-MM-DD' or 'MM/DD/YYYY' naming a real calendar day.

    '', 'NULL' and NULL are missing. Anything else that does not parse gives a NULL parsed
    value, which marks the line as unparseable.
    """
    t = F.trim(F.col(c))
    missing = F.col(c).isNull() | t.isin("", "NULL")
    parsed = F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")).when(
        t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy")
    )
    return missing, parsed


def parse_income(c: str) -> tuple[Column, Column]:
    """(missing, parsed) for digits with optional comma thousands separators fitting an int."""
    t = F.trim(F.col(c))
    missing = F.col(c).isNull() | t.isin("", "N/A")
    parsed = F.when(t.rlike(GROUPED_DIGITS), F.regexp_replace(t, ",", "").try_cast("int"))
    return missing, parsed


def typed_with_reason(feed: DataFrame) -> DataFrame:
    """Every feed line typed, with ``reject_reason`` (NULL for accepted lines)."""
    rid = F.trim(F.col("record_id"))
    header = F.coalesce(F.lower(rid) == "record_id", F.lit(False))
    missing_id = F.col("record_id").isNull() | (rid == "")
    dob_missing, dob = parse_date("dob")
    inc_missing, inc = parse_income("hhincome")
    reg_missing, reg = parse_date("registration_date")
    reason = (
        F.when(header, F.lit("header"))
        .when(missing_id, F.lit("missing_id"))
        .when(~dob_missing & dob.isNull(), F.lit("bad_dob"))
        .when(~inc_missing & inc.isNull(), F.lit("bad_hhincome"))
        .when(~reg_missing & reg.isNull(), F.lit("bad_registration_date"))
    )
    return feed.select(
        *[F.col(c) for c in TEXT_COLUMNS],
        F.when(dob_missing, F.lit(None).cast("date")).otherwise(dob).alias("dob"),
        F.when(inc_missing, F.lit(None).cast("int")).otherwise(inc).alias("hhincome"),
        F.when(reg_missing, F.lit(None).cast("date")).otherwise(reg).alias("registration_date"),
        F.col("consent"),
        reason.alias("reject_reason"),
    )


def split_lines(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined lines with their reason)."""
    accepted = typed.filter(F.col("reject_reason").isNull()).select(*TYPED_COLUMNS)
    rejected = typed.filter(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "vendor", "received_at", F.col("reject_reason").alias("reason")
    )
    return accepted, rejected


def ingest_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch ingestion: drop repeated deliveries, type the lines, split accepted/rejected."""
    return split_lines(typed_with_reason(feed).dropDuplicates(LINE_KEY))


def rejection_summary(feed: DataFrame) -> DataFrame:
    """Rejected lines per vendor and reason, each distinct line once."""
    _, rejected = ingest_feed(feed)
    return rejected.groupBy("vendor", "reason").agg(F.count(F.lit(1)).alias("lines"))


def default_feed_checks() -> dict[str, Column]:
    """Quality checks on raw feed lines: each is a predicate counted per window."""
    rid = F.trim(F.col("record_id"))
    return {
        "missing_email": F.col("email").isNull() | (F.trim(F.col("email")) == ""),
        "placeholder_phone": F.col("phone") == "0000000000",
        "header_lines": F.lower(rid) == "record_id",
        "epoch_dob": F.col("dob") == "1970-01-01",
    }


def quality_by_window(
    feed: DataFrame,
    checks: Mapping[str, Column],
    time_col: str = "extracted_at",
    window: str = "1 day",
    by: Sequence[str] = ("vendor",),
) -> DataFrame:
    """Per time window and group: all lines and the lines each named check flags.

    Every delivered line counts, repeats included. Works on a batch or a streaming frame;
    windows are aligned to UTC midnight.
    """
    counts = feed.groupBy(F.window(time_col, window).alias("w"), *by).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(pred).alias(name) for name, pred in checks.items()]
    )
    return counts.select(F.col("w.start").alias("window_start"), *by, "rows", *checks)


def quality_by_day(feed: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per UTC extraction day and vendor: the default checks and the placeholder-phone flag."""
    return with_flag(quality_by_window(feed, default_feed_checks()), threshold)


def with_flag(counts: DataFrame, threshold: float) -> DataFrame:
    """Add the placeholder-phone percent and whether it exceeds ``threshold``."""
    p = pct("placeholder_phone", "rows")
    return counts.withColumn("placeholder_phone_pct", p).withColumn("flagged", F.coalesce(p > F.lit(threshold), F.lit(False)))
