"""Cleaning rules: one value drives profiling, dry runs, cleaning, audits and monitoring.

A rule names a column, a test and the value that replaces it when the test holds. The test
is written so that it no longer holds once the rule has run, which makes every rule
idempotent and lets an audit require zero remaining violations after a write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listwash.functions.exprs import AS_OF, EPOCH_DATE, all_digits, date_lit, is_missing, norm_text


@dataclass(frozen=True)
class Rule:
    """Replace ``column`` by ``value`` (and each ``also`` column by its value) where ``test``.

    ``test`` sees the row as the previous rules left it; NULL tests count as false.
    """

    name: str
    column: str
    test: Column
    value: Column
    also: tuple[tuple[str, Column], ...] = field(default=())

    def hit(self) -> Column:
        return F.coalesce(self.test, F.lit(False))


def blank(name: str, column: str, test: Column) -> Rule:
    return Rule(name, column, test, F.lit(""))


def to_null(name: str, column: str, test: Column, dtype: str) -> Rule:
    return Rule(name, column, test, F.lit(None).cast(dtype))


def apply_rules(df: DataFrame, rules: Sequence[Rule], flags: bool = False, keep_before: bool = False) -> DataFrame:
    """Apply rules in order, each seeing the previous one's output.

    With ``flags`` every rule adds ``_hit_i``, its test on the row as it reached the rule;
    with ``keep_before`` it also adds ``_before_i``/``_after_i`` (the rule column as text).
    All of it is projection only: Catalyst fuses the chain into the scan's code-generated
    stage, with no shuffle.
    """
    out = df
    for i, r in enumerate(rules):
        hit = r.hit()
        updates = {r.column: F.when(hit, r.value).otherwise(F.col(r.column))}
        for c, v in r.also:
            updates[c] = F.when(hit, v).otherwise(F.col(c))
        extra = {}
        if flags:
            extra[f"_hit_{i}"] = hit
        if keep_before:
            extra[f"_before_{i}"] = F.col(r.column).cast("string")
            extra[f"_after_{i}"] = updates[r.column].cast("string")
        if extra:
            out = out.withColumns(extra)
        out = out.withColumns(updates)
    return out


def violations(df: DataFrame, rules: Sequence[Rule]) -> list[Column]:
    """Per rule, the number of rows of ``df`` on which its test holds (as aggregates)."""
    return [F.count_if(r.hit()).alias(r.name) for r in rules]


# ---------------------------------------------------------------------------------------
# Rule families. Each builds rules for the columns it is given.
# ---------------------------------------------------------------------------------------

PLACEHOLDER_PHONES = ("2147483647", "0000000000")
NULL_TOKENS = ("-", "NA", "null", "NULL")


def clear_placeholders(column: str, values: Sequence[str], name: str | None = None) -> Rule:
    """Blank exact sentinel strings (no trimming)."""
    return blank(name or f"{column}_placeholder", column, F.col(column).isin(list(values)))


def null_epoch_date(column: str, name: str | None = None) -> Rule:
    return to_null(name or f"{column}_epoch", column, F.col(column) == date_lit(EPOCH_DATE), "date")


def null_future_date(column: str, as_of: dt.date = AS_OF, name: str | None = None) -> Rule:
    return to_null(name or f"{column}_future", column, F.col(column) > date_lit(as_of), "date")


def clear_header_leak(column: str, names: Sequence[str], name: str | None = None) -> Rule:
    """Blank a header name that leaked in as a value, ignoring case and spaces."""
    test = norm_text(column).isin([n.lower() for n in names]) & (F.col(column) != "")
    return blank(name or f"{column}_header", column, test)


def clear_numeric_text(column: str, max_len: int | None = None, name: str | None = None) -> Rule:
    """Blank values that, trimmed, are only ASCII digits (at most ``max_len`` of them)."""
    return blank(name or f"{column}_digits", column, all_digits(F.trim(F.col(column)), 1, max_len))


def clear_null_tokens(column: str, tokens: Sequence[str] = NULL_TOKENS, name: str | None = None) -> Rule:
    """Blank stand-in words for unknown; matching is exact after trimming spaces."""
    return blank(name or f"{column}_token", column, F.trim(F.col(column)).isin(list(tokens)))


def clear_invalid_code(column: str, allowed: Sequence[str], name: str | None = None) -> Rule:
    """Blank non-missing values that are not exactly one of ``allowed``."""
    return blank(name or f"{column}_code", column, ~is_missing(column) & ~F.col(column).isin(list(allowed)))


def clear_invalid_format(column: str, pattern: str, name: str | None = None) -> Rule:
    """Blank non-missing values that fail ``pattern`` (tested on the value as stored)."""
    return blank(name or f"{column}_format", column, ~is_missing(column) & ~F.col(column).rlike(pattern))


def clear_misplaced(column: str, pattern: str, name: str | None = None, trim: bool = False) -> Rule:
    """Blank values that look like they belong to another field (a URL, a phone number)."""
    c = F.trim(F.col(column)) if trim else F.col(column)
    return blank(name or f"{column}_misplaced", column, c.rlike(pattern) & (F.col(column) != ""))


def clear_outlier(column: str, test: Column, dtype: str, name: str | None = None) -> Rule:
    return to_null(name or f"{column}_outlier", column, test, dtype)


def clear_bad_coordinates(lat: str = "latitude", lon: str = "longitude", lat_bounds=(0.0, 90.0), lon_bounds=(-180.0, 180.0)) -> Rule:
    """Null latitude and longitude together when either is impossible or NaN.

    A NULL coordinate with a valid partner is left alone.
    """
    bad_lat = ~F.col(lat).between(*lat_bounds) | F.isnan(lat)
    bad_lon = ~F.col(lon).between(*lon_bounds) | F.isnan(lon)
    test = F.coalesce(bad_lat, F.lit(False)) | F.coalesce(bad_lon, F.lit(False))
    null = F.lit(None).cast("double")
    return Rule("bad_coordinates", lat, test, null, also=((lon, null),))


# Formats of well-formed values, anchored at the very end (\z) so a trailing newline fails.
PHONE_FORMAT = r"^[0-9]{10}\z"
SIC_FORMAT = r"^[0-9]{4}\z"
ZIP_FORMAT = r"^[0-9]{5}\z"
HTTPS_URL_FORMAT = r"(?s)^https://.+"
EMAIL_FORMAT = r"^[^@\s]+@[^@\s]+[.][^@\s]+\z"


# ---------------------------------------------------------------------------------------
# Rule sets for the cleaning runs.
# ---------------------------------------------------------------------------------------


def business_audit_rules() -> list[Rule]:
    """The published business cleaning rules, in the order they run."""
    return [
        blank("phone_overflow", "phone_number", F.col("phone_number") == "2147483647"),
        blank("sic_format", "sic_code", ~is_missing("sic_code") & ~F.col("sic_code").rlike(SIC_FORMAT)),
        to_null(
            "revenue_outlier",
            "annual_revenue",
            (F.col("annual_revenue") > F.lit(1_000_000_000_000)) | (F.col("annual_revenue") == 1),
            "bigint",
        ),
        to_null("employee_outlier", "employee_count", F.col("employee_count") > F.lit(1_000_000), "int"),
        blank("title_url", "title_level", F.col("title_level").contains("://")),
        blank("url_format", "profile_url", ~is_missing("profile_url") & ~F.col("profile_url").startswith("https://")),
    ]


def business_cleaning_rules() -> list[Rule]:
    """The business rules plus blanking all-digit county names."""
    return business_audit_rules() + [clear_numeric_text("county_name", name="county_digits")]


def consumer_cleaning_rules(as_of: dt.date = AS_OF) -> list[Rule]:
    """The consumer rule set: sentinels, digits and tokens in text, placeholder dates, codes."""
    phone = F.col("phone_number")
    return [
        blank(
            "phone_invalid",
            "phone_number",
            phone.isin(*PLACEHOLDER_PHONES) | (~is_missing("phone_number") & (F.length(phone) != 10)),
        ),
        clear_numeric_text("first_name", name="first_name_digits"),
        clear_numeric_text("last_name", name="last_name_digits"),
        clear_null_tokens("county", name="county_token"),
        clear_numeric_text("address", max_len=4, name="address_digits"),
        clear_header_leak("address", ["address"], name="address_header"),
        clear_header_leak("city", ["city"], name="city_header"),
        null_epoch_date("date_of_birth", name="dob_epoch"),
        null_future_date("registration_date", as_of, name="registration_future"),
        clear_invalid_code("gender", ["M", "F"], name="gender_code"),
        clear_invalid_code("ownrent", ["O", "R"], name="ownrent_code"),
    ]


def enrichment_reference_rules() -> list[Rule]:
    """Keep placeholder phones, negative latitudes, header leaks and epoch dates out of joins."""
    return [
        blank("phone_placeholder", "phone_number", F.col("phone_number") == "0000000000"),
        to_null("latitude_negative", "latitude", F.col("latitude") < 0, "double"),
        blank(
            "net_worth_header",
            "net_worth_segment",
            (F.upper(F.trim(F.col("net_worth_segment"))) == "NET_WORTH") & (F.col("net_worth_segment") != ""),
        ),
        null_epoch_date("date_of_birth", name="dob_epoch"),
    ]
