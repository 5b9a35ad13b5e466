"""Profiling jobs: the data-quality checklist over the contact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listwash.functions.exprs import AS_OF
from listwash.operators import profile as prof
from listwash.operators.reports import union_all
from listwash.operators.running_profile import add_load, growing_profile, profile_rows, stored_loads
from listwash.plans.sqltext import missing_sql, norm_sql, pct_sql
from listwash.session import new_location
from listwash.sources.batches import committed
from listwash.sources.tables import CONTACT_TABLES, SCHEMAS, read_table

PROFILED_TABLES = ["consumer_records", "consumer_supplemental", "phone_listings", "enrichment_profiles", "business_contacts"]
EMPTY_RATE_COLUMNS = ["phone_number", "email_address", "first_name", "last_name", "address", "city", "zip5"]


def empty_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or '') in the main consumer contact columns."""
    return prof.empty_rate(read_table(spark, data_dir, "consumer_records"), EMPTY_RATE_COLUMNS)


CONSUMER_EMPTY_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count_if({missing_sql(c)})::BIGINT AS empty_rows, "
    f"{pct_sql(f'count_if({missing_sql(c)})', 'count(*)')} AS empty_pct FROM consumer_records"
    for c in EMPTY_RATE_COLUMNS
)


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer phone numbers that are present but not ten characters long."""
    return prof.length_check(read_table(spark, data_dir, "consumer_records"), "phone_number", 10)


PHONE_LENGTH_CHECK_SQL = f"""
SELECT count(*) AS total_rows, count_if(NOT {missing_sql('phone_number')})::BIGINT AS checked_rows,
       count_if(NOT {missing_sql('phone_number')} AND length(phone_number) <> 10)::BIGINT AS wrong_length_rows
FROM consumer_records"""


SIC_PATTERN = r"^[0-9]{4}\z"


def regex_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business SIC codes that are present but not exactly four ASCII digits."""
    return prof.regex_check(read_table(spark, data_dir, "business_contacts"), "sic_code", SIC_PATTERN)


SIC_FORMAT_CHECK_SQL = f"""
SELECT count_if(NOT {missing_sql('sic_code')})::BIGINT AS checked_rows,
       count_if(NOT {missing_sql('sic_code')} AND NOT regexp_full_match(sic_code, '[0-9]{{4}}'))::BIGINT AS invalid_rows
FROM business_contacts"""


def min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of coordinates and household income."""
    return prof.min_max(read_table(spark, data_dir, "consumer_records"), ["latitude", "longitude", "hhincome"])


CONSUMER_MIN_MAX_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_rows, min({c})::DOUBLE AS min_value, "
    f"max({c})::DOUBLE AS max_value FROM consumer_records"
    for c in ["latitude", "longitude", "hhincome"]
)


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with coordinates outside Earth's ranges, per table."""
    return union_all(
        [
            prof.range_check(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
            for t in ["consumer_records", "phone_listings"]
        ]
    )


COORDINATE_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
    f"count_if(coalesce(latitude NOT BETWEEN -90 AND 90, false) OR coalesce(longitude NOT BETWEEN -180 AND 180, false))::BIGINT AS out_of_range_rows FROM {t}"
    for t in ["consumer_records", "phone_listings"]
)

EPOCH_TABLES = ["consumer_records", "consumer_supplemental", "enrichment_profiles"]


def epoch_date_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth dates at the 1970-01-01 placeholder, per table."""
    return union_all(
        [
            prof.epoch_date_rate(read_table(spark, data_dir, t), "date_of_birth").select(F.lit(t).alias("table_name"), "*")
            for t in EPOCH_TABLES
        ]
    )


EPOCH_BIRTH_DATE_RATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, count_if(date_of_birth = DATE '1970-01-01')::BIGINT AS epoch_rows, "
    + pct_sql("count_if(date_of_birth = DATE '1970-01-01')", "count(*)")
    + f" AS epoch_pct FROM {t}"
    for t in EPOCH_TABLES
)


def overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-overflow sentinels in business revenue and headcount."""
    return prof.overflow_check(
        read_table(spark, data_dir, "business_contacts"),
        ["annual_revenue", "employee_count"],
        ["revenue_overflow", "employee_overflow"],
    )


BUSINESS_OVERFLOW_CHECK_SQL = """
SELECT count(*) AS total_rows,
       count_if(annual_revenue IN (2147483647, -2147483648))::BIGINT AS revenue_overflow,
       count_if(employee_count IN (2147483647, -2147483648))::BIGINT AS employee_overflow,
       count_if(coalesce(annual_revenue IN (2147483647, -2147483648), false)
             OR coalesce(employee_count IN (2147483647, -2147483648), false))::BIGINT AS overflow_rows
FROM business_contacts"""

PLACEHOLDER_CHECKS = [
    ("enrichment_profiles", "phone_number", "0000000000"),
    ("consumer_records", "phone_number", "0000000000"),
    ("business_contacts", "zip5", "00000"),
]


def placeholder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-zero phones and ZIPs, per table and column."""
    return union_all(
        [
            prof.placeholder_rate(read_table(spark, data_dir, t), c, [v]).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*"
            )
            for t, c, v in PLACEHOLDER_CHECKS
        ]
    )


PLACEHOLDER_RATE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count_if({c} = '{v}')::BIGINT AS placeholder_rows, "
    + pct_sql(f"count_if({c} = '{v}')", "count(*)")
    + f" AS placeholder_pct FROM {t}"
    for t, c, v in PLACEHOLDER_CHECKS
)

NEGATIVE_CHECKS = {
    "enrichment_profiles": ["latitude"],
    "consumer_records": ["hhincome"],
    "business_contacts": ["annual_revenue", "employee_count"],
}


def negative_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative values where they are impossible for this data."""
    return union_all(
        [
            prof.negative_check(read_table(spark, data_dir, t), cols).select(F.lit(t).alias("table_name"), "*")
            for t, cols in NEGATIVE_CHECKS.items()
        ]
    )


NEGATIVE_VALUE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count_if({c} < 0)::BIGINT AS negative_rows FROM {t}"
    for t, cols in NEGATIVE_CHECKS.items()
    for c in cols
)


def future_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer registration and birth dates after the as-of day."""
    return prof.future_date_check(
        read_table(spark, data_dir, "consumer_records"), ["registration_date", "date_of_birth"], AS_OF
    )


FUTURE_DATE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count_if({c} > DATE '2026-06-01')::BIGINT AS future_rows FROM consumer_records"
    for c in ["registration_date", "date_of_birth"]
)

HEADER_LEAK_CHECKS = {
    "consumer_records": {
        "city": ["city"],
        "address": ["address"],
        "first_name": ["first_name"],
        "last_name": ["last_name", "lastname"],
    },
    "consumer_supplemental": {"address": ["address"]},
    "enrichment_profiles": {"net_worth_segment": ["net_worth_segment", "net_worth"]},
}


def header_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column headers that leaked into the data as values."""
    return union_all(
        [
            prof.header_leak_check(read_table(spark, data_dir, t), checks).select(F.lit(t).alias("table_name"), "*")
            for t, checks in HEADER_LEAK_CHECKS.items()
        ]
    )


HEADER_LEAK_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count_if({norm_sql(c)} IN ({', '.join(repr(n) for n in names)}))::BIGINT AS leak_rows FROM {t}"
    for t, checks in HEADER_LEAK_CHECKS.items()
    for c, names in checks.items()
)

FILL_RATE_COLUMNS = {"phone_number": "phone_fill_pct", "company_name": "company_name_fill_pct", "industry": "industry_fill_pct"}


def source_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of phone, company name and industry per business vendor."""
    return prof.source_fill_rates(read_table(spark, data_dir, "business_contacts"), "source", FILL_RATE_COLUMNS)


VENDOR_FILL_RATES_SQL = (
    "SELECT source, count(*) AS total_records, "
    + ", ".join(f"{pct_sql(f'count_if(NOT {missing_sql(c)})', 'count(*)')} AS {out}" for c, out in FILL_RATE_COLUMNS.items())
    + " FROM business_contacts GROUP BY source ORDER BY total_records DESC, source"
)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole checklist on every column of every contact table, written as a table.

    The profile is written once and the re-read table is returned, so later scorecards
    read the stored profile instead of scanning the contact tables again.
    """
    frames = [
        prof.profile_table(read_table(spark, data_dir, t), AS_OF).select(F.lit(t).alias("table_name"), "*")
        for t in PROFILED_TABLES
    ]
    out = new_location(spark, "profiles")
    union_all(frames).coalesce(1).write.mode("error").parquet(out)
    return spark.read.parquet(out)


VALUE_DISTRIBUTION_COLUMNS = [("consumer_records", "state"), ("business_contacts", "industry")]


def incremental_profile_run(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Profile of business contacts after each weekly load, together with all loads before it.

    Each load is profiled from its own rows, and the result is stored under ``base``. With the
    ``base`` of an earlier run only loads that it lacks are read.
    """
    contacts = read_table(spark, data_dir, "business_contacts")
    base = base or new_location(spark, "business_contacts_profile")
    known = set(committed(spark, base, "load"))
    found = contacts.where("loaded_at IS NOT NULL").select(F.unix_micros("loaded_at").alias("load")).distinct()
    for load in sorted(r.load for r in found.collect()):
        if load not in known:
            add_load(contacts.where(F.col("loaded_at") == F.timestamp_micros(F.lit(load))), base, load)
    profiles = stored_loads(spark, base)
    if profiles is None:
        profiles = profile_rows(contacts.limit(0)).withColumn("load", F.lit(0).cast("long")).limit(0)
    columns = ["column_name", "load_rows", "load_missing", "total_rows", "total_missing", "approx_distinct", "min_value", "max_value"]
    return growing_profile(profiles).select(F.timestamp_micros("load").alias("loaded_at"), *columns)


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent states of consumers and industries of businesses."""
    return union_all(
        [
            prof.value_distribution(read_table(spark, data_dir, t), c, 10).select(F.lit(t).alias("table_name"), "*")
            for t, c in VALUE_DISTRIBUTION_COLUMNS
        ]
    )


TOP_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{t}' AS table_name,
        CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS FIRST) AS INTEGER) AS rank,
        {c} AS value, count(*) AS rows,
        {pct_sql('count(*)', f'(SELECT count(*) FROM {t})')} AS share_pct
      FROM {t} GROUP BY {c}) WHERE rank <= 10"""
    for t, c in VALUE_DISTRIBUTION_COLUMNS
)

DEAD_COLUMN_TABLES = ["consumer_records", "consumer_supplemental", "business_contacts"]


def dead_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that are wholly empty, wholly placeholder or constant."""
    return union_all(
        [prof.dead_columns(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in DEAD_COLUMN_TABLES]
    )


def freshness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer rows by time since last verification."""
    return prof.freshness_profile(read_table(spark, data_dir, "consumer_records"), "last_verified_at", AS_OF)


FRESHNESS_BANDS_SQL = f"""
WITH b AS (
  SELECT CASE
    WHEN last_verified_at IS NULL OR last_verified_at = TIMESTAMPTZ '1970-01-01 00:00:00+00'
         OR last_verified_at > TIMESTAMPTZ '2026-06-01 00:00:00+00' THEN 'unknown'
    WHEN DATE '2026-06-01' - CAST(timezone('UTC', last_verified_at) AS DATE) <= 90 THEN '0-90'
    WHEN DATE '2026-06-01' - CAST(timezone('UTC', last_verified_at) AS DATE) <= 365 THEN '91-365'
    WHEN DATE '2026-06-01' - CAST(timezone('UTC', last_verified_at) AS DATE) <= 730 THEN '366-730'
    ELSE '731+' END AS band
  FROM consumer_records)
SELECT band, count(*) AS rows, {pct_sql('count(*)', '(SELECT count(*) FROM consumer_records)')} AS pct FROM b GROUP BY band"""

ENCODING_CHECKS = [("business_contacts", "company_name"), ("consumer_records", "address")]


def encoding_artifact_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hex debris left by loaders in company names and addresses."""
    return union_all(
        [
            prof.encoding_artifact_check(read_table(spark, data_dir, t), [c]).select(F.lit(t).alias("table_name"), "*")
            for t, c in ENCODING_CHECKS
        ]
    )


HEX_DEBRIS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count_if(regexp_matches({c}, '\\\\[xX][0-9a-fA-F]{{2}}|0[xX][0-9a-fA-F]{{4}}'))::BIGINT AS artifact_rows FROM {t}"
    for t, c in ENCODING_CHECKS
)


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer state values that are not official two-letter codes."""
    return prof.domain_check(
        read_table(spark, data_dir, "consumer_records"), "state", read_table(spark, data_dir, "state_codes"), "state_code"
    )


STATES_OUTSIDE_CODE_LIST_SQL = """
SELECT state AS value, count(*) AS rows FROM consumer_records
WHERE state IS NOT NULL AND state <> '' AND state NOT IN (SELECT state_code FROM state_codes)
GROUP BY state"""


def issue_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings rolled up across the contact tables."""
    return prof.issue_scorecard({t: read_table(spark, data_dir, t) for t in PROFILED_TABLES})


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of every consumer column."""
    df = read_table(spark, data_dir, "consumer_records")
    return prof.approx_distinct_counts(df, df.columns)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every contact table, the grand total and empty tables."""
    return prof.table_inventory({t: read_table(spark, data_dir, t) for t in CONTACT_TABLES})


TABLE_INVENTORY_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in CONTACT_TABLES)
    + ") SELECT table_name, rows, rows = 0 AS is_empty FROM c "
    "UNION ALL SELECT 'ALL', sum(rows)::BIGINT, sum(rows) = 0 FROM c"
)

HOT_VALUE_COLUMNS = [
    (t, c)
    for t in ["consumer_records", "phone_listings", "enrichment_profiles", "business_contacts"]
    for c in ["phone_number", "zip5"]
] + [("consumer_records", "email_address")]


def hot_join_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding at least 1% of a join column, which would explode a join on it."""
    frames = []
    for t in ["consumer_records", "phone_listings", "enrichment_profiles", "business_contacts"]:
        cols = [c for tt, c in HOT_VALUE_COLUMNS if tt == t]
        frames.append(prof.hot_values(read_table(spark, data_dir, t), cols, 0.01).select(F.lit(t).alias("table_name"), "*"))
    return union_all(frames)


HOT_JOIN_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows,
        {pct_sql('count(*)', f'(SELECT count(*) FROM {t})')} AS share_pct
      FROM {t} GROUP BY {c} HAVING count(*) * 100 >= (SELECT count(*) FROM {t})"""
    for t, c in HOT_VALUE_COLUMNS
)


def vendor_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer vendor: rows and the rate of each scorecard issue.

    Shows which list vendor brings which defect, to steer purchasing and cleaning.
    """
    return prof.issue_rates_by(read_table(spark, data_dir, "consumer_records"), "source")


VENDOR_ISSUE_RATES_SQL = " UNION ALL ".join(
    f"SELECT source, '{issue}' AS issue, count(*) AS total_rows, count_if(coalesce({pred}, false))::BIGINT AS rows_affected, "
    + pct_sql(f"count_if(coalesce({pred}, false))", "count(*)")
    + " AS rate FROM consumer_records GROUP BY source"
    for issue, pred in [
        ("phone_missing", "phone_number IS NULL OR phone_number = ''"),
        ("phone_placeholder", "phone_number IN ('0000000000', '2147483647')"),
        ("dob_epoch", "date_of_birth = DATE '1970-01-01'"),
        ("zip_placeholder", "zip5 = '00000'"),
        ("coordinates_invalid", "coalesce(latitude NOT BETWEEN -90 AND 90, false) OR coalesce(longitude NOT BETWEEN -180 AND 180, false)"),
    ]
)


_SCORECARD_PREDICATES = {
    "phone_missing": ("phone_number", "phone_number IS NULL OR phone_number = ''"),
    "phone_placeholder": ("phone_number", "phone_number IN ('0000000000', '2147483647')"),
    "dob_epoch": ("date_of_birth", "date_of_birth = DATE '1970-01-01'"),
    "zip_placeholder": ("zip5", "zip5 = '00000'"),
    "coordinates_invalid": (
        "latitude",
        "coalesce(latitude NOT BETWEEN -90 AND 90, false) OR coalesce(longitude NOT BETWEEN -180 AND 180, false)",
    ),
}
_TABLE_COLUMNS = {
    "consumer_records": {"phone_number", "date_of_birth", "zip5", "latitude"},
    "consumer_supplemental": {"date_of_birth", "zip5"},
    "phone_listings": {"phone_number", "zip5", "latitude"},
    "enrichment_profiles": {"phone_number", "date_of_birth", "zip5", "latitude"},
    "business_contacts": {"phone_number", "zip5", "latitude"},
}
ISSUE_SCORECARD_SQL = (
    "WITH f AS ("
    + " UNION ALL ".join(
        f"SELECT '{issue}' AS issue, count_if({pred}) AS x, count(*) AS n FROM {t}"
        for issue, (needs, pred) in _SCORECARD_PREDICATES.items()
        for t, cols in _TABLE_COLUMNS.items()
        if needs in cols
    )
    + ") SELECT issue, count(*)::INTEGER AS tables_checked, count_if(x > 0)::INTEGER AS tables_affected, "
    "sum(x)::BIGINT AS rows_affected, min(" + pct_sql("x", "n") + ") AS min_pct, max(" + pct_sql("x", "n") + ") AS max_pct "
    "FROM f GROUP BY issue"
)


def _sql_checks(table: str, column: str, dtype: T.DataType) -> list[tuple[str, str]]:
    checks = [("rows", "count(*)")]
    if isinstance(dtype, T.StringType):
        checks += [
            ("missing", f"count_if({column} IS NULL OR {column} = '')"),
            ("header_leak", f"count_if(lower(trim({column}, ' ')) = '{column.lower()}')"),
            ("all_zero", f"count_if(regexp_full_match({column}, '0+'))"),
        ]
    else:
        checks.append(("missing", f"count_if({column} IS NULL)"))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType)):
        checks += [
            ("min", f"min({column})"),
            ("max", f"max({column})"),
            ("negative", f"count_if({column} < 0)"),
            ("int_overflow", f"count_if({column} IN (2147483647, -2147483648))"),
        ]
    if isinstance(dtype, T.DateType):
        checks += [
            ("epoch", f"count_if({column} = DATE '1970-01-01')"),
            ("future", f"count_if({column} > DATE '2026-06-01')"),
        ]
    if isinstance(dtype, T.TimestampType):
        checks += [
            ("epoch", f"count_if({column} = TIMESTAMPTZ '1970-01-01 00:00:00+00')"),
            ("future", f"count_if({column} > TIMESTAMPTZ '2026-06-01 00:00:00+00')"),
        ]
    return checks


CHECK_COL = '"check"'


def _profile_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{check}' AS {CHECK_COL}, ({expr})::DOUBLE AS value FROM {t}"
        for t in PROFILED_TABLES
        for f in SCHEMAS[t].fields
        for check, expr in _sql_checks(t, f.name, f.dataType)
    )


FULL_PROFILE_SQL = _profile_sql()


def _dead_sql() -> str:
    parts = []
    for t in DEAD_COLUMN_TABLES:
        for f in SCHEMAS[t].fields:
            c, dtype = f.name, f.dataType
            missing = f"({c} IS NULL OR {c} = '')" if isinstance(dtype, T.StringType) else f"({c} IS NULL)"
            if isinstance(dtype, T.StringType):
                ph = f"{c} IN ('0000000000', '00000')"
            elif isinstance(dtype, T.DateType):
                ph = f"{c} = DATE '1970-01-01'"
            elif isinstance(dtype, T.TimestampType):
                ph = f"{c} = TIMESTAMPTZ '1970-01-01 00:00:00+00'"
            elif isinstance(dtype, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType)):
                ph = f"{c} = 2147483647"
            else:
                ph = "false"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CASE "
                f"WHEN count_if({missing}) = count(*) THEN 'empty' "
                f"WHEN count_if({missing} OR coalesce({ph}, false)) = count(*) AND count_if({ph}) > 0 THEN 'placeholder' "
                f"WHEN count({c}) = count(*) AND count(DISTINCT {c}) = 1 THEN 'constant' END AS reason FROM {t}"
            )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE reason IS NOT NULL"


DEAD_COLUMNS_SQL = _dead_sql()


def vendor_load_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business vendor and weekly load: rows and the rate of each scorecard issue.

    Loads are told apart by their load time, so a vendor whose newer files carry more
    placeholder phones or ZIPs stands out against its own earlier loads.
    """
    return prof.issue_rates_by(read_table(spark, data_dir, "business_contacts"), ["source", "loaded_at"])


VENDOR_LOAD_ISSUE_RATES_SQL = " UNION ALL ".join(
    f"SELECT source, loaded_at, '{issue}' AS issue, count(*) AS total_rows, count_if(coalesce({pred}, false))::BIGINT AS rows_affected, "
    + pct_sql(f"count_if(coalesce({pred}, false))", "count(*)")
    + " AS rate FROM business_contacts GROUP BY source, loaded_at"
    for issue, (needs, pred) in _SCORECARD_PREDICATES.items()
    if needs in _TABLE_COLUMNS["business_contacts"]
)
