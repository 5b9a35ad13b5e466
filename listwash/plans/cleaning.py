"""Cleaning jobs: blank or null bad values, delete bad rows, audited cleaning runs."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.functions import rules as R
from listwash.functions.exprs import AS_OF, all_digits
from listwash.operators import clean
from listwash.operators.enrich import with_join_key
from listwash.operators.reports import union_all
from listwash.session import new_location
from listwash.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)

CONSUMER_COLUMNS = [f.name for f in SCHEMAS["consumer_records"].fields]
SUPPLEMENTAL_COLUMNS = [f.name for f in SCHEMAS["consumer_supplemental"].fields]


def _replace(columns: list[str], **exprs: str) -> str:
    """SELECT list with some columns replaced by expressions (reference SQL helper)."""
    return ", ".join(f"{exprs[c]} AS {c}" if c in exprs else c for c in columns)


def clear_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank the overflow and all-zero phone sentinels in business and enrichment tables."""
    rule = R.clear_placeholders("phone_number", R.PLACEHOLDER_PHONES)
    frames = []
    for table, key in [("business_contacts", "row_id"), ("enrichment_profiles", "profile_id")]:
        df = R.apply_rules(read_table(spark, data_dir, table).select(key, "phone_number"), [rule])
        frames.append(df.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), "phone_number"))
    return union_all(frames)


CLEARED_SENTINEL_PHONES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS id, "
    "CASE WHEN phone_number IN ('2147483647', '0000000000') THEN '' ELSE phone_number END AS phone_number "
    f"FROM {t}"
    for t, k in [("business_contacts", "row_id"), ("enrichment_profiles", "profile_id")]
)


def null_epoch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplemental consumers with the 1970-01-01 birth date placeholder set to NULL."""
    return R.apply_rules(read_table(spark, data_dir, "consumer_supplemental"), [R.null_epoch_date("date_of_birth")])


SUPPLEMENTAL_WITHOUT_EPOCH_DOB_SQL = "SELECT " + _replace(
    SUPPLEMENTAL_COLUMNS, date_of_birth="CASE WHEN date_of_birth = DATE '1970-01-01' THEN NULL ELSE date_of_birth END"
) + " FROM consumer_supplemental"

HEADER_COLUMNS = {"city": "city", "address": "address", "first_name": "first_name", "last_name": "last_name"}


def clear_header_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers with leaked header names blanked, layout columns included."""
    rules = [R.clear_header_leak(c, [h]) for c, h in HEADER_COLUMNS.items()]
    return R.apply_rules(read_table(spark, data_dir, "consumer_records"), rules)


CONSUMERS_WITHOUT_HEADER_LEAKS_SQL = "SELECT " + _replace(
    CONSUMER_COLUMNS,
    **{c: f"CASE WHEN lower(trim({c}, ' ')) = '{h}' THEN '' ELSE {c} END" for c, h in HEADER_COLUMNS.items()},
) + " FROM consumer_records"


def supplemental_deletion(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Supplemental consumers without rows of invalid gender or a leaked address header, and the report.

    Both are written: the rows as a new version of the table, the report beside them.
    """
    base = new_location(spark, "consumer_supplemental_deleted")
    df = read_table(spark, data_dir, "consumer_supplemental")
    kept, report = clean.delete_rows(spark, df, clean.invalid_demographics(), posixpath.join(base, "rows"))
    report.write.parquet(posixpath.join(base, "report"))
    log.info("deleted rows of consumer_supplemental: %s", report.first())
    return kept, report


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplemental consumers without rows of invalid gender or a leaked address header."""
    return supplemental_deletion(spark, data_dir)[0]


SUPPLEMENTAL_AFTER_DELETES_SQL = """
SELECT * FROM consumer_supplemental
WHERE NOT coalesce((gender IS NOT NULL AND gender <> '' AND gender NOT IN ('M', 'F'))
                   OR lower(trim(address, ' ')) = 'address', false)"""


def clean_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business cleaning rules applied in one write, with the per-rule audit report."""
    df = read_table(spark, data_dir, "business_contacts")
    _, report = clean.clean_with_audit(spark, df, R.business_audit_rules(), new_location(spark, "business_contacts"))
    return report


def dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of the business cleaning rules: counts and the three smallest changed rows."""
    return clean.dry_run(read_table(spark, data_dir, "business_contacts"), R.business_audit_rules(), "row_id", 3)


FORMAT_RULES = {
    "phone_number": R.PHONE_FORMAT,
    "sic_code": R.SIC_FORMAT,
    "zip5": R.ZIP_FORMAT,
    "profile_url": R.HTTPS_URL_FORMAT,
    "email_address": R.EMAIL_FORMAT,
}


def clear_invalid_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business phones, SIC codes, ZIPs, profile URLs and emails blanked when malformed."""
    rules = [R.clear_invalid_format(c, p) for c, p in FORMAT_RULES.items()]
    df = read_table(spark, data_dir, "business_contacts").select("row_id", *FORMAT_RULES)
    return R.apply_rules(df, rules)


_FORMAT_SQL = {
    "phone_number": "regexp_full_match(phone_number, '[0-9]{10}')",
    "sic_code": "regexp_full_match(sic_code, '[0-9]{4}')",
    "zip5": "regexp_full_match(zip5, '[0-9]{5}')",
    "profile_url": "regexp_full_match(profile_url, 'https://.+', 's')",
    "email_address": "regexp_full_match(email_address, '[^@\\s]+@[^@\\s]+[.][^@\\s]+')",
}
BUSINESS_FORMATS_CLEARED_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} = '' OR {t} THEN {c} ELSE '' END AS {c}" for c, t in _FORMAT_SQL.items()
) + " FROM business_contacts"


def clear_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers with all-digit names and counties, and short all-digit addresses, blanked."""
    rules = [R.clear_numeric_text(c) for c in ["first_name", "last_name", "county"]]
    rules.append(R.clear_numeric_text("address", max_len=4))
    return R.apply_rules(read_table(spark, data_dir, "consumer_records"), rules)


CONSUMERS_WITHOUT_NUMERIC_TEXT_SQL = "SELECT " + _replace(
    CONSUMER_COLUMNS,
    **{c: f"CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]+') THEN '' ELSE {c} END" for c in ["first_name", "last_name", "county"]},
    address="CASE WHEN regexp_full_match(trim(address, ' '), '[0-9]{1,4}') THEN '' ELSE address END",
) + " FROM consumer_records"

TOKEN_COLUMNS = ["county", "first_name", "last_name", "address", "city"]


def clear_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers with stand-in words for unknown ('-', 'NA', 'null', 'NULL') blanked."""
    return R.apply_rules(read_table(spark, data_dir, "consumer_records"), [R.clear_null_tokens(c) for c in TOKEN_COLUMNS])


CONSUMERS_WITHOUT_NULL_TOKENS_SQL = "SELECT " + _replace(
    CONSUMER_COLUMNS,
    **{c: f"CASE WHEN trim({c}, ' ') IN ('-', 'NA', 'null', 'NULL') THEN '' ELSE {c} END" for c in TOKEN_COLUMNS},
) + " FROM consumer_records"


def clear_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers with registration and birth dates after the as-of day set to NULL."""
    rules = [R.null_future_date("registration_date", AS_OF), R.null_future_date("date_of_birth", AS_OF)]
    return R.apply_rules(read_table(spark, data_dir, "consumer_records"), rules)


CONSUMERS_WITHOUT_FUTURE_DATES_SQL = "SELECT " + _replace(
    CONSUMER_COLUMNS,
    **{c: f"CASE WHEN {c} > DATE '2026-06-01' THEN NULL ELSE {c} END" for c in ["registration_date", "date_of_birth"]},
) + " FROM consumer_records"


def clear_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplemental consumers with gender other than M/F and own/rent other than O/R blanked."""
    rules = [R.clear_invalid_code("gender", ["M", "F"]), R.clear_invalid_code("ownrent", ["O", "R"])]
    return R.apply_rules(read_table(spark, data_dir, "consumer_supplemental"), rules)


SUPPLEMENTAL_CODES_CLEARED_SQL = "SELECT " + _replace(
    SUPPLEMENTAL_COLUMNS,
    gender="CASE WHEN gender IS NULL OR gender IN ('M', 'F') THEN gender ELSE '' END",
    ownrent="CASE WHEN ownrent IS NULL OR ownrent IN ('O', 'R') THEN ownrent ELSE '' END",
) + " FROM consumer_supplemental"


def clear_numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible business revenue and headcount cleared; overflow phone-list income set to 0."""
    biz = R.apply_rules(
        read_table(spark, data_dir, "business_contacts").select("row_id", "annual_revenue", "employee_count"),
        R.business_audit_rules()[2:4],
    )
    phones = R.apply_rules(
        read_table(spark, data_dir, "phone_listings").select("listing_id", "hhincome"),
        [R.Rule("income_overflow", "hhincome", F.col("hhincome") == F.lit(2147483647), F.lit(0))],
    )
    return biz.select(
        F.lit("business_contacts").alias("table_name"),
        F.col("row_id").alias("id"),
        F.col("annual_revenue").cast("long"),
        F.col("employee_count").cast("long"),
        F.lit(None).cast("long").alias("hhincome"),
    ).unionByName(
        phones.select(
            F.lit("phone_listings").alias("table_name"),
            F.col("listing_id").alias("id"),
            F.lit(None).cast("long").alias("annual_revenue"),
            F.lit(None).cast("long").alias("employee_count"),
            F.col("hhincome").cast("long"),
        )
    )


NUMERIC_OUTLIERS_CLEARED_SQL = """
SELECT 'business_contacts' AS table_name, row_id AS id,
  CASE WHEN annual_revenue > 1000000000000 OR annual_revenue = 1 THEN NULL ELSE annual_revenue END::BIGINT AS annual_revenue,
  CASE WHEN employee_count > 1000000 THEN NULL ELSE employee_count END::BIGINT AS employee_count,
  NULL::BIGINT AS hhincome
FROM business_contacts
UNION ALL
SELECT 'phone_listings', listing_id, NULL::BIGINT, NULL::BIGINT,
  CASE WHEN hhincome = 2147483647 THEN 0 ELSE hhincome END::BIGINT
FROM phone_listings"""


def clear_misplaced_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs as seniority and phone numbers as names or addresses blanked."""
    title = F.col("title_level")
    biz_rules = [
        R.blank("title_url", "title_level", title.contains("://") | F.lower(title).startswith("www.")),
        R.blank("contact_phone", "contact_name", all_digits(F.trim(F.col("contact_name")), 10, 10)),
    ]
    biz = R.apply_rules(read_table(spark, data_dir, "business_contacts").select("row_id", "title_level", "contact_name"), biz_rules)
    cons = R.apply_rules(
        read_table(spark, data_dir, "consumer_records").select("record_id", "address"),
        [R.blank("address_phone", "address", all_digits(F.trim(F.col("address")), 10, 10))],
    )
    return (
        biz.select(
            F.lit("business_contacts").alias("table_name"),
            F.col("row_id").cast("string").alias("row_ref"),
            F.inline(
                F.array(
                    F.struct(F.lit("title_level").alias("value_column"), F.col("title_level").alias("value")),
                    F.struct(F.lit("contact_name").alias("value_column"), F.col("contact_name").alias("value")),
                )
            ),
        ).unionByName(
            cons.select(
                F.lit("consumer_records").alias("table_name"),
                F.col("record_id").alias("row_ref"),
                F.lit("address").alias("value_column"),
                F.col("address").alias("value"),
            )
        )
    )


MISPLACED_VALUES_CLEARED_SQL = """
SELECT 'business_contacts' AS table_name, CAST(row_id AS VARCHAR) AS row_ref, 'title_level' AS value_column,
  CASE WHEN contains(title_level, '://') OR starts_with(lower(title_level), 'www.') THEN '' ELSE title_level END AS value
FROM business_contacts
UNION ALL
SELECT 'business_contacts', CAST(row_id AS VARCHAR), 'contact_name',
  CASE WHEN regexp_full_match(trim(contact_name, ' '), '[0-9]{10}') THEN '' ELSE contact_name END
FROM business_contacts
UNION ALL
SELECT 'consumer_records', record_id, 'address',
  CASE WHEN regexp_full_match(trim(address, ' '), '[0-9]{10}') THEN '' ELSE address END
FROM consumer_records"""


def clear_bad_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers with impossible coordinate pairs nulled together."""
    return R.apply_rules(read_table(spark, data_dir, "consumer_records"), [R.clear_bad_coordinates()])


_BAD_PAIR = (
    "(coalesce(latitude NOT BETWEEN 0 AND 90 OR isnan(latitude), false) "
    "OR coalesce(longitude NOT BETWEEN -180 AND 180 OR isnan(longitude), false))"
)
CONSUMERS_WITH_VALID_COORDINATES_SQL = "SELECT " + _replace(
    CONSUMER_COLUMNS,
    latitude=f"CASE WHEN {_BAD_PAIR} THEN NULL ELSE latitude END",
    longitude=f"CASE WHEN {_BAD_PAIR} THEN NULL ELSE longitude END",
) + " FROM consumer_records"


def standardize_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender, own/rent and birth date of both consumer tables in one coding."""
    frames = []
    for table in ["consumer_records", "consumer_supplemental"]:
        df = read_table(spark, data_dir, table).select("record_id", "gender", "ownrent", "date_of_birth")
        frames.append(clean.standardize_demographics(df, AS_OF).select(F.lit(table).alias("origin"), "*"))
    return union_all(frames)


STANDARD_DEMOGRAPHICS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS origin, record_id,
      CASE lower(trim(gender, ' ')) WHEN 'm' THEN 'M' WHEN 'male' THEN 'M' WHEN 'f' THEN 'F' WHEN 'female' THEN 'F' END AS gender,
      CASE lower(trim(ownrent, ' ')) WHEN 'o' THEN 'O' WHEN 'own' THEN 'O' WHEN 'r' THEN 'R' WHEN 'rent' THEN 'R' END AS ownrent,
      CASE WHEN date_of_birth = DATE '1970-01-01' OR date_of_birth > DATE '2026-06-01' THEN NULL ELSE date_of_birth END AS date_of_birth
    FROM {t}"""
    for t in ["consumer_records", "consumer_supplemental"]
)


def normalize_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw consumer states mapped to two-letter codes, numeric codes included."""
    df = read_table(spark, data_dir, "consumer_records").select("record_id", F.col("state").alias("state_raw"))
    codes = read_table(spark, data_dir, "state_codes")
    return clean.normalize_codes(df, "state_raw", codes, "state_code", "fips_code", "state_code")


STATE_CODES_NORMALIZED_SQL = """
SELECT c.record_id, c.state AS state_raw, coalesce(d.state_code, f.state_code) AS state_code
FROM consumer_records c
LEFT JOIN state_codes d ON upper(trim(c.state, ' ')) = d.state_code
LEFT JOIN state_codes f ON upper(trim(c.state, ' ')) = f.fips_code"""


def _cleaning_run(spark: SparkSession, data_dir: str, table: str, rules: list[R.Rule]) -> DataFrame:
    df = read_table(spark, data_dir, table)
    written, _ = clean.clean_with_audit(spark, df, rules, new_location(spark, table))
    return written


def consumer_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """consumer_records cleaned with the consumer rules, validated and written as a new version."""
    return _cleaning_run(spark, data_dir, "consumer_records", R.consumer_cleaning_rules(AS_OF))


CONSUMERS_CLEANED_SQL = "SELECT " + _replace(
    CONSUMER_COLUMNS,
    phone_number="CASE WHEN phone_number IN ('0000000000', '2147483647') OR (phone_number <> '' AND length(phone_number) <> 10) THEN '' ELSE phone_number END",
    first_name="CASE WHEN regexp_full_match(trim(first_name, ' '), '[0-9]+') THEN '' ELSE first_name END",
    last_name="CASE WHEN regexp_full_match(trim(last_name, ' '), '[0-9]+') THEN '' ELSE last_name END",
    county="CASE WHEN trim(county, ' ') IN ('-', 'NA', 'null', 'NULL') THEN '' ELSE county END",
    address="CASE WHEN regexp_full_match(trim(address, ' '), '[0-9]{1,4}') OR lower(trim(address, ' ')) = 'address' THEN '' ELSE address END",
    city="CASE WHEN lower(trim(city, ' ')) = 'city' THEN '' ELSE city END",
    date_of_birth="CASE WHEN date_of_birth = DATE '1970-01-01' THEN NULL ELSE date_of_birth END",
    registration_date="CASE WHEN registration_date > DATE '2026-06-01' THEN NULL ELSE registration_date END",
    gender="CASE WHEN gender IS NULL OR gender IN ('M', 'F') THEN gender ELSE '' END",
    ownrent="CASE WHEN ownrent IS NULL OR ownrent IN ('O', 'R') THEN ownrent ELSE '' END",
) + " FROM consumer_records"


def business_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """business_contacts cleaned with the business rules, validated and written as a new version."""
    return _cleaning_run(spark, data_dir, "business_contacts", R.business_cleaning_rules())


BUSINESS_COLUMNS = [f.name for f in SCHEMAS["business_contacts"].fields]
BUSINESS_CLEANED_SQL = "SELECT " + _replace(
    BUSINESS_COLUMNS,
    phone_number="CASE WHEN phone_number = '2147483647' THEN '' ELSE phone_number END",
    sic_code="CASE WHEN sic_code <> '' AND NOT regexp_full_match(sic_code, '[0-9]{4}') THEN '' ELSE sic_code END",
    annual_revenue="CASE WHEN annual_revenue > 1000000000000 OR annual_revenue = 1 THEN NULL ELSE annual_revenue END",
    employee_count="CASE WHEN employee_count > 1000000 THEN NULL ELSE employee_count END",
    title_level="CASE WHEN contains(title_level, '://') THEN '' ELSE title_level END",
    profile_url="CASE WHEN profile_url <> '' AND NOT starts_with(profile_url, 'https://') THEN '' ELSE profile_url END",
    county_name="CASE WHEN regexp_full_match(trim(county_name, ' '), '[0-9]+') THEN '' ELSE county_name END",
) + " FROM business_contacts"


def enrichment_reference_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment reference cleaned so placeholders cannot feed joins or segments."""
    return _cleaning_run(spark, data_dir, "enrichment_profiles", R.enrichment_reference_rules())


ENRICHMENT_COLUMNS = [f.name for f in SCHEMAS["enrichment_profiles"].fields]
ENRICHMENT_REFERENCE_CLEANED_SQL = "SELECT " + _replace(
    ENRICHMENT_COLUMNS,
    phone_number="CASE WHEN phone_number = '0000000000' THEN '' ELSE phone_number END",
    latitude="CASE WHEN latitude < 0 THEN NULL ELSE latitude END",
    net_worth_segment="CASE WHEN upper(trim(net_worth_segment, ' ')) = 'NET_WORTH' THEN '' ELSE net_worth_segment END",
    date_of_birth="CASE WHEN date_of_birth = DATE '1970-01-01' THEN NULL ELSE date_of_birth END",
) + " FROM enrichment_profiles"


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned consumer table rebuilt with fresh join keys, laid out by state and key.

    The new version is written beside the old one and validated (every rule finds nothing,
    same row count) before it is returned; the old version is never touched.
    """
    return clean.rebuild_table(
        spark,
        read_table(spark, data_dir, "consumer_records"),
        R.consumer_cleaning_rules(AS_OF),
        new_location(spark, "consumer_records_rebuilt"),
        ["state", "join_key"],
        derive=lambda df: with_join_key(df, "first_name", "last_name", "zip5"),
    )


LAYOUT_COLUMNS = ["state", "city", "first_name", "last_name", "zip5"]


def layout_impact_rules() -> list[R.Rule]:
    return [
        R.clear_header_leak("city", ["city"], name="city_header"),
        R.clear_null_tokens("county", name="county_token"),
        R.null_epoch_date("date_of_birth", name="dob_epoch"),
        R.clear_numeric_text("first_name", name="name_digits"),
        R.blank("phone_placeholder", "phone_number", F.col("phone_number") == "0000000000"),
        R.blank("zip_placeholder", "zip5", F.col("zip5") == "00000"),
    ]


def layout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer rule: rows changed and whether it touches a layout column."""
    return clean.layout_impact(read_table(spark, data_dir, "consumer_records"), layout_impact_rules(), LAYOUT_COLUMNS)


LAYOUT_IMPACT_SQL = """
SELECT 'city_header' AS rule, 'city' AS column_name, count_if(lower(trim(city, ' ')) = 'city')::BIGINT AS affected_rows, true AS in_layout FROM consumer_records
UNION ALL SELECT 'county_token', 'county', count_if(trim(county, ' ') IN ('-', 'NA', 'null', 'NULL'))::BIGINT, false FROM consumer_records
UNION ALL SELECT 'dob_epoch', 'date_of_birth', count_if(date_of_birth = DATE '1970-01-01')::BIGINT, false FROM consumer_records
UNION ALL SELECT 'name_digits', 'first_name', count_if(regexp_full_match(trim(first_name, ' '), '[0-9]+'))::BIGINT, true FROM consumer_records
UNION ALL SELECT 'phone_placeholder', 'phone_number', count_if(phone_number = '0000000000')::BIGINT, false FROM consumer_records
UNION ALL SELECT 'zip_placeholder', 'zip5', count_if(zip5 = '00000')::BIGINT, true FROM consumer_records"""
