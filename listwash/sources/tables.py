"""Declared schemas and readers for the contact tables.

Tables are read with their declared schema, never inferred, so a vendor file with a
drifting type fails loudly at the scan instead of silently changing a column's meaning.
Parquet then prunes to the columns each query selects and pushes its filters down.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()
I, L, DB, FL, B = T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "consumer_records": _schema(
        ("record_id", S), ("source", S), ("first_name", S), ("last_name", S), ("email_address", S),
        ("phone_number", S), ("address", S), ("city", S), ("county", S), ("state", S), ("zip5", S),
        ("date_of_birth", D), ("registration_date", D), ("gender", S), ("ownrent", S), ("hhincome", I),
        ("latitude", DB), ("longitude", DB), ("donotcall", S), ("dnc", S), ("main_interest", S),
        ("sourced_at", TS), ("last_verified_at", TS), ("loaded_at", TS),
    ),
    "consumer_supplemental": _schema(
        ("record_id", S), ("email_address", S), ("first_name", S), ("last_name", S), ("address", S),
        ("state", S), ("zip5", S), ("date_of_birth", D), ("gender", S), ("ownrent", S),
        ("sourced_at", TS), ("last_verified_at", TS), ("main_interest", S), ("sub_interest", S),
    ),
    "phone_listings": _schema(
        ("listing_id", L), ("phone_number", S), ("first_name", S), ("last_name", S), ("zip5", S),
        ("state", S), ("email_address", S), ("latitude", DB), ("longitude", DB), ("hhincome", I),
        ("carrier", S), ("gender", S), ("ownrent", S), ("donotcall", S), ("dnc", S),
    ),
    "enrichment_profiles": _schema(
        ("profile_id", L), ("first_name", S), ("last_name", S), ("zip5", S), ("state", S),
        ("phone_number", S), ("net_worth_segment", S), ("credit_rating", S), ("home_owner_flag", S),
        ("date_of_birth", D), ("latitude", DB), ("longitude", DB), ("life_card_holder", S),
        ("life_pet_owner", S), ("life_golfer", S), ("life_investor", S), ("life_traveler", S),
        ("life_donor", S), ("life_gardener", S), ("life_boat_owner", S), ("life_outdoors", S),
        ("life_diy", S),
    ),
    "business_contacts": _schema(
        ("row_id", L), ("source", S), ("lookup_column", S), ("company_name", S), ("industry", S),
        ("sic_code", S), ("annual_revenue", L), ("employee_count", I), ("email_address", S),
        ("phone_number", S), ("contact_name", S), ("title_level", S), ("profile_url", S), ("zip5", S),
        ("county_name", S), ("state", S), ("mx_check", I), ("mx_provider", S), ("dnc", S),
        ("fax_number", S), ("fax_valid", I), ("dnf", I), ("latitude", DB), ("longitude", DB),
        ("loaded_at", TS),
    ),
    "verified_domains": _schema(
        ("domain", S), ("normalized_name", S), ("city", S), ("phone", S), ("mx_valid", I),
        ("confidence_score", FL), ("last_verified_at", TS),
    ),
    "vendor_feed": _schema(
        ("file_name", S), ("line_no", I), ("received_at", TS), ("extracted_at", TS), ("vendor", S),
        ("record_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S), ("zip", S),
        ("state", S), ("dob", S), ("hhincome", S), ("registration_date", S), ("consent", S),
    ),
    "state_codes": _schema(("state_code", S), ("fips_code", S), ("is_state", B)),
}

# Every contact table, in the order reports list them.
CONTACT_TABLES = [
    "consumer_records", "consumer_supplemental", "phone_listings", "phone_listings_v0",
    "enrichment_profiles", "business_contacts", "verified_domains", "vendor_feed", "state_codes",
]

# The older copy of the phone list has the current copy's columns.
SCHEMAS["phone_listings_v0"] = SCHEMAS["phone_listings"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """A short fingerprint of the files under ``path`` (names, sizes, modification times).

    Jobs that can resume key their output by it, so a rerun over unchanged input continues
    the earlier run and changed input starts afresh.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:16]
