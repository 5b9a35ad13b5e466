"""Person-level jobs over identity clusters of the consumer tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listwash.functions.exprs import all_digits, norm_text
from listwash.functions.rules import NULL_TOKENS, PLACEHOLDER_PHONES
from listwash.operators import audience as A
from listwash.operators import persons as P
from listwash.plans.duplicates import identity_clusters
from listwash.sources.tables import read_table


def usable_phone() -> Column:
    phone = F.col("phone_number")
    return F.coalesce(all_digits(phone, 10, 10) & ~phone.isin(*PLACEHOLDER_PHONES), F.lit(False))


def usable_name(column: str) -> Column:
    """The trimmed name, unless it is a number, a stand-in for NULL or the column's own header."""
    name = F.trim(F.col(column))
    stand_ins = {t.lower() for t in NULL_TOKENS} | {column}
    return F.when(~all_digits(name) & ~F.lower(name).isin(*sorted(stand_ins)), name)


def suppression_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with both a contactable and a suppressed phone record.

    One suppressed record should suppress the person, so every listed cluster needs its
    contactable records suppressed before a phone campaign.
    """
    clusters = identity_clusters(spark, data_dir)
    records = read_table(spark, data_dir, "consumer_records").filter(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    return P.suppression_conflicts(records, clusters, A.phone_compliant(), usable_phone())


def cluster_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden consumer record per person: the freshest usable value of each field."""
    clusters = identity_clusters(spark, data_dir)
    more = read_table(spark, data_dir, "consumer_supplemental")
    records = read_table(spark, data_dir, "consumer_records").unionByName(more, allowMissingColumns=True)
    email = norm_text("email_address")
    fields = {
        "first_name": usable_name("first_name"),
        "last_name": usable_name("last_name"),
        "email": F.when(~email.isin("none") & email.contains("@"), email),
        "phone_number": F.when(usable_phone(), F.col("phone_number")),
        "state": F.when(F.col("state").rlike(r"^[A-Z]{2}\z"), F.col("state")),
        "zip5": F.when(all_digits("zip5", 5, 5) & (F.col("zip5") != "00000"), F.col("zip5")),
    }
    return P.golden_records(records, clusters, fields, "last_verified_at")
