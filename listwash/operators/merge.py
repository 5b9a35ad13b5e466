"""Merge delivered feed lines into a contact table by email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listwash.operators.audience import email_key, usable_phone
from listwash.operators.recovery import look_up
from listwash.session import stored

#: Columns of the merged table and the feed columns that new contacts take them from.
CONTACT_COLUMNS = {
    "record_id": "record_id", "source": "vendor", "first_name": "first_name", "last_name": "last_name",
    "email_address": "email", "phone_number": "phone", "zip5": "zip", "state": "state",
}
LATEST = ("received_at", "file_name", "line_no")


def latest_lines(feed: DataFrame) -> DataFrame:
    """The latest line of each usable email (column ``key``), in the columns of the merged table.

    Lines without a record id, and header lines, don't count. Lines that tie take the larger values.
    """
    record_id = F.lower(F.trim("record_id"))
    lines = feed.filter((record_id != "") & (record_id != "record_id")).withColumn("key", email_key("email")).filter("key is not null")
    values = [F.col(theirs).alias(ours) for ours, theirs in CONTACT_COLUMNS.items()]
    return lines.groupBy("key").agg(F.max(F.struct(*LATEST, *values, "consent")).alias("line"))


def merge_feed(contacts: DataFrame, feed: DataFrame) -> DataFrame:
    """All ``contacts``, with the phone and consent of their latest line, and a row per new email.

    ``change`` is 'updated' (the phone differs from before), 'kept' or 'added'. A line's phone is
    taken only if it is usable. Merging the same feed again updates and adds nothing.
    """
    lines = stored(latest_lines(feed), "latest_feed_lines")
    matched = look_up(contacts.select(*CONTACT_COLUMNS, email_key().alias("_email")), F.col("_email"), lines, F.lit(True))
    phone = F.when(usable_phone("line.phone_number"), F.col("line.phone_number"))
    merged = F.coalesce(phone, "phone_number")
    change = F.when(merged.eqNullSafe(F.col("phone_number")), "kept").otherwise("updated")
    known = matched.select(
        *((merged if c == "phone_number" else F.col(c)).alias(c) for c in CONTACT_COLUMNS), F.col("line.consent").alias("consent"), change.alias("change")
    )
    emails = contacts.select(email_key().alias("key")).distinct()
    new = lines.join(emails, "key", "left_anti").select(*(f"line.{c}" for c in CONTACT_COLUMNS), "line.consent", F.lit("added").alias("change"))
    return known.unionByName(new)
