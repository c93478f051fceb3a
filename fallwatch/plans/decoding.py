"""Decode the Kafka topics into typed rows, with a query for each parsing stage.

The later functions expose each intermediate stage from raw bytes to birth year. When a customer is missing
from the risk graph, use them to find the stage that dropped the record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.payload import base64_text, decode_utf8
from fallwatch.operators.changes import (
    first_encoded_member,
    explode_set_entries,
    set_name,
    with_envelope_fields,
)
from fallwatch.operators.customers import parse_customer_records, parse_first_entries
from fallwatch.operators.risk import with_risk_day
from fallwatch.schemas import (
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_ID,
    RISK_EVENT_SCHEMA,
)
from fallwatch.sources.dataset import Dataset


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's key and value as UTF-8 strings."""
    return records.withColumns(
        {name: decode_utf8(F.col(name)) for name in ("key", "value")}
    )


def risk_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse risk records into typed rows, retaining the key and payload as strings."""
    events = with_risk_day(decode_records(Dataset(spark, data_dir).risk_events))
    return events.select(*MESSAGE_ID, "key", "value", *RISK_EVENT_SCHEMA.names)


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each change record's envelope into typed columns, leaving base64 values encoded."""
    fields = [name for name in ENVELOPE_SCHEMA.names if name != "members"]
    envelopes = with_envelope_fields(
        Dataset(spark, data_dir).store_changes, fields, numbers_as_written=True
    )
    return envelopes.select(*MESSAGE_ID, *fields)


def customer_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change record's first entry as decoded text and parsed customer fields, without filtering."""
    return parse_first_entries(Dataset(spark, data_dir).store_changes).select(
        *MESSAGE_ID, "member_text", *CUSTOMER_SCHEMA.names
    )


def set_entries_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the entries of every set addition, including all entries of bulk imports."""
    return (
        explode_set_entries(Dataset(spark, data_dir).store_changes)
        .drop("msg_time")
        .distinct()
    )


def risk_payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk record's payload as a string."""
    return decode_records(Dataset(spark, data_dir).risk_events).select("value")


def risk_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk record's key as a string, with a flag for a non-null payload."""
    return decode_records(Dataset(spark, data_dir).risk_events).select(
        "key", F.col("value").isNotNull().alias("has_value")
    )


def risk_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each risk payload into its three typed fields."""
    return with_risk_day(Dataset(spark, data_dir).risk_events).select(
        *RISK_EVENT_SCHEMA.names
    )


def change_payload_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change record's payload as a string."""
    return decode_records(Dataset(spark, data_dir).store_changes).select("value")


def changes_per_store_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change records per set or other store key, grouping records without a key under null."""
    envelopes = with_envelope_fields(Dataset(spark, data_dir).store_changes, ["key"])
    return envelopes.groupBy(set_name().alias("setName")).agg(F.count("*").alias("n"))


def encoded_first_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's key and first member, both still base64-encoded."""
    envelopes = with_envelope_fields(
        Dataset(spark, data_dir).store_changes, ["key", "zSetEntries"]
    )
    return envelopes.select("key", first_encoded_member().alias("encodedCustomer"))


def decoded_first_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's key and its base64-decoded first member."""
    return encoded_first_entries(spark, data_dir).withColumn(
        "encodedCustomer", base64_text(F.col("encodedCustomer"))
    )


def first_entry_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each envelope's first member into the four customer fields."""
    return parse_first_entries(Dataset(spark, data_dir).store_changes).select(
        *CUSTOMER_SCHEMA.names
    )


def customer_birthdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birthday of each envelope's first member, where both are present."""
    return parse_customer_records(Dataset(spark, data_dir).store_changes).select(
        "email", "birthDay"
    )


def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birth year of each record on the customer side of the enrichment join."""
    return parse_customer_records(Dataset(spark, data_dir).store_changes).select(
        "email", "birthYear"
    )
