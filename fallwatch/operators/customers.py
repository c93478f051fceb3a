"""Parse customer records from the change topic and the customer set dump."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.people import birth_year
from fallwatch.operators.changes import with_first_member
from fallwatch.operators.parsing import with_json_fields
from fallwatch.operators.skew import last_per_key
from fallwatch.schemas import CUSTOMER_SCHEMA, MESSAGE_ORDER


def with_customer_fields(members: DataFrame) -> DataFrame:
    """Add the four customer fields parsed from ``member_text``. Numeric phone values keep their raw JSON text."""
    return with_json_fields(members, F.col("member_text"), CUSTOMER_SCHEMA)


def filter_complete_customers(members: DataFrame) -> DataFrame:
    """Keep parsed members with a non-null email and birthday, and add ``birthYear``."""
    complete = members.filter(
        F.col("email").isNotNull() & F.col("birthDay").isNotNull()
    )
    return complete.withColumn("birthYear", birth_year(F.col("birthDay")))


def parse_first_entries(store_changes: DataFrame) -> DataFrame:
    """Parse the first entry of each change record as a customer, without filtering by set or completeness."""
    return with_customer_fields(with_first_member(store_changes))


def parse_customer_records(store_changes: DataFrame) -> DataFrame:
    """Return change records whose first entry is a complete customer, including duplicates. Supports streaming."""
    return filter_complete_customers(parse_first_entries(store_changes))


def get_latest_customers(store_changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``email`` and the given fields from the latest record for each email."""
    records = parse_customer_records(store_changes).select(
        "email", *MESSAGE_ORDER, *fields
    )
    return last_per_key(records, ["email"], MESSAGE_ORDER).select("email", *fields)


def parse_customer_dump(customer_dump: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``email`` and the given fields from the dump, deduplicated by email.

    The dump has no timestamps, so the version with the greatest ``member_text`` is kept as a deterministic choice.
    """
    members = filter_complete_customers(with_customer_fields(customer_dump)).select(
        "email", "member_text", *fields
    )
    return last_per_key(members, ["email"], ["member_text"]).select("email", *fields)
