"""Explicit schemas for the input tables and JSON payloads. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, BooleanType, FloatType, StringType, StructType

RECORD_SCHEMA = (
    "key binary, value binary, topic string, "
    "msg_partition int, msg_offset bigint, msg_time timestamp, msg_time_type int"
)
CUSTOMER_DUMP_SCHEMA = "member_text string, set_score double"
STEP_TEST_SCHEMA = (
    "test_id bigint, customer string, assessor_id bigint, started_at timestamp, stopped_at timestamp, "
    "step_ms array<int>, uploaded_at timestamp"
)
FALL_FOLLOWUP_SCHEMA = (
    "followup_id bigint, customer string, period_start date, fell boolean"
)
ADDRESS_PAIR_SCHEMA = "email_a string, email_b string"
OUTGOING_MESSAGE_SCHEMA = "key string, value string"

# Within a topic, rows with the same MESSAGE_ID are duplicates of one message.
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", "msg_partition", "msg_offset")
MESSAGE_POSITION_SCHEMA = "msg_time timestamp, msg_partition int, msg_offset bigint"

# Payload schemas. Field names match those written by the producers.
RISK_EVENT_SCHEMA = (
    StructType()
    .add("customer", StringType())
    .add("score", FloatType())
    .add("riskDate", StringType())
)

SET_ENTRY_SCHEMA = StructType().add("element", StringType()).add("score", StringType())

# The connector duplicates the entry list as "zsetEntries". Declaring it too would make both fields ambiguous.
ENVELOPE_SCHEMA = (
    StructType()
    .add("key", StringType())
    .add("value", StringType())
    .add("expiredType", StringType())
    .add("expiredValue", StringType())
    .add("existType", StringType())
    .add("ch", BooleanType())
    .add("incr", BooleanType())
    .add("zSetEntries", ArrayType(SET_ENTRY_SCHEMA))
    .add("members", ArrayType(StringType()))
)

CUSTOMER_SCHEMA = (
    StructType()
    .add("customerName", StringType())
    .add("email", StringType())
    .add("phone", StringType())
    .add("birthDay", StringType())
)

# The score is read as a string because it is published both as a number and as a string.
PUBLISHED_SCORE_SCHEMA = (
    StructType()
    .add("customer", StringType())
    .add("score", StringType())
    .add("email", StringType())
    .add("birthYear", StringType())
)


def prune_schema(schema: StructType, field_names: Iterable[str]) -> StructType:
    """Return a payload schema with only the given fields, so the parser can skip the rest."""
    return StructType([schema[name] for name in field_names])
