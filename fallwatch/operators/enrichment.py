"""Enrich scores with customer data and convert them to and from published messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.payload import decode_utf8
from fallwatch.functions.scores import format_score
from fallwatch.operators.customers import get_latest_customers, parse_customer_records
from fallwatch.operators.ordered import running_max, with_window_measures
from fallwatch.operators.parsing import with_json_fields
from fallwatch.operators.risk import READING_ORDER
from fallwatch.operators.skew import salted_join
from fallwatch.schemas import MESSAGE_ID, MESSAGE_ORDER, PUBLISHED_SCORE_SCHEMA

ENRICHED_COLUMNS = ("customer", "score", "email", "birthYear")
ENRICHED_SCHEMA = "customer string, score float, email string, birthYear string"


def join_customer_records(events: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Add ``email`` and ``birthYear`` to parsed risk events, one row per customer record with an exact email match."""
    records = parse_customer_records(store_changes).select(
        F.col("email").alias("customer"), "birthYear"
    )
    return salted_join(events, records, ["customer"], MESSAGE_ID).withColumn(
        "email", F.col("customer")
    )


def join_latest_record(
    readings: DataFrame, store_changes: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add ``fields`` from the customer's latest record to each reading. Unmatched readings are dropped."""
    customers = get_latest_customers(store_changes, fields).withColumnRenamed(
        "email", "customer"
    )
    return salted_join(readings, customers, ["customer"], READING_ORDER)


def join_record_as_of(
    scores: DataFrame, records: DataFrame, as_of_time: Column, fields: Sequence[str]
) -> DataFrame:
    """As-of join each score to the customer's latest record sent at or before ``as_of_time``.

    Adds ``record``, a struct of the message order columns and ``fields``, or null if there is no match.
    Scores and records are unioned into one timeline instead of joined pairwise, so the work stays linear
    in the number of rows per customer.
    """
    record_rows = records.select(
        F.col("email").alias("customer"),
        F.col("msg_time").alias("_moment"),
        F.lit(False).alias("_is_score"),
        F.struct(*MESSAGE_ORDER, *fields).alias("_record"),
    )
    score_rows = scores.withColumns({"_moment": as_of_time, "_is_score": F.lit(True)})
    timeline = score_rows.unionByName(record_rows, allowMissingColumns=True)
    # The tiebreaker does not affect the result, but lets many rows with one timestamp be split across slices.
    timeline = timeline.withColumn("_tie", F.monotonically_increasing_id())
    timeline = with_window_measures(
        timeline,
        ["customer"],
        ["_moment", "_is_score", "_tie"],
        record=running_max(F.col("_record")),
    )
    return timeline.filter("_is_score").select(*scores.columns, "record")


def to_messages(enriched: DataFrame, *, score_as_text: bool = False) -> DataFrame:
    """Serialize enriched scores to a ``key`` and JSON ``value``. A null score is omitted from the JSON."""
    score = format_score(F.col("score")).alias("score")
    value = F.to_json(
        F.struct("customer", score, "email", "birthYear"), {"ignoreNullFields": "true"}
    )
    if not score_as_text:
        # Quotes inside JSON strings are escaped, so only the score field matches. NaN and Infinity stay quoted.
        value = F.regexp_replace(value, r',"score":"(-?\d[^"]*)"', ',"score":$1')
    return enriched.select(F.col("customer").alias("key"), value.alias("value"))


def from_messages(messages: DataFrame) -> DataFrame:
    """Replace the ``value`` of published messages with its four typed fields. Accepts numeric or string scores."""
    parsed = with_json_fields(
        messages, F.col("value").cast("string"), PUBLISHED_SCORE_SCHEMA
    )
    return parsed.withColumns(
        {"key": decode_utf8(F.col("key")), "score": F.col("score").try_cast("float")}
    ).drop("value")
