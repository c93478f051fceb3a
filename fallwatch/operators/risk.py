"""Parse raw risk records into typed events and readings. All functions except :func:`readings` are stateless."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.clock import parse_instant, utc_date
from fallwatch.functions.scores import is_finite
from fallwatch.operators.parsing import with_json_fields
from fallwatch.schemas import RISK_EVENT_SCHEMA, prune_schema

READING_COLUMNS = ("customer", "risk_time", "score")
READING_ORDER = ("risk_time", "score")
READING_SCHEMA = "customer string, risk_time timestamp, score float"


def with_risk_fields(
    risk_events: DataFrame, fields: Sequence[str] = ("customer", "score")
) -> DataFrame:
    """Add the given payload fields to each record. An invalid field becomes null without affecting the others."""
    return with_json_fields(
        risk_events,
        F.col("value").cast("string"),
        prune_schema(RISK_EVENT_SCHEMA, fields),
    )


def with_typed_event(risk_events: DataFrame) -> DataFrame:
    """Add ``customer``, ``score`` and the ``risk_time`` timestamp to each record."""
    parsed = with_risk_fields(risk_events, RISK_EVENT_SCHEMA.names)
    # The single-row generator prevents downstream filters from reparsing the timestamp.
    risk_time = F.explode(F.array(parse_instant(F.col("riskDate"))))
    return parsed.withColumn("risk_time", risk_time).drop("riskDate")


def with_risk_day(risk_events: DataFrame) -> DataFrame:
    """Apply :func:`with_typed_event` and add ``riskDate``, the UTC date of ``risk_time``."""
    return with_typed_event(risk_events).withColumn(
        "riskDate", utc_date(F.col("risk_time"))
    )


def parse_events_with_customer(risk_events: DataFrame) -> DataFrame:
    """Add ``customer`` and ``score``, and drop records with a null customer."""
    return with_risk_fields(risk_events).filter(F.col("customer").isNotNull())


def is_valid_event() -> Column:
    """Check whether a typed event has a customer, a risk time and a finite score."""
    return (
        F.col("customer").isNotNull()
        & F.col("risk_time").isNotNull()
        & is_finite(F.col("score"))
    )


def parse_valid_events(risk_events: DataFrame) -> DataFrame:
    """Return (customer, risk_time, score) for valid events, including duplicates."""
    # Adding zero normalizes -0.0 to 0.0; a state store would otherwise treat them as distinct.
    score = F.col("score") + F.lit(0).cast("float")
    return (
        with_typed_event(risk_events)
        .filter(is_valid_event())
        .select("customer", "risk_time", score.alias("score"))
    )


def readings(risk_events: DataFrame) -> DataFrame:
    """Return valid events, deduplicated by (customer, risk_time, score)."""
    return parse_valid_events(risk_events).distinct()
