"""Validation jobs that accept valid records and quarantine the rest with their raw bytes and rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.functions.payload import is_json_object
from fallwatch.functions.people import birth_year, is_blank
from fallwatch.functions.scores import is_finite
from fallwatch.operators.customers import parse_first_entries
from fallwatch.operators.risk import READING_COLUMNS, READING_SCHEMA, with_typed_event
from fallwatch.schemas import (
    CUSTOMER_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_POSITION_SCHEMA,
)
from fallwatch.session import cached
from fallwatch.sinks.tables import BatchAppendTable
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run


class QuarantineWriter:
    """Routes rows to the ``accepted`` table if ``reason_col`` is null, and to ``quarantine`` otherwise."""

    def __init__(
        self, spark: SparkSession, output: str, accepted_schema: str, reason_col: str
    ) -> None:
        self.accepted = BatchAppendTable(
            spark, f"{output}/accepted", f"{MESSAGE_POSITION_SCHEMA}, {accepted_schema}"
        )
        self.quarantine = BatchAppendTable(
            spark,
            f"{output}/quarantine",
            f"{MESSAGE_POSITION_SCHEMA}, key binary, value binary, {reason_col} string",
        )
        self._fault = reason_col

    def sort(self, batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col(self._fault).isNotNull()
        raw_if_rejected = {
            name: F.when(is_rejected, F.col(name)) for name in ("key", "value")
        }
        with cached(batch_df.withColumns(raw_if_rejected)) as df:
            self.accepted.write(df.filter(~is_rejected), batch_id)
            self.quarantine.write(df.filter(is_rejected), batch_id)


def change_gate(spark: SparkSession, output: str) -> QuarantineWriter:
    accepted_schema = "customerName string, email string, phone string, birthDay string, birthYear string"
    return QuarantineWriter(spark, output, accepted_schema, "reason")


def risk_gate(spark: SparkSession, output: str) -> QuarantineWriter:
    return QuarantineWriter(spark, output, READING_SCHEMA, "reasons")


def validate_changes(store_changes: DataFrame) -> DataFrame:
    """Parse customer fields from change records and add ``reason``: the first failed check, or null if valid."""
    entries = F.col("zSetEntries")
    member = F.col("member_text")
    email = F.col("email")
    # A non-null parsed field implies a JSON object, so only payloads without one are parsed a second time.
    reason = (
        F.when(
            entries.isNull() & ~is_json_object(F.col("raw_value").cast("string")),
            "bad_envelope",
        )
        .when(entries.isNull(), "no_entry_list")
        .when(F.size(entries) == 0, "empty_entry_list")
        .when(member.isNull(), "bad_element")
        .when(email.isNull() & ~is_json_object(member), "not_json")
        .when(email.isNull(), "no_email")
        .when(F.col("birthDay").isNull(), "no_birthday")
    )
    return parse_first_entries(store_changes).select(
        *MESSAGE_ORDER,
        F.col("raw_key").alias("key"),
        F.col("raw_value").alias("value"),
        *CUSTOMER_SCHEMA.names,
        birth_year(F.col("birthDay")).alias("birthYear"),
        reason.alias("reason"),
    )


def validate_risk_events(risk_events: DataFrame) -> DataFrame:
    """Parse risk events into typed fields and add ``reasons``: all failed checks, comma-separated, or null if valid."""
    score = F.col("score")
    failed_checks = F.concat_ws(
        ",",
        F.when(is_blank(F.col("customer")), "no_customer"),
        F.when(score.isNull(), "no_score"),
        F.when(~is_finite(score), "score_not_finite"),
        F.when(F.col("risk_time").isNull(), "bad_date"),
    )
    is_malformed = F.col("customer").isNull() & ~is_json_object(
        F.col("value").cast("string")
    )
    reasons = F.when(is_malformed, "bad_json").otherwise(
        F.nullif(failed_checks, F.lit(""))
    )
    return with_typed_event(risk_events).select(
        *MESSAGE_ORDER, "key", "value", *READING_COLUMNS, reasons.alias("reasons")
    )


def quarantine_changes(changes: Topic, output: str, run: Run) -> StreamingQuery:
    """Accept complete customer records and quarantine all other change records with a rejection reason."""
    return run.each_batch(
        validate_changes(changes.stream()),
        change_gate(changes.spark, output).sort,
        output,
    )


def quarantine_risk_events(risk: Topic, output: str, run: Run) -> StreamingQuery:
    """Accept valid risk events as typed rows and quarantine the rest with all their rejection reasons."""
    return run.each_batch(
        validate_risk_events(risk.stream()), risk_gate(risk.spark, output).sort, output
    )


def store_change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`quarantine_changes` on ``data_dir`` and return the quarantined message IDs and reasons."""
    run, output = create_one_off_run(spark, "change-quarantine")
    quarantine_changes(
        Dataset(spark, data_dir).change_topic, output, run
    ).awaitTermination()
    return change_gate(spark, output).quarantine.read().select(*MESSAGE_ID, "reason")


def risk_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`quarantine_risk_events` on ``data_dir`` and return the quarantined message IDs and reasons."""
    run, output = create_one_off_run(spark, "risk-quarantine")
    quarantine_risk_events(
        Dataset(spark, data_dir).risk_topic, output, run
    ).awaitTermination()
    return risk_gate(spark, output).quarantine.read().select(*MESSAGE_ID, "reasons")
