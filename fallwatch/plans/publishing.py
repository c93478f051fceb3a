"""Batch enrichment over the full history of both topics."""

from pyspark.sql import DataFrame, SparkSession

from fallwatch import files
from fallwatch.operators.enrichment import (
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    join_customer_records,
    to_messages,
)
from fallwatch.operators.risk import with_risk_day, with_risk_fields
from fallwatch.schemas import OUTGOING_MESSAGE_SCHEMA
from fallwatch.session import new_scratch_path
from fallwatch.sinks.outputs import FolderSink, Sink, append_partitioned
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic

BACKFILL_SCHEMA = f"{ENRICHED_SCHEMA}, riskDate date"


def enrich_history(risk_events: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Join risk events to customer records, producing the same rows as the streaming enrichment."""
    return join_customer_records(with_risk_fields(risk_events), store_changes).select(
        *ENRICHED_COLUMNS
    )


def publish_history(
    risk: Topic, changes: Topic, sink: Sink, score_as_text: bool = False
) -> None:
    """Enrich all scores currently in the topics and publish them as keyed JSON messages."""
    sink.write(
        to_messages(
            enrich_history(risk.read(), changes.read()), score_as_text=score_as_text
        )
    )


def backfill(risk: Topic, changes: Topic, output: str) -> None:
    """Write all enriched scores to a table partitioned by risk date.

    Reruns are idempotent: only missing rows are appended. Existing rows are preserved even if their
    source events have since expired from the broker.
    """
    spark = risk.spark
    enriched = join_customer_records(with_risk_day(risk.read()), changes.read()).select(
        *ENRICHED_COLUMNS, "riskDate"
    )
    if files.exists(spark, output):
        enriched = enriched.exceptAll(FolderSink(output).read(spark, BACKFILL_SCHEMA))
    append_partitioned(enriched, output, "riskDate")


def risk_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each risk event to every customer record with the same email."""
    dataset = Dataset(spark, data_dir)
    return enrich_history(dataset.risk_events, dataset.store_changes)


def numeric_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk graph messages with the score as a JSON number, without publishing them."""
    return to_messages(risk_customer_join(spark, data_dir))


def text_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk graph messages with the score as a JSON string, without publishing them."""
    return to_messages(risk_customer_join(spark, data_dir), score_as_text=True)


def risk_publish_text_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dataset's scores as JSON strings to a scratch directory and read the messages back."""
    dataset = Dataset(spark, data_dir)
    sink = FolderSink(new_scratch_path(spark, "publish-text"))
    publish_history(dataset.risk_topic, dataset.change_topic, sink, score_as_text=True)
    return sink.read(spark, OUTGOING_MESSAGE_SCHEMA)


def risk_customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`backfill` on a dataset and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "backfill")
    backfill(dataset.risk_topic, dataset.change_topic, output)
    return FolderSink(output).read(spark, BACKFILL_SCHEMA)
