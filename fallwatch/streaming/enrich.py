"""Streaming jobs that enrich risk scores with the customer's birth year."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.functions.clock import format_interval, micros, add_duration
from fallwatch.operators.customers import parse_customer_records, parse_customer_dump
from fallwatch.operators.enrichment import (
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
    to_messages,
)
from fallwatch.operators.risk import (
    READING_COLUMNS,
    READING_ORDER,
    READING_SCHEMA,
    parse_events_with_customer,
    parse_valid_events,
)
from fallwatch.operators.skew import salted_join
from fallwatch.schemas import MESSAGE_ID, OUTGOING_MESSAGE_SCHEMA
from fallwatch.sinks.outputs import FolderSink, Sink, stored
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.lanes import (
    RECORD_WATERMARK_COLUMN,
    SaltConfig,
    start_salted_join,
)
from fallwatch.streaming.replay import start_ordered_replay
from fallwatch.streaming.run import Run, create_one_off_run
from fallwatch.streaming.state import deduplicate_stream

# Spark's watermark starts at the Unix epoch, so timestamps at or before it (e.g. from an unset clock) count as late.
# Shift the watermark column forward by this offset to avoid dropping those messages.
_WATERMARK_OFFSET = timedelta(days=2000 * 365)


def enriched_scores(risk: Topic, changes: Topic, lanes: SaltConfig) -> DataFrame:
    """Join every risk event to every customer record on email, yielding (customer, score, email, birthYear).

    Either side can arrive arbitrarily late, so both are kept in the state store indefinitely.
    """
    scores = parse_events_with_customer(risk.stream(row_hash=True)).select(
        "customer", "score", "row_hash"
    )
    records = parse_customer_records(changes.stream(row_hash=True)).select(
        "email", "birthYear", "row_hash"
    )
    return lanes.join(scores, records).select(*ENRICHED_COLUMNS)


def emit_enriched_scores(
    risk: Topic, changes: Topic, sink: Sink, run: Run
) -> StreamingQuery:
    """Join both topics on email and emit each score with its birth year as a typed row."""
    return start_salted_join(
        risk, changes, partial(enriched_scores, risk, changes), sink, run
    )


def publish_enriched_scores(
    risk: Topic, changes: Topic, sink: Sink, run: Run, score_as_text: bool = False
) -> StreamingQuery:
    """Join both topics on email and publish each score with its birth year as keyed JSON."""

    def build_messages(salt_config: SaltConfig) -> DataFrame:
        return to_messages(
            enriched_scores(risk, changes, salt_config), score_as_text=score_as_text
        )

    return start_salted_join(risk, changes, build_messages, sink, run)


def enrich_without_repeats(
    risk: Topic, changes: Topic, sink: Sink, run: Run
) -> StreamingQuery:
    """Deduplicate both streams and emit each reading once per distinct birth year of its customer."""
    scores = deduplicate_stream(parse_valid_events(risk.stream()))
    birth_years = deduplicate_stream(
        parse_customer_records(changes.stream()).select("email", "birthYear")
    )

    def build_join(salt_config: SaltConfig) -> DataFrame:
        # Deduplication leaves few records even for frequently updated customers, so that side needs no salting.
        salt_config = replace(salt_config, hot_records={})
        joined = salt_config.join(
            scores,
            birth_years,
            spread_scores_by=READING_ORDER,
            spread_records_by=["birthYear"],
        )
        return joined.select(*READING_COLUMNS, "birthYear")

    return start_salted_join(risk, changes, build_join, sink, run)


def enrich_within_range(
    risk: Topic,
    changes: Topic,
    sink: Sink,
    run: Run,
    look_back: timedelta = timedelta(hours=720),
    look_ahead: timedelta = timedelta(hours=24),
    disorder: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Join each event to the customer records within a time range around it, which keeps the state bounded.

    ``disorder`` is the watermark delay: how far a message may lag behind the latest timestamp reached by both
    topics. For a captured topic, files present at startup or added together may be in any order.
    """

    def in_range(record_col: str, event_col: str) -> Column:
        return F.col(record_col).between(
            add_duration(F.col(event_col), -look_back),
            add_duration(F.col(event_col), look_ahead),
        )

    def start_query(ordered_risk: Topic, ordered_changes: Topic) -> StreamingQuery:
        scores = parse_events_with_customer(
            _read_watermarked_stream(ordered_risk, "event_clock", disorder)
        )
        scores = scores.selectExpr(
            "customer", "score", "msg_time AS event_time", "event_clock", "row_hash"
        )
        records = parse_customer_records(
            _read_watermarked_stream(ordered_changes, RECORD_WATERMARK_COLUMN, disorder)
        )
        records = records.selectExpr(
            "email",
            "birthYear",
            "msg_time AS record_time",
            RECORD_WATERMARK_COLUMN,
            "row_hash",
        )
        conditions = in_range("record_time", "event_time"), in_range(
            RECORD_WATERMARK_COLUMN, "event_clock"
        )
        columns = "customer", "score", "birthYear", "event_time", "record_time"
        return start_salted_join(
            risk,
            changes,
            lambda salt_config: salt_config.join(scores, records, *conditions)[columns],
            sink,
            run,
        )

    return start_ordered_replay([risk, changes], run, start_query)


def _read_watermarked_stream(
    topic: Topic, watermark_col: str, disorder: timedelta
) -> DataFrame:
    """Stream a topic with a watermark that every record can advance, including those filtered out downstream."""
    shifted_time = F.timestamp_micros(
        F.unix_micros("msg_time") + micros(_WATERMARK_OFFSET)
    )
    return (
        topic.stream(row_hash=True)
        .withColumn(watermark_col, shifted_time)
        .withWatermark(watermark_col, format_interval(disorder))
    )


def enrich_from_listing(
    risk: Topic, customer_dump: DataFrame, sink: Sink, run: Run
) -> StreamingQuery:
    """Enrich risk events with a stateless stream-static join to a customer dump. Unmatched customers get nulls."""
    # Materialize the lookup table so the dump is parsed once and Spark picks the join strategy from its actual size.
    lookup = stored(
        parse_customer_dump(customer_dump, ["birthYear"]), "customer-listing"
    )
    lookup = lookup.withColumn("customer", F.col("email"))
    events = parse_events_with_customer(risk.stream())
    enriched = salted_join(
        events, lookup, ["customer"], MESSAGE_ID, "left", may_broadcast=True
    )
    return run.append(enriched.select(*ENRICHED_COLUMNS), sink)


def risk_enrich_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`publish_enriched_scores` on ``data_dir`` and return the published messages."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "publish")
    sink = FolderSink(output)
    publish_enriched_scores(
        dataset.risk_topic, dataset.change_topic, sink, run
    ).awaitTermination()
    return sink.read(spark, OUTGOING_MESSAGE_SCHEMA)


def risk_customer_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`emit_enriched_scores` on ``data_dir`` and return its output."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "enrich")
    sink = FolderSink(output)
    emit_enriched_scores(
        dataset.risk_topic, dataset.change_topic, sink, run
    ).awaitTermination()
    return sink.read(spark, ENRICHED_SCHEMA)


def risk_enrich_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`enrich_without_repeats` on ``data_dir`` and return its output."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "enrich-once")
    sink = FolderSink(output)
    enrich_without_repeats(
        dataset.risk_topic, dataset.change_topic, sink, run
    ).awaitTermination()
    return sink.read(spark, f"{READING_SCHEMA}, birthYear string")


def risk_join_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`enrich_within_range` on ``data_dir`` and return its output."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "enrich-bounded")
    sink = FolderSink(output)
    enrich_within_range(
        dataset.risk_topic, dataset.change_topic, sink, run
    ).awaitTermination()
    return sink.read(
        spark,
        "customer string, score float, birthYear string, event_time timestamp, record_time timestamp",
    )


def risk_static_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`enrich_from_listing` on ``data_dir`` and return its output."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "enrich-static")
    sink = FolderSink(output)
    enrich_from_listing(
        dataset.risk_topic, dataset.customer_dump, sink, run
    ).awaitTermination()
    return sink.read(spark, ENRICHED_SCHEMA)
