"""Score metrics over risk-time windows: hourly tumbling windows, four-week sliding windows and visit sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.functions.clock import add_duration
from fallwatch.functions.scores import is_finite
from fallwatch.operators.risk import (
    READING_COLUMNS,
    READING_SCHEMA,
    parse_valid_events,
    with_typed_event,
)
from fallwatch.operators.skew import last_per_key
from fallwatch.operators.spans import merge_spans
from fallwatch.schemas import MESSAGE_ORDER, MESSAGE_POSITION_SCHEMA
from fallwatch.session import cached
from fallwatch.sinks.tables import BatchAppendTable, MergeTable, SnapshotTable
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run
from fallwatch.streaming.state import deduplicate_stream

VISIT_GAP = timedelta(minutes=30)


class HourlyMonitor:
    """Maintains hourly metrics under ``output``. Events that arrive too late to be included go to ``late_events``."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.late_events = BatchAppendTable(
            spark,
            f"{output}/late_events",
            f"{MESSAGE_POSITION_SCHEMA}, {READING_SCHEMA}",
        )
        self._hours = SnapshotTable(
            spark,
            f"{output}/hours",
            "window_start timestamp, events bigint, late_events bigint, score_sum double, max_score float",
            self._add_up,
        )

    def record(self, events: DataFrame, batch_id: int) -> None:
        is_late = F.col("late")
        on_time_score = F.when(~is_late, F.col("score"))
        with cached(events):
            self.late_events.write(events.filter(is_late), batch_id)
            partial_aggregates = events.select(
                F.window("risk_time", "1 hour").start.alias("window_start"),
                (~is_late).cast("bigint").alias("events"),
                is_late.cast("bigint").alias("late_events"),
                on_time_score.alias("score_sum"),
                on_time_score.alias("max_score"),
            )
            self._hours.merge(partial_aggregates, batch_id)

    def figures(self) -> DataFrame:
        mean_score = F.try_divide("score_sum", "events").alias("mean_score")
        return self._hours.read().select(
            "window_start", "events", "late_events", mean_score, "max_score"
        )

    @staticmethod
    def _add_up(partial_aggregates: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("events", "late_events", "score_sum")
        )
        return partial_aggregates.groupBy("window_start").agg(
            *sums, F.max("max_score").alias("max_score")
        )


def monitor_hours(
    risk: Topic, output: str, run: Run, late_after: timedelta = timedelta(hours=24)
) -> StreamingQuery:
    """Count and average the scores per hour of risk time, and route late events to a separate output.

    Lateness is based on each event's message time and risk time rather than a watermark, so the metrics
    do not depend on batch boundaries.
    """
    events = with_typed_event(risk.stream()).filter(
        F.col("risk_time").isNotNull() & is_finite(F.col("score"))
    )
    is_late = F.col("msg_time") > add_duration(F.col("risk_time"), late_after)
    flagged_events = events.select(
        *MESSAGE_ORDER, *READING_COLUMNS, is_late.alias("late")
    )
    return run.each_batch(
        flagged_events, HourlyMonitor(risk.spark, output).record, output
    )


def read_hourly_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current hourly metrics from the output directory of :func:`monitor_hours`."""
    return HourlyMonitor(spark, folder).figures()


def compute_four_week_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate each customer's scores over 28-day sliding windows that start on Mondays. Also works on streams."""
    # Windows are aligned to 1970-01-01, a Thursday, so a four-day offset starts them on Monday.
    window = F.window(
        "risk_time", "28 days", slideDuration="7 days", startTime="4 days"
    )
    metrics = readings.groupBy("customer", window).agg(
        F.count("*").alias("readings"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    return metrics.select(
        "customer",
        F.col("window.start").alias("window_start"),
        "readings",
        "mean_score",
        "max_score",
    )


def _four_week_metrics_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the four-week metrics table. ``revision`` is the ID of the batch that last updated each row."""
    return MergeTable(
        spark,
        output,
        "customer string, window_start timestamp, readings bigint, mean_score double, max_score float, revision int",
        lambda df: last_per_key(df, ["customer", "window_start"], ["revision"]),
    )


def track_four_week_levels(
    risk: Topic, output: str, run: Run, lateness: timedelta | None = None
) -> StreamingQuery:
    """Track each customer's score metrics over four-week windows that slide weekly.

    Late readings are always included unless ``lateness`` sets a watermark, which also bounds the state.
    """
    table = _four_week_metrics_table(risk.spark, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df.withColumn("revision", F.lit(batch_id)), batch_id)

    readings = deduplicate_stream(
        parse_valid_events(risk.stream()), "risk_time", lateness
    )
    return run.each_batch(
        compute_four_week_metrics(readings),
        upsert_batch,
        output,
        mode="update",
        stateful=True,
    )


def read_four_week_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current four-week metrics from the output directory of :func:`track_four_week_levels`."""
    return _four_week_metrics_table(spark, folder).read().drop("revision")


def _visit_table(spark: SparkSession, folder: str) -> MergeTable:
    """Return the visit table. Merging a late reading can extend a stored visit or combine two visits."""
    return MergeTable(
        spark,
        folder,
        "customer string, first_time timestamp, last_time timestamp, readings bigint, score_sum double",
        lambda spans: merge_spans(spans, VISIT_GAP, ["readings", "score_sum"]),
    )


def track_visits(
    risk: Topic, output: str, run: Run, lateness: timedelta | None = None
) -> StreamingQuery:
    """Sessionize each customer's scores into visits, using a 30-minute inactivity gap.

    Late readings are always included unless ``lateness`` sets a watermark, which also bounds the state.
    """
    readings = deduplicate_stream(
        parse_valid_events(risk.stream()), "risk_time", lateness
    )
    spans = readings.selectExpr(
        "customer",
        "risk_time AS first_time",
        "risk_time AS last_time",
        "1 AS readings",
        "score AS score_sum",
    )
    return run.each_batch(
        spans, _visit_table(risk.spark, output).merge, output, stateful=True
    )


def read_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Read all visits, including open ones, from the output directory of :func:`track_visits`."""
    visits = _visit_table(spark, folder).read()
    return visits.withColumn("mean_score", F.col("score_sum") / F.col("readings")).drop(
        "score_sum"
    )


def risk_hourly_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`monitor_hours` on a data directory and return the hourly metrics."""
    run, output = create_one_off_run(spark, "hours")
    monitor_hours(Dataset(spark, data_dir).risk_topic, output, run).awaitTermination()
    return read_hourly_figures(spark, output)


def risk_sliding_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`track_four_week_levels` on a data directory and return the four-week metrics."""
    run, output = create_one_off_run(spark, "levels")
    track_four_week_levels(
        Dataset(spark, data_dir).risk_topic, output, run
    ).awaitTermination()
    return read_four_week_levels(spark, output)


def visit_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`track_visits` on a data directory and return the visits."""
    run, output = create_one_off_run(spark, "visits")
    track_visits(Dataset(spark, data_dir).risk_topic, output, run).awaitTermination()
    return read_visits(spark, output)
