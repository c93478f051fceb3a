"""Carer notifications: alerts for three consecutive high scores and reminders after 30 days without a score.

Both use event time (``risk_time``) rather than arrival time, so a late reading can retroactively raise or
retract a notification. Each micro-batch recomputes only the results that its readings can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.functions.clock import add_duration
from fallwatch.operators.ordered import recent_values, with_window_measures
from fallwatch.operators.risk import (
    READING_COLUMNS,
    READING_ORDER,
    READING_SCHEMA,
    is_valid_event,
    parse_valid_events,
    with_typed_event,
)
from fallwatch.operators.skew import salted_join
from fallwatch.operators.spans import merge_spans
from fallwatch.session import cached
from fallwatch.sinks.tables import MergeTable, NotificationChangelog
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run
from fallwatch.streaming.state import HighWatermark

HIGH_SCORE = 5
STREAK_LENGTH = 3
REMINDER_AFTER = timedelta(hours=720)

# Search this lookback window for preceding readings first, to avoid scanning a hot key's full history.
_RECENT_WINDOW = timedelta(days=7)

_ALERT_SCHEMA = (
    "customer string, streak_start timestamp, alert_time timestamp, alert_score float"
)
_REMINDER_SCHEMA = "customer string, last_scored_at timestamp, due_at timestamp"
_DEADLINE_SCHEMA = "due bigint, customer string"
_SESSION_SCHEMA = "customer string, first_time timestamp, last_time timestamp"


def detect_streak_alerts(readings: DataFrame) -> DataFrame:
    """Return one alert per streak of high scores, at the reading where it reaches ``STREAK_LENGTH``."""
    windowed = with_window_measures(
        readings,
        ["customer"],
        READING_ORDER,
        trail=recent_values(F.struct(*READING_ORDER), STREAK_LENGTH + 1),
    )
    first = F.get("trail", STREAK_LENGTH - 1)
    preceding = F.get("trail", STREAK_LENGTH)
    all_high = first.isNotNull() & (
        F.array_min(F.slice("trail.score", 1, STREAK_LENGTH)) >= HIGH_SCORE
    )
    return windowed.filter(
        all_high & (preceding.isNull() | (preceding.score < HIGH_SCORE))
    ).select(
        "customer",
        first.risk_time.alias("streak_start"),
        F.col("risk_time").alias("alert_time"),
        F.col("score").alias("alert_score"),
    )


class StreakMonitor:
    """Maintains the ``alerts`` changelog under ``output`` and the reading history needed to handle late data."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.alerts = NotificationChangelog(spark, f"{output}/alerts", _ALERT_SCHEMA)
        self._readings = MergeTable(
            spark,
            f"{output}/state/readings",
            READING_SCHEMA,
            lambda df: df.distinct(),
            sorted_by=READING_COLUMNS,
        )

    def observe(self, events: DataFrame, batch_id: int) -> None:
        """Recompute each customer's alerts, starting from their earliest reading in the batch."""
        self._readings.merge(events, batch_id)
        new_readings = self._readings.batch(batch_id)
        affected_customers = new_readings.groupBy("customer").agg(
            F.min("risk_time").alias("since")
        )
        min_risk_time = F.timestamp_micros(
            F.lit(new_readings.agg(F.min(F.unix_micros("risk_time"))).first()[0] or 0)
        )

        def filter_affected(alerts: DataFrame) -> DataFrame:
            alerts = alerts.filter(F.col("alert_time") >= min_risk_time)
            alerts = salted_join(
                alerts,
                affected_customers,
                ["customer"],
                ["alert_time"],
                may_broadcast=True,
            )
            return alerts.filter("alert_time >= since").drop("since")

        is_recent = F.col("risk_time") >= add_duration(min_risk_time, -_RECENT_WINDOW)
        with cached(
            self._context(affected_customers, is_recent, batch_id)
        ) as recent_history:
            with_full_lookback = (
                recent_history.filter(F.col("age") == STREAK_LENGTH)
                .select("customer")
                .distinct()
            )
            older_history = self._context(
                affected_customers.join(with_full_lookback, "customer", "left_anti"),
                ~is_recent,
                batch_id,
            )
            readings = new_readings.unionByName(
                recent_history.union(older_history).drop("age")
            ).distinct()
            self.alerts.revise(
                filter_affected(detect_streak_alerts(readings)),
                affected_customers.select("customer"),
                filter_affected,
                batch_id,
            )

    def _context(
        self, customers: DataFrame, time_filter: Column, batch_id: int
    ) -> DataFrame:
        """Load each customer's stored readings that match ``time_filter``.

        Returns all readings at or after ``since``, plus the last ``STREAK_LENGTH`` before it.
        """
        history = self._readings.parts_around(
            customers.select("customer"), before=batch_id
        ).filter(time_filter)
        matched = salted_join(
            history, customers, ["customer"], READING_ORDER, may_broadcast=True
        )
        # Spark applies the rank limit within each task before the shuffle.
        rank = F.dense_rank().over(
            Window.partitionBy("customer").orderBy(*map(F.desc, READING_ORDER))
        )
        preceding = (
            matched.filter("risk_time < since")
            .withColumn("age", rank)
            .filter(F.col("age") <= STREAK_LENGTH)
        )
        following = matched.filter("risk_time >= since").withColumn("age", F.lit(0))
        return preceding.unionByName(following).select(*READING_COLUMNS, "age")


def watch_streaks(risk: Topic, output: str, run: Run) -> StreamingQuery:
    """Alert carers once when a customer gets three high scores in a row."""
    return run.each_batch(
        parse_valid_events(risk.stream()),
        StreakMonitor(risk.spark, output).observe,
        output,
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active alerts from the output directory of :func:`watch_streaks`."""
    return StreakMonitor(spark, folder).alerts.standing()


def _merge_sessions(spells: DataFrame) -> DataFrame:
    return merge_spans(spells, REMINDER_AFTER)


class OverdueMonitor:
    """Maintains the ``reminders`` changelog under ``output`` and the deadlines that trigger reminders.

    Readings are stored only as sessions (``spells``), split at gaps long enough for a reminder. The end of each
    session sets one deadline, which expires when the stream's high watermark passes it. Sessions are sorted by
    customer and deadlines by time, so a batch reads only those it can affect.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.reminders = NotificationChangelog(
            spark, f"{output}/reminders", _REMINDER_SCHEMA
        )
        self._spells = MergeTable(
            spark,
            f"{output}/state/spells",
            _SESSION_SCHEMA,
            _merge_sessions,
            sorted_by=["customer"],
        )
        self._deadlines = MergeTable(
            spark,
            f"{output}/state/deadlines",
            _DEADLINE_SCHEMA,
            lambda df: df.distinct(),
            sorted_by=["due", "customer"],
        )
        self._clock = HighWatermark(spark, f"{output}/state/clock")

    def observe(self, events: DataFrame, batch_id: int) -> None:
        """Recompute reminders for customers with a new reading or a deadline that expires in this batch."""
        with cached(events):
            self._clock.advance(events, batch_id)
            event_spans = events.filter(is_valid_event()).selectExpr(
                "customer", "risk_time first_time", "risk_time last_time"
            )
            self._spells.merge(event_spans, batch_id)

        due_at = add_duration(F.col("last_time"), REMINDER_AFTER)
        new_sessions = self._spells.batch(batch_id)
        self._deadlines.merge(
            new_sessions.select(F.unix_micros(due_at).alias("due"), "customer"),
            batch_id,
        )
        previous_watermark = self._clock.micros(before=batch_id)
        watermark = self._clock.micros()
        expired = self._deadlines.parts(before=batch_id).filter(
            (F.col("due") >= previous_watermark) & (F.col("due") < watermark)
        )
        affected_customers = (
            new_sessions.select("customer").union(expired.select("customer")).distinct()
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return df.join(affected_customers, "customer", "left_semi")

        sessions = _merge_sessions(
            filter_affected(
                self._spells.parts_around(affected_customers, before=batch_id)
            ).unionByName(new_sessions)
        )
        overdue = sessions.filter(F.unix_micros(due_at) < watermark)
        reminders = overdue.select(
            "customer",
            F.col("last_time").alias("last_scored_at"),
            due_at.alias("due_at"),
        )
        self.reminders.revise(reminders, affected_customers, filter_affected, batch_id)


def watch_overdue(risk: Topic, output: str, run: Run) -> StreamingQuery:
    """Raise a reminder whenever a scored customer goes 30 days without a new score."""
    events = with_typed_event(risk.stream()).select("msg_time", *READING_COLUMNS)
    return run.each_batch(events, OverdueMonitor(risk.spark, output).observe, output)


def read_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active reminders from the output directory of :func:`watch_overdue`."""
    return OverdueMonitor(spark, folder).reminders.standing()


def rising_risk_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`watch_streaks` on ``data_dir`` and return the active alerts."""
    run, output = create_one_off_run(spark, "streaks")
    watch_streaks(Dataset(spark, data_dir).risk_topic, output, run).awaitTermination()
    return read_alerts(spark, output)


def overdue_customer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`watch_overdue` on ``data_dir`` and return the active reminders."""
    run, output = create_one_off_run(spark, "overdue")
    watch_overdue(Dataset(spark, data_dir).risk_topic, output, run).awaitTermination()
    return read_reminders(spark, output)
