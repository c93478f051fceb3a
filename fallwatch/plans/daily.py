"""Maintain a daily score summary through incremental loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import within
from fallwatch.operators.risk import READING_COLUMNS, READING_SCHEMA, parse_valid_events
from fallwatch.operators.skew import last_per_key
from fallwatch.session import new_scratch_path
from fallwatch.sinks.tables import DeduplicatedDailyTable, MergeTable
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic

SECOND_QUARTER = datetime(2025, 4, 1, tzinfo=UTC)


class DailySummary:
    """The daily summary table under ``output``, plus the underlying readings used to deduplicate resent events."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._readings = DeduplicatedDailyTable(
            spark,
            f"{output}/readings",
            READING_SCHEMA,
            identity=READING_COLUMNS,
            time="risk_time",
            day="risk_day",
        )
        self.days = MergeTable(
            spark,
            f"{output}/days",
            "risk_day date, readings bigint, customers bigint, mean_score double, last_load int",
            lambda df: last_per_key(df, ["risk_day"], ["last_load"]),
        )

    def load(self, risk_events: DataFrame, load_id: int) -> None:
        """Ingest a load and upsert the aggregates for only the days that received new readings."""
        if self.days.has_passed(load_id):
            return
        affected_readings = self._readings.read(
            self._readings.add(parse_valid_events(risk_events), load_id)
        )
        daily_stats = affected_readings.groupBy("risk_day").agg(
            F.count("*").alias("readings"),
            F.count_distinct("customer").alias("customers"),
            F.avg("score").alias("mean_score"),
            F.max("batch").alias("last_load"),
        )
        self.days.merge(daily_stats.filter(F.col("last_load") == load_id), load_id)


def refresh_daily_summary(
    risk: Topic,
    output: str,
    load: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Add events sent in a time range to the stored daily summary. Load IDs must increase; reruns are idempotent."""
    DailySummary(risk.spark, output).load(
        risk.read().filter(within(F.col("msg_time"), start, end)), load
    )


def read_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current daily summary from the refresh job's output folder."""
    return DailySummary(spark, folder).days.read()


def daily_risk_refresh(
    spark: SparkSession, data_dir: str, second_load_from: datetime = SECOND_QUARTER
) -> DataFrame:
    """Ingest a dataset in two incremental loads and return the stored daily summary."""
    risk_topic = Dataset(spark, data_dir).risk_topic
    output = new_scratch_path(spark, "daily-summary")
    refresh_daily_summary(risk_topic, output, 1, end=second_load_from)
    refresh_daily_summary(risk_topic, output, 2, start=second_load_from)
    return read_daily_summary(spark, output)
