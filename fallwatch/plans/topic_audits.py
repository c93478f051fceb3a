"""Audit topics for offset gaps, schema drift and late-arriving events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.functions.clock import seconds_between, utc_date
from fallwatch.functions.payload import field_types, json_skeleton
from fallwatch.operators.changes import with_first_member
from fallwatch.operators.risk import with_typed_event
from fallwatch.schemas import MESSAGE_ORDER
from fallwatch.sources.dataset import Dataset, union_with_source

LAG_THRESHOLDS = {"over_minute": 60, "over_hour": 3_600, "over_day": 86_400}


def find_offset_gaps(records: DataFrame, block_bits: int = 16) -> DataFrame:
    """Return the missing offset ranges in each topic partition. The ``source`` column identifies the topic.

    Gaps are detected within blocks of 2 ** ``block_bits`` offsets and then between blocks, so no single
    task sorts an entire topic partition.
    """
    partition_cols = ["source", "msg_partition"]
    messages = records.select("source", *MESSAGE_ORDER).distinct()
    messages = messages.select(
        *partition_cols,
        F.shiftright("msg_offset", block_bits).alias("block"),
        F.struct("msg_offset", "msg_time").alias("after"),
    )
    block_window = Window.partitionBy(*partition_cols, "block").orderBy("after")
    within_block_pairs = messages.withColumn(
        "before", F.lag("after").over(block_window)
    )
    blocks = messages.groupBy(*partition_cols, "block").agg(
        F.min("after").alias("after"), F.max("after").alias("last")
    )
    partition_window = Window.partitionBy(*partition_cols).orderBy("block")
    cross_block_pairs = blocks.withColumn(
        "before", F.lag("last").over(partition_window)
    ).drop("last")
    gaps = within_block_pairs.unionByName(cross_block_pairs).selectExpr(
        *partition_cols,
        "before.msg_offset + 1 AS first_missing",
        "after.msg_offset - 1 AS last_missing",
        "after.msg_offset - before.msg_offset - 1 AS missing",
        "before.msg_time AS time_before",
        "after.msg_time AS time_after",
    )
    return gaps.filter("missing > 0")


def profile_payload_fields(
    risk_events: DataFrame, store_changes: DataFrame
) -> DataFrame:
    """Return counts and first/last seen times per top-level field and JSON type in payloads and first members."""
    payload = F.col("value").cast("string")
    layers = {
        "risk": risk_events.withColumn("text", payload),
        "envelope": store_changes.withColumn("text", payload),
        "member": with_first_member(store_changes).withColumnRenamed(
            "member_text", "text"
        ),
    }
    payloads = union_with_source(
        "layer",
        {name: df.select(*MESSAGE_ORDER, "text") for name, df in layers.items()},
    )
    messages = payloads.select(
        "layer", *MESSAGE_ORDER, json_skeleton(F.col("text")).alias("skeleton")
    ).distinct()
    # Nearly all messages share a few JSON structures, so aggregate first and parse each structure only once.
    structure_stats = messages.groupBy("layer", "skeleton").agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    return (
        structure_stats.select("*", F.inline(field_types(F.col("skeleton"))))
        .groupBy("layer", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def compute_arrival_lags(risk_events: DataFrame) -> DataFrame:
    """Summarize the lag between event time (``risk_time``) and message time, per UTC message date."""
    lag_seconds = seconds_between(F.col("risk_time"), F.col("msg_time"))
    messages = (
        with_typed_event(risk_events)
        .select(*MESSAGE_ORDER, lag_seconds.alias("lag"))
        .distinct()
    )
    lag = F.col("lag")
    return messages.groupBy(utc_date(F.col("msg_time")).alias("msg_day")).agg(
        F.count("*").alias("messages"),
        F.count_if(lag.isNull()).alias("undated"),
        F.count_if(lag < 0).alias("early"),
        *(
            F.count_if(lag > threshold).alias(name)
            for name, threshold in LAG_THRESHOLDS.items()
        ),
        F.max(lag).alias("max_lag_seconds"),
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's missing offset ranges, which a job that tolerates data loss skips silently."""
    topics = Dataset(spark, data_dir).topics
    return find_offset_gaps(
        union_with_source(
            "source", {name: topic.read() for name, topic in topics.items()}
        )
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed JSON field names and types, for comparison with the declared schemas."""
    dataset = Dataset(spark, data_dir)
    return profile_payload_fields(dataset.risk_events, dataset.store_changes)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily arrival lag of risk events, to help set the allowed lateness of streaming jobs."""
    return compute_arrival_lags(Dataset(spark, data_dir).risk_events)
