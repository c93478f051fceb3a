"""Archive raw topic messages to preserve history beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.schemas import MESSAGE_ID, RECORD_SCHEMA
from fallwatch.session import new_scratch_path
from fallwatch.sinks.tables import DeduplicatedDailyTable
from fallwatch.sources.dataset import Dataset, union_with_source
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run


def open_topic_archive(
    spark: SparkSession, output: str, source: str
) -> DeduplicatedDailyTable:
    """Open the archive table for one topic. Its directory can also be read as a captured topic."""
    return DeduplicatedDailyTable(
        spark,
        f"{output}/source={source}",
        RECORD_SCHEMA,
        identity=MESSAGE_ID,
        time="msg_time",
        day="msg_day",
    )


def archive_topic(topic: Topic, source: str, output: str, run: Run) -> StreamingQuery:
    """Archive each message of a topic exactly once and unchanged, partitioned by source and day."""
    return run.each_batch(
        topic.stream(),
        open_topic_archive(topic.spark, output, source).add,
        f"{output}/source={source}",
    )


def summarize_archive(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and payload size per source, day and partition."""
    return messages.groupBy("source", "msg_day", "msg_partition").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.sum(F.zeroifnull(F.octet_length("value"))).alias("value_bytes"),
    )


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both topics in ``data_dir`` concurrently and return a summary of the archive."""
    topics = Dataset(spark, data_dir).topics
    scratch_dir = new_scratch_path(spark, "archive")
    output = f"{scratch_dir}/output"
    queries = [
        archive_topic(
            topic,
            source,
            output,
            Run(f"{scratch_dir}/checkpoints/{source}", until_caught_up=True),
        )
        for source, topic in topics.items()
    ]
    for query in queries:
        query.awaitTermination()
    return summarize_archive(
        union_with_source(
            "source",
            {name: open_topic_archive(spark, output, name).read() for name in topics},
        )
    )
