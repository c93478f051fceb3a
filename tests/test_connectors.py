"""Tests for sources and sinks. A fake reader and writer record the Kafka options, so no broker is needed."""

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from fallwatch.operators.risk import with_risk_fields
from fallwatch.sinks.outputs import ConsoleSink, FolderSink, KafkaSink, open_sink
from fallwatch.sources.topics import FolderTopic, KafkaTopic, open_topic
from fallwatch.streaming.decode import emit_scores
from fallwatch.streaming.run import Run
from tests.builders import add_file, make_df, risk
from tests.compare import to_sorted_tuples

BOOTSTRAP_SERVERS = "one.example:9092,two.example:9092"
KAFKA_URI = f"kafka://{BOOTSTRAP_SERVERS}/scores"


class FakeReaderWriter:
    """Fake Spark reader/writer that records its options and returns the given rows from `load`."""

    def __init__(self, rows=None) -> None:
        self.rows = rows
        self.settings = {}
        self.save = Mock()

    def format(self, name):
        return self.option("format", name)

    def option(self, key, value):
        return self.options(**{key: value})

    def options(self, **settings):
        self.settings |= settings
        return self

    def load(self):
        return self.rows


@pytest.mark.parametrize(
    ("method", "reader"), [("read", "read"), ("stream", "readStream")]
)
def test_kafka_source_reads_from_earliest_offset_and_tolerates_data_loss(
    spark, method, reader
):
    source_df = make_df(spark, [risk("a@example.com", 2.5)])
    fake_reader = FakeReaderWriter(
        source_df.toDF(
            "key", "value", "topic", "partition", "offset", "timestamp", "timestampType"
        )
    )
    mock_spark = Mock(sparkContext=Mock(defaultParallelism=12), **{reader: fake_reader})
    records_df = getattr(
        open_topic(mock_spark, KAFKA_URI, {"kafka.security.protocol": "SSL"}), method
    )()

    assert fake_reader.settings.items() >= {
        ("format", "kafka"),
        ("kafka.bootstrap.servers", BOOTSTRAP_SERVERS),
        ("subscribe", "scores"),
        ("startingOffsets", "earliest"),
        ("failOnDataLoss", "false"),
        ("minPartitions", 12),
        ("kafka.security.protocol", "SSL"),
    }
    assert ("maxOffsetsPerTrigger" in fake_reader.settings) == (method == "stream")
    assert records_df.schema == source_df.schema
    assert to_sorted_tuples(
        with_risk_fields(records_df).select("customer", "score")
    ) == [("a@example.com", 2.5)]


def test_kafka_sink_writes_batches_and_streams_to_topic():
    mock_df = Mock(
        write=FakeReaderWriter(),
        writeStream=FakeReaderWriter(),
        columns=["key", "value"],
    )
    sink = open_sink(KAFKA_URI, {"kafka.acks": "all"})
    sink.write(mock_df)
    mock_df.write.save.assert_called_once_with()
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "topic": "scores",
        "kafka.acks": "all",
    }
    assert mock_df.write.settings == sink.writer(mock_df).settings == expected


def test_kafka_append_forwards_only_client_options(spark):
    writer = FakeReaderWriter()
    topic = open_topic(
        spark,
        KAFKA_URI,
        {"kafka.security.protocol": "SSL", "startingOffsets": "latest"},
    )
    topic.append(Mock(select=lambda _: Mock(write=writer)))
    writer.save.assert_called_once_with()
    sink_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "topic": "scores",
    }
    assert writer.settings == {**sink_options, "kafka.security.protocol": "SSL"}


def test_kafka_sink_serializes_typed_rows_as_json(spark):
    assert to_sorted_tuples(
        KafkaSink.as_messages(spark.sql("SELECT 'a' AS email, 1 AS n"))
    ) == [('{"email":"a","n":1}',)]


def test_uri_determines_connector_type(spark):
    assert [type(open_topic(spark, uri)) for uri in (KAFKA_URI, "hdfs:///risk")] == [
        KafkaTopic,
        FolderTopic,
    ]
    assert [type(open_sink(uri)) for uri in (KAFKA_URI, "console", "out")] == [
        KafkaSink,
        ConsoleSink,
        FolderSink,
    ]
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one.example:9092")


def test_folder_topic_respects_max_files_per_trigger(spark, tmp_path):
    for score in range(3):
        add_file(tmp_path / "topic", [risk("a", score)])
    topic = FolderTopic(spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    query = emit_scores(
        topic, ConsoleSink(), Run(str(tmp_path / "checkpoint"), until_caught_up=True)
    )
    query.awaitTermination()
    assert [progress.sink.numOutputRows for progress in query.recentProgress] == [
        1,
        1,
        1,
    ]


def test_batch_write_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        FolderSink(str(tmp_path)).write(spark.range(1))
