"""Route records from the change topic to one output partition per sorted set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.operators.changes import set_name, with_envelope_fields
from fallwatch.schemas import RECORD_SCHEMA
from fallwatch.sinks.outputs import FolderSink
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run

DEFAULT_ROUTE = "remainder"
ROUTED_SCHEMA = f"{RECORD_SCHEMA}, set_name string, entries int, route string"

_LABEL_LENGTH = 40
_DIGEST_LENGTH = 16


def route_for_set(name: Column) -> Column:
    """Build a set's partition value from a readable label and a digest, as its name may be empty, long or unsafe."""
    label = F.substring(F.regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, _LABEL_LENGTH)
    digest = F.substring(F.sha2(name, 256), 1, _DIGEST_LENGTH)
    return F.coalesce(F.concat(label, F.lit("-"), digest), F.lit(DEFAULT_ROUTE))


def with_route(store_changes: DataFrame) -> DataFrame:
    """Add ``set_name`` (null except for additions), ``entries`` and ``route`` columns to the raw records."""
    entries = F.col("zSetEntries")
    parsed = with_envelope_fields(store_changes, ["key", "zSetEntries"]).withColumns(
        {
            "set_name": F.when(entries.isNotNull(), set_name()),
            "entries": F.zeroifnull(F.array_size(entries)),
        }
    )
    records = parsed.drop("key", "zSetEntries").withColumnsRenamed(
        {"raw_key": "key", "raw_value": "value"}
    )
    return records.withColumn("route", route_for_set(F.col("set_name")))


def route_by_set(changes: Topic, output: str, run: Run) -> StreamingQuery:
    """Write each addition to its set's partition, and all other records to the default route.

    There is no shuffle, so even the largest set stays distributed across all tasks.
    """
    return run.start(
        changes.spark,
        FolderSink(output).writer(with_route(changes.stream())).partitionBy("route"),
    )


def count_by_set(routed: DataFrame) -> DataFrame:
    return routed.groupBy("set_name").agg(
        F.count("*").alias("row_count"), F.sum("entries").alias("entry_count")
    )


def set_name_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`route_by_set` on a data directory and return the record and entry counts per set."""
    run, output = create_one_off_run(spark, "routing")
    route_by_set(Dataset(spark, data_dir).change_topic, output, run).awaitTermination()
    return count_by_set(FolderSink(output).read(spark, ROUTED_SCHEMA))
