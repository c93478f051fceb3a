"""Streaming jobs that decode topics and write the rows to a sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.enrichment import from_messages
from fallwatch.operators.risk import with_risk_fields
from fallwatch.plans.views import register_views
from fallwatch.sinks.outputs import FolderSink, Sink
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run


def emit_birth_years(changes: Topic, sink: Sink, run: Run) -> StreamingQuery:
    """Emit the email and birth year of every customer record."""
    return run.append(
        parse_customer_records(changes.stream()).select("email", "birthYear"), sink
    )


def emit_scores(risk: Topic, sink: Sink, run: Run) -> StreamingQuery:
    """Emit the customer and score of every risk event. Both are null if the event cannot be parsed."""
    return run.append(with_risk_fields(risk.stream()).select("customer", "score"), sink)


def emit_published_scores(published: Topic, sink: Sink, run: Run) -> StreamingQuery:
    """Consume the published topic and emit its messages, in either format, as typed rows."""
    return run.append(from_messages(published.stream().select("key", "value")), sink)


def emit_query_results(
    risk: Topic, changes: Topic, sql: str, sink: Sink, run: Run
) -> StreamingQuery:
    """Run a streaming SQL query over the five views of the decoded topics and emit the results."""
    register_views(risk.stream(), changes.stream())
    return run.append(risk.spark.sql(sql), sink)


def customer_birth_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`emit_birth_years` on ``data_dir`` and return its output."""
    run, output = create_one_off_run(spark, "birth-years")
    sink = FolderSink(output)
    emit_birth_years(
        Dataset(spark, data_dir).change_topic, sink, run
    ).awaitTermination()
    return sink.read(spark, "email string, birthYear string")


def risk_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`emit_scores` on ``data_dir`` and return its output."""
    run, output = create_one_off_run(spark, "scores")
    sink = FolderSink(output)
    emit_scores(Dataset(spark, data_dir).risk_topic, sink, run).awaitTermination()
    return sink.read(spark, "customer string, score float")
