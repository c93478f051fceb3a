"""Expose the decoded topics as temporary views for analysts who work in SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.operators.changes import with_envelope_fields
from fallwatch.operators.customers import parse_customer_records, parse_first_entries
from fallwatch.operators.risk import with_risk_day, with_risk_fields
from fallwatch.schemas import CUSTOMER_SCHEMA, RISK_EVENT_SCHEMA
from fallwatch.sources.dataset import Dataset, union_with_source
from fallwatch.sources.topics import Topic

_ADDITION_FIELDS = ("key", "existType", "ch", "incr", "zSetEntries")


def register_views(risk_events: DataFrame, store_changes: DataFrame) -> list[str]:
    """Register the five analyst-facing temp views over both topics (batch or streaming) and return their names."""
    additions = with_envelope_fields(
        store_changes, _ADDITION_FIELDS, numbers_as_written=True
    )
    views = {
        "RedisSortedSet": additions.select(*_ADDITION_FIELDS),
        "CustomerRecords": parse_first_entries(store_changes).select(
            *CUSTOMER_SCHEMA.names
        ),
        "email_birth_year": parse_customer_records(store_changes).select(
            "email", "birthYear"
        ),
        "CustomerRisk": with_risk_day(risk_events).select(*RISK_EVENT_SCHEMA.names),
        "customer_risk": with_risk_fields(risk_events).select("customer", "score"),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def query_views(risk: Topic, changes: Topic, sql: str) -> DataFrame:
    """Run a SQL query against the five views of the decoded topics."""
    register_views(risk.read(), changes.read())
    return risk.spark.sql(sql)


def _describe(view: DataFrame) -> DataFrame:
    return view.agg(
        F.lit(",".join(view.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
        F.call_function("count", *map(F.col, view.columns)).alias("full_count"),
    )


def decoded_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views over a data directory and return each one's columns, row count and null-free row count."""
    dataset = Dataset(spark, data_dir)
    view_names = register_views(dataset.risk_events, dataset.store_changes)
    return union_with_source(
        "view_name", {name: _describe(spark.table(name)) for name in view_names}
    )


def scores_through_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for each risk event's customer and score."""
    dataset = Dataset(spark, data_dir)
    return query_views(
        dataset.risk_topic,
        dataset.change_topic,
        "SELECT customer, score FROM CustomerRisk",
    )
