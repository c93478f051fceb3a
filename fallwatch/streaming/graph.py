"""Risk graph metrics: count, mean and range of the published scores per birth year.

The metrics derive from two pre-aggregates: score totals per customer and record counts per email and birth year.
The job multiplies these instead of joining individual rows, so it keeps state per customer rather than per event.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.functions.scores import is_finite
from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.risk import parse_events_with_customer
from fallwatch.sinks.tables import MergeTable, SnapshotTable
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, create_one_off_run

_TOTALS_SCHEMA = "count bigint, score_sum double, min_score float, max_score float"


def _add_up(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.sum("score_sum").alias("score_sum"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )


def _aggregate_joined_totals(
    score_totals: DataFrame, record_totals: DataFrame
) -> DataFrame:
    """Compute the totals of the score-to-record join from pre-aggregated inputs.

    Input rows with a birth year hold record counts; rows without one hold score totals.
    """
    scores = score_totals.filter(F.col("birthYear").isNull()).drop("birthYear")
    records = record_totals.dropna(subset="birthYear").select(
        "customer", "birthYear", F.col("count").alias("records")
    )
    return scores.join(records, "customer").selectExpr(
        "birthYear",
        "count * records AS count",
        "score_sum * records AS score_sum",
        "min_score",
        "max_score",
    )


def _metrics_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(
        spark,
        f"{folder}/figures",
        f"birthYear string, {_TOTALS_SCHEMA}",
        lambda df: _add_up(df, "birthYear"),
    )


def _customer_totals_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(
        spark,
        f"{folder}/state/tallies",
        f"customer string, birthYear string, {_TOTALS_SCHEMA}",
        lambda df: _add_up(df, "customer", "birthYear"),
        sorted_by=["customer"],
    )


def maintain_risk_graph(
    risk: Topic, changes: Topic, output: str, run: Run
) -> StreamingQuery:
    """Incrementally update the count, mean and range of the published scores for each birth year."""
    metrics_table = _metrics_table(risk.spark, output)
    totals_table = _customer_totals_table(risk.spark, output)

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's join delta: new scores with all records, plus previous scores with new records."""
        totals_table.merge(batch_df, batch_id)
        new_totals = totals_table.batch(batch_id)
        previous_totals = totals_table.parts_around(
            new_totals.select("customer"), before=batch_id
        )
        metrics_table.merge(
            _aggregate_joined_totals(
                new_totals, previous_totals.unionByName(new_totals)
            ).unionByName(_aggregate_joined_totals(previous_totals, new_totals)),
            batch_id,
        )

    scores = parse_events_with_customer(risk.stream()).filter(is_finite(F.col("score")))
    scores = scores.selectExpr(
        "customer", "score AS score_sum", "score AS min_score", "score AS max_score"
    )
    records = parse_customer_records(changes.stream()).select(
        F.col("email").alias("customer"), "birthYear"
    )
    combined = scores.unionByName(records, allowMissingColumns=True).withColumn(
        "count", F.lit(1)
    )
    return run.each_batch(combined, update_metrics, output)


def read_risk_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current risk graph metrics from the output directory of :func:`maintain_risk_graph`."""
    metrics = _metrics_table(spark, folder).read()
    return metrics.selectExpr(
        "birthYear",
        "count points",
        "score_sum / count mean_score",
        "min_score",
        "max_score",
    )


def risk_graph_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`maintain_risk_graph` on ``data_dir`` and return the final metrics."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "risk-graph")
    maintain_risk_graph(
        dataset.risk_topic, dataset.change_topic, output, run
    ).awaitTermination()
    return read_risk_graph(spark, output)
