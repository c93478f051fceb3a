"""Sessionize customer activity into time spans, such as visits."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fallwatch.functions.clock import period_index, add_duration


def merge_spans(
    spans: DataFrame, max_gap: timedelta, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each customer's (first_time, last_time) spans that are at most ``max_gap`` apart, summing ``sum_cols``.

    Spans that start in the same time bucket of length ``max_gap`` always merge, so they are pre-aggregated
    map-side. The window then sorts at most one row per bucket for each customer, regardless of how many
    readings the customer has.
    """
    agg_exprs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]
    agg_exprs += [F.sum(name).alias(name) for name in sum_cols]
    periods = spans.groupBy(
        "customer", period_index(F.col("first_time"), max_gap).alias("period")
    ).agg(*agg_exprs)

    window = Window.partitionBy("customer").orderBy("period")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = periods.withColumn(
        "opens", F.col("first_time") > add_duration(prev_max_end, max_gap)
    )
    with_span_ids = with_start_flags.withColumn(
        "span", F.count_if("opens").over(window)
    )
    return with_span_ids.groupBy("customer", "span").agg(*agg_exprs).drop("span")
