"""Audit the enrichment join for dropped rows, fan-out and key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.clock import seconds_between
from fallwatch.functions.payload import decode_utf8
from fallwatch.functions.people import folded
from fallwatch.operators.changes import explode_set_entries
from fallwatch.operators.customers import (
    get_latest_customers,
    parse_customer_records,
    with_customer_fields,
)
from fallwatch.operators.ordered import running_max, running_min, with_window_measures
from fallwatch.operators.risk import parse_events_with_customer, with_risk_fields
from fallwatch.operators.skew import find_hot_keys, salted_join
from fallwatch.schemas import MESSAGE_ID, MESSAGE_ORDER
from fallwatch.session import materialize
from fallwatch.sources.dataset import Dataset

BOUND_HOURS = (1, 24, 168, 720, 2160)
# An account with 1% of the topic overloads the join, so also report accounts approaching that level.
HOT_KEY_THRESHOLD = 0.0075


def find_unmatched_customers(
    risk_events: DataFrame, store_changes: DataFrame, customer_dump: DataFrame
) -> DataFrame:
    """Return scored emails that match no customer record, with their message count and the likely cause."""
    is_first_entry = F.col("entry_index") == 0
    changelog_emails = with_customer_fields(explode_set_entries(store_changes)).select(
        "email",
        (is_first_entry & F.col("birthDay").isNotNull()).alias("has_record"),
        is_first_entry.alias("in_first_entry"),
    )
    dump_emails = with_customer_fields(customer_dump).select(
        "email", F.lit(False).alias("has_record")
    )
    presence_flags = materialize(
        changelog_emails.unionByName(dump_emails, allowMissingColumns=True)
        .groupBy(F.col("email").alias("customer"))
        .agg(
            F.bool_or("has_record").alias("has_record"),
            F.bool_or("in_first_entry").alias("in_first_entry"),
        )
    )
    normalized_emails = (
        presence_flags.filter("has_record")
        .select(folded(F.col("customer")).alias("spelling"))
        .distinct()
    )
    message_counts = (
        parse_events_with_customer(risk_events)
        .groupBy("customer")
        .agg(F.count_distinct(*MESSAGE_ID).alias("messages"))
    )
    cause = (
        F.when(F.col("in_first_entry"), "no_birthday")
        .when(F.col("in_first_entry").isNotNull(), "later_entry")
        .when(F.col("has_record").isNotNull(), "only_in_dump")
        .when(F.col("spelling").isNotNull(), "case_or_space")
        .otherwise("unknown")
    )
    return (
        message_counts.join(presence_flags, "customer", "left")
        .filter("has_record IS NOT TRUE")
        .join(normalized_emails, folded(F.col("customer")) == F.col("spelling"), "left")
        .select("customer", "messages", cause.alias("cause"))
    )


def match_scores_by_record_key(
    risk_events: DataFrame, store_changes: DataFrame
) -> DataFrame:
    """Return scored messages that match a customer by record key but not by payload email.

    The key is the account's own email, while the payload email is user-entered. NaN and infinite scores
    are kept, as in the enrichment join. Null scores are dropped because there is nothing to recover.
    """
    customers = materialize(get_latest_customers(store_changes, ["birthYear"]))
    events = (
        with_risk_fields(risk_events)
        .withColumn("email", decode_utf8(F.col("key")))
        .filter("score IS NOT NULL")
    )
    key_mismatches = (
        events.filter("NOT customer <=> email")
        .select(*MESSAGE_ID, "customer", "score", "email")
        .distinct()
    )
    unmatched = salted_join(
        key_mismatches,
        customers.selectExpr("email AS customer"),
        ["customer"],
        MESSAGE_ID,
        "left_anti",
    )
    return salted_join(unmatched, customers, ["email"], MESSAGE_ID).select(
        *key_mismatches.columns, "birthYear"
    )


def compute_join_fanout(risk_events: DataFrame, store_changes: DataFrame) -> DataFrame:
    """Compute the join's output row count for each email with multiple records, without building the joined rows."""
    by_email = parse_customer_records(store_changes).groupBy("email")
    record_counts = by_email.agg(
        F.count("*").alias("records"),
        F.count_distinct("birthYear").alias("birth_years"),
    )
    event_counts = (
        parse_events_with_customer(risk_events)
        .groupBy("customer")
        .count()
        .toDF("email", "risk_rows")
    )
    counts = (
        record_counts.filter("records > 1")
        .join(event_counts, "email", "left")
        .fillna(0, "risk_rows")
    )
    return counts.selectExpr(
        "*",
        "records * risk_rows AS published_rows",
        "(records - 1) * risk_rows AS surplus_rows",
    )


def compute_join_window_coverage(
    risk_events: DataFrame,
    store_changes: DataFrame,
    bound_hours: Sequence[int] = BOUND_HOURS,
) -> DataFrame:
    """Count joinable risk messages with and without a customer record within each time bound."""
    msg_time = F.col("msg_time")
    messages = parse_events_with_customer(risk_events).select(
        "customer", *MESSAGE_ORDER
    )
    records = parse_customer_records(store_changes).select(
        F.col("email").alias("customer"), msg_time, msg_time.alias("saved")
    )
    saved_at = F.col("saved")
    timeline = with_window_measures(
        messages.unionByName(records, allowMissingColumns=True).distinct(),
        ["customer"],
        MESSAGE_ORDER,
        last_saved=running_max(saved_at),
        next_saved=running_min(saved_at, backwards=True),
    )
    gap_seconds = F.least(
        seconds_between(F.col("last_saved"), msg_time),
        seconds_between(msg_time, F.col("next_saved")),
    )
    gaps = (
        timeline.filter(saved_at.isNull())
        .select("customer", (gap_seconds / 3600).alias("gap_hours"))
        .dropna()
    )

    loss_cols = {bound: f"lost_{i}" for i, bound in enumerate(bound_hours)}
    per_customer = gaps.groupBy("customer").agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("gap_hours") > bound).alias(loss_cols[bound])
            for bound in loss_cols
        ),
    )
    coverage_structs = (
        F.struct(
            F.lit(bound).alias("bound_hours"),
            F.zeroifnull(F.sum(F.col("messages") - F.col(name))).alias("kept"),
            F.zeroifnull(F.sum(name)).alias("lost"),
            F.count_if(F.col(name) > 0).alias("customers_affected"),
        )
        for bound, name in loss_cols.items()
    )
    return per_customer.agg(F.array(*coverage_structs).alias("bounds")).select(
        F.inline("bounds")
    )


def find_hot_customers(
    risk_events: DataFrame, min_fraction: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return emails that account for at least ``min_fraction`` of the risk events that have a customer.

    The counts are exact and computed in a single pass with map-side aggregation. A sketch would need
    a second pass over the payloads to count its candidate keys.
    """
    hot_keys = find_hot_keys(
        parse_events_with_customer(risk_events), "customer", min_fraction
    )
    return hot_keys.withColumnRenamed("key_rows", "estimated_rows")


def unmatched_risk_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose scores are missing from the risk graph, with the likely cause."""
    dataset = Dataset(spark, data_dir)
    return find_unmatched_customers(
        dataset.risk_events, dataset.store_changes, dataset.customer_dump
    )


def record_key_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover scores dropped for a missing or mistyped email by joining on the record key instead."""
    dataset = Dataset(spark, data_dir)
    return match_scores_by_record_key(dataset.risk_events, dataset.store_changes)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join fan-out caused by duplicate or conflicting customer records."""
    dataset = Dataset(spark, data_dir)
    return compute_join_fanout(dataset.risk_events, dataset.store_changes)


def join_window_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many scores the join would drop under each of five time bounds."""
    dataset = Dataset(spark, data_dir)
    return compute_join_window_coverage(dataset.risk_events, dataset.store_changes)


def hot_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hot keys in the risk topic, such as shared or abnormally active accounts."""
    return find_hot_customers(Dataset(spark, data_dir).risk_events)
