"""Backfill change messages for customers who are in the store but missing from the change topic.

The join reads customers only from the topic, so their scores are missing from the risk graph until this job runs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.payload import encode_base64
from fallwatch.functions.scores import is_finite, format_score
from fallwatch.operators.changes import CUSTOMER_SET, explode_set_actions
from fallwatch.operators.customers import (
    filter_complete_customers,
    parse_customer_records,
    with_customer_fields,
)
from fallwatch.operators.skew import last_per_key
from fallwatch.session import new_scratch_path
from fallwatch.sources.dataset import DUMP_TIME, Dataset
from fallwatch.sources.topics import FolderTopic, Topic

# A single-entry addition in the store connector's format, which repeats the entry list under both field names.
_ENTRY_TEMPLATE = '{"element":"%s","score":%s}'
_ADDITION_TEMPLATE = '{"key":"%1$s","existType":"NONE","ch":false,"incr":false,"zSetEntries":[%2$s],"zsetEntries":[%2$s]}'


def find_unpublished_customers(
    customer_dump: DataFrame, store_changes: DataFrame, dump_time: datetime
) -> DataFrame:
    """Return (email, member_text, set_score) for each email with a complete dump member but no customer record.

    Members removed since the dump are excluded. If several remain for an email, the greatest ``member_text`` is kept.
    """
    actions_since_dump = explode_set_actions(
        store_changes.filter(F.col("msg_time") >= dump_time)
    )
    removed = (
        actions_since_dump.filter(
            F.col("removes") & (F.col("set_name") == CUSTOMER_SET)
        )
        .select("member_text")
        .distinct()
    )
    members = filter_complete_customers(with_customer_fields(customer_dump)).select(
        "email", "member_text", "set_score"
    )
    deduplicated = last_per_key(
        members.join(removed, "member_text", "left_anti"), ["email"], ["member_text"]
    )
    return deduplicated.join(
        parse_customer_records(store_changes).select("email").distinct(),
        "email",
        "left_anti",
    )


def _format_addition(member: Column, score: Column) -> Column:
    score_text = format_score(score, "double")
    score_json = F.when(is_finite(score), score_text).otherwise(
        F.format_string('"%s"', score_text)
    )
    entry = F.format_string(_ENTRY_TEMPLATE, encode_base64(member), score_json)
    return F.format_string(
        _ADDITION_TEMPLATE, encode_base64(F.lit(CUSTOMER_SET)), entry
    )


def publish_missed_customers(
    customer_dump: DataFrame, changes: Topic, target: Topic, dump_time: datetime
) -> None:
    """Append a change message for each customer in the dump who has no record in the change topic.

    Idempotent once the messages reach the change topic: each email then has one record, so a rerun sends nothing.
    """
    unpublished = find_unpublished_customers(customer_dump, changes.read(), dump_time)
    target.append(
        unpublished.select(
            _format_addition(F.col("member_text"), F.col("set_score")).alias("value")
        )
    )


def customer_catchup_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a dataset's unpublished customers to a new topic and return each message with its parsed email."""
    dataset = Dataset(spark, data_dir)
    target = FolderTopic(spark, new_scratch_path(spark, "catch-up"))
    publish_missed_customers(
        dataset.customer_dump, dataset.change_topic, target, DUMP_TIME
    )
    return parse_customer_records(target.read()).select(
        "email", F.col("raw_value").cast("string").alias("value")
    )
