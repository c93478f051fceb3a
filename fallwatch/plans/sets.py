"""Rebuild and reconcile the key-value store's sorted sets from its change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.operators.changes import CUSTOMER_SET, explode_set_actions
from fallwatch.operators.skew import last_per_key, salted_join
from fallwatch.session import materialize
from fallwatch.sinks.outputs import stored
from fallwatch.sources.dataset import DUMP_TIME, Dataset

_MEMBER_KEY = ["set_name", "member_text"]
_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def replay_set_changes(store_changes: DataFrame) -> DataFrame:
    """Return the members and scores of every set after applying all changes in order.

    This avoids a sequential replay per member. A removal or plain add resets the member's state, so the
    latest reset is the baseline. Later increments can be summed in any order, and an only-if-absent add
    applies only when it is the first action on an absent member.
    """
    raw_score = F.col("entry_score")
    amount = F.zeroifnull(
        F.when(raw_score.rlike(_NUMBER_PATTERN), raw_score.try_cast("double"))
    )
    actions = materialize(
        explode_set_actions(store_changes)
        .withColumn("amount", amount)
        .drop("entry_score")
    )
    is_reset = F.expr("removes OR NOT (increments OR only_if_absent)")

    baselines = last_per_key(
        actions.filter(is_reset), _MEMBER_KEY, ["position"]
    ).select(
        *_MEMBER_KEY,
        F.col("position").alias("start"),
        F.when(~F.col("removes"), F.col("amount")).alias("start_score")
    )
    updates = salted_join(
        actions.filter(~is_reset).distinct(),
        baselines,
        _MEMBER_KEY,
        ["position"],
        "left",
        lanes=2,
    )
    initial_score = F.min_by(
        F.when(F.col("only_if_absent"), F.col("amount")).otherwise(0), "position"
    )
    deltas = (
        updates.filter("start IS NULL OR position > start")
        .groupBy(_MEMBER_KEY)
        .agg(
            initial_score.alias("opening_score"),
            F.sum(F.when(~F.col("only_if_absent"), F.col("amount"))).alias("added"),
        )
    )
    score = F.coalesce("start_score", "opening_score") + F.zeroifnull("added")
    return (
        baselines.join(deltas, _MEMBER_KEY, "full")
        .filter(score.isNotNull())
        .select(*_MEMBER_KEY, score.alias("set_score"))
    )


def find_dump_mismatches(
    store_changes: DataFrame, customer_dump: DataFrame, dump_time: datetime
) -> DataFrame:
    """Return the members that differ between the customer set dump and the change log before ``dump_time``."""
    actions = explode_set_actions(
        store_changes.filter(F.col("msg_time") < dump_time)
    ).filter(F.col("set_name") == CUSTOMER_SET)
    last_actions = last_per_key(
        actions.select("member_text", "position", "removes"),
        ["member_text"],
        ["position"],
    )
    members = customer_dump.select("member_text", F.lit(True).alias("dumped")).join(
        last_actions, "member_text", "full"
    )
    in_dump = F.col("dumped").isNotNull()
    is_removed = F.col("removes")
    mismatch_type = (
        F.when(is_removed.isNull(), "never_logged")
        .when(in_dump & is_removed, "removed_in_log")
        .when(~in_dump & ~is_removed, "missing_from_dump")
    )
    mismatches = members.withColumn("finding", mismatch_type).dropna(subset="finding")
    return mismatches.selectExpr(
        "member_text", "finding", "position.msg_time AS last_logged_at"
    )


def sorted_set_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every sorted set from the change log and store it as a table."""
    return stored(
        replay_set_changes(Dataset(spark, data_dir).store_changes), "sorted-sets"
    )


def customer_dump_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the change log with the customer set dump to find changes the connector missed."""
    dataset = Dataset(spark, data_dir)
    return find_dump_mismatches(dataset.store_changes, dataset.customer_dump, DUMP_TIME)
