"""Purge the scores, step tests and follow-ups of closed accounts, with an audit receipt for each address."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.payload import decode_utf8
from fallwatch.functions.people import folded
from fallwatch.operators.changes import CUSTOMER_SET, explode_set_actions
from fallwatch.operators.customers import with_customer_fields
from fallwatch.operators.risk import with_risk_fields
from fallwatch.operators.skew import salted_join
from fallwatch.schemas import MESSAGE_ID
from fallwatch.session import new_scratch_path
from fallwatch.sinks.outputs import FolderSink, stored, write_once
from fallwatch.sources.dataset import DUMP_TIME, Dataset, union_with_source

RECEIPT_SCHEMA = "address string, closed_at timestamp, risk_rows bigint, test_rows bigint, followup_rows bigint"

_RECEIPT_COLUMNS = {
    "risk_events": "risk_rows",
    "step_tests": "test_rows",
    "fall_followups": "followup_rows",
}


class _PurgeResult(NamedTuple):
    """The original table, its retained rows, and purge counts as (address, rows). Addresses may repeat."""

    original: DataFrame
    kept: DataFrame
    purged: DataFrame


def closed_accounts(
    store_changes: DataFrame, customer_dump: DataFrame, dump_time: datetime
) -> DataFrame:
    """Return (address, closed_at) for each address whose members have all been removed from the customer set.

    Updating a customer also removes a member, but leaves another. Dump members are treated as added just before
    ``dump_time``. Matching ignores case and surrounding whitespace, and an empty address is never considered closed.
    """
    actions = explode_set_actions(store_changes).filter(
        F.col("set_name") == CUSTOMER_SET
    )
    dump_members = customer_dump.select("member_text", F.lit(True).alias("dumped"))
    members = actions.unionByName(dump_members, allowMissingColumns=True).groupBy(
        "member_text"
    )
    members = members.agg(
        F.max_by("removes", "position").alias("ends_removed"),
        F.max(F.when(F.col("removes"), F.col("position.msg_time"))).alias("removed_at"),
        (F.count("dumped") > 0).alias("dumped"),
    )
    is_removed = F.col("ends_removed").eqNullSafe(True) & ~(
        F.col("dumped") & (F.col("removed_at") < dump_time)
    )
    accounts = with_customer_fields(members).groupBy(
        folded(F.col("email")).alias("address")
    )
    accounts = accounts.agg(
        F.max("removed_at").alias("closed_at"), F.bool_and(is_removed).alias("closed")
    )
    return accounts.filter("closed AND address != ''").drop("closed")


def _purge_table(
    original: DataFrame,
    parsed: DataFrame,
    address_cols: Sequence[Column],
    identity: Sequence[str],
    closed: DataFrame,
) -> _PurgeResult:
    """Purge rows of ``parsed`` with a closed address in ``address_cols``, attributing each to its first match.

    Each distinct combination of addresses is checked once, so the full table is joined only once.
    """
    keyed_rows = parsed.select(
        *original.columns, F.array(*map(folded, address_cols)).alias("_addresses")
    )
    combinations = keyed_rows.groupBy("_addresses").agg(F.count("*").alias("rows"))
    exploded = combinations.select(
        "*", F.posexplode("_addresses").alias("place", "address")
    )
    closed_matches = exploded.join(closed, "address", "left_semi").groupBy(
        "_addresses", "rows"
    )
    purge_counts = stored(
        closed_matches.agg(F.min_by("address", "place").alias("address")),
        "purged-addresses",
    )
    retained = salted_join(
        keyed_rows,
        purge_counts.select("_addresses"),
        ["_addresses"],
        identity,
        "left_anti",
        may_broadcast=True,
    )
    return _PurgeResult(
        original,
        retained.select(*original.columns),
        purge_counts.select("address", "rows"),
    )


def _purge_tables(dataset: Dataset, closed: DataFrame) -> dict[str, _PurgeResult]:
    customer = F.col("customer")
    key = decode_utf8(F.col("key"))
    events = dataset.risk_events
    tests = dataset.step_tests
    followups = dataset.fall_followups
    return {
        "risk_events": _purge_table(
            events,
            with_risk_fields(events, ["customer"]),
            [customer, key],
            MESSAGE_ID,
            closed,
        ),
        "step_tests": _purge_table(tests, tests, [customer], ["test_id"], closed),
        "fall_followups": _purge_table(
            followups, followups, [customer], ["followup_id"], closed
        ),
    }


def _build_receipts(closed: DataFrame, results: dict[str, _PurgeResult]) -> DataFrame:
    purge_counts = union_with_source(
        "origin", {table: result.purged for table, result in results.items()}
    )
    count_exprs = (
        F.zeroifnull(F.sum(F.when(F.col("origin") == table, F.col("rows")))).alias(
            column
        )
        for table, column in _RECEIPT_COLUMNS.items()
    )
    by_address = closed.unionByName(purge_counts, allowMissingColumns=True).groupBy(
        "address"
    )
    return by_address.agg(F.max("closed_at").alias("closed_at"), *count_exprs)


def purge_closed_accounts(
    spark: SparkSession, data_dir: str, output: str, dump_time: datetime
) -> None:
    """Copy the risk events, step tests and follow-ups, excluding closed accounts, and write audit receipts.

    A risk event is also purged if only its record key matches, even if its payload is malformed. Receipts are written
    last, after their counts are reconciled with the rows removed from each copy. Replacing the inputs is left to their
    owner. A rerun writes only the missing outputs and fails if an existing output was built from different data.
    """
    dataset = Dataset(spark, data_dir)
    closed = stored(
        closed_accounts(dataset.store_changes, dataset.customer_dump, dump_time),
        "closed-accounts",
    )
    results = _purge_tables(dataset, closed)
    receipts = _build_receipts(closed, results)
    expected_counts = receipts.agg(
        *(
            F.zeroifnull(F.sum(column)).alias(table)
            for table, column in _RECEIPT_COLUMNS.items()
        )
    ).first()
    for table, result in results.items():
        removed_count = (
            result.original.count()
            - write_once(result.kept, output, f"{table}.parquet").count()
        )
        if removed_count != expected_counts[table]:
            raise RuntimeError(
                f"The copy of {table} lacks {removed_count} rows, but the receipts count {expected_counts[table]}."
            )
    write_once(receipts, output, "receipts.parquet")


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the receipt for each purged address: its closure time and purged row count per table."""
    return FolderSink(f"{folder}/receipts.parquet").read(spark, RECEIPT_SCHEMA)


def closed_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a purged copy of a dataset to a scratch directory and return the receipts."""
    output = new_scratch_path(spark, "purge")
    purge_closed_accounts(spark, data_dir, output, DUMP_TIME)
    return read_receipts(spark, output)
