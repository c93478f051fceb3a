"""Stateless transformations that parse raw change records into envelopes and set members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fallwatch.functions.payload import base64_text
from fallwatch.operators.parsing import with_json_fields
from fallwatch.schemas import ENVELOPE_SCHEMA, MESSAGE_ORDER, prune_schema

CUSTOMER_SET = "Customer"


def with_envelope_fields(
    store_changes: DataFrame, fields: Sequence[str], *, numbers_as_written: bool = False
) -> DataFrame:
    """Add the given envelope fields, renaming the record's key and value to ``raw_key`` and ``raw_value``.

    ``numbers_as_written`` also preserves the original text of numbers inside arrays, such as entry
    scores, at the cost of an extra scan of each payload.
    """
    records = store_changes.withColumnsRenamed({"key": "raw_key", "value": "raw_value"})
    payload = F.col("raw_value").cast("string")
    return with_json_fields(
        records,
        payload,
        prune_schema(ENVELOPE_SCHEMA, fields),
        exact_lists=numbers_as_written,
    )


def first_encoded_member() -> Column:
    """Return the base64-encoded member of an envelope's first entry, or null if the array is missing or empty."""
    return F.get("zSetEntries", 0)["element"]


def set_name() -> Column:
    """Decode the name of the modified set from the envelope key."""
    return base64_text(F.col("key"))


def with_first_member(store_changes: DataFrame) -> DataFrame:
    """Add ``zSetEntries`` and ``member_text``, the decoded member of the first entry."""
    return with_envelope_fields(store_changes, ["zSetEntries"]).withColumn(
        "member_text", base64_text(first_encoded_member())
    )


def explode_set_entries(store_changes: DataFrame) -> DataFrame:
    """Explode additions into one row per entry, with its array index and decoded set name and member."""
    envelopes = with_envelope_fields(
        store_changes, ["key", "zSetEntries"], numbers_as_written=True
    )
    entries = envelopes.withColumn("set_name", set_name()).select(
        "*", F.posexplode("zSetEntries").alias("entry_index", "entry")
    )
    return entries.select(
        *MESSAGE_ORDER,
        "entry_index",
        "set_name",
        base64_text(F.col("entry.element")).alias("member_text"),
        F.col("entry.score").alias("entry_score"),
    )


def explode_set_actions(store_changes: DataFrame) -> DataFrame:
    """Explode changes into one row per added or removed member, dropping undecodable set names and members.

    ``position`` is the sort key for the actions: message order, then additions before removals, then
    array index.
    """
    envelopes = with_envelope_fields(
        store_changes, ["key", "existType", "incr", "zSetEntries", "members"]
    )
    removal_entries = F.transform(
        "members",
        lambda member: F.struct(member.alias("element"), F.lit(None).alias("score")),
    )
    added = F.coalesce("zSetEntries", F.array())
    removed = F.coalesce(removal_entries, F.array())
    actions = envelopes.withColumns(
        {"set_name": set_name(), "additions": F.size(added)}
    ).select("*", F.posexplode(F.concat(added, removed)).alias("place", "action"))
    return actions.select(
        "set_name",
        base64_text(F.col("action.element")).alias("member_text"),
        F.struct(*MESSAGE_ORDER, "place").alias("position"),
        (F.col("place") >= F.col("additions")).alias("removes"),
        F.col("existType").eqNullSafe("NX").alias("only_if_absent"),
        F.coalesce("incr", F.lit(False)).alias("increments"),
        F.col("action.score").alias("entry_score"),
    ).dropna(subset=["set_name", "member_text"])
