"""Skew-resistant joins and aggregations for tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 4


def hash_salt(salt_cols: Sequence[str | Column], lanes: Column) -> Column:
    """Assign each row to one of ``lanes`` salt buckets. Hashing keeps the salt deterministic across task retries."""
    return F.pmod(F.xxhash64(*salt_cols), lanes).cast("int")


def explode_salts(lanes: Column) -> Column:
    """Return a generator that replicates each row once per salt bucket."""
    return F.explode(F.sequence(F.lit(0), lanes - 1))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    lanes: int = DEFAULT_SALT_BUCKETS,
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading each key's fact rows across ``lanes`` salt buckets.

    ``salt_cols`` names fact columns that vary within a key. Exact duplicates are spread by their source
    partition ID, which is stable across task retries. Salting the join key also forces a dedicated shuffle on
    both sides, which adaptive query execution needs to split any remaining skewed partition. Otherwise, a
    dimension just grouped by the key would reuse its existing partitioning.

    Uses a sort-merge join by default, which can spill to disk. The planner's size estimates ignore both salt
    replication and the decoded size of compressed payloads, so without a hint it can broadcast tables a hundred
    times its threshold. Set ``may_broadcast`` only when estimates are reliable: for plain columns of a newly
    written table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return unmatched dimension rows once per lane."
        )
    facts = facts.withColumn(
        "_lane", hash_salt([*salt_cols, F.spark_partition_id()], F.lit(lanes))
    )
    dimension = dimension.withColumn("_lane", explode_salts(F.lit(lanes)))
    return facts.join(
        dimension if may_broadcast else dimension.hint("merge"),
        [*join_keys, "_lane"],
        how,
    ).drop("_lane")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, with nulls sorted first. Aggregates map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    last_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_last")
    )
    return last_rows.select(*keys, "_last.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in the ``place`` column.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so the final task
    for a key receives only the top rows from each upstream task.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(place) <= n)


def find_hot_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return (key, key_rows, total_rows) for keys with at least ``min_fraction`` of the rows.

    The result has at most ``1 / min_fraction`` rows.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("key_rows"))
    total = counts.agg(F.sum("key_rows")).scalar()
    return counts.withColumn("total_rows", total).filter(
        F.col("key_rows") >= F.col("total_rows") * min_fraction
    )
