"""Helpers for reading corpus tables and materializing intermediate tables in shared storage."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.session import new_scratch_path, setting

_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(fold: int) -> Column:
    """Test whether ``doc_id`` is in the given fold of five, by the CRC-32 of its string form. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(
    df: DataFrame, key: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows by a hash of ``key``, which is added as ``draw``.

    Filtering first means that the task applying the final limit receives only about twice ``max_rows`` rows.
    """
    hashed = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64(key), 1))
    return (
        hashed.filter(F.col("draw") / 2.0**63 <= 2 * max_rows / max(total_rows, 1))
        .orderBy("draw")
        .limit(max_rows)
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files after each write, since the written table makes them redundant."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it survives executor loss and the planner knows its size."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
