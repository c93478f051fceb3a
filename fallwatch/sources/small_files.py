"""Increase parallelism for small inputs that Spark would read in only one or two tasks."""

import math

from pyspark.sql import DataFrame

from fallwatch import files

_MIN_SPLIT_BYTES = 4 << 20
_BYTES_PER_TASK = 256 << 10


def repartition_small_file(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Repartition a single small file across cores, since decoding its rows costs far more than shuffling them.

    Directories and larger files keep Spark's input partitioning, so this never shuffles a large input.
    """
    spark = df.sparkSession
    if not files.is_file(spark, path):
        return df
    num_cores = spark.sparkContext.defaultParallelism
    file_size = files.size(spark, path)
    if not _BYTES_PER_TASK < file_size < num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(
        min(num_cores, math.ceil(file_size / _BYTES_PER_TASK)), *partition_cols
    )
