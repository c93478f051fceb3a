"""Spark session setup and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fallwatch import files

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a job's SparkSession. Master, memory and partition counts are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that the whole cluster shares."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fallwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/fallwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


class IterationCheckpoint:
    """A Parquet checkpoint of an iterative job's state, rewritten on every iteration.

    Writing a table truncates the lineage and also resets the planner's size estimate, which would
    otherwise multiply with every self-join. Only the latest checkpoint is retained.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._passes = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the new checkpoint and read it back. The previous checkpoint is deleted."""
        path = f"{self._folder}/{self._passes}"
        rows.write.parquet(path)
        if self._passes:
            files.remove(self._spark, f"{self._folder}/{self._passes - 1}")
        self._passes += 1
        return self._spark.read.schema(rows.schema).parquet(path)
