"""Readers for a data directory, which holds both captured topics and three related tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch import schemas
from fallwatch.sources.small_files import repartition_small_file
from fallwatch.sources.topics import FolderTopic

# Time at which a data directory's customer set dump was taken.
DUMP_TIME = datetime(2025, 5, 1, tzinfo=UTC)

_TABLE_SCHEMAS = {
    "customer_dump": schemas.CUSTOMER_DUMP_SCHEMA,
    "step_tests": schemas.STEP_TEST_SCHEMA,
    "fall_followups": schemas.FALL_FOLLOWUP_SCHEMA,
    "address_pairs": schemas.ADDRESS_PAIR_SCHEMA,
}


def read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    """Read a non-topic table from ``path`` using its declared schema."""
    return spark.read.schema(_TABLE_SCHEMAS[table_name]).parquet(path)


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder``, each a Parquet file or directory named ``<table_name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def risk_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self._path("risk_events"))

    @property
    def change_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self._path("store_changes"))

    @property
    def topics(self) -> dict[str, FolderTopic]:
        """Both topics, keyed by table name."""
        return {"risk_events": self.risk_topic, "store_changes": self.change_topic}

    @property
    def risk_events(self) -> DataFrame:
        """One record per risk score published by the application."""
        return self.risk_topic.read()

    @property
    def store_changes(self) -> DataFrame:
        """One record per change to the application's key-value store."""
        return self.change_topic.read()

    @property
    def customer_dump(self) -> DataFrame:
        """A point-in-time snapshot of the store's customer set."""
        return self._table("customer_dump")

    @property
    def step_tests(self) -> DataFrame:
        """Step tests uploaded by the step timer."""
        return repartition_small_file(
            self._table("step_tests"), self._path("step_tests"), "test_id"
        )

    @property
    def fall_followups(self) -> DataFrame:
        """Follow-up calls recording whether a customer fell."""
        return self._table("fall_followups")

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, table_name, self._path(table_name))


def union_with_source(source_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with matching columns, prepending ``source_col`` with the name of each row's source table."""
    labeled_dfs = (
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labeled_dfs)
