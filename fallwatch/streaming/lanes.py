"""Key salting for stream-stream joins, which adaptive query execution cannot rebalance.

Each join key (an email) gets a grid of salt buckets, or ``lanes``. A score is hashed to one score bucket and
replicated to every record bucket; a customer record is hashed to one record bucket and replicated to every score
bucket. Each pair therefore matches exactly once, and the state of a hot key, such as a shared account, is spread
over many partitions.

Recent scores are sampled on every start, and keys that have become hot get more score buckets. Scores already in
the state store do not move. Only the stored customer records are replicated to the new buckets, via a second source.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch import files
from fallwatch.operators.customers import parse_customer_records
from fallwatch.operators.risk import parse_events_with_customer
from fallwatch.operators.skew import explode_salts, top_n_per_key, hash_salt
from fallwatch.sinks.outputs import Sink
from fallwatch.sinks.tables import BatchAppendTable
from fallwatch.sources.dataset import union_with_source
from fallwatch.sources.topics import Topic
from fallwatch.streaming.run import Run, state_partitions

DEFAULT_SCORE_SALT_BUCKETS = 2
# Watermark column on the customer record side, for joins that use a watermark.
RECORD_WATERMARK_COLUMN = "record_clock"

# Any key beyond this limit accounts for less than 0.5% of its topic and gets the default bucket count.
_MAX_HOT_KEYS = 200
_SALT_BUCKETS_PER_PARTITION = 4
_MIN_SAMPLED_ROWS = 20
# Adding buckets requires a scan of the stored records, so a key must need at least this multiple of its current count.
_MIN_GROWTH_FACTOR = 2


@dataclass(frozen=True)
class SaltConfig:
    """Salt bucket counts per join key. Salting affects only partitioning, never the join result.

    ``copies`` is the directory of records replicated to buckets that were added later.
    """

    hot_scores: Mapping[str, int] = field(default_factory=dict)
    hot_records: Mapping[str, int] = field(default_factory=dict)
    usual_score_lanes: int = DEFAULT_SCORE_SALT_BUCKETS
    copies: str | None = None

    def score_lanes(self, key_col: str) -> Column:
        return _salt_bucket_count(key_col, self.hot_scores, self.usual_score_lanes)

    def record_lanes(self, key_col: str) -> Column:
        return _salt_bucket_count(key_col, self.hot_records, 1)

    def join(
        self,
        scores: DataFrame,
        records: DataFrame,
        *conditions: Column,
        spread_scores_by: Sequence[str] = ("row_hash",),
        spread_records_by: Sequence[str] = ("row_hash",),
    ) -> DataFrame:
        """Apply a salted inner join on ``customer = email`` and any extra conditions, dropping ``row_hash``."""
        scores = scores.withColumn(
            "_row", hash_salt(spread_scores_by, self.score_lanes("customer"))
        )
        scores = scores.withColumn(
            "_any_column", explode_salts(self.record_lanes("customer"))
        )
        records = records.withColumn(
            "_column", hash_salt(spread_records_by, self.record_lanes("email"))
        )
        records = records.withColumn(
            "_any_row", explode_salts(self.score_lanes("email"))
        ).drop("row_hash")
        if self.copies:
            replicas = records.sparkSession.readStream.schema(
                _schema_ddl(records)
            ).parquet(f"{self.copies}/batch=*")
            # The state key schema, including nullability, must be the same whether or not a batch has replicas.
            records = records.union(replicas.fillna(0, "_any_row"))
        salted_keys_match = F.expr(
            "customer = email AND _row = _any_row AND _any_column = _column"
        )
        joined = scores.drop("row_hash").join(records, [salted_keys_match, *conditions])
        return joined.drop("_row", "_any_row", "_column", "_any_column")


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _salt_bucket_count(
    key_col: str, hot_key_buckets: Mapping[str, int], default_buckets: int
) -> Column:
    counts = F.map_from_arrays(
        F.lit(list(hot_key_buckets)).cast("array<string>"),
        F.lit(list(hot_key_buckets.values())).cast("array<int>"),
    )
    return F.coalesce(F.try_element_at(counts, F.col(key_col)), F.lit(default_buckets))


def _estimate_salt_config(
    risk: Topic, changes: Topic, usual_score_lanes: int
) -> SaltConfig:
    """Allocate salt buckets to each hot key in proportion to its share of a sample of recent records."""
    samples = {
        "scores": parse_events_with_customer(risk.glimpse()).selectExpr(
            "customer AS email"
        ),
        "records": parse_customer_records(changes.glimpse()).select("email"),
    }
    # Each side's rollup subtotal ranks first, so a single pass yields both the totals and the top keys.
    counts = union_with_source("side", samples).rollup("side", "email").count()
    top_counts = top_n_per_key(
        counts, ["side"], [F.desc("count")], _MAX_HOT_KEYS + 1
    ).collect()
    totals = {side: count for side, email, count, _ in top_counts if email is None}
    total_buckets = state_partitions(risk.spark) * _SALT_BUCKETS_PER_PARTITION

    def allocate_buckets(join_side: str, default_buckets: int) -> dict[str, int]:
        required_buckets = {
            email: math.ceil(total_buckets * count / totals[side])
            for side, email, count, _ in top_counts
            if side == join_side and email is not None and count >= _MIN_SAMPLED_ROWS
        }
        return {
            email: buckets
            for email, buckets in required_buckets.items()
            if buckets > default_buckets
        }

    return SaltConfig(
        allocate_buckets("scores", usual_score_lanes),
        allocate_buckets("records", 1),
        usual_score_lanes,
    )


def plan_lanes(
    risk: Topic,
    changes: Topic,
    checkpoint: str,
    usual_score_lanes: int = DEFAULT_SCORE_SALT_BUCKETS,
) -> None:
    """Estimate and save a join's salt config before its first run, from its topics or a representative archive.

    The record bucket counts and the default score bucket count are then fixed for the lifetime of the checkpoint.
    """
    if files.exists(risk.spark, _salt_config_path(checkpoint)):
        raise ValueError(f"The first lanes of {checkpoint} are already fixed.")
    files.write_json(
        risk.spark,
        _salt_config_path(checkpoint),
        asdict(_estimate_salt_config(risk, changes, usual_score_lanes)),
    )


def _replicate_state_records(
    spark: SparkSession, run: Run, old_config: SaltConfig, new_config: SaltConfig
) -> DataFrame:
    """Replicate each customer record in the join state to every score bucket added for its key."""
    operators = spark.read.format("state-metadata").load(run.checkpoint)
    operator_id = (
        operators.filter("operatorName = 'symmetricHashJoin'").first().operatorId
    )
    state = (
        spark.read.format("statestore")
        .options(joinSide="right", operatorId=operator_id)
        .load(run.checkpoint)
    )
    old_buckets = old_config.score_lanes("email")
    new_buckets = new_config.score_lanes("email")
    records = state.select("value.*").filter(
        (F.col("_any_row") == 0) & (old_buckets < new_buckets)
    )
    if RECORD_WATERMARK_COLUMN in records.columns:
        after_watermark = F.timestamp_millis(F.lit(run.watermark_millis(spark) + 1))
        records = records.withColumn(
            RECORD_WATERMARK_COLUMN,
            F.greatest(RECORD_WATERMARK_COLUMN, after_watermark),
        )
    return records.withColumn(
        "_any_row", F.explode(F.sequence(old_buckets, new_buckets - 1))
    )


def start_salted_join(
    risk: Topic,
    changes: Topic,
    build_output: Callable[[SaltConfig], DataFrame],
    sink: Sink,
    run: Run,
) -> StreamingQuery:
    """Start appending a salted join's output to a sink, first adding buckets for keys that have become hot."""
    spark = risk.spark
    replicas_dir = f"{run.checkpoint}/lane-copies"
    if not files.exists(spark, _salt_config_path(run.checkpoint)):
        plan_lanes(risk, changes, run.checkpoint)
    replicas_table = BatchAppendTable(spark, replicas_dir, "email string")
    saved_configs = [
        files.read_json(spark, _salt_config_path(run.checkpoint)),
        *map(replicas_table.note, replicas_table.numbers()[-1:]),
    ]
    salt_config = replace(SaltConfig(**saved_configs[-1]), copies=replicas_dir)
    if run.last_batch(spark) is not None:
        required_buckets = _estimate_salt_config(
            risk, changes, salt_config.usual_score_lanes
        ).hot_scores
        bucket_updates = {
            email: count
            for email, count in required_buckets.items()
            if count
            >= _MIN_GROWTH_FACTOR
            * salt_config.hot_scores.get(email, salt_config.usual_score_lanes)
        }
        if bucket_updates:
            # A replayed batch must use its original salt config, or it could emit duplicate rows.
            run.finish_open_batch(build_output(salt_config), sink)
            new_config = replace(
                salt_config, hot_scores={**salt_config.hot_scores, **bucket_updates}
            )
            records, salt_config = (
                _replicate_state_records(spark, run, salt_config, new_config),
                new_config,
            )
            BatchAppendTable(spark, replicas_dir, _schema_ddl(records)).write(
                records, len(replicas_table.numbers()), asdict(salt_config)
            )
    return run.append(build_output(salt_config), sink)


def _salt_config_path(checkpoint: str) -> str:
    return f"{checkpoint}/lanes.json"
