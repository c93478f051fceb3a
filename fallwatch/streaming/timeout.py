"""Enrichment with a timeout: scores with no matching customer by their deadline go to a dead-letter output."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.functions.clock import add_duration
from fallwatch.operators.customers import filter_complete_customers, parse_first_entries
from fallwatch.operators.enrichment import join_record_as_of
from fallwatch.operators.risk import parse_events_with_customer
from fallwatch.schemas import MESSAGE_ORDER, MESSAGE_POSITION_SCHEMA
from fallwatch.session import cached
from fallwatch.sinks.tables import BatchAppendTable, MergeTable
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import Topic
from fallwatch.streaming.replay import start_ordered_replay
from fallwatch.streaming.run import Run, create_one_off_run
from fallwatch.streaming.state import HighWatermark

MATCH_TIMEOUT = timedelta(hours=1)
ALLOWED_LATENESS = timedelta(hours=1)

_OUTCOME_SCHEMA = "msg_partition int, msg_offset bigint, customer string, score float, birthYear string, status string"
_CUSTOMER_RECORD_SCHEMA = f"email string, birthYear string, {MESSAGE_POSITION_SCHEMA}"
_SCORE_COLUMNS = ("customer", "score", *MESSAGE_ORDER)


class PendingScoreBuffer:
    """Buffers scores awaiting a customer record, then writes them to ``enriched`` or ``dead_letters``.

    A score is joined to the latest record sent up to ``wait`` after it, once the change topic's high watermark
    is ``disorder`` past that deadline. A batch with no changes means that topic has no backlog, so the
    scores' own timestamps count too, and an idle change topic does not block them.

    Each step stores its results and the remaining pending scores in a single write, so a job can stop
    at any point without losing or duplicating a score.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        wait: timedelta = MATCH_TIMEOUT,
        disorder: timedelta = ALLOWED_LATENESS,
    ) -> None:
        self.enriched = BatchAppendTable(spark, f"{output}/enriched", _OUTCOME_SCHEMA)
        self.dead_letters = BatchAppendTable(
            spark, f"{output}/dead_letters", _OUTCOME_SCHEMA
        )
        self._steps = BatchAppendTable(
            spark, f"{output}/state/steps", f"{_OUTCOME_SCHEMA}, msg_time timestamp"
        )
        self._records = MergeTable(
            spark,
            f"{output}/state/records",
            _CUSTOMER_RECORD_SCHEMA,
            lambda df: df.distinct(),
            sorted_by=["email", *MESSAGE_ORDER],
        )
        self._clock = HighWatermark(spark, f"{output}/state/clock")
        self._wait = wait
        self._disorder = disorder

    def admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch from both topics and resolve the scores whose deadline has passed."""
        with cached(batch_df):
            changes = batch_df.filter("customer IS NULL")
            scores = batch_df.filter("customer IS NOT NULL")
            self._clock.advance(changes, batch_id)
            self._records.merge(
                filter_complete_customers(changes).select(
                    "email", "birthYear", *MESSAGE_ORDER
                ),
                batch_id,
            )
            high_watermark = F.lit(self._clock.micros())
            if changes.isEmpty():
                high_watermark = F.greatest(
                    high_watermark,
                    F.lit(scores.agg(F.max(F.unix_micros("msg_time"))).first()[0]),
                )
            is_due = (
                F.unix_micros(
                    add_duration(F.col("msg_time"), self._wait + self._disorder)
                )
                < high_watermark
            )
            # Batches use even step IDs, leaving an odd ID free for close() after any batch.
            self._step(2 * batch_id, scores.select(*_SCORE_COLUMNS), is_due)

    def close(self) -> None:
        """Flush all pending scores at the end of the input. The job must not be running."""
        step_ids = self._steps.numbers()
        if step_ids:
            self._step(step_ids[-1] | 1, self.waiting().limit(0), F.lit(True))

    def waiting(self) -> DataFrame:
        return (
            self._steps.read(self._steps.numbers()[-1:])
            .filter("status = 'waiting'")
            .select(*_SCORE_COLUMNS)
        )

    def _step(self, step_id: int, new_scores: DataFrame, is_due: Column) -> None:
        for last_step_id in self._steps.numbers()[-1:]:
            self._deliver(last_step_id)
            if last_step_id >= step_id:
                return
        scores = self.waiting().unionByName(new_scores)
        pending = scores.filter(~F.coalesce(is_due, F.lit(False))).withColumn(
            "status", F.lit("waiting")
        )
        self._steps.write(
            self._settled(scores.filter(is_due)).unionByName(
                pending, allowMissingColumns=True
            ),
            step_id,
        )
        self._deliver(step_id)
        self._steps.discard_before(step_id)

    def _settled(self, scores: DataFrame) -> DataFrame:
        emails = scores.select(F.col("customer").alias("email")).distinct()
        records = self._records.parts_around(emails).join(emails, "email", "left_semi")
        joined = join_record_as_of(
            scores, records, add_duration(F.col("msg_time"), self._wait), ["birthYear"]
        )
        status = F.when(F.col("record").isNull(), "timed_out").otherwise("enriched")
        return joined.select(
            *_SCORE_COLUMNS, "record.birthYear", status.alias("status")
        )

    def _deliver(self, step_id: int) -> None:
        results = self._steps.read([step_id])
        self.enriched.write(results.filter("status = 'enriched'"), step_id)
        self.dead_letters.write(results.filter("status = 'timed_out'"), step_id)


def enrich_or_time_out(
    risk: Topic,
    changes: Topic,
    output: str,
    run: Run,
    wait: timedelta = MATCH_TIMEOUT,
    disorder: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Enrich each score with its customer record, or send it to the dead-letter output on timeout."""
    buffer = PendingScoreBuffer(risk.spark, output, wait, disorder)

    def start_query(risk: Topic, changes: Topic) -> StreamingQuery:
        scores = parse_events_with_customer(risk.stream()).select(*_SCORE_COLUMNS)
        entries = parse_first_entries(changes.stream()).select(
            "email", "birthDay", *MESSAGE_ORDER
        )
        combined = scores.unionByName(entries, allowMissingColumns=True)
        return run.each_batch(combined, buffer.admit, output)

    return start_ordered_replay([risk, changes], run, start_query)


def end_waits(
    spark: SparkSession, output: str, wait: timedelta = MATCH_TIMEOUT
) -> None:
    """Flush the pending scores of a stopped timeout job."""
    PendingScoreBuffer(spark, output, wait).close()


def risk_join_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a whole data directory through :func:`enrich_or_time_out` and return the union of both outputs."""
    dataset = Dataset(spark, data_dir)
    run, output = create_one_off_run(spark, "enrich-timeout")
    enrich_or_time_out(
        dataset.risk_topic, dataset.change_topic, output, run
    ).awaitTermination()
    buffer = PendingScoreBuffer(spark, output)
    buffer.close()
    return buffer.enriched.read().unionByName(buffer.dead_letters.read())
