"""Tests for streaming behaviour across micro-batches: output timing, state retention and state eviction."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from fallwatch.crosscheck import duckdb_sql
from fallwatch.plans.views import register_views
from fallwatch.schemas import MESSAGE_ID
from fallwatch.sinks.outputs import FolderSink
from fallwatch.sources.dataset import Dataset
from fallwatch.sources.topics import FolderTopic
from fallwatch.streaming import (
    alerts,
    decode,
    enrich,
    quarantine,
    routing,
    timeout,
    upserts,
    windows,
)
from fallwatch.streaming.lanes import plan_lanes
from fallwatch.streaming.run import Run
from tests.builders import (
    add_file,
    make_addition,
    at,
    delete_last_commit,
    record,
    make_removal,
    risk,
    saved,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_tuples


class StreamHarness:
    """Provide two empty input topics, a checkpoint and an output path for one streaming job."""

    def __init__(self, spark, folder: Path) -> None:
        dataset = Dataset(spark, write_dataset(folder / "data"))
        self.risk = dataset.risk_topic
        self.changes = dataset.change_topic
        self.run = Run(str(folder / "checkpoint"), until_caught_up=True)
        self.output = str(folder / "output")
        self.sink = FolderSink(self.output)

    def send(self, events=(), changes=()) -> None:
        add_file(Path(self.risk.path), events)
        add_file(Path(self.changes.path), changes)


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_query_stays_active_after_malformed_payloads(spark, rig, interval):
    query = decode.emit_birth_years(
        rig.changes, rig.sink, Run(rig.run.checkpoint, interval=interval)
    )
    try:
        # Synthetic corrupt records: an empty entry list, a one-character base64 value and invalid UTF-8.
        rig.send(
            changes=[
                record(make_addition()),
                record(make_addition(zSetEntries=[{"element": "e"}])),
                record(b"\xff"),
            ]
        )
        query.processAllAvailable()
        rig.send(changes=[saved("a@example.com", "1944-01-02")])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_tuples(spark.read.parquet(rig.output)) == [
        ("a@example.com", "1944")
    ]


def test_duplicate_messages_are_spread_across_join_state_partitions(spark, rig):
    events = [risk("desk", 1.0)] * 4_000 + [
        risk(f"user{i % 2_000}", 1.0) for i in range(8_000)
    ]
    rig.send(events, [saved("desk"), saved("desk")])
    original_conf = spark.conf.getAll
    enrich.emit_enriched_scores(
        rig.risk, rig.changes, rig.sink, rig.run
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
    assert spark.read.parquet(rig.output).count() == 2 * 4_000

    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(rig.run.checkpoint)
    )
    partition_sizes = [
        size for _, size in to_sorted_tuples(state_df.groupBy("partition_id").count())
    ]
    assert (
        sum(partition_sizes) == len(events) and max(partition_sizes) < len(events) / 4
    )
    with pytest.raises(ValueError, match="already fixed"):
        plan_lanes(rig.risk, rig.changes, rig.run.checkpoint)


@pytest.mark.parametrize(
    "job",
    [
        enrich.emit_enriched_scores,
        enrich.enrich_within_range,
        enrich.enrich_without_repeats,
    ],
)
def test_new_hot_key_is_salted_without_losing_matches(spark, rig, job):
    def send_and_process(events, changes):
        rig.send(events, changes)
        job(rig.risk, rig.changes, rig.sink, rig.run).awaitTermination()

    send_and_process(
        [risk("desk", -1, at(days=10))],
        [saved("desk", "1940-01-01"), record(None, at(days=10))],
    )
    send_and_process(
        [risk("desk", -2, at(days=10))], [saved("desk", "1941-01-01", at(days=10))]
    )
    delete_last_commit(rig.run.checkpoint)
    skewed_events = [
        risk("desk" if n % 2 else f"user{n}", n, at(days=11)) for n in range(4_000)
    ]
    send_and_process(skewed_events, [saved("desk", "1942-01-01", at(days=11))])

    expected = [
        (float(score), str(year))
        for score in (-1, -2, *range(1, 4_000, 2))
        for year in (1940, 1941, 1942)
    ]
    assert_rows_equal(
        spark.read.parquet(rig.output).select("score", "birthYear"), expected
    )
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(rig.run.checkpoint)
    )
    assert (
        max(
            size
            for _, size in to_sorted_tuples(state_df.groupBy("partition_id").count())
        )
        < len(skewed_events) / 4
    )


def make_unordered_topics(spark, folder: Path, tables) -> list[FolderTopic]:
    """Create both topics from files that each span the full time range, read at one file per micro-batch."""
    topic_names = "risk_events", "store_changes"
    for name in topic_names:
        for file_index in range(4):
            add_file(folder / name, tables[name][file_index::4])
    return [
        FolderTopic(spark, str(folder / name), {"maxFilesPerTrigger": "1"})
        for name in topic_names
    ]


@pytest.fixture
def small_files(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )


def test_running_bounded_join_sorts_new_files_and_matches_epoch_timestamps(
    spark, rig, small_files
):
    epoch = datetime(1970, 1, 1)
    query = enrich.enrich_within_range(
        rig.risk, rig.changes, rig.sink, Run(rig.run.checkpoint)
    )
    try:
        rig.send([risk("a", 1.0, sent=epoch)], [saved("a", sent=epoch)])
        query.processAllAvailable()
        assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert query.awaitTermination(1) and not spark.streams.active
    assert to_sorted_tuples(spark.read.parquet(rig.output)) == [
        ("a", 1.0, "1950", epoch, epoch)
    ]


def test_out_of_order_files_do_not_cause_timeouts(
    spark, rig, tmp_path, awkward, awkward_dir, small_files
):
    query = timeout.enrich_or_time_out(
        *make_unordered_topics(spark, tmp_path, awkward), rig.output, rig.run
    )
    query.awaitTermination()
    buffer = timeout.PendingScoreBuffer(spark, rig.output)
    buffer.close()
    assert len(query.recentProgress) > 1
    result_df = buffer.enriched.read().union(buffer.dead_letters.read())
    assert_matches_sql(
        result_df, duckdb_sql(timeout.risk_join_timeout_stream), awkward_dir
    )


def test_idle_change_topic_does_not_block_scores(spark, rig):
    buffer = timeout.PendingScoreBuffer(spark, rig.output)
    rig.send(changes=[saved("a")])
    for day in (0, 10, 20):
        rig.send([risk("a", day, at(days=day))])
        timeout.enrich_or_time_out(
            rig.risk, rig.changes, rig.output, rig.run
        ).awaitTermination()
        assert to_sorted_tuples(buffer.waiting().select("score")) == [(day,)]
    assert to_sorted_tuples(buffer.enriched.read().select("score")) == [(0,), (10,)]


def test_bounded_join_evicts_state_without_losing_matches(
    spark, rig, tmp_path, awkward, awkward_dir, small_files
):
    query = enrich.enrich_within_range(
        *make_unordered_topics(spark, tmp_path, awkward), rig.sink, rig.run
    )
    query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert sum(m.numRowsUpdated > 0 for m in state_metrics) > 1
    assert (
        sum(m.numRowsRemoved for m in state_metrics)
        > sum(m.numRowsUpdated for m in state_metrics) / 2
    )
    assert_matches_sql(
        spark.read.parquet(rig.output),
        duckdb_sql(enrich.risk_join_bounded_stream),
        awkward_dir,
    )


def test_pending_score_is_emitted_and_evicted_after_one_hour(spark, rig):
    buffer = timeout.PendingScoreBuffer(spark, rig.output)

    def process_available():
        timeout.enrich_or_time_out(
            rig.risk, rig.changes, rig.output, rig.run
        ).awaitTermination()

    rig.send(
        [risk("found", 1.0, at()), risk("lost", 2.0, at())],
        [saved("found", "1940-01-01", at(days=-400))],
    )
    process_available()
    assert (buffer.waiting().count(), buffer.enriched.read().count()) == (2, 0)

    corrections = [
        saved("found", "1941-01-01", at(hours=1)),
        saved("lost", sent=at(hours=1, milliseconds=1)),
    ]
    rig.send(
        [risk("lost", 3.0, at(hours=3))],
        [*corrections, record({"keys": []}, at(hours=3))],
    )
    process_available()
    assert to_sorted_tuples(buffer.enriched.read().select("score", "birthYear")) == [
        (1.0, "1941")
    ]
    assert to_sorted_tuples(
        buffer.dead_letters.read().select("score", "birthYear")
    ) == [(2.0, None)]
    assert to_sorted_tuples(buffer.waiting().select("score")) == [(3.0,)]

    buffer.close()
    buffer.close()
    rig.send([risk("found", 4.0, at(hours=4))], [record(None, at(days=1))])
    process_available()
    assert to_sorted_tuples(buffer.enriched.read().select("score")) == [
        (1.0,),
        (3.0,),
        (4.0,),
    ]
    assert buffer.waiting().isEmpty()


def test_alert_is_emitted_once_and_retracted_by_late_low_score(spark, rig):
    alert_changelog = alerts.StreakMonitor(spark, rig.output).alerts
    alert = ("a", at(hours=1), at(hours=3), 7.0)
    steps = [
        ([risk("a", 5, at(hours=1)), risk("a", 6, at(hours=2))], []),
        ([risk("a", 7, at(hours=3))], [(*alert, 1)]),
        ([risk("a", 8, at(hours=4)), risk("a", 7, at(hours=3))], []),
        (
            [risk("a", 0, at(hours=1.5))],
            [(*alert, -1), ("a", at(hours=2), at(hours=4), 8.0, 1)],
        ),
    ]
    for batch_id, (events, expected_changes) in enumerate(steps):
        rig.send(events)
        alerts.watch_streaks(rig.risk, rig.output, rig.run).awaitTermination()
        assert_rows_equal(alert_changelog.changes(batch_id), expected_changes)


def test_reminder_is_emitted_without_new_events_for_customer(spark, rig):
    reminder_changelog = alerts.OverdueMonitor(spark, rig.output).reminders
    reminder = ("a", at(), at(days=30))
    steps = [
        ([risk("a", 1, at()), record(None, at(days=30))], []),
        ([record(None, at(days=30, milliseconds=1))], [(*reminder, 1)]),
        ([risk("a", 1, at(days=20), at(days=31))], [(*reminder, -1)]),
    ]
    for batch_id, (events, expected_changes) in enumerate(steps):
        rig.send(events)
        alerts.watch_overdue(rig.risk, rig.output, rig.run).awaitTermination()
        assert_rows_equal(reminder_changelog.changes(batch_id), expected_changes)


@pytest.mark.parametrize(
    ("job", "read", "counted"),
    [
        (windows.track_visits, windows.read_visits, 2),
        (windows.track_four_week_levels, windows.read_four_week_levels, 2 * 4),
    ],
)
def test_drops_readings_beyond_allowed_lateness(spark, rig, job, read, counted):
    latest_event = risk("a", 1, at(days=50))
    for events in (
        [latest_event],
        [latest_event, risk("a", 2, at(days=49)), risk("a", 3, at())],
    ):
        rig.send(events)
        job(rig.risk, rig.output, rig.run, timedelta(days=7)).awaitTermination()
    assert sum(row.readings for row in read(spark, rig.output).collect()) == counted


def test_late_events_go_to_side_output(spark, rig):
    rig.send(
        [
            risk("a", 1, at(), at(hours=24)),
            risk(None, 2, at(), at(hours=24, milliseconds=1)),
        ]
    )
    windows.monitor_hours(rig.risk, rig.output, rig.run).awaitTermination()
    monitor = windows.HourlyMonitor(spark, rig.output)
    assert to_sorted_tuples(monitor.late_events.read().select("customer", "score")) == [
        (None, 2.0)
    ]
    assert to_sorted_tuples(monitor.figures()) == [(at(), 1, 1, 1.0, 1.0)]


@pytest.mark.parametrize(
    ("job", "gate", "table"),
    [
        (quarantine.quarantine_risk_events, quarantine.risk_gate, "risk_events"),
        (quarantine.quarantine_changes, quarantine.change_gate, "store_changes"),
    ],
)
def test_quarantine_accounts_for_every_record_and_preserves_raw_bytes(
    spark, rig, awkward_dir, job, gate, table
):
    topic = Dataset(spark, awkward_dir).topics[table]
    job(topic, rig.output, rig.run).awaitTermination()
    outputs = gate(spark, rig.output)
    input_df = topic.read()
    accepted_df = outputs.accepted.read()
    rejected_df = outputs.quarantine.read()
    assert_rows_equal(
        accepted_df.select(*MESSAGE_ID).union(rejected_df.select(*MESSAGE_ID)),
        to_sorted_tuples(input_df.select(*MESSAGE_ID)),
    )
    raw_cols = [*MESSAGE_ID, "key", "value"]
    assert set(to_sorted_tuples(rejected_df.select(raw_cols))) <= set(
        to_sorted_tuples(input_df.select(raw_cols))
    )


def test_routes_each_set_to_its_own_partition_regardless_of_name(rig):
    set_names = ["Customer", "customer", "", "remainder", "../up", "ü" * 500]
    rig.send(
        changes=[record(make_addition("m", to=name)) for name in set_names]
        + [record(make_removal("m"))]
    )
    routing.route_by_set(rig.changes, rig.output, rig.run).awaitTermination()
    assert (
        len({folder.name.lower() for folder in Path(rig.output).glob("route=*")})
        == len(set_names) + 1
    )


def test_new_checkpoint_rejects_existing_output(rig):
    rig.send([risk("a", 1)])
    upserts.maintain_latest_scores(rig.risk, rig.output, rig.run).awaitTermination()
    with pytest.raises(ValueError, match="needs a new output"):
        upserts.maintain_latest_scores(
            rig.risk, rig.output, Run(f"{rig.run.checkpoint}-new", until_caught_up=True)
        )


def test_existing_checkpoint_rejects_new_or_mismatched_output(rig):
    rig.send([risk("a", 1)])
    other_run_config = Run(f"{rig.run.checkpoint}-other", until_caught_up=True)
    for output, run_config in [
        (rig.output, rig.run),
        (f"{rig.output}-other", other_run_config),
    ]:
        upserts.maintain_latest_scores(rig.risk, output, run_config).awaitTermination()
    with pytest.raises(ValueError, match="needs a new checkpoint"):
        upserts.maintain_latest_scores(rig.risk, f"{rig.output}-new", rig.run)
    with pytest.raises(ValueError, match="was written with the checkpoint"):
        upserts.maintain_latest_scores(rig.risk, f"{rig.output}-other", rig.run)


def test_streaming_views_match_batch_schemas_and_support_sql_joins(spark, rig):
    rig.send([risk("a", 1.5), risk("b", 2.5)], [saved("a", "1944-01-02")])
    schemas = {
        name: spark.table(name).schema
        for name in register_views(rig.risk.read(), rig.changes.read())
    }
    sql = "SELECT birthYear, score FROM email_birth_year JOIN CustomerRisk ON email = customer"
    decode.emit_query_results(
        rig.risk, rig.changes, sql, rig.sink, rig.run
    ).awaitTermination()
    assert all(
        spark.table(name).isStreaming and spark.table(name).schema == schema
        for name, schema in schemas.items()
    )
    assert to_sorted_tuples(spark.read.parquet(rig.output)) == [("1944", 1.5)]
