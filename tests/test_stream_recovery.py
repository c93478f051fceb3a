"""Tests that streaming jobs produce the same rows regardless of batching, restarts and replays.

Each job reads the edge-case dataset incrementally, with one run per increment. One run's last commit is
deleted to simulate a crash just after the output was written, which forces Spark to replay that batch.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest

from fallwatch.crosscheck import duckdb_sql
from fallwatch.plans import publishing
from fallwatch.schemas import MESSAGE_ID
from fallwatch.sinks.outputs import FolderSink
from fallwatch.sinks.tables import MergeTable
from fallwatch.sources.dataset import DUMP_TIME, Dataset
from fallwatch.sources.topics import FolderTopic
from fallwatch.streaming import (
    alerts,
    archive,
    decode,
    enrich,
    graph,
    quarantine,
    routing,
    timeout,
    upserts,
    windows,
)
from fallwatch.streaming.run import Run
from tests.builders import add_file, delete_last_commit, make_df, write_dataset
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_tuples

NUM_INCREMENTS = 3


def read_folder(spark, output):
    return spark.read.parquet(output)


def read_verdicts(spark, output):
    timeout.end_waits(spark, output)
    return (
        spark.read.parquet(f"{output}/enriched")
        .union(spark.read.parquet(f"{output}/dead_letters"))
        .drop("batch")
    )


@dataclass
class RecoveryCase:
    job: Callable
    same_as: Callable
    read: Callable = read_folder
    in_time_order: bool = False


CASES = [
    RecoveryCase(decode.emit_birth_years, decode.customer_birth_year_stream),
    RecoveryCase(decode.emit_scores, decode.risk_score_stream),
    RecoveryCase(enrich.publish_enriched_scores, enrich.risk_enrich_publish_stream),
    RecoveryCase(
        partial(enrich.publish_enriched_scores, score_as_text=True),
        publishing.risk_publish_text_score,
    ),
    RecoveryCase(enrich.enrich_without_repeats, enrich.risk_enrich_once_stream),
    RecoveryCase(
        enrich.enrich_within_range, enrich.risk_join_bounded_stream, in_time_order=True
    ),
    RecoveryCase(enrich.enrich_from_listing, enrich.risk_static_join_stream),
    RecoveryCase(
        timeout.enrich_or_time_out,
        timeout.risk_join_timeout_stream,
        read_verdicts,
        in_time_order=True,
    ),
    RecoveryCase(
        graph.maintain_risk_graph, graph.risk_graph_stream, graph.read_risk_graph
    ),
    RecoveryCase(
        upserts.maintain_customer_table,
        upserts.customer_table_upsert_stream,
        upserts.read_customer_table,
    ),
    RecoveryCase(
        upserts.maintain_latest_scores,
        upserts.latest_score_upsert_stream,
        upserts.read_latest_scores,
    ),
    RecoveryCase(
        routing.route_by_set,
        routing.set_name_routing_stream,
        lambda spark, output: routing.count_by_set(spark.read.parquet(output)),
    ),
    RecoveryCase(
        quarantine.quarantine_changes,
        quarantine.store_change_quarantine,
        lambda spark, output: spark.read.parquet(f"{output}/quarantine").select(
            *MESSAGE_ID, "reason"
        ),
    ),
    RecoveryCase(
        quarantine.quarantine_risk_events,
        quarantine.risk_event_quarantine,
        lambda spark, output: spark.read.parquet(f"{output}/quarantine").select(
            *MESSAGE_ID, "reasons"
        ),
    ),
    RecoveryCase(
        windows.monitor_hours,
        windows.risk_hourly_window_stream,
        windows.read_hourly_figures,
    ),
    RecoveryCase(
        windows.track_four_week_levels,
        windows.risk_sliding_window_stream,
        windows.read_four_week_levels,
    ),
    RecoveryCase(
        windows.track_visits, windows.visit_session_stream, windows.read_visits
    ),
    RecoveryCase(
        alerts.watch_streaks, alerts.rising_risk_alert_stream, alerts.read_alerts
    ),
    RecoveryCase(
        alerts.watch_overdue, alerts.overdue_customer_stream, alerts.read_reminders
    ),
]


def run_incrementally(spark, tmp_path, tables, job, in_time_order=False) -> str:
    dataset = Dataset(
        spark, write_dataset(tmp_path / "data", customer_dump=tables["customer_dump"])
    )
    run_config = Run(str(tmp_path / "checkpoint"), until_caught_up=True)
    output = str(tmp_path / "output")
    available_args = {
        "risk": dataset.risk_topic,
        "topic": dataset.risk_topic,
        "changes": dataset.change_topic,
        "customer_dump": dataset.customer_dump,
        "dump_time": DUMP_TIME,
        "sink": FolderSink(output),
        "output": output,
        "run": run_config,
    }
    job_kwargs = {
        name: value
        for name, value in available_args.items()
        if name in inspect.signature(job).parameters
    }
    for increment in range(NUM_INCREMENTS):
        for name, topic in dataset.topics.items():
            rows = (
                sorted(tables[name], key=lambda row: row["msg_time"])
                if in_time_order
                else tables[name]
            )
            start, end = (
                len(rows) * i // NUM_INCREMENTS for i in (increment, increment + 1)
            )
            add_file(Path(topic.path), rows[start:end])
        job(**job_kwargs).awaitTermination()
        if increment == 1:
            delete_last_commit(run_config.checkpoint)
    return output


def test_long_running_job_compacts_tables_between_batches(
    spark, tmp_path, awkward, awkward_dir, monkeypatch
):
    monkeypatch.setattr(MergeTable, "compact_every", 2)
    for file_index in range(5):
        add_file(tmp_path / "topic", awkward["risk_events"][file_index::5])
    topic = FolderTopic(spark, str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    output = str(tmp_path / "output")
    alerts.watch_overdue(
        topic, output, Run(str(tmp_path / "checkpoint"), until_caught_up=True)
    ).awaitTermination()
    assert not Path(output, "state", "spells", "batches", "batch=0").exists()
    assert_matches_sql(
        alerts.read_reminders(spark, output),
        duckdb_sql(alerts.overdue_customer_stream),
        awkward_dir,
    )


def test_archive_deduplicates_messages_and_is_readable_as_topic(
    spark, tmp_path, awkward
):
    output = run_incrementally(
        spark, tmp_path, awkward, partial(archive.archive_topic, source="risk")
    )
    input_df = make_df(spark, awkward["risk_events"])
    archived_df = FolderTopic(spark, f"{output}/source=risk").read()
    assert_rows_equal(
        archived_df.select(input_df.columns), to_sorted_tuples(input_df.distinct())
    )
