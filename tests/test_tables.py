"""Tests that tables commit each batch exactly once, despite retries and partial writes."""

import math
from datetime import UTC
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from fallwatch.plans.daily import DailySummary, refresh_daily_summary
from fallwatch.plans.publishing import backfill
from fallwatch.session import new_scratch_path, get_shared_dir
from fallwatch.sinks.outputs import append_partitioned
from fallwatch.sinks.tables import BatchAppendTable, MergeTable, SnapshotTable
from fallwatch.sources.dataset import Dataset
from fallwatch.streaming.archive import open_topic_archive
from tests.builders import add_file, at, make_df, record, risk, saved, write_dataset
from tests.compare import (
    assert_rows_equal,
    physical_plan,
    count_rows_read,
    to_sorted_tuples,
)


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_sum_table(spark, path) -> MergeTable:
    return MergeTable(spark, str(path), "id bigint, n bigint", add_up)


def make_ones_df(spark):
    return spark.range(2, numPartitions=1).withColumn("n", F.lit(1))


def list_subdirectory_names(path) -> set[str]:
    return {child.name for child in path.iterdir() if child.is_dir()}


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchAppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.write(
            spark.range(50, 60).selectExpr(
                "if(id < 59, id, raise_error('lost')) AS id"
            ),
            1,
        )
    assert table.numbers() == [0]

    table.write(spark.range(2, 3), 1)
    table.write(spark.range(70, 80), 1)
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,)]
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]


def test_append_ignores_orphaned_task_output_from_killed_job(spark, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202503030000000000_0001_m_000000" / "n=1"
    )
    spark.range(90, 99).write.parquet(str(orphaned_task_dir))
    append_partitioned(make_ones_df(spark), str(tmp_path), "n")
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [(0, 1), (1, 1)]


def test_compaction_preserves_data_and_bounds_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergeTable, "compact_every", 2)
    table = make_sum_table(spark, tmp_path)
    for batch_id in range(7):
        table.merge(make_ones_df(spark), batch_id)
        table.merge(make_ones_df(spark), batch_id)
    table.merge(make_ones_df(spark), 0)
    assert to_sorted_tuples(table.read()) == [(0, 7), (1, 7)]
    assert table.parts(before=6).agg(F.sum("n")).first()[0] == 12
    assert list_subdirectory_names(tmp_path / "snapshots") == {"batch=3", "batch=5"}
    assert list_subdirectory_names(tmp_path / "batches") == {
        "batch=4",
        "batch=5",
        "batch=6",
    }


def test_compaction_retains_directories_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(MergeTable, "compact_every", 1)
    make_sum_table(spark, tmp_path).merge(make_ones_df(spark), 0)
    table = make_sum_table(spark, tmp_path)
    for batch_id in range(1, 4):
        table.merge(make_ones_df(spark), batch_id)
    assert to_sorted_tuples(table.read()) == [(0, 4), (1, 4)]
    assert list_subdirectory_names(tmp_path / "batches") == {
        "batch=0",
        "batch=2",
        "batch=3",
    }


def test_small_batches_do_not_rewrite_large_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeTable, "compact_every", 4)
    table = make_sum_table(spark, tmp_path)
    table.merge(spark.range(100_000).withColumn("n", F.lit(1)), 0)
    for batch_id in range(1, 101):
        table.merge(make_ones_df(spark), batch_id)
    large_snapshots = {
        file.parent.name
        for file in (tmp_path / "snapshots").glob("*/*.parquet")
        if file.stat().st_size > 9_999
    }
    assert (
        large_snapshots == {"batch=3"}
        and len(list_subdirectory_names(tmp_path / "snapshots")) <= 3
    )
    assert to_sorted_tuples(table.read().groupBy("n").count()) == [
        (1, 99_998),
        (101, 2),
    ]


def test_archive_skips_files_outside_batch_time_range(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    archive = open_topic_archive(spark, str(tmp_path), "risk")
    for hour in range(3):
        days = archive.add(
            make_df(
                spark, [record("x", at(hours=hour, seconds=n)) for n in range(100)]
            ),
            hour,
        )
    timestamp_micros = int(at(hours=1).replace(tzinfo=UTC).timestamp()) * 1_000_000
    archived_df = archive.between(days, timestamp_micros, timestamp_micros)
    assert "GreaterThanOrEqual(msg_time" in physical_plan(archived_df)
    assert count_rows_read(spark, tmp_path / "log", archived_df.collect) == 100


def test_latest_snapshot_contains_full_table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint, n bigint", add_up)
    for batch_id in (0, 1, 1, 2):
        table.merge(make_ones_df(spark), batch_id)
    assert list_subdirectory_names(tmp_path) == {"batch=1", "batch=2"}
    assert (
        to_sorted_tuples(spark.read.parquet(str(tmp_path / "batch=2")))
        == to_sorted_tuples(table.read())
        == [(0, 3), (1, 3)]
    )


def test_backfill_rerun_appends_only_new_rows(spark, tmp_path):
    events = [
        risk("a", 1.0, at(hours=1)),
        risk("a", "NaN", at(days=1)),
        record({"customer": "a"}),
    ]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path / "data", risk_events=events, store_changes=[saved("a")]
        ),
    )
    output = str(tmp_path / "table")
    initial_rows = [(1.0, at().date()), (math.nan, at(days=1).date()), (None, None)]
    for new_records, expected in [
        ([], initial_rows),
        ([], initial_rows),
        ([saved("a")], initial_rows * 2),
    ]:
        add_file(Path(dataset.change_topic.path), new_records)
        backfill(dataset.risk_topic, dataset.change_topic, output)
        assert_rows_equal(
            spark.read.parquet(output).select("score", "riskDate"), expected
        )


def test_incremental_load_updates_only_days_with_new_data(spark, tmp_path):
    late_arrival = at(days=10)
    events = [risk("a", 1.0, at()), risk("a", 2.0, at(days=1))]
    events += [
        risk("a", 1.0, at(), late_arrival),
        risk("b", 4.0, at(days=1), late_arrival),
    ]
    topic = Dataset(
        spark, write_dataset(tmp_path / "data", risk_events=events)
    ).risk_topic
    output = str(tmp_path / "summary")
    load_boundary = late_arrival.replace(tzinfo=UTC)
    expected = [(at().date(), 1, 1, 1.0, 1), (at(days=1).date(), 2, 2, 3.0, 2)]
    daily_table = DailySummary(spark, output).days
    for _ in range(2):
        refresh_daily_summary(topic, output, 1, end=load_boundary)
        refresh_daily_summary(topic, output, 1)
        refresh_daily_summary(topic, output, 2, start=load_boundary)
        assert_rows_equal(daily_table.read(), expected)
    assert_rows_equal(daily_table.batch(2), expected[1:])

    refresh_daily_summary(topic, output, 3)
    assert_rows_equal(daily_table.read(), expected)


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/fallwatch/job-")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", None))
