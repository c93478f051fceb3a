"""Test that the rows read for a small micro-batch stay roughly constant as a job's state grows."""

from pathlib import Path

import pytest

from fallwatch.sinks import tables
from fallwatch.sources.dataset import Dataset
from fallwatch.streaming import alerts, graph, timeout
from fallwatch.streaming.run import Run
from tests.builders import add_file, at, risk, saved, write_dataset
from tests.compare import count_rows_read, to_sorted_tuples

JOBS = {
    "streaks": lambda dataset, *args: alerts.watch_streaks(dataset.risk_topic, *args),
    "overdue": lambda dataset, *args: alerts.watch_overdue(dataset.risk_topic, *args),
    "graph": lambda dataset, *args: graph.maintain_risk_graph(
        dataset.risk_topic, dataset.change_topic, *args
    ),
    "time-outs": lambda dataset, *args: timeout.enrich_or_time_out(
        dataset.risk_topic, dataset.change_topic, *args
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_small_batch_rows_read_stay_stable_as_state_grows_tenfold(spark, tmp_path, job):
    def measure_rows_read(num_customers: int) -> int:
        run_dir = tmp_path / str(num_customers)
        events = [
            risk(customer, n % 9, at(hours=-n))
            for n in range(num_customers)
            for customer in (f"user{n:05}", "desk")
        ]
        changes = [saved(f"user{n:05}", sent=at(hours=3)) for n in range(num_customers)]
        dataset = Dataset(
            spark, write_dataset(run_dir, risk_events=events, store_changes=changes)
        )
        job_args = (
            dataset,
            str(run_dir / "output"),
            Run(str(run_dir / "checkpoint"), until_caught_up=True),
        )
        job(*job_args).awaitTermination()
        add_file(
            Path(dataset.risk_topic.path),
            [risk("user00007", 8, at(hours=4)), risk("desk", 8, at(hours=9))],
        )
        return count_rows_read(
            spark, run_dir / "log", lambda: job(*job_args).awaitTermination()
        )

    assert measure_rows_read(20_000) < 1.5 * measure_rows_read(2_000)


def test_pushdown_filter_handles_arbitrary_strings_and_keeps_all_rows_above_key_limit(
    spark, monkeypatch
):
    names_df = spark.createDataFrame(
        [("",), ("o'\\é",), ("b",), ("c",), (None,)], "name string"
    )
    assert to_sorted_tuples(
        names_df.filter(
            tables.build_pushdown_filter(
                "name", names_df.filter("name NOT IN ('b', 'c')")
            )
        )
    ) == [("o'\\é",), ("",)]
    assert (
        to_sorted_tuples(
            names_df.filter(tables.build_pushdown_filter("name", names_df.limit(0)))
        )
        == []
    )
    monkeypatch.setattr(tables, "MOST_SOUGHT_KEYS", 3)
    assert names_df.filter(tables.build_pushdown_filter("name", names_df)).count() == 5
