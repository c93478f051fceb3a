"""Tests that compare sketch estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest

from fallwatch.operators.risk import readings
from fallwatch.plans.engagement import (
    estimate_active_customers,
    active_customers_approx,
    daily_sketches,
    read_active_customers,
)
from fallwatch.plans.population import (
    QUANTILES,
    graph_point_sample,
    sample_graph_points,
    score_quantiles_approx,
)
from fallwatch.sources.dataset import Dataset
from tests.compare import query_decoded_rows, to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_birth_year(rows) -> dict[str, list[tuple]]:
    readings_by_year = defaultdict(list)
    for *reading, year in rows:
        readings_by_year[year].append(tuple(reading))
    return readings_by_year


@pytest.fixture
def all_readings(data_dir) -> dict[str, list[tuple]]:
    sql = "SELECT customer, risk_time, score, birthYear FROM readings JOIN last_records ON customer = email"
    return group_by_birth_year(query_decoded_rows(sql, data_dir))


def test_active_customer_estimates_are_within_tolerance(spark, data_dir):
    customers_by_day = defaultdict(set)
    for day, customer in query_decoded_rows(
        "SELECT risk_time::DATE, customer FROM risk_rows", data_dir
    ):
        if day and customer is not None:
            customers_by_day[day].add(customer)
    estimates = to_sorted_tuples(active_customers_approx(spark, data_dir))
    assert sorted(day for day, _, _ in estimates) == sorted(customers_by_day)
    for day, daily_estimate, trailing_estimate in estimates:
        trailing_customers = set().union(
            *(customers_by_day.get(day - timedelta(days=lag), ()) for lag in range(30))
        )
        assert (daily_estimate, trailing_estimate) == pytest.approx(
            (len(customers_by_day[day]), len(trailing_customers)), rel=0.05, abs=2
        )


def test_stored_sketches_support_arbitrary_date_ranges(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sketch_dir = str(tmp_path / "sketches")
    active_customers_approx(spark, sample_dir, sketch_dir)
    for start, end in [
        ("2025-02-10", "2025-05-03"),
        ("2025-02-10", "2025-02-10"),
        ("2020-01-01", "2020-12-31"),
    ]:
        sql = f"SELECT count(DISTINCT customer) FROM risk_rows WHERE risk_time::DATE BETWEEN '{start}' AND '{end}'"
        ((exact_count,),) = query_decoded_rows(sql, sample_dir)
        estimate_df = read_active_customers(
            spark, sketch_dir, date.fromisoformat(start), date.fromisoformat(end)
        )
        assert estimate_df.first().customers == pytest.approx(exact_count, rel=0.05)


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(200_000).selectExpr(
        "binary(to_json(struct(id AS customer, '2025-03-03' AS riskDate))) value"
    )
    sketches_df = daily_sketches(events_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert estimate_active_customers(
        sketches_df
    ).first().daily_customers == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(
    spark, data_dir, all_readings
):
    quantile_rows = to_sorted_tuples(score_quantiles_approx(spark, data_dir))
    assert sorted(year for year, *_ in quantile_rows) == sorted(all_readings)
    for year, count, *estimates in quantile_rows:
        scores = sorted(score for _, _, score in all_readings[year])
        assert count == len(scores) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in scores
            assert bisect_left(scores, estimate) <= (quantile + 0.01) * count
            assert bisect_right(scores, estimate) >= (quantile - 0.01) * count


def ks_statistic(sample: list, population: list) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the two empirical CDFs."""
    sample, population = sorted(sample), sorted(population)
    return max(
        abs(
            bisect_right(sample, x) / len(sample)
            - bisect_right(population, x) / len(population)
        )
        for x in population
    )


def test_graph_sample_has_expected_size_and_distribution(spark, data_dir, all_readings):
    samples = group_by_birth_year(to_sorted_tuples(graph_point_sample(spark, data_dir)))
    assert samples.keys() == all_readings.keys()
    for year, sample in samples.items():
        population = all_readings[year]
        assert len(set(sample)) == len(sample) == min(200, len(population)) and set(
            sample
        ) <= set(population)
        for column in (1, 2):
            assert (
                ks_statistic(
                    [row[column] for row in sample], [row[column] for row in population]
                )
                <= 0.2
            )


def test_graph_sample_does_not_depend_on_row_order(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    scores_df = readings(dataset.risk_events)
    reordered_df = scores_df.repartition(5).sortWithinPartitions("score")
    assert to_sorted_tuples(
        sample_graph_points(scores_df, dataset.store_changes, 5)
    ) == to_sorted_tuples(sample_graph_points(reordered_df, dataset.store_changes, 5))
