"""Test the physical plan properties that determine performance at scale."""

from unittest.mock import Mock, patch

import pytest

from fallwatch.models import age_trend
from fallwatch.plans import (
    decoding,
    identity,
    join_audits,
    population,
    publishing,
    score_history,
    sets,
)
from fallwatch.sources.dataset import Dataset
from tests.compare import physical_plan, get_salted_join_operators


@pytest.fixture
def plan_of(spark, awkward_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    return lambda query: physical_plan(query(spark, awkward_dir))


def test_customer_decoding_parses_each_layer_once_prunes_columns_and_avoids_shuffle(
    plan_of,
):
    plan = plan_of(decoding.customer_birth_years)
    assert plan.count("from_json(") == 2
    assert "ReadSchema: struct<value:binary>" in plan and "Exchange" not in plan


def test_publishing_avoids_python_udfs_and_uses_equi_joins(plan_of):
    plan = plan_of(publishing.numeric_score_messages)
    assert plan.count("from_json(") == 3
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_dump_time_filter_is_pushed_down_to_scan(plan_of):
    assert "LessThan(msg_time" in plan_of(sets.customer_dump_reconcile)


@pytest.mark.parametrize(
    "query", [score_history.top_risk_customers, population.graph_point_sample]
)
def test_top_n_queries_apply_limit_before_shuffle(plan_of, query):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(query).splitlines()
    )


def test_hot_customers_query_reuses_exchange(spark, awkward_dir):
    hot_customers_df = join_audits.hot_customers_approx(spark, awkward_dir)
    hot_customers_df.collect()
    assert "ReusedExchange" in physical_plan(hot_customers_df)


def test_record_key_recovery_does_not_broadcast_customers(spark, awkward_dir):
    assert (
        get_salted_join_operators(join_audits.record_key_recovery(spark, awkward_dir))
        == ["SortMergeJoin"] * 2
    )


def test_numeric_score_messages_use_sort_merge_join(spark, awkward_dir):
    assert get_salted_join_operators(
        publishing.numeric_score_messages(spark, awkward_dir)
    ) == ["SortMergeJoin"]


def test_text_score_messages_use_sort_merge_join(spark, awkward_dir):
    assert get_salted_join_operators(
        publishing.text_score_messages(spark, awkward_dir)
    ) == ["SortMergeJoin"]


def test_backfill_uses_sort_merge_join(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    with patch.object(publishing, "append_partitioned") as mock_append:
        publishing.backfill(
            dataset.risk_topic, dataset.change_topic, str(tmp_path / "scores")
        )
    assert get_salted_join_operators(mock_append.call_args.args[0]) == ["SortMergeJoin"]


def test_risk_customer_join_broadcasts_neither_side(plan_of):
    assert "Broadcast" not in plan_of(publishing.risk_customer_join)


def test_person_risk_summary_uses_sort_merge_join(spark, awkward_dir):
    with patch.object(identity, "materialize", side_effect=lambda df: df):
        assert set(
            get_salted_join_operators(identity.person_risk_summary(spark, awkward_dir))
        ) == {"SortMergeJoin"}


def test_score_age_regression_uses_sort_merge_join(spark, awkward_dir):
    assert get_salted_join_operators(
        age_trend.score_age_regression(spark, awkward_dir)
    ) == ["SortMergeJoin"]


def test_publish_history_uses_sort_merge_join(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    sink = Mock()
    publishing.publish_history(
        dataset.risk_topic, dataset.change_topic, sink, score_as_text=True
    )
    assert get_salted_join_operators(sink.write.call_args.args[0]) == ["SortMergeJoin"]
