"""Test the models against exact solutions, held-out data and synthetic cases."""

import math
import random
import string
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fallwatch.models import (
    age_trend,
    assessor_bias,
    falls,
    forecast,
    linkage,
    rhythm,
    segments,
)
from fallwatch.schemas import ADDRESS_PAIR_SCHEMA
from fallwatch.sources.dataset import Dataset
from tests.awkward import KNOWN_EMAILS, HOT_EMAIL
from tests.builders import (
    make_addition,
    as_bytes,
    at,
    make_df,
    person,
    record,
    risk,
    saved,
    make_step_test,
    write_dataset,
)
from tests.compare import assert_rows_equal, query_decoded_rows, to_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        assessor_bias.assessor_timing_bias,
        forecast.next_score_forecast,
        forecast.upcoming_score_forecast,
        falls.fall_prediction,
        falls.current_fall_risk,
        segments.customer_risk_segments,
        linkage.customer_record_linkage,
        rhythm.step_test_anomaly_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert to_sorted_tuples(query(spark, empty_dir)) == []


def test_age_trend_is_null_for_constant_scores(spark, tmp_path):
    events = [risk("a", 0.1, at()), risk("a", 0.1, at(days=9))]
    data_dir = write_dataset(tmp_path, risk_events=events, store_changes=[saved("a")])
    assert to_sorted_tuples(age_trend.score_age_regression(spark, data_dir)) == [
        (2, None, None, None)
    ]


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_assessor_effects_match_dense_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """SELECT DISTINCT test_id, customer, assessor_id, epoch(stopped_at) - epoch(started_at) FROM step_tests
                WHERE customer NOT NULL AND assessor_id NOT NULL AND len(step_ms) >= 30 AND stopped_at > started_at"""
    _, customers, assessors, seconds = zip(*query_decoded_rows(sql, data_dir))
    assessor_dummies, customer_dummies = (
        pd.get_dummies(pd.Series(column), dtype=float)
        for column in (assessors, customers)
    )
    design = np.hstack([assessor_dummies, customer_dummies])
    penalties = np.diag(
        [10] * assessor_dummies.shape[1] + [1] * customer_dummies.shape[1]
    )
    effects = np.linalg.solve(
        design.T @ design + penalties, design.T @ (np.array(seconds) - np.mean(seconds))
    )

    actual = to_sorted_tuples(assessor_bias.assessor_timing_bias(spark, data_dir))
    assert {key: test_count for key, test_count, _ in actual} == Counter(assessors)
    assert {key: bias for key, _, bias in actual} == pytest.approx(
        dict(zip(assessor_dummies.columns, effects)), abs=0.01
    )


def mse_ratio_to_baseline(spark, data_dir: str, model_path: str) -> float:
    """Return the forecast's MSE divided by that of a least-squares fit on the previous three scores."""
    sql = """SELECT risk_time >= '2025-06-01', score,
                       1, lag(score, 1) OVER w, lag(score, 2) OVER w, lag(score, 3) OVER w
                FROM readings WINDOW w AS (PARTITION BY customer ORDER BY risk_time, score)
                QUALIFY row_number() OVER w > 3"""
    samples = np.array(query_decoded_rows(sql, data_dir))
    held_out = samples[:, 0] == 1
    scores = samples[:, 1]
    features = samples[:, 2:]
    weights = np.linalg.lstsq(features[~held_out], scores[~held_out])[0]

    results = np.array(
        [
            row[2:]
            for row in to_sorted_tuples(
                forecast.next_score_forecast(spark, data_dir, model_path)
            )
        ]
    )
    assert sorted(results[:, 0]) == sorted(scores[held_out])
    return np.mean((results[:, 0] - results[:, 1]) ** 2) / np.mean(
        (features[held_out] @ weights - scores[held_out]) ** 2
    )


@pytest.mark.parametrize(
    "wild", [[], [risk("c1", 3e38, at(days=92))]], ids=["high", "wild"]
)
def test_forecast_error_stays_near_baseline_with_large_scores(spark, tmp_path, wild):
    rng, events = random.Random(5), list(wild)
    for customer in range(150):
        walk_times = [rng.gauss(0, 2) for _ in range(43)]
        for i in range(40):
            change = sum(walk_times[i + 2 : i + 4]) - sum(walk_times[i : i + 2])
            events.append(
                risk(
                    f"c{customer}",
                    round(change) + 200 * (customer % 10 == 0),
                    at(days=3 * i),
                )
            )
    assert (
        mse_ratio_to_baseline(
            spark, write_dataset(tmp_path, risk_events=events), f"{tmp_path}/model"
        )
        <= 1.1
    )


def test_forecast_outperforms_three_lag_baseline(spark, sample_dir, tmp_path):
    model_path = str(tmp_path / "model.json")
    assert mse_ratio_to_baseline(spark, sample_dir, model_path) < 1
    assert len(forecast.Forecaster.load(spark, model_path).long.weights) == 6


def test_forecast_has_no_target_leakage_and_tolerates_outliers(spark, tmp_path):
    history = [
        risk("a", score, at(days=day))
        for day, score in enumerate([1, 4, 2, 3e38, 5, 3, 1, 2, 6, 0])
    ]

    def predict(name: str, score: float) -> list[float]:
        data_dir = write_dataset(
            tmp_path / name, risk_events=[*history, risk("a", score, at(days=100))]
        )
        return [
            row[-1]
            for row in to_sorted_tuples(forecast.next_score_forecast(spark, data_dir))
        ]

    (first,), (second,) = predict("low", -50), predict("high", 50)
    assert math.isfinite(first) and first == pytest.approx(second)


def test_forecast_is_zero_without_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, risk_events=[risk("a", day, at(days=day)) for day in range(100, 104)]
    )
    assert to_sorted_tuples(forecast.next_score_forecast(spark, data_dir)) == [
        ("a", at(days=103), 103.0, 0.0)
    ]


def test_upcoming_forecast_matches_prediction_for_next_reading(
    spark, tmp_path, awkward, awkward_dir
):
    customers = [
        customer
        for (customer,) in query_decoded_rows(
            "SELECT DISTINCT customer FROM readings", awkward_dir
        )
    ]
    next_readings = [risk(customer, 1, at(days=200)) for customer in customers]
    extended_dir = write_dataset(
        tmp_path / "later", risk_events=awkward["risk_events"] + next_readings
    )
    model_path = str(tmp_path / "model.json")
    predictions = to_sorted_tuples(
        forecast.next_score_forecast(spark, extended_dir, model_path)
    )
    assert_rows_equal(
        forecast.upcoming_score_forecast(spark, awkward_dir, model_path).drop(
            "last_scored_at"
        ),
        [
            (customer, predicted)
            for customer, time, _, predicted in predictions
            if time == at(days=200)
        ],
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_fall_predictions_outperform_age_baseline_and_are_calibrated(spark, sample_dir):
    sql = """SELECT followup_id, fell, (SELECT arg_max(period_start - born, msg_time) FROM records
                                           WHERE email = customer AND msg_time < period_start)
                FROM fall_followups WHERE period_start >= '2025-06-01'"""
    followups = pd.DataFrame(
        query_decoded_rows(sql, sample_dir), columns=["id", "fell", "age"]
    )
    actual = pd.DataFrame(
        to_sorted_tuples(falls.fall_prediction(spark, sample_dir)),
        columns=["id", "fell", "chance"],
    )
    assert (
        actual[["id", "fell"]].equals(followups[["id", "fell"]])
        and actual.chance.between(0, 1).all()
    )

    labelled = (
        followups.assign(chance=actual.chance)
        .dropna(subset="fell")
        .astype({"fell": bool})
    )
    age_auc = area_under_curve(
        labelled.fell, labelled.age.fillna(labelled.age.median())
    )
    assert area_under_curve(labelled.fell, labelled.chance) > age_auc
    assert labelled.chance.mean() == pytest.approx(labelled.fell.mean(), abs=0.05)


def test_fall_features_use_only_messages_sent_before_period_start(spark):
    start = at(days=10)
    followups = [
        {"followup_id": followup_id, "customer": customer, "period_start": start.date()}
        for followup_id, customer in enumerate(["a", "b", None])
    ]
    events = [
        risk("a", 5, at()),
        risk("a", 5, at(), at(days=1)),
        risk("a", 50, at(days=1), start),
        risk("b", 1, start),
    ]
    changes = [
        saved("a", "1945-03-13", at()),
        saved("a", "unknown", at(days=1)),
        saved("a", "1930-01-01", start),
    ]
    updates_df = falls.daily_customer_updates(
        make_df(spark, events), make_df(spark, changes)
    )
    features_df = falls.followup_features(
        make_df(spark, followups, "fall_followups"), updates_df
    )
    expected = [
        (0, 80.0, 1.0, math.log(6)),
        (1, None, None, None),
        (2, None, None, None),
    ]
    assert_rows_equal(features_df.select("followup_id", *falls.FEATURES), expected)


def test_held_out_labels_do_not_affect_fall_predictions(
    spark, tmp_path, awkward, awkward_dir
):
    followups = awkward["fall_followups"]
    followups = [
        row | {"fell": True} if row["period_start"] >= falls.TRAIN_BEFORE else row
        for row in followups
    ]

    def predict_probabilities(data_dir: str) -> dict[int, float]:
        return dict(
            to_sorted_tuples(falls.fall_prediction(spark, data_dir).drop("fell"))
        )

    altered_dir = write_dataset(tmp_path, **awkward | {"fall_followups": followups})
    assert predict_probabilities(altered_dir) == pytest.approx(
        predict_probabilities(awkward_dir), abs=1e-6
    )


def test_current_fall_risk_matches_followup_starting_tomorrow(
    spark, tmp_path, awkward, awkward_dir
):
    customers = [HOT_EMAIL, *KNOWN_EMAILS]
    ((tomorrow,),) = to_sorted_tuples(
        falls.current_fall_risk(spark, awkward_dir).select("period_start").distinct()
    )
    followups = [
        {"followup_id": -1 - i, "customer": customer, "period_start": tomorrow}
        for i, customer in enumerate(customers)
    ]
    extended_dir = write_dataset(
        tmp_path / "called",
        **awkward | {"fall_followups": awkward["fall_followups"] + followups},
    )
    model_path = str(tmp_path / "model.json")
    predictions = to_sorted_tuples(
        falls.fall_prediction(spark, extended_dir, model_path).where("followup_id < 0")
    )
    current_df = falls.current_fall_risk(spark, awkward_dir, model_path)
    assert_rows_equal(
        current_df.where(current_df.customer.isin(customers)).select(
            "customer", "fall_probability"
        ),
        [
            (customers[-1 - followup_id], probability)
            for followup_id, _, probability in predictions
        ],
    )


def test_current_fall_risk_covers_all_known_customers_with_unclipped_drift(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path,
        risk_events=[risk("scored", 1_000), risk("wild", -3e38)],
        store_changes=[
            saved("ageless", "unknown"),
            record(make_addition("plain", person("imported", None))),
        ],
        customer_dump=[
            {"member_text": as_bytes(person("dumped")).decode(), "set_score": 0.0}
        ],
    )
    actual_df = falls.current_fall_risk(spark, data_dir).select(
        "customer", "drift", "fall_probability"
    )
    drifts = {
        "scored": 200.0,
        "wild": float(np.float32(-3e38)) / 5,
        "ageless": None,
        "imported": None,
        "dumped": None,
    }
    assert_rows_equal(actual_df, [(*row, 0.5) for row in drifts.items()])


def test_segments_converge_with_inertia_no_worse_than_quadrants(
    spark, sample_dir, tmp_path
):
    model_path = str(tmp_path / "model.json")
    result_df = segments.customer_risk_segments(spark, sample_dir, model_path)
    sql = "SELECT customer, avg(score), stddev_pop(score) FROM readings GROUP BY customer HAVING count(*) >= 5"
    assert_rows_equal(result_df.drop("segment"), query_decoded_rows(sql, sample_dir))

    pdf = result_df.toPandas()
    points = pdf[list(segments.FEATURE_COLUMNS)] / pdf[
        list(segments.FEATURE_COLUMNS)
    ].std(ddof=0)
    centroids = points.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.spread.is_monotonic_increasing
    )
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == pdf.segment).mean() >= 0.97

    def compute_inertia(groups) -> float:
        return ((points - points.groupby(groups).transform("mean")) ** 2).sum().sum()

    assert compute_inertia(pdf.segment) <= compute_inertia(
        [points[name] > points[name].median() for name in points]
    )
    assert len(segments.Segmentation.load(spark, model_path).centres) == 4


def test_segmentation_reseeds_empty_clusters_and_ignores_constant_feature(spark):
    profiles_df = spark.range(400).selectExpr(
        "double(id % 4 * 10 + id / 400) AS mean_score", "0.1D AS spread"
    )
    model = segments.fit_segmentation(profiles_df)
    assert model.scales[1] == 0
    assert sorted(
        segment
        for segment, _ in to_sorted_tuples(profiles_df.groupBy(model.segment()).count())
    ) == [0, 1, 2, 3]


def test_identical_customers_form_one_segment(spark):
    assert segments.fit_segmentation(
        spark.range(9).selectExpr("1D AS mean_score", "2D AS spread")
    ).centres == [[1, 2]]


def make_random_person(rng: random.Random, email: str) -> dict:
    name = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)).title() for _ in range(2)
    )
    birth_date = date(1930, 1, 1) + timedelta(days=rng.randrange(11_000))
    return person(email, birth_date.isoformat(), f"555{rng.randrange(10**7):07}", name)


def make_duplicate_variant(original: dict, variant: int) -> dict:
    given, family = original["customerName"].split()
    phone, (year, month, day) = original["phone"], original["birthDay"].split("-")
    overrides = [
        {
            "customerName": f"{family.upper()}, {given}",
            "phone": f"({phone[:3]}) {phone[3:]}",
        },
        {
            "customerName": f'{given} "Bee" {family}'.replace("e", "é"),
            "birthDay": f"{day}/{month}/{year}",
        },
        {"customerName": f"{given}e {family}"},
        {"phone": phone[::-1]},
        {"birthDay": f"{int(year) - 4}-{month}-{day}"},
        {"customerName": None},
        {"birthDay": "unknown"},
    ]
    return (
        original
        | overrides[variant % len(overrides)]
        | {"email": "new." + original["email"]}
    )


def test_linkage_matches_duplicates_but_not_shared_phone_or_name_alone(spark, tmp_path):
    # All records are synthetic. A third of the people live in one care home and share its phone number.
    rng = random.Random(11)
    people = [make_random_person(rng, f"p{i}@example.com") for i in range(900)]
    for resident in people[600:]:
        resident["phone"] = "5550100999"
    for spouse, partner in zip(people[100:150], people[150:200]):
        spouse["phone"] = partner["phone"]
    for namesake, other in zip(people[200:220], people[220:240]):
        namesake["customerName"] = other["customerName"]
    duplicates = [
        make_duplicate_variant(original, variant)
        for variant, original in enumerate(people[:70])
    ]
    data_dir = write_dataset(
        tmp_path,
        customer_dump=[
            {"member_text": as_bytes(member).decode(), "set_score": 0.0}
            for member in [*people, "plain"]
        ],
        store_changes=[
            record(make_addition(*duplicates[start : start + 7], person(" ")))
            for start in range(0, 70, 7)
        ],
    )
    pairs = linkage.customer_record_linkage(spark, data_dir).collect()
    matches = {
        (pair.email_a, pair.email_b, pair.person)
        for pair in pairs
        if pair.match_probability >= 0.5
    }
    assert matches == {
        (new["email"], old["email"], new["email"])
        for new, old in zip(duplicates, people)
    }
    assert len(matches) < len(pairs) < len(people)
    assert all(0 <= pair.match_probability <= 1 for pair in pairs)


def test_saved_linkage_model_scores_arbitrary_pairs(spark, tmp_path):
    rng = random.Random(3)
    aliases = [f"alias{i:02}@example.com" for i in range(40)]
    people = [
        *map(person, aliases),
        *(make_random_person(rng, f"p{i}@example.com") for i in range(800)),
    ]
    data_dir = write_dataset(tmp_path, store_changes=[record(make_addition(*people))])
    model_path = str(tmp_path / "model.json")
    pairs = [
        *combinations(aliases, 2),
        ("p2@example.com", "p1@example.com"),
        ("p1@example.com", "stranger"),
    ]
    assert linkage.customer_record_linkage(spark, data_dir, model_path).count() < 780
    scored_df = linkage.score_address_pairs(
        spark, data_dir, spark.createDataFrame(pairs, ADDRESS_PAIR_SCHEMA), model_path
    )
    *matches, non_match, unknown = to_sorted_tuples(
        scored_df.select("email_a", "email_b", "match_probability")
    )
    assert len(matches) == 780 and min(probability for *_, probability in matches) > 0.5
    assert non_match[2] < 0.01 and unknown == ("p1@example.com", "stranger", None)


def test_fit_linkage_raises_on_non_convergence(spark):
    columns = ["email_a", "email_b", *linkage.COMPARISON_LEVELS, "surprise"]
    comparisons_df = spark.createDataFrame(
        [("a", "b", *["same"] * len(linkage.COMPARISON_LEVELS), 30.0)], columns
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        linkage.fit_linkage(comparisons_df, 2, most_passes=1)


def test_injected_stumbles_and_double_clicks_rank_first_but_slow_walks_do_not(
    spark, sample_dir
):
    model = rhythm.fit_rhythm(
        rhythm.rhythm_measures(Dataset(spark, sample_dir).step_tests)
    )
    rng = random.Random(4)

    def simulate_walk(
        customer: str, pace_ms: int = 1_200, anomaly_factor: float = 1.0
    ) -> dict:
        steps = [
            int(pace_ms * rng.lognormvariate(0.04 if index % 2 else -0.04, 0.08))
            for index in range(30)
        ]
        index = rng.randrange(30)
        steps[index] = int(steps[index] * anomaly_factor)
        return make_step_test(customer, sum(steps) / 1_000, steps=steps)

    step_tests = [
        simulate_walk("normal", rng.choice([600, 1_200, 5_000])) for _ in range(300)
    ]
    step_tests += [simulate_walk("stumble", anomaly_factor=4) for _ in range(10)] + [
        simulate_walk("mis_click", anomaly_factor=0.1) for _ in range(10)
    ]
    step_tests += [
        simulate_walk("mis_click", anomaly_factor=0),
        step_tests[0],
        make_step_test("unfinished", 5, steps=[900] * 5),
    ]
    ranked = rhythm.rank_anomalies(
        rhythm.rhythm_measures(make_df(spark, step_tests, "step_tests")), model
    )
    ranked = ranked.orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranked] == list(range(1, 322))
    assert all(row.finding == row.customer != "normal" for row in ranked[:21])
    assert sum(row.finding != "normal" for row in ranked[21:]) <= 3
