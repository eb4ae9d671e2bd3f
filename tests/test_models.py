"""Fitted models match dense NumPy solutions, and predictors beat their baselines on held-out days."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugehouse.models.network_index import compute_network_index
from gaugehouse.models.predictors import (
    HighForecaster,
    HumidityImputer,
    RainClassifier,
    build_forecast_features,
)
from gaugehouse.plans.modelling import (
    assign_zones,
    cluster_climates,
    score,
    train_and_score,
)
from gaugehouse.queries import estimates
from gaugehouse.queries.dataset import Dataset
from gaugehouse.queries.estimates import TEST_FROM
from gaugehouse.queries.plain_sql import build_plain_sql
from gaugehouse.schemas import FACTS
from gaugehouse.session import create_small_dataframe
from tests.small_star import ON_TIME
from tests.support import assert_same_rows, to_sorted_tuples, run_sql, table


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir


def query_to_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_plain_sql(query_name)).to_pandas()


def test_seasonal_fits_match_least_squares_solutions(spark, data_dir):
    expected = []
    for key, days in (
        query_to_pandas(data_dir, "location_days")
        .dropna(subset="mean_temp")
        .groupby("location_key")
    ):
        if len(days) >= 365:
            years = np.array(
                [(day - date(2022, 1, 1)).days / 365.25 for day in days["obs_date"]]
            )
            design_matrix = np.column_stack(
                [
                    np.ones(len(days)),
                    years,
                    np.sin(2 * np.pi * years),
                    np.cos(2 * np.pi * years),
                ]
            )
            coefficients, (sum_squared_residuals,), *_ = np.linalg.lstsq(
                design_matrix, days["mean_temp"]
            )
            expected.append(
                (
                    key,
                    len(days),
                    *coefficients,
                    np.sqrt(sum_squared_residuals / len(days)),
                )
            )
    assert expected
    assert_same_rows(estimates.seasonal_temperature_fit(spark, data_dir), expected)


def test_network_index_matches_least_squares_solution(spark, data_dir):
    facts = query_to_pandas(data_dir, "observations").dropna(subset="mid_temp")
    facts["month"] = [day.replace(day=1) for day in facts["obs_date"]]
    location_months = facts.groupby(["month", "location_key"], as_index=False)[
        "mid_temp"
    ].mean()
    month_dummies, location_dummies = (
        pd.get_dummies(location_months[name], dtype=float)
        for name in ("month", "location_key")
    )
    solution, *_ = np.linalg.lstsq(
        np.hstack([month_dummies, location_dummies]), location_months["mid_temp"]
    )
    month_effects, location_effects = np.split(solution, [month_dummies.shape[1]])
    monthly_stats = location_months.groupby("month")["mid_temp"].agg(["count", "mean"])
    expected = zip(
        monthly_stats.index,
        monthly_stats["count"],
        monthly_stats["mean"],
        month_effects + location_effects.mean(),
    )
    assert_same_rows(estimates.network_temperature_index(spark, data_dir), expected)


@pytest.mark.parametrize("year", [1, 2024])
def test_location_groups_without_shared_months_are_indexed_independently(spark, year):
    location_months = [(1, 1, 0), (1, 2, 2), (2, 2, 12), (2, 3, 13), (3, 9, 30)]
    observations = create_small_dataframe(
        spark,
        [
            (key, date(year, month, 1), temp, temp)
            for key, month, temp in location_months
        ],
        "location_key bigint, obs_date date, min_temp double, max_temp double",
    )
    assert [
        row[-1] for row in to_sorted_tuples(compute_network_index(observations))
    ] == pytest.approx([5, 7, 8, 30])


def test_similar_locations_match_exact_nearest_neighbours(spark, data_dir):
    facts = query_to_pandas(data_dir, "observations")
    facts["month"] = [day.month for day in facts["obs_date"]]
    profiles = facts.pivot_table("mid_temp", "location_key", "month").dropna()
    expected = []
    for key, profile in profiles.iterrows():
        distances = np.sqrt(
            ((profiles.drop(key) - profile) ** 2).sum(axis=1)
        ).nsmallest(5)
        expected += [
            (key, rank, *neighbour)
            for rank, neighbour in enumerate(distances.items(), start=1)
        ]
    assert expected
    assert_same_rows(estimates.approx_similar_locations(spark, data_dir), expected)


def test_climate_zones_converge_and_are_numbered_by_lowest_location_key(
    spark, data_dir
):
    assignments = (
        estimates.climate_zone_clusters(spark, data_dir)
        .toPandas()
        .set_index("location_key")
        .sort_index()
    )
    features = assignments.drop(columns=["zone", "distance"])
    means_sql = "SELECT location_key, avg(min_temp), avg(max_temp), avg(humidity3pm), avg(rainfall) FROM fact_weather"
    assert_same_rows(
        features.itertuples(),
        run_sql(
            data_dir, f"FROM ({means_sql} GROUP BY 1) WHERE COLUMNS(*) IS NOT NULL"
        ),
    )

    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(assignments["zone"]).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(assignments["zone"].unique()) == list(
        range(1, min(6, len(assignments)) + 1)
    )
    assert list(assignments["distance"]) == pytest.approx(
        distances[np.arange(len(assignments)), assignments["zone"] - 1]
    )
    assert np.mean(distances.argmin(axis=1) + 1 == assignments["zone"]) >= 0.99


def test_zones_are_limited_to_distinct_climates_and_reused_for_new_locations(
    spark, warehouse
):
    def make_facts(max_temps):
        return table(
            spark,
            FACTS,
            [
                (key, 1, 1, 0.1, max_temp, 50, 50, 0, 1, ON_TIME)
                for key, max_temp in max_temps.items()
            ],
        )

    assignments = cluster_climates(
        warehouse, make_facts({1: 30, 2: 10, 3: 30, 4: 30, 5: None})
    )
    assert to_sorted_tuples(assignments.select("location_key", "zone")) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 1),
    ]
    assert to_sorted_tuples(
        assign_zones(warehouse, make_facts({8: 12, 9: 25})).select(
            "location_key", "zone"
        )
    ) == [(8, 2), (9, 1)]


def test_identical_climates_form_one_zone(spark, warehouse):
    facts = table(
        spark,
        FACTS,
        [(key, 1, 1, 0.1, 20, 50, 50, 0, 1, ON_TIME) for key in (1, 2, 2, 2)],
    )
    assert to_sorted_tuples(
        cluster_climates(warehouse, facts).select("zone", "distance")
    ) == [(1, 0), (1, 0)]


def test_rain_classifier_beats_base_rate_baseline(spark, sample_dir):
    labels = (
        Dataset(spark, sample_dir)
        .labelled_observations()
        .select("obs_date", "label")
        .toPandas()
    )
    base_rate = labels[labels["obs_date"] < TEST_FROM]["label"].mean()
    scored = estimates.rain_tomorrow_classifier(spark, sample_dir).toPandas()
    assert len(scored) == (labels["obs_date"] >= TEST_FROM).sum()
    model_brier, baseline_brier = (
        ((scored["label"] - pred) ** 2).mean()
        for pred in (scored["probability"], base_rate)
    )
    assert model_brier <= 0.8 * baseline_brier


def test_forecast_beats_persistence_baseline(spark, sample_dir):
    scored = estimates.next_day_high_forecast(spark, sample_dir).toPandas()
    model_mae, baseline_mae = (
        (scored[["predicted_high", "previous_high"]].sub(scored["actual_high"], axis=0))
        .abs()
        .mean()
    )
    assert model_mae <= 0.97 * baseline_mae


def test_humidity_imputer_beats_mean_baseline(spark, sample_dir):
    facts = query_to_pandas(sample_dir, "observations").dropna(subset="humidity9am")
    train_targets = facts[facts["obs_date"] < TEST_FROM]["humidity3pm"].dropna()
    scored = estimates.humidity_imputation(spark, sample_dir).toPandas()
    assert len(scored) == len(facts) - len(train_targets)
    model_mae, baseline_mae = (
        (scored["humidity3pm"] - pred).abs().mean()
        for pred in (scored["estimate"], train_targets.mean())
    )
    assert model_mae <= 0.75 * baseline_mae


def test_predictions_are_non_null_and_in_range_for_edge_case_readings(
    spark, awkward_dir
):
    assert (
        estimates.rain_tomorrow_classifier(spark, awkward_dir)
        .toPandas()["probability"]
        .between(0, 1)
        .all()
    )
    assert (
        estimates.humidity_imputation(spark, awkward_dir)
        .toPandas()["estimate"]
        .between(0, 100)
        .all()
    )
    forecasts = estimates.next_day_high_forecast(spark, awkward_dir)
    assert np.isfinite(forecasts.toPandas()["predicted_high"]).all()
    assert_same_rows(
        forecasts.drop("predicted_high"),
        run_sql(awkward_dir, build_plain_sql("consecutive_highs")),
    )


@pytest.mark.parametrize(
    ("predictor", "target", "prediction"),
    [
        (RainClassifier(TEST_FROM), "label", "probability"),
        (HumidityImputer(TEST_FROM), "humidity3pm", "estimate"),
    ],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, awkward_dir, predictor, target, prediction
):
    def train_and_predict(df):
        return predictor.predict(predictor.train(df), df).select(
            "location_key", "obs_date", prediction
        )

    facts = Dataset(spark, awkward_dir).labelled_observations()
    perturbed_target = F.when(
        F.col("obs_date") >= TEST_FROM, 1 - F.col(target)
    ).otherwise(F.col(target))
    assert_same_rows(
        train_and_predict(facts.withColumn(target, perturbed_target)),
        train_and_predict(facts),
    )


def test_forecast_does_not_use_same_day_or_future_data(spark, awkward_dir):
    forecaster = HighForecaster(TEST_FROM)
    cutoff_date = date(2024, 3, 1)

    def train_and_forecast(facts):
        features = build_forecast_features(facts)
        return (
            forecaster.predict(forecaster.train(features), features)
            .where(F.col("obs_date") <= cutoff_date)
            .drop("actual_high")
        )

    facts = Dataset(spark, awkward_dir).observations()
    temp_offset = F.when(F.col("obs_date") >= cutoff_date, 5).otherwise(0)
    perturbed_facts = facts.withColumns(
        {name: F.col(name) + temp_offset for name in ("min_temp", "max_temp")}
    )
    assert_same_rows(train_and_forecast(perturbed_facts), train_and_forecast(facts))


def test_saved_model_reproduces_scores_and_reports_error(spark, warehouse, data_root):
    imputer = HumidityImputer(TEST_FROM)
    facts = Dataset(spark, str(data_root / "sf0.001")).observations()
    with pytest.raises(FileNotFoundError):
        score(warehouse, imputer, facts)
    assert_same_rows(
        train_and_score(warehouse, imputer, facts), score(warehouse, imputer, facts)
    )
    evaluation = warehouse.presentation.read("afternoon_humidity_evaluation").first()
    assert 0 < evaluation.model_error < evaluation.baseline_error


@pytest.mark.parametrize(
    "predictor",
    [RainClassifier(TEST_FROM), HumidityImputer(TEST_FROM)],
    ids=["rain", "humidity"],
)
def test_predictor_trains_on_single_row(spark, predictor):
    df = create_small_dataframe(
        spark,
        [(1, date(year, 1, 1), 1, 2, 60, 40, 0, 1) for year in (2023, 2024)],
        "location_key bigint, obs_date date, min_temp double, max_temp double, humidity9am double, "
        "humidity3pm double, rainfall double, label int",
    )
    *_, actual, predicted = predictor.predict(predictor.train(df), df).first()
    assert predicted == pytest.approx(actual)
