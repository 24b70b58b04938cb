import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from gridflow.models import selection
from gridflow.models.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
    build_feature_table,
)
from gridflow.models.holdout import random_split
from gridflow.models.linear import fit_linear
from gridflow.models.trees import TreeExamples
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.operators.model_log import MODEL_NAMES
from gridflow.plans import training
from gridflow.session import reliable_checkpoint
from gridflow.stores.forecasts import BEST_MODEL, COMPARISONS, FORECASTS, MODEL_RUNS
from tests.builders import (
    at,
    district,
    make_forecast,
    make_input_df,
    make_observation,
    report,
    values,
    write_tables,
)
from tests.compare import assert_same_rows, query

KEY_COLUMNS = list(DISTRICT_KEY)

parametrize_trainers = pytest.mark.parametrize(
    "trainer",
    [
        fit_linear,
        lambda train_df: TreeExamples.of(train_df).fit_forest(trees=5),
        lambda train_df: TreeExamples.of(train_df).fit_boosted(stages=3),
    ],
    ids=MODEL_NAMES,
)


def rmse(errors):
    return math.sqrt(np.mean(np.square(errors)))


def make_load_history(num_cycles, names=("North", "South")):
    """Build district reports with a load of 1 kWh per ampere plus a per-district offset."""
    rng = random.Random(3)
    return [
        report(
            cycle_id=cycle,
            district=name,
            avg_current=(current := round(rng.uniform(2, 9), 2)),
            total_energy_consumption=current + 10 * district_index,
            received_at=at(15 * cycle),
        )
        for cycle in range(num_cycles)
        for district_index, name in enumerate(names)
    ]


def least_squares_rmse(train_pdf):
    design_matrix = pd.get_dummies(
        train_pdf[[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]], dummy_na=True
    ).to_numpy(float)
    weights = np.linalg.lstsq(design_matrix, train_pdf[TARGET_COLUMN], rcond=None)[0]
    return rmse(design_matrix @ weights - train_pdf[TARGET_COLUMN])


@pytest.fixture(scope="module")
def features(spark, small_data):
    return reliable_checkpoint(training.forecast_features(spark, small_data))


def test_holdout_split_is_unbiased_and_independent_of_partitioning(
    spark, small_data, features
):
    split_df = training.forecast_holdout_split(spark, small_data)
    repartitioned_df = random_split(
        features.repartition(5, "avg_current"), DISTRICT_KEY
    )

    assert_same_rows(
        split_df.toArrow(), repartitioned_df.select(*split_df.columns).toArrow()
    )
    split_pdf = split_df.toPandas().assign(
        excess=lambda pdf: (pdf.split == "test") - 0.25
    )
    assert abs(split_pdf.excess.sum()) <= 2 * math.sqrt(len(split_pdf))
    for column in KEY_COLUMNS:
        groups = split_pdf.groupby(column).excess
        assert (groups.sum().abs() <= 3 * np.sqrt(groups.size())).all()


@pytest.mark.parametrize(("rows", "kept"), [(35, 0), (36, 36)])
def test_random_split_is_empty_below_minimum_row_count(spark, rows, kept):
    assert random_split(spark.range(rows), ["id"]).count() == kept


def test_linear_model_reaches_least_squares_optimum(spark, rough_data):
    scored_pdf = training.linear_load_model(spark, rough_data).toPandas()
    joined_pdf = scored_pdf.merge(
        training.forecast_features(spark, rough_data).toPandas(),
        on=KEY_COLUMNS,
        how="outer",
    )

    train_pdf = joined_pdf[joined_pdf.split == "train"]
    assert (
        np.isfinite(joined_pdf.predicted).all()
        and (joined_pdf.actual == joined_pdf[TARGET_COLUMN]).all()
    )
    assert rmse(train_pdf.predicted - train_pdf.actual) == pytest.approx(
        least_squares_rmse(train_pdf)
    )


@pytest.mark.parametrize("zones", [3, 40])
def test_linear_model_reaches_optimum_for_any_zone_type_cardinality(spark, zones):
    rows = make_load_history(
        60, ["North", "South", "West", "East", "Centre", "Harbour", "Hills"]
    )
    for index, row in enumerate(rows):
        row["zone_type"] = f"zone {index % zones}"
        row[TARGET_COLUMN] += (index % zones) ** 2 + index % 11 / 10
    train_df = reliable_checkpoint(
        build_feature_table(make_input_df(spark, "district_reports", rows))
    )

    scored_pdf = fit_linear(train_df).predict(train_df).toPandas()

    train_rmse = rmse(scored_pdf.predicted - scored_pdf[TARGET_COLUMN])
    assert train_rmse == pytest.approx(least_squares_rmse(scored_pdf))


@parametrize_trainers
def test_models_fit_small_constant_dataset(spark, trainer):
    rows = [report(cycle_id=cycle, zone_type=None) for cycle in range(20)]
    train_df = build_feature_table(make_input_df(spark, "district_reports", rows))

    assert list(
        trainer(train_df).predict(train_df).toPandas().predicted
    ) == pytest.approx([20.0] * 20)


@parametrize_trainers
def test_models_are_independent_of_partitioning_and_handle_unseen_categories(
    spark, features, trainer
):
    unseen_report = report(district="new", zone_type="new", total_meters=10**9)
    scoring_df = features.unionByName(
        build_feature_table(make_input_df(spark, "district_reports", [unseen_report]))
    )

    original_df, repartitioned_df = (
        trainer(df).predict(scoring_df) for df in (features, features.repartition(7))
    )

    assert_same_rows(original_df.toArrow(), repartitioned_df.toArrow(), tolerance=1e-7)
    assert np.isfinite(original_df.toPandas().predicted).all()


def test_random_forest_is_accurate_and_predicts_within_training_range(
    spark, small_data
):
    scored_pdf = training.forest_load_model(spark, small_data).toPandas()

    train_pdf = scored_pdf[scored_pdf.split == "train"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert scored_pdf.predicted.between(
        train_pdf.actual.min(), train_pdf.actual.max()
    ).all()
    assert (
        1
        - rmse(test_pdf.predicted - test_pdf.actual) ** 2 / test_pdf.actual.var(ddof=0)
        >= 0.85
    )


def test_model_comparison_evaluates_all_models_on_same_split(
    spark, small_data, features
):
    metrics_pdf = training.model_comparison(spark, small_data).toPandas()

    assert list(metrics_pdf.model_name) == list(MODEL_NAMES)
    assert list(metrics_pdf.is_best) == list(metrics_pdf.rmse == metrics_pdf.rmse.min())
    assert (metrics_pdf.r2_score >= 0.85).all() and (
        metrics_pdf.mae <= metrics_pdf.rmse
    ).all()
    assert list(metrics_pdf.r2_score) == pytest.approx(
        1 - metrics_pdf.rmse**2 / metrics_pdf.test_variance
    )
    assert (
        set(metrics_pdf.train_rows + metrics_pdf.test_rows)
        == set(metrics_pdf.total_rows)
        == {features.count()}
    )
    assert metrics_pdf.inference_time_seconds.between(
        0, metrics_pdf.training_time_seconds
    ).all()


def test_district_forecasts_target_same_cycle_and_are_non_negative(spark):
    rows = (
        make_load_history(6, ["A"])
        + make_load_history(4, ["B"])
        + [report(district="C", **{TARGET_COLUMN: -50.0})]
    )
    train_df = build_feature_table(make_input_df(spark, "district_reports", rows))

    forecasts_df = selection.forecast_next_cycle(train_df, fit_linear(train_df))

    assert set(values(forecasts_df, "predicted_cycle_id", "based_on_cycle_id")) == {
        (6, 5)
    }
    loads = [
        load for _, load in values(forecasts_df, "district", "predicted_consumption")
    ]
    assert loads == pytest.approx([rows[5][TARGET_COLUMN], rows[9][TARGET_COLUMN], 0])


def test_forecast_job_persists_results_without_duplicates_on_rerun(
    spark, tmp_path, warehouse
):
    forecast_log = [make_forecast(predicted_consumption=load) for load in (1.0, 2.0)]
    data_dir = write_tables(
        tmp_path / "data",
        district_reports=make_load_history(25),
        forecast_log=forecast_log,
    )

    for _ in range(2):
        # Only persistence is under test, so two boosting stages suffice for the slowest model.
        result_df = training.forecast_job(
            spark, data_dir, warehouse.root, boosting_stages=2
        )

    assert (
        values(result_df, "predicted_cycle_id", "model_name")
        == [(25, "linear_regression")] * 2
    )
    stored_keys = values(
        warehouse.keyed(FORECASTS).read(), "predicted_cycle_id", "district"
    )
    assert stored_keys == [(1, "North"), (25, "North"), (25, "South")]
    assert values(warehouse.keyed(COMPARISONS).read(), "predicted_consumption") == [
        (2.0,)
    ]
    runs = values(warehouse.log(MODEL_RUNS).read(), "seq", "run_id", "model_name")
    assert [run[1:] for run in runs] == [
        (run_id, name) for run_id in (1, 2) for name in MODEL_NAMES
    ]
    best_model = values(warehouse.published(BEST_MODEL), "run_id", "best_model_name")
    assert best_model == [(2, "linear_regression")]


def test_forecast_job_writes_nothing_with_insufficient_history(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(tmp_path / "data", district_reports=make_load_history(17))

    assert training.forecast_job(spark, data_dir, warehouse.root).count() == 0
    assert not Path(warehouse.root).exists()


def test_forecasts_from_raw_readings_beat_mean_baseline(spark, tiny_data, warehouse):
    forecasts_pdf = training.readings_to_forecast(
        spark, tiny_data, warehouse.root
    ).toPandas()

    totals_pdf = (
        warehouse.published("district_totals").toPandas().sort_values("cycle_id")
    )
    latest = (
        totals_pdf.groupby("district")[TARGET_COLUMN]
        .last()[forecasts_pdf.district]
        .to_numpy()
    )
    assert list(forecasts_pdf.latest_real_consumption) == list(latest)
    assert rmse(forecasts_pdf.predicted_consumption - latest) < rmse(
        totals_pdf[TARGET_COLUMN].mean() - latest
    )
    assert warehouse.keyed(FORECASTS).read().count() == totals_pdf.district.nunique()


def test_weather_model_uses_point_in_time_features_and_is_comparable_to_naive_baseline(
    spark, small_data
):
    expected = query(
        small_data,
        """
        WITH examples AS (
            SELECT r.cycle_id, r.district, p.total_energy_consumption AS previous,
                   (SELECT arg_max(temperature, (w.received_at, w.seq)) FROM weather_observations w
                    WHERE w.city = p.city AND w.received_at <= p.received_at) AS temperature,
                   r.total_energy_consumption AS actual
            FROM district_rows r
            JOIN district_rows p ON p.district = r.district AND p.cycle_id = r.cycle_id - 1
            WHERE previous IS NOT NULL AND actual IS NOT NULL
        )
        SELECT * FROM examples
        QUALIFY dense_rank() OVER (ORDER BY cycle_id DESC)
            <= ceil(count(DISTINCT cycle_id) OVER () / 4)
        """,
    )

    result_df = training.weather_informed_forecast(spark, small_data)

    assert {tuple(row) for row in result_df.drop("predicted").collect()} == {
        tuple(row.values()) for row in expected
    }
    result_pdf = result_df.toPandas()
    assert (result_pdf.predicted >= 0).all()
    model_error, baseline_error = (
        result_pdf[c] - result_pdf.actual for c in ("predicted", "previous")
    )
    assert model_error.abs().mean() <= 1.25 * baseline_error.abs().mean()


def test_weather_informed_forecast_has_no_target_leakage(spark, tmp_path):
    def run_forecast(last_load):
        rows = make_load_history(20)
        rows[-1][TARGET_COLUMN] = last_load
        run_dir = tmp_path / str(last_load)
        data_dir = write_tables(
            run_dir, district_reports=rows, weather_observations=[make_observation()]
        )
        return (
            training.weather_informed_forecast(spark, data_dir).drop("actual").toArrow()
        )

    assert_same_rows(run_forecast(5.0), run_forecast(5000.0))


def test_boosted_model_scores_all_rows_and_is_accurate_on_holdout(spark, tiny_data):
    scored_pdf = training.boosted_load_model(
        spark, tiny_data, boosting_stages=10
    ).toPandas()

    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(scored_pdf) == training.forecast_features(spark, tiny_data).count()
    assert (
        1
        - rmse(test_pdf.predicted - test_pdf.actual) ** 2 / test_pdf.actual.var(ddof=0)
        >= 0.85
    )


def test_trial_with_null_rmse_is_not_selected_as_best():
    trials = [
        selection.Trial(name, None, {"rmse": error})
        for name, error in (("a", None), ("b", 9.0))
    ]

    assert selection.select_best_trial(trials).name == "b"


def test_day_ahead_forecast_has_exact_totals_and_is_comparable_to_previous_day_baseline(
    spark, small_data
):
    expected = query(
        small_data,
        """
        WITH loads AS (
            SELECT cycle_id, district, g.city, total_energy_consumption AS load
            FROM district_rows JOIN district_registry g USING (district) WHERE load IS NOT NULL
        ),
        origins AS (SELECT unnest([max(cycle_id), max(cycle_id) - 96]) AS origin FROM loads),
        members AS (
            SELECT DISTINCT origin, city, district FROM origins JOIN loads ON cycle_id <= origin
        ),
        wanted AS (SELECT *, origin + unnest(range(1, 97)) AS cycle FROM members)
        SELECT origin, w.city, cycle, count(*) AS members,
               CASE WHEN count(a.load) = members THEN round(sum(a.load), 6) END AS actual,
               CASE WHEN count(p.load) = members THEN round(sum(p.load), 6) END AS previous
        FROM wanted w
        LEFT JOIN loads a ON a.district = w.district AND a.cycle_id = cycle
        LEFT JOIN loads p ON p.district = w.district AND p.cycle_id = cycle - 96
        GROUP BY origin, w.city, cycle
        """,
    )

    result_df = reliable_checkpoint(training.day_ahead_forecast(spark, small_data))

    assert set(result_df.drop("predicted_consumption").collect()) == {
        tuple(row.values()) for row in expected
    }
    result_pdf = result_df.toPandas().dropna()
    errors_pdf = result_pdf[["predicted_consumption", "previous_day_consumption"]].sub(
        result_pdf.actual_consumption, axis=0
    )
    model_mae, baseline_mae = errors_pdf.abs().mean()
    assert model_mae <= 1.25 * baseline_mae


def test_day_ahead_backtest_ignores_data_after_forecast_origin(spark, tmp_path):
    loads = {
        (1, "North"): 10.0,
        (2, "North"): 20.0,
        (97, "North"): 999.0,
        (98, "South"): 5.0,
    }
    reports = [
        report(cycle_id=c, district=d, **{TARGET_COLUMN: load})
        for (c, d), load in loads.items()
    ]
    registry = [district("North"), district("South")]
    data_dir = write_tables(
        tmp_path, district_reports=reports, district_registry=registry
    )

    backtest_df = training.day_ahead_forecast(spark, data_dir).where(
        "based_on_cycle_id = 2"
    )

    columns = ("predicted_cycle_id", "district_count", "predicted_consumption")
    assert values(backtest_df, *columns)[-3:] == [
        (96, 1, 15.0),
        (97, 1, 10.0),
        (98, 1, 20.0),
    ]
