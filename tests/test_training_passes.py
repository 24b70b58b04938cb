"""Tests for shuffles and sorts during multi-pass model training."""

import pytest
from pyspark.ml import Estimator

from gridflow.models import trees
from gridflow.models.features import TARGET_COLUMN, build_feature_table
from gridflow.models.holdout import repartition_for_training
from gridflow.operators.consumption import DISTRICT_KEY
from gridflow.plans.training import forecast_job
from tests.builders import make_input_df, report, write_tables
from tests.compare import physical_plan

REPORTS = [
    report(cycle_id=cycle, **{TARGET_COLUMN: float(cycle % 7)}) for cycle in range(60)
]


def keys_by_task(rows) -> list:
    return rows.select(*DISTRICT_KEY).rdd.glom().collect()


def shuffles_or_sorts(rows) -> bool:
    return any(operator in physical_plan(rows) for operator in ("Exchange", "Sort"))


def fit_tree_models(train_df) -> None:
    examples = trees.TreeExamples.of(train_df)
    examples.fit_forest(trees=2, depth=1)
    examples.fit_boosted(stages=1)


@pytest.fixture
def train(spark):
    return build_feature_table(make_input_df(spark, "district_reports", REPORTS))


@pytest.fixture
def fitted_on(monkeypatch) -> list:
    """Return a list that captures the input DataFrame of each subsequent MLlib fit call."""
    fit_inputs, original_fit = [], Estimator.fit

    def record_fit_input(estimator, rows):
        fit_inputs.append(rows)
        return original_fit(estimator, rows)

    monkeypatch.setattr(Estimator, "fit", record_fit_input)
    return fit_inputs


def test_tree_models_reuse_materialized_partitions(train, fitted_on):
    fit_tree_models(train)

    expected = keys_by_task(repartition_for_training(train, DISTRICT_KEY, len(REPORTS)))
    assert [keys_by_task(df) for df in fitted_on] == [expected] * 2
    assert not any(map(shuffles_or_sorts, fitted_on))


def test_boosting_uses_fewer_partitions_on_small_dataset(train, fitted_on, monkeypatch):
    monkeypatch.setattr(trees, "_FOREST_ROWS_WORTH_A_TASK", 10)

    fit_tree_models(train)

    forest_partitions, boosting_partitions = map(keys_by_task, fitted_on)
    assert (len(forest_partitions), len(boosting_partitions)) == (6, 2)
    assert boosting_partitions == keys_by_task(
        repartition_for_training(train, DISTRICT_KEY, len(REPORTS))
    )


def test_forecast_job_repartitions_training_data_once(
    spark, tmp_path, warehouse, fitted_on
):
    data_dir = write_tables(tmp_path / "data", district_reports=REPORTS)

    forecasts_df = forecast_job(
        spark, data_dir, warehouse.root, forest_depth=1, boosting_stages=1
    )

    assert forecasts_df.count() == 1
    assert [shuffles_or_sorts(df) for df in fitted_on] == [False, False]
