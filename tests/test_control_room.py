"""Tests for the pipeline from raw messages to the outlook, and for stored model result reports."""

from gridflow.operators.model_log import LOAD_TASK
from gridflow.plans.control_room import control_room_job, model_results_report_job
from gridflow.schemas import METER_TOPIC, NEWS_TOPIC
from gridflow.stores.forecasts import FORECASTS
from tests.builders import (
    at,
    make_bulletin,
    message,
    make_reading,
    report,
    values,
    write_tables,
)


def make_synthetic_news():
    """Build ten outage bulletins for North, followed by ten public event bulletins for South."""
    outage = {
        "description": "coupure générale",
        "category": "incident",
        "severity": "high",
    }
    public_event = {
        "description": "marché annuel",
        "category": "public_event",
        "district": "South",
    }
    return [
        make_bulletin(
            title=f"Avis {n}", received_at=at(n), **(outage if n < 10 else public_event)
        )
        for n in range(20)
    ]


def test_outlook_joins_load_forecast_and_news(spark, tmp_path, warehouse):
    readings = [
        make_reading(cycle_id=cycle, district=name, energy_consumption=energy)
        for cycle in range(20)
        for name, energy in (("North", 1.0), ("South", 3.0), ("West", 5.0))
        if (cycle, name) != (19, "West")
    ]
    messages = [message(METER_TOPIC, row) for row in readings]
    messages += [message(NEWS_TOPIC, row) for row in make_synthetic_news()]
    data_dir = write_tables(tmp_path / "data", broker_messages=messages)

    outlook = control_room_job(spark, data_dir, warehouse.root, 3, 3, boosting_stages=2)

    rows = values(outlook, *outlook.columns)
    assert [(*row[:6], round(row[6], 6), *row[7:]) for row in rows] == [
        ("North", 19, 1.0, 1, "normal", 20, 1.0, 10, 10),
        ("South", 19, 3.0, 1, "normal", 20, 3.0, 10, 0),
        ("West", 18, 5.0, 1, "normal", 20, 5.0, 0, 0),
    ]
    assert warehouse.keyed(FORECASTS).read().count() == 3
    assert warehouse.published("dashboard/best_model").count() == 1


def test_skips_models_without_data_and_rerun_is_idempotent(spark, tmp_path, warehouse):
    messages = [
        message(METER_TOPIC, make_reading(status=status))
        for status in ("overload", "normal")
    ]
    messages.append(message(NEWS_TOPIC, make_bulletin(title=None)))
    data_dir = write_tables(tmp_path / "data", broker_messages=messages)

    for _ in range(2):
        outlook = control_room_job(
            spark, data_dir, warehouse.root, 1, 2, fault_share=0.5
        )

    assert values(outlook, *outlook.columns) == [
        ("North", 1, 0.4, 2, "normal", 2, None, 1, None)
    ]
    assert values(warehouse.published("dashboard/kpis"), "risk_count") == [(0,)]


def test_model_report_uses_stored_results(spark, tmp_path, warehouse):
    run_metrics = [
        (1, "linear_regression", 0.5),
        (2, "random_forest", 2.0),
        (3, "random_forest", None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        news_bulletins=make_synthetic_news(),
        district_reports=[report(avg_voltage=200.0)],
        model_runs=[
            {
                "seq": run_id,
                "run_id": run_id,
                "model_name": name,
                "task": LOAD_TASK,
                "rmse": rmse,
            }
            for run_id, name, rmse in run_metrics
        ],
    )
    assert (
        model_results_report_job(spark, data_dir, warehouse.root, train=False).count()
        == 0
    )

    model_results_report_job(spark, data_dir, warehouse.root)
    news_feed = model_results_report_job(
        spark, "no data", warehouse.root, train=False, length=11
    )

    columns = (
        "position",
        "title",
        "predicted_category",
        "correlated_with_physical_anomaly",
    )
    assert values(news_feed, *columns, "total_rows", "accuracy")[-2:] == [
        (10, "Avis 10", "public_event", False, 20, 1.0),
        (11, "Avis 9", "incident", True, 20, 1.0),
    ]
    summaries = values(warehouse.published("dashboard/news_feed"), "summary")
    assert summaries[0] == ("North | incident | Risk=0.95 | Avis 9",)
    assert values(warehouse.published("dashboard/classifier"), "f1_score") == [(1.0,)]
    best_model = values(
        warehouse.published("dashboard/best_model"), "best_model_name", "rmse"
    )
    assert best_model == [("random_forest", 2.0)]
