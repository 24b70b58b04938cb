import pytest

from gridflow import cli
from gridflow.schemas import GRID_TOPICS, METER_TOPIC, NEWS_TOPIC
from gridflow.sources.broker import build_kafka_options
from tests.builders import (
    FileStreamSource,
    make_bulletin,
    message,
    make_reading,
    values,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_settings_and_writes_result(spark, tiny_data, tmp_path):
    result_dir = str(tmp_path / "result")

    cli.main(
        [
            "run",
            "recent_news_feed",
            "--data",
            tiny_data,
            "--set",
            "length=2",
            "--result",
            result_dir,
        ]
    )

    assert values(spark.read.parquet(result_dir), "position") == [(1,), (2,)]


def test_run_rejects_unknown_setting(tiny_data):
    with pytest.raises(SystemExit, match="its settings are"):
        cli.main(["run", "recent_news_feed", "--data", tiny_data, "--set", "size=2"])


def test_reports_run_on_service_output(spark, tmp_path, warehouse, capsys):
    source = FileStreamSource(spark, tmp_path, "broker_messages")
    result_dir = str(tmp_path / "result")
    serve_args = [
        "serve",
        "--log",
        str(source.folder),
        "--output",
        warehouse.root,
        "--once",
    ]
    serve_args += ["--districts", "1", "--meters", "1"]

    cli.main(serve_args)
    source.deliver(
        [
            message(METER_TOPIC, make_reading(status="overload")),
            message(NEWS_TOPIC, make_bulletin()),
        ]
    )
    cli.main(serve_args)
    cli.main(["compact", "--output", warehouse.root, "--cycles", "1", "1"])
    cli.main(["expired", "--output", warehouse.root])
    assert f"{warehouse.root}/district_load/block=0/load=" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "news_risk_correlation",
            "--data",
            warehouse.root,
            "--result",
            result_dir,
        ]
    )

    columns = ("district", "latest_avg_voltage", "latest_district_status")
    assert values(spark.read.parquet(result_dir), *columns) == [
        ("North", 200.0, "overload_risk")
    ]


def test_each_flow_subscribes_to_its_own_topics(
    spark, tmp_path, warehouse, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "broker_messages")
    subscriptions = []

    def fake_subscribe(spark, servers, topics, names):
        subscriptions.append(build_kafka_options(servers, topics, names)["subscribe"])
        return source.stream

    monkeypatch.setattr(cli, "subscribe_to_kafka", fake_subscribe)
    serve_args = [
        "serve",
        "--kafka",
        "broker.invalid",
        "--output",
        warehouse.root,
        "--once",
    ]
    cli.main(
        [
            *serve_args,
            "--districts",
            "1",
            "--meters",
            "1",
            "--topics",
            '{"weather_data": "met"}',
        ]
    )

    assert subscriptions == [",".join(GRID_TOPICS), "met", NEWS_TOPIC]


def test_reading_limits_and_fault_share_are_configurable(spark, tmp_path):
    rows = [
        make_reading(voltage=120.0, status=status) for status in ("overload", "normal")
    ]
    data_dir = write_tables(tmp_path, meter_readings=rows)
    result_dir = str(tmp_path / "result")
    settings = ["--set", 'limits={"voltage": [100, 130]}', "--set", "fault_share=0.5"]

    cli.main(
        [
            "run",
            "district_consumption",
            "--data",
            data_dir,
            "--result",
            result_dir,
            *settings,
        ]
    )

    actual = values(
        spark.read.parquet(result_dir), "invalid_record_count", "district_status"
    )
    assert actual == [(0, "normal")]
