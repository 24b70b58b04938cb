"""Jobs that orchestrate other jobs through the warehouse and report stored model results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from gridflow.inputs import resolve_fleet, read_input, stream_input
from gridflow.models.trees import BOOSTING_STAGES, FOREST_DEPTH
from gridflow.operators import model_log, news
from gridflow.operators.forecasts import FORECAST_KEY
from gridflow.operators.joins import scalar_aggregate
from gridflow.operators.ordering import get_latest_rows, newest_per_key
from gridflow.operators.readings import DEFAULT_LIMITS, ReadingLimits
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.plans.dashboard import dashboard_refresh_job
from gridflow.plans.news import news_risk_job
from gridflow.plans.training import forecast_job
from gridflow.sources.broker import make_topic_subscriber
from gridflow.sources.files import BATCH_BYTES
from gridflow.sources.tables import Warehouse
from gridflow.stores.districts import DISTRICT_LOAD
from gridflow.stores.forecasts import (
    BEST_MODEL,
    BEST_MODEL_SCHEMA,
    FORECASTS,
    store_best_model,
)
from gridflow.stores.news import (
    CLASSIFIER_METRICS,
    CLASSIFIER_METRICS_SCHEMA,
    NEWS_REPORTS,
)
from gridflow.streaming.ingestion import MeterReports, start_ingestion_service
from gridflow.streaming.runner import supervise_queries


def control_room_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    districts: int | None = None,
    meters: int | None = None,
    limits: ReadingLimits = DEFAULT_LIMITS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
    batch_bytes: int = BATCH_BYTES,
    forest_depth: int = FOREST_DEPTH,
    boosting_stages: int = BOOSTING_STAGES,
) -> DataFrame:
    """Ingest raw messages, run the load and news models, and publish each district's outlook.

    Each stage reads the tables written by earlier stages. A model with insufficient data is
    skipped, and its outlook column is null.
    """
    warehouse = Warehouse(spark, output)
    fleet = resolve_fleet(spark, data_dir, districts, meters)
    subscribe = make_topic_subscriber(
        stream_input(spark, data_dir, "broker_messages", batch_bytes)
    )
    config = MeterReports(fleet, limits=limits, fault_share=fault_share)
    supervise_queries(
        *start_ingestion_service(subscribe, warehouse, config, interval=None)
    )
    root = warehouse.root
    forecast_job(
        spark, root, root, forest_depth=forest_depth, boosting_stages=boosting_stages
    )
    news_risk_job(spark, root, root, fault_share=fault_share)
    dashboard_refresh_job(spark, root, root, fault_share=fault_share)
    _report_model_results(warehouse)
    return warehouse.publish("dashboard/outlook", _build_district_outlook(warehouse))


def model_results_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train: bool = True,
    length: int = news.FEED_LENGTH,
) -> DataFrame:
    """Report the latest news with predicted categories, and the current models' metrics.

    If ``train`` is false, only results already stored in ``output`` are reported.
    """
    warehouse = Warehouse(spark, output)
    if train:
        news_risk_job(spark, data_dir, warehouse.root)
        runs = model_log.filter_load_model_runs(
            read_input(spark, data_dir, "model_runs")
        )
        if not (
            best_model := model_log.select_best_models(runs).filter("is_current")
        ).isEmpty():
            store_best_model(warehouse, best_model)
    return _report_model_results(warehouse, length)


def _report_model_results(
    warehouse: Warehouse, length: int = news.FEED_LENGTH
) -> DataFrame:
    """Publish the news feed and both models' metrics; return the feed with classifier metrics."""
    best_model = warehouse.published_or_empty(BEST_MODEL, BEST_MODEL_SCHEMA)
    warehouse.publish("dashboard/best_model", best_model)
    metrics = warehouse.published_or_empty(
        CLASSIFIER_METRICS, CLASSIFIER_METRICS_SCHEMA
    )
    metrics = warehouse.publish("dashboard/classifier", metrics)
    latest_reports = get_latest_rows(
        warehouse.keyed(NEWS_REPORTS).read(), length
    ).select(
        "position",
        "seq",
        "district",
        "title",
        "severity",
        "predicted_category",
        "risk_score",
        "correlated_with_physical_anomaly",
        news.format_report_summary("predicted_category").alias("summary"),
    )
    feed = warehouse.publish("dashboard/news_feed", latest_reports).drop("summary")
    metric_names = ("total_rows", "accuracy", "f1_score")
    return feed.withColumns(
        {name: scalar_aggregate(metrics, F.max(name)) for name in metric_names}
    )


def _build_district_outlook(warehouse: Warehouse) -> DataFrame:
    """Return each district's latest load, forecast, and news and incident report counts."""
    district_load = warehouse.keyed(DISTRICT_LOAD).read()
    news_reports = warehouse.keyed(NEWS_REPORTS).read()
    bulletins = news.prepare_bulletins(
        read_input(warehouse.spark, warehouse.root, "news_bulletins")
    )
    report_counts = (
        bulletins.select(*news.REPORT_KEY).distinct().groupBy("district").count()
    )
    incident_counts = news_reports.groupBy("district").agg(
        count_if(col("predicted_category") == "incident").alias("incidents")
    )
    forecasts = (
        warehouse.keyed(FORECASTS).read().select(*FORECAST_KEY, "predicted_consumption")
    )
    has_classifier = lit(warehouse.is_published(CLASSIFIER_METRICS))
    return (
        newest_per_key(district_load, ["district"], ["cycle_id"])
        .withColumn(
            "predicted_cycle_id", scalar_aggregate(district_load, F.max("cycle_id")) + 1
        )
        .join(forecasts, list(FORECAST_KEY), "left")
        .join(report_counts, "district", "left")
        .join(incident_counts, "district", "left")
        .select(
            "district",
            "cycle_id",
            "total_energy_consumption",
            "total_meters",
            "district_status",
            "predicted_cycle_id",
            "predicted_consumption",
            coalesce("count", lit(0)).alias("news_reports"),
            when(has_classifier, coalesce("incidents", lit(0))).alias(
                "incident_reports"
            ),
        )
    )
