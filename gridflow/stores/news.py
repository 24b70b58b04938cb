"""Tables for scored news, and persistence for the news classifier."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, first, lit

from gridflow.models.text import NewsClassifier
from gridflow.operators.news import REPORT_KEY
from gridflow.schemas import Schema
from gridflow.sources.tables import LOAD_COLUMN, TableSpec, Warehouse

_SCORE_SCHEMA: Schema = {
    "original_category": "string",
    "predicted_category": "string",
    "severity": "string",
    "risk_score": "double",
}

NEWS_REPORTS = TableSpec(
    "news_reports",
    {
        "title": "string",
        "district": "string",
        "seq": "bigint",
        **_SCORE_SCHEMA,
        "latest_avg_voltage": "double",
        "latest_voltage_drop_count": "bigint",
        "latest_district_status": "string",
        "correlated_with_physical_anomaly": "boolean",
        "description": "string",
        "text": "string",
        "received_at": "timestamp",
    },
    keys=REPORT_KEY,
    stamp="analyzed_at",
)

SCORED_NEWS = TableSpec(
    "scored_news",
    {"seq": "bigint", "district": "string", "title": "string", **_SCORE_SCHEMA},
    stamp="scored_at",
)

CLASSIFIER_METRICS = "classifier_metrics"
CLASSIFIER_METRICS_SCHEMA: Schema = {
    "model_name": "string",
    "total_rows": "bigint",
    "accuracy": "double",
    "f1_score": "double",
}

_CLASSIFIER_NAME = "news_classifier"


def store_classifier_metrics(
    warehouse: Warehouse,
    class_metrics: DataFrame,
    training_seconds: float,
    inference_seconds: float,
) -> None:
    """Overwrite the single-row metrics report for the current classifier."""
    summary_df = class_metrics.agg(
        lit("tfidf_logistic_regression").alias("model_name"),
        *(first(name).alias(name) for name in ("accuracy", "f1_score", "total_rows")),
        lit(training_seconds).alias("training_time_seconds"),
        lit(inference_seconds).alias("inference_time_seconds"),
        current_timestamp().alias("updated_at"),
    )
    warehouse.publish(CLASSIFIER_METRICS, summary_df)


def save_classifier(warehouse: Warehouse, classifier: NewsClassifier) -> None:
    """Save ``classifier`` as the current model for scoring live news."""
    loads = warehouse.loads(_CLASSIFIER_NAME)
    with loads.committing(None) as load_id:
        classifier.save(f"{loads.folder.path}/{LOAD_COLUMN}={load_id}")


def load_classifier(warehouse: Warehouse) -> NewsClassifier | None:
    """Load the most recently saved classifier, or return None if there is none."""
    loads = warehouse.loads(_CLASSIFIER_NAME)
    if (load_id := loads.last()) is None:
        return None
    return NewsClassifier.load(f"{loads.folder.path}/{LOAD_COLUMN}={load_id}")
