"""Schemas for broker messages and input tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Schema = dict[str, str]

METER_TOPIC = "smart_meter_readings"
DISTRIBUTOR_TOPIC = "distributor_aggregations"
CONCENTRATOR_TOPIC = "district_aggregations"
WEATHER_TOPIC = "weather_data"
NEWS_TOPIC = "rss_industrial_news"

GRID_TOPICS = (METER_TOPIC, DISTRIBUTOR_TOPIC, CONCENTRATOR_TOPIC)
TOPICS = (*GRID_TOPICS, WEATHER_TOPIC, NEWS_TOPIC)

ARRIVAL_FIELDS: Schema = {"seq": "bigint", "received_at": "timestamp"}

LOCATION_FIELDS: Schema = {
    "concentrator_id": "string",
    "district": "string",
    "zone_type": "string",
    "latitude": "double",
    "longitude": "double",
}

FAULT_COUNT_FIELDS: Schema = {
    "overload_count": "bigint",
    "voltage_drop_count": "bigint",
}

LOAD_METRIC_FIELDS: Schema = {
    "total_energy_consumption": "double",
    "avg_voltage": "double",
    "avg_current": "double",
    "total_meters": "bigint",
    **FAULT_COUNT_FIELDS,
}

METER_READING: Schema = {
    "level": "string",
    "cycle_id": "bigint",
    "city": "string",
    "meter_id": "string",
    "distributor_id": "string",
    **LOCATION_FIELDS,
    "energy_consumption": "double",
    "voltage": "double",
    "current": "double",
    "status": "string",
    "timestamp": "string",
}

DISTRIBUTOR_REPORT: Schema = {
    "level": "string",
    "cycle_id": "bigint",
    "city": "string",
    "distributor_id": "string",
    **LOCATION_FIELDS,
    **LOAD_METRIC_FIELDS,
    "timestamp": "string",
}

DISTRICT_REPORT: Schema = {
    "level": "string",
    "cycle_id": "bigint",
    "city": "string",
    **LOCATION_FIELDS,
    **LOAD_METRIC_FIELDS,
    "total_distributors": "bigint",
    "timestamp": "string",
}

WEATHER_OBSERVATION: Schema = {
    "source": "string",
    "city": "string",
    "timestamp": "string",
    "temperature": "double",
    "humidity": "double",
    "cloudiness": "double",
    "wind_speed": "double",
}

WEATHER_LABELS: Schema = {
    "weather_condition": "string",
    "cooling_risk": "boolean",
    "heating_risk": "boolean",
    "solar_variability_risk": "boolean",
    "wind_risk": "boolean",
}

NEWS_BULLETIN: Schema = {
    "source": "string",
    "city": "string",
    "district": "string",
    "timestamp": "string",
    "title": "string",
    "description": "string",
    "category": "string",
    "severity": "string",
    "language": "string",
}

FORECAST: Schema = {
    "predicted_cycle_id": "bigint",
    "based_on_cycle_id": "bigint",
    "district": "string",
    "zone_type": "string",
    "predicted_consumption": "double",
    "latest_real_consumption": "double",
    "avg_voltage": "double",
    "avg_current": "double",
    "total_meters": "bigint",
    "prediction_generated_at": "timestamp",
}

MODEL_METRICS: Schema = {
    "mae": "double",
    "rmse": "double",
    "r2_score": "double",
    "training_time_seconds": "double",
    "inference_time_seconds": "double",
    "train_rows": "bigint",
    "test_rows": "bigint",
}

PAYLOAD_SCHEMAS: dict[str, Schema] = {
    METER_TOPIC: METER_READING,
    DISTRIBUTOR_TOPIC: DISTRIBUTOR_REPORT,
    CONCENTRATOR_TOPIC: {**DISTRICT_REPORT, "district_status": "string"},
    WEATHER_TOPIC: {**WEATHER_OBSERVATION, **WEATHER_LABELS},
    NEWS_TOPIC: NEWS_BULLETIN,
}

INPUT_SCHEMAS: dict[str, Schema] = {
    "broker_messages": {**ARRIVAL_FIELDS, "topic": "string", "payload": "string"},
    "meter_readings": {**ARRIVAL_FIELDS, **METER_READING},
    "distributor_reports": {**ARRIVAL_FIELDS, **DISTRIBUTOR_REPORT},
    "district_reports": {**ARRIVAL_FIELDS, **DISTRICT_REPORT},
    "weather_observations": {**ARRIVAL_FIELDS, **WEATHER_OBSERVATION},
    "news_bulletins": {**ARRIVAL_FIELDS, **NEWS_BULLETIN},
    "forecast_log": {"seq": "bigint", **FORECAST},
    "district_registry": {"city": "string", **LOCATION_FIELDS, "factor": "double"},
    "meter_registry": {
        "meter_id": "string",
        "distributor_id": "string",
        "concentrator_id": "string",
        "district": "string",
    },
    "meter_accounts": {
        **ARRIVAL_FIELDS,
        "meter_id": "string",
        "customer_class": "string",
    },
    "model_runs": {
        "seq": "bigint",
        "run_id": "bigint",
        "model_name": "string",
        "task": "string",
        **MODEL_METRICS,
        "created_at": "timestamp",
    },
    "cycle_ledger": {
        "cycle_id": "bigint",
        "status": "string",
        "completed_at": "timestamp",
        "raw_meter_deleted": "boolean",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, schema: Schema, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals, such as model metrics, without Python workers."""
    if not rows:
        return empty_frame(spark, schema)
    structs = (
        struct(
            *(
                lit(row[name]).cast(data_type).alias(name)
                for name, data_type in schema.items()
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
