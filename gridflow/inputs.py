"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.operators.districts import get_latest_district_reports
from gridflow.operators.fleet import Fleet
from gridflow.schemas import INPUT_SCHEMAS, to_ddl
from gridflow.sources.files import BATCH_BYTES, Folder
from gridflow.sources.tables import Warehouse
from gridflow.stores.views import read_as_input_table


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns are read as null.

    If the Parquet path does not exist, treat ``data_dir`` as a warehouse and return the rows the
    pipelines have stored for that table, if any. Raise ``FileNotFoundError`` if ``data_dir``
    itself is missing.
    """
    folder = Folder(spark, data_dir)
    if folder.exists(f"{table}.parquet"):
        return spark.read.schema(to_ddl(INPUT_SCHEMAS[table])).parquet(
            f"{folder.path}/{table}.parquet"
        )
    if not folder.exists():
        raise FileNotFoundError(f"No data folder at {data_dir}")
    return read_as_input_table(Warehouse(spark, data_dir), table)


def district_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the district history, deduplicated to one row per cycle and district."""
    return get_latest_district_reports(read_input(spark, data_dir, "district_reports"))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table in place as a file stream. File order is not guaranteed.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a directory or a glob; the braces make even a single file a glob.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def expected_districts(
    spark: SparkSession, data_dir: str, districts: int | None = None
) -> int:
    """Return ``districts`` if given, else the row count of the district registry (must exist)."""
    return (
        _count_registry_rows(spark, data_dir, "district")
        if districts is None
        else districts
    )


def resolve_meter_count(
    spark: SparkSession, data_dir: str, meters: int | None = None
) -> int:
    """Return ``meters`` if given, else the row count of the meter registry (must exist)."""
    return _count_registry_rows(spark, data_dir, "meter") if meters is None else meters


def resolve_fleet(
    spark: SparkSession,
    data_dir: str,
    districts: int | None = None,
    meters: int | None = None,
    concentrators: int | None = None,
) -> Fleet:
    districts = expected_districts(spark, data_dir, districts)
    return Fleet(districts, resolve_meter_count(spark, data_dir, meters), concentrators)


def _count_registry_rows(spark: SparkSession, data_dir: str, entity: str) -> int:
    if not Folder(spark, data_dir).exists(f"{entity}_registry.parquet"):
        raise FileNotFoundError(
            f"{data_dir} has no {entity} registry; give the setting '{entity}s'"
        )
    return read_input(spark, data_dir, f"{entity}_registry").count()
