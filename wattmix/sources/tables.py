"""Schemas and readers for the input tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattmix.sources.storage import table_path
from wattmix.vocabulary import DEFAULT_PLANT_TYPES, DEFAULT_TAXONOMY

SCHEMAS = {
    "generation_raw": """
        plant_id bigint, period date, year int, month int, quarter int, source string,
        subsystem string, avg_mw string""",
    "generation_revisions": """
        revision_id bigint, batch_id bigint, issued_at timestamp_ntz, plant_id bigint,
        period string, source string, subsystem string, avg_mw string, withdrawn boolean""",
    "generation_readings": """
        reading_id bigint, plant_id bigint, unit_id bigint, din_instante timestamp_ntz,
        nom_subsistema string, nom_tipousina string, val_geracao double,
        received_at timestamp_ntz""",
    "load_readings": """
        load_id bigint, area_id bigint, din_instante timestamp_ntz, nom_subsistema string,
        val_carga double, received_at timestamp_ntz""",
    "feed_extracts": """
        extract_id bigint, feed string, requested_year int, fetched_at timestamp_ntz,
        http_status int, body string""",
    "capacity_files": "file_id bigint, published_on date, content binary",
    "capacity_register": """
        plant_id bigint, plant_name string, source string, subsystem string, state_code string,
        plant_status string, capacity_kw double, commissioned_on date, retired_on date,
        downstream_plant_id bigint, updated_on date""",
    "rainfall_monthly": "station_id bigint, period date, subsystem string, rain_mm double",
    "slice_requests": """
        request_id bigint, year_from int, year_to int, month_list array<string>,
        source_list array<string>""",
    "source_taxonomy": "source string, source_type string, source_group string",
    "plant_type_labels": "nom_tipousina string, source string",
    "isolated_generation": """
        plant_id bigint, period date, source string, subsystem string, avg_mw string""",
}
SCHEMAS["legacy_meter_readings"] = SCHEMAS["generation_readings"]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_input_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the directory ``<data_dir>/<name>.parquet`` as a streaming file source."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_taxonomy(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the source taxonomy from Parquet, or return the default if no path is given."""
    if path is not None:
        return spark.read.schema(SCHEMAS["source_taxonomy"]).parquet(path)
    columns = [list(column) for column in zip(*DEFAULT_TAXONOMY)]
    return spark.createDataFrame(
        pa.table(columns, ["source", "source_type", "source_group"])
    )


def read_plant_types(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the plant type to source mapping from Parquet, or return the default if no path is given."""
    if path is not None:
        return spark.read.schema(SCHEMAS["plant_type_labels"]).parquet(path)
    columns = [list(column) for column in zip(*DEFAULT_PLANT_TYPES)]
    return spark.createDataFrame(pa.table(columns, ["nom_tipousina", "source"]))
