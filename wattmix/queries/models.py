"""Forecasting, pattern and anomaly queries. The SQL covers only model-independent values."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmix.models import change_points, meter_faults, sibling_drift, source_inference
from wattmix.models.fitting import forecast_errors
from wattmix.models.hydro_rainfall import predict_hydro
from wattmix.models.load_forecast import forecast_load
from wattmix.models.plant_forecast import forecast_plants
from wattmix.models.season_index import compute_seasonal_indexes
from wattmix.operators.cleaning import clean
from wattmix.operators.readings import current_readings, monthly_power
from wattmix.plans import analyses
from wattmix.queries import inputs
from wattmix.queries.inputs import FACTS_CTE, LOADS_CTE, READINGS_CTE
from wattmix.sources.scratch import materialize, create_scratch_dir
from wattmix.sources.tables import read_input
from wattmix.vocabulary import LAST_YEAR


def _run_backtest(predictions: DataFrame, model_column: str) -> DataFrame:
    score_fn = partial(forecast_errors, model_column=model_column)
    output_dir = create_scratch_dir(predictions.sparkSession, "backtest")
    return analyses.publish_backtest(predictions, score_fn, output_dir)


def forecast_plant_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly 2024 forecasts for each plant with enough history in earlier years."""
    return _run_backtest(
        forecast_plants(inputs.facts(spark, data_dir), LAST_YEAR), "forecast_mw"
    )


HELD_OUT_PLANT_MONTHS_SQL = f"""WITH {FACTS_CTE},
months AS (SELECT plant_id, month_start, year, avg(avg_mw) AS mw FROM facts GROUP BY ALL)
SELECT plant_id, month_start, mw, avg(mw) FILTER (year < 2024) OVER plant
FROM months WINDOW plant AS (PARTITION BY plant_id)
QUALIFY year = 2024 AND count(*) FILTER (year < 2024) OVER plant >= 24"""


def forecast_load_day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead load forecasts per area from 2024 onward, training on earlier data."""
    forecasts = forecast_load(inputs.loads(spark, data_dir), date(LAST_YEAR, 1, 1))
    return _run_backtest(forecasts, "forecast_mw")


HELD_OUT_LOADS_SQL = f"""WITH {LOADS_CTE}
SELECT area_id, din_instante, mw,
       avg(mw) FILTER (year(din_instante) < 2024) OVER (PARTITION BY area_id) AS baseline
FROM loads QUALIFY year(din_instante) >= 2024 AND baseline IS NOT NULL"""


NAIVE_BASELINE_ERROR_SQL = f"""WITH {LOADS_CTE}
SELECT sum(abs(now.mw - earlier.mw)) FROM loads AS now ASOF JOIN loads AS earlier
ON now.area_id = earlier.area_id
   AND now.din_instante - INTERVAL 24 HOUR >= earlier.din_instante
WHERE year(now.din_instante) >= 2024"""


def predict_hydro_from_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each hydro plant's output from recent rainfall and backtest from 2023 onward."""
    rainfall = read_input(spark, data_dir, "rainfall_monthly")
    predictions = predict_hydro(inputs.facts(spark, data_dir), rainfall, LAST_YEAR - 1)
    return _run_backtest(predictions, "predicted_mw")


HELD_OUT_HYDRO_MONTHS_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, month_start, mw,
       avg(mw) FILTER (year < 2023) OVER (PARTITION BY plant_id, month) AS baseline
FROM (SELECT plant_id, month_start, year, month, avg(avg_mw) AS mw
      FROM facts WHERE source = 'Hidráulica' GROUP BY ALL)
QUALIFY year >= 2023 AND baseline IS NOT NULL"""


def infer_unit_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unit's source from its generation profile and evaluate on held-out plants."""
    readings = inputs.readings(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return analyses.publish_backtest(
        source_inference.infer_sources(readings, labels),
        source_inference.held_out_accuracy,
        create_scratch_dir(spark, "backtest"),
    )


KNOWN_UNIT_SOURCES_SQL = f"""WITH {READINGS_CTE}
SELECT unit_id, first(source ORDER BY votes DESC, source) FILTER (source <> 'Outro')
FROM (SELECT unit_id, source, count(*) AS votes FROM readings GROUP BY ALL) GROUP BY ALL"""


def cluster_plant_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plants by seasonal profile to find groups with complementary seasonality."""
    return analyses.publish_clusters(
        inputs.facts(spark, data_dir), create_scratch_dir(spark, "clusters")
    )


CALENDAR_MONTH_MEANS_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, month, avg(avg_mw) AS mw FROM facts GROUP BY ALL"""


def trend_season_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's seasonal indexes, adjusted for trend and missing months."""
    return compute_seasonal_indexes(inputs.facts(spark, data_dir))


POSITIVE_PLANT_MONTHS_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, year, month, avg(avg_mw) AS mw FROM facts GROUP BY ALL HAVING mw > 0"""


def clip_monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove each plant's monthly outliers until none remain, and summarize the rest."""
    return analyses.publish_outliers(
        inputs.facts(spark, data_dir), create_scratch_dir(spark, "outliers")
    )


def detect_meter_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes, frozen meters and drift relative to each unit's baseline."""
    readings = inputs.readings(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return meter_faults.detect_faults(readings, labels)


def screened_monthly_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean power per source and subsystem, excluding faulty readings."""
    labels = inputs.labels(spark, data_dir)
    readings = inputs.readings(spark, data_dir).drop(
        "reading_id", "plant_id", "received_at"
    )
    readings = materialize(readings, "readings")
    valid_df = meter_faults.exclude_faulty_readings(
        readings, meter_faults.detect_faults(readings, labels)
    )
    return monthly_power(valid_df, labels)


def mix_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each source's monthly share of a subsystem's mix."""
    return change_points.mix_change_points(inputs.facts(spark, data_dir))


def legacy_meter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when a legacy meter read high or low relative to its plant's other meters."""
    raw_df = read_input(spark, data_dir, "legacy_meter_readings")
    return sibling_drift.detect_drift_periods(current_readings(raw_df))


def isolated_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each source's monthly share of an off-grid system's mix."""
    facts = clean(read_input(spark, data_dir, "isolated_generation"))
    return change_points.mix_change_points(facts)
