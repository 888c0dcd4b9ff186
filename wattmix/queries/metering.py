"""Queries over the hourly generation and load feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattmix.operators import balance, estimates, readings, series
from wattmix.plans.transformation import publish_monthly_power
from wattmix.queries import inputs
from wattmix.queries.inputs import FACTS_CTE, LOADS_CTE, READINGS_CTE, sql_to_millionths
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input


def readings_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate meter readings to monthly mean power per source and subsystem."""
    monthly_df = publish_monthly_power(
        inputs.readings(spark, data_dir),
        inputs.labels(spark, data_dir),
        create_scratch_dir(spark, "raw"),
    )
    avg_mw = col("avg_mw").cast("double")
    return monthly_df.select(
        "period", "source", "subsystem", avg_mw, "instants", "readings"
    )


READINGS_TO_MONTHLY_SQL = f"""WITH {READINGS_CTE}
SELECT date_trunc('month', din_instante)::DATE AS period, source, subsystem,
       sum(mw) / count(DISTINCT din_instante) AS avg_mw, count(DISTINCT din_instante) AS instants,
       count(*) AS readings
FROM readings WHERE subsystem IS NOT NULL GROUP BY 1, 2, 3"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, min and max output per source, month and hour of day."""
    return readings.hourly_profile(
        inputs.readings(spark, data_dir), inputs.labels(spark, data_dir)
    )


HOURLY_PROFILE_SQL = f"""WITH {READINGS_CTE}
SELECT source, date_trunc('month', din_instante)::DATE AS period,
       hour(din_instante)::INT AS hour_of_day, avg(mw) AS avg_mw, min(mw) AS min_mw,
       max(mw) AS max_mw, count(*) AS instants
FROM (SELECT source, din_instante, sum(mw) AS mw FROM readings GROUP BY ALL) GROUP BY 1, 2, 3"""


def reconcile_readings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each metered plant's declared monthly power with its meter readings."""
    metered_df = inputs.readings(spark, data_dir)
    declared_df = inputs.facts(spark, data_dir)
    return readings.reconcile_monthly(metered_df, declared_df)


RECONCILE_READINGS_MONTHLY_SQL = f"""WITH {FACTS_CTE}, {READINGS_CTE},
metered AS (
    SELECT plant_id, month_start, sum(mw) AS metered_mw
    FROM (SELECT plant_id, unit_id, date_trunc('month', din_instante)::DATE AS month_start,
                 avg(mw) AS mw
          FROM readings GROUP BY ALL)
    GROUP BY ALL)
SELECT plant_id, month_start AS period, metered_mw, sum(avg_mw) AS declared_mw,
       count(avg_mw) AS declarations,
       CASE WHEN declarations = 0 THEN 'undeclared'
            WHEN round(abs(declared_mw - metered_mw) - metered_mw / 10, 10) <= 0 THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM metered LEFT JOIN facts USING (plant_id, month_start)
GROUP BY plant_id, month_start, metered_mw"""


def generation_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly generation with load for each subsystem."""
    generation = inputs.readings(spark, data_dir)
    load = inputs.loads(spark, data_dir)
    return balance.generation_load_balance(generation, load)


GENERATION_LOAD_BALANCE_SQL = f"""WITH {READINGS_CTE}, {LOADS_CTE}
SELECT subsystem, din_instante, sum(val_geracao) AS generation_mw, sum(val_carga) AS load_mw,
       generation_mw - load_mw AS surplus_mw, count(unit_id) AS units, count(area_id) AS areas
FROM (FROM readings UNION ALL BY NAME FROM loads)
WHERE subsystem IS NOT NULL GROUP BY subsystem, din_instante"""


def net_load_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily min and max net load (load minus solar and wind) and the max 3-hour ramp-up."""
    generation = inputs.readings(spark, data_dir)
    load = inputs.loads(spark, data_dir)
    return balance.net_load_ramps(generation, load, inputs.labels(spark, data_dir))


NET_LOAD_RAMPS_SQL = f"""WITH {READINGS_CTE}, {LOADS_CTE},
net AS (
    SELECT subsystem, din_instante, sum(val_carga) - coalesce(sum(val_geracao), 0) AS mw
    FROM (FROM readings WHERE source IN ('Solar', 'Eólica') UNION ALL BY NAME FROM loads)
    WHERE subsystem IS NOT NULL GROUP BY subsystem, din_instante HAVING count(area_id) > 0)
SELECT net.subsystem, net.din_instante::DATE AS day, min(net.mw) AS min_net_mw,
       max(net.mw) AS max_net_mw, max(net.mw - earlier.mw) AS max_ramp_mw
FROM net LEFT JOIN net AS earlier
ON earlier.subsystem = net.subsystem AND earlier.din_instante = net.din_instante - INTERVAL 3 HOUR
GROUP BY 1, 2"""


def peak_load_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generation mix at each day's national peak load."""
    load = inputs.loads(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return balance.peak_load_mix(
        read_input(spark, data_dir, "generation_readings"), load, labels
    )


PEAK_LOAD_MIX_SQL = f"""WITH {READINGS_CTE}, {LOADS_CTE},
peaks AS (
    SELECT din_instante::DATE AS day, din_instante AS peak_at, sum({sql_to_millionths("mw")}) AS total
    FROM loads GROUP BY din_instante
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY total DESC, peak_at) = 1)
SELECT day, source, peak_at, total / 1e6 AS peak_load_mw, sum(mw) AS generation_mw,
       generation_mw / nullif(sum(generation_mw) OVER (PARTITION BY day), 0) * 100 AS share_pct
FROM peaks JOIN readings ON din_instante = peak_at GROUP BY day, source, peak_at, total"""


def fill_reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each unit's readings to hourly, linearly interpolating gaps of up to six hours."""
    return series.fill_gaps(inputs.readings(spark, data_dir))


FILL_READING_GAPS_SQL = f"""WITH {READINGS_CTE},
measured AS (
    SELECT unit_id, date_trunc('hour', din_instante) AS start, avg(mw) AS level
    FROM readings GROUP BY ALL),
spans AS (
    SELECT *, coalesce(date_diff('hour', start, lead(start) OVER series), 1) AS span,
           lead(level) OVER series AS next_level
    FROM measured WINDOW series AS (PARTITION BY unit_id ORDER BY start))
SELECT unit_id, start + to_hours(step) AS hour_start,
       CASE WHEN step = 0 THEN level WHEN span <= 7 THEN level + (next_level - level) * step / span
            END AS mw,
       CASE WHEN step = 0 THEN 'measured' WHEN span <= 7 THEN 'filled' ELSE 'missing' END AS quality
FROM (SELECT *, unnest(range(span)) AS step FROM spans)"""


def unit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect generating unit outages, defined as 24 or more consecutive zero readings."""
    return series.unit_outages(inputs.readings(spark, data_dir))


UNIT_OUTAGES_SQL = f"""WITH {READINGS_CTE},
followed AS (
    SELECT *, min(if(mw > 0, din_instante, NULL))
                  OVER (PARTITION BY unit_id ORDER BY din_instante DESC) AS resumed_at
    FROM readings)
SELECT unit_id, min(din_instante) AS started_at, max(din_instante) AS ended_at,
       count(*) AS zero_readings, resumed_at
FROM followed WHERE mw = 0 GROUP BY unit_id, resumed_at HAVING count(*) >= 24"""


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of hourly unit output per source and month."""
    generation = inputs.readings(spark, data_dir)
    labels = inputs.labels(spark, data_dir)
    return estimates.power_quantiles(generation, labels)


SORTED_UNIT_POWERS_SQL = f"""WITH {READINGS_CTE}
SELECT source, date_trunc('month', din_instante)::DATE, list(mw ORDER BY mw)
FROM readings GROUP BY ALL"""


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's load duration curve: the load exceeded for a given share of hours."""
    return estimates.load_duration_curve(inputs.loads(spark, data_dir))


SORTED_AREA_LOADS_SQL = f"""WITH {LOADS_CTE}
SELECT area_id, list(mw ORDER BY mw) FROM loads GROUP BY ALL"""
