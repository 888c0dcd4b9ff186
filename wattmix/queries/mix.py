"""Generation mix queries: long-term trends, regional comparisons and weather effects."""

from pyspark.sql import DataFrame, SparkSession

from wattmix.operators import attribution, hydrology, mix
from wattmix.plans.analyses import publish_sample
from wattmix.queries import inputs
from wattmix.queries.inputs import FACTS_CTE
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input

_HYDRO_MONTHS_CTE = f"""{FACTS_CTE},
hydro_months AS (
    SELECT subsystem, month_start, year, month, sum(cents) FILTER (source = 'Hidráulica') AS hydro,
           coalesce(sum(cents) FILTER (source = 'Termelétrica'), 0) AS thermal
    FROM facts WHERE subsystem IS NOT NULL GROUP BY ALL HAVING hydro IS NOT NULL)"""


def source_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whether and when solar, wind and their sum overtook each conventional source."""
    return mix.source_crossovers(inputs.facts(spark, data_dir))


SOURCE_CROSSOVERS_SQL = f"""WITH {FACTS_CTE},
pairs AS (
    SELECT challenger, unnest(['Hidráulica', 'Termelétrica', 'Nuclear', 'Biomassa']) AS incumbent
    FROM (SELECT unnest(['Solar', 'Eólica', 'Solar+Eólica']) AS challenger)),
gaps AS (
    SELECT challenger, incumbent, year,
           sum(cents * ((source IN split(challenger, '+'))::INT - (source = incumbent)::INT))
               AS gap,
           max(if(gap > 0, 0, year)) OVER (PARTITION BY challenger, incumbent) AS last_behind
    FROM pairs LEFT JOIN facts ON true GROUP BY challenger, incumbent, year)
SELECT challenger, incumbent, (count(*) FILTER (gap > 0))::INT AS years_ahead,
       min(year) FILTER (gap > 0) AS first_year_ahead,
       min(year) FILTER (year > last_behind) AS ahead_since,
       arg_max(gap, year) / 100 AS last_gap_gwh
FROM gaps GROUP BY ALL"""


def regional_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subsystems by generation growth per source, with their share in the latest year."""
    return mix.regional_expansion(inputs.facts(spark, data_dir))


REGIONAL_EXPANSION_SQL = f"""WITH {FACTS_CTE},
located AS (FROM facts WHERE subsystem IS NOT NULL),
ends AS (
    SELECT source, subsystem, sum(if(year = (SELECT min(year) FROM located), cents, 0)) AS early,
           sum(if(year = (SELECT max(year) FROM located), cents, 0)) AS late
    FROM located GROUP BY source, subsystem)
SELECT source, subsystem, early / 100 AS first_gwh, late / 100 AS last_gwh,
       (late - early) / 100 AS added_gwh,
       last_gwh / nullif(sum(late) OVER (PARTITION BY source) / 100, 0) * 100 AS last_share_pct,
       (rank() OVER (PARTITION BY source ORDER BY late - early DESC))::INT AS ranking
FROM ends"""


def trailing_year_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subsystem's monthly mix, using trailing 12-month totals to remove seasonality."""
    return mix.trailing_year_mix(inputs.facts(spark, data_dir))


TRAILING_YEAR_MIX_SQL = f"""WITH {FACTS_CTE},
monthly AS (
    SELECT subsystem, source, month_start, sum(cents) AS cents
    FROM facts WHERE subsystem IS NOT NULL GROUP BY ALL),
windows AS (
    SELECT unnest(generate_series(min(month_start) + INTERVAL 11 MONTH, max(month_start),
                                  INTERVAL 1 MONTH))::DATE AS period
    FROM monthly)
SELECT period, subsystem, source, sum(cents) / 100 AS trailing_gwh,
       trailing_gwh / nullif(sum(sum(cents)) OVER (PARTITION BY period, subsystem) / 100, 0) * 100
           AS share_pct
FROM windows JOIN monthly ON month_start BETWEEN period - INTERVAL 11 MONTH AND period
GROUP BY period, subsystem, source"""


def calendar_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly energy from actual calendar hours with the 720-hour month approximation."""
    return mix.calendar_energy(inputs.facts(spark, data_dir))


CALENDAR_ENERGY_SQL = f"""WITH {FACTS_CTE}
SELECT year, source, sum(cents) / 100 AS fixed_gwh,
       sum(avg_mw * day(last_day(period))) * 24 / 1000 AS calendar_gwh,
       fixed_gwh / nullif(calendar_gwh, 0) * 100 AS fixed_pct
FROM facts GROUP BY year, source"""


def project_mix_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each subsystem's mix for 2025 to 2030 by extrapolating each source's linear trend."""
    return mix.project_mix(
        inputs.facts(spark, data_dir), inputs.taxonomy(spark, data_dir)
    )


PROJECT_MIX_2030_SQL = f"""WITH {FACTS_CTE},
trends AS (
    SELECT subsystem, source, regr_slope(gwh, year) AS slope_gwh, regr_intercept(gwh, year) AS base
    FROM (SELECT subsystem, source, year, sum(cents) / 100 AS gwh
          FROM facts SEMI JOIN source_taxonomy USING (source)
          WHERE subsystem IS NOT NULL GROUP BY ALL)
    GROUP BY ALL HAVING count(*) >= 3),
projected AS (
    SELECT subsystem, source, year, slope_gwh, greatest(base + slope_gwh * year, 0) AS projected_gwh
    FROM (SELECT *, unnest(range(2025, 2031))::INT AS year FROM trends))
SELECT *, projected_gwh / nullif(sum(projected_gwh) OVER (PARTITION BY subsystem, year), 0) * 100
              AS share_pct
FROM projected"""


def hydro_dry_wet_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dry-season and wet-season hydro generation per subsystem and year."""
    return hydrology.hydro_dry_wet_season(inputs.facts(spark, data_dir))


HYDRO_DRY_WET_SEASON_SQL = f"""WITH {_HYDRO_MONTHS_CTE}
SELECT subsystem, year, (count(*) FILTER (dry))::INT AS dry_months,
       (count(*) FILTER (NOT dry))::INT AS wet_months,
       sum(hydro) FILTER (dry) / (100 * dry_months) AS dry_avg_gwh,
       sum(hydro) FILTER (NOT dry) / (100 * wet_months) AS wet_avg_gwh,
       (dry_avg_gwh / nullif(wet_avg_gwh, 0) - 1) * 100 AS dry_change_pct
FROM (SELECT *, month BETWEEN 5 AND 11 AS dry FROM hydro_months) GROUP BY subsystem, year"""


def drought_thermal_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of low hydro generation and the excess thermal energy dispatched in each."""
    return hydrology.drought_thermal_response(inputs.facts(spark, data_dir))


DROUGHT_THERMAL_RESPONSE_SQL = f"""WITH {_HYDRO_MONTHS_CTE},
low AS (
    SELECT *, avg(hydro) OVER norm - hydro AS shortfall, thermal - avg(thermal) OVER norm AS excess
    FROM hydro_months WINDOW norm AS (PARTITION BY subsystem, month)
    QUALIFY 10 * hydro * count(*) OVER norm < 9 * sum(hydro) OVER norm),
spells AS (
    SELECT *, year * 12 + month - rank() OVER (PARTITION BY subsystem ORDER BY month_start) AS spell
    FROM low)
SELECT subsystem, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS months, sum(shortfall) / 100 AS hydro_shortfall_gwh,
       sum(excess) / 100 AS thermal_excess_gwh
FROM spells GROUP BY subsystem, spell HAVING count(*) >= 3"""


def rainfall_hydro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each subsystem's hydro generation with rainfall lagged by zero to six months."""
    rainfall = read_input(spark, data_dir, "rainfall_monthly")
    return hydrology.rainfall_hydro_correlation(inputs.facts(spark, data_dir), rainfall)


RAINFALL_HYDRO_CORRELATION_SQL = f"""WITH {_HYDRO_MONTHS_CTE},
rain AS (
    SELECT subsystem, rain_month, avg(mm) AS mm
    FROM (SELECT subsystem, date_trunc('month', period) AS rain_month, avg(rain_mm) AS mm
          FROM rainfall_monthly WHERE isfinite(rain_mm) AND rain_mm >= 0
          GROUP BY subsystem, rain_month, station_id)
    GROUP BY ALL),
lagged AS (
    SELECT *, month_start - to_months(lag_months) AS rain_month
    FROM (SELECT *, unnest(range(7))::INT AS lag_months FROM hydro_months))
SELECT subsystem, lag_months, count(mm)::INT AS pairs,
       if(pairs >= 3 AND isfinite(corr(hydro, mm)), corr(hydro, mm), NULL) AS correlation
FROM lagged LEFT JOIN rain USING (subsystem, rain_month) GROUP BY subsystem, lag_months"""


def sampled_mix_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual mix from a weighted sample of facts that preserves rare sources."""
    return publish_sample(
        inputs.facts(spark, data_dir), create_scratch_dir(spark, "sample")
    )


STRATUM_MOMENTS_SQL = f"""WITH {FACTS_CTE}
SELECT year, source, count(*), sum(cents) / 100, sum(cents * cents) / 10000
FROM facts GROUP BY ALL"""


def growth_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source's YoY change into like-for-like output, plant entries and plant exits."""
    return attribution.growth_attribution(inputs.facts(spark, data_dir))


GROWTH_ATTRIBUTION_SQL = f"""WITH {FACTS_CTE},
months AS (SELECT source, plant_id, year, month, sum(cents) AS present FROM facts GROUP BY ALL)
SELECT year, source, sum(coalesce(present, 0) - coalesce(past, 0)) / 100 AS change_gwh,
       sum(if(past IS NULL, present, 0)) / 100 AS entered_gwh,
       sum(if(present IS NULL, past, 0)) / 100 AS left_gwh,
       coalesce(sum(present - past), 0) / 100 AS continuing_gwh,
       100 * sum(present - past) / nullif(sum(past) FILTER (present IS NOT NULL), 0)
           AS continuing_pct
FROM months
FULL JOIN (SELECT source, plant_id, year + 1 AS year, month, present AS past FROM months)
USING (source, plant_id, year, month)
WHERE year > (SELECT min(year) FROM facts) AND year <= (SELECT max(year) FROM facts)
GROUP BY year, source"""
