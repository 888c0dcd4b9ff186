"""Queries that clean monthly declarations, per step or end to end, and audit the dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattmix.operators import cleaning, quality
from wattmix.plans import transformation
from wattmix.queries import inputs
from wattmix.queries.inputs import CLASS_COLUMNS, FACTS_CTE, sql_parse_number
from wattmix.sources.scratch import create_scratch_dir
from wattmix.sources.tables import read_input

_DECLARATION_COLUMNS = ("plant_id", "period", "source", "subsystem", "avg_mw")

_VALIDATED_CTE = f"""
screened AS (
    SELECT *, CASE
        WHEN source IS NULL THEN 'missing_source'
        WHEN coalesce(trim(avg_mw, ' '), '') = '' THEN 'missing_power'
        WHEN {sql_parse_number("avg_mw")} IS NULL THEN 'unreadable_power'
        WHEN {sql_parse_number("avg_mw")} < 0 THEN 'negative_power'
        END AS reason
    FROM generation_raw)"""


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declarations with a source and a valid power value, parsed as a number."""
    raw_df = read_input(spark, data_dir, "generation_raw")
    return cleaning.drop_invalid(raw_df).select(*_DECLARATION_COLUMNS)


DROP_INVALID_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, period, source, subsystem, avg_mw FROM all_facts"""


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each declaration's calendar columns from its period, ignoring the declared values."""
    df = cleaning.add_calendar(read_input(spark, data_dir, "generation_raw"))
    return df.select(
        "plant_id", "period", "year", "month", "quarter", "year_month", "half"
    )


ADD_CALENDAR_SQL = """
SELECT plant_id, period, year(period)::INT AS year, month(period)::INT AS month,
       quarter(period)::INT AS quarter, strftime(period, '%Y-%m') AS year_month,
       ((month(period) + 5) // 6)::INT AS half
FROM generation_raw"""


def classify_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source type, source group and renewable flag of each declaration."""
    raw_df = read_input(spark, data_dir, "generation_raw").select(
        "source", "plant_id", "period"
    )
    return cleaning.classify_source(raw_df, inputs.taxonomy(spark, data_dir))


CLASSIFY_SOURCE_SQL = f"""
SELECT source, plant_id, period, {CLASS_COLUMNS}
FROM generation_raw LEFT JOIN source_taxonomy USING (source)"""


def power_to_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy in GWh of each valid declaration, assuming a 720-hour month."""
    return inputs.facts(spark, data_dir).select("plant_id", "period", "avg_mw", "gwh")


POWER_TO_ENERGY_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, period, avg_mw, cents / 100 AS gwh FROM all_facts"""


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table: valid declarations with calendar, source class and energy columns."""
    df = read_input(spark, data_dir, "generation_raw")
    taxonomy = inputs.taxonomy(spark, data_dir)
    return transformation.publish_facts(
        df, taxonomy, create_scratch_dir(spark, "processed")
    )


CLEAN_AND_ENRICH_SQL = f"""WITH {FACTS_CTE}
SELECT plant_id, period, year, month, quarter(period)::INT AS quarter, source, subsystem, avg_mw,
       strftime(period, '%Y-%m') AS year_month, (month + 5) // 6 AS half, {CLASS_COLUMNS},
       cents / 100 AS gwh
FROM all_facts LEFT JOIN source_taxonomy USING (source)"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, dropped (by reason), valid and duplicate declarations per year."""
    return quality.row_audit(read_input(spark, data_dir, "generation_raw"))


ROW_AUDIT_SQL = f"""WITH {_VALIDATED_CTE}
SELECT year(period)::INT AS year, count(*) AS loaded_rows,
       count(*) FILTER (reason = 'missing_source') AS missing_source,
       count(*) FILTER (reason IN ('missing_power', 'unreadable_power')) AS unreadable_power,
       count(*) FILTER (reason = 'negative_power') AS negative_power,
       count(*) FILTER (reason IS NULL) AS valid_rows,
       count(*) - count(DISTINCT screened) AS repeated_rows
FROM screened GROUP BY 1"""


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid declarations with their rejection reason, so they can be fixed upstream."""
    raw_df = read_input(spark, data_dir, "generation_raw")
    quarantined_df = transformation.quarantine_invalid(
        raw_df, create_scratch_dir(spark, "raw")
    )
    return quarantined_df.select(*_DECLARATION_COLUMNS, "reason")


QUARANTINE_INVALID_SQL = f"""WITH {_VALIDATED_CTE}
SELECT plant_id, period, source, subsystem, avg_mw, reason FROM screened WHERE reason IS NOT NULL"""


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source and plant type labels that default to 'Outro', with counts and a likely match."""

    def find_unmapped(table_name: str, lookup_df: DataFrame, column: str) -> DataFrame:
        df = quality.unmapped_labels(
            read_input(spark, data_dir, table_name), lookup_df, column
        )
        return df.select(lit(table_name).alias("origin"), "*")

    declared = find_unmapped(
        "generation_raw", inputs.taxonomy(spark, data_dir), "source"
    )
    metered = find_unmapped(
        "generation_readings", inputs.labels(spark, data_dir), "nom_tipousina"
    )
    return declared.union(metered)


UNMAPPED_LABELS_SQL = """
WITH used AS (
    SELECT 'generation_raw' AS origin, source AS label, plant_id FROM generation_raw
    UNION ALL SELECT 'generation_readings', nom_tipousina, plant_id FROM generation_readings),
known AS (
    SELECT 'generation_raw' AS origin, source AS label, source FROM source_taxonomy
    UNION ALL SELECT 'generation_readings', nom_tipousina, source FROM plant_type_labels),
unmapped AS (
    SELECT origin, label, count(*) AS row_count, count(DISTINCT plant_id) AS plants
    FROM used ANTI JOIN known USING (origin, label) WHERE label IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT min(source) FROM known
           WHERE known.origin = unmapped.origin
             AND strip_accents(lower(trim(known.label, ' ')))
                 = strip_accents(lower(trim(unmapped.label, ' ')))) AS suggested_source
FROM unmapped"""
