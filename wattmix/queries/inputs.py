"""Shared query inputs, as DataFrames and as DuckDB common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from wattmix.operators.cleaning import clean
from wattmix.operators.readings import LOAD_FEED, current_readings
from wattmix.sources.register_files import HEADER
from wattmix.sources.tables import read_input

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_JSON_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid monthly declarations with calendar and energy columns."""
    return clean(read_input(spark, data_dir, "generation_raw"))


def taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that classifies the known energy sources."""
    return read_input(spark, data_dir, "source_taxonomy")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps plant types to energy sources."""
    return read_input(spark, data_dir, "plant_type_labels")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid generation readings with all corrections applied."""
    return current_readings(read_input(spark, data_dir, "generation_readings"))


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid load readings with all corrections applied."""
    return current_readings(read_input(spark, data_dir, "load_readings"), LOAD_FEED)


def sql_parse_number(text: str, pattern: str = _NUMBER_PATTERN) -> str:
    """Build SQL that parses text as a finite number, or yields null if it is invalid."""
    value = f"try_cast(trim({text}, ' ') AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def sql_round_half_away(numerator: str, denominator: str) -> str:
    """Build SQL that divides integers, rounding half away from zero; null on division by zero."""
    num = f"({numerator})"
    denom = f"nullif({denominator}, 0)"
    return f"(sign({num}) * ((2 * abs({num}) + {denom}) // (2 * {denom})))"


def sql_round_half_even(numerator: str, denominator: str) -> str:
    """Build SQL that divides integers, rounding half to even; null on division by zero."""
    num = f"({numerator})"
    denom = f"nullif({denominator}, 0)"
    tie_correction = f"(2 * abs({num}) % (4 * {denom}) = {denom})::INT"
    return f"({sql_round_half_away(numerator, denominator)} - sign({num}) * {tie_correction})"


def sql_to_millionths(value: str) -> str:
    """Build SQL that scales a measure to an integer number of millionths."""
    return f"round({value} * 1e6)::HUGEINT"


# `facts` excludes null periods and `all_facts` keeps them; `cents` is energy in units of 0.01 GWh.
FACTS_CTE = f"""
declared AS (
    SELECT plant_id, period, year AS stated_year, month AS stated_month, source, subsystem,
           {sql_parse_number("generation_raw.avg_mw")} AS avg_mw
    FROM generation_raw),
all_facts AS (
    SELECT *, year(period)::INT AS year, month(period)::INT AS month,
           date_trunc('month', period)::DATE AS month_start,
           {sql_round_half_even(sql_to_millionths("avg_mw") + " * 72", "1000000")} AS cents
    FROM declared WHERE source IS NOT NULL AND avg_mw >= 0),
facts AS (SELECT * FROM all_facts WHERE period IS NOT NULL)"""

CLASS_COLUMNS = """
    coalesce(source_type, 'Outro') AS source_type, coalesce(source_group, 'Outro') AS source_group,
    coalesce(source_type = 'Renovável', false) AS is_renewable"""

ANNUAL_CTE = f"""{FACTS_CTE},
annual AS (
    SELECT year, source, {CLASS_COLUMNS}, cents, row_count,
           sum(cents) OVER (PARTITION BY year) AS year_cents
    FROM (SELECT year, source, sum(cents) AS cents, count(*) AS row_count FROM facts GROUP BY ALL)
    LEFT JOIN source_taxonomy USING (source))"""

ANNUAL_SHARE_EXPR = f"{sql_round_half_even('cents * 10000', 'year_cents')} / 100"


def _sql_readings(table: str, key_col: str, order_by: str, value_col: str) -> str:
    return f"""
    SELECT *, {value_col} AS mw, nom_subsistema AS subsystem
    FROM (FROM {table}
          QUALIFY row_number() OVER (PARTITION BY {key_col}, din_instante ORDER BY {order_by}) = 1)
    WHERE isfinite({value_col}) AND {value_col} >= 0"""


READINGS_CTE = f"""
readings AS (
    SELECT r.*, coalesce(source, 'Outro') AS source
    FROM ({_sql_readings("generation_readings", "unit_id", "reading_id DESC", "val_geracao")}) AS r
    LEFT JOIN plant_type_labels USING (nom_tipousina))"""

LOADS_CTE = f"""
loads AS ({_sql_readings("load_readings", "area_id", "load_id DESC", "val_carga")})"""

PROVISIONAL_READINGS_CTE = f"""
first_readings AS (
    {_sql_readings("generation_readings", "unit_id", "reading_id", "val_geracao")}
    AND received_at <= din_instante + INTERVAL 48 HOUR),
first_loads AS (
    {_sql_readings("load_readings", "area_id", "load_id", "val_carga")}
    AND received_at <= din_instante + INTERVAL 48 HOUR)"""

RECORDS_CTE = rf"""
responses AS (
    SELECT *, requested_year AS year, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
        WHEN NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'ARRAY' THEN 'not_records'
        WHEN NOT list_has_all(['OBJECT'], json_type(body, '$[*]')) THEN 'not_records'
        END AS reason
    FROM feed_extracts),
objects AS (
    SELECT extract_id, feed, year,
           unnest(json_extract(CASE WHEN reason IS NULL THEN body END, '$[*]')) AS object
    FROM responses),
records AS (
    SELECT extract_id, feed, year,
           CASE WHEN regexp_full_match(object ->> 'din_instante',
                                       '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d')
                THEN try_cast(object ->> 'din_instante' AS TIMESTAMP) END AS din_instante,
           object ->> 'nom_subsistema' AS nom_subsistema,
           object ->> 'nom_tipousina' AS nom_tipousina,
           {sql_parse_number("(object ->> 'val_geracao')", _JSON_NUMBER_PATTERN)} AS val_geracao,
           {sql_parse_number("(object ->> 'val_carga')", _JSON_NUMBER_PATTERN)} AS val_carga,
           object ->> 'sig_uf' AS sig_uf, object ->> 'dsc_origem' AS dsc_origem
    FROM objects)"""

REGISTER_LINES_CTE = rf"""
files AS (
    SELECT file_id, published_on,
           regexp_split_to_array(array_to_string(list_transform(
               regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INT)), ''),
               '\r?\n') AS text_lines,
           coalesce(text_lines[1] = '{HEADER}', false) AS readable
    FROM capacity_files),
split_lines AS (
    SELECT file_id, published_on,
           list_transform(
               regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
               lambda field: nullif(
                   if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM (SELECT file_id, published_on, unnest(text_lines[2:]) AS line FROM files WHERE readable)
    WHERE trim(line, ' ') <> ''),
lines AS (
    SELECT file_id, published_on,
           CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS BIGINT)
                END AS plant_id,
           f[2] AS plant_name, f[3] AS source, f[4] AS state_code, f[5] AS plant_status,
           CASE WHEN regexp_full_match(f[6], '\d+(,\d+)?') THEN replace(f[6], ',', '.')::DOUBLE
                END AS capacity_kw,
           CASE WHEN regexp_full_match(f[7], '\d\d/\d\d/\d{{4}}')
                THEN try_strptime(f[7], '%d/%m/%Y')::DATE END AS commissioned_on
    FROM split_lines WHERE len(f) <= 7)"""
