"""Parse responses from the grid operator's history service, which are JSON arrays of flat records.

A response is valid if its HTTP status is below 400 and its body is exactly one JSON array of
objects. Any other response is rejected in full, even if it partly parses, so it can be retried.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    forall,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from wattmix.functions.parsing import parse_instant, parse_json_number

# The fields ingested for each feed, and each feed's measure field (average MW).
FEED_FIELDS = {
    "generation": ("din_instante", "nom_subsistema", "nom_tipousina", "val_geracao"),
    "load": ("din_instante", "nom_subsistema", "val_carga", "sig_uf", "dsc_origem"),
}
FEED_MEASURES = {"generation": "val_geracao", "load": "val_carga"}
ALL_FIELDS = tuple(
    dict.fromkeys(field for fields in FEED_FIELDS.values() for field in fields)
)
RECORD_SCHEMA = """
    extract_id bigint, feed string, year int, din_instante timestamp_ntz, nom_subsistema string,
    nom_tipousina string, val_geracao double, val_carga double, sig_uf string, dsc_origem string"""

_FIELD_PARSERS = {
    "din_instante": parse_instant,
    "val_geracao": parse_json_number,
    "val_carga": parse_json_number,
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_body(value_type: str, sentinel: Column) -> Column:
    """Parse the body into a one-element array, or null unless it is exactly one ``value_type`` value.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel derived from its hash. The sentinel is the second element
    only if the body is a single complete value.
    """
    schema = f"array<{value_type}>"
    wrapped_body = concat(lit("["), "body", lit(","), sentinel, lit("]"))
    expected = to_json(from_json(concat(lit("["), sentinel, lit("]")), schema))

    def validate_sentinel(parsed: Column) -> Column:
        return when(to_json(F.slice(parsed, 2, 2)) == expected, F.slice(parsed, 1, 1))

    # Bind the parsed value to a lambda argument so Spark doesn't re-parse it for each reference.
    return transform(
        array(from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS)), validate_sentinel
    )[0]


def _parse_objects(object_type: str, sentinel_field: str) -> Column:
    """Return the array of JSON objects in a valid response, or null for an invalid one."""
    sentinel = to_json(
        array(struct(xxhash64("body").cast("string").alias(sentinel_field)))
    )
    validated = transform(
        _parse_body(f"array<{object_type}>", sentinel),
        lambda objects: when(forall(objects, isnotnull), objects),
    )
    return when(col("http_status") < 400, validated[0])


def _explode_objects(extracts: DataFrame, objects: Column) -> DataFrame:
    year = col("requested_year").alias("year")
    return extracts.select("extract_id", "feed", year, explode(objects).alias("record"))


def parse_responses(
    extracts: DataFrame, fields: tuple[str, ...] = ALL_FIELDS
) -> DataFrame:
    """Parse each body once, adding ``objects`` for valid responses and ``reason`` for failed ones.

    An empty array is valid. Only failed responses retain their ``body``.
    """
    object_type = "struct<" + ",".join(f"`{field}`:string" for field in fields) + ">"
    status, body = col("http_status"), col("body")
    json_value = _parse_body("string", xxhash64("body").cast("string"))
    reason = (
        when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(body.isNull() | ~body.rlike(r"\S"), "empty_body")
        .when(json_value.isNull(), "not_json")
        .otherwise("not_records")
    )
    # Wrap the parse in a generator so downstream filters and projections don't re-evaluate it.
    objects = explode(array(_parse_objects(object_type, fields[0])))
    is_failed = col("objects").isNull()
    failure_columns = {"reason": when(is_failed, reason), "body": when(is_failed, body)}
    return extracts.withColumn("objects", objects).withColumns(failure_columns)


def select_failures(parsed_df: DataFrame) -> DataFrame:
    """Return the failed responses with their original columns and failure ``reason``."""
    return parsed_df.drop("objects").dropna(subset="reason")


def extract_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per parsed object, with ``extract_id``, ``feed``, ``year`` and its fields.

    ``year`` is the requested year, regardless of the record's timestamp. Fields are read as strings
    and cast individually, so a missing or malformed field becomes null without dropping the row.
    """
    records = _explode_objects(parsed_df, col("objects"))
    flattened_df = records.select("extract_id", "feed", "year", "record.*")
    fields_to_parse = _FIELD_PARSERS.keys() & flattened_df.columns
    return flattened_df.withColumns(
        {field: _FIELD_PARSERS[field](field) for field in fields_to_parse}
    )


def extract_untyped_records(extracts: DataFrame) -> DataFrame:
    """Like ``extract_records``, but for unknown schemas: ``record`` maps field names to strings."""
    return _explode_objects(extracts, _parse_objects("map<string,string>", "marker"))
