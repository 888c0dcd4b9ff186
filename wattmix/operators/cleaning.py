"""Cleaning and enrichment of monthly declarations into facts. Every step is row-wise, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    equal_null,
    expr,
    isnotnull,
    lit,
    month,
    quarter,
    year,
)

from wattmix.functions.arithmetic import (
    HOURS_PER_MONTH,
    is_finite_non_negative,
    monthly_gwh,
)
from wattmix.functions.dates import day_of
from wattmix.functions.parsing import as_double, is_number_text
from wattmix.operators.lookups import broadcast_if_small
from wattmix.vocabulary import OTHER, RENEWABLE

FACT_TYPES = {
    "plant_id": "bigint",
    "period": "date",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "source": "string",
    "subsystem": "string",
    "avg_mw": "double",
    "year_month": "string",
    "half": "int",
    "source_type": "string",
    "source_group": "string",
    "is_renewable": "boolean",
    "gwh": "double",
}


def is_valid(raw: DataFrame) -> Column:
    """Check that a declaration has a source and a finite, non-negative power (string or numeric)."""
    has_valid_power = is_finite_non_negative(as_double("avg_mw"))
    if ("avg_mw", "string") in raw.dtypes:
        has_valid_power = is_number_text("avg_mw") & has_valid_power
    return isnotnull("source") & has_valid_power


def drop_invalid(raw: DataFrame) -> DataFrame:
    """Keep valid declarations, including duplicates, and cast ``avg_mw`` to double."""
    return raw.filter(is_valid(raw)).withColumn("avg_mw", expr(as_double("avg_mw")))


def add_calendar(rows: DataFrame) -> DataFrame:
    """Derive the calendar columns from ``period``, overwriting any values in the input."""
    period = day_of("period")
    return rows.withColumns(
        {
            "period": period,
            "year": year(period),
            "month": month(period),
            "quarter": quarter(period),
            "year_month": date_format(period, "yyyy-MM"),
            "half": expr("int((month(date(period)) + 5) DIV 6)"),
        }
    )


def add_energy(
    rows: DataFrame, digits: int = 2, hours: int = HOURS_PER_MONTH
) -> DataFrame:
    """Add ``gwh`` from mean power, assuming a month of ``hours`` regardless of its actual length."""
    return rows.withColumn("gwh", monthly_gwh("avg_mw", digits, hours))


def classify_source(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add each source's type, group and renewable flag. Unmatched sources default to 'Outro'."""
    class_columns = {
        "source_type": coalesce("source_type", lit(OTHER)),
        "source_group": coalesce("source_group", lit(OTHER)),
        "is_renewable": equal_null("source_type", lit(RENEWABLE)),
    }
    joined = rows.drop(*class_columns).join(
        broadcast_if_small(taxonomy), "source", "left"
    )
    return joined.withColumns(class_columns)


def filter_by_taxonomy(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Keep rows whose source appears in ``taxonomy``, which may be a subset of the full taxonomy."""
    return rows.join(broadcast_if_small(taxonomy), "source", "left_semi")


def clean(raw: DataFrame) -> DataFrame:
    """Build facts without source classes, which are cheaper to add after aggregation."""
    return raw.transform(drop_invalid).transform(add_calendar).transform(add_energy)


def clean_and_enrich(
    raw: DataFrame, taxonomy: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the fact table, passing through ``extra_cols``. Plant and subsystem are optional in ``raw``."""
    missing_cols = {"plant_id", "subsystem"} - set(raw.columns)
    raw = raw.withColumns(
        {name: lit(None).cast(FACT_TYPES[name]) for name in missing_cols}
    )
    return classify_source(clean(raw), taxonomy).select(*FACT_TYPES, *extra_cols)


def filter_with_period(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null period. The others stay in the fact table but belong to no year."""
    return facts.filter("period IS NOT NULL")


def filter_with_subsystem(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-null subsystem."""
    return rows.filter("subsystem IS NOT NULL")


def normalize_schema(dataset: DataFrame) -> DataFrame:
    """Ensure a published dataset has the ``gwh``, ``year`` and ``month`` columns the dashboard needs.

    If ``gwh`` is missing, invalid rows are dropped and it is derived to one decimal place. If ``month``
    is missing, both month and year are derived from the period. Otherwise existing columns are trusted.
    """
    if "gwh" not in dataset.columns:
        dataset = add_energy(drop_invalid(dataset), digits=1)
    trusted_cols = dataset.columns if "month" in dataset.columns else []
    extractors = {"year": year, "month": month}
    return dataset.withColumns(
        {
            name: col(name).cast("int") if name in trusted_cols else extract("period")
            for name, extract in extractors.items()
        }
    )
