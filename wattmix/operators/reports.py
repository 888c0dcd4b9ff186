"""The seven standard reports, stored as Spark SQL in ``sql/`` where analysts can read them.

Each query references its table through a ``{placeholder}``, so it can run against a DataFrame or a
view. Reports round half away from zero, as SQL does, and divide values scaled to whole hundredths
so that rounding ties are exact.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

FACT_VIEW = "generation"
ANNUAL_VIEW = "annual_by_source"

# Maps each report name to its input view.
REPORTS = {
    "generation_overview": ANNUAL_VIEW,
    "renewable_split": ANNUAL_VIEW,
    "annual_growth": ANNUAL_VIEW,
    "new_renewables_share": ANNUAL_VIEW,
    "source_ranking": ANNUAL_VIEW,
    "hydro_vs_new_renewables": ANNUAL_VIEW,
    "seasonality_stats": FACT_VIEW,
}


def _load_sql(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def run_report(name: str, df: DataFrame) -> DataFrame:
    """Run a report on the annual mart or, for ``seasonality_stats``, on the fact table."""
    return df.sparkSession.sql(_load_sql(name), **{REPORTS[name]: df})


def register_views(facts: DataFrame, annual_mart: DataFrame) -> None:
    """Register the fact table and the annual mart as temporary views for ``spark.sql``."""
    facts.createOrReplaceTempView(FACT_VIEW)
    annual_mart.createOrReplaceTempView(ANNUAL_VIEW)


def run_report_from_views(spark: SparkSession, name: str) -> DataFrame:
    """Run a report on the registered views."""
    view = REPORTS[name]
    return spark.sql(_load_sql(name).format_map({view: view}))
