"""Publish the standard reports and dashboard tables from the processed zone."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmix.operators import dashboard, marts
from wattmix.operators.cleaning import normalize_schema
from wattmix.operators.reports import REPORTS, register_views, run_report_from_views
from wattmix.operators.slicing import Slice
from wattmix.plans.transformation import (
    ANNUAL_MART,
    FACTS,
    RAW_DATASETS,
    publish_facts,
    publish_mart,
)
from wattmix.session import run_concurrently
from wattmix.sources.datasets import MEASURE_COLUMNS, read_first_available
from wattmix.sources.storage import table_path, write_table

_MONTHLY_AGGREGATES_TABLE = "monthly_cells"


def publish_views(raw_df: DataFrame, taxonomy: DataFrame, processed_dir: str) -> None:
    """Publish the fact table and the annual mart, and register them as Spark SQL views."""
    facts = publish_facts(raw_df, taxonomy, processed_dir)
    annual = publish_mart(
        marts.annual_by_source(facts, taxonomy), ANNUAL_MART, processed_dir
    )
    register_views(facts, annual)


def register_published_views(spark: SparkSession, processed_dir: str) -> None:
    """Register the already published fact table and annual mart as Spark SQL views."""
    facts_path, annual_path = (
        table_path(processed_dir, name) for name in (FACTS, ANNUAL_MART)
    )
    register_views(spark.read.parquet(facts_path), spark.read.parquet(annual_path))


def publish_reports(spark: SparkSession, reports_dir: str) -> dict[str, DataFrame]:
    """Run all reports on the registered views, write each as a table and read them back."""

    def publish_report(name: str) -> tuple[str, DataFrame]:
        written = write_table(
            run_report_from_views(spark, name), table_path(reports_dir, name)
        )
        return name, written.read()

    return dict(
        run_concurrently(spark, *[partial(publish_report, name) for name in REPORTS])
    )


def refresh_dashboard(
    spark: SparkSession,
    processed_dir: str,
    dashboard_dir: str,
    taxonomy: DataFrame,
    view: Slice | None = None,
) -> DataFrame:
    """Write ``filter_domains`` and ``chart_series`` for a dashboard view, and return the latter.

    The first dataset with a measure column is scanned once and aggregated into ``monthly_cells``.
    Both outputs are derived from that table, which can also serve later filter requests.
    """
    candidate_paths = [
        table_path(processed_dir, name) for name in (FACTS, *RAW_DATASETS)
    ]
    dataset = normalize_schema(
        read_first_available(spark, candidate_paths, MEASURE_COLUMNS).table
    )

    def publish_table(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, table_path(dashboard_dir, name)).read()

    agg_df = publish_table(
        dashboard.build_monthly_aggregates(dataset), _MONTHLY_AGGREGATES_TABLE
    )
    filtered_df = view.apply(agg_df) if view else agg_df
    series_df, _ = run_concurrently(
        spark,
        lambda: publish_table(
            dashboard.chart_series(filtered_df, taxonomy), "chart_series"
        ),
        lambda: publish_table(dashboard.filter_domains(agg_df), "filter_domains"),
    )
    return series_df


def summarize_view(
    spark: SparkSession, dashboard_dir: str, taxonomy: DataFrame, view: Slice
) -> DataFrame:
    """Compute a view's KPIs from the last refresh's monthly aggregates, avoiding a fact scan."""
    agg_df = spark.read.parquet(table_path(dashboard_dir, _MONTHLY_AGGREGATES_TABLE))
    if view.year_from is None:
        min_year, max_year = agg_df.selectExpr("min(year)", "max(year)").first()
        view = replace(view, year_from=min_year, year_to=max_year)
    return dashboard.slice_summary(agg_df, view.as_request(spark), taxonomy).drop(
        "request_id"
    )
