"""Aggregations for the dashboard's filters, charts and KPI cards.

Everything derives from ``build_monthly_aggregates``, so the facts are scanned once regardless of
the number of requests. Shares are relative to the filtered total. A slice's last year is its latest
year with data, while its start year is the requested one. An empty slice returns no rows.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lead,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from wattmix.functions.arithmetic import add_share, exact_sum, percent, sum_where
from wattmix.operators.cleaning import classify_source
from wattmix.operators.marts import annual_shares, renewable_mix, renewable_share
from wattmix.operators.slicing import RequestedSlices
from wattmix.vocabulary import MONTH_NAMES, RENEWABLE, SOLAR, WIND


def build_monthly_aggregates(facts: DataFrame) -> DataFrame:
    """Aggregate energy and fact count by year, month and source, the finest filterable grain."""
    return (
        facts.filter("year IS NOT NULL AND month IS NOT NULL AND source IS NOT NULL")
        .groupBy("year", "month", "source")
        .agg(exact_sum("gwh").alias("gwh"), count("gwh").alias("facts"))
    )


def _sum_energy(monthly_agg: DataFrame, *keys: str) -> DataFrame:
    return monthly_agg.groupBy(*keys).agg(exact_sum("gwh").alias("gwh"))


def _mean_per_fact(monthly_agg: DataFrame, *keys: str) -> DataFrame:
    return monthly_agg.groupBy(*keys).agg(
        try_divide(exact_sum("gwh"), F.sum("facts")).alias("avg_gwh")
    )


def filter_domains(monthly_agg: DataFrame) -> DataFrame:
    """Return the filter options (years, year bounds and sources), numbered in display order."""
    options = monthly_agg.selectExpr(
        "stack(2, 'year', string(year), year, 'source', source, NULL) AS (dimension, value, year)"
    ).distinct()
    dimension_window = Window.partitionBy("dimension").orderBy("year", "value")
    numbered = options.withColumns(
        {
            "place": row_number().over(dimension_window),
            "following": lead("value").over(dimension_window),
        }
    )
    dimension = col("dimension")
    is_year = col("dimension") == "year"
    output_dimensions = array(
        dimension,
        when(is_year & (col("place") == 1), "min_year"),
        when(is_year & col("following").isNull(), "max_year"),
    )
    return numbered.withColumn(
        "role", explode(array_compact(output_dimensions))
    ).select(
        col("role").alias("dimension"),
        "value",
        when(col("role") == dimension, col("place")).otherwise(1).alias("sort_order"),
    )


def chart_series(monthly_agg: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the points of all five charts for one view as ``chart, series, x_value, y_value``."""
    yearly = _sum_energy(monthly_agg, "year", "source").withColumnRenamed(
        "gwh", "total_gwh"
    )
    mix = renewable_mix(classify_source(yearly, taxonomy), digits=1)
    charts = {
        "evolution": yearly.select("source", "year", "total_gwh"),
        "share": annual_shares(yearly, taxonomy).select("source", "year", "share_pct"),
        "composition": _sum_energy(monthly_agg, "source").select(
            "source", lit(0), "gwh"
        ),
        "seasonality": _mean_per_fact(monthly_agg, "source", "month"),
        "renewable_mix": mix.select(lit(RENEWABLE), "year", "renewable_pct"),
    }
    labelled = [points.select(lit(chart), "*") for chart, points in charts.items()]
    return reduce(DataFrame.union, labelled).toDF(
        "chart", "series", "x_value", "y_value"
    )


def slice_annual(
    monthly_agg: DataFrame, requests: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return each source's yearly energy and share per request, for the line and area charts."""
    slices = RequestedSlices(requests)
    yearly = _sum_energy(slices.select(monthly_agg), "slice_id", "year", "source")
    shares = add_share(
        classify_source(yearly, taxonomy), "gwh", ["slice_id", "year"], digits=2
    )
    return slices.answer(shares).select(
        "request_id",
        "year",
        "source",
        "source_type",
        "is_renewable",
        "gwh",
        "share_pct",
    )


def period_composition(monthly_agg: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each source's energy and share over each request's years, for the donut chart."""
    slices = RequestedSlices(requests)
    totals = _sum_energy(slices.select(monthly_agg), "slice_id", "source")
    return slices.answer(add_share(totals, "gwh", ["slice_id"], digits=2))


def slice_renewable_mix(
    monthly_agg: DataFrame, requests: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return the renewable percentage per request and year, omitting years without renewables."""
    slices = RequestedSlices(requests)
    selected = slices.select(classify_source(monthly_agg, taxonomy))
    mix = renewable_share(selected, ["slice_id", "year"], "gwh", digits=1)
    return slices.answer(mix.drop("renewable_gwh"))


def seasonal_profile(monthly_agg: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the mean energy per fact row by request, calendar month and source."""
    slices = RequestedSlices(requests)
    means = _mean_per_fact(slices.select(monthly_agg), "slice_id", "month", "source")
    month_name = element_at(lit(list(MONTH_NAMES)), col("month")).alias("month_name")
    return slices.answer(
        means.select("slice_id", "month", month_name, "source", "avg_gwh")
    )


def _start_end_totals(slices: RequestedSlices, monthly_agg: DataFrame) -> DataFrame:
    """Return the start-year and last-year energy per slice and source.

    ``last_gwh`` is null for a source without facts in the last year.
    """
    yearly = _sum_energy(
        slices.select(monthly_agg), "slice_id", "year_from", "year", "source"
    )
    return (
        yearly.withColumn(
            "last_year", F.max("year").over(Window.partitionBy("slice_id"))
        )
        .filter("year IN (year_from, last_year)")
        .groupBy("slice_id", expr("year_from AS start_year"), "last_year", "source")
        .agg(
            expr("max(if(year = year_from, gwh, 0)) AS start_gwh"),
            expr("max(if(year = last_year, gwh, NULL)) AS last_gwh"),
        )
    )


def _growth_pct(start_col: str, last_col: str) -> Column:
    """Return cumulative growth in percent: 0 without a positive start, -100 for a drop to zero."""
    return expr(f"if({start_col} > 0, ({last_col} / {start_col} - 1) * 100, 0)")


def _top_source() -> Column:
    """Return the largest source in the last year, breaking ties by name in code point order."""
    return expr(
        "min_by(source, (-last_gwh, source)) FILTER (WHERE last_gwh IS NOT NULL)"
    )


def leading_source(monthly_agg: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the largest source in each request's last year, with its share."""
    slices = RequestedSlices(requests)
    share = percent("max(last_gwh)", "sum(last_gwh)", digits=2)
    per_slice = _start_end_totals(slices, monthly_agg).groupBy("slice_id", "last_year")
    return slices.answer(
        per_slice.agg(_top_source().alias("source"), share.alias("share_pct"))
    )


def kpi_source_growth(
    monthly_agg: DataFrame, requests: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return the growth of every taxonomy source per request, including unselected sources."""
    slices = RequestedSlices(requests)
    source_entry = struct("source", struct("start_gwh", "last_gwh"))
    return slices.answer(
        _start_end_totals(slices, monthly_agg)
        .groupBy("slice_id", "start_year", "last_year")
        .agg(map_from_entries(collect_list(source_entry)).alias("by_source"))
        .withColumn("known_sources", taxonomy.agg(collect_list("source")).scalar())
        .withColumn("source", explode("known_sources"))
        .selectExpr(
            "slice_id",
            "source",
            "start_year",
            "last_year",
            "zeroifnull(by_source[source].start_gwh) AS start_gwh",
            "zeroifnull(by_source[source].last_gwh) AS last_gwh",
        )
        .withColumn("growth_pct", _growth_pct("start_gwh", "last_gwh"))
    )


def slice_summary(
    monthly_agg: DataFrame, requests: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return one row per request with the unrounded metrics for all KPI cards and insights."""
    slices = RequestedSlices(requests)
    totals = (
        classify_source(_start_end_totals(slices, monthly_agg), taxonomy)
        .groupBy("slice_id", "start_year", "last_year")
        .agg(
            exact_sum("start_gwh").alias("start_gwh"),
            exact_sum("last_gwh").alias("last_gwh"),
            sum_where(f"source = '{SOLAR}'", "start_gwh").alias("solar_start"),
            sum_where(f"source = '{SOLAR}'", "last_gwh").alias("solar_last"),
            sum_where(f"source = '{WIND}'", "start_gwh").alias("wind_start"),
            sum_where(f"source = '{WIND}'", "last_gwh").alias("wind_last"),
            sum_where("is_renewable", "last_gwh").alias("renewable_last"),
            _top_source().alias("leading_source"),
        )
    )
    return slices.answer(totals).select(
        "request_id",
        "start_year",
        "last_year",
        "start_gwh",
        "last_gwh",
        expr("last_gwh / 1000 AS total_twh"),
        _growth_pct("start_gwh", "last_gwh").alias("change_pct"),
        _growth_pct("solar_start", "solar_last").alias("solar_growth_pct"),
        _growth_pct("wind_start", "wind_last").alias("wind_growth_pct"),
        percent("renewable_last", "last_gwh").alias("renewable_pct"),
        "leading_source",
    )
