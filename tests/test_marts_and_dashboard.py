"""Check marts, reports and dashboard metrics against hand-computed values."""

from datetime import date

import pytest
from pyspark.errors import DateTimeException

from tests.support import assert_rows, make_declarations_df, collect_rows, table
from wattmix.operators import cleaning, dashboard, marts
from wattmix.operators.reports import run_report
from wattmix.operators.slicing import Slice
from wattmix.vocabulary import HYDRO, NUCLEAR, SOLAR, THERMAL, WIND

FACT_SCHEMA = "period date, year int, month int, source string, gwh double"
GWH = {
    2020: {HYDRO: 600, WIND: 100, SOLAR: 0, THERMAL: 250, NUCLEAR: 50},
    2021: {HYDRO: 500, WIND: 200, SOLAR: 50, THERMAL: 200, NUCLEAR: 50},
    2022: {THERMAL: 300, NUCLEAR: 100},
    2023: {HYDRO: 400, WIND: 400, SOLAR: 100, THERMAL: 300, NUCLEAR: 50},
}


def make_fact_df(spark, rows):
    return table(spark, FACT_SCHEMA, [(date(*row[:2], 1), *row) for row in rows])


@pytest.fixture(scope="module")
def facts(spark):
    return make_fact_df(
        spark, [(year, 1, *item) for year in GWH for item in GWH[year].items()]
    )


@pytest.fixture(scope="module")
def annual(facts, taxonomy):
    return marts.annual_by_source(facts, taxonomy)


def test_cleaning_keeps_duplicates_unknown_sources_and_null_periods(spark, taxonomy):
    day = date(2020, 7, 15)
    raw_rows = [(1, day, NUCLEAR, " 7 ")] * 2 + [(2, None, "solar", "1e3")]
    raw_rows += [(3, day, None, "1"), (3, day, SOLAR, "-1"), (3, day, SOLAR, "NaN")]
    nuclear_row = (1, day, 2020, 7, 3, NUCLEAR, "Sul", 7.0, "2020-07", 2)
    unknown_row = (2, None, None, None, None, "solar", "Sul", 1000.0, None, None)
    assert_rows(
        cleaning.clean_and_enrich(make_declarations_df(spark, raw_rows), taxonomy),
        [(*nuclear_row, "Baixo carbono", "Nuclear", False, 5.04)] * 2
        + [(*unknown_row, "Outro", "Outro", False, 720.0)],
    )


def test_cleaning_raises_on_unparseable_period(spark):
    raw_df = table(
        spark, "period string, source string, avg_mw double", [("soon", SOLAR, 1.0)]
    )
    with pytest.raises(DateTimeException):
        cleaning.clean(raw_df).collect()


def test_normalize_schema_derives_only_missing_columns(spark):
    day = date(2020, 7, 1)
    minimal_df = table(
        spark, "source string, period date, avg_mw double", [(SOLAR, day, 7.0)]
    )
    full_df = minimal_df.selectExpr(
        "*", "1.25D AS gwh", "1999L AS year", "'2' AS month"
    )
    columns = ["year", "month", "gwh"]
    assert collect_rows(cleaning.normalize_schema(minimal_df).select(columns)) == [
        (2020, 7, 5.0)
    ]
    assert collect_rows(cleaning.normalize_schema(full_df).select(columns)) == [
        (1999, 2, 1.25)
    ]
    missing_month_df = cleaning.normalize_schema(full_df.drop("month"))
    assert collect_rows(missing_month_df.select(columns)) == [(2020, 7, 1.25)]


def test_renewable_mix_omits_years_without_renewables(annual):
    expected = [(2020, 700.0, 70.0), (2021, 750.0, 75.0), (2023, 900.0, 72.0)]
    assert_rows(marts.renewable_mix(annual), expected)


def test_growth_mart_lags_by_rows_not_calendar_months(spark, taxonomy):
    monthly_rows = [
        (2020, month, SOLAR, 100 + month) for month in range(1, 13) if month != 6
    ]
    monthly_rows += [(2021, 1, SOLAR, 110), (2021, 2, SOLAR, 202), (2021, 2, HYDRO, 1)]
    growth_df = marts.new_renewables_growth(make_fact_df(spark, monthly_rows), taxonomy)
    assert [row.yoy_pct for row in growth_df.collect()] == [None] * 12 + [100.0]


def test_annual_growth_skips_missing_years_and_keeps_zero_baseline_rows(annual):
    rows = run_report("annual_growth", annual).collect()
    growth = {(row.year, row.source): row.yoy_pct for row in rows}
    assert len(growth) == 12
    assert (growth[2021, SOLAR], growth[2021, HYDRO], growth[2023, WIND]) == (
        None,
        -16.7,
        100.0,
    )


def test_tied_sources_share_a_rank_and_leave_a_gap(annual):
    ranks_df = run_report("source_ranking", annual).select("source", "ranking")
    assert_rows(
        ranks_df, [(WIND, 1), (HYDRO, 1), (THERMAL, 3), (SOLAR, 4), (NUCLEAR, 5)], True
    )


def test_marts_round_half_to_even_and_reports_round_half_away_from_zero(
    spark, taxonomy
):
    facts_df = make_fact_df(spark, [(2020, 1, SOLAR, 0.5), (2020, 1, HYDRO, 399.5)])
    annual_df = marts.annual_by_source(facts_df, taxonomy)
    assert collect_rows(annual_df.select("share_pct")) == [(0.12,), (99.88,)]
    overview_df = run_report("generation_overview", annual_df).select(
        "gwh", "share_pct"
    )
    assert collect_rows(overview_df) == [(1.0, 0.13), (400.0, 99.88)]


def test_seasonality_stats_aggregate_individual_fact_rows(spark):
    rows = [(2020, 1, HYDRO, gwh) for gwh in (10, 20, 30, 40)] + [(2020, 2, HYDRO, 5)]
    stats_df = run_report("seasonality_stats", make_fact_df(spark, rows))
    assert_rows(
        stats_df,
        [(1, HYDRO, 25.0, 40.0, 10.0, 13.0), (2, HYDRO, 5.0, 5.0, 5.0, None)],
        True,
    )


def test_slice_summary_handles_ties_missing_start_year_missing_sources_and_empty_slices(
    spark, facts, taxonomy
):
    requests = [
        (1, 2020, 2023, None, None),
        (2, 2020, 2023, ["01", "1", "x"], []),
        (3, 2020, 2022, [], None),
        (4, 2019, 2030, None, [NUCLEAR, NUCLEAR]),
        (5, 2023, 2020, None, None),
        (6, 2020, 2023, [None], None),
        (7, 2020, 2023, None, [None]),
    ]
    unfiltered_summary = (
        2020,
        2023,
        1000.0,
        1250.0,
        1.25,
        25.0,
        0.0,
        300.0,
        72.0,
        WIND,
    )
    monthly_df = dashboard.build_monthly_aggregates(facts)
    assert_rows(
        dashboard.slice_summary(
            monthly_df, table(spark, "slice_requests", requests), taxonomy
        ),
        [
            (1, *unfiltered_summary),
            (2, *unfiltered_summary),
            (3, 2020, 2022, 1000.0, 400.0, 0.4, -60.0, 0.0, -100.0, 0.0, THERMAL),
            (4, 2019, 2023, 0.0, 50.0, 0.05, 0.0, 0.0, 0.0, 0.0, NUCLEAR),
        ],
    )


def test_slice_treats_empty_lists_as_no_filter(facts):
    assert Slice(2021, 2022, [], []).apply(facts).count() == 7
    assert (
        Slice(2021, 2022, ["1", "01", "x", None], [SOLAR, None]).apply(facts).count()
        == 1
    )
    assert Slice(2021, 2022, ["x"]).apply(facts).count() == 0
