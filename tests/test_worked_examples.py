"""Query tests on small synthetic tables with hand-calculated expected results.

Each test targets a query's handling of nulls, ties, gaps and zeros.
"""

import itertools
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, assert_rows, at, collect_rows
from wattmix.queries.catalog import QUERIES
from wattmix.sources.tables import SCHEMAS
from wattmix.vocabulary import (
    BIOMASS,
    DEFAULT_TAXONOMY,
    HYDRO,
    NEW_RENEWABLES,
    NUCLEAR,
    OTHER,
    RENEWABLE,
    SOLAR,
    THERMAL,
    WIND,
)

LOOKUPS = {
    "source_taxonomy": DEFAULT_TAXONOMY,
    "plant_type_labels": [("sun", SOLAR), ("dam", HYDRO)],
}


@pytest.fixture
def given(spark, tmp_path):
    """Return a function that writes the input tables and returns a query runner.

    Unspecified tables are empty, except for the default lookup tables.
    """

    def write_tables(**tables):
        for name in SCHEMAS:
            rows = list((LOOKUPS | tables).get(name, []))
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return lambda query_name: QUERIES[query_name](spark, str(tmp_path))

    return write_tables


def make_declaration_row(period, source, avg_mw, plant=1, subsystem="Sul"):
    return (plant, period, None, None, None, source, subsystem, avg_mw)


def make_fact_row(year, month, source, gwh, plant=1, subsystem="Sul"):
    return make_declaration_row(
        date(year, month, 1), source, repr(gwh / 0.72), plant, subsystem
    )


def make_plant_row(
    plant_id, kw, state="RS", commissioned=None, retired=None, source=SOLAR
):
    dates = (commissioned, retired, None, date(2020, 1, 1))
    return (plant_id, f"Plant {plant_id}", source, "Sul", state, "on", kw, *dates)


def readings(*rows):
    """Build reading rows from (unit, hour, type, mw[, subsystem]). The plant ID is unit // 10."""
    return [
        (
            i,
            unit // 10,
            unit,
            at(hour),
            (*subsystem, "Sul")[0],
            plant_type,
            mw,
            at(hour + 1),
        )
        for i, (unit, hour, plant_type, mw, *subsystem) in enumerate(rows)
    ]


def make_load_rows(*rows):
    """Build load rows from (area, hour, mw[, subsystem])."""
    return [
        (i, area, at(hour), (*subsystem, "Sul")[0], mw, at(hour + 1))
        for i, (area, hour, mw, *subsystem) in enumerate(rows)
    ]


def test_matches_published_2015_and_2024_figures(given):
    # Published (GWh, share) per source for 2015 and 2024.
    published = {
        HYDRO: [(1465467.36, 62.50), (1370186.89, 54.00)],
        WIND: [(270716.49, 11.54), (462407.63, 18.22)],
        THERMAL: [(393488.09, 16.78), (434701.88, 17.13)],
        BIOMASS: [(132328.86, 5.64), (157993.00, 6.23)],
        NUCLEAR: [(66244.68, 2.83), (66508.55, 2.62)],
        SOLAR: [(16654.26, 0.71), (45796.04, 1.80)],
    }
    mart = [
        (y, source, *pair)
        for source, pairs in published.items()
        for y, pair in zip((2015, 2024), pairs)
    ]
    run_query = given(
        generation_raw=[
            make_fact_row(year, 1, source, gwh) for year, source, gwh, _ in mart
        ],
        slice_requests=[(1, 2015, 2024, None, None)],
    )
    assert_rows(
        run_query("annual_by_source").select(
            "year", "source", "total_gwh", "share_pct"
        ),
        mart,
    )
    assert_rows(
        run_query("renewable_mix"),
        [(2015, 1885166.97, 80.39), (2024, 2036383.56, 80.25)],
    )
    shares_df = (
        run_query("new_renewables_share")
        .filter("year = 2024")
        .select("source", "share_pct")
    )
    assert_rows(shares_df, [(WIND, 90.989), (SOLAR, 9.011)])
    assert [row.source for row in run_query("source_ranking").collect()] == list(
        published
    )
    assert collect_rows(run_query("hydro_vs_new_renewables"))[1] == (
        2024,
        1370187,
        508204,
        37.1,
    )
    growth = dict(
        run_query("kpi_source_growth").select("source", "growth_pct").collect()
    )
    assert (round(growth[SOLAR], 2), round(growth[WIND], 2)) == (174.98, 70.81)
    expected_change = (1, 2015, 2024, 2344899.74, 2537593.99, 8.22)
    assert collect_rows(run_query("total_change")) == [
        pytest.approx(expected_change, abs=0.005)
    ]


def test_row_audit_quarantine_and_unmapped_labels(given):
    period = date(2020, 1, 1)
    values = [
        (None, "x"),
        (SOLAR, " "),
        (SOLAR, "1,5"),
        (SOLAR, "-1"),
        ("", "0"),
        ("", "0"),
    ]
    run_query = given(
        generation_raw=[
            *(make_declaration_row(period, *pair) for pair in values),
            make_declaration_row(None, " EOLICA", "1"),
        ],
        generation_readings=readings(
            (10, 0, "SÚN", 1.0), (20, 0, "SÚN", 1.0), (30, 0, None, 1.0)
        ),
    )
    assert_rows(
        run_query("row_audit"), [(2020, 6, 1, 2, 1, 2, 1), (None, 1, 0, 0, 0, 1, 0)]
    )
    reasons = ["missing_source", "missing_power", "unreadable_power", "negative_power"]
    quarantined_df = run_query("quarantine_invalid").select(
        "source", "avg_mw", "reason"
    )
    assert_rows(
        quarantined_df, [(*pair, reason) for pair, reason in zip(values, reasons)]
    )
    assert_rows(
        run_query("unmapped_labels"),
        [
            ("generation_raw", "", 2, 1, None),
            ("generation_raw", " EOLICA", 1, 1, WIND),
            ("generation_readings", "SÚN", 2, 2, SOLAR),
        ],
    )


def test_coerce_types_rejects_batch_on_invalid_date_but_not_invalid_measure(given):
    valid_date = "2021-02-01"
    invalid_date = "2021-02-30"
    revisions = [
        (1, invalid_date, "1"),
        (1, valid_date, "1"),
        (2, None, "-2"),
        (2, valid_date, "2f"),
    ]
    rows = [
        (i, batch_id, at(0), 1, day, SOLAR, "Sul", mw, False)
        for i, (batch_id, day, mw) in enumerate(revisions)
    ]
    assert_rows(
        given(generation_revisions=rows)("coerce_types").drop("batch_id"),
        [(i, False, None, None) for i in (0, 1)]
        + [(2, True, None, -2.0), (3, True, date(2021, 2, 1), None)],
    )


@pytest.fixture
def four_years(given):
    """Return a query runner over four years of edge cases.

    2020 has a share of exactly 0.125%, 2021 has no renewables, 2022 is all zeros and 2024 has a tie.
    """
    return given(
        generation_raw=[
            *[
                make_fact_row(2020, 1, SOLAR, 0.5),
                make_fact_row(2020, 1, NUCLEAR, 399.5),
                make_fact_row(2021, 1, "Tide", 7),
            ],
            *[
                make_fact_row(2022, 1, HYDRO, 0),
                make_fact_row(2022, 1, WIND, 0),
                make_declaration_row(None, SOLAR, "9"),
            ],
            *[
                make_fact_row(2024, 2, WIND, 1),
                make_fact_row(2024, 2, WIND, 2, plant=2),
                make_fact_row(2024, 3, HYDRO, 3),
            ],
        ],
        slice_requests=[
            (1, 2020, 2022, [], None),
            (2, 2023, 2030, ["02", "3", "3", "x", None], [WIND, HYDRO, WIND]),
            (3, 2024, 2020, None, None),
            (4, 2020, 2024, [None], None),
        ],
    )


def test_marts_round_half_even_and_reports_round_half_up(four_years):
    assert_rows(
        four_years("monthly_share").filter("year IN (2020, 2022)").drop("month"),
        [(2020, SOLAR, 0.5, 0.12), (2020, NUCLEAR, 399.5, 99.88)]
        + [(2022, HYDRO, 0.0, None), (2022, WIND, 0.0, None)],
    )
    assert collect_rows(four_years("renewable_split")) == [
        (2020, 400, 1, 0.13, 400, 99.88),
        (2022, 0, 0, None, 0, None),
        (2024, 6, 6, 100, 0, 0),
    ]
    expected_shares = [
        (2020, SOLAR, 1, 100),
        (2022, WIND, 0, None),
        (2024, WIND, 3, 100),
    ]
    assert collect_rows(four_years("new_renewables_share")) == expected_shares
    assert collect_rows(four_years("hydro_vs_new_renewables")) == [
        (2020, None, 1, None),
        (2021, None, None, None),
        (2022, 0, 0, None),
        (2024, 3, 3, 100),
    ]
    assert collect_rows(four_years("latest_year")["year", "gwh"]) == [
        (2024, 1),
        (2024, 2),
        (2024, 3),
    ]


def test_dashboard_slices(four_years):
    domains = four_years("filter_domains").orderBy("dimension", "sort_order").collect()
    expected_values = [
        "2024",
        "2020",
        WIND,
        HYDRO,
        NUCLEAR,
        SOLAR,
        "Tide",
        "2020",
        "2021",
        "2022",
        "2024",
    ]
    assert [row.value for row in domains] == expected_values
    assert collect_rows(four_years("slice_annual").filter("year > 2020")) == [
        (1, 2021, "Tide", OTHER, False, 7, 100),
        *[(1, 2022, source, RENEWABLE, True, 0, None) for source in (WIND, HYDRO)],
        *[(2, 2024, source, RENEWABLE, True, 3, 50) for source in (WIND, HYDRO)],
    ]
    expected_composition = {
        WIND: 0,
        HYDRO: 0,
        NUCLEAR: 98.16,
        SOLAR: 0.12,
        "Tide": 1.72,
    }
    composition_df = four_years("period_composition").filter("request_id = 1")
    assert dict(composition_df["source", "share_pct"].collect()) == expected_composition
    expected_mix = [(1, 2020, 0.1), (1, 2022, None), (2, 2024, 100)]
    assert collect_rows(four_years("slice_renewable_mix")) == expected_mix
    expected_profile = [(2, 2, "Fev", WIND, 1.5), (2, 3, "Mar", HYDRO, 3)]
    assert (
        collect_rows(four_years("seasonal_profile").filter("request_id > 1"))
        == expected_profile
    )
    assert collect_rows(four_years("leading_source")) == [
        (1, 2022, WIND, None),
        (2, 2024, WIND, 50),
    ]
    growth = four_years("kpi_source_growth").collect()
    assert len(growth) == 12 and (2, WIND, 2023, 2024, 0, 3, 0) in growth
    assert {(row.source, row.growth_pct) for row in growth if row.growth_pct} == {
        (SOLAR, -100),
        (NUCLEAR, -100),
    }


def test_cube_distinguishes_null_subsystem_from_subtotal(given):
    facts = [
        make_fact_row(2020, 1, SOLAR, 1),
        make_fact_row(2020, 2, WIND, 2, subsystem=None),
    ]
    cube = collect_rows(given(generation_raw=facts)("generation_cube"))
    assert len(cube) == 12 and set(cube) >= {
        (0, 2020, NEW_RENEWABLES, None, 2, 1, 1),
        (1, 2020, NEW_RENEWABLES, None, 3, 2, 1),
        (7, None, None, None, 3, 2, 1),
    }


def test_hourly_profile_and_reconciliation(given):
    run_query = given(
        generation_readings=readings(
            *[(10, 0, "sun", 9.0), (10, 0, "sun", 4.0), (11, 0, "sun", 8.0, None)],
            *[(10, 24, "sun", 0.0), (10, 48, "sun", 5.0), (10, 48, "sun", -1.0)],
            *[(20, 1, "?", 10.0), (30, 1, "?", 0.0)],
        ),
        generation_raw=[
            *[make_declaration_row(date(2024, 1, 9), SOLAR, "5.5")] * 2,
            make_declaration_row(date(2024, 1, 1), SOLAR, "8.99", plant=2),
        ],
    )
    expected_profile = [(OTHER, 1, 10, 10, 10, 1), (SOLAR, 0, 6, 0, 12, 2)]
    assert collect_rows(run_query("hourly_profile").drop("period")) == expected_profile
    assert collect_rows(run_query("reconcile_readings_monthly").drop("period")) == [
        (1, 10, 11, 2, "agrees"),
        (2, 10, 8.99, 1, "differs"),
        (3, 0, None, 0, "undeclared"),
    ]


def test_crossover_is_interrupted_by_tie_but_not_by_missing_year(given):
    solar = [
        make_fact_row(y, 1, SOLAR, gwh)
        for y, gwh in [(2018, 6), (2019, 5), (2020, 7), (2023, 1)]
    ]
    nuclear = [make_fact_row(year, 1, NUCLEAR, 5) for year in (2018, 2019, 2020)]
    crossovers = collect_rows(
        given(generation_raw=solar + nuclear)("source_crossovers")
    )
    assert len(crossovers) == 12
    assert {(SOLAR, NUCLEAR, 3, 2018, 2020, 1), (WIND, HYDRO, 0, None, None, 0)} <= set(
        crossovers
    )


def test_regional_expansion_gives_ties_the_same_rank(given):
    totals = [
        (2020, 1, "A"),
        (2022, 3, "A"),
        (2022, 2, "B"),
        (2021, 9, "C"),
        (2030, 9, None),
    ]
    facts = [
        make_fact_row(year, 1, SOLAR, gwh, subsystem=subsystem)
        for year, gwh, subsystem in totals
    ]
    run_query = given(generation_raw=[*facts, make_fact_row(2020, 1, WIND, 4)])
    assert collect_rows(run_query("regional_expansion")) == [
        (WIND, "Sul", 4, 0, -4, None, 1),
        (SOLAR, "A", 1, 3, 2, 60, 1),
        (SOLAR, "B", 0, 2, 2, 40, 1),
        (SOLAR, "C", 0, 0, 0, 0, 3),
    ]


def test_trailing_year_mix_and_calendar_energy(given):
    facts = [
        make_fact_row(2020, 2, SOLAR, 72),
        make_fact_row(2020, 3, WIND, 24),
        make_fact_row(2021, 3, WIND, 0),
    ]
    run_query = given(generation_raw=facts)
    assert collect_rows(run_query("trailing_year_mix").drop("subsystem")) == [
        (date(2021, 1, 1), WIND, 24, 25),
        (date(2021, 1, 1), SOLAR, 72, 75),
        (date(2021, 2, 1), WIND, 24, 100),
        (date(2021, 3, 1), WIND, 0, None),
    ]
    assert_rows(
        run_query("calendar_energy"),
        [
            (2020, SOLAR, 72.0, 69.6, 3000 / 29),
            (2020, WIND, 24.0, 24.8, 3000 / 31),
            (2021, WIND, 0.0, 0.0, None),
        ],
    )


def test_projection_skips_missing_years_and_clamps_at_zero(given):
    history = {SOLAR: (2, 3, 6), NUCLEAR: (14, 12, 6), WIND: (1, 1), "Tide": (1, 2, 3)}
    years = (2020, 2021, 2024)
    facts = [
        make_fact_row(y, 1, source, gwh)
        for source, totals in history.items()
        for y, gwh in zip(years, totals)
    ]
    assert_rows(
        given(generation_raw=facts)("project_mix_2030")
        .filter("year % 5 = 0")
        .drop("subsystem"),
        [(SOLAR, 2025, 1.0, 7.0, 700 / 11), (NUCLEAR, 2025, -2.0, 4.0, 400 / 11)]
        + [(SOLAR, 2030, 1.0, 12.0, 100.0), (NUCLEAR, 2030, -2.0, 0.0, 0.0)],
    )


def test_hydro_seasonality_and_drought_response(given):
    # June is exactly 90% of its baseline, and the missing September cuts the last dry streak short.
    normal_year = dict.fromkeys((3, 4, 5, 6, 7, 8, 10), 110)
    dry_year = dict.fromkeys(normal_year, 50) | {6: 90}
    years = [(2020, normal_year), (2021, dry_year), (2022, {1: 0})]
    facts = [
        make_fact_row(year, m, HYDRO, gwh)
        for year, months in years
        for m, gwh in months.items()
    ]
    run_query = given(generation_raw=[*facts, make_fact_row(2021, 4, THERMAL, 8)])
    assert_rows(
        run_query("hydro_dry_wet_season").drop("subsystem"),
        [(2020, 5, 2, 110.0, 110.0, 0.0), (2021, 5, 2, 58.0, 50.0, 16.0)]
        + [(2022, 0, 1, None, 0.0, None)],
    )
    expected_drought = ("Sul", date(2021, 3, 1), date(2021, 5, 1), 3, 90.0, 4.0)
    assert_rows(run_query("drought_thermal_response"), [expected_drought])


def test_rainfall_is_averaged_by_station_and_lagged_by_calendar_months(given):
    rainfall = [
        (1, 1, 0.0),
        (1, 1, 0.0),
        (2, 1, 2.0),
        (1, 2, 2.0),
        (2, 2, -999.0),
        (1, 4, 3.0),
    ]
    run_query = given(
        generation_raw=[
            make_fact_row(2020, month, HYDRO, gwh)
            for month, gwh in [(2, 5), (3, 7), (5, 9)]
        ],
        rainfall_monthly=[
            (station_id, date(2020, month, 1), "Sul", mm)
            for station_id, month, mm in rainfall
        ],
    )
    pair_counts = [1, 3, 1, 1, 1, 0, 0]
    expected = [
        ("Sul", lag, n, 1.0 if lag == 1 else None) for lag, n in enumerate(pair_counts)
    ]
    assert_rows(run_query("rainfall_hydro_correlation"), expected)


def test_load_balance_net_load_ramps_and_peak_mix(given):
    run_query = given(
        generation_readings=readings(
            (1, 22, "sun", 6.0), (2, 22, "dam", 2.0), (1, 21, "sun", 1.0)
        ),
        load_readings=make_load_rows(
            (1, 22, 0.3), (1, 23, 0.1), (2, 23, 0.2, None), (1, 25, 4.0)
        ),
    )
    assert_rows(
        run_query("generation_load_balance").drop("subsystem"),
        [(at(21), 1.0, None, None, 1, 0), (at(22), 8.0, 0.3, 7.7, 2, 1)]
        + [(at(23), None, 0.1, None, 0, 1), (at(25), None, 4.0, None, 0, 1)],
    )
    expected_ramps = [
        ("Sul", date(2024, 1, 1), -5.7, 0.1, None),
        ("Sul", date(2024, 1, 2), 4.0, 4.0, 9.7),
    ]
    assert_rows(run_query("net_load_ramps"), expected_ramps)
    expected_mix = [(SOLAR, at(22), 0.3, 6.0, 75.0), (HYDRO, at(22), 0.3, 2.0, 25.0)]
    assert_rows(run_query("peak_load_mix").drop("day"), expected_mix)


def test_vintages_use_highest_revision_as_of_each_date(given):
    # Revision 3 arrives out of order after 5 and is ignored; revision 7 deletes the month.
    revisions = [
        (5, 0, WIND, "50"),
        (3, 24, SOLAR, "1"),
        (7, 48, None, None),
        (9, 72, SOLAR, "n/d"),
    ]
    run_query = given(
        generation_raw=[
            make_fact_row(2020, 1, SOLAR, 10),
            make_fact_row(2020, 2, SOLAR, 12),
        ],
        generation_revisions=[
            (
                revision_id,
                revision_id,
                at(hour),
                1,
                "2020-01-15",
                source,
                "Sul",
                mw,
                mw is None,
            )
            for revision_id, hour, source, mw in revisions
        ],
    )
    revised_rows = [(WIND, 36, 75, 36), (SOLAR, 12, 25, -10)]
    assert collect_rows(run_query("annual_mart_vintages").drop("year")) == [
        *[(date(2024, 1, day), *row) for day in (1, 2) for row in revised_rows],
        (date(2024, 1, 3), SOLAR, 12, 100, -10),
    ]
