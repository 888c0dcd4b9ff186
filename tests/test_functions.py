import random
from datetime import date, datetime
from fractions import Fraction

from tests.support import collect_rows, table
from wattmix.functions import arithmetic, dates, parsing


def evaluate(spark, data_type, expression, values):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression), in_order=True)]


def test_parse_number_allows_only_sign_decimal_point_exponent_and_surrounding_spaces(
    spark,
):
    valid = {"+7": 7.0, " 1e3 ": 1000.0, "-.5": -0.5, "5.": 5.0, "1E-2": 0.01}
    invalid = [
        "1,5",
        "1d",
        "2f",
        "NaN",
        "inf",
        "Infinity",
        "",
        "-",
        ".",
        "1e",
        "1e999",
        "5\n",
        "٣",
    ]
    parsed = evaluate(spark, "string", parsing.parse_number("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_date_parsing_requires_valid_date_in_exact_format(spark):
    iso = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        "2024-02-29T00",
        "0000-01-01",
    ]
    parsed = evaluate(spark, "string", parsing.parse_iso_date("x"), iso)
    assert parsed == [date(2024, 2, 29), *[None] * 5]
    day_first = ["01/02/2024", "31/02/2024", "1/2/2024"]
    parsed = evaluate(spark, "string", parsing.parse_day_first_date("x"), day_first)
    assert parsed == [date(2024, 2, 1), None, None]


def test_normalize_label_ignores_case_spaces_and_unicode_form(spark):
    labels = [" EÓLICA ", "Eo\u0301lica", "eolica"]
    assert (
        evaluate(spark, "string", parsing.normalize_label("x"), labels)
        == ["eolica"] * 3
    )


def test_monthly_gwh_rounds_half_to_even(spark):
    mw_values = [Fraction(n, 144) for n in range(3000)] + [
        Fraction(n, 100) for n in range(3000)
    ]
    gwh_values = evaluate(
        spark, "double", arithmetic.monthly_gwh("x"), map(float, mw_values)
    )
    assert gwh_values == [round(mw * 72) / 100 for mw in mw_values]


def test_percent_rounds_half_to_even(spark):
    numerators = [Fraction(n, 100) for n in range(-500, 500)]
    percent_expr = arithmetic.percent("x", "40", digits=2)
    assert evaluate(spark, "double", percent_expr, map(float, numerators)) == [
        round(numerator / 40 * 10_000) / 100 for numerator in numerators
    ]
    assert evaluate(spark, "double", arithmetic.percent("x", "x", digits=2), [0.0]) == [
        None
    ]


def test_sums_are_exact_under_any_partitioning(spark):
    cents = random.Random(0).choices(range(10**9), k=5000)
    df = table(spark, "x double", [(n / 100,) for n in cents])
    for num_partitions in (1, 7):
        totals_df = df.repartition(num_partitions).agg(
            arithmetic.exact_sum("x"), arithmetic.exact_mean("x")
        )
        assert tuple(totals_df.first()) == (
            sum(cents) / 100,
            sum(cents) / (100 * len(cents)),
        )


def test_exact_sum_handles_very_small_and_very_large_values(spark):
    assert evaluate(spark, "double", arithmetic.exact_sum("x"), [1e-7, 1e-7]) == [2e-7]
    assert evaluate(spark, "double", arithmetic.exact_sum("x"), [1e200, 1.0]) == [1e200]


def test_hour_start_ignores_session_time_zone(spark):
    # 02:30 on 2024-03-10 falls in a DST gap in the session time zone.
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59)]
    hour_starts = evaluate(spark, "timestamp_ntz", dates.hour_start("x"), timestamps)
    assert hour_starts == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    window_starts = evaluate(
        spark, "timestamp_ntz", dates.hour_start("x", every=6), timestamps
    )
    assert window_starts == [datetime(2024, 3, 10), datetime(1969, 12, 31, 18)]
