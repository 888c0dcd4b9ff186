"""Test run detection, gap filling and upstream totals against plain Python implementations."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, at, table
from wattmix.operators import cascade, series
from wattmix.vocabulary import HYDRO

READING_SCHEMA = "unit_id bigint, din_instante timestamp_ntz, mw double"
REGISTER_SCHEMA = (
    "plant_id bigint, source string, capacity_kw double, downstream_plant_id bigint"
)


@pytest.mark.parametrize("min_length", [1, 24])
def test_runs_are_merged_across_week_boundaries(spark, min_length):
    rng, rows, expected = random.Random(1), [], []
    for unit in range(20):
        lengths = rng.choices([1, 2, 23, 24, 168, 400], k=12)
        values = [
            value for length in lengths for value in [float(rng.randrange(3))] * length
        ]
        intervals = rng.choices([1, 200, 0.25], [200, unit, 5], k=len(values))
        points = list(zip(map(at, itertools.accumulate(intervals)), values))
        rows += [(unit, *point) for point in points]
        runs = [
            list(run)
            for _, run in itertools.groupby(points, key=lambda point: point[1])
        ]
        for run, next_run in zip(runs, [*runs[1:], [(None,)]]):
            if len(run) >= min_length:
                expected.append(
                    (unit, run[0][1], run[0][0], run[-1][0], len(run), next_run[0][0])
                )
    readings = table(spark, READING_SCHEMA, rows)
    assert_rows(series.find_runs(readings, col("mw"), min_length), expected)


def test_short_gaps_are_interpolated_and_long_gaps_marked_missing(spark):
    points = [(0, 1.0), (0.5, 3.0), (7, 9.0), (15, 1.0), (1000, 5.0)]
    readings = table(spark, READING_SCHEMA, [(1, at(hour), mw) for hour, mw in points])
    expected = {hour: (None, "missing") for hour in range(1001)}
    expected |= {hour: (2.0 + hour, "filled") for hour in range(1, 7)}
    expected |= {hour: (mw, "measured") for hour, mw in [(0, 2.0), *points[2:]]}
    assert_rows(
        series.fill_gaps(readings),
        [(1, at(hour), *row) for hour, row in expected.items()],
    )


def test_upstream_totals_handle_long_chains_high_fan_in_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(cascade, "_STRETCH", 4)
    rng = random.Random(2)
    edges = {plant: plant + 1 for plant in range(70)} | {70: 9999}
    edges |= {100 + offset: 100 + (offset + 1) % 19 for offset in range(19)}
    edges |= {120 + offset: 120 + (offset + 1) % 8 for offset in range(8)}
    for plant in range(128, 300):
        edges[plant] = rng.choice([plant - 1, rng.randrange(100, plant)])
    edges |= {
        plant: rng.choice([35, None, rng.randrange(300, 400)])
        for plant in range(300, 400)
    }
    ids = dict(zip(edges, rng.sample(range(-500, 500), len(edges)))) | {
        9999: 9999,
        None: None,
    }

    upstream = defaultdict(dict)
    for start in edges:
        plant, distance = edges[start], 1
        while plant in edges and plant != start and start not in upstream[plant]:
            upstream[plant][start] = distance
            plant, distance = edges[plant], distance + 1

    register = [
        (ids[plant], HYDRO, float(plant), ids[downstream])
        for plant, downstream in edges.items()
    ]
    expected = [
        (
            ids[plant],
            len(ancestors),
            sum(ancestors) / 1000,
            max(ancestors.values(), default=0),
        )
        for plant, ancestors in ((plant, upstream[plant]) for plant in edges)
    ]
    assert_rows(
        cascade.upstream_totals(table(spark, REGISTER_SCHEMA, register)), expected
    )
