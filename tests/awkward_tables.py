"""Small input tables covering edge cases that the schemas allow but real feeds rarely contain.

All rows, including the corrupt responses and files, are synthetic.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import at
from wattmix.vocabulary import DEFAULT_TAXONOMY, HYDRO, SOLAR, THERMAL, WIND

KNOWN_SOURCES = [source for source, _, _ in DEFAULT_TAXONOMY]
EDGE_CASE_SOURCES = [
    None,
    "",
    "solar",
    " Solar ",
    'a,"b"\nc',
    unicodedata.normalize("NFD", WIND),
    "Maré",
]
SUBSYSTEMS = ["Sul", "Sul", "Norte", "Norte", "", None]
PLANT_TYPES = {
    "HÍDRICA": HYDRO,
    "EÓLICA": WIND,
    "SOLAR": SOLAR,
    "GÁS": THERMAL,
    "MARÉ": "Maré",
}
ALL_PLANT_TYPES = [*PLANT_TYPES, "hidrica ", "", None]
# 0.0625, 0.8125 and 0.625 MW produce energy values that fall exactly on a rounding tie.
VALID_POWER_VALUES = [
    "0",
    "-0",
    "+7",
    " 12.50 ",
    "1e2",
    ".5",
    "5.",
    "0.0625",
    "0.8125",
    "0.625",
    "100",
]
INVALID_POWER_VALUES = [
    None,
    "",
    "  ",
    "-1",
    "1,5",
    "7d",
    "2f",
    "NaN",
    "inf",
    "1e999",
    "0x1p3",
    "\t5",
    "5\n",
]
METER_VALUES = [0.0, 0.1, 0.2, 0.3, 5.25, 80.0, -1.0, None, float("nan"), float("inf")]
STATUSES = ["Em operação", "Em construção", "Desativada", None]
# Daylight saving time skips this hour in the test session's time zone.
DST_GAP_HOUR = datetime(2024, 3, 10, 2)


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_declarations(rng: random.Random) -> list[tuple]:
    rows = []
    for plant_id, plant_source in enumerate(
        [HYDRO, HYDRO, *KNOWN_SOURCES, *[SOLAR] * 11]
    ):
        for year in (2014, 2020, 2021, 2023, 2024):
            for month in rng.sample(range(1, 13), rng.choice([9, 12, 12])):
                period = date(year, month, rng.choice([1, 1, 28]))
                source = (
                    rng.choice(EDGE_CASE_SOURCES)
                    if rng.random() < 0.08
                    else plant_source
                )
                power = rng.choice(
                    INVALID_POWER_VALUES if rng.random() < 0.05 else VALID_POWER_VALUES
                )
                date_parts = rng.choice(
                    [(year, month, 1), (1999, 13, 9), (None, month, None)]
                )
                rows.append(
                    (
                        plant_id,
                        period,
                        *date_parts,
                        source,
                        rng.choice(SUBSYSTEMS),
                        power,
                    )
                )
    rows += [
        (1, None, 2020, 1, 1, source, "Sul", "50") for source in (HYDRO, WIND, None)
    ]
    rows += [
        (2, date(2017, 5, 1), 2017, 5, 2, source, "Sul", "0")
        for source in (HYDRO, SOLAR)
    ]
    rows += [
        (3, date(2018, 5, 1), 2018, 5, 2, source, None, "9")
        for source in (THERMAL, "Maré")
    ]
    return _add_duplicates(rng, rows)


def _generate_revisions(rng: random.Random) -> list[tuple]:
    periods = [
        "2018-05-01",
        "2021-03-01",
        "2021-03-15",
        "2024-02-29",
        "2025-01-01",
        None,
    ]
    rows = [
        (
            revision_id,
            rng.randrange(10),
            at(revision_id),
            rng.randrange(4, 25),
            rng.choice(periods[1:]),
            rng.choice(KNOWN_SOURCES + EDGE_CASE_SOURCES),
            rng.choice(SUBSYSTEMS),
            rng.choice(VALID_POWER_VALUES + INVALID_POWER_VALUES),
            rng.random() < 0.3,
        )
        for revision_id in range(200)
    ]
    for batch_id, period in enumerate(["2023-02-29", "2024-1-01", "2024-01-01 ", ""]):
        rows.append(
            (200 + batch_id, batch_id, at(0), 1, period, HYDRO, "Sul", "1", False)
        )
    # This revision deletes all of the 2018 declarations.
    rows.append((300, 50, at(0), 3, periods[0], None, None, None, True))
    return _add_duplicates(rng, rows)


def _generate_messages(rng: random.Random, num_meters: int) -> list[tuple]:
    """Return (id, meter_id, event_time, value, received_at) rows; ids ignore arrival order."""
    event_times = [at(hour) for hour in range(-200, 200)] + [
        at(3.5),
        at(3.75),
        DST_GAP_HOUR,
    ]
    delay_hours = [1] * 12 + [-2, 6, 6.001, 48, 48.001, 900]
    messages = []
    for meter_id in range(num_meters):
        gap_start = at(rng.randrange(-10, 0))
        idle_start = at(rng.randrange(-190, 0))
        gap_end = gap_start + timedelta(hours=rng.choice([3, 6, 7, 12]))
        idle_end = idle_start + timedelta(hours=rng.choice([30, 60, 380]))
        for event_time in event_times[: len(event_times) - meter_id % 2]:
            if gap_start <= event_time < gap_end:
                continue
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                value = (
                    0.0
                    if idle_start <= event_time < idle_end
                    else rng.choice(METER_VALUES)
                )
                received_at = event_time + timedelta(hours=rng.choice(delay_hours))
                messages.append((meter_id, event_time, value, received_at))
    rng.shuffle(messages)
    return [(message_id, *message) for message_id, message in enumerate(messages)]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = [
        (message_id, rng.choice([unit_id // 2] * 30 + [99]), unit_id, event_time)
        + (rng.choice(SUBSYSTEMS), rng.choice(ALL_PLANT_TYPES), value, received_at)
        for message_id, unit_id, event_time, value, received_at in _generate_messages(
            rng, 6
        )
    ]
    # A meter whose clock was never set.
    rows.append(
        (
            -1,
            7,
            77,
            datetime.min,
            "Sul",
            "SOLAR",
            1.0,
            datetime.min + timedelta(hours=1),
        )
    )
    return _add_duplicates(rng, rows)


def _generate_loads(rng: random.Random) -> list[tuple]:
    rows = [
        (message_id, area_id, event_time, rng.choice(SUBSYSTEMS), value, received_at)
        for message_id, area_id, event_time, value, received_at in _generate_messages(
            rng, 3
        )
    ]
    return _add_duplicates(rng, rows)


def _generate_feed_record(rng: random.Random, year: int) -> dict:
    timestamps = [f"{year}-01-01T0{hour}:00:00" for hour in range(3)] * 3
    timestamps += [
        f"{year + 1}-01-01 00:00:00",
        f"{year}-02-30T00:00:00",
        f"{year}-01-01",
        None,
    ]
    timestamps += [f"{year}-01-01T00:00:00Z", DST_GAP_HOUR.isoformat()]
    raw_values = [
        0,
        0.25,
        1.5,
        12,
        "7.25",
        1e2,
        -3,
        "1,5",
        "+7",
        "NaN",
        "",
        None,
        True,
        [1],
    ]
    fields = {
        "din_instante": rng.choice(timestamps),
        "nom_subsistema": rng.choice(SUBSYSTEMS),
        "nom_tipousina": rng.choice(ALL_PLANT_TYPES),
        "val_geracao": rng.choice(raw_values),
        "val_carga": rng.choice(raw_values),
    }
    if year > 2020:
        fields |= {"sig_uf": "SP", "SIG_UF": None, "year": 1, "a.b c": {"nested": []}}
    return dict(rng.sample(list(fields.items()), len(fields) - (rng.random() < 0.2)))


def _generate_extracts(rng: random.Random) -> list[tuple]:
    valid_body = '[{"val_geracao": 1}]'
    responses = [
        (None, valid_body),
        (400, valid_body),
        (399, valid_body),
        (200, "[]"),
        (200, " [{}]\n"),
    ]
    malformed_bodies = [
        None,
        "",
        " \n",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        valid_body + "]",
    ]
    malformed_bodies += [
        "<html>",
        '{"erro": 1}',
        "null",
        "7",
        "[1]",
        "[{}, null]",
        "[[{}]]",
        "[{'a': 1}]",
    ]
    rows = [
        ("generation", 2019, *response)
        for response in responses + [(200, body) for body in malformed_bodies]
    ]
    for feed in ("generation", "load", "other/feed"):
        for year in (2014, 2015, 2020, 2024, 2024, 2025):
            records = [
                _generate_feed_record(rng, year) for _ in range(rng.randrange(1, 40))
            ]
            json_options = {
                "ensure_ascii": rng.random() < 0.5,
                "indent": rng.choice([None, 1]),
            }
            rows.append(
                (feed, year, 200, json.dumps(records + records[:1], **json_options))
            )
        rows.append((feed, 2016, 503, valid_body))
    return [
        (extract_id, feed, year, datetime(2026, 2, rng.randrange(10, 20)), status, body)
        for extract_id, (feed, year, status, body) in enumerate(rows)
    ]


def _generate_register_line(rng: random.Random) -> str:
    fields = [
        rng.choice([str(rng.randrange(30))] * 8 + ["s/n", "", "1.0", "9" * 20]),
        rng.choice(
            ["São João", '"A; B"', '"A ""Velha"""', " padded ", '""', "#1", "a\\"]
        ),
        rng.choice([HYDRO, SOLAR, ""]),
        rng.choice(["SP", "BA", ""]),
        rng.choice(STATUSES) or "",
        rng.choice(["1500,5", "1500,5", "2000", "0", "1.5", "-1", "a definir", ""]),
        rng.choice(["29/02/2020", "29/02/2021", "1/2/2020", "2020-02-01", ""]),
        "",
    ]
    return ";".join(fields[: rng.choice([7] * 8 + [0, 1, 5, 8])])


def _generate_register(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        date(1990, 5, 5),
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2030, 1, 1),
    ]
    # A five-node cycle with incoming branches, a two-node cycle, a self-loop and a dangling edge.
    downstream_ids = {
        1: 2,
        2: 3,
        3: 4,
        4: 5,
        5: 1,
        6: 3,
        7: 6,
        8: 7,
        9: 10,
        10: 9,
        11: 11,
        12: 404,
    }
    return [
        (
            plant_id,
            rng.choice(["Usina", None]),
            rng.choice([HYDRO] * 5 + [SOLAR, HYDRO + " ", None]),
            rng.choice(SUBSYSTEMS),
            rng.choice(["SP", None]),
            rng.choice(STATUSES),
            rng.choice(
                [300.0, 300.0, 5250.0, 0.0, -5.0, None, float("nan"), float("inf")]
            ),
            rng.choice(dates),
            rng.choice([None, None, *dates]),
            downstream_ids.get(
                plant_id, rng.choice([None, plant_id - 1, rng.randrange(1, 25)])
            ),
            rng.choice([date(2019, 1, 1), date(2025, 1, 15), date(2026, 1, 1)]),
        )
        for plant_id in range(1, 25)
    ]


def _generate_rainfall(rng: random.Random) -> list[tuple]:
    rows = [
        (station_id, date(year, month, 1), rng.choice(SUBSYSTEMS), rain_mm)
        for station_id in range(4)
        for year in (2020, 2021, 2023)
        for month in range(1, 13)
        for rain_mm in rng.sample(
            [rng.randrange(300), 0.0, -999.0, None, float("nan")], 2
        )
    ]
    return _add_duplicates(rng, rows)


def _generate_requests(rng: random.Random) -> list[tuple]:
    years = [-(2**31), 2013, 2014, 2017, 2018, 2020, 2022, 2024, 2**31 - 1]
    months = [
        None,
        [],
        [None],
        ["jul"],
        ["05", "5", " 5"],
        ["1", "13", "0", "-1", "33", "2.0"],
    ]
    sources = [
        None,
        [],
        [None],
        [""],
        [SOLAR, SOLAR, WIND],
        [THERMAL, None, "Maré"],
        ["nada"],
    ]
    return [
        (i * 5000, rng.choice(years[:-2]), rng.choice(years[2:]))
        + (rng.choice(months), rng.choice(sources))
        for i in range(-50, 250)
    ]
