"""Generate small input tables dominated by ties, duplicates, nulls and malformed values.

All data is synthetic, including the deliberately corrupted files and response bodies.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from paceline.operators.csv_records import HEADER_LINE
from paceline.sources import tables
from tests.support.rows import (
    RUN_TIME,
    Record,
    at,
    make_detail,
    make_landed_fetch,
    listed,
    make_page,
)

ATHLETES = range(1, 13)

# Year boundaries, a leap day, the rules' cut-over dates, and a time in the DST gap.
_ANCHOR_TIMES = [
    at(text)
    for text in (
        "2018-12-30 23:30",
        "2022-08-31 23:00",
        "2024-02-28 06:00",
        "2024-03-31 02:30",
        "2024-07-30 12:00",
        "2024-12-30 18:00",
        "2025-05-08 23:00",
        "2025-07-14 07:00",
        "2025-07-21 07:00",
        "2025-07-28 07:00",
    )
]
_NAMES = [
    None,
    "",
    " ",
    "Rondje",
    "Favorite",
    "TRAINING",
    'a,"b"\r\nc\\',
    "café 朝 <b>",
    "100%",
]
_TYPES = [
    None,
    "",
    "Wandelen",
    "Wandelen",
    "Fietsrit",
    "Fietsrit",
    "Hardlopen",
    " TENNIS ",
]
_SERVICE_TYPES = ["Walk", "Ride", "VirtualRide", "Run", "ride", ""]
_GEAR = [
    None,
    "",
    "nan",
    " nan",
    "None",
    "\u00a0Mos\t",
    "mos",
    "MERIDA proracer",
    "Proracer",
]
_GEAR += ["Mos"] * 3
_AMOUNTS = [None, 0.0, -2.5, 0.25, 2.5, 120.5, 250.0, 1250.0]
_SECONDS = [None, 0.0, -60.0, 59.5, 1800.0, 3600.0, 90000.0]
_NUMBER_TEXTS = [
    None,
    "",
    " 4,5\t",
    "1.234,5",
    "1e2",
    "1e999",
    "NaN",
    "5d",
    "-",
    ".5",
    "3600",
    "0",
]
_DATE_LAYOUTS = [
    *("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M:%SZ\t", "%Y-%m-%d"),
    *("%d %b. %Y, %H:%M:%S", "%d maart %Y", "%d xyz %Y", "%b %d, %Y, %I:%M:%S %p"),
    *("%d/%m/%Y", "%m-%d-%Y %H:%M", "03/04/%Y", "30 feb %Y", "", "gisteren"),
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"message": null}',
    '{"state": 1}',
    '[{"id": 1',
    "[] x",
    "7",
]


def make_edge_case_tables(seed: int) -> dict[tables.Table, list[Record]]:
    """Generate rows for every input table, with about a third of the log skewed to athlete 1."""
    rng = Random(seed)
    choice = rng.choice
    log = [_random_session(rng, src_order) for src_order in range(-3, 900, 2)]
    log.append(
        {**log[0], "athlete_id": 2, "src_order": 2000, "started_at": at("2026-01-05")}
    )
    pages = [
        page for athlete_id in range(1, 30) for page in _random_pages(rng, athlete_id)
    ]
    details = [_random_detail_response(rng, response_id) for response_id in range(500)]
    fetches = [_random_fetch(rng, fetch_id) for fetch_id in range(45)]
    zone_bounds = [None, 0, 121, 135, 160]
    return {
        tables.ACTIVITIES: log,
        tables.IMPORT_ROWS: [_random_import_row(rng) for _ in range(250)],
        tables.CSV_FILES: [
            {"athlete_id": n, "csv_text": _random_csv_log(rng)} for n in range(1, 40)
        ],
        tables.PAGE_RESPONSES: pages + pages[::5],
        tables.DETAIL_RESPONSES: details + details[::7],
        tables.LANDED_FETCHES: fetches + fetches[::4],
        tables.GEAR_NAMES: [
            {"gear_id": gear_id, "gear": gear}
            for gear_id, gear in {
                "g1": " Mos",
                "g2": "",
                "g3": None,
                "1": "Veer",
            }.items()
        ],
        tables.GEAR_PERIODS: [
            {
                "period_id": period_id,
                "athlete_id": _random_athlete_id(rng),
                "activity_type": choice(_TYPES),
                "valid_from": choice([None, *_ANCHOR_TIMES]),
                "valid_to": choice([None, None, *_ANCHOR_TIMES]),
                "gear": choice(_GEAR),
            }
            for period_id in range(60)
        ],
        tables.ATHLETE_ZONES: [
            {
                "athlete_id": athlete_id,
                **{f"z{zone}_below": choice(zone_bounds) for zone in range(1, 5)},
            }
            for athlete_id in ATHLETES[::2]
        ],
        tables.CATEGORY_RULES: [
            {
                "rule_id": rule_id,
                "rule_order": rng.randint(1, 3),
                "match_on": choice(["type", "type", "name", "name", "Name", None]),
                "keyword": choice(
                    [None, "", "RIT", "%", "É", "\\", "'", "${x}", "del", " ten"]
                ),
                "category": choice(["Padel", "Eigen", "d'r"]),
            }
            for rule_id in range(25)
        ],
    }


def _random_athlete_id(rng: Random) -> int:
    return 1 if rng.random() < 1 / 3 else rng.choice(ATHLETES)


def _random_start_time(rng: Random) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 0, 1, 2, 3]), minutes=rng.choice([0, 0, 30, 60])
    )
    return rng.choice(_ANCHOR_TIMES) + offset


def _random_session(rng: Random, src_order: int) -> Record:
    choice = rng.choice
    is_group_session = rng.random() < 0.1
    return {
        "athlete_id": _random_athlete_id(rng),
        "src_order": src_order,
        "activity_id": choice([None, rng.randrange(25)]),
        "started_at": (
            choice(_ANCHOR_TIMES)
            if is_group_session
            else choice([None, *[_random_start_time(rng)] * 9])
        ),
        "activity_name": "Samen" if is_group_session else choice(_NAMES),
        "activity_type": "Fietsrit" if is_group_session else choice(_TYPES),
        "moving_s": choice(_SECONDS),
        "speed_kmh": choice([None, 0.0, 2.5, 5.0, 20.25, 32.0]),
        "gear": choice(_GEAR),
        **{
            measure: choice(_AMOUNTS)
            for measure in (
                "distance_km",
                "elevation_m",
                "heart_rate",
                "watts",
                "calories",
            )
        },
    }


def _random_import_row(rng: Random) -> Record:
    text_columns = [
        name for name in tables.IMPORT_ROWS.columns if name.endswith("_text")
    ]
    return {
        "athlete_id": _random_athlete_id(rng),
        **{name: rng.choice(_NUMBER_TEXTS) for name in text_columns},
        "date_text": _random_start_time(rng).strftime(rng.choice(_DATE_LAYOUTS)),
        "activity_name": rng.choice(_NAMES),
        "activity_type": rng.choice(_TYPES),
        "gear": rng.choice(_GEAR),
    }


def _random_csv_log(rng: Random) -> str | None:
    columns = list(
        zip(HEADER_LINE.strip().split(","), list(tables.IMPORT_ROWS.columns)[2:])
    )
    extra_columns = [
        ("Hoogteverschil", "watts_text"),
        ("Wattage", "speed_text"),
        ("Afstand", "gear"),
    ]
    columns += rng.sample([*extra_columns, ("", "gear")], rng.randrange(3))
    rng.shuffle(columns)
    if rng.random() < 0.3:
        columns.pop()
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "", "\ufeff", "\n"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header for header, _ in columns)
    for _ in range(rng.randrange(20)):
        record = _random_import_row(rng)
        fields = [record[name] for _, name in columns]
        writer.writerow(
            rng.choices([fields, fields[:4], [], [*fields, ""]], [80, 8, 8, 1])[0]
        )
    csv_text = buffer.getvalue()
    return rng.choices(
        [csv_text, csv_text[:-7], csv_text + '"cut', "", None], [20, 4, 1, 1, 1]
    )[0]


def _random_listed_activity(rng: Random) -> Record:
    activity_id = rng.randrange(25)
    # Usually seed by activity ID so that repeated listings of a session are mostly identical.
    activity_rng = Random(activity_id if rng.random() < 0.8 else rng.random())
    optional_fields = {
        "total_elevation_gain": activity_rng.choice(_AMOUNTS),
        "average_heartrate": activity_rng.choice(_AMOUNTS),
        "gear_id": activity_rng.choice([None, "", "g1", "g2", "g3", "G1"]),
        "map": activity_rng.choice([{"id": "x", "name": [1]}, [], True, 1e30]),
        "Name": "other",
    }
    return listed(
        activity_id,
        _random_start_time(activity_rng).isoformat(),
        name=activity_rng.choice(_NAMES),
        type=activity_rng.choice(_SERVICE_TYPES),
        distance=activity_rng.choice([0, 2500, 2500.0001]),
        **dict(activity_rng.sample(sorted(optional_fields.items()), 3)),
    )


def _random_pages(rng: Random, athlete_id: int) -> Iterator[Record]:
    last_page_no = rng.randint(1, 4)
    for page_no in range(rng.choice([0, 1, 1]), last_page_no + 2):
        body = (
            []
            if page_no == last_page_no
            else [_random_listed_activity(rng) for _ in range(rng.randint(1, 12))]
        )
        draw = rng.random()
        if draw < 0.08:
            yield make_page(
                page_no, rng.choice(_MALFORMED_BODIES), athlete_id=athlete_id
            )
        elif draw < 0.97:
            yield make_page(
                page_no, body, 500 if draw < 0.11 else 200, athlete_id=athlete_id
            )


def _random_detail_response(rng: Random, response_id: int) -> Record:
    response = make_detail(
        rng.randrange(25),
        rng.choice(_AMOUNTS),
        rng.choices([200, 404, 429], [20, 2, 1])[0],
        response_id=response_id,
        athlete_id=_random_athlete_id(rng),
        fetched_at=RUN_TIME
        + timedelta(seconds=rng.choice([-0.001, 0, 300, 900, 900.001])),
    )
    if rng.random() < 0.15:
        response["body"] = rng.choice(
            [*_MALFORMED_BODIES, json.dumps({"laps": [{"calories": 5}]})]
        )
    return response


def _random_fetch(rng: Random, fetch_id: int) -> Record:
    athlete_id = _random_athlete_id(rng)
    pages = list(_random_pages(rng, athlete_id))
    pages += rng.sample(
        [
            None,
            make_page(None, []),
            make_page(1, [_random_listed_activity(rng)]),
            make_page(3, [], None),
        ],
        1,
    )
    rng.shuffle(pages)
    details = [None, *(_random_detail_response(rng, 0) for _ in range(20))]
    return make_landed_fetch(
        fetch_id,
        rng.randint(1, 6),
        rng.choices([pages, [], None], [20, 1, 1])[0],
        rng.choices([details, None], [5, 1])[0],
        athlete_id=athlete_id,
        landed_at=datetime(2025, 8, rng.randint(6, 9)),
    )
