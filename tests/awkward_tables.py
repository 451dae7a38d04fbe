"""Small edge-case tables with nulls, duplicates, ties, boundary values and one hot key.

All data here, including the deliberately malformed text, is synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gaugeloom.operators.climate.series import MONTH_COLUMNS
from gaugeloom.sources.tables import SCHEMAS
from tests.inputs import BOM, create_arrow_table, utc

_INVALID_NUMBERS = [
    "",
    " ",
    "nan",
    "inf",
    "1_000",
    "1.5d",
    "0x10",
    "1e999",
    "--1",
    ".",
    "n/a",
]
_YEARLESS_SPANS = ["Historical", "historical", "", "0", "9999-10003"]
_SPANS = ["2030-2039", "2030_2039", " 1990 - 2000 ", "2021", *_YEARLESS_SPANS, "x-1950"]
_IDS = [*range(-2, 30), 2**63 - 1, -(2**63), 2**53 + 1, 2**53]


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    pq.write_table(
        create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
    )


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    rng = Random(seed)
    endpoints = [*_IDS, None, 777]
    chain_requests = [(100, 115), (100, 116), (118, 103), (100, 115), (0, 110)]
    pairs = [
        *chain_requests,
        *((rng.choice(endpoints), rng.choice(endpoints)) for _ in range(20)),
    ]
    tables = {
        "climate_lines": _generate_climate_lines(rng),
        "climate_wide": _generate_climate_wide(rng),
        "climate_points": _generate_climate_points(rng),
        "traffic_lines": _generate_traffic_lines(rng),
        "traffic_messages": _generate_traffic_messages(rng),
        "web_lines": _generate_edge_lines(
            rng, ["links 1+1.txt", "_links=2%.txt", "007"]
        ),
        "citation_lines": _generate_edge_lines(rng, ["b.txt.gz", "a.txt", "Ärchiv.gz"]),
        "citations": _generate_citations(rng),
        "patent_targets": list(enumerate(rng.choices(endpoints, k=30))),
        "path_requests": [(request_id, *pair) for request_id, pair in enumerate(pairs)],
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def _random_numeric_string(rng: Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(_INVALID_NUMBERS)
    return rng.choice(
        [
            f"{rng.gauss(0, 9):.1f}",
            str(rng.randrange(40)),
            " 2\t",
            "+.5",
            "1e2",
            "7.",
            "-0",
        ]
    )


def _number_lines(file_name: str, lines: list[str], *extra_values) -> list[tuple]:
    return [
        (file_name, line_no, text, *extra_values)
        for line_no, text in enumerate(lines, start=1)
    ]


def _format_csv_line(rng: Random, cells: list[str]) -> str:
    cells = rng.choice([cells] * 8 + [cells[:-2], [*cells, "9"]])
    needs_quotes = (
        any(char in cell for char in ',"') or rng.random() < 0.1 for cell in cells
    )
    return ",".join(
        '"' + cell.replace('"', '""') + '"' if quote else cell
        for cell, quote in zip(cells, needs_quotes)
    )


def _generate_climate_lines(rng: Random) -> list[tuple]:
    dates = [
        "2020-2-29",
        "2021-02-29",
        "1999-7",
        " 3/4/2001 ",
        "1899",
        "0001",
        "0000",
        "20200101",
        "13/1/2001",
        "2100",
    ]
    choices = {
        "community": ["Ash, Upper", ' "Old" Elm', "", "Ash"],
        "type": ["Temperature", " Snow  Depth ", "", " "],
        "scenario": ["low", ""],
        "daterange": _SPANS,
        "decade": _SPANS,
        "date": dates,
        "time": dates,
    }
    headers = [
        "Community,Type,Scenario,daterange,janMin,jan,JANMAX,feb, Dec ,feb,date",
        'decade,"type",marmean,daterange,apr',
        'Time,Air Temp,"Rain, mm",date,air temp,',
        "time,temperature_min",
        "observed,air temp",
        "Community,Type,Scenario,daterange,janMin",
    ]
    rows = _number_lines("only comments.csv", [f"{BOM}# nothing", "", " \t"], "Elm")
    for index, header in enumerate(headers):
        columns = [
            name.strip(' "').lower()
            for name in header.replace("Rain, mm", "rain").split(",")
        ]
        lines = (
            [f'{BOM}# a stray " quote', "  # indented", header]
            if index % 2
            else [BOM + header]
        )
        for _ in range(60):
            cells = [
                (
                    rng.choice(choices[name])
                    if name in choices
                    else _random_numeric_string(rng)
                )
                for name in columns
            ]
            lines.append(
                rng.choice(
                    [_format_csv_line(rng, cells)] * 12 + ["", "\t# note", header]
                )
            )
        rows += _number_lines(
            f"export {index}.csv", lines, rng.choice(["Ash", "Elm, Lower"])
        )
    return rows


def _generate_climate_wide(rng: Random) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(-50, 2000), 260):
        generate_value = rng.choice(
            [
                _random_numeric_string,
                _random_numeric_string,
                lambda rng: str(rng.randrange(30)),
                lambda rng: rng.choice([None, " "]),
            ]
        )
        descriptors = (
            rng.choice(["Ash", "Ash", "Ash ", "Elm", "", None]),
            rng.choice(["North", "South", None]),
            rng.choice(["XA", "XB", None]),
            rng.choice(["90", "-90.1", "12.5", None, "north"]),
            rng.choice(["-180", " 1e2", "181"]),
            rng.choice(
                [
                    "Temperature",
                    " TEMPERATURE",
                    "Precipitation",
                    "Snow Depth",
                    " ",
                    None,
                ]
            ),
            rng.choice(["low", "", None]),
            rng.choice(["2km", "2km", None]),
            rng.choice([*_SPANS, "Historical", "Historical", None]),
        )
        rows.append(
            (row_id, "P1", *descriptors, *(generate_value(rng) for _ in MONTH_COLUMNS))
        )
    return rows


def _generate_climate_points(rng: Random) -> list[tuple]:
    boundary_times = [
        utc(1899, 12, 31, 23),
        utc(1900, 1, 1),
        utc(1969, 12, 31, 23, 30),
        utc(2025, 1, 29, 23),
    ]
    boundary_times += [
        utc(2025, 1, 29, 22),
        utc(2025, 2, 28, 23, 59),
        utc(2025, 3, 1),
        utc(2099, 12, 1),
        utc(2100, 1, 1),
    ]
    points = []
    for _ in range(700):
        series = rng.choice(
            [("Ash", None, None, None, "air_temp")] * 3
            + [("Ash", "", "2km", None, "air_temp")]
        )
        series = rng.choice(
            [series, series, ("Elm", None, "x", "n/a", "temperature_mean")]
        )
        hours = rng.choice(
            [
                rng.randrange(8),
                rng.randrange(1400),
                1500 + 25 * rng.randrange(3),
                26 * rng.randrange(3),
            ]
        )
        recent_time = utc(2024, 12, 20) + timedelta(
            hours=hours, minutes=rng.choice([0, 20])
        )
        time = rng.choice([recent_time] * 8 + [rng.choice(boundary_times)])
        value = rng.choice(
            [round(rng.gauss(5, 2), 1)] * 9 + [-40.0, 44.0, None, math.nan, math.inf]
        )
        points.append((*series, time, value))
    for month in range(12 * 2018, 12 * 2025):
        time = utc(month // 12, month % 12 + 1, 1)
        points.append(("Elm", "flat", None, None, "level", time, 0.1))
        if month % 12 != 5:
            points.append(
                (
                    "Ash",
                    None,
                    None,
                    None,
                    "precipitation_mean",
                    time,
                    float(month % 12 + rng.randrange(4)),
                )
            )
    rng.shuffle(points)
    points.append(("Elm", "flat", None, None, "level", utc(2026, 1, 1), 0.2))
    return [
        (
            2**53 + index,
            (
                "climate"
                if point[1] == "flat"
                else rng.choice(["climate"] * 15 + ["Climate", "station_health"])
            ),
            *point,
            point[5] + timedelta(minutes=rng.choice([0, 1, 40, 60, 5000])),
        )
        for index, point in enumerate(points)
    ]


def _generate_traffic_lines(rng: Random) -> list[tuple]:
    times = [
        "1/27/2025 12:05:00 am",
        "01/27/2025 12:5:9 PM",
        "1/27/2025 7:05",
        " 2025-1-27 7:5:3",
    ]
    times += [
        "2025-01-27T07:19:59.9999",
        "2025-01-27T12:20:10",
        "2025-01-27T07:05:00.000",
        "2025-02-03 07:30:00",
    ]
    times += [
        "1969-12-31 23:55:00",
        "",
        "1/27/2025 0:05:00 AM",
        "2025-02-30 01:00:00",
        "2025-01-27 07:05:00.5",
    ]
    times += ["1/27/2025 24:00", "2025-1-27 7:5:60"]
    choices = {
        "sensor": ["7", "7", " 8 ", "", "a,b", "Ü\\"],
        "time": times,
        "volume": [
            "3",
            "12.7",
            "-12.7",
            "1e2",
            " 4 ",
            "2147483647.9",
            "2147483648",
            *_INVALID_NUMBERS[:4],
        ],
        "text": ["north", " NORTH ", "", 'Oak "Loop", east', "Cañada"],
    }
    layouts = {
        f"{BOM}ATD Device ID,Read Date,Volume,Direction,Intersection Name": "sensor time volume text text",
        'Sensor ID," Device ID",Timestamp,count,Movement,COUNT,time_bin': "text sensor time text text volume text",
        "datetime,total volume": "time volume",
        "camera id,logged,volume": "sensor time volume",
        "": "time volume",
    }
    rows = _number_lines("header only.csv", ["read_date,volume"])
    for index, (header, kinds) in enumerate(layouts.items()):
        data_lines = (
            _format_csv_line(rng, [rng.choice(choices[kind]) for kind in kinds.split()])
            for _ in range(90)
        )
        lines = (rng.choice([line] * 15 + ["", " ", header]) for line in data_lines)
        rows += _number_lines(f"counts#{index}.csv", [header, *lines])
    return rows


def _generate_traffic_messages(rng: Random) -> list[tuple]:
    invalid_payloads = [
        None,
        "",
        "42",
        "null",
        "[]",
        '[{"event_ts_ms": 1}]',
        '{"event_ts_ms": 1',
        "{'event_ts_ms': 1}",
        "{}",
    ]
    invalid_payloads += [
        '{"event_ts_ms": 1} x',
        '{"event_ts_ms": 1},{"event_ts_ms": 2}',
        '{"event_ts_ms": 1}]',
    ]
    invalid_payloads += ['{"a": {"event_ts_ms": 1}}']
    start = utc(2025, 2, 12, 22)
    elapsed_ms = 0
    rows = []
    for index in range(900):
        elapsed_ms += rng.choice(
            [0, 0, 1, 10_000, 10_000, 29_999, 30_000] * 9 + [1_800_000]
        )
        now_ms = int(start.timestamp()) * 1000 + elapsed_ms
        ts_ms = now_ms - rng.choice(
            [0] * 6 + [10_000, 600_000, 1_800_000, 7 * 86_400_000]
        )
        event = {
            "sensor_id": rng.choice(["7", "7", "7", " 8 ", "8", "", None, 7]),
            "event_ts_ms": rng.choice(
                [ts_ms] * 25
                + [str(ts_ms), ts_ms + 0.9, 0, -1, ts_ms * 10**6, None, True]
            ),
            "volume": rng.choice(
                [rng.randrange(9)] * 20
                + ["7", 3.9, -2, None, "many", 2**31, 2**31 - 1, [1]]
            ),
            "speed_average": rng.choice(
                [_random_numeric_string(rng), rng.randrange(-5, 70), None]
            ),
            "direction": rng.choice(["north", "\tNorth", "", None]),
            "intersection_name": rng.choice(["Cañada", "CANADA"]),
        }
        payload = json.dumps(
            {name: value for name, value in event.items() if rng.random() < 0.95}
        )
        payload = rng.choice(
            [payload] * 12
            + [
                f" {payload}\n",
                rng.choice(invalid_payloads),
                rng.choice(rows)[3] if rows else payload,
            ]
        )
        arrival_time = start + timedelta(
            milliseconds=elapsed_ms - rng.choice([0] * 20 + [40_000])
        )
        rows.append(
            (
                index * 3 - 7,
                rng.choice([0, 0, 1, 2, 5]),
                rng.choice(["7", "8", "", None]),
                payload,
                arrival_time,
            )
        )
    rng.shuffle(rows)
    return rows


def _random_edge(rng: Random) -> tuple[int, int]:
    src, dst = rng.choices(_IDS, k=2)
    return rng.choice(
        [
            (src, dst),
            (src, 0),
            (0, dst),
            (rng.randrange(200, 290), rng.randrange(200, 290)),
        ]
    )


def _generate_edge_lines(rng: Random, file_names: list[str]) -> list[tuple]:
    templates = ["{}\t{}"] * 12 + [
        "{}  {} ",
        " {} {}",
        "{} {} 5",
        "#{} {}",
        "{},{}",
        "{} x{}",
        "{} {}x",
    ]
    templates += [
        '"{}" {},',
        " # {}",
        "",
        " \t",
        "+7 007",
        "9223372036854775808 {}",
        "{}.0 {}",
    ]
    rows = _number_lines("empty.txt", [""])
    for name in file_names:
        lines = [rng.choice(templates).format(*_random_edge(rng)) for _ in range(250)]
        rows += _number_lines(name, [f"{BOM}1 2", *lines])
    return rows


def _generate_citations(rng: Random) -> list[tuple]:
    shared_citations = [
        (citing, cited)
        for citing in range(40, 46)
        for cited in range(1, 8 + citing % 3 * 3 // 2)
    ]
    edges = [
        *(_random_edge(rng) for _ in range(400)),
        *pairwise(range(100, 119)),
        *shared_citations,
    ]
    edges += [(500, 500), (None, 600), (601, None)]
    return [(*edge, rng.choice([1, 2, 5, 10, 11, 12])) for edge in edges] + [
        (None, None, 7),
        (*edges[0], 20),
    ]
