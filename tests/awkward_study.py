"""A small synthetic study dominated by edge cases. All names and corrupted text are invented for tests.

Values are drawn from short lists to produce key collisions, tied and midnight timestamps, and gaps exactly at thresholds.
"""

import csv
import io
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from tests.support import FORM_FIELDS

START = datetime(2018, 9, 29, tzinfo=UTC)
MISSION_IDS = range(1, 61)

_DATES = [
    *(f"{START + timedelta(days=day):%Y-%m-%d}" for day in (0, 0, 0, 1, 1, 2, 4, 12)),
    "2019-09-29",
]
_INVALID_DATES = [None, "2018-02-30", "2018-9-29", " 2018-09-29", ""]
_FORM_IDS = [
    "0001",
    "0001",
    "0002",
    "0002",
    "0003",
    "1",
    "0012",
    "R-1/L-2",
    "1 & 1",
    "LBC",
    "12,",
    "10001",
    "１２",
    "",
    None,
]
_DEVICE_NAMES = [
    "DOT-0001",
    "DOT-0001",
    "DOT-0002",
    "dot_0002",
    "DOT 3",
    "Dot0003",
    "R-1/L-2",
    "LBC",
    "0013",
    "7 & 7",
    None,
]
_CAMPAIGNS = [
    *["TRIAL-Peru", "TRIAL-India"] * 4,
    "TRIAL-Guatemala",
    "Peru Dry Run",
    "trial-peru",
    None,
]
_CREATORS = ["crew.peru.a", "india.desk", "crew.Peru.b", None]
_TEMPERATURES = [
    "20",
    "20",
    "20.25",
    "0.5",
    "-0",
    "39.75",
    "40",
    "45",
    "50",
    "50.25",
    "80",
    "120",
    "120.25",
    "2047.75",
]
_EDGE_CASE_VALUES = [
    None,
    "",
    "NA",
    "NaN",
    "Inf",
    "23,5",
    "1e999",
    "0x1p3",
    "12d",
    " 2e1 ",
    "+.5",
    "-270",
]
_INVALID_TIMESTAMPS = [
    None,
    "NA",
    "2018-09-29T05:",
    "2018-02-30T00:00:00Z",
    "2018-09-29T24:00:00Z",
    "2018-09-29T01:00:00+19:00",
]
_SAMPLING_INTERVALS = [
    timedelta(minutes=minutes) for minutes in (0, 1, 5, 5, 5, 10, 10, 15, 30, 30)
]
_CLOCK_JUMPS = [
    timedelta(minutes=30, microseconds=1),
    timedelta(hours=7),
    timedelta(days=1),
    timedelta(hours=-2),
]
_FORM_PATHS = [
    *(
        f"forms/{site}_H40_{export_date}.csv"
        for site in ("PERU", "India")
        for export_date in ("20190101", "2019-02-01", "20190230")
    ),
    "forms/b/PERU_H40_20190101.CSV",
    "forms/no site.csv",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    missions = [
        (
            mission,
            rng.choice(_CAMPAIGNS),
            rng.choice(_DEVICE_NAMES),
            f"run {mission}",
            rng.choice(_CREATORS),
        )
        for mission in MISSION_IDS[:-2]
    ]
    raw_readings = _generate_raw_readings(rng)
    return {
        "missions": missions,
        "raw_readings": raw_readings,
        "device_events": [
            event
            for _ in range(500)
            for event in [_generate_event(rng)] * rng.choice((1, 1, 1, 2))
        ],
        "form_records": [
            (path, row_no, *_record(rng))
            for path in _FORM_PATHS
            for row_no in range(1, 13)
        ],
        "form_files": _generate_form_files(rng),
        "logger_files": _generate_logger_files(rng, missions, raw_readings),
        "id_corrections": [
            (2, "peru", "LBC", START.date(), "0002"),
            (1, "peru", "LBC", START.date(), "0003"),
            (3, "peru", "0003", START.date(), "0001"),
            (4, "rwanda", "LBC", START.date(), "0009"),
        ],
        "site_clocks": [("india", 330), ("rwanda", 120)],
    }


def _generate_raw_readings(rng: Random) -> list[tuple]:
    traces = {
        mission: _generate_trace(rng, 1500 if mission == 2 else rng.choice((1, 30, 70)))
        for mission in MISSION_IDS[1:]
    }
    traces |= {
        4: traces[2][:60],
        5: traces[2][:60],
        6: traces[2][40:80],
        7: traces[2][100:119],
        8: [(None, "20")] * 3,
    }
    rows = []
    for mission, trace in traces.items():
        line_no = 0
        for ts_text, value_text in trace:
            # Large gaps in line numbers spread even a short mission over several line blocks.
            line_no += rng.choice((*[1] * 12, 20_000))
            rows.append(
                (
                    mission,
                    line_no,
                    ts_text,
                    value_text,
                    START + timedelta(days=rng.choice((1, 2, 40))),
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_trace(rng: Random, length: int) -> list[tuple]:
    ts = START + timedelta(hours=rng.choice((-30, 0, 5, 18, 23, 24, 41)))
    value = "20"
    lines = []
    change_probability = rng.choice((0.05, 0.3, 0.8))
    for _ in range(length):
        if rng.random() < change_probability:
            value = rng.choice(_TEMPERATURES)
        ts_text = (
            rng.choice(_INVALID_TIMESTAMPS)
            if rng.random() < 0.05
            else _format_timestamp(rng, ts)
        )
        lines.append(
            (ts_text, rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.06 else value)
        )
        ts += rng.choice(_CLOCK_JUMPS if rng.random() < 0.06 else _SAMPLING_INTERVALS)
    return lines


def _format_timestamp(rng: Random, ts: datetime) -> str:
    naive_ts = ts.replace(tzinfo=None)
    offset = timezone(timedelta(minutes=rng.choice((330, -360))))
    return rng.choice(
        (
            f"{naive_ts.isoformat()}Z",
            f" {naive_ts.isoformat(' ')} ",
            ts.astimezone(offset).isoformat(),
        )
    )


def _generate_event(rng: Random) -> tuple:
    start = START + timedelta(
        minutes=30 * rng.randrange(110), seconds=rng.choice((0, 0, 0, 30))
    )
    stop = start + timedelta(
        minutes=rng.choice((-45, 0, 0.25, *[30, 60, 90] * 6, 360, 3000))
    )
    mission = rng.choice((*MISSION_IDS, *[2] * 10, 999, None))
    kind = rng.choice((*["cooking"] * 10, "Cooking", "embers", None))
    return mission, kind, *(None if rng.random() < 0.02 else ts for ts in (start, stop))


def _record(rng: Random) -> tuple:
    def generate_value(field: str) -> str | None:
        if field.startswith("h40_date"):
            return rng.choice(_DATES if rng.random() < 0.93 else _INVALID_DATES)
        if "date" in field:
            return (
                rng.choice((*_DATES, *_INVALID_DATES)) if rng.random() < 0.35 else None
            )
        if "time" in field:
            return rng.choice(("09:00", *[None] * 9))
        if "stove" in field:
            return rng.choice(("gas", "gas", "biogas", "Gas", "open fire", None))
        return rng.choice(
            _FORM_IDS
            if field.startswith(("h40_dot1", "h40_dot2"))
            else ("1", 'a "b",\nc', "", None)
        )

    household = rng.choice((*"ABCDEFGH", "a", "É", None))
    return (
        household,
        rng.choice(("baseline", "followup", None)),
        *map(generate_value, FORM_FIELDS),
    )


def _generate_form_files(rng: Random) -> list[tuple]:
    header = [
        "HHID",
        "study_event",
        *FORM_FIELDS,
        "New.Field `x`",
        "irc",
        "",
        "H40_DOT1",
    ]
    paths = [
        *_FORM_PATHS[:3],
        "inbox/RWANDA_H40_20190301.csv",
        "inbox/[1] India {a}+100%_2019_03_01.csv",
        "loose.csv",
    ]
    files = [
        (
            path,
            _render_csv(
                rng, header, [(*_record(rng), "7", "x", "y", "z") for _ in range(14)]
            ),
        )
        for path in paths
    ]
    return [
        *files,
        ("inbox/empty.csv", ""),
        ("inbox/bare.csv", "\N{BYTE ORDER MARK}hhid\r\n"),
        ("inbox/blank.csv", "hhid,a\n,NA\n"),
    ]


def _generate_logger_files(
    rng: Random, missions: list[tuple], raw_readings: list[tuple]
) -> list[tuple]:
    files = [("lost/notes.txt", "no catalog here")]
    for folder in ("", "drop 1/", "drop 1/inner/", "site=2/"):
        sampled = rng.sample(missions[1:14], 7)
        catalog_rows = [
            *sampled,
            (sampled[0][0], *missions[20][1:]),
            ("12a", *missions[0][1:]),
            (None, *missions[0][1:]),
        ]
        files.append(
            (
                f"{folder}missions.csv",
                _render_csv(
                    rng,
                    ["id", "campaign", "dot_name", "name", "creator_username"],
                    catalog_rows,
                ),
            )
        )
        events = [
            (
                mission,
                kind,
                *(
                    ts and rng.choice((*[_format_timestamp(rng, ts)] * 5, "soon"))
                    for ts in bounds
                ),
            )
            for mission, kind, *bounds in (_generate_event(rng) for _ in range(25))
        ]
        files.append(
            (
                f"{folder}events.csv",
                _render_csv(
                    rng, ["mission", "event_kind", "start_time", "stop_time"], events
                ),
            )
        )
        files += [
            (f"{folder}{sampled[1][0]}.csv", "timestamp,value\n"),
            (f"{folder}{sampled[2][0]}.csv", ""),
        ]
        for mission, *_ in [*sampled[3:], (777,)]:
            existing = [row[2:4] for row in raw_readings if row[0] == mission][:20]
            lines = [
                *((ts, rng.choice((value, "33"))) for ts, value in existing),
                *_generate_trace(rng, 10),
            ]
            files.append(
                (
                    f"{folder}{mission}.csv",
                    _render_csv(rng, ["Timestamp", "value"], lines),
                )
            )
    return files


def _render_csv(rng: Random, header: list[str], records: list[tuple]) -> str:
    column_order = rng.sample(
        range(len(header)), len(header) - (3 if len(header) > 9 else 0)
    )
    buffer = io.StringIO()
    newline = rng.choice(("\n", "\r\n"))
    writer = csv.writer(
        buffer,
        lineterminator=newline,
        quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
    )
    writer.writerow(header[index] for index in column_order)
    for record in records:
        cells = [
            rng.choice(("", "NA")) if record[index] is None else f"{record[index]} "
            for index in column_order
        ]
        writer.writerow(rng.choice((*[cells] * 10, cells[:-1], [*cells, "surplus"])))
        buffer.write(newline if rng.random() < 0.1 else "")
    return rng.choice(("", "\N{BYTE ORDER MARK}")) + buffer.getvalue().removesuffix(
        rng.choice(("", newline))
    )
