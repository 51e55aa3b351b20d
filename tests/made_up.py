"""Small synthetic test tables with deliberately malformed and duplicate rows."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wayfold.plans.trips.inputs import MARKET, ORCHARD, TERMINAL
from wayfold.sources.flight_files import FIELDS, HEADER
from wayfold.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

_COMPOSED = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
_DECOMPOSED = "Cafe\N{COMBINING ACUTE ACCENT}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
_WIDE = "\N{FULLWIDTH TILDE}"
_EMOJI = "\N{BICYCLE}"


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir: Path, **rows: Sequence[dict]) -> str:
    """Write all tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, ())), table_path(str(data_dir), name)
        )
    return str(data_dir)


def corrupt_partition_files(root_dir: Path) -> None:
    """Corrupt the files of all partitioned tables so that any job reading one fails."""
    files = list(root_dir.rglob("part=*/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def format_timestamp(seconds: int, fraction: str = "") -> str:
    """Format the timestamp `seconds` after midnight on a US DST spring-forward date."""
    return f"{datetime(2018, 3, 11) + timedelta(seconds=seconds)}{fraction}"


def make_trip(
    trip_id: int, src, dst, bike="1", start=None, end=None, **columns
) -> dict:
    return {
        "trip_id": trip_id,
        "file_month": "2018-03",
        "start_station_id": src and src[:3],
        "start_station_name": src,
        "end_station_id": dst and dst[:3],
        "end_station_name": dst,
        "bike_id": bike,
        "start_time": start,
        "end_time": end,
        "user_type": "Subscriber",
        **columns,
    }


def random_trips(
    count: int, stations: Sequence, bikes: Sequence, seed: int = 0
) -> list[dict]:
    """Generate trips with coarse times to force ties, plus invalid timestamps and duplicates."""
    rng = random.Random(seed)
    invalid_timestamps = [
        None,
        "2018-02-30 10:00:00",
        "2018-03-11",
        "2018-03-11T08:00:00",
        "3/1/2018 3:15",
    ]
    rows = []
    for index in range(count):
        start_seconds = 300 * rng.randrange(60)
        start = format_timestamp(start_seconds, rng.choice(["", ".1000", ".9000"]))
        end = format_timestamp(start_seconds + 300 * rng.randrange(-1, 9), ".5000")
        rows.append(
            make_trip(
                2**40 + index,
                rng.choice(stations),
                rng.choice(stations),
                rng.choice(bikes),
                start if rng.random() < 0.95 else rng.choice(invalid_timestamps),
                end if rng.random() < 0.8 else rng.choice(invalid_timestamps),
                file_month=rng.choice(["2018-01", "2018-02", "2018-04"]),
                user_type=rng.choice(
                    ["Subscriber", "Subscriber", "subscriber", "Customer", None]
                ),
            )
        )
    exact_duplicates = rng.choices(rows, k=count // 10)
    duplicates_with_new_ids = [
        row | {"trip_id": -i} for i, row in enumerate(rng.choices(rows, k=count // 10))
    ]
    return rows + exact_duplicates + duplicates_with_new_ids


def edge_case_trips() -> list[dict]:
    core_stations = [
        TERMINAL,
        TERMINAL,
        MARKET,
        MARKET + " ",
        "NULL",
        "",
        "Pier (Harbour)",
        None,
    ]
    peripheral_edges = [
        *[(MARKET, _COMPOSED), (MARKET, _DECOMPOSED), (TERMINAL, MARKET)],
        *[(_COMPOSED, ORCHARD), (_DECOMPOSED, ORCHARD), (ORCHARD, 'Depot, "East"')],
        *[("Upper A", "Slope"), ("Upper B", "Slope"), ("Slope", TERMINAL)],
        *[(_WIDE, _EMOJI), (_EMOJI, _WIDE), ("x" * 1500, "x" * 1500)],
        *[
            ("Ring 1", "Ring 2"),
            ("Ring 2", "Ring 3"),
            ("Ring 3", "Ring 1"),
            ("Alone", None),
        ],
    ]
    return [
        *random_trips(200, core_stations, ["7", "7", "07", "8", "9", "12", "", None]),
        *(
            make_trip(trip_id, *edge)
            for trip_id, edge in enumerate(peripheral_edges, start=1)
        ),
        make_trip(100, None, None, file_month="2018-01 resent"),
    ]


def edge_case_trip_lines() -> list[dict]:
    unquoted_header = "start_station_name,end_station_name,bike_id,start_time,end_time"
    lines_by_file = {
        "plain.csv": [
            unquoted_header,
            "Ring 1,Ring 2,1,,",
            "Ring 1,Alone,1,2018-04-01 08:00:00,",
            "Ring 1,Alone,1,2018-04-01 08:00:00,",
            "",
            unquoted_header,
            "New,NULL",
            "Newer,,3,,,surplus,fields",
            ' padded ,"",3',
            '"unclosed,B,1',
            'in"side,B,1',
            '"closed"early,B,1',
        ],
        "quoted.csv": [
            '"bike_id","end_station_name","bike_id","start_station_name","access_method"',
            '"5","Depot, ""East""","6","A first","app"',
            f'"5","{_WIDE}","6","' + '""' * 5000 + '",',
        ],
        "broken header.csv": ['"bike_id,start_station_name', "1,A"],
    }
    rows = [
        {"file_name": name, "line": line}
        for name, lines in lines_by_file.items()
        for line in lines
    ]
    return [row | {"line_id": 3 * index} for index, row in enumerate(rows)][::-1]


def edge_case_path_requests() -> list[dict]:
    requests = [
        *[(TERMINAL, ORCHARD, max_hops) for max_hops in (None, None, 2, 3, 1000)],
        *[(TERMINAL, TERMINAL, max_hops) for max_hops in (0, -1)],
        *[("Upper A", 'Depot, "East"', max_hops) for max_hops in (None, 6)],
        *[
            ("Alone", "Alone", 5),
            ("Unknown", "Unknown", 5),
            (None, MARKET, 5),
            (MARKET, None, 5),
        ],
        (ORCHARD, TERMINAL, 2**31 - 1),
    ]
    return [
        {
            "request_id": request_id,
            "from_station": src,
            "to_station": dst,
            "max_hops": max_hops,
        }
        for request_id, (src, dst, max_hops) in enumerate(requests)
    ]


def make_flight_line(**overrides) -> str:
    """Build a CSV line from a valid flight to ORD, applying the given field overrides."""
    default_line = "2007,1,2,3,905,900,1110,1100,AA,1,N1,125,120,100,10,5,DEN,ORD,800,10,15,0,,0,0,0,0,0,0"
    fields = dict(zip(FIELDS.values(), default_line.split(","))) | overrides
    return ",".join(str(value) for value in fields.values())


def random_flights(
    count: int, year: int, seed: int = 0, airports=("ORD",)
) -> list[str]:
    """Generate flights with more delays in the evening; arrival delay tracks departure delay."""
    rng = random.Random(seed + year)

    def to_hhmm(minutes: int) -> int:
        return minutes % 1440 // 60 * 100 + minutes % 60

    lines = []
    for _ in range(count):
        scheduled_dep = rng.randrange(360, 1320)
        distance = rng.randrange(100, 2000)
        is_delayed = rng.random() < (scheduled_dep - 300) / 1400
        dep_delay = rng.randrange(20, 70) if is_delayed else rng.randrange(-10, 10)
        scheduled_duration = distance // 8 + 40
        actual_duration = scheduled_duration + rng.randrange(-10, 10)
        lines.append(
            make_flight_line(
                year=year,
                month=rng.randint(1, 12),
                day_of_month=rng.randint(1, 28),
                day_of_week=rng.randint(1, 7),
                dep_time=to_hhmm(scheduled_dep + dep_delay),
                crs_dep_time=to_hhmm(scheduled_dep),
                arr_time=to_hhmm(scheduled_dep + dep_delay + actual_duration),
                crs_arr_time=to_hhmm(scheduled_dep + scheduled_duration),
                unique_carrier=rng.choice(["AA", "AA", "BB", "CC", f"Y{year}"]),
                actual_elapsed_time=actual_duration,
                crs_elapsed_time=scheduled_duration,
                air_time=actual_duration - rng.randrange(15, 35),
                arr_delay=dep_delay + actual_duration - scheduled_duration,
                dep_delay=dep_delay,
                origin=f"A{rng.randrange(15)}",
                dest=rng.choice(airports),
                distance=distance,
            )
        )
    return lines


def make_flight_rows(lines_by_year: dict[int, Sequence[str]]) -> list[dict]:
    return [
        dict(
            line_id=year * 10**7 + i,
            file_name=f"{year} ü%.csv",
            file_year=year,
            line=line,
        )
        for year, lines in lines_by_year.items()
        for i, line in enumerate([HEADER, *lines])
    ]


def edge_case_flight_lines() -> list[dict]:
    numeric_edge_cases = [
        "NA",
        "",
        " 5",
        "+5",
        "-0",
        "5.",
        "5.5",
        "1e2",
        "12345678901",
        "٣",
        "7\n",
    ]
    zero_fields = dict.fromkeys(
        ["dep_time", "crs_dep_time", "arr_time", "air_time", "dep_delay"], 0
    )
    edge_case_lines = [
        *[
            HEADER,
            "",
            "2007,1,2",
            make_flight_line(),
            make_flight_line(),
            make_flight_line() * 3,
        ],
        "\N{BYTE ORDER MARK}a\rb",
        ",".join(make_flight_line().split(",")[:22]),
        *(
            make_flight_line(arr_delay=text)
            for text in [*numeric_edge_cases, "15", "15.5", "-0.0", "-1"]
        ),
        *(
            make_flight_line(distance=text, arr_time=text)
            for text in numeric_edge_cases
        ),
        *(
            make_flight_line(dep_time=text)
            for text in ["2400", "1275", "9:05", "-130", "0005"]
        ),
        *(make_flight_line(origin=text) for text in ["", "NA", '"A,B"', _WIDE, _EMOJI]),
        *(make_flight_line(dest=text) for text in ["ord", "ORD ", ""]),
        *(make_flight_line(month=text) for text in ["01", "13", "x"]),
        make_flight_line(month=0, day_of_week=0, distance=0, **zero_fields),
        *[make_flight_line(cancelled=1), make_flight_line(year="07")],
        *(
            make_flight_line(origin=src, dest=dst, crs_dep_time=time, tail_num=tail_num)
            for src, dst, time in [
                ("ORD", "SFO", 1200),
                ("SFO", "DEN", 1200),
                ("SFO", "DEN", 1700),
            ]
            for tail_num in ("N1", "NA")
        ),
    ]
    airports = ("ORD", "ORD", "DEN", "SFO")
    return make_flight_rows(
        {
            2006: edge_case_lines[:5],
            2007: [
                *random_flights(300, 2007, airports=airports),
                *edge_case_lines[:-9],
            ],
            2008: [*edge_case_lines, *random_flights(200, 2008, airports=airports)],
        }
    )


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(
        data_dir,
        trips=edge_case_trips(),
        trip_lines=edge_case_trip_lines(),
        path_requests=edge_case_path_requests(),
        flight_lines=edge_case_flight_lines(),
    )
