"""A small synthetic warehouse made up mostly of edge cases and malformed data."""

import random
from datetime import timedelta
from pathlib import Path

from mastwatch.config import COUNTER_FEEDS, DEFAULTS
from mastwatch.functions.cells import MISSING_TOKENS
from tests.builders import (
    DEAD,
    KPI_HEADER,
    timestamp_at,
    counter_row,
    day,
    deactivated_row,
    export_line,
    file_lines,
    kpi_row,
    quoted,
    register_row,
    unsync_row,
    write_warehouse,
)

DAY_OFFSETS = (0, 1, 2, 4)
SITE_IDS = ["T0001", "T0002", "T0003", "T0004", "K0001", "K0002", "B1234"]
SITE_NAMES = [f"{site_id}X" for site_id in SITE_IDS[:6]] + [
    "T0001B",
    "AB12345",
    "K0002\U0001f4e1",
    "K0002～",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "NA",
    "t0001x",
    " T0002X ",
    "no id",
    'say "T0003", twice',
    "T0009X",
    "T٠٠٠١",
]
EDGE_CASE_VALUES = [
    *MISSING_TOKENS,
    *[None, "0"] * 8,
    *(
        "-0",
        "0.00",
        "-3",
        "0.01",
        "8",
        "40.96",
        "40.96000000000001",
        "40.959999",
        "128",
        "101",
    ),
    *(
        "1,234.5",
        "1,000",
        "1000.0",
        ",",
        "1,2e,3",
        ".5",
        "73.",
        "+64",
        "1.2E+02",
        " 57.5 ",
        "007",
    ),
    *("inf", "-Infinity", "+INF", "1e-999"),
    *("1d", "7f", "0x1p3", "1_000", "NAN", " N/A", "\t5", "."),
    *("1.2.3", "١٢٣", "-", " ", "1e", "-,123", "- 1"),
]
REMARKS = [
    None,
    "",
    "NA",
    '""',
    '"',
    "a,b",
    "line\nbreak",
    "cr\r\nlf\r",
    "back\\slash\\",
    " é ",
]


def write_edge_case_warehouse(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_warehouse(
        folder,
        kpi_hourly=_generate_kpi_rows(rng),
        export_lines=_generate_export_lines(rng),
        **_generate_lookup_tables(rng),
        **{
            feed.table: _generate_counter_rows(rng, feed.table)
            for feed in COUNTER_FEEDS
        },
    )


def _hour_offsets() -> list[int]:
    return [24 * offset + hour for offset in DAY_OFFSETS for hour in range(24)]


def _random_reading(rng: random.Random) -> tuple:
    if rng.random() < 0.1:
        return DEAD
    payload = rng.choices(["1,200", f"{rng.gauss(900, 50):.2f}", "90000"], [8, 20, 1])[
        0
    ]
    baseline = (f"{rng.uniform(50, 300):.3f}", payload, rng.choice(["100", "99.5"]))
    return tuple(
        rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.2 else cell
        for cell in baseline
    )


def _generate_kpi_rows(rng: random.Random) -> list[dict]:
    outages = [(start, rng.sample(SITE_NAMES, 5)) for start in range(2, 70, 9)]
    outage_site_hours = {
        (name, start + i)
        for start, names in outages
        for name in names
        for i in range(3)
    }
    rows = [kpi_row("T0001X", 24 * 3, g4=("-,1", "1", "1"), run_day=day(-2))]
    for hour in _hour_offsets():
        for name in [*SITE_NAMES, rng.choice(EDGE_CASE_NAMES)]:
            if (name, hour) in outage_site_hours:
                rows.append(kpi_row(name, hour, DEAD, DEAD, (None, None, None)))
                continue
            for _ in range(
                0 if hour == 33 else rng.choices([0, 1, 2, 4], [3, 20, 3, 1])[0]
            ):
                event_hour = rng.choices(
                    [hour, hour + 0.5, hour + 1 / 3.6e9, None], [40, 1, 1, 1]
                )[0]
                delay = timedelta(
                    hours=rng.choice([-1, 1, 2, 24, 30]), seconds=rng.choice([0, 0.5])
                )
                row = kpi_row(
                    name,
                    event_hour,
                    *(_random_reading(rng) for _ in range(3)),
                    remark=rng.choice(REMARKS),
                    file_id=rng.randint(1, 3),
                    delivered_at=timestamp_at(hour) + delay,
                    run_day=day(
                        rng.choice(DAY_OFFSETS) if rng.random() < 0.05 else hour // 24
                    ),
                )
                rows += [row] * rng.choices([1, 2], [12, 1])[0]
    rng.shuffle(rows)
    return rows


def _generate_lookup_tables(rng: random.Random) -> dict[str, list[dict]]:
    valid_dates = ["2020-01-01", "2099-01-01", "2099-01-01"]
    dates = [*[None] * 4, *valid_dates, "2099-02-30", "2099-1-1", "", "pending"]
    register, deactivated, unsync = [], [], []
    for run_day in map(day, (*DAY_OFFSETS, 5)):
        for site_id in [*SITE_IDS, "T0008", "t0001", "T0002 ", "T0003\n", None]:
            for _ in range(rng.choices([0, 1, 2, 3], [1, 7, 2, 1])[0]):
                band_dates = {
                    band: rng.choice(dates) for band in DEFAULTS.acceptance_dates
                }
                register.append(register_row(site_id, run_day, **band_dates))
        names = ["BSC1/T0004A", "BSC1/T0004B", "K0001_T0001", "BSC2", "", None, "Z0001"]
        deactivated += [
            deactivated_row(name, run_day) for name in rng.choices(names, k=5)
        ]
        for name in rng.choices([*SITE_NAMES, None, "none", "Z0002A"], k=9):
            flags = {hour: rng.choice([0, 0, 1, 1, 1, 2, None]) for hour in range(24)}
            row = unsync_row(name, flags, run_day)
            row["daily_summation"] = rng.choice(
                [row["daily_summation"]] * 4 + [None, 99]
            )
            unsync.append(row)
    return {
        "site_register": register,
        "deactivated_list": deactivated,
        "unsync_matrix": unsync,
    }


def _generate_counter_rows(rng: random.Random, table: str) -> list[dict]:
    nodes = ["T0001L", "T0001M", "T0002", "K0001L_x", "K0002L", "no id", None]
    rows = [counter_row(table, "T0003L", rng.choice([-900, -50, 7]))]
    for node in nodes:
        for hour in rng.choices([*_hour_offsets(), None, 3.5], k=50):
            volume = rng.choice([None, -5, 0, 2**62, *rng.sample(range(1000, 3000), 8)])
            active = rng.choice([None, 0, *rng.sample(range(9000, 11000), 8)])
            row = counter_row(table, node, hour, volume, active, rng.choice([None, 1]))
            rows += [row] * rng.choices([1, 3], [9, 1])[0]
    return rows


def _maybe_corrupt_line(rng: random.Random, cells: list) -> str:
    line = ",".join(quoted(cell) for cell in cells)
    truncated = line[: rng.randrange(len(line) + 1)]
    variants = [
        line,
        truncated,
        f"{line},",
        f'"{line}',
        f'"a"b,{line}',
        f'{line}"x""',
        "",
        " ",
    ]
    return rng.choices(variants, [24, 2, 1, 1, 1, 1, 1, 1])[0]


def _file(
    rng: random.Random, columns: list[str], num_rows: int, banner: list[str]
) -> list[str]:
    timestamps = [str(timestamp_at(hour)) for hour in range(24, 48)] + [
        None,
        "N/A",
        "2024-03-10 02:30:00",
    ]
    timestamps += [
        "2024-02-30 00:00:00",
        "2024-03-09 24:00:00",
        "2024-3-9 1:00:00",
        "2024-03-09T01:00:00",
    ]

    def random_cell(column: str) -> str | None:
        if column == "Time":
            return rng.choice(timestamps)
        if column in ("SITE", "site_id", *(feed.node_header for feed in COUNTER_FEEDS)):
            return rng.choice(SITE_NAMES * 2 + EDGE_CASE_NAMES)
        return rng.choice(
            [*EDGE_CASE_VALUES, *["1", "250"] * 20, 'in"side', "2147483648", "1.0"]
        )

    header = ",".join(map(quoted, columns))
    body = [
        _maybe_corrupt_line(rng, [random_cell(column) for column in columns])
        for _ in range(num_rows)
    ]
    return [*banner, header, *body[: num_rows // 2], header, *body[num_rows // 2 :]]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    columns = KPI_HEADER.split(",")
    shuffled_columns = rng.sample(
        [*columns[:8], "Remark", "Extra, one", "SITE", ""], 12
    )
    base_lines = _file(rng, columns, 120, ["Time,SITE"])
    hour_labels = [
        "2024031000",
        "202403100130",
        "2024031002",
        "2024031024",
        "2024031000",
        "total",
    ]
    files = [
        (1, "plain.csv", base_lines),
        (1, "shuffled (1) 50%+.csv", _file(rng, shuffled_columns, 80, [""])),
        (0, "copy.csv", ["﻿another banner", "Time,SITE,x", "", *base_lines[2:], ""]),
        (0, "reversed.csv", base_lines[:2] + base_lines[:1:-1]),
        (
            0,
            "reversed.csv",
            ["same name, other file", KPI_HEADER, export_line("T0001X", 1, DEAD)],
        ),
        (0, "twice.csv", [KPI_HEADER, KPI_HEADER, export_line("T0001X", 1)]),
        (0, "_no banner.csv", _file(rng, columns, 6, [])),
        (0, "open quote.csv", ["banner", 'Time,SITE,"x', export_line("T0001X", 1)]),
        (-1, "header only.csv", ["banner", KPI_HEADER]),
        (-3, "banner only.csv", [""]),
        (2, "plain.csv.tmp", base_lines[:5]),
        (2, "old/plain.csv", base_lines[:5]),
        (2, "folder.csv/plain.csv", base_lines[:5]),
        (
            1,
            "counters/a.csv",
            _file(rng, ["x", "Huawei_BTS", "Time", "x", "y z"], 40, ["b"]),
        ),
        (
            1,
            "counters/deep/b.csv",
            _file(rng, ["Time", "NSN_FDD_LNBTS", "drops"], 20, ["b"]),
        ),
        (
            1,
            "counters/two nodes.csv",
            _file(rng, ["Time", "NSN_BTS", "Huawei_BTS"], 4, ["b"]),
        ),
        (
            1,
            "unsync/a.csv",
            _file(rng, ["site_id", *hour_labels, "DAILY_SUMMATION"], 40, []),
        ),
        (1, "unsync/b.csv", _file(rng, [*hour_labels[:2], "site_id"], 10, [])),
        (1, "unsync/no id.csv", _file(rng, hour_labels, 4, [])),
    ]
    numbered_files = enumerate(files, start=100)
    return [
        row
        for n, (d, name, lines) in numbered_files
        for row in file_lines(n, name, lines, day(d))
    ]
