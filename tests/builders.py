"""Builders for small synthetic test tables and files. Unspecified fields get healthy defaults."""

import csv
from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from mastwatch.config import COUNTER_FEEDS, DEFAULTS
from mastwatch.sources.lookups import HOUR_COLUMNS, REGISTER_HEADERS, Lookups

DAY = date(2024, 3, 9)
HEALTHY = ("100", "100", "100")
DEAD = ("0", "0", "0")
NO_THROUGHPUT = (None, "10", "100")
KPI_HEADER = ",".join(["Time", "SITE", *(kpi.header for kpi in DEFAULTS.kpis)])
VENDOR_SPECIFIC_COUNTER = {
    "ericsson": "retries",
    "huawei": "peak_users",
    "nsn": "drops",
}

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DATE = pa.date32()
_LINE_FIELDS = [("run_day", _DATE), ("file_id", pa.int64()), ("line_no", pa.int64())]

SCHEMAS = {
    "kpi_hourly": pa.schema(
        [("kpi_time", _TIME), ("site", _TEXT)]
        + [(name, _TEXT) for name in (*DEFAULTS.kpi_columns, "remark")]
        + [("delivered_at", _TIME), *_LINE_FIELDS]
    ),
    "export_lines": pa.schema(
        [*_LINE_FIELDS, ("file_name", _TEXT), ("line_text", _TEXT)]
    ),
    "site_register": pa.schema(
        [(name, _TEXT) for name in ("site_id", *DEFAULTS.acceptance_dates)]
        + [("run_day", _DATE)]
    ),
    "deactivated_list": pa.schema(
        [("moentityname", _TEXT), ("admin_state", _TEXT), ("run_day", _DATE)]
    ),
    "unsync_matrix": pa.schema(
        [("site_id", _TEXT)]
        + [(name, pa.int32()) for name in (*HOUR_COLUMNS, "daily_summation")]
        + [("run_day", _DATE)]
    ),
    **{
        feed.table: pa.schema(
            [(feed.node_column, _TEXT), ("kpi_time", _TIME)]
            + [
                (c, pa.int64())
                for c in (
                    "volume_kbit",
                    "active_ms",
                    VENDOR_SPECIFIC_COUNTER[feed.vendor],
                )
            ]
        )
        for feed in COUNTER_FEEDS
    },
}

_line_numbers = count(1)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after the start of ``DAY``."""
    return datetime.combine(DAY, time()) + timedelta(hours=hours)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def kpi_row(site, hour, g2=HEALTHY, g3=HEALTHY, g4=HEALTHY, **overrides) -> dict:
    """Build a KPI row delivered an hour after its event time, with the event date as run day."""
    return {
        "site": site,
        "kpi_time": None if hour is None else timestamp_at(hour),
        **dict(zip(DEFAULTS.kpi_columns, (*g2, *g3, *g4))),
        "run_day": timestamp_at(hour or 0).date(),
        "delivered_at": timestamp_at((hour or 0) + 1),
        "file_id": 1,
        "line_no": next(_line_numbers),
        **overrides,
    }


def register_row(site_id, run_day=DAY, **dates) -> dict:
    default_dates = dict.fromkeys(DEFAULTS.acceptance_dates, "2020-01-01")
    return {"site_id": site_id, "run_day": run_day, **default_dates, **dates}


def deactivated_row(name, run_day=DAY) -> dict:
    return {"moentityname": name, "admin_state": "Deactive", "run_day": run_day}


def unsync_row(name, flags: dict, run_day=DAY) -> dict:
    hourly_flags = {
        column: flags.get(hour, 0) for hour, column in enumerate(HOUR_COLUMNS)
    }
    total = sum(flag == 1 for flag in hourly_flags.values())
    return {
        "site_id": name,
        "run_day": run_day,
        "daily_summation": total,
        **hourly_flags,
    }


def counter_row(table: str, node, hour, volume=1000, active=10, own=0) -> dict:
    values = (node, None if hour is None else timestamp_at(hour), volume, active, own)
    return dict(zip(SCHEMAS[table].names, values))


def file_lines(file_id: int, name: str, lines: list[str], run_day=DAY) -> list[dict]:
    metadata = {"file_id": file_id, "run_day": run_day, "file_name": name}
    return [
        {**metadata, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, start=1)
    ]


def export_line(site, hour, g2=HEALTHY, g3=HEALTHY, g4=HEALTHY) -> str:
    """Build a CSV data line in ``KPI_HEADER`` column order."""
    return ",".join(
        quoted(cell) for cell in (str(timestamp_at(hour)), site, *g2, *g3, *g4)
    )


def quoted(cell: str | None) -> str:
    text = cell or ""
    return '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text


def from_arrow(spark, table: pa.Table):
    """Convert an Arrow table to a DataFrame, using TIMESTAMP_NTZ to match the production tables."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def make_df(spark, table: str, rows: list[dict]):
    return from_arrow(spark, pa.Table.from_pylist(rows, SCHEMAS[table]))


def make_lookups(spark, register=(), deactivated=(), unsync=()) -> Lookups:
    return Lookups(
        make_df(spark, "site_register", list(register)),
        make_df(spark, "deactivated_list", list(deactivated)),
        make_df(spark, "unsync_matrix", list(unsync)),
    )


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_warehouse(folder: Path, **tables: list[dict]) -> str:
    """Write every warehouse table as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_file(
    landing: Path, name: str, lines: list[str], run_day=DAY, line_end="\n"
) -> None:
    path = landing / f"{run_day:%Y%m%d}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def write_worked_example(landing: Path, folder: Path) -> list[str]:
    """Write ten rows in two layouts covering every rule and exemption. Return the three lookup paths."""
    first_hour = [
        export_line("T0001X", 0),
        export_line("T0002X", 0, NO_THROUGHPUT),
        export_line("T0003X", 0, ("100", "0", "100")),
        export_line("T0004X", 0, ("100", "10", "0")),
        export_line("T0005X", 0, DEAD),
        export_line("T0009X", 0, ("0", "10", "100")),
    ]
    second_hour = [
        export_line("T0005X", 1, ("40.96", None, None)),
        export_line("T0001X", 1, ("40.97", "0", "0")),
        export_line("T0002X", 1, ("junk", "0", "0")),
        export_line("T0003X", 1, DEAD, g4=("-,123", "100", "100")),
    ]
    extended_rows = csv.reader(
        [f"{KPI_HEADER},Integrity", *(f"{line},100%" for line in second_hour)]
    )
    write_file(landing, "a.csv", ["Hourly report", KPI_HEADER, *first_hour])
    write_file(
        landing,
        "b.csv",
        ["", *(",".join(map(quoted, reversed(row))) for row in extended_rows)],
    )

    dates = ["2020-01-01"] * 5
    register = [[f"T000{n}", "" if n == 3 else dates[0], *dates] for n in range(1, 6)]
    lookup_files = {
        "register.csv": [",".join(row) for row in (REGISTER_HEADERS, *register)],
        "deactivated.csv": ["MOENTITYNAME", "BSC1/T0004A", "BSC1/T0004B"],
        "unsync.csv": [
            "site_id,2024030900,2024030901,DAILY_SUMMATION",
            "T0005,1,0,1",
            "T0002,,0,0",
        ],
    }
    for name, lines in lookup_files.items():
        (folder / name).write_text("\n".join(lines))
    return [str(folder / name) for name in lookup_files]
