"""Test ingestion of on-disk files from dated folders. The malformed lines are synthetic."""

import csv
from pathlib import Path

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from mastwatch import InputError, Settings
from mastwatch.config import DEFAULTS
from mastwatch.operators.findings import find_findings
from mastwatch.operators.scope import site_scope
from mastwatch.plans.cleaned_csv import export_cleaned_csv, write_csv
from mastwatch.plans.ingest import (
    ingest_counter_exports,
    ingest_kpi_exports,
    ingest_unsync_sheets,
)
from mastwatch.sources.deliveries import (
    KPI_EXPORT,
    UNSYNC_SHEET,
    delivery_from_lines,
    read_delivery,
)
from mastwatch.sources.exports import (
    kpi_records,
    parse_kpi_exports,
    parse_unsync_sheets,
)
from mastwatch.sources.lookups import REGISTER_HEADERS, load_lookups
from mastwatch.sources.store import scratch_store
from tests.builders import (
    DEAD,
    KPI_HEADER,
    timestamp_at,
    day,
    export_line,
    file_lines,
    make_df,
    kpi_row,
    register_row,
    write_file,
)
from tests.comparison import collect_sorted_rows


def test_preserves_line_numbers_and_headers_across_file_splits(
    spark, landing, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    set_conf("spark.sql.files.openCostInBytes", 0)
    sites = [f"T{number:04d}" for number in range(3, 120)]
    lines = [export_line(site, 0) for site in sites]
    write_file(landing, "long banner.csv", ["SITE " * 400, KPI_HEADER, *lines])
    write_file(
        landing,
        "reordered.csv",
        ["", "SITE,Time", *(f"{site},{timestamp_at(0)}" for site in sites)],
    )

    delivery = read_delivery(spark, str(landing), KPI_EXPORT)
    assert delivery.parts.count() > 10
    expected = [
        (f, int(s[1:]), s) for f in ("long banner.csv", "reordered.csv") for s in sites
    ]
    records = kpi_records(parse_kpi_exports(delivery))
    assert collect_sorted_rows(records, "file_name", "line_no", "site") == expected


def test_matches_columns_by_name_and_preserves_unknown_columns(spark, landing, store):
    header = 'Integrity,SITE,"3G Cell_Avail_Sys_IR(%)",SITE,Time'
    lines = [
        "﻿banner",
        header,
        f'50%, T0001X ,"1,000",ignored,{timestamp_at(2)}',
        "N/A,T0002\rX",
    ]
    write_file(landing, "a.csv", lines, line_end="\r\n")
    stored = ingest_kpi_exports(spark, str(landing), store.path).orderBy("line_no")
    columns = [
        "site",
        "kpi_time",
        "cell_avail_sys_ir_3g",
        "cell_avail_sys_ir_4g",
        "other_fields",
    ]
    assert [tuple(row) for row in stored.select(*columns).collect()] == [
        (" T0001X ", timestamp_at(2), "1,000", None, {"Integrity": "50%"}),
        ("T0002\rX", None, None, None, {"Integrity": None}),
    ]


def test_quarantines_invalid_lines_without_affecting_adjacent_lines(
    spark, landing, store
):
    valid_line = export_line("T0001X", 0)
    rejected = {
        '"never closed,' + valid_line: "bad_quotes",
        valid_line + ",one more": "too_many_fields",
        KPI_HEADER: "bad_time",
        export_line("T0001X", 0, g4=("-,123", "1", "1")): "malformed",
    }
    lines = [
        line for invalid_line in rejected for line in (invalid_line, "", valid_line)
    ]
    write_file(landing, "a.csv", ["banner", KPI_HEADER, *lines])
    write_file(landing, "no banner.csv", [KPI_HEADER, valid_line, "lost"])
    assert ingest_kpi_exports(spark, str(landing), store.path).count() == len(rejected)
    quarantine = dict(
        collect_sorted_rows(store.read("kpi_quarantine"), "line_text", "reason")
    )
    assert quarantine == rejected | {"lost": "no_header"}


@pytest.mark.parametrize("visible", [[], ["a.csv"]])
def test_files_skipped_by_spark_are_quarantined_by_name(spark, landing, store, visible):
    for name in ("_b.csv", ".c.csv", "_notes.txt", *visible):
        write_file(landing, name, ["", KPI_HEADER, export_line("T0001X", 0)])
    write_file(landing, "empty.csv", [], day(1))
    original_conf = spark.conf.getAll
    assert ingest_kpi_exports(spark, str(landing), store.path).count() == len(visible)
    assert collect_sorted_rows(
        store.read("kpi_quarantine"), "run_day", "file_name", "reason"
    ) == [
        (day(0), ".c.csv", "hidden_name"),
        (day(0), "_b.csv", "hidden_name"),
        (day(1), "empty.csv", "empty_file"),
    ]
    assert spark.conf.getAll == original_conf


def test_quarantines_file_in_hidden_subfolder(spark, landing, store):
    write_file(landing, "counters/_late/a.csv", ["", "Time,NSN_BTS"])
    ingest_counter_exports(spark, str(landing), store.path)
    assert collect_sorted_rows(store.read("counters_quarantine"), "file_name") == [
        ("counters/_late/a.csv",)
    ]


def test_colon_in_file_name_raises_error_with_path(spark, landing, store):
    write_file(landing, "a 10:00.csv", ["", KPI_HEADER])
    with pytest.raises(InputError, match="20240309/a 10:00.csv"):
        ingest_kpi_exports(spark, str(landing), store.path)


def test_raises_when_file_splits_change_between_scans(spark, landing, set_conf):
    write_file(landing, "a.csv", ["", KPI_HEADER, *[export_line("T0001X", 0)] * 100])
    delivery = read_delivery(spark, str(landing), KPI_EXPORT)
    set_conf("spark.sql.files.maxPartitionBytes", 700)
    with pytest.raises(Exception, match="changed while being read"):
        kpi_records(parse_kpi_exports(delivery)).filter(
            "run_day = '2024-03-09'"
        ).count()


def test_file_and_table_readers_strip_byte_order_mark(spark, landing):
    lines = ["\ufeffsite_id,2024030900", "T0001,1"]
    write_file(landing, "unsync/a.csv", lines)
    lines_df = make_df(spark, "export_lines", file_lines(1, "unsync/a.csv", lines))
    file_delivery = read_delivery(spark, str(landing), UNSYNC_SHEET)
    for delivery in (file_delivery, delivery_from_lines(lines_df, UNSYNC_SHEET)):
        assert collect_sorted_rows(
            parse_unsync_sheets(delivery), "site_name", "reason"
        ) == [("T0001", None)]


def test_csv_and_dataframe_registers_produce_same_scope(spark, tmp_path):
    dates = ["N/A", "", " ", None, 'two\nlines, "quoted"']
    rows = [register_row(f"T000{n}", soac_date_2g=date) for n, date in enumerate(dates)]
    register = make_df(spark, "site_register", rows)
    write_csv(register, f"{tmp_path}/register")
    for source in (register, f"{tmp_path}/register"):
        scope = collect_sorted_rows(
            site_scope(load_lookups(spark, source)), "site_id", "in_scope_2g"
        )
        assert scope == [(f"T000{n}", date is not None) for n, date in enumerate(dates)]


def test_register_csv_allows_multiline_fields_but_rejects_truncated_rows(
    spark, tmp_path
):
    csv_path = tmp_path / "register.csv"
    header = ",".join(["Note", *REGISTER_HEADERS])
    csv_path.write_bytes(f'\ufeff{header}\r\n"two\nlines",T0001,N/A,,,,,\r\n'.encode())
    scope = site_scope(load_lookups(spark, str(csv_path), run_day=day(0)))
    assert collect_sorted_rows(scope, "site_id", "in_scope_2g", "in_scope_4g") == [
        ("T0001", True, False)
    ]
    csv_path.write_text(f"{header}\ncut,T0001\n")
    with pytest.raises(Exception, match="MALFORMED"):
        site_scope(load_lookups(spark, str(csv_path), run_day=day(0))).collect()


def test_ingest_is_idempotent_and_preserves_other_days(spark, landing, store):
    for offset in (0, 1):
        write_file(
            landing, "a.csv", ["", KPI_HEADER, export_line("T0001X", 0)], day(offset)
        )
    initial_rows = collect_sorted_rows(
        ingest_kpi_exports(spark, str(landing), store.path), "run_day", "file_id"
    )
    reloaded_df = ingest_kpi_exports(spark, str(landing), store.path, days=[day(1)])
    assert (
        len(initial_rows) == 2
        and collect_sorted_rows(reloaded_df, "run_day", "file_id") == initial_rows
    )


@pytest.mark.parametrize(
    "stray", ["a.csv.tmp", "old/a.csv", "folder.csv/a.csv", "counters/a.csv"]
)
def test_unrelated_files_are_not_treated_as_kpi_exports(spark, landing, store, stray):
    write_file(landing, stray, ["", KPI_HEADER, export_line("T0001X", 0)])
    with pytest.raises(InputError, match="there is no KPI export"):
        ingest_kpi_exports(spark, str(landing), store.path)


def test_day_without_counters_or_sheets_loads_empty_tables(spark, landing, store):
    write_file(landing, "counters/notes.txt", ["not an export"])
    for ingest in (ingest_counter_exports, ingest_unsync_sheets):
        assert (
            collect_sorted_rows(
                ingest(spark, str(landing), store.path), "file_name", "kpi_time"
            )
            == []
        )


def test_ingest_uses_custom_time_format(spark, landing, store):
    write_file(
        landing,
        "a.csv",
        ["", "Time,SITE", "09/03/2024 05:00,T0001", f"{timestamp_at(6)},T0002"],
    )
    custom_settings = Settings(time_format="dd/MM/yyyy HH:mm")
    stored = ingest_kpi_exports(spark, str(landing), store.path, custom_settings)
    assert collect_sorted_rows(stored, "kpi_time") == [(timestamp_at(5),)]
    assert collect_sorted_rows(store.read("kpi_quarantine"), "line_no", "reason") == [
        (4, "bad_time")
    ]


def test_infers_vendor_from_node_header(spark, landing, store):
    lines = [
        "banner",
        "bits,NSN_BTS,Time,new",
        f'"1,200",T0001A,{timestamp_at(0)},err',
        "1,T0001A,noon,1",
    ]
    write_file(landing, "counters/deep/ericsson_4g.csv", lines)
    stored = ingest_counter_exports(spark, str(landing), store.path)
    assert collect_sorted_rows(
        stored, "vendor", "tech", "node", "counter_name", "counter_value"
    ) == [
        ("nsn", 2, "T0001A", "bits", 1200),
        ("nsn", 2, "T0001A", "new", None),
    ]
    assert all("tech=2/vendor=nsn" in path for path in stored.inputFiles())
    assert collect_sorted_rows(store.read("counters_quarantine"), "reason") == [
        ("bad_time",)
    ]


def test_ingested_unsync_flags_exclude_findings(spark, landing, store):
    sheet = [
        "site_id,2024030900,202403090130,2024030924,DAILY_SUMMATION",
        "T0001A,0.5,1.0,1,2",
        '"cut',
    ]
    write_file(landing, "unsync/sheet.csv", sheet)
    flags = ingest_unsync_sheets(spark, str(landing), store.path)
    assert collect_sorted_rows(flags, "kpi_time", "unsync_flag") == [
        (None, 1),
        (timestamp_at(0), None),
        (timestamp_at(1), 1),
    ]
    assert collect_sorted_rows(store.read("unsync_flags_quarantine"), "reason") == [
        ("bad_quotes",)
    ]

    kpi = make_df(
        spark, "kpi_hourly", [kpi_row("T0001X", hour, DEAD) for hour in (0, 1)]
    )
    lookups = load_lookups(
        spark, make_df(spark, "site_register", [register_row("T0001")]), None, flags
    )
    assert collect_sorted_rows(find_findings(kpi, lookups), "kpi_time") == [
        (timestamp_at(0),)
    ]


def test_cleaned_csv_is_standard_csv_and_overwritten_on_rerun(spark, store):
    for site in ("earlier", 'later, "quoted"'):
        export_cleaned_csv(
            make_df(spark, "kpi_hourly", [kpi_row(site, 0, ("NA", "1,000", " "))]),
            store.path,
        )
    files = Path(store.path, "cleaned_csv").rglob("*.csv")
    (row,) = (
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    )
    assert [row[name] for name in ("site", *DEFAULTS.kpi_columns[:3])] == [
        site,
        "",
        "1,000",
        " ",
    ]


@settings(max_examples=5, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.text('a,"\\\r\n\t\0 #é﻿\U0001f4e1', max_size=6), min_size=200, max_size=200
    )
)
def test_cleaned_csv_round_trip_preserves_values(spark, texts):
    texts += ["x" * 100_000]
    kpi = make_df(
        spark, "kpi_hourly", [kpi_row(text, 1 / 3.6e9, remark=text) for text in texts]
    )
    actual = export_cleaned_csv(kpi, scratch_store(spark, "csv").path)
    expected = kpi.replace("", None)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
