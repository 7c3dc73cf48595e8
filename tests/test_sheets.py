"""Tests for exporting the report as CSV sheets, parsed as a spreadsheet application would."""

import csv
from pathlib import Path

import pytest

from mastwatch import InputError
from mastwatch.plans import sheets
from mastwatch.plans.report import run_quality_report
from mastwatch.plans.sheets import export_sheets, extra_cells, read_sheets, sheet_index
from tests.builders import (
    DAY,
    DEAD,
    KPI_HEADER,
    export_line,
    make_lookups,
    register_row,
    write_file,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    landing = tmp_path_factory.mktemp("landing")
    wide_lines = [
        f'{export_line(f"T000{n}", 0, DEAD)},mine," a,""b"" ",lost,NA' for n in (3, 1)
    ]
    write_file(landing, "a.csv", ["", f"{KPI_HEADER},Rule,note,,Note", *wide_lines])
    write_file(
        landing,
        "b.csv",
        ["", f"{KPI_HEADER},Remark", export_line("T0002", 0, DEAD) + ",é"],
    )
    write_file(landing, "no lines.csv", ["", "Time,SITE,export:x"])
    lookups = make_lookups(spark, [register_row(f"T000{n}") for n in (1, 2, 3)])
    return run_quality_report(
        spark, str(landing), lookups, str(tmp_path_factory.mktemp("report"))
    )


def open_sheets(output_dir: Path) -> dict[str, list[list[str]]]:
    files = sorted((output_dir / "sheets" / str(DAY)).glob("*.csv"))
    return {
        file.stem: list(csv.reader(file.read_text().splitlines())) for file in files
    }


def test_exports_one_sorted_file_per_sheet_with_extra_fields_as_columns(
    spark, report, tmp_path
):
    export_sheets(report, str(tmp_path))
    rows_by_sheet = open_sheets(tmp_path)
    assert [len(rows) - 1 for rows in rows_by_sheet.values()] == [
        17,
        1,
        0,
        0,
        0,
        3,
        3,
    ] + [0] * 10

    header, *rows = rows_by_sheet["06 All 2g KPIs issues"]
    assert rows_by_sheet["13 Throughput 4g issues"] == [header]
    assert header[-5:] == ["Note", "Remark", "export:Rule", "export:export:x", "note"]
    assert [
        (row[header.index("site")], row[header.index("rule")], *row[-5:])
        for row in rows
    ] == [
        ("T0001", "all_kpis", "", "", "mine", "", ' a,"b" '),
        ("T0002", "all_kpis", "", "é", "", "", ""),
        ("T0003", "all_kpis", "", "", "mine", "", ' a,"b" '),
    ]
    cells_df = extra_cells(read_sheets(spark, str(tmp_path))).filter("site = 'T0001'")
    assert dict(collect_sorted_rows(cells_df, "column_name", "cell")) == {
        **dict.fromkeys(["Note", "Remark", "export:x"]),
        **{"Rule": "mine", "note": ' a,"b" '},
    }


def test_long_sheet_is_split_and_rerun_archives_stale_files(
    report, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(sheets, "ROWS_PER_FILE", 10)
        export_sheets(report, str(tmp_path))
    rows_by_sheet = open_sheets(tmp_path)
    first_part = rows_by_sheet["01 Test Result Summary"]
    second_part = rows_by_sheet["01 Test Result Summary (2)"]
    assert (len(first_part), len(second_part)) == (11, 8) and first_part[
        0
    ] == second_part[0]
    index_df = sheet_index(read_sheets(report.spark, str(tmp_path)))
    assert collect_sorted_rows(index_df)[0] == (DAY, 1, "Test Result Summary", 17)

    export_sheets(report, str(tmp_path))
    assert len(open_sheets(tmp_path)) == 17
    assert len(list(tmp_path.glob("_superseded/*/sheets/*/*.csv"))) == 18


def test_export_does_not_overwrite_unrelated_directory(report, tmp_path):
    unrelated_file = tmp_path / "sheets" / str(DAY) / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    with pytest.raises(InputError, match="not an earlier export"):
        export_sheets(report, str(tmp_path))
    assert unrelated_file.read_text() == "mine"
