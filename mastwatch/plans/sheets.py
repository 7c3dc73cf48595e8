"""Export the daily report as CSV sheets for engineers to review in a spreadsheet.

Every sheet is written for every day, even if empty, as one sorted file with a header::

    sheets/2024-02-27/03 Throughput 2g issues.csv

Sheets too large for a spreadsheet continue in ``03 Throughput 2g issues (2).csv`` and so on. The
schema varies by day, so rows are serialized to CSV lines first and then written in a single job.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    create_map,
    expr,
    get,
    isnull,
    lit,
    lower,
    map_concat,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.algorithms.ranking import add_row_number
from mastwatch.config import DEFAULTS, RULES, Settings
from mastwatch.functions.compose import (
    case_by_key,
    cross_join_values,
    create_value_grid,
    create_literal_df,
    stack_tables,
)
from mastwatch.functions.csv_fields import join_fields, split_fields
from mastwatch.operators.findings import FINDING_COLUMNS
from mastwatch.sources.exports import REMARK_HEADER
from mastwatch.sources.filesystem import Folder
from mastwatch.sources.handover import StagedExport
from mastwatch.sources.store import Snapshot
from mastwatch.workspace import checkpoint, materialize

# Daily sheet titles in output order: two run-level sheets, then five per technology.
SUMMARY_SHEET = "Test Result Summary"
COVERAGE_SHEET = "Count check - less than %d"
TECHNOLOGY_SHEETS = {
    "throughput": "Throughput %dg issues",
    "payload": "Payload %dg issues",
    "availability": "Availability %dg issues",
    "all_kpis": "All %dg KPIs issues",
    "sites": "Summarized %dg Sites with issues",
}

SHEETS = "sheets"
ROWS_PER_FILE = 1_000_000

# In findings sheets, extra export columns follow this column. An extra column is prefixed if its
# name collides with a report column or already starts with the prefix.
LAST_REPORT_COLUMN = "unsync_flag"
CLASH_PREFIX = "export:"

_SHEET_KEYS = ["run_day", "position"]
_FILE_KEYS = [*_SHEET_KEYS, "page"]
_LINE_END = "\r\n"
_IDENTIFIER_SCHEMA = (
    "tech int, rule string, file_id long, file_name string, line_no long, "
    "kpi_time timestamp_ntz, site string"
)


def sheet_titles(settings: Settings = DEFAULTS) -> list[str]:
    tech_titles = [
        title % tech for tech in settings.techs for title in TECHNOLOGY_SHEETS.values()
    ]
    return [SUMMARY_SHEET, COVERAGE_SHEET % settings.coverage_threshold, *tech_titles]


def export_sheets(
    report: Snapshot,
    output: str,
    days: Sequence[date] | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Export sheets for the given report days (all by default), overwriting previous exports."""
    report_days = map(date.fromisoformat, report.partitions("summary"))
    days = [day for day in report_days if days is None or day in days]
    if not days:
        return
    lines, headers = map(stack_tables, zip(*_lines_and_headers(report, days, settings)))
    numbered = add_row_number(
        checkpoint(lines), _SHEET_KEYS, ["site", "kpi_time", "rank", "line"], "row"
    )
    paginated = numbered.withColumn("page", expr(f"(row - 1) div {ROWS_PER_FILE}"))
    file_keys = stack_tables(
        [headers.selectExpr(*_SHEET_KEYS, "0L AS page"), paginated.select(*_FILE_KEYS)]
    )
    file_headers = (
        file_keys.distinct().join(headers, _SHEET_KEYS).withColumn("row", lit(0))
    )
    sorted_lines = (
        stack_tables([file_headers, paginated])
        .repartition(*_FILE_KEYS)
        .sortWithinPartitions(*_FILE_KEYS, "row")
    )

    export = StagedExport(report.spark, output)
    titles = sheet_titles(settings)
    writer = (
        sorted_lines.select(*_FILE_KEYS, "line")
        .write.partitionBy(*_FILE_KEYS)
        .option("maxRecordsPerFile", 0)
    )
    writer.text(f"{export.draft_path}/parts", lineSep=_LINE_END)
    staging_dir = Folder(report.spark, export.draft_path)
    for uri in report.spark.read.text(f"{staging_dir.path}/parts").inputFiles():
        path_match = re.search(
            r"parts/run_day=([^/]+)/position=(\d+)/page=(\d+)/[^/]+$", uri
        )
        position = int(path_match[2])
        page = int(path_match[3])
        file_name = f"{position:02d} {titles[position - 1]}{f' ({page + 1})' if page else ''}.csv"
        staging_dir.move(path_match[0], f"{SHEETS}/{path_match[1]}/{file_name}")
    for day in days:
        export.publish(f"{SHEETS}/{day}")


def _lines_and_headers(
    report: Snapshot, days: Sequence[date], settings: Settings
) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (CSV lines with sort keys, sheet headers) pair for each report table."""
    titles = sheet_titles(settings)
    summary, coverage, findings, site_summary = (
        report.read(table, days)
        for table in ("summary", "coverage", "findings", "site_summary")
    )
    days_df = create_value_grid(report.spark, run_day=days).select(
        col("run_day").cast("date")
    )
    no_extras = days_df.withColumn("_extras", array().cast("array<string>"))

    def get_positions(*keys: str) -> dict[str, int]:
        pairs = ((tech, key) for tech in settings.techs for key in keys)
        return {
            f"{t} {key}": titles.index(TECHNOLOGY_SHEETS[key] % t) + 1
            for t, key in pairs
        }

    findings = _with_extra_cells(findings)
    extras = _extra_names(report, findings, days_df, days)
    return [
        _render(summary, lit(""), {"": 1}, no_extras, rank="position"),
        _render(coverage, lit(""), {"": 2}, no_extras, rank="position"),
        _render(
            findings,
            concat_ws(" ", "tech", "rule"),
            get_positions(*RULES),
            extras,
            "line_no",
        ),
        _render(
            site_summary,
            expr("tech || ' sites'"),
            get_positions("sites"),
            no_extras,
            "issue_count",
        ),
    ]


def _with_extra_cells(findings: DataFrame) -> DataFrame:
    """Select the report columns in sheet order and collect extra fields into the ``_cells`` map."""
    cells = create_map().cast("map<string, string>")
    if "other_fields" in findings.columns:
        cells = coalesce("other_fields", cells)
    if "remark" in findings.columns:
        cells_with_remark = map_concat(cells, create_map(lit(REMARK_HEADER), "remark"))
        cells = when(isnull("remark"), cells).otherwise(cells_with_remark)
    known_cols = {*FINDING_COLUMNS, LAST_REPORT_COLUMN, "other_fields", "remark"}
    remaining_cols = [
        f"`{name}`" for name in findings.columns if name not in known_cols
    ]
    return findings.select(
        *FINDING_COLUMNS, *remaining_cols, LAST_REPORT_COLUMN, cells.alias("_cells")
    )


def _extra_names(
    report: Snapshot, findings: DataFrame, days_df: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Collect each day's extra column names (``_extras``) from findings and any known export headers."""
    name_dfs = [
        days_df,
        findings.selectExpr("run_day", "explode(map_keys(_cells)) AS column_name"),
    ]
    if "extra_columns" in report:
        name_dfs.append(report.read("extra_columns", days))
    extras = sort_array(collect_set(nullif("column_name", lit("")))).alias("_extras")
    return materialize(
        stack_tables(name_dfs).groupBy("run_day").agg(extras), "extra-columns"
    )


def _render(
    rows: DataFrame,
    key: Column,
    positions: dict[str, int],
    extras: DataFrame,
    rank: str,
) -> tuple[DataFrame, DataFrame]:
    """Render CSV lines and headers, mapping each row's ``key`` to a sheet using ``positions``."""
    report_cols = [name for name in rows.columns if name != "_cells"]
    cells = array(*(col(f"`{name}`").cast("string") for name in report_cols))
    if "_cells" in rows.columns:
        rows = join_hot_keys(rows, extras, ["run_day"])
        cells = concat(cells, transform("_extras", lambda name: col("_cells")[name]))

    def disambiguate_name(name: Column) -> Column:
        needs_prefix = lower(name).isin(*map(str.lower, report_cols)) | name.startswith(
            CLASH_PREFIX
        )
        return concat(when(needs_prefix, CLASH_PREFIX).otherwise(""), name)

    def to_csv_line(fields: Column) -> Column:
        """Join fields into a CSV line, normalizing embedded CRLF to LF as spreadsheets do."""
        return regexp_replace(join_fields(fields), r"\r+\n", "\n").alias("line")

    sort_cols = [
        col(rank).alias("rank"),
        *(name for name in ("site", "kpi_time") if name in report_cols),
    ]
    lines = rows.select(
        "run_day",
        case_by_key(key, positions).alias("position"),
        *sort_cols,
        to_csv_line(cells),
    )
    header = to_csv_line(
        concat(lit(report_cols), transform("_extras", disambiguate_name))
    )
    return lines, cross_join_values(extras, position=list(positions.values())).select(
        *_SHEET_KEYS, header
    )


def read_sheets(
    spark: SparkSession, output: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read each exported CSV line with its ``run_day``, ``position``, ``sheet`` and ``fields``.

    ``is_header`` marks the first line of each file.
    """
    root = Folder(spark, f"{output}/{SHEETS}")
    selected_days = None if days is None else set(map(str, days))
    paths = [
        f"{root.path}/{day}"
        for day in root.names("*")
        if selected_days is None or day in selected_days
    ]
    if paths:
        raw_lines = spark.read.text(paths, lineSep=_LINE_END).select(
            "value", "_metadata.file_path"
        )
    else:
        raw_lines = create_literal_df(spark, [], "value string, file_path string")
    relative_path = url_decode(substring_index("file_path", "/", -2))
    day, position, title = (
        regexp_extract(relative_path, r"^(.*)/(\d+) (.*?)( \(\d+\))?\.csv$", group)
        for group in (1, 2, 3)
    )
    return raw_lines.select(
        day.cast("date").alias("run_day"),
        position.cast("int").alias("position"),
        title.alias("sheet"),
        # Every sheet's first column holds dates or numbers, so only headers start with a letter.
        col("value").rlike("^[a-z]").alias("is_header"),
        split_fields(col("value")).alias("fields"),
    )


def sheet_index(lines: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each sheet from :func:`read_sheets`, excluding headers."""
    return lines.groupBy(*_SHEET_KEYS, "sheet").agg(
        count_if(~col("is_header")).alias("row_count")
    )


def extra_cells(lines: DataFrame) -> DataFrame:
    """Unpivot :func:`read_sheets` output to one row per finding and extra column, using source names."""
    report_col_count = array_position("header", LAST_REPORT_COLUMN).cast("int")
    headers = (
        lines.filter("is_header")
        .select(*_SHEET_KEYS, col("fields").alias("header"))
        .distinct()
    )
    rows = join_hot_keys(
        lines.filter("NOT is_header"), headers.filter(report_col_count > 0), _SHEET_KEYS
    )
    exploded_extras = posexplode(
        F.slice("header", report_col_count + 1, size("header"))
    ).alias("number", "name")

    def get_field(index: Column) -> Column:
        return nullif(get("fields", index.cast("int")), lit(""))

    identifier_cols = (
        get_field(array_position("header", column.name) - 1)
        .cast(column.dataType)
        .alias(column.name)
        for column in StructType.fromDDL(_IDENTIFIER_SCHEMA)
    )
    return rows.select("*", exploded_extras).select(
        "run_day",
        *identifier_cols,
        regexp_replace("name", rf"\A{CLASH_PREFIX}", "").alias("column_name"),
        get_field(report_col_count + col("number")).alias("cell"),
    )
