"""Export the cleaned KPI table as CSV for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.cells import null_if_missing
from mastwatch.operators.readings import clean_rows
from mastwatch.sources.handover import StagedExport

CLEANED_CSV = "cleaned_csv"

# RFC 4180 quoting, with Spark's default whitespace trimming disabled. Values may contain line
# breaks, so the files are not splittable; cap the records per file instead.
LOSSLESS_CSV = {
    "format": "csv",
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "1000000",
}


def export_cleaned_csv(
    kpi: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the cleaned rows to ``<output>/cleaned_csv`` and return them as read back from CSV.

    Each file has a header of canonical column names, and all missing-value markers in KPI columns
    are normalized to empty fields. A rerun overwrites the previous export.
    """
    normalized_kpis = {
        name: null_if_missing(col(name).cast("string")) for name in settings.kpi_columns
    }
    cleaned = flattened(clean_rows(kpi, settings).withColumns(normalized_kpis))
    export = StagedExport(kpi.sparkSession, output)
    write_csv(cleaned, f"{export.draft_path}/{CLEANED_CSV}")
    path = export.publish(CLEANED_CSV)
    return kpi.sparkSession.read.load(path, schema=cleaned.schema, **LOSSLESS_CSV)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV."""
    flattened(df).write.save(path, **LOSSLESS_CSV)


def flattened(df: DataFrame) -> DataFrame:
    """Serialize map, array and struct columns to JSON strings so they can be written as CSV."""
    nested_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("map", "array", "struct"))
    ]
    return df.withColumns({name: to_json(name) for name in nested_cols})
