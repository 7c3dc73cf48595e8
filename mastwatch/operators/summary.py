"""Build the report's summary page, with one count per test."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.cells import is_malformed
from mastwatch.functions.compose import stack_tables

# Summary labels in display order: two for the run, then five per technology.
RUN_TESTS = {
    "total": "Total Rows",
    "coverage": "Rows with count issue",
}
TECHNOLOGY_TESTS = {
    "throughput": "Rows with {tech}g throughput issue: ",
    "payload": "Rows with {tech}g payload issue: ",
    "availability": "Rows with {tech}g availability issue: ",
    "all_kpis": "Rows with all {tech}g KPIs issue: ",
    "sites": "Sites with all {tech}g KPIs issue: ",
}


def count_clean_rows(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count clean rows per ``run_day`` as ``total_rows``, which is 0 if all rows are malformed."""
    return kpi.groupBy("run_day").agg(
        count_if(~is_malformed(settings)).alias("total_rows")
    )


def summarize(
    totals: DataFrame,
    coverage: DataFrame,
    findings: DataFrame,
    site_summary: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each test's row count for every day in ``totals``, including zero counts."""
    labels = dict(RUN_TESTS)
    for tech in settings.techs:
        for key, label in TECHNOLOGY_TESTS.items():
            labels[f"{tech}:{key}"] = label.format(tech=tech)

    counts = stack_tables(
        [
            totals.selectExpr("run_day", "'total' AS key", "total_rows AS size"),
            coverage.selectExpr("run_day", "'coverage' AS key", "1L AS size"),
            findings.selectExpr(
                "run_day", "concat(tech, ':', rule) AS key", "1L AS size"
            ),
            site_summary.selectExpr(
                "run_day", "concat(tech, ':sites') AS key", "1L AS size"
            ),
        ]
    )
    daily_counts = counts.groupBy("run_day").pivot("key", list(labels)).sum("size")
    stack_args = ", ".join(
        f"{position}, '{label}', coalesce(`{key}`, 0)"
        for position, (key, label) in enumerate(labels.items(), start=1)
    )
    unpivot_sql = f"stack({len(labels)}, {stack_args}) AS (position, test, result)"
    return daily_counts.selectExpr("run_day", unpivot_sql)
