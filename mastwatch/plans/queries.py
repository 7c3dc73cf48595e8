"""Job entry points. Each reads a warehouse directory, writes to a new store and returns the result."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import list_days, split_at_last_run_day
from mastwatch.operators.coverage import find_low_coverage
from mastwatch.operators.findings import FINDING_COLUMNS, find_findings, summarize_sites
from mastwatch.operators.readings import RECORD_COLUMNS
from mastwatch.plans.backfill import backfill_reports
from mastwatch.plans.cleaned_csv import export_cleaned_csv
from mastwatch.plans.current_kpis import CURRENT_KPIS, merge_current_kpis
from mastwatch.plans.diagnosis import diagnose_throughput, diagnosis_ledger
from mastwatch.plans.mending import store_imputed_site_hours
from mastwatch.plans.register_history import REGISTER_HISTORY, merge_register_history
from mastwatch.plans.report import sort_by_site, write_report
from mastwatch.plans.rerun import compare_findings, rerun_day, store_findings
from mastwatch.plans.sheets import export_sheets, read_sheets, sheet_index
from mastwatch.plans.site_scope import store_site_scope
from mastwatch.sources.deliveries import KPI_EXPORT, delivery_from_lines
from mastwatch.sources.exports import kpi_records, parse_kpi_exports
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import repartition_for_write, scratch_store
from mastwatch.sources.warehouse import Warehouse
from mastwatch.workspace import new_shared_path


def kpi_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or inconsistent readings, excluding unaccepted, deactivated and out-of-sync sites."""
    warehouse = Warehouse(spark, data_dir)
    findings = repartition_for_write(
        find_findings(warehouse.kpi, warehouse.lookups), "tech", "rule", "run_day"
    )
    published = scratch_store(spark, "findings").publish(
        "findings", findings, ["tech", "rule"]
    )
    return published.select(*FINDING_COLUMNS, *DEFAULTS.acceptance_dates, "unsync_flag")


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows failing all KPIs per run, site and technology, for accepted, non-deactivated sites."""
    warehouse = Warehouse(spark, data_dir)
    sites = summarize_sites(
        warehouse.kpi, Lookups(warehouse.register, warehouse.deactivated)
    )
    return scratch_store(spark, "site-summary").publish(
        "site_summary", sort_by_site(sites)
    )


def low_site_count_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in each run where the site count is below the coverage threshold."""
    coverage = find_low_coverage(Warehouse(spark, data_dir).kpi)
    return scratch_store(spark, "coverage").publish("coverage", coverage)


def site_scope_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the in-scope sites for each day and technology."""
    return store_site_scope(
        Warehouse(spark, data_dir).lookups, scratch_store(spark, "site-scope")
    )


def report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the report for every stored day and return per-day row counts."""
    warehouse = Warehouse(spark, data_dir)
    return backfill_reports(
        warehouse.kpi, warehouse.lookups, scratch_store(spark, "backfill")
    )


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report for every stored day as CSV sheets and return the sheet index."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "sheets")
    with store.update() as txn:
        write_report(txn, warehouse.kpi, warehouse.lookups, list_days(warehouse.kpi))
    export_sheets(store.snapshot(), store.path)
    return sheet_index(read_sheets(spark, store.path))


def report_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for earlier days, then the latest day, and return per-day diagnosis counts."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "report")
    days = list_days(warehouse.kpi)
    settings = Settings(attach_counters=True)
    for batch_days in (days[:-1], days[-1:]) if len(days) > 1 else (days,):
        with store.update() as txn:
            write_report(
                txn,
                warehouse.kpi,
                warehouse.lookups,
                batch_days,
                settings,
                counters=warehouse,
            )
    return diagnosis_ledger(store.snapshot())


def report_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the latest day with late-arriving exports and compare finding counts before and after."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "rerun")
    store_findings(warehouse.kpi, warehouse.lookups, store)
    before = store.snapshot()

    delivery = delivery_from_lines(warehouse.export_lines, KPI_EXPORT)
    if delivery.days:
        late_records = kpi_records(parse_kpi_exports(delivery))
        rerun_day(
            max(delivery.days), warehouse.kpi, late_records, warehouse.lookups, store
        )
    return compare_findings(before, store.snapshot())


def cleaned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned KPI table as CSV and read it back."""
    output = new_shared_path(spark, "export")
    return export_cleaned_csv(Warehouse(spark, data_dir).kpi, output).select(
        *RECORD_COLUMNS
    )


def mended_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all site-hours, with missing payload and throughput imputed from vendor counters."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "mended")
    return store_imputed_site_hours(
        warehouse.kpi, warehouse.counters(2, 4), store
    ).drop("kpi_day")


def kpi_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest run into the earlier runs and return the current row per site and hour."""
    store = scratch_store(spark, "current-kpis")
    for batch in split_at_last_run_day(Warehouse(spark, data_dir).kpi):
        merge_current_kpis(batch, store)
    return store.read(CURRENT_KPIS).drop("kpi_day")


def register_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest register snapshot into the history and return site acceptance periods."""
    store = scratch_store(spark, "register-history")
    for snapshots in split_at_last_run_day(Warehouse(spark, data_dir).register):
        merge_register_history(snapshots, store)
    return store.read(REGISTER_HISTORY)


def throughput_diagnosis_4g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join 4G throughput findings to every vendor's node counters for the same hour."""
    warehouse = Warehouse(spark, data_dir)
    findings = find_findings(
        warehouse.kpi, Lookups(warehouse.register, unsync=warehouse.unsync), techs=[4]
    )
    return diagnose_throughput(
        findings, warehouse, 4, scratch_store(spark, "diagnosis")
    )


def throughput_diagnosis_2g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join 2G throughput findings to every vendor's base-station counters for the same hour."""
    warehouse = Warehouse(spark, data_dir)
    findings = find_findings(warehouse.kpi, warehouse.lookups, techs=[2])
    store = scratch_store(spark, "diagnosis")
    return diagnose_throughput(findings, warehouse, 2, store).drop("node_id")
