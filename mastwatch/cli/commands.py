"""CLI command handlers. Each takes a Spark session and the parsed arguments."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from mastwatch.catalog import discover_queries
from mastwatch.models.forecast import forecast_payload
from mastwatch.models.jobs import MODELS
from mastwatch.operators.site_hours import to_site_hours
from mastwatch.plans.backfill import backfill_reports
from mastwatch.plans.cleaned_csv import CLEANED_CSV, export_cleaned_csv, write_csv
from mastwatch.plans.current_kpis import CURRENT_KPIS, merge_current_kpis
from mastwatch.plans.diagnosis import diagnose_throughput
from mastwatch.plans.ingest import (
    ingest_counter_exports,
    ingest_kpi_exports,
    ingest_lists,
    ingest_unsync_sheets,
)
from mastwatch.plans.mending import store_imputed_site_hours
from mastwatch.plans.register_history import REGISTER_HISTORY, merge_register_history
from mastwatch.plans.report import run_quality_report
from mastwatch.plans.rerun import compare_findings, filter_unloaded_records, rerun_day
from mastwatch.plans.sheets import export_sheets, read_sheets, sheet_index
from mastwatch.plans.site_scope import SITE_SCOPE, store_site_scope
from mastwatch.sources.deliveries import KPI_EXPORT, read_delivery, steady_splits
from mastwatch.sources.exports import kpi_records, parse_kpi_exports
from mastwatch.sources.lookups import Lookups, load_lookups
from mastwatch.sources.store import TableStore
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import exports, findings, network, sites
from mastwatch.streaming.runtime import AVAILABLE_NOW, stream_counters, stream_table
from mastwatch.trends.sketches import FAILURE_SKETCHES, store_failure_sketches

LOADERS = {
    "kpi": ingest_kpi_exports,
    "counters": ingest_counter_exports,
    "unsync": ingest_unsync_sheets,
}

# Maps each incrementally maintained table to the function that updates it from the warehouse.
UPDATES: dict[str, Callable[[Warehouse, TableStore], object]] = {
    CURRENT_KPIS: lambda w, store: merge_current_kpis(w.kpi, store, w.settings),
    REGISTER_HISTORY: lambda w, store: merge_register_history(
        w.register, store, w.settings
    ),
    SITE_SCOPE: lambda w, store: store_site_scope(w.lookups, store, w.days, w.settings),
    FAILURE_SKETCHES: lambda w, store: store_failure_sketches(
        w.kpi, w.register, store, w.settings
    ),
}

# Maps each KPI stream to a factory that binds any other required tables to its start function.
STREAMS: dict[str, Callable[[Warehouse], Callable[..., StreamingQuery]]] = {
    "findings": lambda warehouse: partial(
        findings.start_findings, lookups=warehouse.lookups
    ),
    "counter-pairs": lambda warehouse: partial(
        findings.start_counter_pairs, counters=stream_counters(warehouse, 4)
    ),
    "coverage": lambda warehouse: network.start_hourly_coverage,
    "failure-rates": lambda warehouse: network.start_failure_rates,
    "site-summary": lambda warehouse: partial(
        sites.start_site_summary,
        lookups=Lookups(warehouse.register, warehouse.deactivated),
    ),
    "site-status": lambda warehouse: sites.start_site_status,
    "outage-alerts": lambda warehouse: partial(
        sites.start_outage_alerts, register=warehouse.register
    ),
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Check dated folders of KPI exports and publish the daily report."""
    single_day = args.days[0] if args.days and len(args.days) == 1 else None
    lookup_sources = (args.register, args.deactivated, args.unsync)
    lookups = load_lookups(
        spark, *lookup_sources, run_day=single_day, settings=args.settings
    )
    counter_warehouse = (
        Warehouse(spark, args.counters, args.settings) if args.counters else None
    )
    result = run_quality_report(
        spark,
        args.landing,
        lookups,
        args.output,
        args.settings,
        args.days,
        counter_warehouse,
    )
    _show(result.read("summary", args.days).orderBy("run_day", "position"), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Publish the report for every stored day that the output still lacks."""
    warehouse, store = _open_stores(spark, args)
    range_args = (args.first_day, args.last_day, args.days_per_step)
    ledger_df = backfill_reports(
        warehouse.kpi, warehouse.lookups, store, *range_args, args.settings, warehouse
    )
    _show(ledger_df.orderBy("run_day"), args)


def rerun(spark: SparkSession, args: Namespace) -> None:
    """Redo one day of a published report, adding the exports that came late."""
    warehouse, store = _open_stores(spark, args)
    old_snapshot = store.snapshot()
    with steady_splits(spark):
        delivery = read_delivery(spark, args.landing, KPI_EXPORT, [args.day])
        records_df = kpi_records(
            parse_kpi_exports(delivery, args.settings), args.settings
        )
        late_df = filter_unloaded_records(records_df, warehouse.kpi, args.day)
        rerun_day(
            args.day,
            warehouse.kpi,
            late_df,
            warehouse.lookups,
            store,
            args.settings,
            warehouse,
        )
    diff_df = compare_findings(old_snapshot, store.snapshot()).filter(
        col("run_day") == args.day
    )
    _show(diff_df.orderBy("tech", "rule"), args)


def sheets(spark: SparkSession, args: Namespace) -> None:
    """Add CSV sheets, one per day and test, to a published report."""
    export_sheets(
        TableStore(spark, args.output).snapshot(), args.output, args.days, args.settings
    )
    index_df = sheet_index(read_sheets(spark, args.output, args.days))
    _show(index_df.orderBy("run_day", "position"), args)


def diagnose(spark: SparkSession, args: Namespace) -> None:
    """Put the vendors' raw counters next to the throughput findings of a published report."""
    warehouse, store = _open_stores(spark, args)
    findings_df = store.snapshot().read("findings", args.days)
    _show(
        diagnose_throughput(findings_df, warehouse, args.tech, store, args.days), args
    )


def mend(spark: SparkSession, args: Namespace) -> None:
    """Publish all site-hours, with absent payload and throughput restored from counters."""
    warehouse, store = _open_stores(spark, args)
    _show(
        store_imputed_site_hours(
            warehouse.kpi, warehouse.counters(2, 4), store, args.settings
        ),
        args,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load one kind of file from dated folders into a table and a quarantine."""
    ingested_df = LOADERS[args.kind](
        spark, args.landing, args.output, args.settings, args.days
    )
    _show(ingested_df.groupBy("run_day").count().orderBy("run_day"), args)


def lists(spark: SparkSession, args: Namespace) -> None:
    """Load one day's site register and deactivation list."""
    ingest_lists(
        spark, args.day, args.register, args.deactivated, args.output, args.settings
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load each new KPI export of a landing area exactly once."""
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW
    exports.start_export_ingest(
        spark, args.landing, args.output, args.settings, trigger, args.files_per_batch
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date with the KPI rows that have arrived since the last run."""
    warehouse, store = _open_stores(spark, args)
    kpi_stream = stream_table(spark, warehouse.path("kpi_hourly"), args.files_per_batch)
    start_query = STREAMS[args.name](warehouse)
    start_query(
        kpi_stream, output=store.path, settings=args.settings
    ).awaitTermination()


def update(spark: SparkSession, args: Namespace) -> None:
    """Merge some days, or all, into a table that is kept from run to run."""
    UPDATES[args.table](*_open_stores(spark, args))


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish the clean KPI rows as CSV, and print the folder that holds the files."""
    warehouse, store = _open_stores(spark, args)
    export_cleaned_csv(warehouse.kpi, store.path, args.settings)
    print(f"{store.path}/{CLEANED_CSV}")


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model to the days before the given one, and publish it."""
    MODELS[args.model].train(*_open_stores(spark, args), args.day)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Apply a published model to a day, and publish its predictions."""
    warehouse, store = _open_stores(spark, args)
    predictions_df = MODELS[args.model].predict(warehouse, store, args.day)
    _publish_for_day(store, f"{args.model}_predictions", predictions_df, args)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Publish each site's expected hourly payload for a day, learnt from the days before."""
    warehouse, store = _open_stores(spark, args)
    site_hours_df = to_site_hours(warehouse.kpi, ["payload"], args.settings)
    _publish_for_day(
        store, "payload_forecast", forecast_payload(site_hours_df, args.day), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query; print its first rows or publish all of them."""
    result_df = discover_queries()[args.name](spark, args.warehouse)
    if args.output:
        result_df = TableStore(spark, args.output).publish(args.name, result_df)
    _show(result_df, args)


def read(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a published table, or copy all of them to a new folder as CSV."""
    df = TableStore(spark, args.output).read(args.table)
    if args.csv:
        write_csv(df, args.csv)
    else:
        _show(df, args)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a published table into few files, and print the folders that are no longer used."""
    store = TableStore(spark, args.output)
    store.compact(args.table)
    print(*store.superseded_folders(), sep="\n")


def _open_stores(spark: SparkSession, args: Namespace) -> tuple[Warehouse, TableStore]:
    warehouse = Warehouse(
        spark, args.warehouse, args.settings, getattr(args, "days", None)
    )
    return warehouse, TableStore(spark, args.output)


def _publish_for_day(
    store: TableStore, table_name: str, df: DataFrame, args: Namespace
) -> None:
    with store.update() as transaction:
        dated_df = df.withColumn("target_day", lit(args.day))
        transaction.replace(table_name, dated_df, ["target_day"], [args.day])
    _show(transaction.read(table_name, [args.day]), args)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=60)
