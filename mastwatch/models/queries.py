"""Entry points that run the models against a warehouse directory.

Predictive models are trained on the days before the latest ``run_day`` and applied to that day.
They return actual values alongside predictions so that accuracy can be monitored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from mastwatch.days import get_last_run_day
from mastwatch.models import forecast, incidents, jobs, level_shifts, profiles, unsync
from mastwatch.operators.site_hours import to_site_hours
from mastwatch.sources.store import scratch_store
from mastwatch.sources.warehouse import Warehouse


def _backtest(model: jobs.Model, spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Warehouse(spark, data_dir)
    return model.backtest(
        tables, scratch_store(spark, "model"), get_last_run_day(tables.kpi)
    )


def traffic_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites by daily 4G traffic profile."""
    kpi = Warehouse(spark, data_dir).kpi
    daily_profiles = profiles.build_daily_profiles(
        to_site_hours(kpi, ["payload"], techs=[4])
    )
    return profiles.cluster_profiles(
        daily_profiles, scratch_store(spark, "traffic-profiles")
    )


def unsync_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest run's rows for loss of sync without using that day's unsync sheet."""
    tables = Warehouse(spark, data_dir)
    day = get_last_run_day(tables.kpi)
    hourly_scores = jobs.UNSYNC.backtest(tables, scratch_store(spark, "model"), day)
    return unsync.score_lines(
        tables.kpi.filter(col("run_day") == lit(day)), hourly_scores
    )


def next_day_issue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's risk of contradictory values in the latest run, one day ahead."""
    return _backtest(jobs.ISSUE_RISK, spark, data_dir)


def throughput_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing throughput in hours with traffic; also score the latest day's known hours."""
    return _backtest(jobs.THROUGHPUT, spark, data_dir)


def payload_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's hourly payload for the latest day from the preceding days."""
    kpi = Warehouse(spark, data_dir).kpi
    day = get_last_run_day(kpi)
    site_hours = to_site_hours(kpi, ["payload"])
    actuals = site_hours.filter(to_date("kpi_time") == lit(day))
    forecast_with_actuals = forecast.with_actuals(
        forecast.forecast_payload(site_hours, day), actuals
    )
    return scratch_store(spark, "payload-forecast").publish(
        "payload_forecast", forecast_with_actuals
    )


def payload_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent shifts in site traffic, excluding outages and weekly seasonality."""
    kpi = Warehouse(spark, data_dir).kpi
    return level_shifts.find_level_shifts(to_site_hours(kpi, ["payload"]))


def finding_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's findings into incidents by time, region, vendor and counter evidence."""
    tables = Warehouse(spark, data_dir)
    findings = incidents.assign_causes(
        tables.kpi, tables.lookups, tables.counters(2, 4)
    )
    return incidents.summarize_incidents(findings)
