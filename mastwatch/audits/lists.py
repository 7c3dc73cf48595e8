"""Validation of the daily lookup lists and reconciliation against the KPI feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from mastwatch.config import DEFAULTS, Settings, Technology
from mastwatch.functions.cells import positive_or_null
from mastwatch.functions.compose import (
    all_of,
    case_by_key,
    holds,
    stack_tables,
    with_columns_once,
)
from mastwatch.functions.identifiers import normalize_name, site_id_of
from mastwatch.functions.times import parse_date
from mastwatch.operators.exclusions import (
    accepted_technologies,
    accepts_any,
    deactivated_sites,
    deactivation_applies,
)
from mastwatch.operators.readings import clean_rows, to_readings, with_site_id
from mastwatch.operators.rules import fails, screen_readings
from mastwatch.operators.scope import SITE_DAY_KEYS, filter_accepted
from mastwatch.operators.sync import OUT_OF_SYNC
from mastwatch.sources.lookups import HOUR_COLUMNS
from mastwatch.validation import require_columns


def audit_lookup_lists(
    register: DataFrame,
    deactivated: DataFrame,
    matrix: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count lookup rows that silently drop or duplicate findings, by day, problem and entry.

    ``bad_id`` marks a row that cannot match any site, ``repeated_id`` a duplicate site, and
    ``wrong_total`` an unsync matrix row whose stated total differs from its flag count.
    """
    require_columns(
        matrix, ["site_id", "daily_summation", *HOUR_COLUMNS], "the unsync matrix"
    )
    raw_id = col("site_id")
    extracted_id = site_id_of(raw_id, settings.site_id_pattern)
    is_valid = holds(extracted_id == raw_id)
    entity = col("moentityname")
    flag_count = expr(
        " + ".join(f"int({hour} <=> {OUT_OF_SYNC})" for hour in HOUR_COLUMNS)
    )

    problem_dfs = [
        _explode_problems(
            register,
            "site_register",
            bad_id=(~is_valid, raw_id),
            repeated_id=(is_valid, raw_id),
        ),
        _explode_problems(
            deactivated,
            "deactivated_list",
            bad_id=(site_id_of(entity, settings.site_id_pattern).isNull(), entity),
        ),
        _explode_problems(
            matrix,
            "unsync_matrix",
            bad_id=(extracted_id.isNull(), raw_id),
            repeated_id=(extracted_id.isNotNull(), extracted_id),
            wrong_total=(~col("daily_summation").eqNullSafe(flag_count), raw_id),
        ),
    ]
    return (
        stack_tables(problem_dfs)
        .groupBy("list_name", "run_day", "problem", "entry")
        .agg(count("*").alias("row_count"))
        .filter("problem != 'repeated_id' OR row_count > 1")
    )


def _explode_problems(
    lookup: DataFrame, list_name: str, **problems: tuple[Column, Column]
) -> DataFrame:
    """Return one row per lookup row and matching problem, each given as ``(condition, entry)``."""
    problem_structs = (
        when(condition, struct(lit(problem).alias("problem"), entry.alias("entry")))
        for problem, (condition, entry) in problems.items()
    )
    exploded = lookup.select("run_day", explode(array(*problem_structs)).alias("found"))
    return exploded.dropna().select(
        lit(list_name).alias("list_name"), "run_day", "found.*"
    )


def reconcile_register(
    kpi: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each day's site ids between the KPI feed and the register.

    Return ``unregistered`` sites that have KPI rows, and accepted sites with none (``silent``).
    """
    kpi_sites = with_site_id(clean_rows(kpi, settings), settings).select(
        *SITE_DAY_KEYS, "site"
    )
    registered_sites = register.select(
        *SITE_DAY_KEYS, accepts_any(settings).alias("accepts")
    )
    not_reporting = col("accepted") & (col("kpi_rows") == 0)
    status = when(col("register_rows") == 0, "unregistered").when(
        not_reporting, "silent"
    )
    return (
        stack_tables([kpi_sites, registered_sites])
        .groupBy(*SITE_DAY_KEYS, "site", "accepts")
        .count()
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            expr("sum(IF(site IS NULL, 0, count))").alias("kpi_rows"),
            expr("sum(IF(accepts IS NULL, 0, count))").alias("register_rows"),
            F.min("site").alias("first_site"),
            bool_or("accepts").alias("accepted"),
        )
        .select(
            *SITE_DAY_KEYS,
            status.alias("status"),
            "kpi_rows",
            "register_rows",
            "first_site",
        )
        .dropna(subset=["site_id", "status"])
    )


def find_mistyped_names(
    kpi: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each run's names that contain an accepted site id in lowercase or non-ASCII digits.

    The report silently drops these rows. ``readings`` counts readings for the site's accepted
    technologies, and ``failing_readings`` counts the subset that fails a rule.
    """
    without_id = kpi.filter(~col("site").rlike(settings.site_id_pattern))
    normalized_id = site_id_of(normalize_name("site"), settings.site_id_pattern)
    counts_by_tech = (
        screen_readings(without_id, settings)
        .groupBy("run_day", "site", "tech")
        .agg(count("*").alias("size"), count_if(fails()).alias("failing"))
        .withColumn("site_id", normalized_id)
    )
    return (
        filter_accepted(counts_by_tech, register, settings)
        .groupBy("run_day", "site", col("site_id").alias("likely_site_id"))
        .agg(
            F.sum("size").alias("readings"), F.sum("failing").alias("failing_readings")
        )
    )


def find_unverified_acceptances(
    register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sites accepted for a technology without a valid date on or before the run day.

    Any non-null value counts as acceptance, including ``pending``, a blank or a future date.
    """
    dates = {
        t.generation: array(*(col(name).cast("string") for name in t.acceptance_dates))
        for t in settings.technologies
    }
    parsed = parse_date(col("text"))
    return (
        accepted_technologies(register, settings)
        .select(
            *SITE_DAY_KEYS,
            "tech",
            explode(case_by_key(col("tech"), dates)).alias("text"),
        )
        .dropna()
        .groupBy(*SITE_DAY_KEYS, "tech")
        .agg(
            F.min(parsed).alias("due_on"),
            count_if(parsed.isNull()).alias("unreadable_dates"),
        )
        .filter("due_on IS NULL OR due_on > run_day")
    )


def find_stale_exclusions(
    kpi: DataFrame,
    register: DataFrame,
    deactivated: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find sites with traffic that are unaccepted, deactivated or accepted from a future date."""
    payload_cols = {"carried": positive_or_null(col("payload"))}
    traffic = (
        with_columns_once(to_readings(kpi, settings), payload_cols)
        .filter("carried IS NOT NULL")
        .groupBy("run_day", "tech", "site")
        .agg(count("*").alias("readings"), F.sum("carried").alias("payload_kb"))
    )

    all_future_by_tech = {
        t.generation: _all_dates_in_future(t) for t in settings.technologies
    }
    acceptance = (
        accepted_technologies(register, settings)
        .groupBy(*SITE_DAY_KEYS, "tech")
        .agg(bool_and(case_by_key(col("tech"), all_future_by_tech)).alias("not_due"))
    )
    deactivation_flags = deactivated_sites(deactivated, settings).withColumn(
        "off", lit(True)
    )
    reason = (
        when(col("not_due").isNull(), "not_accepted")
        .when(col("off") & deactivation_applies(settings), "deactivated")
        .when(col("not_due"), "future_date")
    )
    return (
        with_site_id(traffic, settings)
        .join(acceptance, [*SITE_DAY_KEYS, "tech"], "left")
        .join(deactivation_flags, SITE_DAY_KEYS, "left")
        .withColumn("reason", reason)
        .dropna(subset=["site_id", "reason"])
        .select("run_day", "tech", "site", "reason", "readings", "payload_kb")
    )


def _all_dates_in_future(technology: Technology) -> Column:
    """Test whether the technology's non-null acceptance dates are all valid and after ``run_day``."""
    dates = (col(name).cast("string") for name in technology.acceptance_dates)
    return all_of(
        text.isNull() | holds(parse_date(text) > col("run_day")) for text in dates
    )
