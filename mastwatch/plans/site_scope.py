"""Publish the sites in scope for each day so that other tools can apply the same filter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from mastwatch.config import DEFAULTS, Settings
from mastwatch.operators.scope import site_scope
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import TableStore, repartition_for_write

SITE_SCOPE = "site_scope"


def store_site_scope(
    lookups: Lookups,
    store: TableStore,
    days: Sequence[date] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the scope table, or only its partitions for ``days``, and return the full table."""
    scope_df = site_scope(lookups if days is None else lookups.for_days(days), settings)
    with store.update() as txn:
        txn.replace(
            SITE_SCOPE, repartition_for_write(scope_df, "run_day"), ["run_day"], days
        )
    return txn.read(SITE_SCOPE)
