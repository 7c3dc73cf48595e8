"""Separate training and prediction jobs, so each model can be trained weekly and applied daily.

Training fits a model on the days before a given day and publishes it to a store. Prediction applies
the published model to that day. Predictions include actual values, where available, so that
accuracy can be monitored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from mastwatch.models import imputation, issue_risk, unsync
from mastwatch.operators.site_hours import to_site_hours
from mastwatch.sources.store import TableStore
from mastwatch.sources.warehouse import Warehouse
from mastwatch.workspace import checkpoint


@dataclass(frozen=True)
class Model:
    """A model's functions for building examples from a warehouse, fitting and scoring."""

    examples: Callable[[Warehouse], DataFrame]
    fit: Callable[[DataFrame, TableStore, Column], None]
    score: Callable[[DataFrame, TableStore, Column], DataFrame]

    def train(self, tables: Warehouse, store: TableStore, day: date) -> None:
        """Train on the days before ``day`` and publish the model."""
        self.fit(self.examples(tables), store, lit(day))

    def predict(self, tables: Warehouse, store: TableStore, day: date) -> DataFrame:
        """Return the published model's predictions for ``day``."""
        return self.score(self.examples(tables), store, lit(day))

    def backtest(
        self, tables: Warehouse, store: TableStore, day: date | None
    ) -> DataFrame:
        """Train and then predict, computing the examples only once."""
        examples = checkpoint(self.examples(tables))
        target_day = lit(day).cast("date")
        self.fit(examples, store, target_day)
        return self.score(examples, store, target_day)


def _build_unsync_examples(tables: Warehouse) -> DataFrame:
    return unsync.build_hourly_features(tables.kpi, tables.unsync, tables.settings)


def _build_issue_risk_examples(tables: Warehouse) -> DataFrame:
    return issue_risk.build_daily_features(tables.kpi, tables.settings)


def _build_throughput_examples(tables: Warehouse) -> DataFrame:
    measures = ["throughput", "payload"]
    return to_site_hours(tables.kpi, measures, tables.settings, by_site=False).filter(
        "payload > 0"
    )


UNSYNC = Model(_build_unsync_examples, unsync.train, unsync.score)
ISSUE_RISK = Model(_build_issue_risk_examples, issue_risk.train, issue_risk.score)
THROUGHPUT = Model(_build_throughput_examples, imputation.train, imputation.score)

MODELS = {"unsync": UNSYNC, "issue_risk": ISSUE_RISK, "throughput": THROUGHPUT}
