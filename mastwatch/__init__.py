"""Data-quality jobs for hourly mobile-network measurements, built on Spark DataFrames."""

from mastwatch.config import DEFAULTS, Kpi, Settings, Technology
from mastwatch.validation import InputError

__all__ = ["DEFAULTS", "InputError", "Kpi", "Settings", "Technology"]
