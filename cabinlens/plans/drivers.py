"""What satisfaction goes with: odds ratios of single inputs, and services that disappoint together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.operators.drivers import flag_combinations, odds_ratios
from cabinlens.plans.survey import cleaned, version_rows

ALL_RATINGS_VERSION = "v2.0"
"""The model version whose inputs are single ratings and flags, none of them a summary of others."""


def satisfaction_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one more rating point, or belonging to a passenger group, does to the odds of satisfaction.

    Everything else is held equal.  An unanswered rating counts as 3, a missing delay as none.
    """
    inputs = presets.model_version(ALL_RATINGS_VERSION).inputs
    defaults = {c: 3 if c in presets.RATED_COLS else 0 for c in inputs}
    rows = version_rows(spark, data_dir, ALL_RATINGS_VERSION, ("train",)).fillna(defaults)
    return odds_ratios(rows, inputs, presets.TARGET)


def dissatisfaction_patterns(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """Services rated 1 or 2 together, and how much more dissatisfaction goes with all of them than with any part."""
    poor = {c: F.col(c).isin(1, 2) for c in presets.RATED_COLS}
    found = flag_combinations(cleaned(spark, data_dir, ("train",)), poor, F.col(presets.TARGET) == 0, least_share)
    return found.withColumnsRenamed({"members": "services", "share": "dissatisfied_share"})
