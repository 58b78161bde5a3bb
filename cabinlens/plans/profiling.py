"""Profiling jobs over both survey splits: the tables behind the exploratory charts.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.  Profiles of
the cleaned survey read the raw files through the cleaning projection, so no
intermediate table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinlens import presets
from cabinlens.functions.expressions import flag_equals, row_mean, row_median
from cabinlens.operators import association, histograms, profile, rates
from cabinlens.plans.survey import cleaned
from cabinlens.sources.tables import read_raw

_CLEANED_PROFILE_COLS = presets.CLEANED_COLS


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and raw column: type, rows, NULLs, non-whole numbers, exact distinct values."""
    return profile.raw_quality_report(read_raw(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and cleaned column: type, row count and non-NULL count."""
    return profile.table_profile(cleaned(spark, data_dir), cols=_CLEANED_PROFILE_COLS)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, the cleaned columns with missing values and how many."""
    return profile.missing_counts(cleaned(spark, data_dir), cols=_CLEANED_PROFILE_COLS)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: whether the passenger id identifies cleaned rows, with exact counts."""
    return profile.key_uniqueness(cleaned(spark, data_dir).select("split", "id"))


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw split: exact rows and a bounded-memory estimate of distinct ids."""
    return profile.approx_key_uniqueness(read_raw(spark, data_dir).select("split", "id"))


def string_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the string columns of the cleaned survey, per split."""
    return profile.string_domains(cleaned(spark, data_dir), ["gender", "class"])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfied and other passengers per split, with shares."""
    return profile.class_balance(cleaned(spark, data_dir).select("split", presets.TARGET))


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of the raw departure and arrival delays per split."""
    return profile.pair_correlation(read_raw(spark, data_dir), "departure_delay_in_minutes",
                                    "arrival_delay_in_minutes")


def pair_density(spark: SparkSession, data_dir: str, width: float = 25.0) -> DataFrame:
    """2-D bin counts of the raw delays on 0 to 1000 minutes per split."""
    return histograms.pair_density(read_raw(spark, data_dir), "departure_delay_in_minutes",
                                   "arrival_delay_in_minutes", width)


def missing_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing the raw arrival delay: count, on-time departures, departure histogram."""
    return histograms.missing_context(read_raw(spark, data_dir), "arrival_delay_in_minutes",
                                      "departure_delay_in_minutes")


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-minute histograms of both delays with satisfaction shares, per split."""
    return histograms.histogram_fixed(cleaned(spark, data_dir),
                                      ["departure_delay", "arrival_delay"], 10.0)


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-driven equal-width histograms of age and flight distance, per split."""
    return histograms.histogram_auto(cleaned(spark, data_dir), ["age", "flight_distance"])


def histogram_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay on unit then log-spaced bins up to 1600 minutes, per split."""
    return histograms.histogram_edges(cleaned(spark, data_dir), "arrival_delay",
                                      histograms.log_edges())


def level_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and satisfaction share per level of every rating and categorical column."""
    return rates.level_rates(cleaned(spark, data_dir),
                             presets.RATED_COLS + presets.CATEGORICAL_COLS)


def row_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of the fourteen raw ratings of each survey row."""
    df = cleaned(spark, data_dir)
    return df.select("split", "id", row_mean(presets.RATED_COLS).alias("rating_mean"),
                     row_median(presets.RATED_COLS).alias("rating_median"))


def row_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned per-row mean rating and per-row median rating by satisfaction, per split."""
    df = cleaned(spark, data_dir)
    summary = df.select("split", presets.TARGET,
                        row_mean(presets.RATED_COLS).alias("rating_mean"),
                        row_median(presets.RATED_COLS).alias("rating_median"))
    return histograms.score_distribution(summary)


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of every pair of cleaned columns by role, per split."""
    return association.association_matrix(cleaned(spark, data_dir), presets.CLEANED_COLS,
                                          presets.CATEGORICAL_COLS)


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses on the online booking ease x wifi rating grid, per split."""
    return rates.pivot_counts(cleaned(spark, data_dir), "online_booking_ease", "wifi_service")


def pivot_mean_sem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction rate and standard error on the booking x wifi grid, with labels."""
    return rates.pivot_mean_sem(cleaned(spark, data_dir), "online_booking_ease", "wifi_service")


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction by travel type in and out of business class, and the reverse."""
    return rates.segment_rates(cleaned(spark, data_dir))


def cohort_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who rates wifi 0: shares of label, travel type, class and loyalty, largest first."""
    return rates.cohort_breakdown(
        cleaned(spark, data_dir), F.col("wifi_service") == 0,
        [presets.TARGET, "is_personal_travel", "class", "is_loyal_customer"])


LANDING_BANDS = [("before submission", None), ("under 1 hour", 0), ("1 hour to 1 day", 1), ("1 to 7 days", 24),
                 ("7 to 30 days", 7 * 24), ("30 days or more", 30 * 24)]
"""Bands of landing delay, and the hours from which each holds."""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per split and landing delay, with what waiting until a band's end would miss."""
    delay = F.unix_micros("loaded_at") - F.unix_micros("submitted_at")
    number = F.lit(0)
    for k, (_, hours) in enumerate(LANDING_BANDS[1:], 1):
        number = F.when(delay >= hours * 3_600_000_000, k).otherwise(number)
    raw = read_raw(spark, data_dir).where(delay.isNotNull())
    counts = raw.groupBy("split", number.alias("number")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(flag_equals("satisfaction", presets.SATISFIED_VALUE)).alias("satisfied_share"))
    split = Window.partitionBy("split")  # six rows at most
    later = split.orderBy("number").rowsBetween(1, Window.unboundedFollowing)
    total = F.sum("rows").over(split)
    return counts.select(
        "split", F.element_at(F.array(*[F.lit(name) for name, _ in LANDING_BANDS]), F.col("number") + 1).alias("band"), "rows",
        (F.col("rows") / total).alias("share"), (F.coalesce(F.sum("rows").over(later), F.lit(0)) / total).alias("later_share"),
        "satisfied_share")


def rating_group_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the ratings, summarised within and between their groups."""
    pairs = association.pearson_pairs(cleaned(spark, data_dir), presets.RATED_COLS)
    order = list(presets.RATING_GROUPS)
    number = F.create_map(*[F.lit(x) for c in presets.RATED_COLS for x in (
        c, next(k for k, g in enumerate(order) if c in presets.RATING_GROUPS[g]))])
    a, b = number[F.col("column_a")], number[F.col("column_b")]
    name = F.array(*map(F.lit, order))
    return pairs.groupBy("split", F.element_at(name, F.least(a, b) + 1).alias("group_a"),
                         F.element_at(name, F.greatest(a, b) + 1).alias("group_b")).agg(
        F.count(F.lit(1)).alias("rating_pairs"), F.avg("value").alias("mean_r"), F.min("value").alias("min_r"), F.max("value").alias("max_r"))
