"""Clean raw survey rows and derive the versioned feature tables.

Every operator here is a single projection over its input: no row is dropped,
merged or reordered, so the whole chain from raw Parquet to any feature table is
one narrow stage with no exchange.  The ``split`` column and the passenger ``id``
are carried through so rows can be traced, but ``id`` is never a model input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabinlens import presets
from cabinlens.functions.expressions import flag_equals, impute_from, recode_value, row_mean

# Spark types of every column a feature table can hold; used to conform loaded frames.
COLUMN_TYPES = {
    "id": "bigint", "gender": "string", "is_loyal_customer": "bigint", "age": "bigint",
    "is_personal_travel": "bigint", "class": "string", "flight_distance": "bigint",
    **{c: "bigint" for c in presets.RATED_COLS},
    "departure_delay": "bigint", "arrival_delay": "bigint",
    "is_business_class": "bigint", "cabin_rating": "double", "service_rating": "double",
    "satisfied": "bigint",
}


def conform_types(df: DataFrame) -> DataFrame:
    """Give the known survey columns that are present their declared types.

    A value that its type can't hold, like '3.5' or 'n/a' in a rating, is an error: it
    never becomes NULL or another number.  Columns the map does not know are left
    alone, so the same call works on any stage of the survey.
    """
    def converted(name: str, kind: str) -> Column:
        value, out = F.col(name), F.col(name).try_cast(kind)
        fits = out.isNotNull()
        if not isinstance(df.schema[name].dataType, T.StringType):
            fits = fits & (out == value)
        problem = F.raise_error(F.concat(F.lit(f"{name} can't hold "), value.cast("string")))
        return F.when(value.isNull() | fits, out).otherwise(problem.cast(kind))

    present = {c: converted(c, t) for c, t in COLUMN_TYPES.items() if c in df.columns}
    return df.withColumns(present) if present else df


def clean_survey(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw survey rows -> cleaned survey with snake_case names, flags and integer label.

    ``raw`` carries the raw export columns and an optional ``split`` column.  Flags are
    1 only for the exact canonical value; the arrival delay falls back to the departure
    delay and is rounded half away from zero.  Works on streaming frames too.  Raw columns
    in ``keep`` are carried along.
    """
    lead = [F.col(c) for c in ("split", *keep) if c in raw.columns]
    ratings = [F.col(raw_name).alias(name) for raw_name, name in presets.RAW_RENAMES.items()]
    return raw.select(
        *lead,
        F.col("id"),
        F.col("gender"),
        flag_equals("customer_type", presets.LOYAL_VALUE).alias("is_loyal_customer"),
        F.col("age"),
        flag_equals("type_of_travel", presets.PERSONAL_VALUE).alias("is_personal_travel"),
        F.col("travel_class").alias("class"),
        F.col("flight_distance"),
        *ratings,
        F.col("departure_delay_in_minutes").alias("departure_delay"),
        impute_from("arrival_delay_in_minutes", "departure_delay_in_minutes").alias("arrival_delay"),
        flag_equals("satisfaction", presets.SATISFIED_VALUE).alias("satisfied"),
    )


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep all but ``cols``; every listed column must exist."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop absent columns {missing}")
    return df.drop(*cols)


def recode_sentinel(df: DataFrame, cols: Sequence[str], old: int = 0, new: int = 3) -> DataFrame:
    """Replace ``old`` by ``new`` in ``cols`` in one projection; NULL stays NULL."""
    recoded = set(cols)
    return df.select(*[recode_value(c, old, new) if c in recoded else F.col(c) for c in df.columns])


def feature_table(cleaned: DataFrame, version: int, keep: Sequence[str] = ()) -> DataFrame:
    """Feature table ``version`` (1 to 4) from cleaned survey rows, led by ``split`` if there.

    Business-class flag and composites are derived for every table; Spark drops those
    that the table doesn't list.  Columns in ``keep`` are carried along.
    """
    spec = presets.FEATURE_TABLES[version]
    lead = [c for c in ("split", *keep) if c in cleaned.columns]
    return recode_sentinel(cleaned, spec.recoded).withColumns({
        "is_business_class": flag_equals("class", presets.BUSINESS_CLASS_VALUE),
        "cabin_rating": row_mean(presets.CABIN_COLS),
        "service_rating": row_mean(presets.SERVICE_COLS),
    }).select(*lead, *spec.columns)


def features_v1(cleaned: DataFrame) -> DataFrame:
    """The cleaned survey without gender (id carried for tracing only)."""
    return feature_table(cleaned, 1)


def features_v2(cleaned: DataFrame) -> DataFrame:
    """Eleven ratings recoded 0 -> 3, a business-class flag, seven inputs dropped."""
    return feature_table(cleaned, 2)


def features_v3(cleaned: DataFrame) -> DataFrame:
    """Recoded wifi and boarding ratings, business flag, cabin and service composites."""
    return feature_table(cleaned, 3)


def features_v4(cleaned: DataFrame) -> DataFrame:
    """Feature table v3 without the arrival delay; input of the final model version."""
    return feature_table(cleaned, 4)


def version_features(cleaned: DataFrame, version: str) -> DataFrame:
    """The feature table a model version reads."""
    return feature_table(cleaned, presets.model_version(version).table_version)


def select_features(features: DataFrame, version: str = presets.DEFAULT_VERSION,
                    keep: Sequence[str] = ("split", "id")) -> DataFrame:
    """Project a model version's inputs in model order, framed by ``keep`` and the label.

    Inputs come numeric first, then categorical, then passthrough; an empty input
    list is an error.
    """
    mv = presets.model_version(version)
    lead = [c for c in keep if c in features.columns]
    return features.select(*lead, *mv.inputs, presets.TARGET)
