"""Column roles, feature-table versions and model versions of the passenger survey.

Everything the operators need to know about the airline survey lives here, so the
operators themselves only take column names.  One preset drives both the feature
tables and the model inputs, so the two can never disagree.
"""

from __future__ import annotations

from dataclasses import dataclass

SPLITS = ("train", "test")
TARGET = "satisfied"
KEY = "id"

# Raw export header -> cleaned name, for the columns that are copied unchanged.
RAW_RENAMES = {
    "inflight_wifi_service": "wifi_service",
    "departure_arrival_time_convenient": "convenient_time",
    "ease_of_online_booking": "online_booking_ease",
    "gate_location": "gate_location",
    "food_and_drink": "food_drink",
    "online_boarding": "online_boarding",
    "seat_comfort": "seat_comfort",
    "inflight_entertainment": "inflight_entertainment",
    "onboard_service": "onboard_service",
    "leg_room_service": "leg_room",
    "baggage_handling": "baggage_handling",
    "checkin_service": "checkin_service",
    "inflight_service": "inflight_service",
    "cleanliness": "cleanliness",
}

# The values that raise a 0/1 flag; matching is exact (case, blanks, Unicode).
LOYAL_VALUE = "Loyal Customer"
PERSONAL_VALUE = "Personal Travel"
SATISFIED_VALUE = "satisfied"
BUSINESS_CLASS_VALUE = "Business"
BUSINESS_TRAVEL_VALUE = "Business Travel"

KNOWN_VALUES = {
    "customer_type": [LOYAL_VALUE, "Occasional Customer"],
    "type_of_travel": [BUSINESS_TRAVEL_VALUE, PERSONAL_VALUE],
    "travel_class": [BUSINESS_CLASS_VALUE, "Eco", "Eco Plus"],
    "satisfaction": [SATISFIED_VALUE, "not satisfied"],
}
"""What the raw text columns may say; other spellings of these values are read as them."""
RATING_RANGE = (0, 5)

NUMERIC_COLS = ["age", "flight_distance", "departure_delay", "arrival_delay"]
CATEGORICAL_COLS = ["gender", "is_loyal_customer", "is_personal_travel", "class"]
RATED_COLS = list(RAW_RENAMES.values())

# Cleaned survey columns in output order (split is prepended by the operators).
CLEANED_COLS = [
    "id", "gender", "is_loyal_customer", "age", "is_personal_travel", "class",
    "flight_distance", *RATED_COLS, "departure_delay", "arrival_delay", "satisfied",
]

CABIN_COLS = ["seat_comfort", "inflight_entertainment", "leg_room", "cleanliness"]
SERVICE_COLS = ["baggage_handling", "inflight_service", "checkin_service", "onboard_service"]
RATING_GROUPS = {
    "digital": ["wifi_service", "online_booking_ease", "online_boarding"],
    "cabin": CABIN_COLS,
    "service": SERVICE_COLS,
    "other": ["convenient_time", "gate_location", "food_drink"],
}


# What a model may do with a column, in the order in which models take their inputs.
ROLES = {
    "number": [*NUMERIC_COLS, *RATED_COLS, "cabin_rating", "service_rating"],
    "category": ["gender", "class"],
    "flag": ["is_loyal_customer", "is_personal_travel", "is_business_class"],
}

UNANSWERED_COUNTS_AS_3 = ["wifi_service", "online_boarding", *CABIN_COLS, *SERVICE_COLS]
"""Ratings whose 0 (not applicable) becomes the middle of the scale in tables 2 to 4."""


@dataclass(frozen=True)
class FeatureTable:
    """The columns of a feature table, in order, and the ratings whose 0 becomes 3."""

    columns: tuple[str, ...]
    recoded: tuple[str, ...] = ()


_CORE = ("id", "is_loyal_customer", "is_personal_travel")
_SUMMARY = ("satisfied", "online_boarding", "wifi_service", "is_business_class", "cabin_rating", "service_rating")
_RATINGS_2 = tuple(sorted([*UNANSWERED_COUNTS_AS_3, "convenient_time"]))

FEATURE_TABLES = {
    1: FeatureTable(tuple(c for c in CLEANED_COLS if c != "gender")),
    2: FeatureTable((*_CORE, "arrival_delay", "satisfied", *_RATINGS_2, "is_business_class"), _RATINGS_2),
    3: FeatureTable((*_CORE, "arrival_delay", *_SUMMARY), tuple(UNANSWERED_COUNTS_AS_3)),
    4: FeatureTable((*_CORE, *_SUMMARY), tuple(UNANSWERED_COUNTS_AS_3)),
}


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter ranges of a tuning run; integer bounds are inclusive."""

    name: str
    n_estimators: tuple[int, int]
    max_depth: tuple[int, int]
    learning_rate: tuple[float, float]
    num_leaves: tuple[int, int]
    min_child_samples: tuple[int, int] | None


WIDE = SearchSpace("wide", (50, 300), (3, 10), (0.01, 0.2), (20, 150), None)
RESTRICTED = SearchSpace("restricted", (50, 300), (3, 6), (0.01, 0.2), (20, 50), (20, 50))

N_TRIALS = 10
SEARCH_SEED = 256
MODEL_SEED = 99
N_FOLDS = 5
SHUFFLE_SEED = 100
SAMPLE_SIZE = 5000
SAMPLE_SEED = 99
DEFAULT_MIN_CHILD_SAMPLES = 20


@dataclass(frozen=True)
class ModelVersion:
    """A model version: its inputs are all columns of its feature table that have a role."""

    label: str
    table_version: int
    search: SearchSpace
    first_flag: str | None = None

    def _with_role(self, role: str) -> list[str]:
        table = FEATURE_TABLES[self.table_version].columns
        return [c for c in ROLES[role] if c in table]

    @property
    def numeric_inputs(self) -> list[str]:
        return self._with_role("number")

    @property
    def categorical_inputs(self) -> list[str]:
        return self._with_role("category")

    @property
    def passthrough(self) -> list[str]:
        """0/1 inputs that need no encoding, `first_flag` before the others."""
        return sorted(self._with_role("flag"), key=lambda c: c != self.first_flag)

    @property
    def inputs(self) -> list[str]:
        """Model inputs in model order."""
        cols = [*self.numeric_inputs, *self.categorical_inputs, *self.passthrough]
        if not cols:
            raise ValueError(f"model version {self.label} has no inputs")
        return cols

    @property
    def countable(self) -> bool:
        """All inputs are ratings, means of ratings or flags, so that few distinct rows exist."""
        return not self.categorical_inputs and not set(self.inputs) & set(NUMERIC_COLS)


MODEL_VERSIONS = {v.label: v for v in (
    ModelVersion("v1.0", 1, WIDE),
    ModelVersion("v1.1", 1, RESTRICTED),
    ModelVersion("v2.0", 2, RESTRICTED),
    ModelVersion("v2.1", 3, RESTRICTED),
    ModelVersion("v3.0", 4, RESTRICTED, first_flag="is_business_class"),
)}

DEFAULT_VERSION = "v3.0"


def model_version(label: str) -> ModelVersion:
    """Look a model version up by label: 'v3.0', '3.0', '3_0' and 'V3_0' all work."""
    text = str(label).strip().lower().replace("_", ".")
    if not text.startswith("v"):
        text = "v" + text
    try:
        return MODEL_VERSIONS[text]
    except KeyError:
        known = ", ".join(MODEL_VERSIONS)
        raise ValueError(f"unknown model version {label!r}; known: {known}") from None
