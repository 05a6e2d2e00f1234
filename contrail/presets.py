"""Column names and default parameters of the airline passenger-satisfaction data.

The operators are written for any table; this module binds them to the
survey's schema and to the project's configured defaults.
"""

from __future__ import annotations

ID = "ID"
LABEL = "satisfaction"

# The 14 post-flight ratings; they are answered after the flight and leak the label.
RATING_COLUMNS = [
    "departure_and_arrival_time_convenience",
    "ease_of_online_booking",
    "check_in_service",
    "online_boarding",
    "gate_location",
    "on_board_service",
    "seat_comfort",
    "leg_room_service",
    "cleanliness",
    "food_and_drink",
    "in_flight_service",
    "in_flight_wifi_service",
    "in_flight_entertainment",
    "baggage_handling",
]

ARRIVAL_DELAY = "arrival_delay"
DEPARTURE_DELAY = "departure_delay"
RAW_DELAYS = [DEPARTURE_DELAY, ARRIVAL_DELAY]
ARRIVAL_DELAY_LOG = "arrival_delay_log"
DEPARTURE_DELAY_LOG = "departure_delay_log"

# Columns removed by cleaning, in the order cleaning drops them.
DROPPED_COLUMNS = [ID, *RATING_COLUMNS, *RAW_DELAYS]

# Label text (after trimming and lower-casing) and its class.
LABEL_CODES = {"satisfied": 1, "neutral or dissatisfied": 0}
LABEL_NAMES = {1: "satisfied", 0: "neutral or dissatisfied"}
# Spellings the survey is supposed to use.
STANDARD_LABELS = ["Satisfied", "Neutral or Dissatisfied"]

CATEGORICAL_FEATURES = ["gender", "customer_type", "type_of_travel", "travel_class"]
NUMERIC_FEATURES = ["age", "flight_distance", ARRIVAL_DELAY_LOG, DEPARTURE_DELAY_LOG]
CLEANED_COLUMNS = [
    "gender",
    "age",
    "customer_type",
    "type_of_travel",
    "travel_class",
    "flight_distance",
    LABEL,
    ARRIVAL_DELAY_LOG,
    DEPARTURE_DELAY_LOG,
]
FEATURES = [c for c in CLEANED_COLUMNS if c != LABEL]

# Split settings: share held out, share of the holdout used as test, seed.
HOLDOUT_SHARE = 0.30
TEST_SHARE_OF_HOLDOUT = 0.50
SPLIT_SEED = 42
SPLIT_NAMES = ("train", "validation", "test")

# Baseline forest settings.
FOREST_TREES = 100
FOREST_MAX_DEPTH = 10
FOREST_MIN_SPLIT = 5
FOREST_SEED = 42

# Model search settings.
SEARCH_METRIC = "f1"
SEARCH_PRESETS = "good_quality"
SEARCH_TIME_LIMIT = 300
# Metrics where lower is better; they are negated for ranking and reported positive.
NEGATED_METRICS = ["root_mean_squared_error", "mean_squared_error", "mean_absolute_error", "median_absolute_error"]

# Synthesis settings.
SYNTHETIC_ROWS = 500
SYNTHETIC_DEFAULT_ROWS = 100
DASHBOARD_SAMPLE_ROWS = 500
DASHBOARD_DRAW_ROWS = 1000

# Scoring request fields: (name in the request, alternative name, cleaned column, type).
REQUEST_FIELDS = [
    ("Gender", None, "gender", "string"),
    ("Age", None, "age", "integer"),
    ("Customer Type", "customer_type", "customer_type", "string"),
    ("Type of Travel", "type_of_travel", "type_of_travel", "string"),
    ("Class", None, "travel_class", "string"),
    ("Flight Distance", "flight_distance", "flight_distance", "integer"),
    ("arrival_delay_log", None, ARRIVAL_DELAY_LOG, "number"),
    ("departure_delay_log", None, DEPARTURE_DELAY_LOG, "number"),
]
# Allowed values of the enumerated request fields.
REQUEST_ALLOWED_VALUES = {
    "Gender": ["Female", "Male"],
    "Customer Type": ["First-time", "Returning"],
    "Type of Travel": ["Business", "Personal"],
    "Class": ["Business", "Economy", "Economy Plus"],
}
# Inclusive ranges of the numeric request fields.
REQUEST_RANGES = {
    "Age": (1, 120),
    "Flight Distance": (1, 10000),
    "arrival_delay_log": (0.0, 10.0),
    "departure_delay_log": (0.0, 10.0),
}

# Stored schema of the raw survey table.
SURVEY_SCHEMA = ", ".join(
    ["`ID` bigint", "gender string", "age bigint", "customer_type string", "type_of_travel string",
     "travel_class string", "flight_distance bigint", "departure_delay bigint", "arrival_delay double"]
    + [f"{c} bigint" for c in RATING_COLUMNS] + ["satisfaction string"]
)
