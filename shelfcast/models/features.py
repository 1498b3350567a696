"""Feature set definitions for the tree models."""

from shelfcast.conventions import (
    DAILY_KEYS,
    PRODUCT_COLUMNS,
    PRODUCT_HIERARCHY,
    STORE_COLUMNS,
)
from shelfcast.functions.dates import DATE_PARTS
from shelfcast.models.encoding import FeatureSet
from shelfcast.operators.series import (
    PRIOR_SALES_COLUMNS,
    RECENT_SALES_COLUMNS,
    SERIES_STAT_COLUMNS,
)

# Key columns and date parts of a forecast request, plus the base price.
BASIC_FEATURES = FeatureSet(
    (*DAILY_KEYS, "year", "month", "day_of_week"), ("price_base",)
)

# Basic features plus the day of the month, product hierarchy and store attributes.
ENRICHED_FEATURES = BASIC_FEATURES + FeatureSet(
    ("day", *PRODUCT_COLUMNS, *STORE_COLUMNS)
)

# Represents each series by its summary statistics instead of its ids.
SERIES_STATS_FEATURES = FeatureSet(
    (*PRODUCT_COLUMNS, *STORE_COLUMNS), (*DATE_PARTS, *SERIES_STAT_COLUMNS)
)

# Features known well in advance of the forecast date.
PLANNED_FEATURES = FeatureSet(
    ("month", "day_of_week", *PRODUCT_HIERARCHY, *STORE_COLUMNS),
    ("is_holiday", "is_promoted"),
)

# Planned features plus sales history through the previous day (as in the feature matrix) or the previous month.
DAY_AHEAD_FEATURES = PLANNED_FEATURES + FeatureSet(
    numbers=("price_base", *RECENT_SALES_COLUMNS)
)
MONTH_AHEAD_FEATURES = PLANNED_FEATURES + FeatureSet(numbers=PRIOR_SALES_COLUMNS)

# Groups of related features, in the order in which their contribution is evaluated.
FEATURE_GROUPS = {
    "calendar": FeatureSet(("month", "day_of_week")),
    "store": FeatureSet(STORE_COLUMNS),
    "product": FeatureSet(PRODUCT_COLUMNS, ("price_base",)),
    "recent_sales": FeatureSet(numbers=RECENT_SALES_COLUMNS),
    "promotion": FeatureSet(numbers=("is_promoted",)),
}
