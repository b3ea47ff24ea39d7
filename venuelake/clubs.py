"""Declarative configuration of the club-listing feed.

Every club-specific column name, key and mapping lives here; the operators
in :mod:`venuelake.operators` are schema-agnostic and receive these values as
arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Business day of the chain: the local calendar day in this zone.
LOCAL_ZONE = "Africa/Casablanca"

SERVICE_STRUCT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon_svg_slug", T.StringType()),
    ]
)

SLOT_STRUCT = T.StructType(
    [
        T.StructField(
            "table",
            T.StructType(
                [
                    T.StructField("weekday", T.StringType()),
                    T.StructField("time", T.StringType()),
                ]
            ),
        )
    ]
)

# The 22 fields of one listing record. Leaves that are converted later are
# kept as text so that a quoted number never turns silently into null.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("club_name", T.StringType()),
        T.StructField("address_first_line", T.StringType()),
        T.StructField("address_second_line", T.StringType()),
        T.StructField("city_state", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField(
            "prices",
            T.MapType(T.StringType(), T.StructType([T.StructField("value", T.StringType())])),
        ),
        T.StructField("plan_names", T.ArrayType(T.StringType())),
        T.StructField("schedules", T.MapType(T.StringType(), T.ArrayType(SLOT_STRUCT))),
        T.StructField("facilities", T.ArrayType(SERVICE_STRUCT)),
        T.StructField("features", T.ArrayType(SERVICE_STRUCT)),
        T.StructField("activities", T.ArrayType(SERVICE_STRUCT)),
        T.StructField(
            "promotion",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("title", T.StringType()),
                    T.StructField("kind", T.StringType()),
                ]
            ),
        ),
        T.StructField("opened", T.StringType()),
        T.StructField("franchise", T.StringType()),
        T.StructField("sales_available", T.StringType()),
        T.StructField("picture_url", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("scraped_at", T.StringType()),
    ]
)

LISTING_FIELDS = [f.name for f in LISTING_SCHEMA.fields]

# Landed bronze records: the listing plus the run-date partition columns.
BRONZE_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

KEY_TEXT = "location_id"
TIME_TEXT = "scraped_at"

# Text columns trimmed of ASCII spaces in the silver club table.
TRIMMED_COLUMNS = [
    "club_name",
    "address_first_line",
    "address_second_line",
    "city_state",
    "distance",
    "permalink",
    "picture_url",
    "source_url",
]

COORDINATE_COLUMNS = ["latitude", "longitude"]
FLAG_COLUMNS = ["opened", "franchise", "sales_available"]

# Headline plans: (plan label, key in `prices`, silver column).
PRICE_PLANS = [
    ("smart", "smart", "price_smart"),
    ("black", "black", "price_black"),
    ("fit", "fit", "price_fit"),
    ("black_no_commitment", "black_sin_permanencia", "price_black_no_commitment"),
]
PRICE_COLUMNS = [column for _, _, column in PRICE_PLANS]

# Schedule day keys as the API sends them, and the day name each one maps to.
# Any other key (an accented variant, a holiday key) is dropped.
DAY_NAMES = {
    "Lun": "Monday",
    "Mar": "Tuesday",
    "Mie": "Wednesday",
    "Jue": "Thursday",
    "Vie": "Friday",
    "Sáb": "Saturday",
    "Dom": "Sunday",
}

# Service collections: (kind, array column in the listing, silver prefix).
SERVICE_KINDS = [
    ("facility", "facilities", "facility"),
    ("feature", "features", "feature"),
    ("activity", "activities", "activity"),
]

SILVER_CLUB_COLUMNS = [
    "run_date",
    "location_id",
    "club_name",
    "address_first_line",
    "address_second_line",
    "city_state",
    "latitude",
    "longitude",
    "distance",
    "opened",
    "franchise",
    "sales_available",
    "permalink",
    "picture_url",
    *PRICE_COLUMNS,
    "promotion_id",
    "promotion_name",
    "promotion_title",
    "promotion_kind",
    "scraped_at",
    "source_url",
]

# Silver table name -> key columns of its declared grain (run_date aside).
SILVER_GRAINS = {
    "clubs": ["location_id"],
    "facilities": ["location_id", "facility_id"],
    "features": ["location_id", "feature_id"],
    "activities": ["location_id", "activity_id"],
    "club_plans": ["location_id", "plan_name"],
    "schedules": ["location_id", "day_name", "opening_hours"],
}
SILVER_TABLES = list(SILVER_GRAINS)

GOLD_MODELS = [
    "dim_club",
    "dim_facility",
    "dim_feature",
    "dim_activity",
    "dim_plan",
    "bridge_club_facility",
    "bridge_club_feature",
    "bridge_club_activity",
    "bridge_club_plan",
    "fact_schedule",
]

# Attributes whose changes open a new version in the club history.
TRACKED_ATTRIBUTES = [
    "club_name",
    "city_state",
    "opened",
    "franchise",
    "sales_available",
    *PRICE_COLUMNS,
    "promotion_id",
]
