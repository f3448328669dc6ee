"""Declared schemas of the customer profile and the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 profile fields in export order, with their declared types.
PROFILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("days_since_first_order", T.LongType()),
    ("days_since_last_order", T.LongType()),
    ("is_newsletter_subscriber", T.StringType()),
    ("orders", T.LongType()),
    ("items", T.LongType()),
    ("cancels", T.LongType()),
    ("returns", T.LongType()),
    ("different_addresses", T.LongType()),
    ("shipping_addresses", T.LongType()),
    ("devices", T.LongType()),
    ("vouchers", T.LongType()),
    ("cc_payments", T.LongType()),
    ("paypal_payments", T.LongType()),
    ("afterpay_payments", T.LongType()),
    ("apple_payments", T.LongType()),
    ("female_items", T.LongType()),
    ("male_items", T.LongType()),
    ("unisex_items", T.LongType()),
    ("wapp_items", T.LongType()),
    ("wftw_items", T.LongType()),
    ("mapp_items", T.LongType()),
    ("wacc_items", T.LongType()),
    ("macc_items", T.LongType()),
    ("mftw_items", T.LongType()),
    ("wspt_items", T.LongType()),
    ("mspt_items", T.LongType()),
    ("curvy_items", T.LongType()),
    ("sacc_items", T.LongType()),
    ("msite_orders", T.LongType()),
    ("desktop_orders", T.LongType()),
    ("android_orders", T.LongType()),
    ("ios_orders", T.LongType()),
    ("other_device_orders", T.LongType()),
    ("work_orders", T.LongType()),
    ("home_orders", T.LongType()),
    ("parcelpoint_orders", T.LongType()),
    ("other_collection_orders", T.LongType()),
    ("average_discount_onoffer", T.DoubleType()),
    ("average_discount_used", T.DoubleType()),
    ("revenue", T.DoubleType()),
]

PROFILE_COLUMNS: list[str] = [name for name, _ in PROFILE_FIELDS]

PROFILE_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in PROFILE_FIELDS])

# The 12 columns kept in bronze, in bronze order.
BRONZE_COLUMNS: list[str] = [
    "customer_id",
    "days_since_first_order",
    "days_since_last_order",
    "orders",
    "items",
    "cc_payments",
    "female_items",
    "male_items",
    "desktop_orders",
    "android_orders",
    "ios_orders",
    "revenue",
]

# The 29 profile fields no report reads, dropped on the way to bronze.
UNUSED_COLUMNS: list[str] = [c for c in PROFILE_COLUMNS if c not in BRONZE_COLUMNS]

BRONZE_SCHEMA = T.StructType([PROFILE_SCHEMA[c] for c in BRONZE_COLUMNS])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# A file listing as Spark's binaryFile reader yields it.
DROP_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# The fixed schema of Spark's binaryFile reader, which a file stream must declare.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType(), True),
        T.StructField("member", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Visits to the site: what the sessions need of the table `events`.
EVENT_SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string"
