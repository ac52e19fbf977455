"""Declared schemas of every stored table and report.

Tables are always read with these schemas, never inferred, so a dirty file
cannot silently change a column type.
"""

from pyspark.sql import types as T

FEED_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("requested_id", T.LongType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

RAW = T.StructType(
    [
        T.StructField("comic_id", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("safe_title", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("transcript", T.StringType()),
        T.StructField("news", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("published_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("raw_json", T.StringType()),
    ]
)

DIM = T.StructType(
    [
        T.StructField("comic_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("safe_title", T.StringType()),
        T.StructField("alt", T.StringType()),
        T.StructField("img_url", T.StringType()),
        T.StructField("transcript", T.StringType()),
        T.StructField("news", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("published_date", T.DateType()),
        T.StructField("publish_year", T.LongType()),
        T.StructField("publish_month", T.LongType()),
        T.StructField("publish_day", T.LongType()),
        T.StructField("title_letter_count", T.LongType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("comic_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("review_score", T.DoubleType()),
        T.StructField("cost_eur", T.LongType()),
    ]
)

CHECK_REPORT = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failed_records", T.LongType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW.fields]
DIM_COLUMNS = [f.name for f in DIM.fields]
FACT_COLUMNS = [f.name for f in FACT.fields]

# The seven free-text columns of a comic, in table order.
TEXT_COLUMNS = ["title", "safe_title", "alt", "img_url", "transcript", "news", "link"]

STAGING_COLUMNS = [
    "comic_id",
    "title",
    "safe_title",
    "alt",
    "img_url",
    "transcript",
    "news",
    "link",
    "published_date",
    "year",
    "month",
    "day",
    "fetched_at",
    "title_letter_count",
]
