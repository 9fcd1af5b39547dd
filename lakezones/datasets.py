"""Declared columns of every dataset in the lake.

Raw zones keep every value as text in a declared column order, bound by
name, so a reordered CSV header can never shift values into the wrong
column.  Typing happens once, in the cleanse step.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

TRANSACTION_COLUMNS = (
    "transaction_id", "user_id", "product_id", "date", "quantity",
    "total_amount", "payment_method",
)

AD_COLUMNS = (
    "campaign_id", "campaign_name", "ad_set_name", "ad_id", "ad_name",
    "platform", "objective", "start_date", "end_date", "budget",
    "impressions", "clicks", "ctr", "cpc", "conversions", "conversion_rate",
    "cost_per_conversion",
)

LOG_COLUMNS = ("date", "content")

SOCIAL_POST_COLUMNS = (
    "post_id", "user_id", "content", "hashtags", "mentions", "timestamp",
)

USER_ACTION_COLUMNS = ("log_id", "user_id", "action", "timestamp")

PRODUCT_COLUMNS = (
    "id", "title", "price", "description", "category", "image", "rating",
    "product_id",
)

USER_COLUMNS = (
    "address", "id", "email", "username", "password", "name", "phone", "__v",
    "customer_unique_id", "customer_zip_code_prefix",
)

# Topic of each routed dataset and the field its raw-zone day comes from.
DAY_FIELD = {
    "transactions": "date",
    "ads": "start_date",
    "logs": "date",
    "social_posts": "timestamp",
}

# Landing routes: the first of these substrings found in a file's path
# (relative to the landing root) decides its topic.  Order matters.
ROUTES = (
    ("transactions", "transactions"),
    ("social_posts", "social_posts"),
    ("ads", "ads"),
    ("server_logs", "logs"),
)

# Extensions a landing file may have to be ingested (case-sensitive).
LANDING_EXTENSIONS = (".csv", ".json", ".txt")

# Fields of each topic's JSON payload, in declared order.
TOPIC_FIELDS = {
    "transactions": TRANSACTION_COLUMNS,
    "ads": AD_COLUMNS,
    "logs": LOG_COLUMNS,
    "social_posts": SOCIAL_POST_COLUMNS,
}


def text_schema(columns: tuple[str, ...]) -> StructType:
    """All-string schema of a raw dataset."""
    return StructType([StructField(c, StringType(), True) for c in columns])
