"""Field lists, types and fixed texts of the ad event data model."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

# The three event types the pipeline accepts, case-sensitive.
EVENT_TYPES = ("impression", "click", "conversion")

# The eight identity fields every event must carry, in validation order.
IDENTITY_FIELDS = ("event_id", "event_type", "event_time", "ingestion_time",
                   "user_id", "campaign_id", "ad_id", "advertiser_id")

TIME_FIELDS = ("event_time", "ingestion_time")
MONEY_FIELDS = ("cost", "revenue", "conversion_value")
OPTIONAL_TEXT_FIELDS = ("session_id", "category", "device_type", "os", "country", "placement")

# The 19 fields of a typed ad event, in storage order.
EVENT_FIELDS = ("event_id", "event_type", "event_time", "ingestion_time", "user_id",
                "session_id", "campaign_id", "ad_id", "advertiser_id", "category",
                "device_type", "os", "country", "placement", "cost", "revenue",
                "conversion_id", "conversion_value", "attributed_click_id")

TEXT_FIELDS = tuple(f for f in EVENT_FIELDS if f not in TIME_FIELDS + MONEY_FIELDS)


def event_type_of(name: str) -> T.DataType:
    if name in TIME_FIELDS:
        return T.TimestampType()
    if name in MONEY_FIELDS:
        return MONEY
    return T.StringType()


EVENT_SCHEMA = T.StructType([T.StructField(f, event_type_of(f)) for f in EVENT_FIELDS])

# Validation messages (pipeline profile and strict profile share these texts).
MSG_UNDECODABLE = "payload is not a valid ad event"
MSG_NULL_EVENT = "event is required"
MSG_EVENT_TYPE = "event_type must be one of: impression, click, conversion"
MSG_CONVERSION_ID = "conversion_id is required for conversion events"


def msg_required(field: str) -> str:
    return f"{field} is required"


def msg_non_negative(field: str) -> str:
    return f"{field} must be greater than or equal to 0"


def msg_numeric(field: str) -> str:
    return f"{field} must be numeric"


def msg_finite(field: str) -> str:
    return f"{field} must be finite"


def msg_datetime(field: str) -> str:
    return f"{field} must be a valid ISO-8601 datetime"


# The five additive measures of every metric grain.
MEASURES = ("impressions", "clicks", "conversions", "cost", "revenue")
RATES = ("ctr", "cvr", "roas")

METRIC_COLUMNS = ("impressions", "clicks", "conversions", "ctr", "cvr", "cost", "revenue", "roas")

# Arrival order of messages on the raw topic, and the message id.
RAW_ORDER = ("kafka_timestamp", "kafka_partition", "kafka_offset")
RAW_ID = ("kafka_partition", "kafka_offset")

# Dedup defaults: event ids live 24 hours, conversion keys 168 hours.
EVENT_ID_TTL_HOURS = 24
CONVERSION_TTL_HOURS = 168
# Watermark delay behind the newest valid event time.
WATERMARK_DELAY_MS = 10 * 60 * 1000

# Gold table names used in counts and reports.
GOLD_TABLES = ("gold_campaign_metrics_minutely", "gold_campaign_metrics_hourly",
               "gold_campaign_metrics_daily", "gold_advertiser_mart_daily")
