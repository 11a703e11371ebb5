"""Declared schemas of every table the jobs read or write. Nothing is ever inferred."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AGE = DecimalType(5, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_FIELDS = (
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("age", AGE),
    ("gender", StringType()),
    ("country", StringType()),
    ("address", StringType()),
    ("phone", StringType()),
)

CRM_CUSTOMERS = _struct(*CUSTOMER_FIELDS)

EMG_READINGS = _struct(
    ("user_id", LongType()),
    ("prosthesis_type", StringType()),
    ("muscle_group", StringType()),
    ("signal_frequency", LongType()),
    ("signal_duration", LongType()),
    ("signal_amplitude", AGE),
    ("signal_time", TimestampNTZType()),
)

EMG_FEED_TEXT = _struct(
    ("line_id", LongType()),
    ("user_id", StringType()),
    ("prosthesis_type", StringType()),
    ("muscle_group", StringType()),
    ("signal_frequency", StringType()),
    ("signal_duration", StringType()),
    ("signal_amplitude", StringType()),
    ("signal_time", StringType()),
)

CRM_CDC_MESSAGES = _struct(
    ("topic", StringType()),
    ("kafka_partition", IntegerType()),
    ("kafka_offset", LongType()),
    ("msg_key", StringType()),
    ("value", StringType()),
    ("msg_ts", TimestampNTZType()),
)

DAILY_USAGE_REPORTS = _struct(
    ("user_id", LongType()),
    ("report_date", DateType()),
    ("total_signals", LongType()),
    ("avg_duration", DoubleType()),
    ("muscle_groups", StringType()),
    ("session_count", LongType()),
    ("avg_accuracy", DoubleType()),
    ("created_at", TimestampNTZType()),
)
DAILY_COLUMNS = tuple(f.name for f in DAILY_USAGE_REPORTS.fields)

STORED_REPORT_DOCS = _struct(
    ("object_name", StringType()),
    ("bucket", StringType()),
    ("last_modified", TimestampNTZType()),
    ("body", StringType()),
)

REPORT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("route", StringType()),
    ("user_header", StringType()),
    ("requested_at", TimestampNTZType()),
)

# The customer dimension kept from the change log: one row per id, newest version wins.
DIM_CUSTOMERS = _struct(
    *CUSTOMER_FIELDS,
    ("is_deleted", IntegerType()),
    ("updated_at", TimestampNTZType()),
    ("seq", LongType()),
)
DIM_COLUMNS = tuple(f.name for f in DIM_CUSTOMERS.fields)

# The stored dimension also keeps the partition of the winning change, to order equal offsets.
DIM_SNAPSHOT = _struct(
    *CUSTOMER_FIELDS,
    ("is_deleted", IntegerType()),
    ("updated_at", TimestampNTZType()),
    ("seq", LongType()),
    ("kafka_partition", IntegerType()),
)

# One user report, the document a report page shows.
REPORT = _struct(
    ("user_id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("total_sessions", LongType()),
    ("total_signals", LongType()),
    ("total_usage_time", DoubleType()),
    ("average_session_time", DoubleType()),
    ("muscle_groups", StringType()),
    ("average_accuracy", DoubleType()),
    ("last_activity", TimestampNTZType()),
    ("report_generated_at", TimestampNTZType()),
    ("has_data", BooleanType()),
    ("message", StringType()),
)
REPORT_COLUMNS = tuple(f.name for f in REPORT.fields)

MART = _struct(
    ("user_id", LongType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("gender", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("total_signals", IntegerType()),
    ("avg_signal_duration_sec", FloatType()),
    ("avg_signal_amplitude", FloatType()),
    ("max_frequency", IntegerType()),
    ("last_signal_time", TimestampNTZType()),
    ("muscle_usage_count", StringType()),
)
