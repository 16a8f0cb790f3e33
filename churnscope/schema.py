"""Column names and Spark schemas shared by every job.

A subscriber account has 19 descriptive attributes and a text label. The
16 numeric attributes, in schema order, form the feature vector; the three
text attributes are reported on but are not model features.
"""

from pyspark.sql import types as T

# The 19 account attributes in schema order, with their Spark types.
ATTRIBUTE_TYPES = [
    ("state", T.StringType()),
    ("account_length", T.LongType()),
    ("area_code", T.LongType()),
    ("international_plan", T.StringType()),
    ("voice_mail_plan", T.StringType()),
    ("number_vmail_messages", T.LongType()),
    ("total_day_minutes", T.DoubleType()),
    ("total_day_calls", T.LongType()),
    ("total_day_charge", T.DoubleType()),
    ("total_eve_minutes", T.DoubleType()),
    ("total_eve_calls", T.LongType()),
    ("total_eve_charge", T.DoubleType()),
    ("total_night_minutes", T.DoubleType()),
    ("total_night_calls", T.LongType()),
    ("total_night_charge", T.DoubleType()),
    ("total_intl_minutes", T.DoubleType()),
    ("total_intl_calls", T.LongType()),
    ("total_intl_charge", T.DoubleType()),
    ("customer_service_calls", T.DoubleType()),
]

ATTRIBUTES = [name for name, _ in ATTRIBUTE_TYPES]
TEXT_ATTRIBUTES = [n for n, t in ATTRIBUTE_TYPES if isinstance(t, T.StringType)]
LONG_ATTRIBUTES = [n for n, t in ATTRIBUTE_TYPES if isinstance(t, T.LongType)]
DOUBLE_ATTRIBUTES = [n for n, t in ATTRIBUTE_TYPES if isinstance(t, T.DoubleType)]
FEATURES = [n for n, t in ATTRIBUTE_TYPES if not isinstance(t, T.StringType)]

# Columns that describe a subscriber in the leaver / stayer listings.
DESCRIPTIVE = ["state", "account_length", "area_code", "international_plan", "voice_mail_plan"]

LABEL = "label"
RAW_LABEL = "churn"
LABEL_INDEX = "label_index"
# Fixed label mapping: the text label of a subscriber who left is 'True'.
LABEL_VALUES = {"False": 0.0, "True": 1.0}

ACCOUNT_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(n, t) for n, t in ATTRIBUTE_TYPES]
    + [T.StructField(RAW_LABEL, T.StringType())]
)

# Export files carry the 20 columns without customer_id, bound by position.
EXPORT_COLUMNS = ATTRIBUTE_TYPES + [(RAW_LABEL, T.StringType())]

MESSAGE_IDENTITY = ["topic", "kafka_partition", "kafka_offset"]

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in ATTRIBUTE_TYPES]
    + [
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField(LABEL_INDEX, T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
    ]
)

STORE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("customer_id", T.LongType()),
    ]
    + [T.StructField(n, t) for n, t in ATTRIBUTE_TYPES]
    + [
        T.StructField(LABEL_INDEX, T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
    ]
)

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("message_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def normalize_name(name: str) -> str:
    """Export header name to column name: 'Total day minutes' -> 'total_day_minutes'."""
    return name.strip().lower().replace(" ", "_")
