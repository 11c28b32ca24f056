"""Declared schemas of the customer tables."""

from pyspark.sql import types as T

# Text columns of a customer version, in table order.
NAME_COLUMNS = ["first_name", "last_name"]
CONTACT_COLUMNS = ["email", "phone", "address", "city", "country"]
TEXT_COLUMNS = NAME_COLUMNS + CONTACT_COLUMNS

# Order of the tie rule among versions sharing the newest created_at.
TIE_BREAK_COLUMNS = TEXT_COLUMNS

RAW_CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
    + [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("padding", T.StringType(), True),
    ]
)

# The raw columns the cleaning reads; padding is never read.
RAW_VERSION_COLUMNS = ["customer_id"] + TEXT_COLUMNS + ["created_at"]

SILVER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.IntegerType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in CONTACT_COLUMNS]
    + [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("full_name", T.StringType(), True),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

CUSTOMER_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS]
    + [
        T.StructField("created_at", T.TimestampNTZType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
)

# Rows parsed from landed CSV export files.
LANDED_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
    + [f for f in RAW_CUSTOMER_SCHEMA.fields if f.name != "padding"]
)

# The nine fields of an export file, in header order.
EXPORT_HEADER = RAW_VERSION_COLUMNS
