"""Declared schemas of the inputs and of the clickstream.

Readers never infer a schema: the nested event export is read with
``WEB_EVENTS`` so a missing or retyped field fails loudly instead of
silently changing the clickstream.
"""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAMS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)])
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", EVENT_PARAMS),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField(
            "geo",
            T.StructType([T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]),
        ),
        T.StructField("device", T.StructType([T.StructField("category", T.StringType())])),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("transaction_id", T.StringType()),
                ]
            ),
        ),
        T.StructField("export_date", T.DateType()),
    ]
)

DAILY_REVENUE_EXPORT = T.StructType(
    [
        T.StructField("stream_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

WEEKLY_REVENUE_EXPORT = T.StructType(
    [
        T.StructField("stream_id", T.StringType()),
        T.StructField("nth_week", T.StringType()),
        T.StructField("total_revenue", T.DoubleType()),
    ]
)

CLICKSTREAM = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("stream_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_next", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("num_items", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("logged_in", T.BooleanType()),
        T.StructField("transition", T.StringType()),
    ]
)

CLICKSTREAM_COLUMNS = [f.name for f in CLICKSTREAM.fields]
