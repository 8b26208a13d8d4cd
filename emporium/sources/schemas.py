"""Declared schemas of the raw exports and of the cleaned order fact.

Inputs are always read under these schemas (never inferred): dates stay text
in the raw layer and money is DECIMAL.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
        T.StructField("discount_rate", T.DecimalType(4, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_region", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("ship_date", T.StringType()),
        T.StructField("promotion_id", T.StringType()),
        T.StructField("etl_time", T.TimestampType(), False),
    ]
)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("register_date", T.StringType()),
        T.StructField("etl_time", T.TimestampType(), False),
    ]
)

RAW_PROMOTIONS = T.StructType(
    [
        T.StructField("promotion_id", T.StringType(), False),
        T.StructField("promotion_name", T.StringType()),
        T.StructField("promotion_type", T.StringType()),
        T.StructField("discount_value", T.DecimalType(10, 2)),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("etl_time", T.TimestampType(), False),
    ]
)

#: Delivery reports; the warehouse keeps no copy of them.
RAW_DELIVERIES = T.StructType(
    [
        T.StructField("order_id", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("delivery_region", T.StringType()),
        T.StructField("etl_time", T.TimestampType(), False),
    ]
)

RAW_SCHEMAS = {
    "ods_orders_raw": RAW_ORDERS,
    "ods_customers_raw": RAW_CUSTOMERS,
    "ods_promotions_raw": RAW_PROMOTIONS,
}

# Columns of the cleaned order-line fact, in stored order.
FACT_COLUMNS = [
    "order_id",
    "line_no",
    "customer_id",
    "product_name",
    "category",
    "sub_category",
    "unit_price",
    "quantity",
    "total_amount",
    "actual_amount",
    "discount_rate",
    "payment_method",
    "order_status",
    "promotion_id",
    "order_date",
    "ship_date",
    "ship_interval",
    "order_year",
    "order_month",
    "order_weekday",
    "order_hour",
    "is_weekend",
    "is_promotion",
]
