"""Declared schemas of the raw inputs.  Reading under these avoids inference passes
and makes a drifted input fail at the scan instead of deep inside a job."""

from pyspark.sql import types as T

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department_name", T.StringType()),
])

CATEGORIES = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_department_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_category_id", T.IntegerType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("product_image", T.StringType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_customer_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_item_order_id", T.LongType()),
    T.StructField("order_item_product_id", T.LongType()),
    T.StructField("order_item_quantity", T.IntegerType()),
    T.StructField("order_item_subtotal", T.DoubleType()),
    T.StructField("order_item_price", T.DoubleType()),
])

DAILY_QUOTES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("adj_close", T.DoubleType()),
])

PERSON_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SALES_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

BY_TABLE = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "daily_quotes": DAILY_QUOTES,
    "person_lines": PERSON_LINES,
    "word_lines": WORD_LINES,
    "sales_lines": SALES_LINES,
    "posts": POSTS,
    "topic_messages": TOPIC_MESSAGES,
}
