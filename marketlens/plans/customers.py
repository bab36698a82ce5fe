"""Customer cohorts: set operations between two months' customers, month-to-month
retention and new customers per month.

Set operations read the orders once: each customer gets one flag per month from a
single grouped aggregate, instead of one scan and one shuffle per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import dates
from marketlens.operators import dedup, filters
from marketlens.sources.tables import read_table

FIRST_MONTH = "2013-08"
SECOND_MONTH = "2013-09"


def _orders(spark, data_dir):
    return read_table(spark, data_dir, "shop_orders")


def month_flags(orders: DataFrame, first: str, second: str) -> DataFrame:
    """Per customer with an order in either month: ``in_first`` and ``in_second``."""
    month = dates.month_of("order_date")
    return (orders.where(F.col("order_date").startswith(first)
                         | F.col("order_date").startswith(second))
            .groupBy("order_customer_id")
            .agg(F.max(month == first).alias("in_first"), F.max(month == second).alias("in_second")))


def customers_in_both_job(spark: SparkSession, data_dir: str, first: str = FIRST_MONTH,
                          second: str = SECOND_MONTH) -> DataFrame:
    """Distinct customers with an order in both months."""
    return (month_flags(_orders(spark, data_dir), first, second)
            .where(F.col("in_first") & F.col("in_second")).select("order_customer_id"))


def customers_in_either_job(spark: SparkSession, data_dir: str, first: str = FIRST_MONTH,
                            second: str = SECOND_MONTH) -> DataFrame:
    """Distinct customers with an order in at least one of the months."""
    return month_flags(_orders(spark, data_dir), first, second).select("order_customer_id")


def customers_only_in_first_job(spark: SparkSession, data_dir: str, first: str = FIRST_MONTH,
                                second: str = SECOND_MONTH) -> DataFrame:
    """Distinct customers with an order in the first month and none in the second."""
    return (month_flags(_orders(spark, data_dir), first, second)
            .where(F.col("in_first") & ~F.col("in_second")).select("order_customer_id"))


def customers_union_all_job(spark: SparkSession, data_dir: str, first: str = FIRST_MONTH,
                            second: str = SECOND_MONTH) -> DataFrame:
    """The customer id of every distinct order of the first month followed by those of
    the second, repeats kept (the same month twice counts its orders twice)."""
    orders = dedup.distinct_orders(
        _orders(spark, data_dir)
        .where(F.col("order_date").startswith(first) | F.col("order_date").startswith(second))
        .select("order_id", "order_customer_id", dates.month_of("order_date").alias("m")))
    return (orders.where(F.col("m") == first).select("order_customer_id")
            .unionByName(orders.where(F.col("m") == second).select("order_customer_id")))


def _month_index(month) -> F.Column:
    """``yyyy-MM`` as the integer ``year * 12 + month - 1`` (null when unreadable)."""
    return (F.substring(month, 1, 4).try_cast("int") * 12
            + F.substring(month, 6, 2).try_cast("int") - 1)


def _month_of_index(index) -> F.Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"),
                           (F.pmod(index, F.lit(12)) + 1).cast("int"))


def monthly_customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: distinct customers, and how many of them order again the next month.

    Customer-month pairs are made distinct first, with a map-side partial step, so a
    customer with a huge number of orders reaches the ``lead`` window as at most one
    row per month.
    """
    pairs = (filters.dated(_orders(spark, data_dir))
             .select("order_customer_id", dates.month_of("order_date").alias("order_month"))
             .distinct())
    w = Window.partitionBy("order_customer_id").orderBy("order_month")
    nxt = F.lead("order_month").over(w)
    flagged = pairs.withColumn(
        "retained", (_month_index(nxt) == _month_index(F.col("order_month")) + 1).cast("int"))
    return (flagged.groupBy("order_month")
            .agg(F.count("*").alias("customers"),
                 F.coalesce(F.sum("retained"), F.lit(0)).cast("long").alias("retained_next_month")))


def new_customers_per_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customers whose earliest dated order falls in each month."""
    # The minimum is taken over an integer month index, which keeps the aggregate a
    # hash aggregate (a minimum over strings falls back to sorting).
    first = (filters.dated(_orders(spark, data_dir))
             .groupBy("order_customer_id")
             .agg(F.min(_month_index(dates.month_of("order_date"))).alias("first_month")))
    return (first.groupBy("first_month").agg(F.count("*").alias("new_customers"))
            .select(_month_of_index(F.col("first_month")).alias("order_month"), "new_customers"))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

_MONTHS = """o AS (SELECT DISTINCT order_id, order_customer_id, substr(order_date, 1, 7) AS m
FROM shop_orders WHERE order_date IS NOT NULL)"""

CUSTOMERS_IN_BOTH_SQL = f"""WITH {_MONTHS}
SELECT order_customer_id FROM o WHERE m = '2013-08'
INTERSECT SELECT order_customer_id FROM o WHERE m = '2013-09'"""

CUSTOMERS_IN_EITHER_SQL = f"""WITH {_MONTHS}
SELECT order_customer_id FROM o WHERE m = '2013-08'
UNION SELECT order_customer_id FROM o WHERE m = '2013-09'"""

CUSTOMERS_ONLY_IN_FIRST_SQL = f"""WITH {_MONTHS}
SELECT order_customer_id FROM o WHERE m = '2013-08'
EXCEPT SELECT order_customer_id FROM o WHERE m = '2013-09'"""

CUSTOMERS_UNION_ALL_SQL = f"""WITH {_MONTHS}
SELECT order_customer_id FROM o WHERE m = '2013-08'
UNION ALL SELECT order_customer_id FROM o WHERE m = '2013-09'"""

MONTHLY_CUSTOMER_RETENTION_SQL = f"""WITH {_MONTHS},
p AS (SELECT DISTINCT order_customer_id, m,
        CAST(substr(m, 1, 4) AS INTEGER) * 12 + CAST(substr(m, 6, 2) AS INTEGER) AS k FROM o)
SELECT a.m AS order_month, COUNT(*) AS customers,
       COUNT(b.order_customer_id) AS retained_next_month
FROM p a LEFT JOIN p b ON b.order_customer_id = a.order_customer_id AND b.k = a.k + 1
GROUP BY 1"""

NEW_CUSTOMERS_PER_MONTH_SQL = f"""WITH {_MONTHS},
f AS (SELECT order_customer_id, MIN(m) AS order_month FROM o GROUP BY 1)
SELECT order_month, COUNT(*) AS new_customers FROM f GROUP BY 1"""
