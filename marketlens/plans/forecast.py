"""Expected revenue per department for the days after the last order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import filters
from marketlens.plans.revenue import revenue_by_department
from marketlens.sources.tables import retail

LEAST_DAYS = 14
DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
FORECAST_SCHEMA = "department_name string, forecast_date date, forecast_revenue double"


def _as_day(text: str) -> F.Column:
    return F.when(F.col(text).rlike(DAY_PATTERN), F.col(text).try_cast("date"))


def weekday_trend(daily: DataFrame, key: str, days: int, ahead: int) -> DataFrame:
    """``(key, day, value)`` for the ``ahead`` days after a history of ``days`` days, by
    least squares: one level per weekday plus a constant change per day.

    ``daily(key, day, value)`` counts days from 0 and may leave out days of value 0.  The
    days of one weekday lie seven apart, so their number, mean and spread follow from
    ``days``, and the fit takes one grouped sum per weekday.
    """
    def count(weekday: F.Column) -> F.Column:
        return F.floor((F.lit(days - 1) - weekday) / 7) + 1

    def middle(day: str) -> F.Column:
        weekday = F.col(day) % 7
        return weekday + 3.5 * (count(weekday) - 1)

    numbers = [len(range(w, days, 7)) for w in range(7)]
    spread = sum(49 * n * (n * n - 1) / 12 for n in numbers)
    fit = daily.groupBy(key).agg(
        (F.sum((F.col("day") - middle("day")) * F.col("value")) / spread).alias("change"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("day") % 7 == w, F.col("value"))), F.lit(0.0)) / n
                  for w, n in enumerate(numbers)]).alias("levels"))
    return (fit.withColumn("day", F.explode(F.sequence(F.lit(days), F.lit(days + ahead - 1))))
            .select(key, "day", (F.get("levels", F.col("day") % 7)
                                 + F.col("change") * (F.col("day") - middle("day"))).alias("value")))


def department_revenue_forecast_job(spark: SparkSession, data_dir: str, ahead: int = 28) -> DataFrame:
    """Revenue that each department can expect on the ``ahead`` days after the last completed
    order, fitted to every day since the first one.  Days without sales count as 0; fewer than
    14 days give no forecast."""
    orders, *others = retail(spark, data_dir, "shop_orders", "order_lines", "products", "categories", "departments")
    completed = filters.with_status(orders, filters.COMPLETE).select(F.substring("order_date", 1, 10).alias("day"))
    first, last = completed.select(_as_day("day").alias("day")).agg(F.min("day"), F.max("day")).first()
    days = (last - first).days + 1 if first else 0
    if days < LEAST_DAYS:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    daily = (revenue_by_department(orders, *others).where(F.col("department_name").isNotNull())
             .select("department_name", F.datediff(_as_day("period"), F.lit(first)).alias("day"),
                     (F.coalesce("cents", F.lit(0)) / 100).alias("value"))
             .where(F.col("day").isNotNull()))
    return weekday_trend(daily, "department_name", days, ahead).select(
        "department_name", F.date_add(F.lit(first), F.col("day")).alias("forecast_date"),
        F.col("value").alias("forecast_revenue"))
