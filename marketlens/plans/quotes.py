"""Daily price series: mean close per symbol and overall, and weekly mean close in
windows aligned to the epoch (Thursdays), to Mondays, or Mondays of one year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.windows import date_window_start
from marketlens.sources.tables import read_table

MONDAY_OFFSET_DAYS = 4  # 1970-01-01 was a Thursday; 1970-01-05 the first Monday.

# Closing prices are summed as exact decimals with ten places and converted to a
# double once, so sums and means do not depend on the order rows are added in.
EXACT = "decimal(38,10)"


def _exact_sum(c: str) -> F.Column:
    return F.sum(F.col(c).cast(EXACT)).cast("double")


def _quotes(spark, data_dir):
    """Distinct quotes; copies share symbol and trade date and are collapsed map-side."""
    q = read_table(spark, data_dir, "daily_quotes").select("symbol", "trade_date", "close")
    return q.distinct()


def mean_close(quotes: DataFrame) -> DataFrame:
    """Mean, sum and count of non-null closes per symbol, plus an all-symbols row
    whose symbol is null."""
    valid = quotes.where(F.col("close").isNotNull())
    sums = valid.rollup("symbol").agg(_exact_sum("close").alias("sum_close"),
                                      F.count("*").alias("days"))
    return sums.select("symbol", (F.col("sum_close") / F.col("days")).alias("mean_close"),
                       "sum_close", "days")


def mean_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_close(_quotes(spark, data_dir))


def weekly_average_close(quotes: DataFrame, offset_days: int = 0) -> DataFrame:
    """Mean close (nulls ignored) and row count per symbol and 7-day window."""
    start = date_window_start("trade_date", 7, offset_days)
    return (quotes.groupBy("symbol", start.alias("window_start"))
            .agg(_exact_sum("close").alias("_sum"), F.count("close").alias("_closes"),
                 F.count("*").alias("day_count"))
            .select("symbol", "window_start", F.date_add("window_start", 7).alias("window_end"),
                    (F.col("_sum") / F.col("_closes")).alias("avg_close"), "day_count"))


def quotes_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Distinct quotes from a price file with a header line and inferred column types
    (``symbol``, ``trade_date`` and ``close`` are the columns used)."""
    from marketlens.sources.files import read_csv_inferred
    q = read_csv_inferred(spark, path).select(
        F.col("symbol").cast("string"), F.col("trade_date").cast("date"),
        F.col("close").cast("double"))
    return q.distinct()


def weekly_average_close_from_csv(spark: SparkSession, path: str,
                                  offset_days: int = 0) -> DataFrame:
    """Weekly mean close of a price file read with its header and inferred types."""
    return weekly_average_close(quotes_from_csv(spark, path), offset_days)


def weekly_average_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean close, windows aligned to 1970-01-01, so weeks start on Thursday."""
    return weekly_average_close(_quotes(spark, data_dir), 0)


def weekly_average_close_monday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean close, windows shifted four days so that weeks start on Monday."""
    return weekly_average_close(_quotes(spark, data_dir), MONDAY_OFFSET_DAYS)


def weekly_average_close_in_year_job(spark: SparkSession, data_dir: str,
                                     year: int = 2016) -> DataFrame:
    """Monday weeks that start in ``year``; the partial last week is kept.

    The date range is filtered before the aggregate, so the scan skips other years.
    """
    first, last = dt.date(year, 1, 1), dt.date(year + 1, 1, 1) + dt.timedelta(days=6)
    q = _quotes(spark, data_dir).where((F.col("trade_date") >= F.lit(first))
                                       & (F.col("trade_date") < F.lit(last)))
    weekly = weekly_average_close(q, MONDAY_OFFSET_DAYS)
    return weekly.where(F.year("window_start") == year)


def symbol_performance(quotes: DataFrame) -> DataFrame:
    """Return, volatility and worst fall per symbol over its closes above 0.

    A daily return compares a close with the one before it, however many days lie
    between; volatility is their sample standard deviation, null for fewer than two.  The
    worst fall is measured from the highest close so far.  A symbol has at most one
    row per day, so one task orders a few ten thousand rows for it, however large the table.
    """
    days = quotes.where((F.col("close") > 0) & ~F.isnan("close"))
    so_far = Window.partitionBy("symbol").orderBy("trade_date")
    moves = days.select("symbol", "trade_date", "close",
                        (F.col("close") / F.lag("close").over(so_far) - 1).alias("daily_return"),
                        (1 - F.col("close") / F.max("close").over(so_far)).alias("fall"))
    return moves.groupBy("symbol").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        (F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1).alias("total_return"),
        F.stddev_samp("daily_return").alias("volatility"), F.max("fall").alias("max_drawdown"))


def symbol_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every symbol did over the whole price table."""
    return symbol_performance(_quotes(spark, data_dir))


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

_Q = "q AS (SELECT DISTINCT symbol, trade_date, close FROM daily_quotes)"

MEAN_CLOSE_SQL = f"""WITH {_Q}
SELECT symbol, CAST(SUM(CAST(close AS DECIMAL(38,10))) AS DOUBLE) / COUNT(*) AS mean_close,
       CAST(SUM(CAST(close AS DECIMAL(38,10))) AS DOUBLE) AS sum_close, COUNT(*) AS days
FROM q WHERE close IS NOT NULL GROUP BY ROLLUP (symbol)"""


def _weekly_sql(offset: int, year_filter: str = "") -> str:
    return f"""WITH {_Q},
w AS (SELECT symbol, close,
        DATE '1970-01-01' + CAST((trade_date - DATE '1970-01-01')
          - (((trade_date - DATE '1970-01-01') - {offset}) % 7 + 7) % 7 AS INTEGER) AS window_start
      FROM q)
SELECT symbol, window_start, CAST(window_start + 7 AS DATE) AS window_end,
       CAST(SUM(CAST(close AS DECIMAL(38,10))) AS DOUBLE) / COUNT(close) AS avg_close,
       COUNT(*) AS day_count
FROM w {year_filter} GROUP BY symbol, window_start"""


WEEKLY_AVERAGE_CLOSE_SQL = _weekly_sql(0)
WEEKLY_AVERAGE_CLOSE_MONDAY_SQL = _weekly_sql(4)
WEEKLY_AVERAGE_CLOSE_IN_YEAR_SQL = _weekly_sql(4, "WHERE year(window_start) = 2016")
