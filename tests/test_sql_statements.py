"""Every job compared with the SQL statement of its result, run by DuckDB over the
sf0.01 tables and over the small tables with nulls, repeats and repeated keys."""

import pytest

from marketlens.plans import (audit, baskets, catalog, customers, ingest, lines, orders, people, quotes, revenue,
                              text)
from marketlens.streaming import jobs as streams
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (revenue.daily_average_order_revenue_job, revenue.DAILY_AVERAGE_ORDER_REVENUE_SQL),
    (revenue.daily_revenue_job, revenue.DAILY_REVENUE_SQL),
    (revenue.daily_revenue_by_department_job, revenue.DAILY_REVENUE_BY_DEPARTMENT_SQL),
    (revenue.monthly_revenue_by_department_job, revenue.MONTHLY_REVENUE_BY_DEPARTMENT_SQL),
    (revenue.top_products_by_revenue_job, revenue.TOP_PRODUCTS_BY_REVENUE_SQL),
    (revenue.revenue_job_metrics_job, revenue.REVENUE_JOB_METRICS_SQL),
    (orders.completed_orders_job, orders.COMPLETED_ORDERS_SQL),
    (orders.orders_in_month_job, orders.ORDERS_IN_MONTH_SQL),
    (orders.closed_or_complete_orders_in_month_job, orders.CLOSED_OR_COMPLETE_ORDERS_IN_MONTH_SQL),
    (orders.distinct_order_statuses_job, orders.DISTINCT_ORDER_STATUSES_SQL),
    (orders.orders_per_status_job, orders.ORDERS_PER_STATUS_SQL),
    (orders.daily_order_status_counts_job, orders.DAILY_ORDER_STATUS_COUNTS_SQL),
    (orders.order_date_keys_job, orders.ORDER_DATE_KEYS_SQL),
    (orders.order_item_dates_job, orders.ORDER_ITEM_DATES_SQL),
    (orders.orders_with_items_job, orders.ORDERS_WITH_ITEMS_SQL),
    (orders.items_with_orders_job, orders.ITEMS_WITH_ORDERS_SQL),
    (orders.orders_without_items_job, orders.ORDERS_WITHOUT_ITEMS_SQL),
    (lines.order_revenue_job, lines.ORDER_REVENUE_SQL),
    (lines.order_min_item_job, lines.ORDER_MIN_ITEM_SQL),
    (lines.order_revenue_and_count_job, lines.ORDER_REVENUE_AND_COUNT_SQL),
    (lines.order_revenue_and_max_job, lines.ORDER_REVENUE_AND_MAX_SQL),
    (lines.order_items_ranked_job, lines.ORDER_ITEMS_RANKED_SQL),
    (lines.largest_item_subtotal_job, lines.LARGEST_ITEM_SUBTOTAL_SQL),
    (lines.global_line_stats_job, lines.GLOBAL_LINE_STATS_SQL),
    (lines.total_item_revenue_job, lines.TOTAL_ITEM_REVENUE_SQL),
    (lines.product_departments_job, lines.PRODUCT_DEPARTMENTS_SQL),
    (lines.items_with_department_job, lines.ITEMS_WITH_DEPARTMENT_SQL),
    (catalog.priced_products_job, catalog.PRICED_PRODUCTS_SQL),
    (catalog.top_priced_products_per_category_job, catalog.TOP_PRICED_PRODUCTS_PER_CATEGORY_SQL),
    (catalog.top_price_levels_per_category_job, catalog.TOP_PRICE_LEVELS_PER_CATEGORY_SQL),
    (catalog.products_by_category_price_job, catalog.PRODUCTS_BY_CATEGORY_PRICE_SQL),
    (catalog.top_priced_products_job, catalog.TOP_PRICED_PRODUCTS_SQL),
    (catalog.category_sizes_job, catalog.CATEGORY_SIZES_SQL),
    (customers.customers_in_both_job, customers.CUSTOMERS_IN_BOTH_SQL),
    (customers.customers_in_either_job, customers.CUSTOMERS_IN_EITHER_SQL),
    (customers.customers_only_in_first_job, customers.CUSTOMERS_ONLY_IN_FIRST_SQL),
    (customers.customers_union_all_job, customers.CUSTOMERS_UNION_ALL_SQL),
    (customers.monthly_customer_retention_job, customers.MONTHLY_CUSTOMER_RETENTION_SQL),
    (customers.new_customers_per_month_job, customers.NEW_CUSTOMERS_PER_MONTH_SQL),
    (quotes.mean_close_job, quotes.MEAN_CLOSE_SQL),
    (quotes.weekly_average_close_job, quotes.WEEKLY_AVERAGE_CLOSE_SQL),
    (quotes.weekly_average_close_monday_job, quotes.WEEKLY_AVERAGE_CLOSE_MONDAY_SQL),
    (quotes.weekly_average_close_in_year_job, quotes.WEEKLY_AVERAGE_CLOSE_IN_YEAR_SQL),
    (text.line_tokens_job, text.LINE_TOKENS_SQL),
    (text.tokens_except_job, text.TOKENS_EXCEPT_SQL),
    (text.token_counts_job, text.TOKEN_COUNTS_SQL),
    (text.token_counts_folded_job, text.TOKEN_COUNTS_FOLDED_SQL),
    (text.post_hashtags_job, text.POST_HASHTAGS_SQL),
    (text.hashtag_counts_job, text.HASHTAG_COUNTS_SQL),
    (text.hourly_top_hashtags_job, text.HOURLY_TOP_HASHTAGS_SQL),
    (people.count_person_lines_job, people.COUNT_PERSON_LINES_SQL),
    (people.person_line_fields_job, people.PERSON_LINE_FIELDS_SQL),
    (ingest.ingest_orders_job, ingest.INGEST_ORDERS_SQL),
    (ingest.ingest_order_lines_job, ingest.INGEST_ORDER_LINES_SQL),
    (ingest.ingest_products_job, ingest.INGEST_PRODUCTS_SQL),
    (streams.stream_posts_job, streams.STREAM_POSTS_SQL),
    (streams.stream_message_values_job, streams.STREAM_MESSAGE_VALUES_SQL),
    (streams.stream_batch_sql_job, streams.STREAM_BATCH_SQL_SQL),
    (streams.stream_batch_name_counts_job, streams.STREAM_BATCH_NAME_COUNTS_SQL),
    (streams.stream_batch_token_counts_job, streams.STREAM_BATCH_TOKEN_COUNTS_SQL),
    (streams.stream_topic_minute_counts_job, streams.STREAM_TOPIC_MINUTE_COUNTS_SQL),
    (streams.stream_device_sessions_job, streams.STREAM_DEVICE_SESSIONS_SQL),
    (orders.order_value_by_stage_job, orders.ORDER_VALUE_BY_STAGE_SQL),
    (baskets.products_bought_together_job, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (audit.retail_consistency_audit_job, audit.RETAIL_CONSISTENCY_AUDIT_SQL),
    (streams.stream_trending_hashtags_job, streams.STREAM_TRENDING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, sf001, duck001, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf001)), rows_of_duck(duck001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    from tests.conftest import duck_views
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_views(odd_dir), sql))
