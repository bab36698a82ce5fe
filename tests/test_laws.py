"""Identities between jobs over the sf0.01 tables."""

from collections import defaultdict

from pyspark.sql import functions as F

from marketlens.plans import catalog, customers, orders, revenue, text
from marketlens.sources.tables import read_table


def _close(a, b):
    return abs((a or 0) - (b or 0)) < 1e-6


def test_department_revenue_sums_to_daily_revenue(spark, sf001):
    daily = {r.order_date: r.revenue for r in revenue.daily_revenue_job(spark, sf001).collect()}
    by_dept = defaultdict(float)
    for r in revenue.daily_revenue_by_department_job(spark, sf001).collect():
        by_dept[r.order_date] += r.revenue or 0
    assert daily.keys() == by_dept.keys()
    assert all(_close(daily[d], by_dept[d]) for d in daily)


def test_monthly_department_revenue_sums_the_days(spark, sf001):
    days = defaultdict(float)
    for r in revenue.daily_revenue_by_department_job(spark, sf001).collect():
        days[(r.order_date[:7], r.department_name)] += r.revenue or 0
    months = {(r.order_month, r.department_name): r.revenue or 0
              for r in revenue.monthly_revenue_by_department_job(spark, sf001).collect()}
    assert days.keys() == months.keys()
    assert all(_close(days[k], months[k]) for k in months)


def test_top_n_is_within_the_price_levels(spark, sf001):
    for n in (3, 5):
        top = {r.product_id for r in catalog.top_priced_products_per_category_job(spark, sf001, n).collect()}
        levels = {r.product_id for r in catalog.top_price_levels_per_category_job(spark, sf001, n).collect()}
        assert top <= levels


def test_orders_without_items_are_the_null_rows_of_the_outer_join(spark, sf001):
    lonely = {r.order_id for r in orders.orders_with_items_job(spark, sf001)
              .where(F.col("order_item_id").isNull()).collect()}
    assert lonely == {r.order_id for r in orders.orders_without_items_job(spark, sf001).collect()}


def test_cohort_laws(spark, sf001):
    def ids(df):
        return [r.order_customer_id for r in df.collect()]

    union_all = ids(customers.customers_union_all_job(spark, sf001))
    either = ids(customers.customers_in_either_job(spark, sf001))
    both = set(ids(customers.customers_in_both_job(spark, sf001)))
    only_first = set(ids(customers.customers_only_in_first_job(spark, sf001)))
    assert sorted(set(union_all)) == sorted(either) and len(either) == len(set(either))
    month_a = {r.order_customer_id for r in read_table(spark, sf001, "shop_orders")
               .where(F.col("order_date").startswith("2013-08")).collect()}
    assert both | only_first == month_a and not both & only_first
    n_a = read_table(spark, sf001, "shop_orders").where(
        F.col("order_date").startswith("2013-08")).select("order_id").distinct().count()
    n_b = read_table(spark, sf001, "shop_orders").where(
        F.col("order_date").startswith("2013-09")).select("order_id").distinct().count()
    assert len(union_all) == n_a + n_b


def test_new_customers_sum_to_dated_customers(spark, sf001):
    total = sum(r.new_customers for r in customers.new_customers_per_month_job(spark, sf001).collect())
    assert total == read_table(spark, sf001, "shop_orders").where("order_date is not null") \
        .select("order_customer_id").distinct().count()


def test_status_counts_sum_to_distinct_orders(spark, sf001):
    total = sum(r.order_count for r in orders.orders_per_status_job(spark, sf001).collect())
    assert total == read_table(spark, sf001, "shop_orders").select("order_id").distinct().count()


def test_token_counts_add_up_and_fold(spark, sf001):
    counts = {r.token: r.token_count for r in text.token_counts_job(spark, sf001).collect()}
    assert sum(counts.values()) == text.line_tokens_job(spark, sf001).count()
    folded = defaultdict(int)
    for token, n in counts.items():
        folded[token.lower()] += n
    got = {r.token: r.token_count for r in text.token_counts_folded_job(spark, sf001).collect()}
    assert got == dict(folded)


def test_event_time_counts_never_exceed_the_batch_counts(spark, sf001):
    from marketlens.streaming import jobs
    streamed = jobs.stream_hashtag_counts_event_time_job(spark, sf001).collect()
    tags = text.post_hashtags(read_table(spark, sf001, "posts")
                              .select("post_id", "text", "posted_at").distinct(),
                              keep=("posted_at",))
    batch = {(r.w, r.hashtag): r.n for r in tags.groupBy(
        F.window("posted_at", "5 minutes").start.alias("w"), "hashtag")
        .agg(F.count("*").alias("n")).collect()}
    assert streamed
    for r in streamed:
        assert (r.window_end - r.window_start).total_seconds() == 300
        assert r.window_start.minute % 5 == 0 and r.window_start.second == 0
        assert r.tag_count <= batch[(r.window_start, r.hashtag)]
    assert sum(r.tag_count for r in streamed) >= 0.9 * sum(batch.values())
