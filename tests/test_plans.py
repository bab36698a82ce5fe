"""Physical plans: filters reach the scan, only used columns are read, group limits are
applied before shuffles, lookups broadcast, and no Python runs per row."""

import pytest

from marketlens.plans import catalog, customers, lines, orders, revenue, text
from marketlens.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_and_month_filters_reach_the_scan(spark, sf001):
    plan = _plan(orders.closed_or_complete_orders_in_month_job(spark, sf001))
    pushed = plan[plan.index("PushedFilters:"):plan.index("ReadSchema:")]
    assert "StringStartsWith(order_date,2013-09)" in pushed
    assert "In(order_status" in pushed


def test_revenue_reads_only_needed_columns(spark, sf001):
    o, li = read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_lines")
    plan = _plan(revenue.daily_average_order_revenue(o, li))
    assert "ReadSchema: struct<order_id:bigint,order_date:string,order_status:string>" in plan
    assert "ReadSchema: struct<order_item_id:bigint,order_item_order_id:bigint," \
           "order_item_subtotal:double>" in plan
    assert "EqualTo(order_status,COMPLETE)" in plan


def test_per_group_top_n_uses_group_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(catalog.top_priced_products_per_category_job(spark, sf001))
    assert "WindowGroupLimit" in _plan(catalog.top_price_levels_per_category_job(spark, sf001))
    assert "WindowGroupLimit" in _plan(text.hourly_top_hashtags_job(spark, sf001))


def test_global_top_k_is_a_per_task_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(catalog.top_priced_products_job(spark, sf001))


def test_department_lookup_is_broadcast(spark, sf001):
    from marketlens.operators import dedup, joins
    li = dedup.distinct_lines(read_table(spark, sf001, "order_lines"))
    lookup = joins.product_department_lookup(*(read_table(spark, sf001, n) for n in
                                               ("products", "categories", "departments")))
    assert "BroadcastHashJoin" in _plan(joins.with_department(li, lookup))


def test_orders_without_items_is_an_anti_join(spark, sf001):
    assert "LeftAnti" in _plan(orders.orders_without_items_job(spark, sf001))


@pytest.mark.parametrize("job", [
    revenue.monthly_revenue_by_department_job, revenue.top_products_by_revenue_job,
    lines.order_items_ranked_job, customers.monthly_customer_retention_job,
    customers.new_customers_per_month_job, text.token_counts_folded_job,
    orders.daily_order_status_counts_job])
def test_no_python_and_no_sort_aggregate(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "SortAggregate" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = sorted(revenue.daily_revenue_job(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(revenue.daily_revenue_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
