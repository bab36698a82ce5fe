"""Jobs on small hand-built tables with the odd cases worked out by hand."""

import datetime as dt

from marketlens.plans import catalog, customers, lines, orders, quotes, revenue, text
from marketlens.plans import people as people_jobs
from tests.tables import write_tables

D = "2013-08-14 00:00:00.0"


def _retail(spark):
    return write_tables(spark, {
        "shop_orders": [
            (1, D, 10, "COMPLETE"), (1, D, 10, "COMPLETE"),          # delivered twice
            (2, D, 11, "COMPLETE"), (3, D, 12, "COMPLETE"),          # 3 has no lines
            (4, D, 13, "PENDING"), (5, "2013-08-14 10:30:00.0", 14, "COMPLETE "),
            (6, None, 15, "COMPLETE"), (7, "2013-08-15 00:00:00.0", 16, "COMPLETE"),
        ],
        "order_lines": [
            (100, 1, 27, 1, 10.00, 10.00), (101, 1, 28, 2, 20.00, 10.00),
            (101, 1, 28, 2, 20.00, 10.00),                           # copy
            (102, 2, 27, 1, 0.01, 0.01), (103, 4, 27, 1, 99.00, 99.00),
            (104, 5, 27, 1, 7.00, 7.00), (105, 6, 27, 1, 3.00, 3.00),
            (106, 7, 29, 1, -5.00, 5.00), (107, 7, 29, 1, -2.00, 2.00),
            (108, 7, 99, None, None, 1.00), (109, 999, 27, 1, 50.00, 50.00),
        ],
        "products": [
            (27, 1, "Tent", "", 10.00, "img"), (28, 2, "Stove", None, None, "img"),
            (29, 3, "Lamp", "", 0.0, "img"),
        ],
        "categories": [(1, 2, "Camping"), (2, 9, "Orphan "), (3, 2, "Lights")],
        "departments": [(2, "Outdoor")],
    })


def test_daily_average_and_daily_revenue(spark):
    d = _retail(spark)
    avg = {r.order_date: r.avg_revenue for r in revenue.daily_average_order_revenue_job(spark, d).collect()}
    # Orders 1 (30.00) and 2 (0.01): mean 15.005 rounds half up; order 7 totals -7.00.
    assert avg == {"2013-08-14": 15.01, "2013-08-15": -7.0}
    daily = [(r.order_date, r.revenue) for r in revenue.daily_revenue_job(spark, d).collect()]
    assert daily == [("2013-08-14", 30.01), ("2013-08-15", -7.0)]


def test_revenue_by_department_keeps_unresolved_lines(spark):
    d = _retail(spark)
    rows = [(r.order_date, r.department_name, r.revenue)
            for r in revenue.daily_revenue_by_department_job(spark, d).collect()]
    # Line 108 has an unknown product and no subtotal: its group exists with no revenue.
    assert rows == [("2013-08-14", "Outdoor", 10.01), ("2013-08-14", None, 20.0),
                    ("2013-08-15", "Outdoor", -7.0), ("2013-08-15", None, None)]


def test_metrics_count_reads_and_merges(spark):
    d = _retail(spark)
    m = revenue.revenue_job_metrics_job(spark, d).first().asDict()
    assert m == {"orders_read": 8, "orders_completed": 5, "orders_projected": 5,
                 "items_read": 11, "merges": 10 - 7}


def test_top_products_count_undated_completed_orders(spark):
    d = _retail(spark)
    got = [(r.position, r.product_id, r.product_name, r.revenue)
           for r in revenue.top_products_by_revenue_job(spark, d, k=2).collect()]
    assert got == [(1, 28, "Stove", 20.0), (2, 27, "Tent", 13.01)]


def test_order_aggregates_and_true_negative_max(spark):
    d = _retail(spark)
    mx = {r.order_id: (r.revenue, r.max_subtotal)
          for r in lines.order_revenue_and_max_job(spark, d).collect()}
    assert mx[7] == (-7.0, -2.0) and mx[1] == (30.0, 20.0)
    cnt = {r.order_id: r.item_count for r in lines.order_revenue_and_count_job(spark, d).collect()}
    assert cnt[1] == 2 and cnt[7] == 3
    ranked = [(r.order_item_id, r.position) for r in lines.order_items_ranked_job(spark, d).collect()
              if r.order_id == 7]
    assert sorted(ranked) == [(106, 2), (107, 1), (108, 3)]


def test_outer_joins_and_anti_join_agree(spark):
    d = _retail(spark)
    with_items = orders.orders_with_items_job(spark, d)
    lonely = {r.order_id for r in with_items.where("order_item_id is null").collect()}
    assert lonely == {3} == {r.order_id for r in orders.orders_without_items_job(spark, d).collect()}
    items = {r.order_item_id: r.order_status for r in orders.items_with_orders_job(spark, d).collect()}
    assert items[109] is None and len(items) == 10


def test_department_lookup_and_resolved_pairs(spark):
    d = _retail(spark)
    assert sorted(tuple(r) for r in lines.product_departments_job(spark, d).collect()) == \
        [(27, "Outdoor"), (29, "Outdoor")]
    dept = {r.order_item_id: r.department_name
            for r in lines.items_with_department_job(spark, d).collect()}
    assert dept[101] is None and dept[108] is None and dept[100] == "Outdoor"


def test_price_rankings_cut_and_keep_ties(spark):
    d = write_tables(spark, {"products": [
        (1, 5, "a", "", 9.0, "i"), (2, 5, "b", "", 9.0, "i"), (3, 5, "c", "", 9.0, "i"),
        (4, 5, "d", "", 8.0, "i"), (5, 5, "e", "", 7.0, "i"), (6, 5, "f", "", None, "i")]})
    top = catalog.top_priced_products_per_category_job(spark, d, n=2).collect()
    levels = catalog.top_price_levels_per_category_job(spark, d, n=2).collect()
    assert sorted(r.product_id for r in top) == [1, 2]
    assert sorted(r.product_id for r in levels) == [1, 2, 3, 4]
    pos = [(r.position, r.product_id) for r in catalog.products_by_category_price_job(spark, d).collect()]
    assert pos == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert {r.product_category_id: r.product_count
            for r in catalog.category_sizes_job(spark, d).collect()} == {5: 5}


def test_cohort_set_operations(spark):
    rows = [(1, "2013-08-01 00:00:00.0", 1, "X"), (2, "2013-08-02 00:00:00.0", 1, "X"),
            (3, "2013-08-03 00:00:00.0", 2, "X"), (4, "2013-08-04 00:00:00.0", 2, "X"),
            (5, "2013-09-01 00:00:00.0", 2, "X"), (6, "2013-09-02 00:00:00.0", 3, "X"),
            (6, "2013-09-02 00:00:00.0", 3, "X"), (7, None, 4, "X")]
    d = write_tables(spark, {"shop_orders": rows})
    def ids(df):
        return sorted(r.order_customer_id for r in df.collect())

    assert ids(customers.customers_in_both_job(spark, d)) == [2]
    assert ids(customers.customers_union_all_job(spark, d)) == [1, 1, 2, 2, 2, 3]
    assert ids(customers.customers_in_either_job(spark, d)) == [1, 2, 3]
    assert ids(customers.customers_only_in_first_job(spark, d)) == [1]
    assert ids(customers.customers_union_all_job(spark, d, "2013-08", "2013-08")) == \
        [1, 1, 1, 1, 2, 2, 2, 2]
    ret = {r.order_month: (r.customers, r.retained_next_month)
           for r in customers.monthly_customer_retention_job(spark, d).collect()}
    assert ret == {"2013-08": (2, 1), "2013-09": (2, 0)}
    new = {r.order_month: r.new_customers
           for r in customers.new_customers_per_month_job(spark, d).collect()}
    assert new == {"2013-08": 2, "2013-09": 1}


def test_weekly_windows_align_to_thursday_and_monday(spark):
    rows = [("AAPL", dt.date(2016, 1, 1), 1.0, 1.0, 1.0, 10.0, 1, 1.0),
            ("AAPL", dt.date(2016, 12, 30), 1.0, 1.0, 1.0, 20.0, 1, 1.0),
            ("AAPL", dt.date(2016, 12, 29), 1.0, 1.0, 1.0, None, 1, 1.0)]
    d = write_tables(spark, {"daily_quotes": rows})
    thu = {r.window_start: (r.avg_close, r.day_count)
           for r in quotes.weekly_average_close_job(spark, d).collect()}
    assert thu == {dt.date(2015, 12, 31): (10.0, 1), dt.date(2016, 12, 29): (20.0, 2)}
    mon = sorted(r.window_start for r in quotes.weekly_average_close_monday_job(spark, d).collect())
    assert mon == [dt.date(2015, 12, 28), dt.date(2016, 12, 26)]
    year = [r.window_start for r in quotes.weekly_average_close_in_year_job(spark, d).collect()]
    assert year == [dt.date(2016, 12, 26)]
    means = {r.symbol: (r.mean_close, r.days) for r in quotes.mean_close_job(spark, d).collect()}
    assert means == {"AAPL": (15.0, 2), None: (15.0, 2)}


def test_tokens_and_counts(spark):
    from tests.tables import ts
    # Made-up lines for the test.
    rows = [(1, ts(0), "Reta,a b"), (2, ts(1), "a, A,,"), (3, ts(2), ""), (4, ts(3), ",,"),
            (5, ts(4), "reta\tx İ")]
    d = write_tables(spark, {"word_lines": rows})
    toks = [(r.line_id, r.position, r.token) for r in text.line_tokens_job(spark, d).collect()]
    assert toks == [(1, 0, "Reta"), (1, 1, "a"), (1, 2, "b"), (2, 0, "a"), (2, 1, ""),
                    (2, 2, "A"), (3, 0, ""), (5, 0, "reta\tx"), (5, 1, "İ")]
    assert "Reta" not in [r.token for r in text.tokens_except_job(spark, d).collect()]
    counts = {r.token: r.token_count for r in text.token_counts_job(spark, d).collect()}
    assert counts == {"Reta": 1, "a": 2, "b": 1, "": 2, "A": 1, "reta\tx": 1, "İ": 1}
    folded = {r.token: r.token_count for r in text.token_counts_folded_job(spark, d).collect()}
    assert folded["a"] == 3 and folded["i̇"] == 1


def test_person_records_and_quarantine(spark):
    from tests.tables import ts
    # Made-up name records for the test.
    rows = [(1, ts(0), "KI,F,1987,Avela,312"), (2, ts(1), "KI,F,19x7,Avela,3"),
            (3, ts(2), "KI,F,1987"), (4, ts(3), " ki , M ,2001, Bo ,1,extra"),
            (4, ts(3), " ki , M ,2001, Bo ,1,extra"), (5, ts(4), ""),
            (6, ts(5), "KI,F,99999999999,Big,1")]
    d = write_tables(spark, {"person_lines": rows})
    recs = {r.line_id: r for r in people_jobs.enrich_person_records_job(spark, d).collect()}
    assert sorted(recs) == [1, 4]
    assert (recs[4].state, recs[4].gender, recs[4].year, recs[4].name) == (" ki ", " M ", 2001, " Bo ")
    counts = people_jobs.count_person_lines_job(spark, d).first()
    assert (counts.line_count, counts.distinct_line_count, counts.token_count) == (7, 6, 5 + 5 + 3 + 6 + 1 + 5)


def test_ranking_spreads_oversized_orders_and_keeps_positions(spark):
    import random
    rnd = random.Random(3)
    rows, item = [], 0
    for order, n in [(1, 40), (2, 3), (3, 25), (4, 1)]:
        for _ in range(n):
            item += 1
            sub = None if rnd.random() < 0.1 else float(rnd.randint(-3, 9))
            rows.append((item, order, 27, 1, sub, 1.0))
    rows += rows[:4]  # copies
    d = write_tables(spark, {"order_lines": rows})
    # Adaptive execution would gather these few rows in one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = {(r.order_id, r.order_item_id): r.position
                  for r in lines.order_items_ranked_job(spark, d).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spread) == 69
    subtotal = {r[0]: r[4] for r in rows}
    for order in (1, 2, 3, 4):
        items = [i for i, o, *_ in set(rows) if o == order]
        items.sort(key=lambda i: (subtotal[i] is None, -(subtotal[i] or 0), i))
        assert [spread[order, i] for i in items] == list(range(1, len(items) + 1))
    for order in (1, 2, 3, 4):
        assert sorted(p for (o, _), p in spread.items() if o == order) == \
            list(range(1, sum(1 for (o, _) in spread if o == order) + 1))


def test_missing_department_policies(spark):
    import pytest
    from marketlens.operators import joins
    from marketlens.sources.tables import read_table
    d = _retail(spark)
    items = read_table(spark, d, "order_lines").distinct()
    lookup = joins.product_department_lookup(*(read_table(spark, d, n) for n in
                                               ("products", "categories", "departments")))
    kept = joins.with_department(items, lookup, "keep")
    dropped = joins.with_department(items, lookup, "drop")
    assert kept.count() == 10 and dropped.count() == kept.where("department_name is not null").count()
    with pytest.raises(Exception, match="no department for product"):
        joins.with_department(items, lookup, "error").collect()
    with pytest.raises(ValueError):
        joins.with_department(items, lookup, "ignore")


def test_empty_inputs_follow_sql_semantics(spark):
    d = write_tables(spark, {"order_lines": [], "shop_orders": []})
    total = lines.total_item_revenue_job(spark, d).collect()
    assert [tuple(r) for r in total] == [(None, 0)]
    assert [tuple(r) for r in lines.largest_item_subtotal_job(spark, d).collect()] == [(None,)]
    assert [tuple(r) for r in lines.global_line_stats_job(spark, d).collect()] == [(0, None, None)]
    metrics = revenue.revenue_job_metrics_job(spark, d).first().asDict()
    assert set(metrics.values()) == {0}
    assert revenue.daily_average_order_revenue_job(spark, d).count() == 0
