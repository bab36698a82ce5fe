"""Baskets, recommendations, forecasts, sales exports, names, price performance and device
visits on small made-up rows, against brute force or values worked out by hand."""

import datetime as dt
import itertools
import os
import random
import statistics
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from marketlens import session
from marketlens.operators.baskets import item_pairs
from marketlens.plans import audit, baskets, forecast, orders, people, quotes, sales
from marketlens.streaming import jobs as streams
from tests.tables import ts, write_tables


def _write(path, lines):
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    return str(path)


def _line(i, order, product, subtotal=10.0, quantity=1, price=10.0):
    return i, order, product, quantity, subtotal, price


def test_pairs_count_baskets_not_lines(spark):
    rows = [_line(10 * o + p, o, p) for o in range(6) for p in (1, 2)] + [_line(900, 0, 2), _line(901, 7, 1), _line(902, 8, 3)]
    folder = write_tables(spark, {"order_lines": rows + rows[:3]})
    (pair,) = baskets.products_bought_together_job(spark, folder).collect()
    assert pair == (1, 2, 6, 6 / 7, 1.0, 6 * 8 / (7 * 6))
    assert baskets.products_bought_together_job(spark, folder, least_baskets=7).count() == 0


def test_an_order_of_thousands_of_products_is_paired_in_parts(spark):
    n = 3000
    orders = spark.range(n).selectExpr("id as item", "explode(array(1, 2)) as basket").unionByName(
        spark.createDataFrame([(0, 3), (n - 1, 3), (0, 4)], "item long, basket int"))
    pairs = item_pairs(orders, "basket", "item", 2)
    count, least, most, together = pairs.selectExpr("count(*)", "min(together)", "max(together)", "sum(together)").first()
    assert (count, least, most, together) == (n * (n - 1) // 2, 2, 3, n * (n - 1) + 1)
    few = orders.where(f"item < 40 or item = {n - 1}")
    assert sorted(item_pairs(few, "basket", "item", 2, block_items=7).collect()) == sorted(item_pairs(few, "basket", "item", 2).collect())


def test_baskets_are_shuffled_once_to_pair_their_items(spark):
    draw = random.Random(4)
    rows = {(b, i) for b in [None, *range(30)] for i in draw.sample([None, *range(12)], 5)} | {(40, i) for i in range(11)}
    held, together = Counter(i for _, i in rows), Counter()
    for b in {b for b, _ in rows} - {None}:
        together.update(itertools.combinations(sorted(i for a, i in rows if a == b and i is not None), 2))
    want = sorted((*pair, n, held[pair[0]], held[pair[1]]) for pair, n in together.items() if n >= 3)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for most in (threshold, "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
            pairs = item_pairs(spark.createDataFrame(sorted(rows, key=str), "basket long, item long"), "basket", "item", 3, block_items=6)
            plan = pairs._jdf.queryExecution().executedPlan().toString()
            assert sorted(pairs.collect()) == want
            assert "ReusedExchange [basket" in plan and ("hashpartitioning(item#" in plan) == (most == "-1")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_recommendations_equal_scores_of_all_products(spark, tmp_path):
    draw = random.Random(8)
    # A few products are bought far more often than the others.
    orders = [(o % 70, o, {min(int(draw.paretovariate(0.7)), 60) for _ in range(3)}) for o in range(400)]
    purchases = spark.createDataFrame([(c, o, p) for c, o, ps in orders for p in ps], "customer_id long, order_id long, product_id long")
    best, _ = baskets.recommend_products(spark, purchases, f"{tmp_path}/out", k=3, least_baskets=2)
    owned, buyers, held = {}, Counter(), Counter()
    for c, _, ps in orders:
        owned.setdefault(c, set()).update(ps)
        held.update(ps)
    together = Counter(pair for _, _, ps in orders for pair in itertools.permutations(ps, 2))
    for products in owned.values():
        buyers.update(products)
    want = {}
    for c, products in owned.items():
        def score(p):
            gains = [(together[p, q] + 10) / (held[p] * held[q] / 400 + 10) - 1 for q in products if together[p, q] >= 2]
            return buyers[p] * (1 + sum(gains) / len(products))
        others = sorted(buyers.keys() - products, key=lambda p: (-round(score(p), 9), p))[:3]
        want[c] = [pytest.approx(score(p)) for p in others]
    got = {}
    for r in best.orderBy("customer_id", "position").collect():
        got.setdefault(r.customer_id, []).append(r.score)
    assert got == want


def test_every_partner_of_a_product_counts(spark, tmp_path):
    rows = [(p, p * 10 + n, item) for p in range(1, 61) for n in range(5) for item in (0, p)] + [(99, 9999, 0)]
    purchases = spark.createDataFrame(rows, "customer_id long, order_id long, product_id long")
    best, _ = baskets.recommend_products(spark, purchases, f"{tmp_path}/out", k=60)
    scores = [r.score for r in best.where("customer_id = 99").collect()]
    assert len(scores) == 60 and len(set(scores)) == 1  # all were bought equally often with product 0


def test_recommendations_are_new_to_the_customer_and_complete(spark, tmp_path):
    rng = np.random.default_rng(3)
    bought = [(o, c, int(p)) for o, c in enumerate(rng.integers(40, size=400).tolist()) for p in {*rng.zipf(1.5, 3) % 30}]
    shop = [(o, "2014-06-15 00:00:00.0" if o < 300 else "2014-07-02 00:00:00.0", c, "COMPLETE") for o, c, _ in bought]
    lines = [_line(i, o, p) for i, (o, _, p) in enumerate(bought)]
    folder = write_tables(spark, {"shop_orders": shop, "order_lines": lines})
    got = {}
    for r in baskets.recommend_products_job(spark, folder, output_dir=f"{tmp_path}/out").collect():
        got.setdefault(r.customer_id, {})[r.position] = (r.product_id, r.score)
    before = {}
    for o, c, p in bought:
        if o < 300:
            before.setdefault(c, set()).add(p)
    every = set().union(*before.values())
    assert set(got) == set(before)
    for c, found in got.items():
        products = [found[i][0] for i in sorted(found)]
        scores = [found[i][1] for i in sorted(found)]
        assert sorted(found) == list(range(1, min(10, len(every - before[c])) + 1))
        assert len(set(products)) == len(products) and set(products) <= every - before[c]
        assert scores == sorted(scores, reverse=True)
    hits = {r["list"]: r["hits"] for r in spark.read.json(f"{tmp_path}/out/hits").collect()}
    later = {(c, p) for o, c, p in bought if o >= 300}
    assert hits["recommended"] == len(later & {(c, p) for c, f in got.items() for p, _ in f.values()})
    popular = sorted(every, key=lambda p: (-sum(p in b for b in before.values()), p))
    assert hits["most bought"] == len(later & {(c, p) for c in before for p in [p for p in popular if p not in before[c]][:10]})


@pytest.mark.parametrize("days", [14, 40])
def test_forecast_is_the_least_squares_fit(spark, days):
    rng = np.random.default_rng(days)
    first = dt.date(2014, 1, 30)
    shop, lines, revenue = [], [], np.zeros(days)
    for t in range(days):
        shop.append((t, f"{first + dt.timedelta(t)} 00:00:00.0", 1, "COMPLETE"))
        if t % 5:
            revenue[t] = round(float(rng.uniform(-50, 500)), 2)
            lines.append(_line(t, t, 1, float(revenue[t])))
    lines += [_line(900, 0, 1, None), _line(901, 3, 2, 77.0), _line(902, 999, 1, 77.0)]  # no amount, department, order
    shop += [(500, "soon", 1, "COMPLETE"), (501, None, 1, "COMPLETE"), (502, "2015-01-01 00:00:00.0", 1, "CLOSED")]
    tables = {"shop_orders": shop + shop[:4], "order_lines": lines, "products": [(1, 5, "p", None, 1.0, ""), (2, 6, "q", None, 1.0, "")],
              "categories": [(5, 7, "c")], "departments": [(7, "Garden")]}
    got = {r.forecast_date: r.forecast_revenue for r in
           forecast.department_revenue_forecast_job(spark, write_tables(spark, tables)).collect()}

    def design(ts):
        return np.array([[t % 7 == w for w in range(7)] + [t] for t in ts], dtype=float)

    fit = np.linalg.lstsq(design(range(days)), revenue, rcond=None)[0]
    ahead = range(days, days + 28)
    assert sorted(got) == [first + dt.timedelta(t) for t in ahead]
    assert [got[d] for d in sorted(got)] == pytest.approx((design(ahead) @ fit).tolist())


def test_no_forecast_from_a_short_history(spark):
    tables = {"shop_orders": [(1, "2014-01-01 00:00:00.0", 1, "COMPLETE"), (2, "2014-01-13 00:00:00.0", 1, "COMPLETE")],
              "order_lines": [_line(1, 1, 1)], "products": [(1, 5, "p", None, 1.0, "")], "categories": [(5, 7, "c")],
              "departments": [(7, "Garden")]}
    assert forecast.department_revenue_forecast_job(spark, write_tables(spark, tables)).count() == 0
    tables["shop_orders"] = [(1, None, 1, "COMPLETE")]
    assert forecast.department_revenue_forecast_job(spark, write_tables(spark, tables)).count() == 0


def test_stages_can_be_replaced(spark):
    shop = [(1, "2014-01-01", 1, " on hold"), (2, "2014-01-02", 1, "Complete "), (3, None, 1, "COMPLETE"), (4, "2014-02-01", 1, None)]
    folder = write_tables(spark, {"shop_orders": shop + shop, "order_lines": [_line(1, 1, 1, -5.5), _line(2, 1, 1), _line(3, 9, 1)]})
    assert sorted(orders.order_value_by_stage_job(spark, folder).collect()) == [
        ("2014-01", "earned", 1, None), ("2014-01", "open", 1, 4.5), ("2014-02", "unknown", 1, None)]
    assert sorted(orders.order_value_by_stage_job(spark, folder, [("On_Hold", "parked")]).collect()) == [
        ("2014-01", "parked", 1, 4.5), ("2014-01", "unknown", 1, None), ("2014-02", "unknown", 1, None)]


def test_audit_reports_every_check_and_names_the_rows(spark, tmp_path):
    tables = {"shop_orders": [(1, "2014-01-01", 1, "CLOSED"), (2, None, 1, "CLOSED")],
              "order_lines": [_line(1, 1, 1), _line(2, 1, 9, -20.0, 2), _line(3, 8, 1, 10.01), _line(4, 1, 1, None)],
              "products": [(1, 5, "p", None, 0.0, "")], "categories": [(5, 7, "c")], "departments": [(7, "Garden")]}
    got = audit.retail_consistency_audit_job(spark, write_tables(spark, tables), f"{tmp_path}/out").collect()
    assert {r.check_name: (r.rows_checked, r.rows_failed) for r in got} == {
        "line_without_order": (4, 1), "line_without_product": (4, 1), "line_amount_missing": (4, 1),
        "line_amount_wrong": (4, 1), "order_without_lines": (2, 1), "order_without_date": (2, 1),
        "product_without_category": (1, 0), "product_without_price": (1, 0), "category_without_department": (1, 0)}
    (table,) = os.listdir(f"{tmp_path}/out/failures")
    failed = {(r.check_name, r.row_id) for r in spark.read.parquet(f"{tmp_path}/out/failures/{table}").collect()}
    assert failed == {("line_without_order", 3), ("line_without_product", 2), ("line_amount_missing", 4),
                      ("line_amount_wrong", 3), ("order_without_lines", 2), ("order_without_date", 2)}


def test_audit_splits_large_tables_into_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    seen, failing_rows = [], audit.failing_rows
    monkeypatch.setattr(audit, "failing_rows", lambda *tables: seen.extend(tables) or failing_rows(*tables))
    folder = write_tables(spark, {
        "shop_orders": [(i, None, 1, "CLOSED") for i in range(150)], "order_lines": [_line(i, i, 1) for i in range(205)],
        "products": [(1, 5, "p", None, 1.0, "")], "categories": [(5, 7, "c")], "departments": [(7, "Garden")]})
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {r.check_name: (r.rows_checked, r.rows_failed)
               for r in audit.retail_consistency_audit_job(spark, folder, f"{tmp_path}/out").collect()}
        assert [t.distinct().rdd.getNumPartitions() for t in seen] == [21] * 5
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got["line_without_order"] == (205, 55) and got["order_without_date"] == (150, 150)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_sales_exports(spark, tmp_path):
    lines = ["transactionId,customerId,itemId,amountPaid", "1,7,3,10.10", '1, 7 ,"3","10.1"', "2,7,3,-0.2,till 4,", "3,7,4,5",
             "4,8,1", "5,8,,2.0", "6,8,1,12.5O", '7,8,1,"1,5"', "99999999999999999999,8,1,1.0", "", "8,9,1,.5", "9,9,1,0.30"]
    got = sales.sales_by_customer_from_csv(spark, _write(tmp_path / "in", lines), f"{tmp_path}/out").collect()
    assert sorted(got) == [(7, 3, 2, 14.9), (9, 1, 1, 0.3)]
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert len(rejected) == 8 and {"4,8,1", ""} <= {r["_line"] for r in rejected}
    assert not spark.catalog.tableExists("Sales")


def test_sales_are_summed_with_all_their_digits(spark, tmp_path):
    draw = random.Random(5)
    amounts = {1: ["0.12345678901", "0.12345678902", "0.123456789010"], 2: ["9" * 30, "0.5", "-" + "9" * 30],
               3: ["-0", "0.00", "0"], 4: ["-1" + "0" * 36, "1"], 5: ["999999999999999999"] * 3 + ["1", "0." + "0" * 40 + "1"]}
    for customer in range(6, 40):
        amounts[customer] = [draw.choice(["", "-"]) + "".join(draw.choices("0123456789", k=draw.randint(1, 45)))
                             + draw.choice(["", "." + "".join(draw.choices("0123456789", k=draw.randint(1, 45)))])
                             for _ in range(draw.randint(1, 6))]
    lines = [f"1,{c},1,{a}" for c, values in amounts.items() for a in values]
    got = {r.customer_id: (r.sale_count, r.total_paid)
           for r in sales.sales_by_customer_from_csv(spark, _write(tmp_path / "in", lines), f"{tmp_path}/out").collect()}
    different = {c: {Fraction(a) for a in values} for c, values in amounts.items()}
    assert got == {c: (len(values), float(sum(values))) for c, values in different.items()}


def test_popular_names(spark, tmp_path):
    lines = ["NY,F,1990,Ann,5", "TX, F ,1990, Ann ,3,more", "TX,F,1990,Bea,8", "TX,F,1990,ann,1", "NY,M,1990,Al,0", "NY,F,90x,Ann,5",
             "NY,F,1990,,5", "", "NY,F,1990,Ann", "NY,F,1990,Ann,1234567890", ",,,,"]
    got = people.popular_names_from_lines(spark, _write(tmp_path / "in", lines), n=2, output_dir=f"{tmp_path}/out").collect()
    assert sorted(got) == [(1990, "F", 1, "Ann", 8, 8 / 17), (1990, "F", 2, "Bea", 8, 8 / 17), (1990, "M", 1, "Al", 0, None)]
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 6


def test_symbol_performance(spark):
    closes = {"A": [10.0, None, 12.0, 9.0, 0.0, 18.0], "B": [5.0], "C": [None, -1.0], "D": [1.0, 2.0]}
    rows = [(s, dt.date(2016, 1, 1 + i), 1.0, 1.0, 1.0, c, 1, 1.0) for s, cs in closes.items() for i, c in enumerate(cs)]
    got = {r.symbol: r[1:] for r in quotes.symbol_performance_job(
        spark, write_tables(spark, {"daily_quotes": rows + rows[:3]})).collect()}
    day = lambda n: dt.date(2016, 1, n)
    assert set(got) == {"A", "B", "D"}
    assert got["A"] == (day(1), day(6), pytest.approx(0.8), pytest.approx(statistics.stdev([0.2, -0.25, 1.0])), pytest.approx(0.25))
    assert got["B"] == (day(1), day(1), 0.0, None, 0.0) and got["D"] == (day(1), day(2), 1.0, None, 0.0)


def test_late_records_extend_and_join_device_sessions(spark, tmp_path):
    def landed(n, *records):
        write_tables(spark, {"topic_messages": [(topic, 0, offset, key, None, ts(60 * minute))
                                                for offset, topic, key, minute in records]}, f"{tmp_path}/{n}")
        return f"{tmp_path}/{n}/topic_messages.parquet"

    def run(path):
        schema = spark.read.parquet(path).schema
        query = streams.start_device_sessions(spark.readStream.schema(schema).parquet(f"{tmp_path}/*/topic_messages.parquet"),
                                              f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger=streams.AVAILABLE_NOW)
        query.awaitTermination()
        return sorted(tuple(r)[3:] for r in streams.device_sessions_result(spark, f"{tmp_path}/out").collect())

    first = landed(1, (1, "search-terms", "a", 0), (2, "cart-events", "a", 50), (3, "cart-events", None, 0), (4, "x", "b", 29))
    assert run(first) == [(1, 0, 0, False), (1, 0, 1, False), (1, 1, 0, False)]
    # A copy, a record that joins both sessions of a, and one just within the gap of b.
    second = landed(2, (2, "cart-events", "a", 50), (5, "x", "a", 25), (6, "x", "b", 59))
    assert run(second) == [(2, 0, 0, False), (3, 1, 1, True)]
