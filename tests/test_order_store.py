"""The monthly order store: partial loads, repeated loads, and which files a reader opens."""

import os

import pytest

from marketlens.plans import order_store
from marketlens.sources.tables import retail
from tests.conftest import assert_same_rows, duck_views, rows_of_duck, rows_of_spark
from tests.tables import write_tables

ORDERS = [(1, "2013-08-01 00:00:00.0", 5, "COMPLETE"), (1, "2013-08-01 00:00:00.0", 5, "COMPLETE"),
          (2, "2013-09-02 00:00:00.0", 6, "CLOSED"), (3, None, 6, None), (4, "", 7, "x")]
LINES = [(10, 1, 27, 1, 2.5, 2.5), (11, 1, 27, 1, None, 2.5), (11, 1, 27, 1, None, 2.5), (12, 2, 3, 1, -1.0, 1.0),
         (13, 99, 3, 1, 8.0, 8.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_equal_sql(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(rows_of_spark(order_store.monthly_order_store_job(spark, data)),
                     rows_of_duck(duck_views(data), order_store.MONTHLY_ORDER_STORE_SQL))


def test_only_loaded_months_change_and_only_asked_ones_are_read(spark, tmp_path):
    data, path = write_tables(spark, {"shop_orders": ORDERS, "order_lines": LINES}), str(tmp_path / "store")

    def load(folder, months=None):
        return sorted(order_store.monthly_order_store_job(spark, folder, months, path).collect(), key=str)

    assert [tuple(r) for r in load(data, ["2013-08", None])] == [("2013-08", 1, 2, 2.5), (None, 1, 0, None)]
    whole = load(data)
    assert [tuple(r) for r in whole] == [("", 1, 0, None), ("2013-08", 1, 2, 2.5), ("2013-09", 1, 1, -1.0), (None, 1, 0, None)]
    assert load(data) == whole
    later = write_tables(spark, {"shop_orders": ORDERS, "order_lines": LINES[:1]})
    assert [r.line_count for r in load(later, ["2013-09"])] == [0, 2, 0, 0]
    month = order_store.read_months(spark, path, ["2013-08"])
    assert {r.order_id for r in month.collect()} == {1}
    assert order_store.read_months(spark, path, [None]).count() == 1
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_folder" in plan or "PartitionFilters: [(month_folder" in plan
    assert "Exchange" not in plan


def test_orders_are_shuffled_once_for_those_with_and_without_lines(spark):
    folder = write_tables(spark, {"shop_orders": ORDERS[1:] + [(None, "2013-08-02", 8, "x")],
                                  "order_lines": LINES[:2] + LINES[3:] + [(14, None, 3, 1, 1.0, 1.0)]})
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        stored = order_store.orders_with_lines(*retail(spark, folder, "shop_orders", "order_lines"))
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert sorted(((r.order_id, r.order_item_id) for r in stored.collect()), key=str) == [
            (1, 10), (1, 11), (2, 12), (3, None), (4, None), (None, None)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange [order_id" in plan
