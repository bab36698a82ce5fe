"""Estimated statistics stay inside their stated error; the sample has exactly N rows,
repeats itself for a seed and is uniform across seeds."""

import math
from collections import Counter

import pytest

from marketlens.operators import sampling
from marketlens.plans import orders
from tests.tables import write_tables


def _orders_table(spark, n):
    rows = [(i, "2013-08-01 00:00:00.0", i % 7, "COMPLETE") for i in range(1, n + 1)]
    rows += rows[:5]  # copies count once
    return write_tables(spark, {"shop_orders": rows})


def test_sample_has_exactly_n_rows_and_repeats_for_a_seed(spark):
    d = _orders_table(spark, 50)
    a = orders.sample_orders_with_replacement_job(spark, d, n=100, seed=1234).collect()
    b = orders.sample_orders_with_replacement_job(spark, d, n=100, seed=1234).collect()
    assert len(a) == 100 and [r.draw for r in a] == list(range(1, 101))
    assert a == b
    assert {r.order_id for r in a} <= set(range(1, 51))


def test_sample_is_uniform_across_seeds(spark):
    d = _orders_table(spark, 20)
    seen = Counter()
    for seed in range(40):
        seen.update(r.order_id for r in
                    orders.sample_orders_with_replacement_job(spark, d, n=50, seed=seed).collect())
    draws = sum(seen.values())
    expected = draws / 20
    chi2 = sum((seen[i] - expected) ** 2 / expected for i in range(1, 21))
    assert chi2 < 43.8  # 99.9% point of chi-square with 19 degrees of freedom


def test_sample_does_not_depend_on_copies_or_partitions(spark):
    rows = spark.range(1, 31).selectExpr("id as order_id", "cast(id as string) as order_date")
    copied = rows.union(rows.where("order_id < 4")).union(rows.where("order_id = 2"))
    once = sampling.sample_with_replacement(rows.coalesce(1), "order_id", 40, 7).collect()
    assert len({r.order_id for r in once}) > 10
    for n in (1, 7):
        assert sampling.sample_with_replacement(copied.repartition(n), "order_id", 40, 7).collect() == once
    assert sampling.sample_with_replacement(rows, "order_id", 0, 7).count() == 0
    with pytest.raises(ValueError):
        sampling.sample_with_replacement(rows.limit(0), "order_id", 1, 7)
