"""Steps around the results: missing inputs stop jobs before work, outputs are not
replaced unless asked, quarantines hold the rejected rows."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from marketlens.plans import baskets, ingest, revenue, text
from marketlens.session import new_run_dir, temporary_runs
from tests.tables import write_tables


def test_missing_input_stops_before_any_output(spark):
    d = write_tables(spark, {"shop_orders": [(1, "2013-08-14 00:00:00.0", 1, "COMPLETE")]})
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "out")
    with pytest.raises(AnalysisException):
        revenue.daily_average_order_revenue_job(spark, d, out)
    assert not os.path.exists(out)
    with pytest.raises(AnalysisException):
        text.token_counts_job(spark, d, out)
    assert not os.path.exists(out)


def test_revenue_lines_are_written_and_replaced(spark):
    d = write_tables(spark, {
        "shop_orders": [(1, "2013-08-14 00:00:00.0", 1, "COMPLETE")],
        "order_lines": [(10, 1, 5, 1, 12.5, 12.5)]})
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "out")
    revenue.daily_average_order_revenue_job(spark, d, out)
    lines = [r.value for r in spark.read.text(f"{out}/lines").collect()]
    assert lines == ["2013-08-14,12.5"]
    d = write_tables(spark, {
        "shop_orders": [(1, "2013-08-15 00:00:00.0", 1, "COMPLETE")],
        "order_lines": [(10, 1, 5, 1, 12345678.9, 12.5)]})
    revenue.daily_average_order_revenue_job(spark, d, out)
    assert [r.value for r in spark.read.text(f"{out}/lines").collect()] == ["2013-08-15,12345678.9"]


def test_ingest_quarantines_and_refuses_to_replace(spark):
    d = write_tables(spark, {"shop_orders": [
        (1, "2013-08-14 00:00:00.0", 1, "COMPLETE"), (1, "2013-08-14 00:00:00.0", 1, "COMPLETE"),
        (2, None, 2, "CLOSED"), (3, "2013-08-14", 3, "PENDING"), (4, "2013-08-14 10:11:12", 4, None)]})
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "orders")
    got = ingest.ingest_orders_job(spark, d, out).collect()
    assert sorted(r.order_id for r in got) == [1, 4]
    assert sorted(r.order_id for r in spark.read.parquet(f"{out}/quarantine").collect()) == [2, 3]
    with pytest.raises(Exception):
        ingest.ingest_orders_job(spark, d, out)
    assert len(ingest.ingest_orders_job(spark, d, out, replace=True).collect()) == 2


def test_products_from_ragged_lines(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="job-"), "products.txt")
    with open(path, "w") as fh:
        fh.write("1|2|Tent, large||59.985|http://img/1|extra\n2|2| Stove ||||http://img/2\n")
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "products")
    rows = {r.product_id: r for r in ingest.ingest_products_from_lines(spark, path, out).collect()}
    assert rows[1].product_name == "Tent, large" and str(rows[1].product_price) == "59.99"
    assert rows[2].product_name == " Stove " and rows[2].product_price is None
    assert rows[2].product_description == ""


def test_partition_report_accounts_for_every_row(spark, sf001):
    from marketlens.operators.skew import key_share, partition_row_counts
    from marketlens.plans import lines
    from marketlens.sources.tables import read_table
    report = lines.partition_row_counts_job(spark, sf001).collect()
    assert sum(r.rows for r in report) == read_table(spark, sf001, "order_lines").count()
    assert len({r.partition for r in report}) == len(report)
    spread = partition_row_counts(spark.range(0, 1000, 1, 4)).collect()
    assert sorted(r.rows for r in spread) == [250, 250, 250, 250]
    top = key_share(read_table(spark, sf001, "order_lines"), "order_item_product_id").first()
    assert top.order_item_product_id == 27 and 0.05 < top.share < 0.2


def test_revenue_text_lines_round_trip(spark, sf001):
    from pyspark.sql import functions as F
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "daily")
    table = revenue.daily_revenue_job(spark, sf001, out).collect()
    parsed = (spark.read.text(f"{out}/lines")
              .select(F.regexp_extract("value", r"^\[(.*),(.*)\]$", 1).alias("d"),
                      F.regexp_extract("value", r"^\[(.*),(.*)\]$", 2).alias("v")).collect())
    assert sorted((r.d, float(r.v)) for r in parsed) == sorted((r.order_date, r.revenue) for r in table)
    out2 = os.path.join(tempfile.mkdtemp(prefix="job-"), "avg")
    avg = revenue.daily_average_order_revenue_job(spark, sf001, out2).collect()
    back = [v.split(",") for v in (r.value for r in spark.read.text(f"{out2}/lines").collect())]
    assert sorted((d, float(v)) for d, v in back) == sorted((r.order_date, r.avg_revenue) for r in avg)
    out3 = os.path.join(tempfile.mkdtemp(prefix="job-"), "tokens")
    counts = {r.token: r.token_count for r in text.token_counts_job(spark, sf001, out3).collect()}
    lines_back = [r.value for r in spark.read.text(f"{out3}/lines").collect()]
    assert {v.rsplit("\t", 1)[0]: int(v.rsplit("\t", 1)[1]) for v in lines_back} == counts


def test_run_folders_go_at_the_end_of_their_block(spark, tmp_path):
    d = write_tables(spark, {"order_lines": [(i, i // 2, i % 2, 1, 1.0, 1.0) for i in range(12)]})
    earlier = baskets.products_bought_together_job(spark, d)
    with temporary_runs(spark):
        made = new_run_dir(spark, "kept_by_nobody")
        spark.range(3).selectExpr("cast(id as string)").write.text(made)
        baskets.products_bought_together_job(spark, d).write.parquet(f"{tmp_path}/saved")
        assert os.path.exists(made)
    assert not os.path.exists(made)
    assert spark.read.parquet(f"{tmp_path}/saved").collect() == earlier.collect()  # an earlier run's tables stay
