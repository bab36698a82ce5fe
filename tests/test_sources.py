"""Readers and sinks: round trips through text, CSV and JSON files."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlens.sources import files, schemas, sinks
from marketlens.sources.tables import read_table


def _tmp():
    return tempfile.mkdtemp(prefix="marketlens-src-")


def test_missing_table_fails_before_any_work(spark):
    with pytest.raises(AnalysisException):
        read_table(spark, _tmp(), "shop_orders")


def test_delimited_round_trip_under_declared_schema(spark, sf001):
    cats = read_table(spark, sf001, "categories")
    path = os.path.join(_tmp(), "categories")
    # Names may hold commas or quotes, so write with an unused separator.
    cats.write.csv(path, sep="|", quote="", ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False)
    back = files.read_delimited(spark, path, schemas.CATEGORIES, sep="|")
    assert sorted(back.collect()) == sorted(cats.collect())


def test_strict_delimited_stops_on_a_bad_number(spark):
    path = os.path.join(_tmp(), "bad.txt")
    with open(path, "w") as fh:
        fh.write("1,2,Garden\nx,3,Kitchen\n")
    with pytest.raises(Exception):
        files.read_delimited(spark, path, schemas.CATEGORIES).collect()
    lenient = files.read_delimited(spark, path, schemas.CATEGORIES, strict=False).collect()
    assert [r.category_id for r in lenient] == [1, None]


def test_json_lines_round_trip(spark, sf001):
    deps = read_table(spark, sf001, "departments")
    path = os.path.join(_tmp(), "departments")
    deps.write.json(path)
    assert sorted(files.read_json_lines(spark, path, schemas.DEPARTMENTS).collect()) == \
        sorted(deps.collect())


def test_csv_raw_keeps_header_as_data_and_inferred_reads_types(spark):
    path = os.path.join(_tmp(), "prices.csv")
    with open(path, "w") as fh:
        fh.write("Date,Open,Close,Volume\n2016-05-02,93.0,93.64,48160100\n"
                 "2016-05-03,94.2,95.18,56831300\n")
    raw = files.read_csv_raw(spark, path)
    assert raw.count() == 3 and all(t == "string" for _, t in raw.dtypes)
    typed = files.read_csv_inferred(spark, path)
    assert dict(typed.dtypes) == {"Date": "date", "Open": "double", "Close": "double",
                                  "Volume": "int"}


def test_ragged_lines_ignore_extra_fields(spark):
    path = os.path.join(_tmp(), "products.txt")
    with open(path, "w") as fh:
        fh.write("1,2,Tent,,59.98,http://img/1,extra,more\n2,2,Stove,,,http://img/2\n3,x\n")
    got = files.read_ragged(spark, path, schemas.PRODUCTS).collect()
    assert got[0].product_price == 59.98 and got[0].product_image == "http://img/1"
    assert got[1].product_price is None and got[1].product_description == ""
    assert got[2].product_category_id is None and got[2].product_name is None


def test_text_lines_and_binary_round_trip(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    base = _tmp()
    sinks.write_lines(df, F.concat_ws("\t", "k", F.col("v").cast("string")), f"{base}/lines")
    assert sorted(r.value for r in files.read_lines(spark, f"{base}/lines").collect()) == \
        ["a\t1", "b\t2"]
    sinks.write_table(df, f"{base}/table")
    assert sorted(spark.read.parquet(f"{base}/table").collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        sinks.write_table(df, f"{base}/table")
    sinks.write_table(df, f"{base}/table", replace=True)


def test_cached_view_is_dropped_with_its_cache(spark):
    df = spark.range(10)
    with sinks.cached_view(df, "tmp_numbers") as view:
        assert sinks.is_cached(spark, "tmp_numbers")
        assert view.count() == 10
    assert "tmp_numbers" not in [t.name for t in spark.catalog.listTables()]
