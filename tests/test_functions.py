"""Scalar expressions: JVM-style splitting, hashtags, money rounding, date keys, phones."""

from pyspark.sql import functions as F

from marketlens.functions import dates, money, phone
from marketlens.functions.strings import COMMA, COMMA_OR_SPACE, SPACE, is_hashtag, split_tokens


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()[0]


def test_split_drops_trailing_empty_tokens(spark):
    cases = {"a,b,,": ["a", "b"], ",a": ["", "a"], "a,,b": ["a", "", "b"], ",,": [], "": [""],
             None: None}
    for text, want in cases.items():
        assert _one(spark, split_tokens("s", COMMA), text) == want, text


def test_split_on_comma_or_space_keeps_inner_empties_and_tabs(spark):
    assert _one(spark, split_tokens("s", COMMA_OR_SPACE), "a, b") == ["a", "", "b"]
    assert _one(spark, split_tokens("s", COMMA_OR_SPACE), "x\ty  z, ") == ["x\ty", "", "z"]
    assert _one(spark, split_tokens("s", COMMA_OR_SPACE), " ,") == []


def test_split_on_space_keeps_newlines_inside_tokens(spark):
    assert _one(spark, split_tokens("s", SPACE), "a\n#b c ") == ["a\n#b", "c"]


def test_hashtags_keep_case_punctuation_and_bare_hash(spark):
    df = spark.createDataFrame([("#a #A #a, # b#c",)], "s string")
    toks = df.select(F.explode(split_tokens("s", SPACE)).alias("t")).where(is_hashtag("t"))
    assert [r.t for r in toks.collect()] == ["#a", "#A", "#a,", "#"]


def test_half_up_mean_in_cents(spark):
    df = spark.createDataFrame([(3001, 2), (1501, 1), (-5, 2), (5, 2), (1, 3)], "s long, n long")
    got = [r[0] for r in df.select(money.mean_cents_half_up("s", "n")).collect()]
    assert got == [15.01, 15.01, -0.03, 0.03, 0.0]


def test_cents_of_doubles(spark):
    df = spark.createDataFrame([(199.99,), (0.07,), (-12.5,), (None,)], "a double")
    assert [r[0] for r in df.select(money.to_cents("a")).collect()] == [19999, 7, -1250, None]


def test_decimal_cents(spark):
    df = spark.createDataFrame([(2.675,), (-0.125,), (10.0,)], "a double")
    got = [str(r[0]) for r in df.select(money.to_decimal_cents("a")).collect()]
    assert got == ["2.68", "-0.13", "10.00"]


def test_date_keys_and_timestamps(spark):
    df = spark.createDataFrame([("2013-08-14 00:00:00.0",), ("2013-08-14 13:05:09",),
                                ("2013-08-14",), (None,)], "d string")
    keys = [r[0] for r in df.select(dates.date_key("d")).collect()]
    assert keys == [20130814, 20130814, 20130814, None]
    ts = [r[0] for r in df.select(dates.order_timestamp("d")).collect()]
    assert ts[0] is not None and ts[1] is not None and ts[2] is None and ts[3] is None


def test_phone_numbers_are_reproducible_and_follow_the_digit_law(spark):
    df = spark.range(20000).select(phone.phone_number("id").alias("p"))
    phones = [r.p for r in df.collect()]
    again = [r.p for r in spark.range(20000).repartition(7)
             .select("id", phone.phone_number("id").alias("p")).orderBy("id").collect()]
    assert phones == again
    assert all(len(p) == 12 and p[3] == "-" and p[7] == "-" for p in phones)
    digits = "".join(p.replace("-", "") for p in phones)
    assert "0" not in digits
    share_one = digits.count("1") / len(digits)
    assert 0.19 < share_one < 0.21
    for d in "23456789":
        assert 0.09 < digits.count(d) / len(digits) < 0.11
