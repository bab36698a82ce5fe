"""Products bought together, and products a customer is likely to buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import dates
from marketlens.operators import filters, ranking
from marketlens.operators.baskets import item_pairs, lift
from marketlens.session import new_run_dir
from marketlens.sources import sinks
from marketlens.sources.tables import retail, read_table


def products_bought_together_job(spark: SparkSession, data_dir: str, least_baskets: int = 5) -> DataFrame:
    """Pairs of products that at least ``least_baskets`` orders share.

    ``share_of_a`` is the part of the orders with product a that also hold product b, and
    the other way round; ``lift`` compares the pair with independent purchases.
    """
    out = new_run_dir(spark, "products_bought_together")
    baskets = sinks.materialize(spark, read_table(spark, data_dir, "order_lines").select(
        "order_item_order_id", F.col("order_item_product_id").cast("long").alias("product_id")).distinct(),
        f"{out}/baskets")
    total = baskets.select("order_item_order_id").distinct().count()
    pairs = item_pairs(baskets, "order_item_order_id", "product_id", least_baskets)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("baskets_together"),
        (F.col("together") / F.col("baskets_a")).alias("share_of_a"),
        (F.col("together") / F.col("baskets_b")).alias("share_of_b"),
        lift("together", "baskets_a", "baskets_b", F.lit(total)).alias("lift"))


def _purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``(order_id, customer_id, day, product_id)``: each different product of a dated,
    completed order."""
    completed = filters.dated(filters.with_status(orders, filters.COMPLETE)).select(
        "order_id", F.col("order_customer_id").alias("customer_id"), dates.day_of("order_date").alias("day")).distinct()
    items = lines.select(F.col("order_item_order_id").alias("order_id"),
                         F.col("order_item_product_id").alias("product_id")).distinct()
    return completed.join(items, "order_id")


def most_bought_others(spark: SparkSession, owned: DataFrame, k: int, work_path: str) -> DataFrame:
    """``(customer_id, product_id, buyers)``: for each customer of ``owned(customer_id,
    product_id)`` the ``k`` products with the most buyers among those they don't own.

    Products are numbered by their buyers, ties by id.  A customer with n products finds
    theirs among the first ``k + n`` numbers, so nobody is joined with the catalogue.
    """
    buyers = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    numbered, products = ranking.numbered_rows(spark, buyers, [F.col("buyers").desc(), F.col("product_id")], work_path,
                                               position="number")
    held = (owned.join(numbered.select("product_id", F.col("number").cast("long").alias("number")), "product_id")
            .groupBy("customer_id").agg(F.collect_list("number").alias("held")))
    first = F.sequence(F.lit(1).cast("long"), F.least(F.lit(products), F.size("held") + k).cast("long"))
    return (held.select("customer_id", F.explode(F.slice(F.array_except(first, "held"), 1, k)).alias("number"))
            .join(numbered, "number").select("customer_id", "product_id", "buyers"))


def recommend_products(spark: SparkSession, purchases: DataFrame, out: str, k: int = 10, least_baskets: int = 5,
                       doubt: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """``k`` products for every customer of ``purchases``, and the plain list of what others
    buy most, which they are compared with.

    A product's score is its number of buyers times how much more often than by chance
    it shares orders with the customer's own products, averaged over these.  A pair
    counts from ``least_baskets`` orders on; ``doubt`` draws the lift of rare pairs
    towards 1.

    A customer's ``k`` most bought other products have scores that can't fall below a known
    bound.  A partner that can't reach it, however large its gains, is left out before gains
    are summed; the result stays the same.
    """
    owned = sinks.materialize(spark, purchases.select("customer_id", "product_id").distinct(), f"{out}/owned")
    popular = sinks.materialize(spark, most_bought_others(spark, owned, k, f"{out}/numbered"), f"{out}/popular")
    baskets = purchases.select("order_id", "product_id")
    total = baskets.select("order_id").distinct().count()
    pairs = item_pairs(baskets, "order_id", "product_id", least_baskets)
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b") / F.lit(max(total, 1))
    pairs = pairs.select("item_a", "item_b", ((F.col("together") + doubt) / (expected + doubt) - 1).alias("gain"))
    both = pairs.unionByName(pairs.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "gain"))
    partners = sinks.materialize(spark, both, f"{out}/partners")
    sizes = owned.groupBy("customer_id").agg(F.count("*").alias("products"))
    buyers = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # A mean gain lies between the least and the greatest one, or 0 where a pair doesn't count.
    bounds = (buyers.join(partners.groupBy(F.col("item_b").alias("product_id"))
                          .agg(F.min("gain").alias("low"), F.max("gain").alias("high")), "product_id", "left")
              .select("product_id", (F.col("buyers") * (1 + F.least("low", F.lit(0.0)))).alias("at_least"),
                      (F.col("buyers") * (1 + F.greatest("high", F.lit(0.0)))).alias("at_most")))
    certain = (popular.join(bounds, "product_id").groupBy("customer_id")
               .agg(F.when(F.count("*") >= k, F.min("at_least")).otherwise(0.0).alias("certain")))
    able = partners.join(bounds.select(F.col("product_id").alias("item_b"), "at_most"), "item_b")
    # The factor keeps a partner whose bound differs by rounding only.
    gains = (owned.join(certain, "customer_id", "left").join(able.withColumnRenamed("item_a", "product_id"), "product_id")
             .where(F.col("at_most") * (1 + 1e-9) >= F.coalesce("certain", F.lit(0.0)))
             .select("customer_id", F.col("item_b").alias("product_id"), "gain")
             .unionByName(popular.select("customer_id", "product_id", F.lit(0.0).alias("gain")))
             .groupBy("customer_id", "product_id").agg(F.sum("gain").alias("gain"))
             .join(owned, ["customer_id", "product_id"], "left_anti"))
    scored = (gains.join(buyers, "product_id").join(sizes, "customer_id")
              .withColumn("score", F.col("buyers") * (1 + F.col("gain") / F.col("products"))))
    best = ranking.top_n_per_group(scored, "customer_id", [F.col("score").desc(), F.col("product_id")], k)
    return best.select("customer_id", "position", "product_id", "score"), popular


def recommend_products_job(spark: SparkSession, data_dir: str, before: str = "2014-07-01", k: int = 10,
                           output_dir: str | None = None) -> DataFrame:
    """Recommendations learned from purchases before a day, ``yyyy-MM-dd``.

    They are checked against the purchases from that day on: how many recommended pairs
    of customer and product came true, for these and for the most bought products, is
    printed and written to ``<output>/hits``.
    """
    out = output_dir or new_run_dir(spark, "recommend_products")
    run = sinks.run_path(out, "run")
    purchases = sinks.materialize(spark, _purchases(*retail(spark, data_dir, "shop_orders", "order_lines")),
                                  f"{run}/purchases")
    best, popular = recommend_products(spark, purchases.where(F.col("day") < before), run, k)
    best = sinks.materialize(spark, best, f"{run}/result")
    later = purchases.where(F.col("day") >= before).select("customer_id", "product_id").distinct()
    hits = [(name, rows.join(later, ["customer_id", "product_id"]).count())
            for name, rows in (("recommended", best), ("most bought", popular))]
    spark.createDataFrame(hits, "list string, hits long").write.mode("overwrite").json(f"{out}/hits")
    print("purchases foreseen:", ", ".join(f"{n} {name}" for name, n in hits))
    return best


# ------------------------------- the same results stated in SQL (DuckDB), for the tests

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_item_order_id AS o, order_item_product_id AS p FROM order_lines),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
t AS (SELECT x.p AS a, y.p AS b, COUNT(*) AS c FROM b x JOIN b y ON x.o = y.o AND x.p < y.p
      GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT a AS product_a, b AS product_b, c AS baskets_together, c / na.n AS share_of_a, c / nb.n AS share_of_b,
       CAST(c AS DOUBLE) * (SELECT COUNT(DISTINCT o) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM t JOIN n na ON na.p = a JOIN n nb ON nb.p = b"""
