"""What customers buy together, and which sale a returned line reverses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.operators.joins import keyed_join
from changeflow.operators.matching import nearest_in_time
from changeflow.operators.sequence import materialized
from changeflow.plans.silver import SILVER_STATE_SQL_CTE, read, silver_state


def return_sale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line of the silver state with the sale it most likely reverses."""
    return match_returns(silver_state(read(spark, data_dir, "silver_feed")))


def match_returns(silver: DataFrame) -> DataFrame:
    """One row per line with a negative quantity and the customer's last sale of that product until then.

    The sale is the latest line of the same customer and product with a
    positive quantity at or before the return, the greatest InvoiceNo of
    several.  Returns without such a sale, customer, product or time stay,
    with the sale's columns NULL.  A sale may match several returns.
    """
    lines = silver.where("Quantity <> 0").select("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity")
    sale = F.when(F.col("Quantity") > 0, F.struct("InvoiceNo", "Quantity"))
    matched = nearest_in_time(lines, ["CustomerID", "StockCode"], "InvoiceDate", sale, "_sale").where("Quantity < 0")
    return matched.select(
        "InvoiceNo", "StockCode", "CustomerID", F.col("InvoiceDate").alias("returned_at"),
        (-F.col("Quantity").cast("long")).alias("returned_qty"),
        F.col("_sale.value.InvoiceNo").alias("sale_invoice"), F.col("_sale.at").alias("sold_at"),
        F.col("_sale.value.Quantity").alias("sold_qty"),
        F.datediff(F.to_date("InvoiceDate"), F.to_date("_sale.at")).alias("days_kept"))


# A pair of products is reported from one in this many baskets on.
BASKETS_PER_PAIR = 1000
# Products of one basket that a task pairs with each other at a time.
BLOCK = 1000


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products sold on the same invoice in at least 0.1% of all invoices with sales."""
    return frequent_pairs(silver_state(read(spark, data_dir, "silver_feed")))


def frequent_pairs(silver: DataFrame, baskets_per_pair: int = BASKETS_PER_PAIR, block: int = BLOCK) -> DataFrame:
    """Pairs of products in at least one of ``baskets_per_pair`` baskets, with support, confidence and lift.

    A basket is the set of products with a positive quantity on one invoice.
    A pair can't be more frequent than either product, so rare products go
    before pairs are made.  Every basket counts in full: large ones are cut into
    blocks of products, and each two blocks are paired in a task of their own.
    """
    sold = materialized(silver.where("Quantity > 0 and StockCode is not null").select("InvoiceNo", "StockCode").distinct())
    total = sold.select("InvoiceNo").distinct().count()
    frequent = materialized(sold.groupBy("StockCode").agg(F.count(F.lit(1)).alias("baskets"))
                            .where(F.col("baskets") * baskets_per_pair >= total))
    baskets = (keyed_join(sold, frequent, ["StockCode"], "left_semi")
               .groupBy("InvoiceNo").agg(F.array_sort(F.collect_list("StockCode")).alias("codes"))
               .where(F.size("codes") > 1))

    def block_at(number: str):
        return F.slice("codes", F.col(number) * block + 1, F.lit(block))

    last = F.floor((F.size("codes") - 1) / block).cast("int")
    blocks = (baskets.withColumn("_i", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("_j", F.explode(F.sequence("_i", last)))
              .select("InvoiceNo", "_i", "_j", block_at("_i").alias("_first"), block_at("_j").alias("_second"))
              .repartition("InvoiceNo", "_i", "_j"))
    pairs = (blocks.select(F.explode("_first").alias("product_a"), "_second")
             .select("product_a", F.explode("_second").alias("product_b")).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") * baskets_per_pair >= total))
    for side in ("a", "b"):
        pairs = keyed_join(pairs, frequent.select(F.col("StockCode").alias(f"product_{side}"),
                                                  F.col("baskets").alias(f"_{side}")), [f"product_{side}"])
    return pairs.select(
        "product_a", "product_b", "baskets", (F.col("baskets") / total).alias("support"),
        (F.col("baskets") / F.col("_a")).alias("confidence_ab"), (F.col("baskets") / F.col("_b")).alias("confidence_ba"),
        (F.col("baskets") / F.col("_a") / (F.col("_b") / total)).alias("lift"))


OFFERS = 5


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products to offer each known customer, by what is bought together with earlier purchases."""
    silver = materialized(silver_state(read(spark, data_dir, "silver_feed")).select("InvoiceNo", "StockCode", "CustomerID", "Quantity"))
    return offers(silver, frequent_pairs(silver))


def offers(silver: DataFrame, pairs: DataFrame, most: int = OFFERS) -> DataFrame:
    """Each customer's ``most`` likeliest next products, and the purchase that speaks for each.

    A product counts if it forms a pair with a purchased one and was not
    purchased itself; its confidence is the highest from any purchase, the
    first by code point of several.  Ranks run from the highest confidence,
    equal ones by code point.
    """
    bought = materialized(silver.where("Quantity > 0 and StockCode is not null and CustomerID is not null")
                          .select("CustomerID", "StockCode").distinct())
    both_ways = pairs.select(F.explode(F.array(*[
        F.struct(F.col(a).alias("StockCode"), F.col(b).alias("offer"), F.col(c).alias("confidence"))
        for a, b, c in (("product_a", "product_b", "confidence_ab"), ("product_b", "product_a", "confidence_ba"))])).alias("p")).select("p.*")
    # The least of (-confidence, code) is the best reason, and partial results meet before the shuffle.
    best = (keyed_join(bought, both_ways, ["StockCode"])
            .groupBy("CustomerID", F.col("offer").alias("StockCode"))
            .agg(F.min(F.struct((-F.col("confidence")).alias("minus"), "StockCode")).alias("_best")))
    new = keyed_join(best, bought, ["CustomerID", "StockCode"], "left_anti")
    # A customer has at most as many rows here as there are products in pairs.
    rank = F.row_number().over(Window.partitionBy("CustomerID").orderBy("_best.minus", "StockCode"))
    return new.withColumn("offer_rank", rank).where(F.col("offer_rank") <= most).select(
        "CustomerID", "offer_rank", "StockCode", F.col("_best.StockCode").alias("because_of"), (-F.col("_best.minus")).alias("confidence"))


# -- expected-result SQL (DuckDB, tables as views under their names) -------------------

RETURN_SALE_MATCHES_SQL = "WITH " + SILVER_STATE_SQL_CTE + """,
matched AS (
  SELECT r.*, s.InvoiceNo AS sale_invoice, s.InvoiceDate AS sold_at, s.Quantity AS sold_qty,
         row_number() OVER (PARTITION BY r.InvoiceNo, r.StockCode
                            ORDER BY s.InvoiceDate DESC NULLS LAST, s.InvoiceNo DESC NULLS LAST) AS _rn
  FROM silver_state r LEFT JOIN silver_state s
    ON s.Quantity > 0 AND s.CustomerID = r.CustomerID AND s.StockCode = r.StockCode AND s.InvoiceDate <= r.InvoiceDate
  WHERE r.Quantity < 0)
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate AS returned_at, abs(CAST(Quantity AS BIGINT)) AS returned_qty,
       sale_invoice, sold_at, sold_qty,
       CAST(date_diff('day', CAST(sold_at AS DATE), CAST(InvoiceDate AS DATE)) AS INTEGER) AS days_kept
FROM matched WHERE _rn = 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + SILVER_STATE_SQL_CTE + """,
sold AS (SELECT DISTINCT InvoiceNo, StockCode FROM silver_state WHERE Quantity > 0 AND StockCode IS NOT NULL),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM sold),
products AS (SELECT StockCode, count(*) AS baskets FROM sold GROUP BY StockCode),
pairs AS (SELECT a.StockCode AS product_a, b.StockCode AS product_b, count(*) AS baskets
          FROM sold a JOIN sold b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT p.product_a, p.product_b, p.baskets, p.baskets / n AS support, p.baskets / a.baskets AS confidence_ab,
       p.baskets / b.baskets AS confidence_ba, p.baskets / a.baskets / (b.baskets / n) AS lift
FROM pairs p JOIN products a ON p.product_a = a.StockCode JOIN products b ON p.product_b = b.StockCode, total
WHERE p.baskets * 1000 >= n
"""

NEXT_PRODUCT_OFFERS_SQL = "WITH " + SILVER_STATE_SQL_CTE + ", pairs AS (" + PRODUCTS_BOUGHT_TOGETHER_SQL + """),
bought AS (SELECT DISTINCT CustomerID, StockCode FROM silver_state
           WHERE Quantity > 0 AND StockCode IS NOT NULL AND CustomerID IS NOT NULL),
reasons AS (SELECT product_a AS had, product_b AS offer, confidence_ab AS confidence FROM pairs
            UNION ALL SELECT product_b, product_a, confidence_ba FROM pairs),
candidates AS (
  SELECT CustomerID, offer, had, confidence,
         row_number() OVER (PARTITION BY CustomerID, offer ORDER BY confidence DESC, had) AS _rn
  FROM bought b JOIN reasons r ON r.had = b.StockCode
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.CustomerID = b.CustomerID AND x.StockCode = r.offer)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY confidence DESC, offer) AS offer_rank
           FROM candidates WHERE _rn = 1)
SELECT CustomerID, CAST(offer_rank AS INTEGER) AS offer_rank, offer AS StockCode, had AS because_of, confidence
FROM ranked WHERE offer_rank <= 5
"""
