"""Product sequences that many customers buy one after the other."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.plans.silver import entities as E
from starloom.runtime import stored

LEAST_SHARE = 0.01


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a small whole number for each row; only for lists whose length a share of customers bounds."""
    return stored(df.repartition(1).withColumn(name, F.monotonically_increasing_id().cast("int")), "sequences")


def _histories(bought: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer: each of ``products`` they bought, with its days in order."""
    days = (bought.join(bounded_broadcast(products), "product_key").select("customer_id", "product", "order_date")
            .repartition("customer_id").groupBy("customer_id", "product")
            .agg(F.sort_array(F.collect_set("order_date")).alias("days")))
    item = F.struct("product", "days", F.element_at("days", -1).alias("last"))
    return days.groupBy("customer_id").agg(F.collect_list(item).alias("items")).select("items")


def _continued(followed: DataFrame, longer: DataFrame) -> DataFrame:
    """The customers who go on to the ``longer`` sequences, each with the days of the last product."""
    later = followed.select("*", F.explode("items").alias("item")).where("ended IS NULL OR item.last > ended").select(
        "items", "ended", "sequence", "item.product", "item.days")
    return later.join(bounded_broadcast(longer.select("sequence", "product", "next")), ["sequence", "product"]).select(
        "items", "ended", "days", F.col("next").alias("sequence"))


def _completed(continued: DataFrame) -> DataFrame:
    """The same with the first day that completes the sequence, from which it can be continued."""
    days = continued.select("*", F.posexplode("days").alias("at", "day"))
    first = "at = 0 AND (ended IS NULL OR day > ended) OR at > 0 AND day > ended AND days[at - 1] <= ended"
    return days.where(first).select("items", "sequence", F.col("day").alias("ended"))


def _candidates(found: DataFrame) -> DataFrame:
    """Sequences one product longer that leave a found one without their first, and without their last product."""
    rest = found.select(F.col("sequence").alias("rest"), "product", F.col("next").alias("_rest"),
                        F.element_at("products", -1).alias("last"))
    return _numbered(found.drop("product").join(rest, "rest").select(
        F.col("next").alias("sequence"), "product", F.col("_rest").alias("rest"),
        F.array_append("products", F.col("last")).alias("products")), "next")


def frequent_sequences(sales: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sequences of two or more products that at least that share of all customers bought on successive days.

    Other purchases may lie between, and a product may occur again. Products
    with too few sales lines can't be part of a sequence and are left out
    first. Sequences grow by one product at a time, and only what enough
    customers follow is continued. The purchases of a customer stay in one row,
    so that only counts are shuffled for each length.
    """
    bought = sales.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select(
        "customer_id", "order_date", "product_key")
    total = bought.select("customer_id").distinct().count()
    least = max(1, ceil(round(total * least_share, 6)))
    products = _numbered(bought.where("product_key IS NOT NULL").groupBy("product_key").count().where(
        F.col("count") >= least).select("product_key"), "product")
    start = F.lit(0)
    followed = stored(_histories(bought, products), "purchase-histories").select(
        "items", start.alias("sequence"), F.lit(None).cast("date").alias("ended"))
    candidates = products.select(start.alias("sequence"), "product", start.alias("rest"),
                                 F.array("product_key").alias("products"), F.col("product").alias("next"))
    lengths = []
    while len(lengths) < 2 or not lengths[-1].isEmpty():
        counts = _continued(followed, candidates).groupBy(F.col("sequence").alias("next")).agg(
            F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)
        found = stored(candidates.join(counts, "next"), "sequences")
        lengths.append(found)
        followed, candidates = _completed(_continued(followed, found)), _candidates(found.drop("customers"))
    return reduce(DataFrame.unionByName, lengths[1:]).select(
        "products", "customers", (F.col("customers") / total).alias("share"))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_sequences(E.silver_sales(spark, folder))
