"""Product reports: gross profit at the cost of the day, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.plans.silver import entities as E


def profit_per_product(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Revenue, cost and gross profit per product key, each line at the cost of its order date.

    A line's version is the one of its product that started last, on or before
    the order date. Lines without a version, cost, quantity or amount count as
    lines but not as costed ones. Lines are reduced to one row per product and
    day before they meet the versions, so a hot product costs one row a day.
    """
    newest = F.max(F.struct("product_id", "product_cost")).getField("product_cost").alias("product_cost")
    until = F.lead("start_date").over(Window.partitionBy("product_key").orderBy("start_date"))
    costs = bounded_broadcast(
        versions.where(F.col("product_key").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("product_key", "start_date").agg(newest)
        .withColumn("until", until)
        .withColumnRenamed("product_key", "_product")
    )
    complete = F.col("quantity").isNotNull() & F.col("sales_amount").isNotNull()
    daily = sales.groupBy("product_key", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sales_amount"))).alias("amount"),
        F.sum(F.when(complete, F.col("quantity"))).alias("units"),
    )
    in_force = (
        (F.col("product_key") == F.col("_product"))
        & (F.col("order_date") >= F.col("start_date"))
        & (F.col("until").isNull() | (F.col("order_date") < F.col("until")))
    )
    costed = F.col("product_cost").isNotNull()
    return (
        daily.join(costs, in_force, "left")
        .groupBy("product_key")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(costed, F.col("complete")).otherwise(0)).alias("costed_lines"),
            F.sum(F.when(costed, F.col("amount"))).alias("revenue"),
            F.sum(F.col("units") * F.col("product_cost")).alias("cost"),
        )
        .withColumn("gross_profit", F.col("revenue") - F.col("cost"))
    )


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return profit_per_product(E.silver_sales(spark, folder), E.product_versions(spark, folder))


def basket_pairs(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how far that exceeds chance (``lift``).

    An order's basket is the set of its product keys; lines without an order
    number or product key are in no basket.
    """
    items = sales.select("order_num", "product_key").dropna().distinct()
    baskets = items.select("order_num").distinct().count()
    per_product = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    first = items.withColumnRenamed("product_key", "product_a")
    second = items.withColumnRenamed("product_key", "product_b")
    pairs = (
        first.join(second, "order_num").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(per_product.toDF("product_a", "orders_a"), "product_a")
        .join(per_product.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                (F.col("orders") * F.lit(float(baskets)) / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return basket_pairs(E.silver_sales(spark, folder))
