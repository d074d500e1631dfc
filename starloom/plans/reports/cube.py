"""Revenue by month, category and region, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_broadcast
from starloom.operators.keys import newest_in_key_order, newest_per_key
from starloom.plans.gold import star
from starloom.plans.silver import entities as E

LINES_PER_TASK = 500_000

DIMENSIONS = {"order_month": "all_months", "category": "all_categories", "region": "all_regions"}


def with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines with the category of the newest version of their product, or NULL."""
    latest = newest_in_key_order(products, "product_key", star.PRODUCT_ORDER, ["category"])
    return sales.join(bounded_broadcast(latest.where(F.col("product_key").isNotNull())), "product_key", "left")


def order_regions(bridge: DataFrame, salespeople: DataFrame) -> DataFrame:
    """``order_num`` and the ``region`` of its salesperson; of several, the one with the highest key."""
    latest = newest_per_key(salespeople.select("salesperson_id", "salesperson_key", "region"), "salesperson_id",
                            "salesperson_key").where("salesperson_id IS NOT NULL")
    return (bridge.where("order_num IS NOT NULL").join(bounded_broadcast(latest), "salesperson_id")
            .groupBy("order_num").agg(F.max(F.struct("salesperson_key", "region")).alias("seller"))
            .select("order_num", "seller.region"))


def first_rows(per_customer: DataFrame) -> DataFrame:
    """Mark the rows that count their customer, for each selection of the dimensions.

    ``customers_<n>`` is 1 in one row per customer and combination of selected
    values, where ``n`` is the selection's ``grouping_id``. Three sort orders
    serve all selections, and the rows are shuffled once, by customer.
    """
    names = list(DIMENSIONS)
    marks = {0: F.lit(True)}
    for turn in range(len(names)):
        order = names[turn:] + names[:turn]
        for size in range(len(names)):
            window = Window.partitionBy("customer_id", *order[:size]).orderBy(*order[size:])
            number = sum(1 << place for place, name in enumerate(reversed(names)) if name not in order[:size])
            marks.setdefault(number, F.row_number().over(window) == 1)
    return per_customer.withColumns({
        f"customers_{number}": (mark & F.col("customer_id").isNotNull()).cast("long") for number, mark in marks.items()})


def revenue_cube(sales: DataFrame, products: DataFrame, bridge: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Revenue, lines and distinct customers for every selection of month, category and region.

    A column outside the selection is NULL and marked by its ``all_`` column, so
    a subtotal differs from a group whose value is unknown. Lines are added up
    per customer first, and then per combination of values. Only these few rows
    are repeated for the eight selections.
    """
    # The regions, one for each order, are hashed; so the many lines needn't be sorted.
    regions = order_regions(bridge, salespeople).hint("shuffle_hash")
    lines = with_category(sales, products).join(regions, "order_num", "left")
    per_customer = lines.groupBy(F.trunc("order_date", "month").alias("order_month"), "category", "region", "customer_id").agg(
        F.sum("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    counts = [f"customers_{number}" for number in range(2 ** len(DIMENSIONS))]
    # Enough tasks that what one of them sorts doesn't grow with the table.
    least = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(least, sales.count() // LINES_PER_TASK)
    cells = first_rows(per_customer.repartition(tasks, "customer_id")).groupBy(*DIMENSIONS).agg(*(F.sum(name).alias(name) for name in ("revenue", "lines", *counts)))
    return cells.cube(*DIMENSIONS).agg(
        *(F.grouping(name).cast("boolean").alias(flag) for name, flag in DIMENSIONS.items()),
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"),
        F.get(F.array(*map(F.sum, counts)), F.grouping_id().cast("int")).alias("customers"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_cube(E.silver_sales(spark, folder), E.silver_products(spark, folder),
                        E.silver_salesperson_sales(spark, folder), star.dim_salesperson(spark, folder))
