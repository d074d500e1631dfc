"""Yearly and longer figures from small monthly summaries, without reading the sales again.

A summary is a sketch: it takes a few kilobytes however many sales it stands
for, and several merge into that of all their sales. They are stored by month,
so a month's new sales replace that month's summaries only.

Distinct customers are within 5 % of the exact number: the standard error is
0.8 %. Quantiles are prices that occur, within two hundredths of the wanted rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_literal
from starloom.plans.quality.rules import SALES_DATES_FROM, SALES_DATES_TO
from starloom.plans.reports.cube import with_category
from starloom.plans.silver import entities as E
from starloom.runtime import new_run_dir

CUSTOMER_SKETCH = 14  # binary logarithm of the number of cells
PRICE_SKETCH = 800
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def store_summaries(summaries: DataFrame, path: str) -> DataFrame:
    """Write summaries by ``order_month``, replacing those of the same months only, and read all of them."""
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(path))
    return summaries.sparkSession.read.schema(summaries.schema).parquet(path)


def monthly_customers(sales: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each month with an accepted order date."""
    accepted = F.col("order_date").between(date_literal(SALES_DATES_FROM), date_literal(SALES_DATES_TO))
    return (sales.where(F.col("customer_id").isNotNull() & accepted)
            .groupBy(F.trunc("order_date", "month").alias("order_month"))
            .agg(F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers")))


def customers_of_spans(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers from the start of each month to the end of each later one, or of itself."""
    months = sorted(row[0] for row in summaries.select("order_month").distinct().collect())
    starts = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda start: start <= F.col("order_month"))
    so_far = Window.partitionBy("from_month").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return (summaries.withColumn("from_month", F.explode(starts))
            .select("from_month", F.col("order_month").alias("to_month"),
                    F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)).alias("customers")))


def distinct_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    stored = store_summaries(monthly_customers(E.silver_sales(spark, folder)), new_run_dir(spark, "monthly-customers"))
    return customers_of_spans(stored)


def monthly_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and a sketch of the prices of each month and category; NULLs form groups of their own."""
    return (with_category(sales.where("price IS NOT NULL"), products)
            .groupBy(F.trunc("order_date", "month").alias("order_month"), "category")
            .agg(F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double("price", PRICE_SKETCH).alias("prices")))


def yearly_price_quantiles(summaries: DataFrame) -> DataFrame:
    """Low, middle and high prices per year and category."""
    merged = summaries.groupBy(F.year("order_month").alias("order_year"), "category").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select("order_year", "category", "lines", *(
        F.kll_sketch_get_quantile_double("prices", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()))


def price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    summaries = monthly_prices(E.silver_sales(spark, folder), E.silver_products(spark, folder))
    return yearly_price_quantiles(store_summaries(summaries, new_run_dir(spark, "monthly-prices")))
