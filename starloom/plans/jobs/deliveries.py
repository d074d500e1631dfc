"""Add later deliveries of customers and sales to a built lake.

Keys already given never change, so reports and extracts that hold them stay
right. Each delivery has a name, and its rows are stored in a folder of their
own beside the tables they extend. A repeated or resumed load finds the parts
that were finished and adds nothing twice.

The fact is written anew from the stored sales and dimensions, since a later
customer record can also change the keys of earlier lines. Load one delivery at
a time, and start a full refresh in a fresh lake.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.gold import star
from starloom.plans.jobs.layers import BRONZE, GOLD, SILVER
from starloom.plans.silver.entities import clean_crm_customers, clean_erp_customers, clean_sales, merge_customers
from starloom.runtime import remove_own_folders
from starloom.sources.files import layer_path, list_children, path_exists, read_table, write_parquet

DELIVERIES = "deliveries"


def _finished(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def read_extended(spark: SparkSession, lake: str, layer: str, table: str) -> DataFrame:
    """A stored table together with the rows that finished deliveries added to it."""
    added = [f"{path}/{layer}/{table}" for _, path, _ in list_children(spark, layer_path(lake, DELIVERIES))]
    return spark.read.parquet(layer_path(lake, layer, table), *[path for path in added if _finished(spark, path)])


def add_delivery(spark: SparkSession, lake: str, name: str, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Add raw CRM customers and sales lines as the delivery ``name``; returns the fact afterwards.

    New customer rows are numbered on from the highest customer_sk, in the
    dimension's order. They take their ERP data from the landed ERP customers.
    """
    def add(layer: str, table: str, rows: Callable[[], DataFrame]) -> None:
        path = layer_path(lake, DELIVERIES, name, layer, table)
        if not _finished(spark, path):
            write_parquet(rows(), path)

    scratch: list[str] = []

    def new_customers() -> DataFrame:
        highest = read_extended(spark, lake, GOLD, "dim_customers").agg(F.max("customer_sk")).first()[0] or 0
        merged = merge_customers(clean_crm_customers(customers),
                                 clean_erp_customers(read_table(spark, lake, BRONZE, "erp", "cust_info")))
        return star.customer_dimension(merged, scratch).withColumn("customer_sk", F.col("customer_sk") + F.lit(highest))

    add(GOLD, "dim_customers", new_customers)
    remove_own_folders(spark, scratch)
    add(SILVER, "sales", lambda: clean_sales(sales))

    dims = {dim: read_extended(spark, lake, GOLD, dim) for dim in star.DIMENSIONS}
    fact = star.sales_fact(read_extended(spark, lake, SILVER, "sales"), dims,
                           read_table(spark, lake, SILVER, "salesperson_sales"),
                           read_table(spark, lake, SILVER, "sales_discount"))
    write_parquet(fact, layer_path(lake, GOLD, "fact_sales"))
    return read_table(spark, lake, GOLD, "fact_sales")
