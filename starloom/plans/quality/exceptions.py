"""Exception reports: the offending rows behind the quality rule counts.

The rules count violations; these queries list them, so a data steward can
see which customer ids repeat, which sales lines disagree with their price,
or which bridge rows name unknown salespeople. Each runs over the whole
table with the same predicate the rule counts with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.checks import (
    bad_keys,
    dates_outside,
    duplicates,
    inconsistent,
    orphans,
    orphans_any,
    out_of_order,
    out_of_range,
    untrimmed,
    violating_rows,
)
from starloom.plans.quality.rules import SALES_DATES_FROM, SALES_DATES_TO
from starloom.plans.quality.tables import layer_tables


def invalid_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of the cleaned CRM customers that repeat or are NULL, with their row counts."""
    return bad_keys(layer_tables(spark, folder, "silver")["clean_crm_customers"], "customer_id")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys held by more than one product dimension row, with their row counts."""
    return duplicates(layer_tables(spark, folder, "gold")["dim_products"], "product_key")


def untrimmed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """CRM customer rows (typed, not yet trimmed) whose key carries outer spaces."""
    return violating_rows(layer_tables(spark, folder, "raw")["clean_crm_customers"], untrimmed(["customer_key"]))


def numeric_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts whose percent is missing or outside 0 to 100."""
    table = layer_tables(spark, folder, "silver")["silver_discount"]
    return violating_rows(table, out_of_range("discount_percent", lo=0, hi=100, required=True))


def date_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines with an order, ship or due date outside the accepted range."""
    table = layer_tables(spark, folder, "silver")["silver_sales"]
    return violating_rows(
        table, dates_outside(["order_date", "ship_date", "due_date"], SALES_DATES_FROM, SALES_DATES_TO)
    )


def date_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines ordered after they ship or fall due."""
    table = layer_tables(spark, folder, "silver")["silver_sales"]
    return violating_rows(table, out_of_order("order_date", ["ship_date", "due_date"]))


def inconsistent_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose amount is not quantity times price, or has a missing or non-positive part."""
    table = layer_tables(spark, folder, "silver")["silver_sales"]
    return violating_rows(table, inconsistent("sales_amount", "quantity", "price"))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order-to-salesperson rows naming no known salesperson (NULL included)."""
    tables = layer_tables(spark, folder, "silver")
    return orphans(tables["silver_salesperson_sales"], tables["silver_salesperson"], "salesperson_id")


def orphan_rows_any(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer or product key names no dimension row, each once."""
    gold = layer_tables(spark, folder, "gold")
    return orphans_any(
        gold["fact_sales"],
        [(gold["dim_customers"], "customer_key", "customer_sk"), (gold["dim_products"], "product_key", "product_sk")],
    )
