"""Gold layer: four dimensions with repeatable surrogate keys and the sales fact.

Surrogates are 1..n in a declared total order (ascending, NULLs first, text by
code point; see ``add_surrogate_key``), so the highest surrogate of a natural
key is its newest row and a rerun reproduces every key.

The fact starts from silver sales and drops no line. Both bridges are resolved
to surrogates and combined first, so the sales are joined once on order_num;
that table and the dimensions are broadcast after a size check. If there are
too many customers for that, they are resolved for each order instead of each
line, and the same join brings their keys. So the lines are shuffled once, and
a hot order is split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import (BROADCAST_ROW_LIMIT, bounded_broadcast, bridge_keys, combine_bridges,
                                      fits_broadcast, key_lookup, resolve_key, resolve_orders, resolve_via)
from starloom.operators.keys import add_surrogate_key
from starloom.plans.silver.entities import silver_from_extracts
from starloom.runtime import run_concurrently, stored

# Sort order of each dimension's surrogate key; columns not listed follow.
CUSTOMER_ORDER = ("customer_id", "created_date")
PRODUCT_ORDER = ("product_key", "start_date")
SALESPERSON_ORDER = ("salesperson_id",)
DISCOUNT_ORDER = ("discount_id",)

DIMENSIONS = ("dim_customers", "dim_products", "dim_salesperson", "dim_discount")
GOLD_TABLES = (*DIMENSIONS, "fact_sales")

FACT_COLUMNS = (
    "order_num",
    "customer_key",
    "product_key",
    "salesperson_key",
    "discount_key",
    "order_date",
    "ship_date",
    "due_date",
    "quantity",
    "price",
    "sales_amount",
)


def customer_dimension(customers: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """Silver customers plus customer_sk, every record kept."""
    return add_surrogate_key(customers, "customer_sk", CUSTOMER_ORDER, scratch=scratch).select(
        "customer_sk",
        "customer_id",
        "customer_key",
        "first_name",
        "last_name",
        "marital_status",
        "gender",
        "birth_date",
        "created_date",
    )


def product_dimension(products: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """Every silver product version plus product_sk; codes and dates dropped."""
    return add_surrogate_key(products, "product_sk", PRODUCT_ORDER, scratch=scratch).select(
        "product_sk",
        "product_id",
        "product_key",
        "product_name",
        "product_cost",
        "product_line",
        "category",
        "subcategory",
        "maintenance",
    )


def salesperson_dimension(salesperson: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """Silver salespeople plus salesperson_key."""
    return add_surrogate_key(salesperson, "salesperson_key", SALESPERSON_ORDER, scratch=scratch).select(
        "salesperson_id", "salesperson_key", "name", "region", "email"
    )


def discount_dimension(discount: DataFrame, scratch: list[str] | None = None) -> DataFrame:
    """Silver discounts, inactive ones included, plus discount_key."""
    return add_surrogate_key(discount, "discount_key", DISCOUNT_ORDER, scratch=scratch).select(
        "discount_id", "discount_key", "description", "discount_percent", "active"
    )


DIMENSION_BUILDERS = {
    "dim_customers": (customer_dimension, "customers"),
    "dim_products": (product_dimension, "products"),
    "dim_salesperson": (salesperson_dimension, "salesperson"),
    "dim_discount": (discount_dimension, "discount"),
}


def build_dimensions(
    silver: Mapping[str, DataFrame], names: Iterable[str] = tuple(DIMENSION_BUILDERS)
) -> dict[str, DataFrame]:
    """The named dimensions (default: all four); their key assignments run as concurrent jobs."""
    return run_concurrently(
        {name: (lambda build=build, entity=entity: build(silver[entity])) for name, (build, entity) in
         DIMENSION_BUILDERS.items() if name in names}
    )


def sales_fact(
    sales: DataFrame,
    dims: Mapping[str, DataFrame],
    salesperson_sales: DataFrame,
    sales_discount: DataFrame,
    versions: str = "all",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    bucketed: bool = False,
) -> DataFrame:
    """Silver sales with customer, product, salesperson and discount surrogates.

    ``versions='all'`` matches every dimension row with the natural key, so
    product versions, duplicate customers and repeated bridge rows multiply
    lines. ``versions='latest'`` resolves each natural key to its highest
    surrogate; bridge rows still multiply. Unknown or NULL values give NULL
    keys. The discount never changes sales_amount. With ``bucketed`` the sales
    and both bridges are stored in buckets of order_num, and are joined in turn
    without any shuffle.
    """
    options = {"versions": versions, "max_broadcast_rows": max_broadcast_rows}
    salesperson = ("order_num", dims["dim_salesperson"], "salesperson_id", "salesperson_key")
    discount = ("order_num", dims["dim_discount"], "discount_id", "discount_key")
    customers = ("customer_id", "customer_sk", "customer_key")
    products = (dims["dim_products"], "product_key", "product_sk", "product_key")
    if bucketed:
        fact = resolve_via(sales, salesperson_sales, *salesperson, **options)
        fact = resolve_via(fact, sales_discount, *discount, **options)
        fact = resolve_key(fact, dims["dim_customers"], *customers, **options)
        return resolve_key(fact, *products, **options).select(*FACT_COLUMNS)
    keys = combine_bridges(bridge_keys(salesperson_sales, *salesperson, **options),
                           bridge_keys(sales_discount, *discount, **options), "order_num")
    lookup = key_lookup(dims["dim_customers"], "customer_id", "customer_sk", versions)
    if fits_broadcast(lookup, max_broadcast_rows):
        fact = sales.join(bounded_broadcast(keys, max_broadcast_rows, derived=True), "order_num", "left")
        fact = resolve_key(fact, dims["dim_customers"], *customers, **options)
    else:
        lookup = stored(lookup.withColumnRenamed("customer_sk", "customer_key"), "lookup")
        found = resolve_orders(sales, lookup, keys, "order_num", "customer_id").withColumnsRenamed(
            {"order_num": "_order", "customer_id": "_customer"})
        fact = sales.join(found, F.col("order_num").eqNullSafe(F.col("_order"))
                         & F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
    return resolve_key(fact, *products, **options).select(*FACT_COLUMNS)


def build_gold(silver: Mapping[str, DataFrame], versions: str = "all") -> dict[str, DataFrame]:
    dims = build_dimensions(silver)
    fact = sales_fact(silver["sales"], dims, silver["salesperson_sales"], silver["sales_discount"], versions)
    return {**dims, "fact_sales": fact}


# Folder-level entry points over a folder of extracts.


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customer_dimension(silver_from_extracts(spark, folder)["customers"])


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return product_dimension(silver_from_extracts(spark, folder)["products"])


def dim_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    return salesperson_dimension(silver_from_extracts(spark, folder)["salesperson"])


def dim_discount(spark: SparkSession, folder: str) -> DataFrame:
    return discount_dimension(silver_from_extracts(spark, folder)["discount"])


def _fact(spark: SparkSession, folder: str, versions: str) -> DataFrame:
    silver = silver_from_extracts(spark, folder)
    dims = build_dimensions(silver)
    return sales_fact(silver["sales"], dims, silver["salesperson_sales"], silver["sales_discount"], versions)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "all")


def fact_sales_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(spark, folder, "latest")
