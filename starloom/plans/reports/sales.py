"""Reports over the sales warehouse: revenue, current versions and data gaps.

Large inputs are pre-aggregated before they are joined: sales lines are first
reduced per order (or per product / customer key) with map-side partial
aggregation, so a hot order, product or customer costs one combined row per
task instead of a skewed shuffle, and the joins that follow run between
order- or key-sized tables. Dimension lookups are broadcast after a row-count
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import compact_date, date_literal
from starloom.operators.joins import bounded_broadcast
from starloom.operators.keys import newest_in_key_order, newest_per_key
from starloom.operators.projection import normalize_columns
from starloom.plans.gold import star
from starloom.plans.quality.rules import SALES_DATES_FROM, SALES_DATES_TO
from starloom.plans.silver import entities as E
from starloom.sources.extracts import read_extract


def _sum_or_null(c: str) -> Column:
    """Sum ignoring NULLs; NULL when every value is NULL (SQL SUM)."""
    return F.sum(c)


def _newest_with_count(df: DataFrame, natural_key: str, surrogate: str, count_name: str) -> DataFrame:
    """Newest row per natural key plus the number of rows with that key, in one aggregate."""
    others = [c for c in df.columns if c not in (natural_key, surrogate)]
    best = F.max(F.struct(F.col(surrogate), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(natural_key).agg(best, F.count(F.lit(1)).alias(count_name)).select(
        natural_key, *[F.col(f"_best.{c}").alias(c) for c in [surrogate, *others]], count_name
    )


# Revenue by month and category.


def monthly_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and lines per (order month, category), each sale counted once.

    A sale's product is the newest version with its product_key: the one the
    product dimension numbers highest, found here straight from the silver
    product versions without numbering them. An unknown product, a product
    without category and a NULL order date give NULL groups of their own.
    """
    latest = newest_in_key_order(products, "product_key", star.PRODUCT_ORDER, ["category"])
    lookup = bounded_broadcast(latest.where(F.col("product_key").isNotNull()))
    return (
        sales.select("product_key", "order_date", "sales_amount")
        .join(lookup, "product_key", "left")
        .groupBy(F.trunc("order_date", "month").cast("date").alias("order_month"), "category")
        .agg(_sum_or_null("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def revenue_by_month_category(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_category_revenue(E.silver_sales(spark, folder), E.silver_products(spark, folder))


# Current versions.


def current_product_versions(dim_products: DataFrame) -> DataFrame:
    """Newest version of each product_key with its category and version count."""
    cols = ["product_key", "product_sk", "product_id", "product_name", "product_cost", "product_line",
            "category", "subcategory"]
    return _newest_with_count(dim_products.select(*cols), "product_key", "product_sk", "versions")


def product_current_version(spark: SparkSession, folder: str) -> DataFrame:
    return current_product_versions(star.dim_products(spark, folder))


def current_customer_records(dim_customers: DataFrame) -> DataFrame:
    """Newest record of each customer_id with the number of records on file."""
    return _newest_with_count(dim_customers, "customer_id", "customer_sk", "records").select(
        "customer_id", "customer_sk", "customer_key", "first_name", "last_name", "marital_status", "gender",
        "birth_date", "created_date", "records",
    )


def customer_current_record(spark: SparkSession, folder: str) -> DataFrame:
    return current_customer_records(star.dim_customers(spark, folder))


# Gaps between tables.


def uncategorised_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category codes of products that the lookup does not know."""
    known = categories.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    return (
        products.join(bounded_broadcast(known), "category_id", "left_anti")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("product_rows"), F.countDistinct("product_key").alias("product_keys"))
    )


def products_without_category(spark: SparkSession, folder: str) -> DataFrame:
    return uncategorised_products(E.product_versions(spark, folder), E.categories(spark, folder))


SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def unparsed_sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Per yyyyMMdd column: NULL, unreadable and out-of-range values.

    All three columns are counted in one aggregate over one scan.
    """
    lo, hi = date_literal(SALES_DATES_FROM), date_literal(SALES_DATES_TO)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(SALES_DATE_COLUMNS):
        parsed = compact_date(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"u{i}"),
            F.count_if((parsed < lo) | (parsed > hi)).alias(f"o{i}"),
        ]
    counts = raw_sales.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("null_values"),
                F.col(f"u{i}").alias("unreadable"),
                F.col(f"o{i}").alias("out_of_range"),
            )
            for i, c in enumerate(SALES_DATE_COLUMNS)
        ]
    )
    return counts.select("rows", F.inline(per_column)).select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.col("unreadable").cast("bigint").alias("unreadable"),
        F.col("out_of_range").cast("bigint").alias("out_of_range"),
    )


def sales_unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    return unparsed_sales_dates(normalize_columns(read_extract(spark, folder, "crm_sales_details")))


def unknown_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales product keys that match no product version: lines and revenue."""
    per_key = sales.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), _sum_or_null("sales_amount").alias("revenue")
    )
    known = products.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return per_key.join(bounded_broadcast(known), "product_key", "left_anti").select("product_key", "lines", "revenue")


def sales_unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_products(E.silver_sales(spark, folder), E.silver_products(spark, folder))


def unknown_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales customer ids that match no customer: lines and distinct orders.

    The unknown ids are found first, so that orders are told apart only for
    the lines with such an id.
    """
    known = customers.select("customer_id", F.lit(False).alias("new")).where(F.col("customer_id").isNotNull())
    ids = sales.select("customer_id", F.lit(True).alias("new")).unionByName(known).groupBy("customer_id")
    unknown = bounded_broadcast(ids.agg(F.min("new").alias("new")).where("new").select(F.col("customer_id").alias("_unknown")),
                                derived=True)
    lines = sales.join(unknown, F.col("customer_id").eqNullSafe(F.col("_unknown")), "left_semi")
    per_order = lines.groupBy("customer_id", "order_num").agg(F.count(F.lit(1)).alias("_lines"))
    return per_order.groupBy("customer_id").agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("orders")
    )


def sales_unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_customers(E.silver_sales(spark, folder), E.silver_customers(spark, folder))


# Bridges.


def _order_totals(sales: DataFrame) -> DataFrame:
    """One row per order: lines and revenue (NULL when every amount is NULL)."""
    return sales.groupBy("order_num").agg(
        F.count(F.lit(1)).alias("lines"), _sum_or_null("sales_amount").alias("revenue")
    )


def bridge_fanout(sales: DataFrame, salesperson_sales: DataFrame, sales_discount: DataFrame) -> DataFrame:
    """Orders with several salesperson or discount bridge rows, and their fact lines.

    With the newest dimension versions every bridge row gives one key, so an
    order's fact lines are its sales lines times its rows in each bridge (one,
    if it has none).
    """

    def per_order(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_num").agg(F.count(F.lit(1)).alias(name))

    none = F.lit(0).cast("bigint")
    salesperson_rows, discount_rows = F.coalesce("salesperson_rows", none), F.coalesce("discount_rows", none)
    return (
        per_order(sales, "sales_lines")
        .join(per_order(salesperson_sales, "salesperson_rows"), "order_num", "left")
        .join(per_order(sales_discount, "discount_rows"), "order_num", "left")
        .where((salesperson_rows > 1) | (discount_rows > 1))
        .select(
            "order_num",
            "sales_lines",
            salesperson_rows.alias("salesperson_rows"),
            discount_rows.alias("discount_rows"),
            (F.col("sales_lines") * F.greatest(salesperson_rows, F.lit(1)) * F.greatest(discount_rows, F.lit(1)))
            .alias("fact_lines"),
        )
    )


def order_bridge_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return bridge_fanout(E.silver_sales(spark, folder), E.silver_salesperson_sales(spark, folder),
                         E.silver_sales_discount(spark, folder))


def credited_revenue(
    sales: DataFrame,
    bridge: DataFrame,
    dim: DataFrame,
    natural_key: str,
    surrogate: str,
    attributes: list[str],
) -> DataFrame:
    """Revenue credited to each surrogate an order's bridge rows resolve to.

    Each bridge row resolves to the newest dimension row with its id; an order
    is credited once per distinct surrogate, and an order resolving none is
    credited to NULL. Lines are reduced to one row per order before the join.
    """
    latest = newest_per_key(dim.select(natural_key, surrogate, *attributes), natural_key, surrogate)
    ids = bounded_broadcast(latest.select(natural_key, surrogate).where(F.col(natural_key).isNotNull()))
    order_keys = bridge.join(ids, natural_key, "inner").select("order_num", surrogate).distinct()
    per_key = (
        _order_totals(sales)
        .join(order_keys, "order_num", "left")
        .groupBy(surrogate)
        .agg(
            _sum_or_null("revenue").alias("revenue"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("orders"),
        )
    )
    names = bounded_broadcast(latest.select(surrogate, natural_key, *attributes))
    return per_key.join(names, surrogate, "left").select(
        surrogate, natural_key, *attributes, "revenue", "lines", "orders"
    )


def revenue_by_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    return credited_revenue(
        E.silver_sales(spark, folder),
        E.silver_salesperson_sales(spark, folder),
        star.dim_salesperson(spark, folder),
        "salesperson_id",
        "salesperson_key",
        ["name", "region"],
    )


def revenue_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    return credited_revenue(
        E.silver_sales(spark, folder),
        E.silver_sales_discount(spark, folder),
        star.dim_discount(spark, folder),
        "discount_id",
        "discount_key",
        ["discount_percent", "active"],
    )


# Reconciliation.


def _matches(dim: DataFrame, natural_key: str, name: str) -> DataFrame:
    """Dimension rows per non-NULL natural key value."""
    return dim.where(F.col(natural_key).isNotNull()).groupBy(natural_key).agg(F.count(F.lit(1)).alias(name))


def _bridge_weights(bridge: DataFrame, dim: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Per order: fact rows its bridge contributes with every version (``all``)
    and with the newest version only (``latest``).

    A bridge row whose id matches k dimension rows gives k rows (1 if none);
    with the newest version each bridge row gives exactly one.
    """
    per_id = bounded_broadcast(_matches(dim, id_col, "_k"))
    return (
        bridge.join(per_id, id_col, "left")
        .groupBy("order_num")
        .agg(
            F.sum(F.coalesce("_k", F.lit(1))).alias(f"{prefix}_all"),
            F.count(F.lit(1)).alias(f"{prefix}_latest"),
        )
    )


def reconcile_by_weights(
    sales: DataFrame,
    dims: dict[str, DataFrame],
    salesperson_sales: DataFrame,
    sales_discount: DataFrame,
) -> DataFrame:
    """Rows and amounts of silver sales and of both facts, without building the facts.

    A fact repeats each line once per combination of its matches, so its row
    count and totals are weighted sums over the lines: customer and product
    matches per line (small count tables, broadcast after a size check) times
    the order's salesperson and discount bridge weights. Lines are reduced to
    one row per order before the order-level bridge weights are joined, and a
    single one-row aggregate yields all three sources.
    """
    w_cp = F.coalesce("_mc", F.lit(1)) * F.coalesce("_mp", F.lit(1))
    amount = F.col("sales_amount")
    per_order = (
        sales.select("order_num", "customer_id", "product_key", "sales_amount")
        .join(bounded_broadcast(_matches(dims["dim_customers"], "customer_id", "_mc")), "customer_id", "left")
        .join(bounded_broadcast(_matches(dims["dim_products"], "product_key", "_mp")), "product_key", "left")
        .groupBy("order_num")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(amount).alias("amt"),
            F.count_if(amount.isNull()).alias("nulls"),
            F.sum(w_cp).alias("w_n"),
            F.sum(amount * w_cp).alias("w_amt"),
            F.sum(F.when(amount.isNull(), w_cp).otherwise(0)).alias("w_nulls"),
        )
        .join(_bridge_weights(salesperson_sales, dims["dim_salesperson"], "salesperson_id", "sp"), "order_num", "left")
        .join(_bridge_weights(sales_discount, dims["dim_discount"], "discount_id", "dk"), "order_num", "left")
    )
    every = F.coalesce("sp_all", F.lit(1)) * F.coalesce("dk_all", F.lit(1))
    newest = F.coalesce("sp_latest", F.lit(1)) * F.coalesce("dk_latest", F.lit(1))
    totals = per_order.agg(
        F.sum("n").alias("silver_rows"),
        F.sum("amt").alias("silver_amount"),
        F.sum("nulls").alias("silver_nulls"),
        F.sum(F.col("w_n") * every).alias("all_rows"),
        F.sum(F.col("w_amt") * every).alias("all_amount"),
        F.sum(F.col("w_nulls") * every).alias("all_nulls"),
        F.sum(F.col("n") * newest).alias("latest_rows"),
        F.sum(F.col("amt") * newest).alias("latest_amount"),
        F.sum(F.col("nulls") * newest).alias("latest_nulls"),
    )
    sources = F.array(
        *[
            F.struct(
                F.lit(source).alias("source"),
                F.coalesce(F.col(f"{p}_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.col(f"{p}_amount"), F.lit(0.0)).cast("double").alias("total_amount"),
                F.coalesce(F.col(f"{p}_nulls"), F.lit(0)).cast("bigint").alias("null_amounts"),
                F.coalesce(F.col(f"{p}_rows") - F.col("silver_rows"), F.lit(0)).cast("bigint").alias("extra_rows"),
            )
            for source, p in (("silver_sales", "silver"), ("fact_sales", "all"), ("fact_sales_latest", "latest"))
        ]
    )
    return totals.select(F.inline(sources))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    silver = E.silver_from_extracts(spark, folder)
    dims = star.build_dimensions(silver)
    return reconcile_by_weights(silver["sales"], dims, silver["salesperson_sales"], silver["sales_discount"])


# Customer and monthly summaries.


def revenue_per_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, lines, revenue and first and last order date per customer id.

    Each sales line counts once. Names come from the newest record of the id
    (the one the customer dimension numbers highest), found without numbering;
    an id with no customer record keeps NULL names, and NULL ids form one row.
    Lines are reduced per (customer, order) first, so a hot customer is
    combined map-side.
    """
    newest = newest_in_key_order(
        customers, "customer_id", star.CUSTOMER_ORDER, ["customer_key", "first_name", "last_name"]
    )
    per_order = sales.groupBy("customer_id", "order_num").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("sales_amount").alias("_revenue"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_revenue").alias("revenue"),
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
    )
    names = newest.where(F.col("customer_id").isNotNull())
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "customer_key", "first_name", "last_name", "orders", "lines", "revenue", "first_order",
        "last_order",
    )


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_per_customer(E.silver_sales(spark, folder), E.silver_customers(spark, folder))


def monthly_summary(sales: DataFrame) -> DataFrame:
    """Per order month: orders, lines, distinct customers, units and revenue.

    Lines with no readable order date form the NULL month.
    """
    month = F.trunc("order_date", "month").cast("date").alias("order_month")
    return sales.groupBy(month).agg(
        F.countDistinct("order_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("sales_amount").alias("revenue"),
    )


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_summary(E.silver_sales(spark, folder))
