"""Silver layer: the sales warehouse's source extracts cleaned into typed entities.

Each ``clean_*`` operator is one ``select`` over a landed (or raw) table and
keeps every row. With ``tidy=False`` the same operator only converts values to
the silver types, leaving text untrimmed and un-recased and amounts not
backfilled: that is the "raw" view the quality rules compare against.

The folder-level functions (``silver_sales(spark, folder)`` and so on) read the
extracts from a folder of ``<system>_<table>.parquet`` tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    as_double,
    as_flag,
    as_int,
    backfill_amount,
    code,
    compact_date,
    initial,
    iso_date,
    key_prefix,
    proper_name,
    squeezed,
    trailing_int,
    trimmed,
)
from starloom.operators.joins import enrich, merge_sources
from starloom.operators.projection import conform, normalize_columns
from starloom.plans.lazy import LazyTables
from starloom.sources.extracts import read_extract


def _same(c: str) -> Column:
    return F.col(c)


def _text(tidy: bool, rule: Callable[[str], Column]) -> Callable[[str], Column]:
    return rule if tidy else _same


def clean_crm_customers(df: DataFrame, tidy: bool = True) -> DataFrame:
    """CRM customers: int id, trimmed key, proper-cased names, upper-cased codes."""
    df = normalize_columns(df)
    trim, name, upper = _text(tidy, trimmed), _text(tidy, proper_name), _text(tidy, code)
    return conform(
        df,
        {
            "customer_id": as_int("cst_id"),
            "customer_key": trim("cst_key"),
            "first_name": name("cst_firstname"),
            "last_name": name("cst_lastname"),
            "marital_status": upper("cst_marital_status"),
            "gender": upper("cst_gndr"),
            "created_date": iso_date("cst_create_date"),
        },
    )


def clean_erp_customers(df: DataFrame, tidy: bool = True) -> DataFrame:
    """ERP demographics: id from the trailing digits, birth date, gender text."""
    df = normalize_columns(df)
    name = _text(tidy, proper_name)
    return conform(
        df,
        {
            "customer_id": trailing_int("cid"),
            "birth_date": iso_date("bdate"),
            "erp_gender": name("gen"),
        },
    )


def merge_customers(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics on customer_id.

    Adds birth_date; gender stays CRM's unless NULL (``''`` is kept), else the
    first letter of ERP's. ERP-only customers are dropped; duplicate ids on
    either side multiply rows.
    """
    merged = merge_sources(
        crm,
        erp,
        on="customer_id",
        fallbacks={"gender": initial("erp_gender")},
        drop=["erp_gender"],
    )
    return merged.select(
        "customer_id",
        "customer_key",
        "first_name",
        "last_name",
        "marital_status",
        "gender",
        "created_date",
        "birth_date",
    )


def clean_products(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Product versions with the category code derived from the trimmed key."""
    df = normalize_columns(df)
    trim, squeeze = _text(tidy, trimmed), _text(tidy, squeezed)
    return conform(
        df,
        {
            "product_id": as_int("prd_id"),
            "product_key": trim("prd_key"),
            "product_name": trim("prd_nm"),
            "product_cost": as_double("prd_cost"),
            "product_line": squeeze("prd_line"),
            "start_date": iso_date("prd_start_dt"),
            "end_date": iso_date("prd_end_dt"),
            "category_id": key_prefix("prd_key"),
        },
    )


def clean_categories(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Category lookup: trimmed code, category, subcategory, maintenance."""
    df = normalize_columns(df)
    trim = _text(tidy, trimmed)
    return conform(
        df,
        {
            "category_id": trim("id"),
            "category": trim("cat"),
            "subcategory": trim("subcat"),
            "maintenance": trim("maintenance"),
        },
    )


def enrich_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products left-joined to categories on category_id; every version kept.

    The lookup is broadcast after a row-count check; a code listed twice
    doubles its products, an unknown code gives NULL category columns.
    """
    return enrich(products, categories, "category_id").select(
        "category_id",
        "product_id",
        "product_key",
        "product_name",
        "product_cost",
        "product_line",
        "start_date",
        "end_date",
        "category",
        "subcategory",
        "maintenance",
    )


def clean_sales(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Sales lines: trimmed order and product keys, parsed dates, typed numbers.

    sales_amount is sls_sales, or quantity times price (in double) when it is
    NULL; with ``tidy=False`` it is sls_sales only.
    """
    df = normalize_columns(df)
    trim = _text(tidy, trimmed)
    amount = backfill_amount("sls_sales", "sls_quantity", "sls_price") if tidy else as_double("sls_sales")
    return conform(
        df,
        {
            "order_num": trim("sls_ord_num"),
            "product_key": trim("sls_prd_key"),
            "customer_id": as_int("sls_cust_id"),
            "order_date": compact_date("sls_order_dt"),
            "ship_date": compact_date("sls_ship_dt"),
            "due_date": compact_date("sls_due_dt"),
            "quantity": as_int("sls_quantity"),
            "price": as_double("sls_price"),
            "sales_amount": amount,
        },
    )


def clean_salespeople(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Sales reps, trimmed; case and the text N/A are kept."""
    df = normalize_columns(df)
    trim = _text(tidy, trimmed)
    return conform(df, {c: trim(c) for c in ("salesperson_id", "name", "region", "email")})


def clean_discounts(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Discount codes: trimmed text, percent as double, boolean active flag."""
    df = normalize_columns(df)
    trim = _text(tidy, trimmed)
    return conform(
        df,
        {
            "discount_id": trim("discount_id"),
            "description": trim("description"),
            "discount_percent": as_double("percent"),
            "active": as_flag("active"),
        },
    )


def clean_order_salesperson(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Order-to-salesperson bridge, trimmed."""
    df = normalize_columns(df)
    trim = _text(tidy, trimmed)
    return conform(df, {"salesperson_id": trim("salesperson_id"), "order_num": trim("sls_ord_num")})


def clean_order_discount(df: DataFrame, tidy: bool = True) -> DataFrame:
    """Order-to-discount bridge, trimmed."""
    df = normalize_columns(df)
    trim = _text(tidy, trimmed)
    return conform(df, {"discount_id": trim("discount_id"), "order_num": trim("sls_ord_num")})


# The seven silver entities, each built from (system, table) landed tables.
SILVER_ENTITIES = (
    "customers",
    "products",
    "sales",
    "salesperson",
    "discount",
    "salesperson_sales",
    "sales_discount",
)


def build_silver(landed: dict[tuple[str, str], DataFrame]) -> dict[str, DataFrame]:
    """All seven silver entities from landed tables keyed by (system, table)."""
    customers = merge_customers(
        clean_crm_customers(landed[("crm", "cust_info")]),
        clean_erp_customers(landed[("erp", "cust_info")]),
    )
    products = enrich_products(
        clean_products(landed[("crm", "prd_info")]),
        clean_categories(landed[("erp", "px_cat_info")]),
    )
    return {
        "customers": customers,
        "products": products,
        "sales": clean_sales(landed[("crm", "sales_details")]),
        "salesperson": clean_salespeople(landed[("marketing", "salesperson")]),
        "discount": clean_discounts(landed[("marketing", "discount_info")]),
        "salesperson_sales": clean_order_salesperson(landed[("marketing", "salesperson_sales")]),
        "sales_discount": clean_order_discount(landed[("marketing", "sales_discount")]),
    }


# Folder-level entry points: each reads the extracts it needs from ``folder``.


def crm_customers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_crm_customers(read_extract(spark, folder, "crm_cust_info"))


def erp_customers(spark: SparkSession, folder: str) -> DataFrame:
    return clean_erp_customers(read_extract(spark, folder, "erp_cust_info"))


def product_versions(spark: SparkSession, folder: str) -> DataFrame:
    return clean_products(read_extract(spark, folder, "crm_prd_info"))


def categories(spark: SparkSession, folder: str) -> DataFrame:
    return clean_categories(read_extract(spark, folder, "erp_px_cat_info"))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return merge_customers(crm_customers(spark, folder), erp_customers(spark, folder))


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_products(product_versions(spark, folder), categories(spark, folder))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales(read_extract(spark, folder, "crm_sales_details"))


def silver_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    return clean_salespeople(read_extract(spark, folder, "marketing_salesperson"))


def silver_discount(spark: SparkSession, folder: str) -> DataFrame:
    return clean_discounts(read_extract(spark, folder, "marketing_discount_info"))


def silver_salesperson_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_order_salesperson(read_extract(spark, folder, "marketing_salesperson_sales"))


def silver_sales_discount(spark: SparkSession, folder: str) -> DataFrame:
    return clean_order_discount(read_extract(spark, folder, "marketing_sales_discount"))


def silver_from_extracts(spark: SparkSession, folder: str) -> LazyTables:
    """The seven entities straight from a folder of extracts (no landing),
    each built only when asked for."""
    return LazyTables(
        {
            "customers": lambda: silver_customers(spark, folder),
            "products": lambda: silver_products(spark, folder),
            "sales": lambda: silver_sales(spark, folder),
            "salesperson": lambda: silver_salesperson(spark, folder),
            "discount": lambda: silver_discount(spark, folder),
            "salesperson_sales": lambda: silver_salesperson_sales(spark, folder),
            "sales_discount": lambda: silver_sales_discount(spark, folder),
        }
    )


def erp_customers_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """ERP rows the customer merge drops: NULL id or no CRM customer with it."""
    erp = erp_customers(spark, folder)
    crm_ids = crm_customers(spark, folder).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return erp.join(crm_ids, "customer_id", "left_anti").select("customer_id", "birth_date", "erp_gender")
