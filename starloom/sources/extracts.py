"""The nine source extracts of the sales warehouse, stored as Parquet tables.

A folder holds one ``<system>_<table>.parquet`` per extract. The system is
the name before the first underscore (``crm``, ``erp``, ``marketing``) and the
table the rest (``crm_cust_info`` is ``crm`` / ``cust_info``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import path_exists

# The extracts in landing order: lookups and masters, then growing tables.
EXTRACTS = (
    "erp_px_cat_info",
    "crm_prd_info",
    "marketing_salesperson",
    "marketing_discount_info",
    "crm_cust_info",
    "erp_cust_info",
    "crm_sales_details",
    "marketing_salesperson_sales",
    "marketing_sales_discount",
)


def split_name(name: str) -> tuple[str, str]:
    """``crm_cust_info`` -> (``crm``, ``cust_info``)."""
    system, _, table = name.partition("_")
    return system, table


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract as delivered, with its own column names and types."""
    return spark.read.parquet(extract_path(folder, name))


def available_extracts(spark: SparkSession, folder: str, names=EXTRACTS) -> dict[tuple[str, str], DataFrame]:
    """Every extract present in ``folder``, keyed by (system, table).

    Missing extracts are simply absent.
    """
    found = {}
    for name in names:
        path = extract_path(folder, name)
        if path_exists(spark, path):
            found[split_name(name)] = spark.read.parquet(path)
    return found
