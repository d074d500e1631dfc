"""The tables the quality rules look at, built on first use.

Rules name tables by the query that produces them (``clean_products``,
``silver_sales``, ``dim_customers``...). ``LazyTables`` maps those names to
DataFrames built only when a rule asks for them, so checking one rule never
builds the whole warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold import star
from starloom.plans.lazy import LazyTables
from starloom.plans.silver import entities as E
from starloom.sources.extracts import read_extract


def entity_tables(landed: Callable[[str, str], DataFrame], tidy: bool = True) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the rule tables of Q1-Q19 from landed (system, table) tables.

    ``tidy=False`` gives the raw layer: silver types, untrimmed text and
    amounts as delivered.
    """
    return {
        "clean_crm_customers": lambda: E.clean_crm_customers(landed("crm", "cust_info"), tidy),
        "clean_erp_customers": lambda: E.clean_erp_customers(landed("erp", "cust_info"), tidy),
        "clean_products": lambda: E.clean_products(landed("crm", "prd_info"), tidy),
        "clean_categories": lambda: E.clean_categories(landed("erp", "px_cat_info"), tidy),
        "silver_sales": lambda: E.clean_sales(landed("crm", "sales_details"), tidy),
        "silver_salesperson": lambda: E.clean_salespeople(landed("marketing", "salesperson"), tidy),
        "silver_discount": lambda: E.clean_discounts(landed("marketing", "discount_info"), tidy),
        "silver_salesperson_sales": lambda: E.clean_order_salesperson(landed("marketing", "salesperson_sales"), tidy),
        "silver_sales_discount": lambda: E.clean_order_discount(landed("marketing", "sales_discount"), tidy),
    }


def extract_reader(spark: SparkSession, folder: str) -> Callable[[str, str], DataFrame]:
    return lambda system, table: read_extract(spark, folder, f"{system}_{table}")


def layer_tables(spark: SparkSession, folder: str, layer: str) -> LazyTables:
    """Rule tables of ``layer`` (``raw``, ``silver`` or ``gold``) from extracts."""
    landed = extract_reader(spark, folder)
    if layer in ("raw", "silver"):
        return LazyTables(entity_tables(landed, tidy=(layer == "silver")))
    if layer != "gold":
        raise ValueError(f"unknown layer {layer!r}")
    return gold_tables(E.silver_from_extracts(spark, folder))


def gold_tables(silver: Mapping[str, DataFrame], versions: str = "all") -> LazyTables:
    """Lazily built dimensions and fact over silver entities.

    A dimension is built when it is first asked for; the fact needs all four.
    """
    built: dict[str, DataFrame] = {}

    def dims(names: Iterable[str] = tuple(star.DIMENSIONS)) -> dict[str, DataFrame]:
        missing = [name for name in names if name not in built]
        built.update(star.build_dimensions(silver, missing))
        return built

    def fact() -> DataFrame:
        return star.sales_fact(silver["sales"], dims(), silver["salesperson_sales"], silver["sales_discount"], versions)

    builders: dict[str, Callable[[], DataFrame]] = {name: (lambda name=name: dims([name])[name]) for name in star.DIMENSIONS}
    builders["fact_sales"] = fact
    return LazyTables(builders)
