"""Quality rules as queries over a folder of extracts.

Each ``dq_*`` function reports one rule: for Q1-Q19 a ``raw`` and a
``silver`` row, for Q20-Q24 one ``gold`` row, each ``(rule_id, layer,
checked, violations)``. ``quality_gate`` reports all 24 rules at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.lazy import LazyTables
from starloom.plans.quality.rules import (
    RULES,
    RULES_BY_NAME,
    QualityGateError,
    Today,
    evaluate,
    quality_report,
    run_quality_gate,
)
from starloom.plans.quality.tables import layer_tables

RULE_COLUMNS = ("rule_id", "layer", "checked", "violations")


def check_rule(spark: SparkSession, folder: str, name: str, today: Today = None) -> DataFrame:
    """One rule over the extracts in ``folder``, on each layer it applies to."""
    rule = RULES_BY_NAME[name]
    layers = ("raw", "silver") if rule.layer == "silver" else ("gold",)
    parts = [evaluate(rule, layer_tables(spark, folder, layer), layer, today) for layer in layers]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*RULE_COLUMNS)


def dq_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_customer_id")


def dq_customer_key_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_customer_key_spaces")


def dq_product_id(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_product_id")


def dq_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_product_name_spaces")


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_product_cost")


def dq_product_dates(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_product_dates")


def dq_sales_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_sales_date_range")


def dq_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_sales_date_order")


def dq_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_sales_amount")


def dq_birth_date(spark: SparkSession, folder: str, today: Today = None) -> DataFrame:
    """Birth dates before 1924-01-01 or after ``today`` (default: the run date)."""
    return check_rule(spark, folder, "dq_birth_date", today)


def dq_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_category_spaces")


def dq_salesperson_id(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_salesperson_id")


def dq_salesperson_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_salesperson_spaces")


def dq_discount_id(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_discount_id")


def dq_discount_percent(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_discount_percent")


def dq_orphan_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_orphan_salesperson")


def dq_orphan_salesperson_order(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_orphan_salesperson_order")


def dq_orphan_discount(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_orphan_discount")


def dq_orphan_discount_order(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_orphan_discount_order")


def dq_dim_customers_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_dim_customers_key")


def dq_dim_products_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_dim_products_key")


def dq_dim_salesperson_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_dim_salesperson_key")


def dq_dim_discount_key(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_dim_discount_key")


def dq_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return check_rule(spark, folder, "dq_fact_orphans")


def warehouse_tables(spark: SparkSession, folder: str) -> LazyTables:
    """Silver rule tables and gold tables over the extracts in ``folder``."""
    silver = layer_tables(spark, folder, "silver")
    gold = layer_tables(spark, folder, "gold")
    return LazyTables({**{n: (lambda n=n: silver[n]) for n in silver}, **{n: (lambda n=n: gold[n]) for n in gold}})


def quality_gate(spark: SparkSession, folder: str, today: Today = None) -> DataFrame:
    """The full 24-rule report over the extracts in ``folder``.

    This returns the report only; ``enforce_quality_gate`` raises at the first
    failing rule.
    """
    return quality_report(warehouse_tables(spark, folder), today)


def enforce_quality_gate(spark: SparkSession, folder: str, today: Today = None) -> list[dict]:
    """Evaluate all rules; raise ``QualityGateError`` naming the first failure."""
    return run_quality_gate(warehouse_tables(spark, folder), today)


__all__ = [
    "RULES",
    "QualityGateError",
    "check_rule",
    "enforce_quality_gate",
    "quality_gate",
] + [rule.name for rule in RULES]
