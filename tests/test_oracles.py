"""Every query with reference SQL matches DuckDB on the extracts.

Runs on the sf0.01 tables and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

import pytest

from oracle import assert_same_rows
from starloom.plans.gold import star
from starloom.plans.quality import dq, exceptions, quarantine
from starloom.plans.reference_sql import reference_sql
from starloom.plans.reports import cube, customers, products
from starloom.plans.reports import sales as reports
from starloom.plans.silver import entities

QUERIES = {
    "clean_crm_customers": entities.crm_customers,
    "clean_erp_customers": entities.erp_customers,
    "clean_products": entities.product_versions,
    "clean_categories": entities.categories,
    "silver_customers": entities.silver_customers,
    "silver_products": entities.silver_products,
    "silver_sales": entities.silver_sales,
    "silver_salesperson": entities.silver_salesperson,
    "silver_discount": entities.silver_discount,
    "silver_salesperson_sales": entities.silver_salesperson_sales,
    "silver_sales_discount": entities.silver_sales_discount,
    "erp_customers_unmatched": entities.erp_customers_unmatched,
    "dim_customers": star.dim_customers,
    "dim_products": star.dim_products,
    "dim_salesperson": star.dim_salesperson,
    "dim_discount": star.dim_discount,
    "fact_sales": star.fact_sales,
    "fact_sales_latest": star.fact_sales_latest,
    "revenue_by_month_category": reports.revenue_by_month_category,
    "product_current_version": reports.product_current_version,
    "customer_current_record": reports.customer_current_record,
    "products_without_category": reports.products_without_category,
    "sales_unparsed_dates": reports.sales_unparsed_dates,
    "sales_unknown_products": reports.sales_unknown_products,
    "sales_unknown_customers": reports.sales_unknown_customers,
    "order_bridge_fanout": reports.order_bridge_fanout,
    "revenue_by_salesperson": reports.revenue_by_salesperson,
    "revenue_by_discount": reports.revenue_by_discount,
    "fact_reconciliation": reports.fact_reconciliation,
    "customer_revenue": reports.customer_revenue,
    "monthly_sales_summary": reports.monthly_sales_summary,
    "customer_history": customers.customer_history,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "product_profitability": products.product_profitability,
    "products_bought_together": products.products_bought_together,
    "rolling_active_customers": customers.rolling_active_customers,
    "sales_cube": cube.sales_cube,
    "quality_gate": dq.quality_gate,
    "silver_quarantine": quarantine.silver_quarantine,
}
QUERIES.update({rule.name: getattr(dq, rule.name) for rule in dq.RULES})
QUERIES.update({name: getattr(exceptions, name) for name in (
    "invalid_primary_keys", "duplicate_keys", "untrimmed_rows", "numeric_range_rows", "date_range_rows",
    "date_order_rows", "inconsistent_amount_rows", "orphan_rows", "orphan_rows_any")})


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_at_sf001(spark, sf01, name):
    assert_same_rows(QUERIES[name](spark, sf01), sf01, reference_sql(name))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(QUERIES[name](spark, odd), odd, reference_sql(name))
