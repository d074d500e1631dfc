"""Reference SQL (DuckDB dialect) for the layer jobs' reports, used as test oracles.

The jobs return the row counts of the tables they wrote; these queries count
the same tables from the extracts directly.
"""

from __future__ import annotations

from starloom.plans.gold.reference_sql import GOLD_CTES

# Landed column names of each extract, in order, audit columns last.
LANDED_COLUMNS = {
    ("erp", "px_cat_info"): ["id", "cat", "subcat", "maintenance"],
    ("crm", "prd_info"): ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    ("marketing", "salesperson"): ["salesperson_id", "name", "region", "email"],
    ("marketing", "discount_info"): ["discount_id", "description", "percent", "active"],
    ("crm", "cust_info"): ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                           "cst_create_date"],
    ("erp", "cust_info"): ["cid", "bdate", "gen"],
    ("crm", "sales_details"): ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                               "sls_due_dt", "sls_quantity", "sls_price", "sls_sales"],
    ("marketing", "salesperson_sales"): ["salesperson_id", "sls_ord_num"],
    ("marketing", "sales_discount"): ["discount_id", "sls_ord_num"],
}
SILVER_TABLES = ("customers", "products", "sales", "salesperson", "discount", "salesperson_sales", "sales_discount")
GOLD_TABLES = ("dim_customers", "dim_products", "dim_salesperson", "dim_discount", "fact_sales")


def _bronze_row(system: str, table: str) -> str:
    names = ", ".join(f"'{c}'" for c in [*LANDED_COLUMNS[(system, table)], "_ingest_ts", "_source_system"])
    return (
        f"SELECT '{system}' AS source_system, '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"[{names}] AS column_names FROM {system}_{table}"
    )


BRONZE_LOAD = "\nUNION ALL\n".join(_bronze_row(s, t) for s, t in LANDED_COLUMNS)

SILVER_BUILD = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{e}' AS entity, CAST(count(*) AS BIGINT) AS row_count FROM silver_{e}" for e in SILVER_TABLES
)

GOLD_BUILD = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in GOLD_TABLES
)

# Without connection settings every table is skipped.
GOLD_PUBLISH = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'skipped' AS status, CAST(NULL AS BIGINT) AS row_count" for t in GOLD_TABLES
)

FULL_REFRESH = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{s}.{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {s}_{t}"
     for s, t in LANDED_COLUMNS]
    + [f"SELECT 'silver', '{e}', CAST(count(*) AS BIGINT) FROM silver_{e}" for e in SILVER_TABLES]
    + [f"SELECT 'gold', '{t}', CAST(count(*) AS BIGINT) FROM {t}" for t in GOLD_TABLES]
)
