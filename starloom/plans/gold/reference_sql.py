"""Reference SQL (DuckDB dialect) for the gold queries, used as test oracles.

Surrogates are a global ``row_number()`` in the declared order, ascending
with NULLs first; the Spark code reaches the same numbers without a global
window. The facts are the left-deep join of the sales lines to every
dimension row (``all``) or to the highest surrogate per natural key
(``latest``).
"""

from __future__ import annotations

from starloom.plans.silver.reference_sql import SILVER_CTES


def _order(*cols: str) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


DIMENSION_CTES = f"""
dim_customers AS (
  SELECT row_number() OVER (ORDER BY {_order('customer_id', 'created_date', 'customer_key', 'first_name',
                                             'last_name', 'marital_status', 'gender', 'birth_date')}) AS customer_sk,
         customer_id, customer_key, first_name, last_name, marital_status, gender, birth_date, created_date
  FROM silver_customers),
dim_products AS (
  SELECT row_number() OVER (ORDER BY {_order('product_key', 'start_date', 'category_id', 'product_id',
                                             'product_name', 'product_cost', 'product_line', 'end_date',
                                             'category', 'subcategory', 'maintenance')}) AS product_sk,
         product_id, product_key, product_name, product_cost, product_line, category, subcategory, maintenance
  FROM silver_products),
dim_salesperson AS (
  SELECT salesperson_id,
         row_number() OVER (ORDER BY {_order('salesperson_id', 'name', 'region', 'email')}) AS salesperson_key,
         name, region, email
  FROM silver_salesperson),
dim_discount AS (
  SELECT discount_id,
         row_number() OVER (ORDER BY {_order('discount_id', 'description', 'discount_percent', 'active')})
           AS discount_key,
         description, discount_percent, active
  FROM silver_discount)"""


def _fact_cte(name: str, latest: bool) -> str:
    if latest:
        cust = "(SELECT customer_id, max(customer_sk) AS customer_sk FROM dim_customers GROUP BY customer_id)"
        prod = "(SELECT product_key, max(product_sk) AS product_sk FROM dim_products GROUP BY product_key)"
        sp = ("(SELECT salesperson_id, max(salesperson_key) AS salesperson_key FROM dim_salesperson "
              "GROUP BY salesperson_id)")
        dk = "(SELECT discount_id, max(discount_key) AS discount_key FROM dim_discount GROUP BY discount_id)"
    else:
        cust, prod, sp, dk = "dim_customers", "dim_products", "dim_salesperson", "dim_discount"
    return f"""
{name} AS (
  SELECT s.order_num, dc.customer_sk AS customer_key, dp.product_sk AS product_key,
         spk.salesperson_key, dkk.discount_key,
         s.order_date, s.ship_date, s.due_date, s.quantity, s.price, s.sales_amount
  FROM silver_sales s
  LEFT JOIN {cust} dc ON s.customer_id = dc.customer_id
  LEFT JOIN {prod} dp ON s.product_key = dp.product_key
  LEFT JOIN (SELECT b.order_num, d.salesperson_key FROM silver_salesperson_sales b
             LEFT JOIN {sp} d ON b.salesperson_id = d.salesperson_id) spk ON s.order_num = spk.order_num
  LEFT JOIN (SELECT b.order_num, d.discount_key FROM silver_sales_discount b
             LEFT JOIN {dk} d ON b.discount_id = d.discount_id) dkk ON s.order_num = dkk.order_num)"""


# Silver plus gold tables, as one WITH list.
GOLD_CTES = (
    SILVER_CTES + "," + DIMENSION_CTES + "," + _fact_cte("fact_sales", False) + "," + _fact_cte("fact_sales_latest", True)
)


def _select(table: str) -> str:
    return f"WITH {GOLD_CTES}\nSELECT * FROM {table}"


DIM_CUSTOMERS = _select("dim_customers")
DIM_PRODUCTS = _select("dim_products")
DIM_SALESPERSON = _select("dim_salesperson")
DIM_DISCOUNT = _select("dim_discount")
FACT_SALES = _select("fact_sales")
FACT_SALES_LATEST = _select("fact_sales_latest")
