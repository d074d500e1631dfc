"""Reference SQL (DuckDB dialect) for the sales reports, used as test oracles."""

from __future__ import annotations

from starloom.plans.gold.reference_sql import GOLD_CTES
from starloom.plans.silver.reference_sql import compact_date_sql

REVENUE_BY_MONTH_CATEGORY = f"""WITH {GOLD_CTES},
latest AS (SELECT product_key, category FROM (
  SELECT product_key, category, row_number() OVER (PARTITION BY product_key ORDER BY product_sk DESC) AS rn
  FROM dim_products) WHERE rn = 1)
SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, l.category,
       sum(s.sales_amount) AS revenue, CAST(count(*) AS BIGINT) AS lines
FROM silver_sales s LEFT JOIN latest l ON s.product_key = l.product_key
GROUP BY ALL"""

PRODUCT_CURRENT_VERSION = f"""WITH {GOLD_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY product_sk DESC) AS rn,
         count(*) OVER (PARTITION BY product_key) AS versions
  FROM dim_products)
SELECT product_key, product_sk, product_id, product_name, product_cost, product_line, category, subcategory,
       CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1"""

CUSTOMER_CURRENT_RECORD = f"""WITH {GOLD_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS records
  FROM dim_customers)
SELECT customer_id, customer_sk, customer_key, first_name, last_name, marital_status, gender, birth_date,
       created_date, CAST(records AS BIGINT) AS records
FROM ranked WHERE rn = 1"""

PRODUCTS_WITHOUT_CATEGORY = f"""WITH {GOLD_CTES}
SELECT p.category_id, CAST(count(*) AS BIGINT) AS product_rows,
       CAST(count(DISTINCT p.product_key) AS BIGINT) AS product_keys
FROM clean_products p
WHERE p.category_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM clean_categories c WHERE c.category_id = p.category_id)
GROUP BY p.category_id"""


def _date_counts(col: str) -> str:
    d = compact_date_sql(col)
    return f"""
SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_values,
       CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND ({d}) IS NULL) AS BIGINT) AS unreadable,
       CAST(count(*) FILTER (WHERE ({d}) < DATE '1900-01-01' OR ({d}) > DATE '2050-01-01') AS BIGINT)
         AS out_of_range
FROM crm_sales_details"""


SALES_UNPARSED_DATES = "\nUNION ALL\n".join(_date_counts(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))

SALES_UNKNOWN_PRODUCTS = f"""WITH {GOLD_CTES}
SELECT s.product_key, CAST(count(*) AS BIGINT) AS lines, sum(s.sales_amount) AS revenue
FROM silver_sales s
WHERE s.product_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_key = s.product_key)
GROUP BY s.product_key"""

SALES_UNKNOWN_CUSTOMERS = f"""WITH {GOLD_CTES}
SELECT s.customer_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT s.order_num) AS BIGINT) AS orders
FROM silver_sales s
WHERE s.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = s.customer_id)
GROUP BY s.customer_id"""

ORDER_BRIDGE_FANOUT = f"""WITH {GOLD_CTES},
lines AS (SELECT order_num, count(*) AS sales_lines FROM silver_sales GROUP BY order_num),
sp AS (SELECT order_num, count(*) AS n FROM silver_salesperson_sales GROUP BY order_num),
dk AS (SELECT order_num, count(*) AS n FROM silver_sales_discount GROUP BY order_num),
fl AS (SELECT order_num, count(*) AS n FROM fact_sales_latest GROUP BY order_num)
SELECT l.order_num, CAST(l.sales_lines AS BIGINT) AS sales_lines,
       CAST(coalesce(sp.n, 0) AS BIGINT) AS salesperson_rows, CAST(coalesce(dk.n, 0) AS BIGINT) AS discount_rows,
       CAST(coalesce(fl.n, 0) AS BIGINT) AS fact_lines
FROM lines l LEFT JOIN sp ON l.order_num = sp.order_num LEFT JOIN dk ON l.order_num = dk.order_num
LEFT JOIN fl ON l.order_num = fl.order_num
WHERE l.order_num IS NOT NULL AND (coalesce(sp.n, 0) > 1 OR coalesce(dk.n, 0) > 1)"""


def _credited(bridge: str, dim: str, natural: str, key: str, attrs: list[str]) -> str:
    attr_select = ", ".join(f"d.{a}" for a in attrs)
    return f"""WITH {GOLD_CTES},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {natural} ORDER BY {key} DESC) AS rn
                          FROM {dim}) WHERE rn = 1),
order_keys AS (SELECT DISTINCT b.order_num, l.{key} FROM {bridge} b JOIN latest l ON b.{natural} = l.{natural}),
credited AS (SELECT s.order_num, s.sales_amount, k.{key}
             FROM silver_sales s LEFT JOIN order_keys k ON s.order_num = k.order_num)
SELECT c.{key}, d.{natural}, {attr_select}, sum(c.sales_amount) AS revenue, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT c.order_num) AS BIGINT) AS orders
FROM credited c LEFT JOIN latest d ON c.{key} = d.{key}
GROUP BY ALL"""


REVENUE_BY_SALESPERSON = _credited(
    "silver_salesperson_sales", "dim_salesperson", "salesperson_id", "salesperson_key", ["name", "region"]
)
REVENUE_BY_DISCOUNT = _credited(
    "silver_sales_discount", "dim_discount", "discount_id", "discount_key", ["discount_percent", "active"]
)


def _summary(table: str) -> str:
    return f"""
SELECT '{table}' AS source, CAST(count(*) AS BIGINT) AS rows, coalesce(sum(sales_amount), 0.0) AS total_amount,
       CAST(count(*) FILTER (WHERE sales_amount IS NULL) AS BIGINT) AS null_amounts,
       CAST(count(*) - (SELECT count(*) FROM silver_sales) AS BIGINT) AS extra_rows
FROM {table}"""


FACT_RECONCILIATION = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    _summary(t) for t in ("silver_sales", "fact_sales", "fact_sales_latest")
)

CUSTOMER_REVENUE = f"""WITH {GOLD_CTES},
newest AS (SELECT customer_id, customer_key, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk DESC) AS rn FROM dim_customers)
  WHERE rn = 1 AND customer_id IS NOT NULL)
SELECT s.customer_id, n.customer_key, n.first_name, n.last_name,
       CAST(count(DISTINCT s.order_num) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       sum(s.sales_amount) AS revenue, min(s.order_date) AS first_order, max(s.order_date) AS last_order
FROM silver_sales s LEFT JOIN newest n ON s.customer_id = n.customer_id
GROUP BY ALL"""

MONTHLY_SALES_SUMMARY = f"""WITH {GOLD_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT order_num) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       sum(sales_amount) AS revenue
FROM silver_sales GROUP BY 1"""

CUSTOMER_HISTORY = f"""WITH {GOLD_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, created_date ORDER BY customer_sk DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id, created_date) AS records
  FROM dim_customers WHERE customer_id IS NOT NULL),
shown AS (
  SELECT *, lead(created_date) OVER (PARTITION BY customer_id ORDER BY created_date NULLS FIRST) AS following
  FROM ranked WHERE rn = 1)
SELECT customer_sk, customer_id, customer_key, first_name, last_name, marital_status, gender, birth_date,
       created_date AS valid_from, CAST(following - INTERVAL 1 DAY AS DATE) AS valid_to,
       following IS NULL AS is_current, CAST(records AS BIGINT) AS records
FROM shown
UNION ALL
SELECT customer_sk, customer_id, customer_key, first_name, last_name, marital_status, gender, birth_date,
       created_date, NULL, true, 1
FROM dim_customers WHERE customer_id IS NULL"""

CUSTOMER_COHORT_RETENTION = f"""WITH {GOLD_CTES},
used AS (SELECT customer_id, date_trunc('month', order_date) AS month, sales_amount FROM silver_sales
         WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'),
firsts AS (SELECT customer_id, min(month) AS cohort FROM used GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort_month, CAST(date_diff('month', f.cohort, u.month) AS INT) AS months_since,
       CAST(any_value(z.n) AS BIGINT) AS cohort_size, CAST(count(DISTINCT u.customer_id) AS BIGINT) AS active_customers,
       count(DISTINCT u.customer_id) / any_value(z.n) AS retention, sum(u.sales_amount) AS revenue
FROM used u JOIN firsts f ON u.customer_id = f.customer_id JOIN sizes z ON f.cohort = z.cohort
GROUP BY 1, 2"""

PRODUCT_PROFITABILITY = f"""WITH {GOLD_CTES},
numbered AS (SELECT row_number() OVER () AS line, * FROM silver_sales),
matched AS (
  SELECT s.*, p.product_cost, row_number() OVER (
    PARTITION BY s.line
    ORDER BY p.start_date DESC NULLS LAST, p.product_id DESC NULLS LAST, p.product_cost DESC NULLS LAST) AS rn
  FROM numbered s LEFT JOIN clean_products p ON s.product_key = p.product_key AND p.start_date <= s.order_date),
lines AS (SELECT *, product_cost IS NOT NULL AND quantity IS NOT NULL AND sales_amount IS NOT NULL AS costed
          FROM matched WHERE rn = 1)
SELECT product_key, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE costed) AS BIGINT) AS costed_lines,
       sum(sales_amount) FILTER (WHERE costed) AS revenue, sum(quantity * product_cost) FILTER (WHERE costed) AS cost,
       sum(sales_amount) FILTER (WHERE costed) - sum(quantity * product_cost) FILTER (WHERE costed) AS gross_profit
FROM lines GROUP BY product_key"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {GOLD_CTES},
items AS (SELECT DISTINCT order_num, product_key FROM silver_sales
          WHERE order_num IS NOT NULL AND product_key IS NOT NULL),
per_product AS (SELECT product_key, count(*) AS n FROM items GROUP BY product_key),
pairs AS (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
          FROM items a JOIN items b ON a.order_num = b.order_num AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT product_a, product_b, CAST(orders AS BIGINT) AS orders, CAST(a.n AS BIGINT) AS orders_a,
       CAST(b.n AS BIGINT) AS orders_b,
       orders * (SELECT count(DISTINCT order_num) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN per_product a ON product_a = a.product_key JOIN per_product b ON product_b = b.product_key"""

ROLLING_ACTIVE_CUSTOMERS = f"""WITH {GOLD_CTES},
ordered AS (SELECT DISTINCT customer_id, order_date FROM silver_sales
            WHERE customer_id IS NOT NULL AND order_date BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM ordered)
SELECT day, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM days LEFT JOIN ordered ON order_date BETWEEN day - 27 AND day GROUP BY day"""

SALES_CUBE = f"""WITH {GOLD_CTES},
categories AS (SELECT product_key, max_by(coalesce(category, ''), product_sk) AS category FROM dim_products
               WHERE product_key IS NOT NULL GROUP BY product_key),
sellers AS (SELECT salesperson_id, max(salesperson_key) AS salesperson_key FROM dim_salesperson GROUP BY salesperson_id),
regions AS (SELECT order_num, max(salesperson_key) AS salesperson_key
            FROM silver_salesperson_sales JOIN sellers USING (salesperson_id) GROUP BY order_num),
lines AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, nullif(c.category, '') AS category,
                 d.region, sales_amount, customer_id
          FROM silver_sales s LEFT JOIN categories c USING (product_key) LEFT JOIN regions r ON s.order_num = r.order_num
          LEFT JOIN dim_salesperson d ON r.salesperson_key = d.salesperson_key)
SELECT order_month, category, region, grouping(order_month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
       grouping(region) = 1 AS all_regions, sum(sales_amount) AS revenue, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM lines GROUP BY CUBE (order_month, category, region)"""
