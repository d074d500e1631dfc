"""Reference SQL (DuckDB dialect) for the silver queries, used as test oracles.

Each constant is a complete query over the extracts registered as views under
their own names (``crm_cust_info``, ...). They restate the cleansing rules
independently of the Spark code: spaces are U+0020, ``initcap`` is spelled
out word by word (a word starting with ß title-cases to Ss, one starting with
ẞ keeps it), ISO dates must match the full pattern and ``yyyyMMdd`` values
must be eight digits.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    return f"trim({x}, ' ')"


def proper_sql(x: str) -> str:
    word = (
        "lambda w: (CASE WHEN substring(w, 1, 1) = 'ß' THEN 'Ss' ELSE upper(substring(w, 1, 1)) END)"
        " || lower(substring(w, 2))"
    )
    return f"array_to_string(list_transform(string_split({trim_sql(x)}, ' '), {word}), ' ')"


def iso_date_sql(x: str) -> str:
    text = trim_sql(f"CAST({x} AS VARCHAR)")
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]{1,9})?)?)?"
    return (
        f"CASE WHEN regexp_full_match({text}, '{pattern}') "
        f"THEN CAST(try_strptime(substring({text}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


def compact_date_sql(x: str) -> str:
    text = f"CAST({x} AS VARCHAR)"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END"


def flag_sql(x: str) -> str:
    word = f"lower({trim_sql(f'CAST({x} AS VARCHAR)')})"
    return (
        f"CASE WHEN {word} IN ('t', 'true', 'y', 'yes', '1') THEN true "
        f"WHEN {word} IN ('f', 'false', 'n', 'no', '0') THEN false END"
    )


def entity_ctes(tidy: bool = True, prefix: str = "") -> str:
    """WITH-list entries defining the cleaned tables (``tidy``) or the raw layer."""
    t = trim_sql if tidy else (lambda x: x)
    p = proper_sql if tidy else (lambda x: x)
    u = (lambda x: f"upper({trim_sql(x)})") if tidy else (lambda x: x)
    squeeze = (lambda x: f"replace({x}, ' ', '')") if tidy else (lambda x: x)
    amount = (
        "coalesce(CAST(sls_sales AS DOUBLE), CAST(sls_quantity AS DOUBLE) * CAST(sls_price AS DOUBLE))"
        if tidy
        else "CAST(sls_sales AS DOUBLE)"
    )
    return f"""
{prefix}clean_crm_customers AS (
  SELECT TRY_CAST(cst_id AS INTEGER) AS customer_id,
         {t('cst_key')} AS customer_key,
         {p('cst_firstname')} AS first_name,
         {p('cst_lastname')} AS last_name,
         {u('cst_marital_status')} AS marital_status,
         {u('cst_gndr')} AS gender,
         {iso_date_sql('cst_create_date')} AS created_date
  FROM crm_cust_info),
{prefix}clean_erp_customers AS (
  SELECT TRY_CAST(regexp_extract(cid, '([0-9]+)$', 1) AS INTEGER) AS customer_id,
         {iso_date_sql('bdate')} AS birth_date,
         {p('gen')} AS erp_gender
  FROM erp_cust_info),
{prefix}clean_products AS (
  SELECT TRY_CAST(prd_id AS INTEGER) AS product_id,
         {t('prd_key')} AS product_key,
         {t('prd_nm')} AS product_name,
         CAST(prd_cost AS DOUBLE) AS product_cost,
         {squeeze('prd_line')} AS product_line,
         {iso_date_sql('prd_start_dt')} AS start_date,
         {iso_date_sql('prd_end_dt')} AS end_date,
         translate(substring({trim_sql('prd_key')}, 1, 5), '-', '_') AS category_id
  FROM crm_prd_info),
{prefix}clean_categories AS (
  SELECT {t('id')} AS category_id, {t('cat')} AS category, {t('subcat')} AS subcategory,
         {t('maintenance')} AS maintenance
  FROM erp_px_cat_info),
{prefix}silver_sales AS (
  SELECT {t('sls_ord_num')} AS order_num,
         {t('sls_prd_key')} AS product_key,
         TRY_CAST(sls_cust_id AS INTEGER) AS customer_id,
         {compact_date_sql('sls_order_dt')} AS order_date,
         {compact_date_sql('sls_ship_dt')} AS ship_date,
         {compact_date_sql('sls_due_dt')} AS due_date,
         TRY_CAST(sls_quantity AS INTEGER) AS quantity,
         CAST(sls_price AS DOUBLE) AS price,
         {amount} AS sales_amount
  FROM crm_sales_details),
{prefix}silver_salesperson AS (
  SELECT {t('salesperson_id')} AS salesperson_id, {t('name')} AS name, {t('region')} AS region,
         {t('email')} AS email
  FROM marketing_salesperson),
{prefix}silver_discount AS (
  SELECT {t('discount_id')} AS discount_id, {t('description')} AS description,
         CAST("percent" AS DOUBLE) AS discount_percent, {flag_sql('active')} AS active
  FROM marketing_discount_info),
{prefix}silver_salesperson_sales AS (
  SELECT {t('salesperson_id')} AS salesperson_id, {t('sls_ord_num')} AS order_num
  FROM marketing_salesperson_sales),
{prefix}silver_sales_discount AS (
  SELECT {t('discount_id')} AS discount_id, {t('sls_ord_num')} AS order_num
  FROM marketing_sales_discount)"""


MERGED_CTES = """
silver_customers AS (
  SELECT c.customer_id, c.customer_key, c.first_name, c.last_name, c.marital_status,
         coalesce(c.gender, substring(e.erp_gender, 1, 1)) AS gender, c.created_date, e.birth_date
  FROM clean_crm_customers c LEFT JOIN clean_erp_customers e ON c.customer_id = e.customer_id),
silver_products AS (
  SELECT p.category_id, p.product_id, p.product_key, p.product_name, p.product_cost, p.product_line,
         p.start_date, p.end_date, c.category, c.subcategory, c.maintenance
  FROM clean_products p LEFT JOIN clean_categories c ON p.category_id = c.category_id)"""

# All silver tables, as one WITH list other reference queries build on.
SILVER_CTES = entity_ctes(tidy=True) + "," + MERGED_CTES


def _select(table: str) -> str:
    return f"WITH {SILVER_CTES}\nSELECT * FROM {table}"


CLEAN_CRM_CUSTOMERS = _select("clean_crm_customers")
CLEAN_ERP_CUSTOMERS = _select("clean_erp_customers")
CLEAN_PRODUCTS = _select("clean_products")
CLEAN_CATEGORIES = _select("clean_categories")
SILVER_CUSTOMERS = _select("silver_customers")
SILVER_PRODUCTS = _select("silver_products")
SILVER_SALES = _select("silver_sales")
SILVER_SALESPERSON = _select("silver_salesperson")
SILVER_DISCOUNT = _select("silver_discount")
SILVER_SALESPERSON_SALES = _select("silver_salesperson_sales")
SILVER_SALES_DISCOUNT = _select("silver_sales_discount")

ERP_CUSTOMERS_UNMATCHED = f"""WITH {SILVER_CTES}
SELECT e.customer_id, e.birth_date, e.erp_gender
FROM clean_erp_customers e
WHERE e.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM clean_crm_customers c WHERE c.customer_id = e.customer_id)"""
