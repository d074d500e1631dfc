"""Reference SQL (DuckDB dialect) for the quality rules, used as test oracles.

The raw layer is the same WITH list as silver with a ``raw_`` prefix, built
without trimming, re-casing or amount backfill. Every rule query returns
``(rule_id, layer, checked, violations)``; ``QUALITY_GATE`` returns all 24
rules with their names and tables.
"""

from __future__ import annotations

from starloom.plans.gold.reference_sql import GOLD_CTES
from starloom.plans.silver.reference_sql import entity_ctes

ALL_CTES = GOLD_CTES + "," + entity_ctes(tidy=False, prefix="raw_")

# Run date used by the birth-date rule's upper bound.
TODAY = "current_date"


def _rows(rule_id: str, layer: str, table: str, predicate: str) -> str:
    return (
        f"SELECT '{rule_id}' AS rule_id, '{layer}' AS layer, CAST(count(*) AS BIGINT) AS checked, "
        f"CAST(count(*) FILTER (WHERE {predicate}) AS BIGINT) AS violations FROM {table}"
    )


def _key(rule_id: str, layer: str, table: str, col: str, null_fails: bool) -> str:
    null_part = (
        f" + (SELECT CASE WHEN count(*) FILTER (WHERE {col} IS NULL) > 0 THEN 1 ELSE 0 END FROM {table})"
        if null_fails
        else ""
    )
    where = f"WHERE {col} IS NOT NULL " if null_fails else ""
    return (
        f"SELECT '{rule_id}' AS rule_id, '{layer}' AS layer, "
        f"CAST((SELECT count(*) FROM {table}) AS BIGINT) AS checked, "
        f"CAST((SELECT count(*) FROM (SELECT {col} FROM {table} {where}GROUP BY {col} HAVING count(*) > 1))"
        f"{null_part} AS BIGINT) AS violations"
    )


def _orphan(rule_id: str, layer: str, table: str, col: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT '{rule_id}' AS rule_id, '{layer}' AS layer, CAST(count(*) AS BIGINT) AS checked, "
        f"CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS violations "
        f"FROM {table} c LEFT JOIN (SELECT DISTINCT {parent_col} AS k FROM {parent} WHERE {parent_col} IS NOT NULL) p "
        f"ON c.{col} = p.k"
    )


def _untrimmed(*cols: str) -> str:
    return " OR ".join(f"coalesce({c} <> trim({c}, ' '), false)" for c in cols)


def _outside(cols: list[str], lo: str, hi: str) -> str:
    return " OR ".join(f"coalesce({c} < {lo} OR {c} > {hi}, false)" for c in cols)


# rule id -> (name, table, builder of one layer's SELECT given a table prefix)
_SILVER_RULES = {
    "Q1": ("dq_customer_id", "clean_crm_customers",
           lambda r, l, t: _key(r, l, t, "customer_id", True)),
    "Q2": ("dq_customer_key_spaces", "clean_crm_customers",
           lambda r, l, t: _rows(r, l, t, _untrimmed("customer_key"))),
    "Q3": ("dq_product_id", "clean_products",
           lambda r, l, t: _key(r, l, t, "product_id", True)),
    "Q4": ("dq_product_name_spaces", "clean_products",
           lambda r, l, t: _rows(r, l, t, _untrimmed("product_name"))),
    "Q5": ("dq_product_cost", "clean_products",
           lambda r, l, t: _rows(r, l, t, "product_cost IS NULL OR product_cost < 0")),
    "Q6": ("dq_product_dates", "clean_products",
           lambda r, l, t: _rows(r, l, t, "coalesce(start_date > end_date, false)")),
    "Q7": ("dq_sales_date_range", "silver_sales",
           lambda r, l, t: _rows(r, l, t, _outside(["order_date", "ship_date", "due_date"],
                                                   "DATE '1900-01-01'", "DATE '2050-01-01'"))),
    "Q8": ("dq_sales_date_order", "silver_sales",
           lambda r, l, t: _rows(r, l, t, "coalesce(order_date > ship_date, false) "
                                          "OR coalesce(order_date > due_date, false)")),
    "Q9": ("dq_sales_amount", "silver_sales",
           lambda r, l, t: _rows(r, l, t, "sales_amount IS NULL OR quantity IS NULL OR price IS NULL "
                                          "OR sales_amount <= 0 OR quantity <= 0 OR price <= 0 "
                                          "OR sales_amount <> CAST(quantity AS DOUBLE) * price")),
    "Q10": ("dq_birth_date", "clean_erp_customers",
            lambda r, l, t: _rows(r, l, t, _outside(["birth_date"], "DATE '1924-01-01'", TODAY))),
    "Q11": ("dq_category_spaces", "clean_categories",
            lambda r, l, t: _rows(r, l, t, _untrimmed("category", "subcategory", "maintenance"))),
    "Q12": ("dq_salesperson_id", "silver_salesperson",
            lambda r, l, t: _key(r, l, t, "salesperson_id", True)),
    "Q13": ("dq_salesperson_spaces", "silver_salesperson",
            lambda r, l, t: _rows(r, l, t, _untrimmed("name", "region", "email"))),
    "Q14": ("dq_discount_id", "silver_discount",
            lambda r, l, t: _key(r, l, t, "discount_id", True)),
    "Q15": ("dq_discount_percent", "silver_discount",
            lambda r, l, t: _rows(r, l, t, "discount_percent IS NULL OR discount_percent < 0 "
                                           "OR discount_percent > 100")),
}

# Orphan rules: child table, child column, parent table, parent column.
_ORPHAN_RULES = {
    "Q16": ("dq_orphan_salesperson", "silver_salesperson_sales", "salesperson_id", "silver_salesperson",
            "salesperson_id"),
    "Q17": ("dq_orphan_salesperson_order", "silver_salesperson_sales", "order_num", "silver_sales", "order_num"),
    "Q18": ("dq_orphan_discount", "silver_sales_discount", "discount_id", "silver_discount", "discount_id"),
    "Q19": ("dq_orphan_discount_order", "silver_sales_discount", "order_num", "silver_sales", "order_num"),
}

_GOLD_KEY_RULES = {
    "Q20": ("dq_dim_customers_key", "dim_customers", "customer_key"),
    "Q21": ("dq_dim_products_key", "dim_products", "product_key"),
    "Q22": ("dq_dim_salesperson_key", "dim_salesperson", "salesperson_key"),
    "Q23": ("dq_dim_discount_key", "dim_discount", "discount_key"),
}

FACT_ORPHANS_SELECT = (
    "SELECT 'Q24' AS rule_id, 'gold' AS layer, CAST(count(*) AS BIGINT) AS checked, "
    "CAST(count(*) FILTER (WHERE f.customer_key IS NULL OR f.product_key IS NULL "
    "OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_sk = f.customer_key) "
    "OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_sk = f.product_key)) AS BIGINT) AS violations "
    "FROM fact_sales f"
)


def _layer_select(rule_id: str, layer: str) -> str:
    prefix = "raw_" if layer == "raw" else ""
    if rule_id in _SILVER_RULES:
        _, table, build = _SILVER_RULES[rule_id]
        return build(rule_id, layer, prefix + table)
    if rule_id in _ORPHAN_RULES:
        _, table, col, parent, parent_col = _ORPHAN_RULES[rule_id]
        return _orphan(rule_id, layer, prefix + table, col, prefix + parent, parent_col)
    if rule_id in _GOLD_KEY_RULES:
        _, table, col = _GOLD_KEY_RULES[rule_id]
        return _key(rule_id, layer, table, col, False)
    return FACT_ORPHANS_SELECT


def _rule_query(rule_id: str) -> str:
    layers = ("gold",) if int(rule_id[1:]) >= 20 else ("raw", "silver")
    return f"WITH {ALL_CTES}\n" + "\nUNION ALL\n".join(_layer_select(rule_id, layer) for layer in layers)


DQ_CUSTOMER_ID = _rule_query("Q1")
DQ_CUSTOMER_KEY_SPACES = _rule_query("Q2")
DQ_PRODUCT_ID = _rule_query("Q3")
DQ_PRODUCT_NAME_SPACES = _rule_query("Q4")
DQ_PRODUCT_COST = _rule_query("Q5")
DQ_PRODUCT_DATES = _rule_query("Q6")
DQ_SALES_DATE_RANGE = _rule_query("Q7")
DQ_SALES_DATE_ORDER = _rule_query("Q8")
DQ_SALES_AMOUNT = _rule_query("Q9")
DQ_BIRTH_DATE = _rule_query("Q10")
DQ_CATEGORY_SPACES = _rule_query("Q11")
DQ_SALESPERSON_ID = _rule_query("Q12")
DQ_SALESPERSON_SPACES = _rule_query("Q13")
DQ_DISCOUNT_ID = _rule_query("Q14")
DQ_DISCOUNT_PERCENT = _rule_query("Q15")
DQ_ORPHAN_SALESPERSON = _rule_query("Q16")
DQ_ORPHAN_SALESPERSON_ORDER = _rule_query("Q17")
DQ_ORPHAN_DISCOUNT = _rule_query("Q18")
DQ_ORPHAN_DISCOUNT_ORDER = _rule_query("Q19")
DQ_DIM_CUSTOMERS_KEY = _rule_query("Q20")
DQ_DIM_PRODUCTS_KEY = _rule_query("Q21")
DQ_DIM_SALESPERSON_KEY = _rule_query("Q22")
DQ_DIM_DISCOUNT_KEY = _rule_query("Q23")
DQ_FACT_ORPHANS = _rule_query("Q24")


def _gate_row(rule_id: str) -> str:
    if rule_id in _SILVER_RULES:
        name, table = _SILVER_RULES[rule_id][:2]
    elif rule_id in _ORPHAN_RULES:
        name, table = _ORPHAN_RULES[rule_id][:2]
    elif rule_id in _GOLD_KEY_RULES:
        name, table = _GOLD_KEY_RULES[rule_id][:2]
    else:
        name, table = "dq_fact_orphans", "fact_sales"
    layer = "gold" if int(rule_id[1:]) >= 20 else "silver"
    return (
        f"SELECT rule_id, '{name}' AS rule, layer, '{table}' AS table_name, checked, violations "
        f"FROM ({_layer_select(rule_id, layer)})"
    )


QUALITY_GATE = f"WITH {ALL_CTES}\n" + "\nUNION ALL\n".join(_gate_row(f"Q{i}") for i in range(1, 25))


# Exception reports: the offending rows behind the rule counts.

INVALID_PRIMARY_KEYS = f"""WITH {ALL_CTES}
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM clean_crm_customers
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL"""

DUPLICATE_KEYS = f"""WITH {ALL_CTES}
SELECT product_key, CAST(count(*) AS BIGINT) AS rows FROM dim_products GROUP BY product_key HAVING count(*) > 1"""

UNTRIMMED_ROWS = f"""WITH {ALL_CTES}
SELECT * FROM raw_clean_crm_customers WHERE {_untrimmed("customer_key")}"""

NUMERIC_RANGE_ROWS = f"""WITH {ALL_CTES}
SELECT * FROM silver_discount WHERE discount_percent IS NULL OR discount_percent < 0 OR discount_percent > 100"""

DATE_RANGE_ROWS = f"""WITH {ALL_CTES}
SELECT * FROM silver_sales
WHERE {_outside(["order_date", "ship_date", "due_date"], "DATE '1900-01-01'", "DATE '2050-01-01'")}"""

DATE_ORDER_ROWS = f"""WITH {ALL_CTES}
SELECT * FROM silver_sales WHERE coalesce(order_date > ship_date, false) OR coalesce(order_date > due_date, false)"""

INCONSISTENT_AMOUNT_ROWS = f"""WITH {ALL_CTES}
SELECT * FROM silver_sales
WHERE sales_amount IS NULL OR quantity IS NULL OR price IS NULL OR sales_amount <= 0 OR quantity <= 0 OR price <= 0
   OR sales_amount <> CAST(quantity AS DOUBLE) * price"""

ORPHAN_ROWS = f"""WITH {ALL_CTES}
SELECT b.* FROM silver_salesperson_sales b
WHERE b.salesperson_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_salesperson s WHERE s.salesperson_id = b.salesperson_id)"""

ORPHAN_ROWS_ANY = f"""WITH {ALL_CTES}
SELECT f.* FROM fact_sales f
WHERE f.customer_key IS NULL OR f.product_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_sk = f.customer_key)
   OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_sk = f.product_key)"""


# Accepted and quarantined rows: single-row rules first, then repeated ids, then bridge rows.


def _checked(table: str, rules: dict[str, str], key_rule: str = "", key: str = "", order: tuple[str, ...] = ()) -> str:
    """A WITH-list entry ``checked_<table>``: its rows with the first rule they break."""
    cases = " ".join(f"WHEN {predicate} THEN '{rule}'" for rule, predicate in rules.items())
    marked = f"SELECT *, CASE {cases} END AS broken FROM {table}"
    if not key_rule:
        return f"checked_{table} AS (SELECT *, broken AS found FROM ({marked}))"
    newest_first = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (
        f"checked_{table} AS (SELECT *, coalesce(broken, CASE WHEN {key} IS NULL OR place > 1 THEN '{key_rule}' END) "
        f"AS found FROM (SELECT *, row_number() OVER (PARTITION BY broken IS NULL, {key} ORDER BY {newest_first}) "
        f"AS place FROM ({marked})))"
    )


def _unknown(col: str, parent: str) -> str:
    return (f"({col} IS NULL OR {col} NOT IN (SELECT {col} FROM checked_{parent} "
            f"WHERE found IS NULL AND {col} IS NOT NULL))")


_CHECKED = ",\n".join([
    _checked("clean_crm_customers", {"Q2": _untrimmed("customer_key")}, "Q1", "customer_id",
             ("created_date", "customer_key", "first_name", "last_name", "marital_status", "gender")),
    _checked("clean_products", {"Q4": _untrimmed("product_name"), "Q5": "product_cost IS NULL OR product_cost < 0",
                                "Q6": "start_date > end_date"}, "Q3", "product_id",
             ("product_key", "start_date", "product_name", "product_cost", "product_line", "end_date")),
    _checked("silver_sales", {
        "Q7": _outside(["order_date", "ship_date", "due_date"], "DATE '1900-01-01'", "DATE '2050-01-01'"),
        "Q8": "order_date > ship_date OR order_date > due_date",
        "Q9": "sales_amount IS NULL OR quantity IS NULL OR price IS NULL OR sales_amount <= 0 OR quantity <= 0 "
              "OR price <= 0 OR sales_amount <> CAST(quantity AS DOUBLE) * price"}),
    _checked("clean_erp_customers", {"Q10": _outside(["birth_date"], "DATE '1924-01-01'", TODAY)}),
    _checked("clean_categories", {"Q11": _untrimmed("category", "subcategory", "maintenance")}),
    _checked("silver_salesperson", {"Q13": _untrimmed("name", "region", "email")}, "Q12", "salesperson_id",
             ("name", "region", "email")),
    _checked("silver_discount", {"Q15": "discount_percent IS NULL OR discount_percent < 0 OR discount_percent > 100"},
             "Q14", "discount_id", ("description", "discount_percent", "active")),
    _checked("silver_salesperson_sales", {"Q16": _unknown("salesperson_id", "silver_salesperson"),
                                          "Q17": _unknown("order_num", "silver_sales")}),
    _checked("silver_sales_discount", {"Q18": _unknown("discount_id", "silver_discount"),
                                       "Q19": _unknown("order_num", "silver_sales")}),
])

SILVER_QUARANTINE = f"WITH {ALL_CTES},\n{_CHECKED}\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, found AS rule_id, CAST(count(*) AS BIGINT) AS rows FROM checked_{table} GROUP BY found"
    for table in (*dict.fromkeys(table for _, table, _ in _SILVER_RULES.values()),
                  "silver_salesperson_sales", "silver_sales_discount")
)
