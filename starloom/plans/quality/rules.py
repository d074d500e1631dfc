"""The warehouse's 24 quality rules and the quality gate.

Rules are declarations: which table and columns they check and how a
violation is counted. They are evaluated as Spark aggregates that return one
``(checked, violations)`` row per rule, so only the tiny report ever reaches
the driver. Row rules over the same table share one scan.

Q1-Q19 check the cleaned entities. They run on two layers: ``silver`` (the
cleaned tables) and ``raw`` (the same values converted to silver types, but
not trimmed, re-cased or backfilled). Q20-Q24 check the gold tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import (
    count_key_violations,
    count_orphans,
    count_rule_violations,
    dates_outside,
    inconsistent,
    out_of_order,
    out_of_range,
    untrimmed,
)

Today = _dt.date | str | None

ROW, KEY, ORPHAN = "rows", "key", "orphan"

# Accepted dates for sales lines and birth dates.
SALES_DATES_FROM = "1900-01-01"
SALES_DATES_TO = "2050-01-01"
BIRTH_DATES_FROM = "1924-01-01"


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    ``kind`` is ``rows`` (count rows matching ``predicate``), ``key`` (count
    repeated values of ``column``; ``null_fails`` makes any NULL one more
    violation) or ``orphan`` (count rows of ``table`` whose columns match no
    value of the paired ``parents`` columns).
    """

    rule_id: str
    name: str
    table: str
    layer: str
    kind: str
    predicate: Callable[[Today], Column] | None = None
    column: str | None = None
    null_fails: bool = True
    parents: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def number(self) -> int:
        return int(self.rule_id[1:])


def _today(today: Today) -> Column:
    if today is None:
        return F.current_date()
    if isinstance(today, str):
        today = _dt.date.fromisoformat(today)
    return F.lit(today)


RULES: tuple[Rule, ...] = (
    Rule("Q1", "dq_customer_id", "clean_crm_customers", "silver", KEY, column="customer_id"),
    Rule("Q2", "dq_customer_key_spaces", "clean_crm_customers", "silver", ROW,
         predicate=lambda today: untrimmed(["customer_key"])),
    Rule("Q3", "dq_product_id", "clean_products", "silver", KEY, column="product_id"),
    Rule("Q4", "dq_product_name_spaces", "clean_products", "silver", ROW,
         predicate=lambda today: untrimmed(["product_name"])),
    Rule("Q5", "dq_product_cost", "clean_products", "silver", ROW,
         predicate=lambda today: out_of_range("product_cost", lo=0, required=True)),
    Rule("Q6", "dq_product_dates", "clean_products", "silver", ROW,
         predicate=lambda today: out_of_order("start_date", ["end_date"])),
    Rule("Q7", "dq_sales_date_range", "silver_sales", "silver", ROW,
         predicate=lambda today: dates_outside(["order_date", "ship_date", "due_date"],
                                               SALES_DATES_FROM, SALES_DATES_TO)),
    Rule("Q8", "dq_sales_date_order", "silver_sales", "silver", ROW,
         predicate=lambda today: out_of_order("order_date", ["ship_date", "due_date"])),
    Rule("Q9", "dq_sales_amount", "silver_sales", "silver", ROW,
         predicate=lambda today: inconsistent("sales_amount", "quantity", "price")),
    Rule("Q10", "dq_birth_date", "clean_erp_customers", "silver", ROW,
         predicate=lambda today: dates_outside(["birth_date"], BIRTH_DATES_FROM, _today(today))),
    Rule("Q11", "dq_category_spaces", "clean_categories", "silver", ROW,
         predicate=lambda today: untrimmed(["category", "subcategory", "maintenance"])),
    Rule("Q12", "dq_salesperson_id", "silver_salesperson", "silver", KEY, column="salesperson_id"),
    Rule("Q13", "dq_salesperson_spaces", "silver_salesperson", "silver", ROW,
         predicate=lambda today: untrimmed(["name", "region", "email"])),
    Rule("Q14", "dq_discount_id", "silver_discount", "silver", KEY, column="discount_id"),
    Rule("Q15", "dq_discount_percent", "silver_discount", "silver", ROW,
         predicate=lambda today: out_of_range("discount_percent", lo=0, hi=100, required=True)),
    Rule("Q16", "dq_orphan_salesperson", "silver_salesperson_sales", "silver", ORPHAN,
         parents=(("silver_salesperson", "salesperson_id", "salesperson_id"),)),
    Rule("Q17", "dq_orphan_salesperson_order", "silver_salesperson_sales", "silver", ORPHAN,
         parents=(("silver_sales", "order_num", "order_num"),)),
    Rule("Q18", "dq_orphan_discount", "silver_sales_discount", "silver", ORPHAN,
         parents=(("silver_discount", "discount_id", "discount_id"),)),
    Rule("Q19", "dq_orphan_discount_order", "silver_sales_discount", "silver", ORPHAN,
         parents=(("silver_sales", "order_num", "order_num"),)),
    Rule("Q20", "dq_dim_customers_key", "dim_customers", "gold", KEY, column="customer_key", null_fails=False),
    Rule("Q21", "dq_dim_products_key", "dim_products", "gold", KEY, column="product_key", null_fails=False),
    Rule("Q22", "dq_dim_salesperson_key", "dim_salesperson", "gold", KEY, column="salesperson_key",
         null_fails=False),
    Rule("Q23", "dq_dim_discount_key", "dim_discount", "gold", KEY, column="discount_key", null_fails=False),
    Rule("Q24", "dq_fact_orphans", "fact_sales", "gold", ORPHAN,
         parents=(("dim_customers", "customer_key", "customer_sk"), ("dim_products", "product_key", "product_sk"))),
)

RULES_BY_NAME = {rule.name: rule for rule in RULES}

REPORT_COLUMNS = ("rule_id", "rule", "layer", "table_name", "checked", "violations")


def _label(counts: DataFrame, rule: Rule, layer: str) -> DataFrame:
    return counts.select(
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.name).alias("rule"),
        F.lit(layer).alias("layer"),
        F.lit(rule.table).alias("table_name"),
        F.col("checked").cast("bigint").alias("checked"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def evaluate(rule: Rule, tables: Mapping[str, DataFrame], layer: str | None = None, today: Today = None) -> DataFrame:
    """One report row for ``rule`` over ``tables`` (keyed by table name)."""
    layer = layer or rule.layer
    df = tables[rule.table]
    if rule.kind == ROW:
        counts = count_rule_violations(df, {rule.rule_id: rule.predicate(today)})
    elif rule.kind == KEY:
        counts = count_key_violations(df, rule.column, rule.null_fails)
    else:
        parents = [(tables[parent], child_on, parent_on) for parent, child_on, parent_on in rule.parents]
        counts = count_orphans(df.select(*{c for _, c, _ in rule.parents}), parents)
    return _label(counts, rule, layer)


def evaluate_all(
    rules: tuple[Rule, ...],
    tables: Mapping[str, DataFrame],
    layer: str | None = None,
    today: Today = None,
) -> DataFrame:
    """Report rows for many rules; row rules of one table share one aggregate."""
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for rule in rules:
        if rule.kind == ROW:
            by_table.setdefault(rule.table, []).append(rule)
        else:
            parts.append(evaluate(rule, tables, layer, today))
    for table, group in by_table.items():
        counts = count_rule_violations(tables[table], {r.rule_id: r.predicate(today) for r in group})
        meta = {r.rule_id: r for r in group}
        names = F.create_map(*[x for r in group for x in (F.lit(r.rule_id), F.lit(r.name))])
        parts.append(
            counts.select(
                F.col("rule").alias("rule_id"),
                names[F.col("rule")].alias("rule"),
                F.lit(layer or next(iter(meta.values())).layer).alias("layer"),
                F.lit(table).alias("table_name"),
                "checked",
                "violations",
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


class QualityGateError(RuntimeError):
    """Raised by the gate; ``report`` holds every rule's counts."""

    def __init__(self, message: str, report: list[dict]):
        super().__init__(message)
        self.report = report


def first_failure(report_rows: list[dict]) -> dict | None:
    """The first failing rule in declared order, or None."""
    ordered = sorted(report_rows, key=lambda r: int(r["rule_id"][1:]))
    return next((r for r in ordered if r["violations"]), None)


def enforce(report: DataFrame) -> list[dict]:
    """Collect the (one row per rule) report and raise at the first failure."""
    rows = [r.asDict() for r in report.collect()]
    failed = first_failure(rows)
    if failed is not None:
        raise QualityGateError(
            f"quality rule {failed['rule_id']} ({failed['rule']}) failed on layer {failed['layer']}, "
            f"table {failed['table_name']}: {failed['violations']} violations in {failed['checked']} rows",
            rows,
        )
    return rows


def quality_report(tables: Mapping[str, DataFrame], today: Today = None) -> DataFrame:
    """All 24 rules: Q1-Q19 on silver tables, Q20-Q24 on gold, in rule order."""
    report = evaluate_all(RULES, tables, today=today)
    order = F.expr("cast(substring(rule_id, 2) as int)")
    return report.orderBy(order).select(*REPORT_COLUMNS)


def run_quality_gate(tables: Mapping[str, DataFrame], today: Today = None) -> list[dict]:
    """Evaluate all rules and raise ``QualityGateError`` at the first failure."""
    return enforce(quality_report(tables, today))
