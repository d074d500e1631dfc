import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators import (
    bad_keys,
    count_key_violations,
    count_orphans,
    dates_outside,
    duplicates,
    orphans,
    orphans_any,
    out_of_range,
)
from starloom.plans.quality.rules import RULES, QualityGateError, evaluate, quality_report, run_quality_gate


def test_bad_keys_and_duplicates(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    assert [tuple(r) for r in bad_keys(df, "k").collect()] == [(None, 1)]
    assert duplicates(df, "k").count() == 0
    two_nulls = spark.createDataFrame([(None,), (None,), (1,)], "k int")
    assert duplicates(two_nulls, "k").count() == 1
    assert count_key_violations(two_nulls, "k", null_fails=False).first().violations == 1
    assert count_key_violations(df, "k", null_fails=True).first().violations == 1


def test_bounds_are_inclusive_and_null_passes_dates(spark):
    pct = spark.createDataFrame([(0.0,), (100.0,)], "p double")
    assert pct.where(out_of_range("p", 0, 100)).count() == 0
    dates = spark.createDataFrame([(dt.date(1900, 1, 1),), (dt.date(2050, 1, 1),), (None,)], "d date")
    assert dates.where(dates_outside(["d"], "1900-01-01", "2050-01-01")).count() == 0


def test_orphans_count_nulls(spark):
    child = spark.createDataFrame([("a",), ("b",), (None,), ("b",)], "k string")
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    assert orphans(child, parent, "k").count() == 3
    assert count_orphans(child, [(parent, "k", "k")]).first().violations == 3


def dims_and_fact(spark):
    tables = {
        "dim_customers": spark.createDataFrame([(1, "C1"), (2, "C2")], "customer_sk bigint, customer_key string"),
        "dim_products": spark.createDataFrame([(1, "P1")], "product_sk bigint, product_key string"),
        "dim_salesperson": spark.createDataFrame([("S", 1), ("T", 1)], "salesperson_id string, salesperson_key bigint"),
        "dim_discount": spark.createDataFrame([("D", 1)], "discount_id string, discount_key bigint"),
        "fact_sales": spark.createDataFrame(
            [(1, 1, None), (None, None, 1), (3, 1, 1)], "customer_key bigint, product_key bigint, discount_key bigint"
        ),
    }
    return tables


def rule(name):
    return next(r for r in RULES if r.name == name)


def test_repeated_surrogate_is_one_violation(spark):
    tables = dims_and_fact(spark)
    assert evaluate(rule("dq_dim_salesperson_key"), tables).first().violations == 1
    assert evaluate(rule("dq_dim_discount_key"), tables).first().violations == 0


def test_fact_orphans_ignore_discount_and_count_rows_once(spark):
    tables = dims_and_fact(spark)
    row = evaluate(rule("dq_fact_orphans"), tables).first()
    # (1, 1, NULL) passes; (NULL, NULL, 1) fails once; (3, 1, 1) has an unknown customer.
    assert (row.checked, row.violations) == (3, 2)


def test_orphans_any_reports_each_row_once(spark):
    tables = dims_and_fact(spark)
    fact = tables["fact_sales"]
    out = orphans_any(
        fact, [(tables["dim_customers"], "customer_key", "customer_sk"), (tables["dim_products"], "product_key", "product_sk")]
    )
    assert out.count() == 2


def clean_tables(spark):
    """Tiny tables for all rules; made up for the test, every rule passes."""
    d = dt.date(2020, 1, 1)
    return {
        "clean_crm_customers": spark.createDataFrame([(1, "CU1")], "customer_id int, customer_key string"),
        "clean_products": spark.createDataFrame(
            [(1, "P", 1.0, d, d)], "product_id int, product_name string, product_cost double, start_date date, end_date date"
        ),
        "silver_sales": spark.createDataFrame(
            [("SO1", d, d, d, 2, 3.0, 6.0)],
            "order_num string, order_date date, ship_date date, due_date date, quantity int, price double, "
            "sales_amount double",
        ),
        "clean_erp_customers": spark.createDataFrame([(d,)], "birth_date date"),
        "clean_categories": spark.createDataFrame([("C", "S", "Yes")], "category string, subcategory string, maintenance string"),
        "silver_salesperson": spark.createDataFrame([("SP1", "N", "R", "e")], "salesperson_id string, name string, region string, email string"),
        "silver_discount": spark.createDataFrame([("D1", 10.0)], "discount_id string, discount_percent double"),
        "silver_salesperson_sales": spark.createDataFrame([("SP1", "SO1")], "salesperson_id string, order_num string"),
        "silver_sales_discount": spark.createDataFrame([("D1", "SO1")], "discount_id string, order_num string"),
        "dim_customers": spark.createDataFrame([(1, "CU1")], "customer_sk bigint, customer_key string"),
        "dim_products": spark.createDataFrame([(1, "P")], "product_sk bigint, product_key string"),
        "dim_salesperson": spark.createDataFrame([("SP1", 1)], "salesperson_id string, salesperson_key bigint"),
        "dim_discount": spark.createDataFrame([("D1", 1)], "discount_id string, discount_key bigint"),
        "fact_sales": spark.createDataFrame([(1, 1)], "customer_key bigint, product_key bigint"),
    }


def test_gate_passes_clean_tables(spark):
    rows = run_quality_gate(clean_tables(spark), today="2030-01-01")
    assert [r["rule_id"] for r in rows] == [f"Q{i}" for i in range(1, 25)]
    assert all(r["violations"] == 0 for r in rows)


def test_gate_names_the_first_failing_rule(spark):
    tables = clean_tables(spark)
    tables["silver_discount"] = spark.createDataFrame([("D1", 120.0)], "discount_id string, discount_percent double")
    tables["clean_products"] = spark.createDataFrame(
        [(1, "P ", 1.0, None, None)], "product_id int, product_name string, product_cost double, start_date date, end_date date"
    )
    with pytest.raises(QualityGateError) as err:
        run_quality_gate(tables, today="2030-01-01")
    assert "Q4" in str(err.value) and "clean_products" in str(err.value) and "silver" in str(err.value)
    report = {r["rule_id"]: r["violations"] for r in err.value.report}
    assert report["Q4"] == 1 and report["Q15"] == 1


def test_report_is_returned_in_rule_order(spark):
    report = quality_report(clean_tables(spark), today="2030-01-01")
    assert report.columns == ["rule_id", "rule", "layer", "table_name", "checked", "violations"]
    assert [r.rule_id for r in report.collect()] == [f"Q{i}" for i in range(1, 25)]
    assert report.where(F.col("layer") == "gold").count() == 5
