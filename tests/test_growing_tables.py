"""Checks and reports whose work on large tables is spared by exact shortcuts."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import count_orphans, orphans_any
from starloom.plans.reports.cube import revenue_cube
from starloom.plans.reports.sales import unknown_customers
from starloom.sources.files import write_parquet


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("gap", [False, True])
def test_keys_without_gaps_are_checked_by_their_bounds(spark, capsys, gap):
    people = spark.range(1, 101).where("id != 50" if gap else "true").withColumnRenamed("id", "sk")
    goods = spark.range(1, 11).withColumnRenamed("id", "sk")
    rows = [(1, 1), (50, 2), (None, 3), (0, 4), (101, 5), (100, 11), (100, None), (None, None), (7, 10)]
    facts = spark.createDataFrame(rows, "person bigint, good int")
    parents = [(people, "person", "sk"), (goods, "good", "sk")]
    found = orphans_any(facts, parents)
    expected = [row for row in rows if row not in [(1, 1), (7, 10)] and (gap or row != (50, 2))]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert count_orphans(facts, parents).first() == (len(rows), len(expected))
    assert ("Join" in plan(found, capsys)) == gap


def test_orders_are_told_apart_for_unknown_customers_only(spark, capsys):
    sales = spark.createDataFrame(
        [(1, "A"), (1, "B"), (2, "C"), (2, "C"), (2, "D"), (None, "E"), (None, "E"), (3, None)],
        "customer_id int, order_num string")
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_id int")
    found = unknown_customers(sales, customers)
    assert {tuple(row) for row in found.collect()} == {(2, 3, 2), (None, 2, 1), (3, 1, 1)}
    assert "LeftSemi" in plan(found, capsys)


def test_cube_repeats_no_customers(spark, capsys):
    sales = spark.createDataFrame(
        [("A", "P", 1, 5.0), ("A", "Q", 1, 2.0), ("B", "P", 1, 1.0), ("B", "P", 2, 4.0), ("C", "R", None, None)],
        "order_num string, product_key string, customer_id int, sales_amount double",
    ).withColumn("order_date", F.when(F.col("order_num") != "B", F.lit("2024-01-05").cast("date")))
    products = spark.createDataFrame([("P", "x", None), ("Q", "y", None)], "product_key string, category string, start_date date")
    bridge = spark.createDataFrame([("A", "s"), ("B", "t")], "order_num string, salesperson_id string")
    people = spark.createDataFrame([("s", 1, "N"), ("t", 2, "S")], "salesperson_id string, salesperson_key bigint, region string")
    found = revenue_cube(sales, products, bridge, people)
    rows = {tuple(row)[1:3] + tuple(row)[3:6]: tuple(row)[6:] for row in found.where("all_months").collect()}
    assert rows[None, None, True, True, True] == (12.0, 5, 2)
    assert rows["x", None, True, False, True] == (10.0, 3, 2)
    assert rows[None, None, True, False, True] == (None, 1, 0)
    assert rows["y", "N", True, False, False] == (2.0, 1, 1)
    repeated = [line for line in plan(found, capsys).splitlines() if "Expand" in line]
    assert repeated and not any("customer_id" in line for line in repeated)


def test_layer_tables_are_packed_tightly(spark, tmp_path):
    write_parquet(spark.range(10), str(tmp_path / "table"))
    assert list((tmp_path / "table").glob("*.zstd.parquet"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 10
