"""Hot keys: a third of all lines on one order and one customer."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators import checks, joins
from starloom.plans.gold.star import sales_fact
from starloom.plans.reports.sales import credited_revenue

HOT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def hot_session(spark):
    before = {k: spark.conf.get(k, None) for k in HOT_SETTINGS}
    for k, v in HOT_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def tables(spark):
    # Made-up lines: every third line belongs to one hot order of customer 1.
    lines = [
        ("SO-HOT" if i % 3 == 0 else f"SO{i // 2}", f"P{i % 5}", 1 if i % 3 == 0 else i, float(i % 7 + 1))
        for i in range(6000)
    ]
    sales = spark.createDataFrame(lines, "order_num string, product_key string, customer_id int, sales_amount double")
    for c, t in (("order_date", "date"), ("ship_date", "date"), ("due_date", "date")):
        sales = sales.withColumn(c, F.lit(None).cast(t))
    sales = sales.withColumns({"quantity": F.lit(1), "price": F.col("sales_amount")})
    dims = {
        "dim_customers": spark.createDataFrame([(i + 1, i) for i in range(6000)], "customer_sk bigint, customer_id int"),
        "dim_products": spark.createDataFrame([(i + 1, f"P{i}") for i in range(5)], "product_sk bigint, product_key string"),
        "dim_salesperson": spark.createDataFrame([("A", 1), ("B", 2)], "salesperson_id string, salesperson_key bigint"),
        "dim_discount": spark.createDataFrame([("D", 1)], "discount_id string, discount_key bigint"),
    }
    sp = spark.createDataFrame([("A", "SO-HOT"), ("B", "SO-HOT")] + [("A", f"SO{i}") for i in range(0, 3000, 2)],
                               "salesperson_id string, order_num string")
    dk = spark.createDataFrame([("D", "SO-HOT")], "discount_id string, order_num string")
    return sales, dims, sp, dk


def test_fact_stays_exact_under_a_hot_order(hot_session, capsys):
    sales, dims, sp, dk = tables(hot_session)
    fact = sales_fact(sales, dims, sp, dk, "latest", max_broadcast_rows=0)
    hot_lines = sales.where("order_num = 'SO-HOT'").count()
    other_sp = sp.where("order_num <> 'SO-HOT'").select("order_num").distinct()
    assert fact.where("order_num = 'SO-HOT'").count() == hot_lines * 2
    assert fact.count() == sales.count() + hot_lines
    assert fact.where("order_num = 'SO-HOT' AND customer_key = 2 AND discount_key = 1").count() == hot_lines * 2
    assert fact.where(F.col("salesperson_key").isNotNull()).count() == (
        hot_lines * 2 + sales.join(other_sp, "order_num", "left_semi").count())
    capsys.readouterr()
    fact.explain(mode="formatted")
    assert "SortMergeJoin" in capsys.readouterr().out


def test_credited_revenue_under_a_hot_order(hot_session):
    sales, dims, sp, _ = tables(hot_session)
    got = {r.salesperson_key: (r.lines, r.orders) for r in
           credited_revenue(sales, sp, dims["dim_salesperson"], "salesperson_id", "salesperson_key", []).collect()}
    hot_lines = sales.where("order_num = 'SO-HOT'").count()
    assert got[2] == (hot_lines, 1)
    total_lines = sum(lines for lines, _ in got.values())
    assert total_lines == sales.count() + hot_lines


def split_joins(df, capsys):
    """How many joins of the executed plan had a hot partition split."""
    df.collect()
    capsys.readouterr()
    df.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return final.count("SortMergeJoin(skew=true)")


@pytest.mark.parametrize("versions", ["all", "latest"])
def test_hot_order_and_hot_customer_are_split(hot_session, capsys, versions):
    sales, dims, sp, dk = tables(hot_session)
    sales = sales.repartition(8).withColumn("customer_id", F.when(F.col("customer_id") != 7, F.col("customer_id")))
    fact = sales_fact(sales, dims, sp, dk, versions, max_broadcast_rows=0)
    assert split_joins(fact, capsys) >= 2


def test_hot_and_null_children_are_split(hot_session, capsys, monkeypatch):
    monkeypatch.setattr(checks, "bounded_broadcast", lambda df: joins.bounded_broadcast(df, max_rows=0))
    # Made-up rows: a third without a key, a third with one hot key.
    key = F.when(F.col("id") % 3 == 1, F.lit(1)).when(F.col("id") % 3 == 2, F.col("id"))
    child = hot_session.range(0, 30000, 1, 8).select(key.alias("k"), F.col("id").alias("row"))
    parent = hot_session.range(0, 15000).withColumnRenamed("id", "k")
    flagged = checks.flag_orphans(child, [(parent, "k", "k")])
    assert split_joins(flagged, capsys) == 1
    assert flagged.where("_orphan_0").count() == 10000 + 5000


def test_lines_are_shuffled_once_for_all_large_lookups(hot_session, capsys):
    sales, dims, sp, dk = tables(hot_session)
    # Made-up gaps: lines without a customer, with an unknown one, and without an order.
    sales = sales.withColumn("customer_id", F.when(F.col("customer_id") == 7, F.lit(None)).when(
        F.col("customer_id") == 10, F.lit(-1)).otherwise(F.col("customer_id")))
    sales = sales.withColumn("order_num", F.when(F.col("order_num") != "SO5", F.col("order_num")))
    dims["dim_customers"] = dims["dim_customers"].union(hot_session.createDataFrame([(6001, 8)], "a bigint, b int"))
    large = sales_fact(sales, dims, sp, dk, max_broadcast_rows=100)
    capsys.readouterr()
    large.explain(mode="formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^]]*sales_amount", capsys.readouterr().out)
    assert len(shuffles) == 1
    small = sales_fact(sales, dims, sp, dk)
    assert large.exceptAll(small).count() == 0 and small.exceptAll(large).count() == 0
