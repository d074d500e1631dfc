from pyspark.sql import functions as F

from starloom.operators import add_surrogate_key, newest_per_key, resolve_key, resolve_via
from starloom.plans.gold.star import sales_fact


def keyed(df, order=("k",)):
    out = add_surrogate_key(df, "sk", order)
    return sorted((tuple(r) for r in out.collect()), key=lambda r: r[-1])


def test_keys_are_one_to_n_whatever_the_partitioning(spark):
    rows = [(i % 17, f"v{i % 5}") for i in range(500)] + [(None, "z"), (None, None)]
    base = spark.createDataFrame(rows, "k int, v string")
    one = keyed(base.coalesce(1))
    seven = keyed(base.repartition(7))
    shuffled = keyed(base.orderBy(F.rand(3)).repartition(3))
    assert one == seven == shuffled
    assert sorted(r[2] for r in one) == list(range(1, len(rows) + 1))
    # NULLs sort first, then ascending keys with ties broken by the other columns.
    ordered = one
    assert ordered[0][:2] == (None, None) and ordered[1][:2] == (None, "z")
    assert ordered[2][:2] == (0, "v0")


def test_keys_of_an_empty_table(spark):
    assert add_surrogate_key(spark.createDataFrame([], "k int"), "sk", ["k"]).count() == 0


def test_hot_identical_rows_are_spread_over_ranges(spark):
    # A third of the rows are one identical value; keys stay 1..n and the
    # range partitioning splits the hot group across several partitions.
    rows = [(1, "hot")] * 3000 + [(i, "cold") for i in range(6000)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(6)
    out = add_surrogate_key(df, "sk", ["k", "v"], num_partitions=6)
    keys = [r.sk for r in out.select("sk").collect()]
    assert sorted(keys) == list(range(1, 9001))
    hot = out.where(F.col("v") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot > 1


def test_newest_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), (None, 4, "n")], "k string, sk int, v string")
    got = sorted((tuple(r) for r in newest_per_key(df, "k", "sk").collect()), key=lambda r: r[1])
    assert got == [("b", 2, "z"), ("a", 3, "y"), (None, 4, "n")]


def test_resolve_key_with_three_versions(spark):
    fact = spark.createDataFrame([("SO1", "P1"), ("SO2", "unknown"), ("SO3", None)], "order_num string, product_key string")
    dim = spark.createDataFrame([(1, "P1"), (2, "P1"), (3, "P1")], "product_sk bigint, product_key string")
    every = resolve_key(fact, dim, "product_key", "product_sk", out="product_key", versions="all")
    latest = resolve_key(fact, dim, "product_key", "product_sk", out="product_key", versions="latest")
    assert sorted(r.product_key for r in every.where("order_num = 'SO1'").collect()) == [1, 2, 3]
    assert [r.product_key for r in latest.where("order_num = 'SO1'").collect()] == [3]
    assert every.where("order_num <> 'SO1'").where(F.col("product_key").isNull()).count() == 2


def test_bridge_lookup_multiplies_lines(spark):
    sales = spark.createDataFrame([("SO1", 10.0), ("SO2", 5.0)], "order_num string, sales_amount double")
    sp_bridge = spark.createDataFrame([("A", "SO1"), ("B", "SO1"), ("ZZ", "SO2")], "salesperson_id string, order_num string")
    dim = spark.createDataFrame([("A", 1), ("B", 2)], "salesperson_id string, salesperson_key bigint")
    out = resolve_via(sales, sp_bridge, "order_num", dim, "salesperson_id", "salesperson_key")
    assert sorted((r.order_num, r.salesperson_key) for r in out.collect()) == [
        ("SO1", 1), ("SO1", 2), ("SO2", None)]


def test_fact_line_with_two_salespeople_and_two_discounts(spark):
    sales = spark.createDataFrame(
        [("SO1", "P1", 7, None, None, None, 1, 2.0, 2.0)],
        "order_num string, product_key string, customer_id int, order_date date, ship_date date, due_date date, "
        "quantity int, price double, sales_amount double",
    )
    dims = {
        "dim_customers": spark.createDataFrame([(1, 7)], "customer_sk bigint, customer_id int"),
        "dim_products": spark.createDataFrame([(1, "P1")], "product_sk bigint, product_key string"),
        "dim_salesperson": spark.createDataFrame([("A", 1), ("B", 2)], "salesperson_id string, salesperson_key bigint"),
        "dim_discount": spark.createDataFrame([("D1", 1), ("D2", 2)], "discount_id string, discount_key bigint"),
    }
    sp = spark.createDataFrame([("A", "SO1"), ("B", "SO1")], "salesperson_id string, order_num string")
    dk = spark.createDataFrame([("D1", "SO1"), ("D2", "SO1")], "discount_id string, order_num string")
    fact = sales_fact(sales, dims, sp, dk)
    assert fact.count() == 4
    assert {(r.salesperson_key, r.discount_key) for r in fact.collect()} == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert {r.sales_amount for r in fact.collect()} == {2.0}


def test_newest_in_key_order_matches_highest_surrogate(spark):
    import datetime as dt

    from starloom.operators import add_surrogate_key as number
    from starloom.operators.keys import newest_in_key_order

    day = dt.date(2020, 1, 1)
    rows = [
        (f"K{i % 7}" if i % 11 else None, day + dt.timedelta(days=i % 5) if i % 3 else None, f"c{i % 4}",
         None if i % 13 == 0 else float(i % 9))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "k string, start date, cat string, cost double")
    order = ("k", "start")
    keyed = number(df, "sk", order)
    expected = {(r.k, r.cat, r.cost) for r in newest_per_key(keyed, "k", "sk").collect()}
    got = {(r.k, r.cat, r.cost) for r in newest_in_key_order(df, "k", order, ["cat", "cost"]).collect()}
    assert got == expected


def test_bounded_broadcast_checks_rows_and_bytes(spark, capsys):
    from starloom.operators.joins import bounded_broadcast

    small = spark.createDataFrame([(i, f"k{i}") for i in range(100)], "id int, k string")
    big = spark.range(0, 100).selectExpr("id", "repeat('x', 10) AS k")

    def hinted(df):
        capsys.readouterr()
        df.explain(mode="extended")
        return "strategy=broadcast" in capsys.readouterr().out

    assert hinted(spark.range(1).join(bounded_broadcast(small), "id"))
    assert not hinted(spark.range(1).join(bounded_broadcast(big, max_rows=50), "id"))
    assert not hinted(spark.range(1).join(bounded_broadcast(small, max_bytes=1000), "id"))


def test_run_concurrently_waits_for_all_and_raises_the_first_failure(spark):
    import pytest

    from starloom.runtime import run_concurrently

    done = []

    def ok(name):
        def task():
            done.append(name)
            return name.upper()
        return task

    def boom():
        raise ValueError("first")

    assert run_concurrently({"a": ok("a"), "b": ok("b")}) == {"a": "A", "b": "B"}
    with pytest.raises(ValueError, match="first"):
        run_concurrently({"x": boom, "c": ok("c")})
    assert "c" in done


def test_uncategorised_products_include_null_codes(spark):
    from starloom.plans.reports.sales import uncategorised_products

    products = spark.createDataFrame(
        [("A_B", "K1"), ("X_Y", "K2"), ("X_Y", "K2"), ("X_Y", "K3"), (None, "K4")],
        "category_id string, product_key string",
    )
    categories = spark.createDataFrame([("A_B",), ("a_b",)], "category_id string")
    got = {r.category_id: (r.product_rows, r.product_keys) for r in uncategorised_products(products, categories).collect()}
    assert got == {"X_Y": (3, 2), None: (1, 1)}


def test_credited_revenue_null_group_only_for_orders_without_known_keys(spark):
    from starloom.plans.reports.sales import credited_revenue

    sales = spark.createDataFrame(
        [("SO1", 10.0), ("SO1", 5.0), ("SO2", 7.0), ("SO3", None), ("SO4", 1.0)], "order_num string, sales_amount double"
    )
    bridge = spark.createDataFrame(
        [("A", "SO1"), ("ZZ", "SO1"), ("A", "SO1"), ("ZZ", "SO2"), ("B", "SO3")], "salesperson_id string, order_num string"
    )
    dim = spark.createDataFrame([("A", 1, "Ann"), ("A", 2, "Ann B"), ("B", 3, "Bo")],
                                "salesperson_id string, salesperson_key bigint, name string")
    got = {r.salesperson_key: (r.name, r.revenue, r.lines, r.orders)
           for r in credited_revenue(sales, bridge, dim, "salesperson_id", "salesperson_key", ["name"]).collect()}
    assert got == {2: ("Ann B", 15.0, 2, 1), 3: ("Bo", None, 1, 1), None: (None, 8.0, 2, 2)}
