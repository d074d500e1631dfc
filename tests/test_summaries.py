"""Figures from monthly summaries against exact ones, and purchase sequences against a plain search."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pytest

from starloom.plans.reports import cube, sequences, summaries
from starloom.plans.silver import entities

SALES = "customer_id int, order_date date, product_key string, price double"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_distinct_customers_of_all_spans_are_within_5_percent(spark, folder):
    exact = defaultdict(set)
    rows = entities.silver_sales(spark, folder).select("order_date", "customer_id").dropna().distinct().collect()
    for day, customer in rows:
        if dt.date(1900, 1, 1) <= day <= dt.date(2050, 1, 1):
            exact[day.replace(day=1)].add(customer)
    found = {(row[0], row[1]): row[2] for row in summaries.distinct_customers_by_period(spark, folder).collect()}
    months = sorted(exact)
    assert len(found) == len(months) * (len(months) + 1) // 2
    for i, start in enumerate(months):
        seen = set()
        for end in months[i:]:
            seen |= exact[end]
            assert abs(found[start, end] - len(seen)) <= max(1, 0.05 * len(seen))


def test_prices_have_nearly_the_wanted_ranks(spark, folder):
    prices = defaultdict(list)
    sales = entities.silver_sales(spark, folder).where("price IS NOT NULL")
    for year, category, price in cube.with_category(sales, entities.silver_products(spark, folder)).selectExpr(
            "year(order_date)", "category", "price").collect():
        prices[year, category].append(price)
    rows = summaries.price_quantiles_by_category(spark, folder).collect()
    assert len(rows) == len(prices)
    for year, category, lines, *found in rows:
        group = sorted(prices[year, category])
        assert lines == len(group) and found == sorted(found) and set(found) <= set(group)
        for price, rank in zip(found, summaries.QUANTILES.values()):
            assert bisect_left(group, price) <= (rank + 0.02) * len(group)
            assert bisect_right(group, price) >= (rank - 0.02) * len(group)


def test_a_month_s_sales_replace_its_summary_only(spark, tmp_path):
    def sales(*rows):
        return spark.createDataFrame([(customer, dt.date(2024, month, 5), "p", 1.0) for customer, month in rows], SALES)

    path = str(tmp_path / "summaries")
    first = summaries.monthly_customers(sales((1, 1), (2, 1), (3, 2)))
    assert summaries.store_summaries(first, path).count() == 2
    before = set(Path(path).rglob("*.parquet"))
    after = summaries.store_summaries(summaries.monthly_customers(sales((3, 2), (3, 2), (4, 2), (1, 2))), path)
    kept = before & set(Path(path).rglob("*.parquet"))
    assert [file.parent.name for file in kept] == ["order_month=2024-01-01"]
    assert sorted(row[2] for row in summaries.customers_of_spans(after).collect()) == [2, 3, 4]


def plain_sequences(histories, least):
    """Every sequence of single products on successive days that enough customers follow."""
    def follows(days, wanted):
        place = 0
        for products in days:
            place += place < len(wanted) and wanted[place] in products
        return place == len(wanted)

    found, longest = {}, [()]
    products = sorted({product for days in histories for day in days for product in day})
    while longest:
        grown = [(*sequence, product) for sequence in longest for product in products]
        counts = {sequence: sum(follows(days, sequence) for days in histories) for sequence in grown}
        longest = [sequence for sequence, count in counts.items() if count >= least]
        found |= {sequence: counts[sequence] for sequence in longest if len(sequence) > 1}
    return found


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(8)
    start = dt.date(2024, 1, 1)
    rows = [(customer, start + dt.timedelta(rng.randrange(9)), rng.choice("aaabbcdefg"), 1.0)
            for customer in range(40) for _ in range(rng.randrange(1, 12))]
    rows += [(90, start, None, None), (91, None, "a", None), (None, start, "a", None), *rows[:9]]
    histories = defaultdict(lambda: defaultdict(set))
    for customer, day, product, _ in rows:
        if customer is not None and day is not None:
            histories[customer][day].update(product or [])
    days = [[found[day] for day in sorted(found)] for found in histories.values()]
    found = sequences.frequent_sequences(spark.createDataFrame(rows, SALES), 0.1).collect()
    want = plain_sequences(days, 0.1 * len(days))
    assert {tuple(row["products"]): row["customers"] for row in found} == want and max(map(len, want)) > 2
    assert all(row["share"] == row["customers"] / len(days) for row in found)
    assert sequences.frequent_sequences(spark.createDataFrame([], SALES)).count() == 0


def test_sequences_do_not_try_every_set_of_products_bought_together(spark):
    day, basket = dt.date(2024, 1, 1), [f"p{n:02}" for n in range(40)]
    rows = [(customer, day, product, 1.0) for customer in range(4) for product in basket]
    rows += [(customer, day + dt.timedelta(1), "last", 1.0) for customer in range(4)]
    found = sequences.frequent_sequences(spark.createDataFrame(rows, SALES), 0.5).collect()
    assert sorted((*row["products"], row["customers"]) for row in found) == [(product, "last", 4) for product in basket]
