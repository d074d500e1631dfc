"""Filters on cleaned dates must stay small: the JVM only interprets methods of more than 8000 bytes."""

from starloom.plans.quality import exceptions
from starloom.plans.quality.quarantine import _first_broken
from starloom.plans.quality.rules import ROW, RULES
from starloom.plans.silver.entities import silver_sales

LARGEST_COMPILED = 8000


def largest_method(df):
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_date_range_filter_is_compiled(spark, sf001):
    assert 0 < largest_method(exceptions.date_range_rows(spark, sf001)) <= LARGEST_COMPILED


def test_date_order_filter_is_compiled(spark, sf001):
    assert 0 < largest_method(exceptions.date_order_rows(spark, sf001)) <= LARGEST_COMPILED


def test_filter_for_accepted_sales_is_compiled(spark, sf001):
    broken = [(rule, rule.predicate(None)) for rule in RULES if rule.table == "silver_sales" and rule.kind == ROW]
    marked = silver_sales(spark, sf001).withColumn("rule_id", _first_broken(broken))
    assert 0 < largest_method(marked.where("rule_id IS NULL")) <= LARGEST_COMPILED
