import pytest

from starloom.plans.quality.quarantine import quarantine
from starloom.plans.quality.rules import RULES, evaluate_all
from starloom.plans.quality.tables import layer_tables


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_accepted_rows_meet_every_rule(spark, request, tmp_path, data):
    tables = layer_tables(spark, request.getfixturevalue(data), "silver")
    report = quarantine(spark, tables, str(tmp_path)).collect()
    rules = tuple(rule for rule in RULES if rule.layer == "silver")
    names = {rule.table for rule in rules}
    for name in names:
        assert sum(row["rows"] for row in report if row["table_name"] == name) == tables[name].count()
    accepted = {name: spark.read.parquet(f"{tmp_path}/accepted/{name}") for name in names}
    assert all(accepted[name].columns == tables[name].columns for name in names)
    assert {row["rule_id"] for row in evaluate_all(rules, accepted).collect() if row["violations"]} == set()


def test_newest_row_of_an_id_is_accepted_once(spark, odd, tmp_path):
    # Made-up salespeople: a repeated row, a newer name, one with outer spaces, and two without an id.
    people = spark.createDataFrame(
        [("S1", "Ann", "N", "a"), ("S1", "Bob", "N", "b"), ("S1", "Bob", "N", "b"), ("S1", " Cy", "N", "c"),
         (None, "Dee", "N", "d"), (None, "Eve", "N", "e")], "salesperson_id string, name string, region string, email string")
    tables = {**layer_tables(spark, odd, "silver"), "silver_salesperson": people}
    report = quarantine(spark, tables, str(tmp_path))
    found = {row["rule_id"]: row["rows"] for row in report.where("table_name = 'silver_salesperson'").collect()}
    assert found == {None: 1, "Q13": 1, "Q12": 4}
    accepted = spark.read.parquet(f"{tmp_path}/accepted/silver_salesperson").collect()
    assert [tuple(row) for row in accepted] == [("S1", "Bob", "N", "b")]
