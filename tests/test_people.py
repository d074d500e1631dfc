"""Records of one person under different ids, and groups of linked rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators import people
from starloom.operators.components import linked_groups

SCHEMA = "record_id long, first_name string, last_name string, gender string, birth_date date"


def test_groups_reach_over_long_chains(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]
    roots = {node: node for pair in links for node in pair}
    for _ in roots:
        for a, b in links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    found = linked_groups(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == roots
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def records():
    """Made-up people. A third are called Garcia; every third person has a second record with a slip."""
    rng = random.Random(6)
    parts = ["ka", "ri", "lo", "men", "tu", "sha", "bel", "dor", "é", "ix"]
    rows = []
    for i in range(1, 1501):
        first, last = ("".join(rng.choices(parts, k=3)).title() for _ in range(2))
        row = (i, first, "Garcia" if i % 3 == 1 else last, rng.choice("MF"), dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(900)))
        rows.append(row)
        if i % 3 == 0:
            _, first, last, gender, born = row
            rows.append([(-i, first[:-1], last, gender, born), (-i, last, first, None, born),
                         (-i, first, last, gender, born + dt.timedelta(1)), (-i, first, last, gender, born)][i // 3 % 4])
    return rows


def test_slips_are_seen_through_and_common_names_are_not_enough(spark, records):
    found = dict(map(tuple, people.same_people(spark.createDataFrame(records, SCHEMA)).collect()))
    assert len(found) == len(records)
    copies = [row[0] for row in records if row[0] < 0]
    assert sum(found[i] == found[-i] == i for i in copies) > 0.95 * len(copies)
    sizes = Counter(found.values())
    assert sum(n * (n - 1) // 2 for n in sizes.values()) < 1.05 * len(copies)
    garcias = [row[0] for row in records if row[2] == "Garcia" and row[0] > 0]
    assert sum(found[i] != i for i in garcias) < 0.02 * len(garcias)


def test_incomplete_records_stay_alone(spark):
    born = dt.date(1980, 2, 3)
    rows = [(1, "Ana", "Lo", "F", None), (2, "Ana", "Lo", "F", None), (3, None, "Lo", "F", born), (4, None, "Lo", "F", born),
            (5, " ", "Lo", None, born), (6, "Ben", "Ax", None, born), (7, "Ben", "Ax", None, born), (8, "Ben", "Ax", "", born)]
    found = dict(map(tuple, people.same_people(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 6}
    assert people.same_people(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).count() == 0


def test_keys_of_people_are_never_broadcast(spark, records):
    people_table, _ = people.compared_people(spark.createDataFrame(records, SCHEMA))
    plan = people.agreeing_pairs(people_table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
