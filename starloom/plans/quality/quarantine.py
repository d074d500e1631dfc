"""Split the cleaned tables into accepted rows and quarantined ones.

Dirty extracts can then be loaded: the accepted rows meet the rules of the
cleaned tables, and every other row is kept aside with the first rule it broke.

Rows leave in three rounds, because taking rows out can mend one rule and break
another: first by the rules on single rows, then all but the newest row of each
id, then bridge rows that name nothing accepted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import flag_orphans
from starloom.operators.keys import key_order
from starloom.plans.gold import star
from starloom.plans.quality.rules import KEY, ORPHAN, ROW, RULES, Rule, Today
from starloom.plans.quality.tables import layer_tables
from starloom.runtime import new_run_dir, run_concurrently, stored
from starloom.sources.files import layer_path, read_table, write_parquet

ACCEPTED, QUARANTINED = "accepted", "quarantined"

# The order in which each table's dimension numbers its rows.
DIMENSION_ORDER = {
    "clean_crm_customers": star.CUSTOMER_ORDER,
    "clean_products": star.PRODUCT_ORDER,
    "silver_salesperson": star.SALESPERSON_ORDER,
    "silver_discount": star.DISCOUNT_ORDER,
}


def _first_broken(broken: list[tuple[Rule, Column]]) -> Column:
    """The id of the first rule whose condition is true, or NULL."""
    return F.coalesce(F.lit(None).cast("string"), *[F.when(found, F.lit(rule.rule_id)) for rule, found in broken])


def mark_repeated_ids(rows: DataFrame, rule: Rule) -> DataFrame:
    """Put ``rule`` on unmarked rows without an id, and on all but the newest of each id.

    Rows get a number of their own first. The newest row of an id is found by an
    aggregate and joined back by that number, so an id with very many rows needs
    no large task.
    """
    numbered = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "quarantine-ids")
    order = [c for c in key_order(rows, DIMENSION_ORDER[rule.table]) if c != "rule_id"]
    newest = (
        numbered.where(F.col("rule_id").isNull() & F.col(rule.column).isNotNull())
        .groupBy(rule.column)
        .agg(F.max(F.struct(*order, "_row")).alias("_best"))
        .select(F.col("_best._row").alias("_row"), F.lit(True).alias("_newest"))
    )
    mark = F.coalesce("rule_id", F.when(F.col("_newest").isNull(), F.lit(rule.rule_id)))
    return numbered.join(newest, "_row", "left").withColumn("rule_id", mark).drop("_row", "_newest")


def quarantine(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, today: Today = None) -> DataFrame:
    """Write ``accepted/<table>`` and ``quarantined/<table>`` under ``target``.

    ``tables`` holds the cleaned tables by the names the rules use. Quarantined
    rows carry ``rule_id``. Returns table_name, rule_id (NULL for accepted rows)
    and rows, for each that has any.
    """
    rules: dict[str, list[Rule]] = {}
    for rule in RULES:
        if rule.layer == "silver":
            rules.setdefault(rule.table, []).append(rule)
    bridges = [table for table, its in rules.items() if its[0].kind == ORPHAN]

    def write(table: str, marked: DataFrame) -> None:
        # Both parts are read from here, so that cleaning, rules and joins run once.
        marked = stored(marked, "quarantine-marked")
        write_parquet(marked.where("rule_id IS NULL").drop("rule_id"), layer_path(target, ACCEPTED, table))
        write_parquet(marked.where("rule_id IS NOT NULL"), layer_path(target, QUARANTINED, table))

    def check_rows(table: str) -> None:
        broken = [(rule, rule.predicate(today)) for rule in rules[table] if rule.kind == ROW]
        marked = tables[table].withColumn("rule_id", _first_broken(broken))
        for rule in rules[table]:
            if rule.kind == KEY:
                marked = mark_repeated_ids(marked, rule)
        write(table, marked)

    def check_bridge(table: str) -> None:
        parents = [(read_table(spark, target, ACCEPTED, parent), child_on, parent_on)
                   for rule in rules[table] for parent, child_on, parent_on in rule.parents]
        flags = [f"_orphan_{i}" for i in range(len(parents))]
        flagged = flag_orphans(tables[table], parents)
        broken = [(rule, F.col(flag)) for rule, flag in zip(rules[table], flags)]
        write(table, flagged.withColumn("rule_id", _first_broken(broken)).drop(*flags))

    run_concurrently({table: (lambda table=table: check_rows(table)) for table in rules if table not in bridges})
    run_concurrently({table: (lambda table=table: check_bridge(table)) for table in bridges})

    report = None
    for table in rules:
        kept = read_table(spark, target, ACCEPTED, table).select(F.lit(None).cast("string").alias("rule_id"))
        found = kept.unionByName(read_table(spark, target, QUARANTINED, table).select("rule_id"))
        counts = found.groupBy("rule_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rule_id", "rows")
        report = counts if report is None else report.unionByName(counts)
    return report


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows accepted and quarantined of each cleaned table of a folder of extracts."""
    return quarantine(spark, layer_tables(spark, folder, "silver"), new_run_dir(spark, "quarantine"))
