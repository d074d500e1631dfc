"""Layer jobs: land raw tables, build silver, build gold, publish, full refresh.

Layers share nothing but storage: each job reads the tables the previous one
wrote under the lake folder and replaces its own tables wholesale, so a rerun
after a failure or a success rebuilds the same tables and never appends twice.
Each job returns a small report DataFrame derived from the tables it wrote.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.projection import normalize_columns, stamp
from starloom.plans.gold import star
from starloom.plans.quality.rules import Today, run_quality_gate
from starloom.plans.lazy import LazyTables
from starloom.plans.quality.tables import entity_tables
from starloom.plans.silver.entities import SILVER_ENTITIES, build_silver
from starloom.runtime import remove_own_folders, run_concurrently
from starloom.sources.extracts import available_extracts
from starloom.sources.bucketed import read_bucketed, table_name, write_bucketed
from starloom.sources.files import layer_path, read_sources, read_table, write_parquet

BRONZE, SILVER, GOLD, PUBLISHED = "bronze", "silver", "gold", "published"

# The landed tables silver needs, by (system, table).
BRONZE_TABLES = (
    ("erp", "px_cat_info"),
    ("crm", "prd_info"),
    ("marketing", "salesperson"),
    ("marketing", "discount_info"),
    ("crm", "cust_info"),
    ("erp", "cust_info"),
    ("crm", "sales_details"),
    ("marketing", "salesperson_sales"),
    ("marketing", "sales_discount"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _written_count(spark: SparkSession, path: str, **labels: str) -> DataFrame:
    """One row: the labels and the row count of the table stored at ``path``."""
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


# Bronze.


def land_bronze(
    spark: SparkSession,
    tables: Mapping[tuple[str, str], DataFrame],
    lake: str,
    ingest_ts: _dt.datetime | None = None,
) -> DataFrame:
    """Land raw source tables as audited Parquet tables at ``bronze/<system>/<table>``.

    Every row and value is kept; column names are normalised and
    ``_ingest_ts`` (one time ``ingest_ts`` for the whole run) and
    ``_source_system`` appended. Returns source_system, table_name, row_count
    and column_names per landed table.
    """
    at = ingest_ts or _now()
    landed_tables = {
        (system, table): stamp(normalize_columns(df), system, at) for (system, table), df in tables.items()
    }
    run_concurrently(
        {
            f"{system}.{table}": (lambda df=df, target=layer_path(lake, BRONZE, system, table): write_parquet(df, target))
            for (system, table), df in landed_tables.items()
        }
    )
    parts = []
    for (system, table), landed in landed_tables.items():
        target = layer_path(lake, BRONZE, system, table)
        parts.append(
            _written_count(spark, target, source_system=system, table_name=table).withColumn(
                "column_names", F.array(*[F.lit(c) for c in landed.columns])
            )
        )
    if not parts:
        return spark.createDataFrame(
            [], "source_system string, table_name string, row_count bigint, column_names array<string>"
        )
    return _union(parts).select("source_system", "table_name", F.col("row_count").cast("bigint"), "column_names")


def bronze_from_extracts(
    spark: SparkSession, extracts: str, lake: str, ingest_ts: _dt.datetime | None = None
) -> DataFrame:
    """Land every extract found in a folder of ``<system>_<table>.parquet`` tables."""
    return land_bronze(spark, available_extracts(spark, extracts), lake, ingest_ts)


def bronze_from_csv(
    spark: SparkSession,
    root: str,
    lake: str,
    ingest_ts: _dt.datetime | None = None,
    systems=None,
    schemas=None,
) -> DataFrame:
    """Land every ``source_<system>/*.csv`` under ``root`` (types inferred unless declared)."""
    return land_bronze(spark, read_sources(spark, root, systems, schemas), lake, ingest_ts)


def bronze_reader(spark: SparkSession, lake: str):
    return lambda system, table: read_table(spark, lake, BRONZE, system, table)


# Silver.


# Silver tables joined on order_num downstream; with ``order_buckets`` they are
# stored bucketed by it, so the fact's bridge joins read them without a shuffle.
ORDER_TABLES = ("sales", "salesperson_sales", "sales_discount")


def build_silver_layer(spark: SparkSession, lake: str, order_buckets: int | None = None) -> DataFrame:
    """Clean the landed tables into the seven silver entities and store them.

    Audit columns are not carried over. With ``order_buckets`` the sales lines
    and both bridges are stored bucketed by order_num (one shuffle here,
    instead of one in every later join on order_num). Returns entity and
    row_count.
    """
    read = bronze_reader(spark, lake)
    entities = build_silver({name: read(*name) for name in BRONZE_TABLES})

    def store(entity: str) -> None:
        target = layer_path(lake, SILVER, entity)
        if order_buckets and entity in ORDER_TABLES:
            write_bucketed(entities[entity], target, table_name(lake, SILVER, entity), "order_num", order_buckets)
        else:
            write_parquet(entities[entity], target)

    run_concurrently({entity: (lambda entity=entity: store(entity)) for entity in SILVER_ENTITIES})
    parts = [_written_count(spark, layer_path(lake, SILVER, entity), entity=entity) for entity in SILVER_ENTITIES]
    return _union(parts).select("entity", F.col("row_count").cast("bigint"))


def stored_silver(spark: SparkSession, lake: str, order_buckets: int | None = None) -> dict[str, DataFrame]:
    """The stored silver entities; bucketed ones are read as bucketed tables."""
    tables = {}
    for entity in SILVER_ENTITIES:
        path = layer_path(lake, SILVER, entity)
        if order_buckets and entity in ORDER_TABLES:
            tables[entity] = read_bucketed(spark, path, table_name(lake, SILVER, entity), "order_num", order_buckets)
        else:
            tables[entity] = spark.read.parquet(path)
    return tables


# Gold.


def build_gold_layer(
    spark: SparkSession, lake: str, versions: str = "all", order_buckets: int | None = None
) -> DataFrame:
    """Build and store the four dimensions, then the fact from the stored dimensions.

    Reading the dimensions back guarantees every fact key names a stored
    dimension row. ``order_buckets`` must match the silver build's. Returns
    table_name and row_count.
    """
    silver = stored_silver(spark, lake, order_buckets)
    scratch: list[str] = []
    run_concurrently(
        {
            name: (lambda build=build, entity=entity, target=layer_path(lake, GOLD, name):
                   write_parquet(build(silver[entity], scratch), target))
            for name, (build, entity) in star.DIMENSION_BUILDERS.items()
        }
    )
    # The key ranges were only needed to number the stored dimensions.
    remove_own_folders(spark, scratch)
    parts = [_written_count(spark, layer_path(lake, GOLD, name), table_name=name) for name in star.DIMENSIONS]
    dims = {name: read_table(spark, lake, GOLD, name) for name in star.DIMENSIONS}
    fact = star.sales_fact(silver["sales"], dims, silver["salesperson_sales"], silver["sales_discount"], versions,
                           bucketed=bool(order_buckets))
    target = layer_path(lake, GOLD, "fact_sales")
    write_parquet(fact, target)
    parts.append(_written_count(spark, target, table_name="fact_sales"))
    return _union(parts).select("table_name", F.col("row_count").cast("bigint"))


def stored_gold(spark: SparkSession, lake: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, lake, GOLD, name) for name in star.GOLD_TABLES}


# Rule tables stored unchanged by the silver build, by rule table name.
STORED_RULE_TABLES = {
    "silver_sales": "sales",
    "silver_salesperson": "salesperson",
    "silver_discount": "discount",
    "silver_salesperson_sales": "salesperson_sales",
    "silver_sales_discount": "sales_discount",
}


def stored_rule_tables(spark: SparkSession, lake: str) -> LazyTables:
    """The tables the quality rules check, from a built lake.

    Entities the silver build stores unchanged are read from silver (so each
    rule scans only its columns); the cleaned CRM and ERP customers, products
    and categories are merged in silver, so they are re-derived from bronze.
    Gold tables are the stored ones.
    """
    builders = entity_tables(bronze_reader(spark, lake), tidy=True)
    builders.update(
        {name: (lambda entity=entity: read_table(spark, lake, SILVER, entity)) for name, entity in STORED_RULE_TABLES.items()}
    )
    builders.update({name: (lambda name=name: read_table(spark, lake, GOLD, name)) for name in star.GOLD_TABLES})
    return LazyTables(builders)


def gate_lake(spark: SparkSession, lake: str, today: Today = None) -> list[dict]:
    """Run the 24-rule quality gate over a built lake; raises at the first failure."""
    return run_quality_gate(stored_rule_tables(spark, lake), today)
