"""Full refresh: source extracts to a published star schema in one call.

Runs raw landing, silver, gold, an optional quality gate and, when enabled,
publishing, in that order. An error stops the run and leaves finished layers
in place; a rerun rebuilds every table from the sources.

``bronze_load``, ``silver_build``, ``gold_build``, ``gold_publish`` and
``full_refresh`` run the jobs over a folder of extracts into a fresh lake
folder under the session's shared folder, returning the last job's report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.jobs.layers import (
    BRONZE,
    GOLD,
    PUBLISHED,
    SILVER,
    bronze_from_csv,
    bronze_from_extracts,
    build_gold_layer,
    build_silver_layer,
    gate_lake,
)
from starloom.plans.jobs.publish import PublishSettings, publish_gold
from starloom.plans.quality.rules import Today
from starloom.runtime import new_run_dir
from starloom.sources.extracts import EXTRACTS, split_name

REFRESH_SCHEMA = "layer string, table_name string, row_count bigint"


def full_refresh_run(
    spark: SparkSession,
    source: str,
    lake: str,
    publish: bool = True,
    gate: bool = False,
    settings: PublishSettings | None = None,
    sink=None,
    source_format: str = "parquet",
    ingest_ts: _dt.datetime | None = None,
    today: Today = None,
    order_buckets: int | None = None,
) -> DataFrame:
    """Land, clean, key and assemble; then gate and publish if asked.

    ``source`` is a folder of ``<system>_<table>.parquet`` extracts, or with
    ``source_format='csv'`` a tree of ``source_<system>/*.csv`` files.
    Settings default to the session's ``spark.starloom.publish.*`` options.
    ``order_buckets`` stores the sales lines and bridges bucketed by
    order_num, so the fact is assembled without shuffling the sales.
    Returns layer, table_name and row_count per written table; published rows
    appear only for tables actually published.
    """
    if source_format == "csv":
        bronze = bronze_from_csv(spark, source, lake, ingest_ts)
    else:
        bronze = bronze_from_extracts(spark, source, lake, ingest_ts)
    bronze = bronze.select(
        F.lit(BRONZE).alias("layer"),
        F.concat_ws(".", "source_system", "table_name").alias("table_name"),
        "row_count",
    )
    # Collect the tiny per-table reports as each layer finishes, so a later
    # failure cannot hide what was already written.
    rows = [tuple(r) for r in bronze.collect()]
    landed = {table for _, table, _ in rows}
    missing = [name for name in EXTRACTS if ".".join(split_name(name)) not in landed]
    if missing:
        raise FileNotFoundError(f"{source} lacks {', '.join(missing)}; the silver tables would be built from old rows")
    silver = build_silver_layer(spark, lake, order_buckets)
    rows += [(SILVER, r["entity"], r["row_count"]) for r in silver.collect()]
    gold = build_gold_layer(spark, lake, order_buckets=order_buckets)
    rows += [(GOLD, r["table_name"], r["row_count"]) for r in gold.collect()]
    if gate:
        gate_lake(spark, lake, today)
    if publish:
        settings = settings or PublishSettings.from_conf(spark)
        published = publish_gold(spark, lake, settings, sink)
        rows += [(PUBLISHED, r["table_name"], r["row_count"]) for r in published.collect() if r["status"] == PUBLISHED]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


# Layer jobs over a folder of extracts, each in a fresh lake folder.


def bronze_load(spark: SparkSession, folder: str, ingest_ts: _dt.datetime | None = None) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    return bronze_from_extracts(spark, folder, lake, ingest_ts)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    bronze_from_extracts(spark, folder, lake).collect()
    return build_silver_layer(spark, lake)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    bronze_from_extracts(spark, folder, lake).collect()
    build_silver_layer(spark, lake).collect()
    return build_gold_layer(spark, lake)


def gold_publish(spark: SparkSession, folder: str, settings: PublishSettings | None = None, sink=None) -> DataFrame:
    """Build the lake, then publish it with the session's (or given) settings.

    Nothing is built when settings are missing.
    """
    settings = settings or PublishSettings.from_conf(spark)
    if settings.missing():
        return publish_gold(spark, "", settings, sink)
    lake = new_run_dir(spark, "lake")
    bronze_from_extracts(spark, folder, lake).collect()
    build_silver_layer(spark, lake).collect()
    build_gold_layer(spark, lake).collect()
    return publish_gold(spark, lake, settings, sink)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh with publishing on (skipped unless the session configures it)."""
    return full_refresh_run(spark, folder, new_run_dir(spark, "lake"))
