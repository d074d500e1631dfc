import datetime as dt
import os
import shutil
import time

import pytest

from starloom.functions.casts import trailing_int
from starloom.functions.dates import iso_date
from starloom.plans.jobs.refresh import full_refresh_run
from starloom.plans.quality import dq
from starloom.sources.bucketed import read_bucketed, write_bucketed
from starloom.sources.files import read_csv


def test_bucket_count_must_be_the_written_one(spark, tmp_path):
    path = str(tmp_path / "table")
    write_bucketed(spark.range(1000).withColumnRenamed("id", "key"), path, "bucket_count_written", "key", 16)
    with pytest.raises(ValueError):
        read_bucketed(spark, path, "bucket_count_read", "key", 8)
    spark.sql(f"CREATE TABLE bucket_count_wrong (key BIGINT) USING parquet CLUSTERED BY (key) INTO 8 BUCKETS "
              f"LOCATION '{path}'")
    table = read_bucketed(spark, path, "bucket_count_wrong", "key", 16)
    assert table.join(spark.range(1000).withColumnRenamed("id", "key"), "key").count() == 1000


def test_line_break_after_ids_and_dates_reads_as_null(spark):
    row = spark.createDataFrame([("CU0000000042\n", "2020-01-02 10:00:00\n1")], "id string, day string").select(
        trailing_int("id").alias("id"), iso_date("day").alias("day")).first()
    assert tuple(row) == (None, None)


def test_csv_cells_keep_quotes_commas_and_line_breaks(spark, tmp_path):
    (tmp_path / "cells.csv").write_text('a,b\n"say ""hi"", twice","two\nlines"\n')
    row = read_csv(spark, str(tmp_path / "cells.csv"), multiline=True).first()
    assert tuple(row) == ('say "hi", twice', "two\nlines")


def test_refresh_stops_when_a_source_is_gone(spark, sf001, tmp_path):
    source = tmp_path / "source"
    shutil.copytree(sf001, source, ignore=shutil.ignore_patterns("marketing_sales_discount*"))
    with pytest.raises(FileNotFoundError, match="marketing_sales_discount"):
        full_refresh_run(spark, str(source), str(tmp_path / "lake"), publish=False)


def test_dimension_rule_needs_its_own_tables_only(spark, sf001, tmp_path):
    source = tmp_path / "discounts"
    source.mkdir()
    shutil.copy(f"{sf001}/marketing_discount_info.parquet", source)
    assert dq.dq_dim_discount_key(spark, str(source)).count() == 1


def test_ingest_time_is_the_true_time(spark, sf001, tmp_path, monkeypatch):
    from starloom.plans.jobs.layers import bronze_from_extracts

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        bronze_from_extracts(spark, sf001, str(tmp_path / "lake")).collect()
        landed = next(path.parent for path in (tmp_path / "lake").rglob("*.parquet"))
        at = spark.read.parquet(str(landed)).selectExpr("unix_timestamp(_ingest_ts) AS at").first()["at"]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(at - dt.datetime.now(dt.timezone.utc).timestamp()) < 600
