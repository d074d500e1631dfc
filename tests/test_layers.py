import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from starloom.plans.gold import star
from starloom.plans.jobs.layers import (
    bronze_from_extracts,
    build_gold_layer,
    build_silver_layer,
    stored_gold,
    stored_silver,
)
from starloom.plans.jobs.publish import FolderSink, PublishSettings, publish_gold
from starloom.plans.jobs.refresh import full_refresh_run
from starloom.plans.quality.rules import QualityGateError
from starloom.plans.silver import entities
from starloom.sources.files import source_files

T = dt.datetime(2026, 1, 2, 3, 4, 5)


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def lake(tmp_path_factory, spark, sf001):
    path = str(tmp_path_factory.mktemp("lake"))
    bronze_from_extracts(spark, sf001, path, T).collect()
    build_silver_layer(spark, path).collect()
    build_gold_layer(spark, path).collect()
    return path


def test_bronze_keeps_rows_and_appends_audit_columns(spark, lake, sf001):
    landed = spark.read.parquet(f"{lake}/bronze/erp/px_cat_info")
    assert landed.columns == ["id", "cat", "subcat", "maintenance", "_ingest_ts", "_source_system"]
    source = spark.read.parquet(f"{sf001}/erp_px_cat_info.parquet")
    assert rows(landed.drop("_ingest_ts", "_source_system")) == rows(source)
    assert {tuple(r) for r in landed.select("_ingest_ts", "_source_system").distinct().collect()} == {(T, "erp")}


def test_silver_from_files_equals_in_memory(spark, lake, sf001):
    stored = stored_silver(spark, lake)
    direct = entities.silver_from_extracts(spark, sf001)
    for name, df in direct.items():
        assert rows(stored[name]) == rows(df), name


def test_gold_keys_agree_with_dimension_queries(spark, lake, sf001):
    gold = stored_gold(spark, lake)
    assert rows(gold["dim_customers"]) == rows(star.dim_customers(spark, sf001))
    assert rows(gold["dim_products"]) == rows(star.dim_products(spark, sf001))
    assert rows(gold["fact_sales"]) == rows(star.fact_sales(spark, sf001))
    fact, dim = gold["fact_sales"], gold["dim_products"]
    dangling = fact.where(F.col("product_key").isNotNull()).join(
        dim, fact.product_key == dim.product_sk, "left_anti")
    assert dangling.count() == 0


def test_rerun_writes_identical_tables(spark, lake):
    before = {name: rows(df) for name, df in stored_gold(spark, lake).items()}
    build_silver_layer(spark, lake).collect()
    build_gold_layer(spark, lake).collect()
    after = {name: rows(df) for name, df in stored_gold(spark, lake).items()}
    assert before == after


def test_latest_fact_has_silver_totals_when_bridges_are_unique(spark, lake):
    silver = stored_silver(spark, lake)
    once = {
        "salesperson_sales": silver["salesperson_sales"].dropDuplicates(["order_num"]),
        "sales_discount": silver["sales_discount"].dropDuplicates(["order_num"]),
    }
    dims = {name: df for name, df in stored_gold(spark, lake).items() if name != "fact_sales"}
    fact = star.sales_fact(silver["sales"], dims, once["salesperson_sales"], once["sales_discount"], "latest")
    assert fact.count() == silver["sales"].count()
    total = lambda df: df.agg(F.sum("sales_amount")).first()[0]
    assert abs(total(fact) - total(silver["sales"])) < 1e-6 * abs(total(silver["sales"]))


def test_publish_skips_without_settings(spark, lake):
    report = publish_gold(spark, lake, PublishSettings(host="db", database="w", user="u"))
    assert {(r.status, r.row_count) for r in report.collect()} == {("skipped", None)}


def test_publish_twice_replaces_tables(spark, lake, tmp_path):
    # Connection settings are made up for the test; the sink writes Parquet folders.
    settings = PublishSettings(host="db", database="w", user="u", password="made-up-for-test", schema="Gold_Mixed")
    sink = FolderSink(spark, str(tmp_path), settings.schema)
    publish_gold(spark, lake, settings, sink).collect()
    report = publish_gold(spark, lake, settings, sink)
    counts = {r.table_name: r.row_count for r in report.collect()}
    assert [r.table_name for r in report.collect()][-1] == "fact_sales"
    for name, df in stored_gold(spark, lake).items():
        assert counts[name] == df.count()
        assert spark.read.parquet(sink.target(name)).count() == df.count()


def test_full_refresh_reports_every_layer(spark, sf001, tmp_path):
    report = full_refresh_run(spark, sf001, str(tmp_path / "lake"), publish=False, ingest_ts=T)
    layers = {(r.layer, r.table_name): r.row_count for r in report.collect()}
    assert layers[("bronze", "crm.cust_info")] == spark.read.parquet(f"{sf001}/crm_cust_info.parquet").count()
    assert {t for (layer, t) in layers if layer == "gold"} == set(star.GOLD_TABLES)
    assert not [k for k in layers if k[0] == "published"]


def test_full_refresh_gate_stops_before_publishing(spark, sf001, tmp_path):
    # Connection settings are made up for the test.
    settings = PublishSettings(host="db", database="w", user="u", password="made-up-for-test")
    sink = FolderSink(spark, str(tmp_path / "db"))
    with pytest.raises(QualityGateError) as err:
        full_refresh_run(spark, sf001, str(tmp_path / "lake"), gate=True, settings=settings, sink=sink,
                         today="2030-01-01")
    assert "Q1 " in str(err.value) + " "
    assert not (tmp_path / "db").exists()
    assert (tmp_path / "lake" / "gold" / "fact_sales").exists()


def test_source_tree_discovery(spark, tmp_path):
    erp = tmp_path / "source_erp"
    erp.mkdir()
    (erp / "MIXED_Name.csv").write_text("ID,Sub Cat\n1,a\n")
    (erp / "notes.txt").write_text("not a table\n")
    found = source_files(spark, str(tmp_path))
    assert [(s, t) for s, t, _ in found] == [("erp", "mixed_name")]
    assert source_files(spark, str(tmp_path), systems=["marketing"]) == []


def test_bucketed_silver_gives_the_same_fact_without_shuffling_sales(spark, sf001, lake, tmp_path, capsys):
    path = str(tmp_path / "bucketed")
    bronze_from_extracts(spark, sf001, path, T).collect()
    build_silver_layer(spark, path, order_buckets=4).collect()
    build_gold_layer(spark, path, order_buckets=4).collect()
    assert rows(stored_gold(spark, path)["fact_sales"]) == rows(stored_gold(spark, lake)["fact_sales"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        silver = stored_silver(spark, path, order_buckets=4)
        dims = {name: df for name, df in stored_gold(spark, path).items() if name != "fact_sales"}
        fact = star.sales_fact(silver["sales"], dims, silver["salesperson_sales"], silver["sales_discount"],
                               bucketed=True)
        capsys.readouterr()
        fact.explain(mode="formatted")
        text = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in text and "Bucketed: true" in text
    assert "hashpartitioning(order_num" not in text


def test_bronze_lands_only_the_extracts_present(spark, sf001, tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    for name in ("erp_px_cat_info", "marketing_discount_info"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
    report = bronze_from_extracts(spark, str(folder), str(tmp_path / "lake"), T)
    assert sorted((r.source_system, r.table_name) for r in report.collect()) == [
        ("erp", "px_cat_info"), ("marketing", "discount_info")]


def test_gate_over_a_lake_matches_the_gate_over_extracts(spark, lake, sf001):
    from starloom.plans.jobs.layers import stored_rule_tables
    from starloom.plans.quality.dq import quality_gate
    from starloom.plans.quality.rules import quality_report

    stored = rows(quality_report(stored_rule_tables(spark, lake), today="2030-01-01"))
    direct = rows(quality_gate(spark, sf001, today="2030-01-01"))
    assert stored == direct


def test_csv_sources_keep_padding_and_read_empty_fields_as_null(spark, tmp_path):
    from starloom.plans.jobs.layers import bronze_from_csv

    marketing = tmp_path / "source_marketing"
    marketing.mkdir()
    # Made-up rows for the test: padded text, the text N/A, an empty field.
    (marketing / "Salesperson.csv").write_text(
        "salesperson_id, Name ,region,quota\r\nSP1, Ann ,N/A,10\r\nSP2,Bo,,20\r\n"
    )
    lake = str(tmp_path / "lake")
    report = bronze_from_csv(spark, str(tmp_path), lake, T).collect()
    assert [(r.source_system, r.table_name, r.row_count) for r in report] == [("marketing", "salesperson", 2)]
    landed = spark.read.parquet(f"{lake}/bronze/marketing/salesperson")
    assert landed.columns == ["salesperson_id", "name", "region", "quota", "_ingest_ts", "_source_system"]
    got = sorted(tuple(r) for r in landed.select("salesperson_id", "name", "region", "quota").collect())
    assert got == [("SP1", " Ann ", "N/A", 10), ("SP2", "Bo", None, 20)]


def test_publish_settings_from_session_options(spark):
    keys = ["spark.starloom.publish.host", "spark.starloom.publish.database", "spark.starloom.publish.port",
            "spark.starloom.publish.schema"]
    # Connection settings are made up for the test.
    values = ["db.example", "warehouse", "6543", "Gold_Mixed"]
    for k, v in zip(keys, values):
        spark.conf.set(k, v)
    try:
        settings = PublishSettings.from_conf(spark)
    finally:
        for k in keys:
            spark.conf.unset(k)
    assert settings.missing() == ["user", "password"]
    assert settings.jdbc_url() == "jdbc:postgresql://db.example:6543/warehouse"
    assert settings.quoted_schema() == '"Gold_Mixed"'
