"""Physical plans stay JVM-side, avoid cartesian products and push work down."""

from starloom.plans.gold import star
from starloom.plans.quality import dq
from starloom.plans.reports import sales as reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def formatted(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_fact_plan_has_no_python_or_pair_nodes(spark, sf001, capsys):
    text = formatted(star.fact_sales(spark, sf001), capsys)
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in text]


def test_date_report_reads_only_its_columns(spark, sf001, capsys):
    text = formatted(reports.sales_unparsed_dates(spark, sf001), capsys)
    assert "ReadSchema: struct<sls_order_dt:int,sls_ship_dt:int,sls_due_dt:int>" in text


def test_quality_gate_plan_is_python_free(spark, sf001, capsys):
    text = formatted(dq.quality_gate(spark, sf001), capsys)
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in text]


def test_revenue_by_month_category_scans_sales_once(spark, sf001, capsys):
    text = formatted(reports.revenue_by_month_category(spark, sf001), capsys)
    assert text.count("crm_sales_details.parquet]") == 1
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in text]
