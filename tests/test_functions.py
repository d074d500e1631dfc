import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    as_flag,
    as_int,
    backfill_amount,
    code,
    compact_date,
    initial,
    iso_date,
    key_prefix,
    prefer,
    proper_name,
    squeezed,
    trailing_int,
    trimmed,
)
from starloom.operators import normalize_columns


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_proper_name_title_cases_words_between_spaces(spark):
    got = one_column(spark, [" o'neil mary-ann ", "ßabc", "ẞabc", "ÉCOLE élan", "a  b", "", None], "string", proper_name)
    assert got == ["O'neil Mary-ann", "Ssabc", "ẞabc", "École Élan", "A  B", "", None]


def test_trim_removes_spaces_only(spark):
    assert one_column(spark, ["  a b ", "\ta\t", "   ", None], "string", trimmed) == ["a b", "\ta\t", "", None]


def test_code_upper_cases_without_decoding(spark):
    assert one_column(spark, [" m ", "f ", " ", None], "string", code) == ["M", "F", "", None]


def test_squeezed_removes_inner_spaces(spark):
    assert one_column(spark, [" P X ", "R ", None], "string", squeezed) == ["PX", "R", None]


def test_trailing_int(spark):
    got = one_column(spark, ["AB00042", "none", "AB99999999999", None, "EXTCU0000000042", "CU0000000042X"],
                     "string", trailing_int)
    assert got == [42, None, None, None, 42, None]


def test_key_prefix_trims_first(spark):
    assert one_column(spark, [" AB-CD-1", "TL-DR-K2040", "AB", None], "string", key_prefix) == [
        "AB_CD", "TL_DR", "AB", None]


def test_initial(spark):
    assert one_column(spark, ["Female", "", None], "string", initial) == ["F", "", None]


def test_compact_date(spark):
    got = one_column(spark, [20240229, 20230230, 2023011, 0, 32154, 20510101, None], "int", compact_date)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, dt.date(2051, 1, 1), None]


def test_compact_date_reads_doubles_and_digit_text(spark):
    assert one_column(spark, [20240101.0], "double", compact_date) == [dt.date(2024, 1, 1)]
    assert one_column(spark, ["20240101", "2024-01-01"], "string", compact_date) == [dt.date(2024, 1, 1), None]


def test_iso_date_accepts_dates_with_optional_time(spark):
    # Junk and impossible dates are made up for the test.
    values = ["2020-06-15", " 2020-06-15 ", "2020-06-15 08:22:00", "2021-02-30", "unknown", "31/12/2020", "",
              "2020", "2020-06-15 xyz", "2020-6-5", None]
    got = one_column(spark, values, "string", iso_date)
    d = dt.date(2020, 6, 15)
    assert got == [d, d, d, None, None, None, None, None, None, None, None]


def test_iso_date_passes_typed_dates(spark):
    assert one_column(spark, [dt.date(1995, 7, 1), None], "date", iso_date) == [dt.date(1995, 7, 1), None]


def test_as_flag(spark):
    values = ["true", " yes ", "N", "0", "1", "TRUE", "on", "t", "f", "no", "Y", None]
    assert one_column(spark, values, "string", as_flag) == [
        True, True, False, False, True, True, None, True, False, False, True, None]


def test_as_int_is_lenient(spark):
    assert one_column(spark, [3000000000, 12, None], "bigint", as_int) == [None, 12, None]


def test_backfill_amount_only_fills_nulls_without_overflow(spark):
    df = spark.createDataFrame(
        [(None, 2, 5), (7, 2, 5), (None, 2, None), (None, 2, 2147483647)], "amount int, qty int, price int"
    )
    got = [r[0] for r in df.select(backfill_amount("amount", "qty", "price")).collect()]
    assert got == [10.0, 7.0, None, 4294967294.0]


def test_prefer_keeps_empty_text(spark):
    df = spark.createDataFrame([("M", "female"), (None, "female"), ("", "female")], "crm string, erp string")
    got = [r[0] for r in df.select(prefer("crm", initial(proper_name("erp")))).collect()]
    assert got == ["M", "F", ""]


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` ID ` int, `Sub Cat` int")
    assert normalize_columns(df).columns == ["id", "sub cat"]


def test_unparsed_sales_dates_on_odd_values(spark):
    from starloom.plans.reports.sales import unparsed_sales_dates

    # Made-up yyyyMMdd values: missing, zero, an impossible day, too short, out of range, fine.
    values = [None, 0, 20230230, 2019032, 20510101, 18991231, 20240101]
    df = spark.createDataFrame([(v, 20240101, None) for v in values],
                               "sls_order_dt int, sls_ship_dt int, sls_due_dt int")
    got = {r.column_name: (r.rows, r.null_values, r.unreadable, r.out_of_range)
           for r in unparsed_sales_dates(df).collect()}
    assert got == {
        "sls_order_dt": (7, 1, 3, 2),
        "sls_ship_dt": (7, 0, 0, 0),
        "sls_due_dt": (7, 7, 0, 0),
    }


def test_stamp_appends_audit_columns(spark):
    import datetime

    from starloom.operators import stamp

    at = datetime.datetime(2026, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([(1,), (2,)], "id int")
    fixed = stamp(df, "crm", at)
    assert fixed.columns == ["id", "_ingest_ts", "_source_system"]
    assert {tuple(r) for r in fixed.select("_ingest_ts", "_source_system").collect()} == {(at, "crm")}
    assert stamp(df, "erp").where(F.col("_ingest_ts").isNull()).count() == 0
