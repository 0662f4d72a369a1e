"""Column functions on small literal inputs, odd values included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    amount_is_readable,
    calendar_key,
    code_denotes_number,
    hash_key,
    pad_code,
    parse_decimal_comma,
    split_code_label,
    whole_units,
)
from starmart.plans.dimensions import dim_calendar


def test_split_code_label(spark):
    df = spark.createDataFrame([("1 - a",), ("1 - a - b",), ("x",), ("1-a",), (None,), ("",)], "s string")
    code, label = split_code_label("s")
    got = [tuple(r) for r in df.select(code, label).collect()]
    assert got == [("1", "a"), ("1", "a - b"), ("x", None), ("1-a", None), (None, None), ("", None)]


def test_parse_decimal_comma(spark):
    cases = {"12,50": Decimal("12.50"), "-3,1": Decimal("-3.10"), "1.234,56": Decimal("1234.56"),
             "12.5": Decimal("12.50"), "abc": None, "0,0,0": None, "12,5O": None, "-": None, "": None,
             "n/d": None, "+7": Decimal("7.00"), "1.234": None, "1234567890123456789,00": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", parse_decimal_comma("s").alias("v")).collect()}
    assert got == cases
    readable = {r["s"]: r["ok"] for r in df.select("s", amount_is_readable("s").alias("ok")).collect()}
    assert readable == {k: v is not None for k, v in cases.items()}


def test_whole_units_truncates_toward_zero(spark):
    df = spark.createDataFrame([(Decimal("7.90"),), (Decimal("-7.90"),), (Decimal("3000000000.50"),)],
                               "v decimal(20,2)")
    assert [r[0] for r in df.select(whole_units("v")).collect()] == [7, -7, 3000000000]


def test_pad_code_pads_only_short_digit_codes(spark):
    df = spark.createDataFrame([("101",), ("0101",), ("12345",), ("A1",), (None,), ("",)], "c string")
    got = [r[0] for r in df.select(pad_code("c", 4)).collect()]
    assert got == ["0101", "0101", "12345", "A1", None, ""]


def test_code_denotes_number(spark):
    df = spark.createDataFrame([("0101",), ("101",), ("8805",), ("x101",), (None,)], "c string")
    got = [r[0] for r in df.select(code_denotes_number("c", 101)).collect()]
    assert got == [True, True, False, False, None]


def test_hash_key_separates_nulls_and_positions(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None), ("", "a"), ("a", ""), (None, None), ("a", "a")],
                               "x string, y string")
    keys = [r[0] for r in df.select(hash_key(["x", "y"])).collect()]
    assert len(set(keys)) == len(keys)
    # The same natural key gives the same key, whatever else is in the table.
    again = spark.createDataFrame([("a", "a")], "x string, y string").select(hash_key(["x", "y"])).first()[0]
    assert again == keys[-1]


def test_calendar_key_and_labels(spark):
    cal = dim_calendar(spark)
    assert cal.count() == 2412
    april = cal.where((F.col("year") == 2021) & (F.col("month") == 4)).first()
    assert april["calendar_key"] == 202104
    assert (april["half_year"], april["bimester"], april["quarter"], april["month_name"]) == \
        ("1 semestre", "2 bimestre", "1 trimestre ", "Abril")
    assert cal.where(F.col("month") == 3).first()["month_name"] == "Marco"
    df = spark.createDataFrame([(2021, 4), (2021, 13), (2021, None), (1899, 1), (2100, 12)], "y int, m int")
    got = [r[0] for r in df.select(calendar_key("y", "m")).collect()]
    assert got == [202104, None, None, None, 210012]


def test_funding_key_is_a_function_of_the_four_values(spark):
    from starmart.plans.dimensions import dim_funding_source, funding_source_key_of

    # Made-up funding texts: a label holding the separator, a bare code, an empty label and NULLs.
    lines = spark.createDataFrame(
        [("01 - A", "110 - B - C"), ("01", None), (None, "01"), ("01 - ", "x"), ("01 - A", "110 - B - C")],
        "ds_fonte_recurso string, ds_cd_aplicacao_fixo string")
    dim = dim_funding_source(lines)
    assert dim.count() == 4
    again = dim.select("funding_source_key",
                       funding_source_key_of("fund_code", "fund_label", "earmark_code", "earmark_label").alias("k"))
    assert all(r[0] == r[1] for r in again.collect())
    assert dim.select("funding_source_key").distinct().count() == 4


def test_duplicate_groups_are_exact(spark):
    from starmart.operators.quality import duplicate_groups

    rows = [("a", 1), ("a", 1), ("a", 1), (None, 1), (None, 1), ("b", None), ("a", 2), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y int")
    got = sorted((tuple(r) for r in duplicate_groups(df).collect()), key=str)
    assert got == sorted([("a", 1, 3), (None, 1, 2), (None, None, 2)], key=str)


def test_duplicate_groups_shuffle_no_table_for_a_join(spark):
    from starmart.operators.quality import duplicate_groups

    df = spark.range(1000).selectExpr("id % 990 AS x", "IF(id % 990 = 3, NULL, 'a') AS y")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if nothing were small
    try:
        found = duplicate_groups(df)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in found.select("x", "copies").collect()) == [(k, 2) for k in range(10)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
