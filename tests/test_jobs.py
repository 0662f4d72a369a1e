"""Jobs that SQL has no place for, on the hand-made lake, with worked-out answers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from tests import lake

PLACE = {"municipality": "SAO CARLOS", "state": "SP"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return lake.write_lake(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def keys(spark, folder):
    """Surrogate keys of the municipality, of goods headings and of countries, by code."""
    wh = jobs.open_warehouse(spark, folder)
    return {r[0]: r[1] for name, code, key in (("dim_municipality", "municipality_code", "municipality_key"),
                                               ("dim_product", "heading_code", "product_key"),
                                               ("dim_country", "country_code", "country_key"))
            for r in wh.table(name).select(code, key).collect()}


def trade_rows(keys, lines):
    """Fact rows of made-up trade lines (year, month, heading, country, municipality, weight, value)."""
    return sorted(((keys[heading], keys.get(country), year * 100 + month, keys.get(place), kg, value, year)
                   for year, month, heading, country, place, kg, value in lines), key=str)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_filters_of_stored_facts(spark, folder, keys):
    home = "1000001"
    assert rows(jobs.filter_slice_job(spark, folder, **PLACE).select(*jobs.fact_plans.FACT_TRADE_COLUMNS)) == trade_rows(keys, [
        (2019, 1, "8414", "249", home, 4, 15), (2020, 1, "8414", "249", home, 8, 500), (2021, 2, "8414", "013", home, 6, 30),
        (2021, 2, "0101", "013", home, 6, 20)])
    dice = jobs.filter_dice_job(spark, folder, **PLACE, sections=["XVI", "I"], years=[2021, 2022])
    assert rows(dice.select(*jobs.fact_plans.FACT_TRADE_COLUMNS)) == trade_rows(keys, [
        (2021, 1, "8414", "013", home, 5, 40), (2022, 1, "0101", "249", home, 2, 70)])
    assert rows(jobs.filter_any_null_job(spark, folder)) == trade_rows(keys, [
        (2021, 3, "8805", "999", home, 1, 60), (2021, 5, "0101", "249", "7777777", 3, 30)])
    assert jobs.drop_null_keys_job(spark, folder).count() == 4


def test_keys_lost_by_exports_drop_their_lines(spark, folder, scratch):
    other = lake.write_lake(spark, f"{scratch}/lake")
    odd = lake.frames(spark)["trade_exports"].limit(2).withColumn("co_mes", F.lit(13))
    odd.write.mode("append").parquet(f"{other}/trade_exports.parquet")
    assert jobs.count_rows_job(spark, other).where("table_name = 'trade_exports'").first()["rows"] == 6
    assert rows(jobs.drop_null_keys_job(spark, other)) == rows(jobs.drop_null_keys_job(spark, folder))


def test_slice_by_surrogate_key(spark, folder, keys):
    wanted = trade_rows(keys, [(2020, 1, "8805", "249", "1000001", 10, 100), (2020, 2, "8805", "013", "1000001", 20, 250),
                               (2021, 3, "8805", "999", "1000001", 1, 60)])
    assert rows(jobs.slice_by_surrogate_key(spark, folder, **PLACE)) == wanted  # its heading with the most lines
    assert rows(jobs.slice_by_surrogate_key(spark, folder, keys["8805"], keys["1000001"])) == wanted
    assert rows(jobs.slice_by_surrogate_key(spark, folder, keys["0101"], keys["1000002"])) == []


def test_sql_over_views(spark, folder):
    assert rows(jobs.sql_over_views(spark, folder)) == [
        ("SUDESTE", "01", 20, Decimal("3.54")), ("SUDESTE", "84", 545, Decimal("96.46"))]  # 2019 to 2021, by default
    found = jobs.sql_over_views(spark, folder, "SELECT count(*) FROM fact_revenue WHERE amount > :least", {"least": 50})
    assert rows(found) == [(2,)]


def test_saved_results(spark, folder, scratch):
    balance = [(2020, 500, 350, 150), (2021, 50, 100, -50)]
    found = jobs.result_export_parquet(spark, folder, **PLACE, path=f"{scratch}/balance")
    assert [tuple(r) for r in found.collect()] == balance == rows(spark.read.parquet(f"{scratch}/balance"))
    assert [tuple(r) for r in jobs.result_export_csv(spark, folder, **PLACE).collect()] == balance


def test_report_suite_counts_the_rows_of_each_statement(spark, folder):
    assert {r[0]: r[1] for r in jobs.report_suite_export(spark, folder, **PLACE).collect()} == {
        "audit_revenue_nulls": 1, "audit_trade_nulls": 1, "rollup_revenue_by_year": 2, "rollup_exports_by_section": 3,
        "member_lookup": 2, "distinct_members": 3, "imports_by_section_ranked": 3, "slice_dice_imports": 2,
        "revenue_by_origin": 2, "drill_across_trade_balance": 2}


def test_revenue_by_funding_source_year(spark, folder):
    assert rows(jobs.revenue_by_funding_source_year(spark, folder)) == [
        ("01", "Tesouro", "110", "Geral", 2020, Decimal("100.75"), 1),
        ("01", "Tesouro", "110", "Geral", 2021, Decimal("230.50"), 4),
        ("01", "Tesouro", "310", "Saúde - Geral", 2021, Decimal("-0.25"), 1)]
