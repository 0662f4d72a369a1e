"""Changes to a stored warehouse, builds from CSV files, and reports over a stored build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.checks import fact_key_references
from starmart.plans.upkeep import recover_revenue_rejects, refresh_warehouse
from starmart.plans.warehouse import REJECTS, Warehouse, build_warehouse, stored_row_counts
from starmart.sources.csv import write_lake_csv
from starmart.sources.csv_tables import CSV_COLUMNS, CsvTables
from starmart.sources.tables import RawTables
from tests import lake


def _counts(spark, folder):
    return {r["table_name"]: r["row_count"] for r in stored_row_counts(spark, folder).collect()}


@pytest.fixture()
def raw(spark, scratch):
    return RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))


def test_refresh_adds_new_lines_and_members_once(spark, scratch, raw):
    folder = build_warehouse(raw, f"{scratch}/wh", feed_state="SP")
    before = _counts(spark, folder)
    later = RawTables(spark, lake.write_lake(spark, f"{scratch}/later"))
    lines = lake.frames(spark)["revenue_lines"].where("ds_municipio = 'São Carlos'")
    # A made-up code that the stored revenue types lack.
    lines.withColumn("ds_subalinea", F.lit("999999 - Nova")).write.mode("overwrite").parquet(f"{scratch}/later/revenue_lines.parquet")
    added = {r["table_name"]: r["rows_added"] for r in refresh_warehouse(folder, later, "second").collect()}
    assert {k: v for k, v in added.items() if v} == {"dim_revenue_type": 2, "fact_revenue": 3, "fact_import": 8, "fact_export": 4}
    assert refresh_warehouse(folder, later, "second").where("rows_added <> 0").isEmpty()
    after = _counts(spark, folder)
    assert after == {name: before[name] + added[name] for name in before}
    wh = Warehouse.load(spark, folder)
    assert {name: wh.table(name).count() for name in after} == after
    assert fact_key_references(wh).where("dangling_keys > 0").isEmpty()


def test_rejected_names_that_differ_in_form_are_recovered_once(spark, scratch, raw):
    line = lake.frames(spark)["revenue_lines"].limit(1)
    # The same name decomposed, in upper case and with outer spaces; and one that no municipality has.
    for name in (" SÃO CARLOS ", "São Carlo"):
        line.withColumn("ds_municipio", F.lit(name)).write.mode("append").parquet(f"{raw.folder}/revenue_lines.parquet")
    folder = build_warehouse(RawTables(spark, raw.folder), f"{scratch}/wh", feed_state="SP")
    facts, rejects = _counts(spark, folder)["fact_revenue"], Warehouse.load(spark, folder).table(REJECTS).count()
    found = [tuple(r) for r in recover_revenue_rejects(spark, folder).collect()]
    assert [(code, name, lines, str(amount)) for code, name, lines, amount in found] == [("1000001", "SAO CARLOS", 1, "100.75")]
    assert recover_revenue_rejects(spark, folder).count() == 0
    assert _counts(spark, folder)["fact_revenue"] == facts + 1
    assert Warehouse.load(spark, folder).table(REJECTS).count() == rejects - 1


def test_csv_files_build_the_same_warehouse(spark, scratch, raw):
    for name, columns in CSV_COLUMNS.items():
        write_lake_csv(raw.read(name).select(*columns), f"{scratch}/csv/{name}")
    built = Warehouse.load(spark, build_warehouse(CsvTables(spark, f"{scratch}/csv"), f"{scratch}/from_csv", feed_state="SP"))
    expected = Warehouse.load(spark, build_warehouse(raw, f"{scratch}/wh", feed_state="SP"))
    for name in ("dim_product", "dim_municipality", "fact_revenue", "fact_import", "fact_export"):
        assert sorted(map(str, built.table(name).collect())) == sorted(map(str, expected.table(name).collect())), name


def test_reports_read_a_stored_build(spark, scratch, raw):
    folder = build_warehouse(raw, f"{scratch}/wh", feed_state="SP")
    place = {"municipality": "SAO CARLOS", "state": "SP"}
    for job, options in ((jobs.drill_across_trade_balance, place), (jobs.rollup_revenue_by_year, place),
                         (jobs.revenue_reporting_gaps, {}), (jobs.export_specialization, {})):
        stored, lazy = (sorted(map(str, job(spark, source, **options).collect())) for source in (folder, raw.folder))
        assert stored == lazy and stored, job
    unused = {(r["fact"], r["key_column"]): r["unused_members"] for r in jobs.stored_warehouse_key_check(spark, folder).collect()}
    assert len(unused) == 12 and unused["fact_import", "country_key"] == 0 and unused["fact_export", "product_key"] == 1


def test_lookups_match_null_with_null_and_count_every_line(spark, raw):
    subitems = {r["code"]: (r["subitem_key"], r["lines"]) for r in jobs.lookup_null_safe_job(spark, raw.folder).collect()}
    assert subitems[None][0] is not None and subitems[None][1] == 1
    types = jobs.lookup_null_safe_composite_job(spark, raw.folder).collect()
    assert all(r["same_key"] for r in types)
    assert sum(r["lines"] for r in types) == sum(n for _, n in subitems.values()) + 1  # one code has two labels
