"""Storing builds: completeness marker, resume after a stop, failure on repeated lookup keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import warehouse
from starmart.plans.facts import FACT_TRADE_SCHEMA, build_trade_fact
from starmart.plans.warehouse import (
    DimensionKeyError,
    Warehouse,
    build_warehouse,
    latest_complete_build,
    stored_row_counts,
    stored_table_paths,
)
from starmart.sources.tables import RawTables
from tests import lake


class Stop(RuntimeError):
    pass


def _counts(spark, folder):
    return {r["table_name"]: r["row_count"] for r in stored_row_counts(spark, folder).collect()}


EXPECTED = {"dim_calendar": 2412, "dim_municipality": 3, "dim_country": 2, "dim_product": 3, "dim_revenue_type": 4,
            "dim_funding_source": 2, "fact_revenue": 6, "fact_import": 8, "fact_export": 4}


def test_build_stores_nine_tables_and_marks_complete(spark, scratch):
    raw = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))
    folder = build_warehouse(raw, f"{scratch}/wh")
    assert latest_complete_build(spark, f"{scratch}/wh") == folder
    assert _counts(spark, folder) == EXPECTED
    stored = Warehouse.load(spark, folder).fact_import
    assert "year" in stored.columns
    # Facts are partitioned by year: a year filter prunes partitions.
    plan = stored.where(F.col("year") == 2021)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_stopped_build_is_never_complete_and_resumes(spark, scratch):
    raw = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))
    root = f"{scratch}/wh"
    seen = []

    def stop_after_seven(name):
        seen.append(name)
        if len(seen) == 7:
            raise Stop(name)

    with pytest.raises(Stop):
        build_warehouse(raw, root, on_table_stored=stop_after_seven)
    assert latest_complete_build(spark, root) is None
    resumed = []
    folder = build_warehouse(raw, root, on_table_stored=resumed.append)
    assert resumed == ["fact_import", "fact_export"]
    assert latest_complete_build(spark, root) == folder
    assert _counts(spark, folder) == EXPECTED
    # Every fact key refers to a dimension row of the same folder.
    wh = Warehouse.load(spark, folder, feed_state="SP")
    for fact, dim, key in [("fact_import", "dim_product", "product_key"), ("fact_import", "dim_country", "country_key"),
                           ("fact_revenue", "dim_revenue_type", "revenue_type_key"),
                           ("fact_revenue", "dim_funding_source", "funding_source_key"),
                           ("fact_revenue", "dim_municipality", "municipality_key")]:
        orphans = wh.table(fact).where(F.col(key).isNotNull()).join(wh.table(dim), key, "left_anti")
        assert orphans.count() == 0, (fact, key)


def test_two_builds_at_once_have_a_folder_each(spark, scratch):
    raw, root, others = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw")), f"{scratch}/wh", []

    def start_another(name):
        if name == "dim_country":
            others.append(build_warehouse(raw, root))

    folder = build_warehouse(raw, root, on_table_stored=start_another)
    assert len(others) == 1 and folder != others[0]
    assert _counts(spark, folder) == _counts(spark, others[0]) == EXPECTED


def test_build_of_a_lost_driver_is_continued_once_released(spark, scratch, monkeypatch):
    raw, root = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw")), f"{scratch}/wh"

    def stop(name):
        if name == "dim_product":
            raise Stop(name)

    with monkeypatch.context() as lost:  # a lost driver can't let go of its folder
        lost.setattr(warehouse, "release_build", lambda *_: None)
        with pytest.raises(Stop):
            build_warehouse(raw, root, on_table_stored=stop)
    left = warehouse.list_builds(spark, root).first()["build"]
    assert build_warehouse(raw, root) != left
    warehouse.release_build(spark, left)
    assert build_warehouse(raw, root) == left and _counts(spark, left) == EXPECTED


def test_revenue_lines_are_read_once_for_dimensions_and_once_for_facts(spark, scratch):
    class Counting(RawTables):
        uses = 0

        @property
        def revenue_lines(self):
            self.uses += 1
            return self.read("revenue_lines")

    raw = Counting(spark, lake.write_lake(spark, f"{scratch}/raw"))
    built = Warehouse.load(spark, build_warehouse(raw, f"{scratch}/wh", feed_state="SP"))
    assert raw.uses == 2
    for name in ("dim_revenue_type", "dim_funding_source", "fact_revenue", warehouse.REJECTS):
        assert built.table(name).count() == {**EXPECTED, warehouse.REJECTS: 2}[name]


def test_repeated_lookup_key_fails_before_facts(spark, scratch):
    frames = lake.frames(spark)
    frames["countries"] = frames["countries"].union(
        spark.createDataFrame([("013", "CCC", "País C", "Country C")], lake.SCHEMAS["countries"]))
    folder = f"{scratch}/raw"
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(DimensionKeyError, match="dim_country.*013"):
        build_warehouse(RawTables(spark, folder), f"{scratch}/wh")
    assert latest_complete_build(spark, f"{scratch}/wh") is None


def test_balanced_years_write_few_files(spark, scratch):
    import os

    raw = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))
    folder = build_warehouse(raw, f"{scratch}/wh", balance_years=True)
    assert _counts(spark, folder) == EXPECTED
    fact_path = stored_table_paths(spark, folder)["fact_import"][0].removeprefix("file:")
    for year_dir in os.listdir(fact_path):
        if year_dir.startswith("year="):
            files = [f for f in os.listdir(f"{fact_path}/{year_dir}") if f.endswith(".parquet")]
            assert len(files) == 1, year_dir


def test_stopped_build_of_other_inputs_is_not_resumed(spark, scratch):
    folder, root = lake.write_lake(spark, f"{scratch}/raw"), f"{scratch}/wh"

    def stop(name):
        if name == "dim_funding_source":
            raise Stop(name)

    with pytest.raises(Stop):
        build_warehouse(RawTables(spark, folder), root, on_table_stored=stop)
    # The feed grows by a revenue type that the stored dimension lacks.
    more = lake.frames(spark)["revenue_lines"].limit(1).withColumn("ds_subalinea", F.lit("999999 - New"))
    more.write.mode("append").parquet(f"{folder}/revenue_lines.parquet")
    built = Warehouse.load(spark, build_warehouse(RawTables(spark, folder), root))
    assert built.fact_revenue.join(built.dim_revenue_type, "revenue_type_key", "left_anti").count() == 0


def test_build_recovers_after_a_repeated_key_is_corrected(spark, scratch):
    folder, root = lake.write_lake(spark, f"{scratch}/raw"), f"{scratch}/wh"
    countries = lake.frames(spark)["countries"]
    countries.union(countries).write.mode("overwrite").parquet(f"{folder}/countries.parquet")
    with pytest.raises(DimensionKeyError):
        build_warehouse(RawTables(spark, folder), root)
    countries.write.mode("overwrite").parquet(f"{folder}/countries.parquet")
    assert latest_complete_build(spark, root) is None
    assert build_warehouse(RawTables(spark, folder), root) == latest_complete_build(spark, root)


def test_warehouse_without_exports_can_be_queried(spark, scratch):
    folder = lake.write_lake(spark, f"{scratch}/raw")
    lake.frames(spark)["trade_exports"].limit(0).write.mode("overwrite").parquet(f"{folder}/trade_exports.parquet")
    built = Warehouse.load(spark, build_warehouse(RawTables(spark, folder), f"{scratch}/wh"))
    assert built.fact_export.count() == 0 and built.fact_import.count() > 0


def test_clean_feeds_give_an_empty_quarantine_and_an_emptied_year(spark, scratch):
    folder = lake.write_lake(spark, f"{scratch}/raw")
    for flow in ("trade_imports", "trade_exports"):
        lake.frames(spark)[flow].limit(0).write.mode("overwrite").parquet(f"{folder}/{flow}.parquet")
    assert jobs.trade_lines_validate(spark, folder).count() == 0
    full = lake.frames(spark)["trade_imports"]
    wh, path = jobs.open_warehouse(spark, folder), f"{scratch}/fact"
    rows = build_trade_fact(full, wh.dim_product, wh.dim_country, wh.dim_municipality)
    rows.write.partitionBy("year").parquet(path)
    year = rows.where("year is not null").first()["year"]
    jobs.reload_trade_year(spark, path, wh, full.limit(0), year)
    left = spark.read.schema(FACT_TRADE_SCHEMA).parquet(path)
    assert left.count() == rows.where(~F.col("year").eqNullSafe(F.lit(year))).count()
