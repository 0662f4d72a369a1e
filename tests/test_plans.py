"""Plan shapes that matter at scale, read from the physical plans."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import reports, revenue, trade
from starmart.plans.warehouse import Warehouse, build_warehouse
from starmart.sources.tables import RawTables
from starmart.workspace import fresh_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, sample_dir):
    return jobs.open_warehouse(spark, sample_dir)


@pytest.mark.parametrize("fact", ["fact_revenue", "fact_import", "fact_export"])
def test_fact_loads_never_shuffle_lines(wh, fact):
    plan = _plan(wh.table(fact))
    assert "BroadcastHashJoin" in plan
    # The only shuffles are inside the small dimension builds, below a broadcast.
    line_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in line_side
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan


def test_reports_read_only_needed_columns(wh):
    name, state = jobs._place(wh, None, None)
    plan = _plan(reports.rollup_revenue_by_year(wh, name, state))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ano_exercicio" in line][0]
    assert "ds_orgao" not in scan and "ds_categoria" not in scan


def test_top_k_per_group_limits_before_the_shuffle(wh):
    plan = _plan(trade.top_products_per_municipality(wh, k=5))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    return Warehouse.load(spark, build_warehouse(RawTables(spark, sample_dir), fresh_folder(spark, "plan_test")))


def test_surrogate_key_slice_is_pushed_to_a_stored_fact(stored):
    plan = _plan(reports.slice_by_surrogate_key(stored, 1, 2))
    assert "PushedFilters: [IsNotNull(product_key), IsNotNull(municipality_key), EqualTo(product_key,1)" in plan


MUNICIPALITY_REPORTS = [
    reports.rollup_revenue_by_year, reports.rollup_exports_by_section, reports.imports_by_section_ranked,
    reports.slice_dice_imports, reports.revenue_by_origin, reports.drill_across_trade_balance, reports.rollup_subtotals,
    reports.pivot_wide, reports.dice_member_list, reports.top_imported_products, revenue.revenue_by_period_labels,
]


@pytest.mark.parametrize("report", MUNICIPALITY_REPORTS, ids=lambda x: x.__name__)
def test_municipality_is_pushed_to_stored_facts(spark, wh, stored, report):
    place = jobs._place(wh, None, None)
    found = report(stored, *place)
    explained = found._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    facts = [x for x in explained.splitlines() if "PushedFilters" in x and "IsNotNull(municipality_key)" in x]
    assert facts and all("GreaterThanOrEqual(municipality_key," in x and "LessThanOrEqual(municipality_key," in x for x in facts)
    assert sorted(map(str, found.collect())) == sorted(map(str, report(wh, *place).collect()))


def test_revenue_lines_are_not_shuffled_by_type(spark, wh):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(revenue.revenue_rollup_type_hierarchy(wh))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for line, below in zip(plan.splitlines(), plan.splitlines()[1:]):
        if "Exchange hashpartitioning(revenue_type_key" in line:
            assert "HashAggregate" in below  # only sums per type travel


def test_derived_defaults_follow_rewritten_tables(spark, scratch):
    from tests.lake import REVENUE, SCHEMAS, write_lake

    folder = write_lake(spark, f"{scratch}/lake")
    first = Warehouse.from_raw(RawTables(spark, folder)).feed_profile
    assert first["municipality_name"] == "VILA NOVA"
    assert Warehouse.from_raw(RawTables(spark, folder)).feed_profile == first

    # Rewrite the revenue lines so that another municipality of the same state has the most lines.
    moved = [(2021, 3, "São Carlos", *row[3:]) for row in REVENUE] * 2
    (spark.createDataFrame(REVENUE + moved, SCHEMAS["revenue_lines"]).coalesce(1)
     .write.mode("overwrite").parquet(f"{folder}/revenue_lines.parquet"))
    again = Warehouse.from_raw(RawTables(spark, folder)).feed_profile
    assert again["feed_state"] == first["feed_state"]
    assert again["municipality_name"] == "SAO CARLOS"
