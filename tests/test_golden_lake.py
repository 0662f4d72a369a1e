"""The whole warehouse and the ten statements on the hand-made lake, with worked-out answers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import checks, reports, revenue, trade
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import RawTables
from tests.lake import write_lake


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    folder = write_lake(spark, str(tmp_path_factory.mktemp("lake")))
    return Warehouse.from_raw(RawTables(spark, folder))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_feed_state_is_inferred(wh):
    assert wh.feed_state == "SP"


def test_dimension_sizes(wh):
    assert wh.dim_calendar.count() == 2412
    assert wh.dim_municipality.count() == 3
    assert wh.dim_country.count() == 2
    assert wh.dim_product.count() == 3
    assert wh.dim_revenue_type.count() == 4
    assert wh.dim_funding_source.count() == 2


def test_product_takes_lowest_subheading_and_keeps_quotes(wh):
    pumps = wh.dim_product.where(F.col("heading_code") == "8414").first()
    assert pumps["heading_label"] == 'Bombas "de ar"; outras'
    assert pumps["section_code"] == "XVI"


def test_label_with_separator_is_kept_whole(wh):
    labels = {r["earmark_code"]: r["earmark_label"] for r in wh.dim_funding_source.collect()}
    assert labels == {"110": "Geral", "310": "Saúde - Geral"}


def test_revenue_fact_and_rejects(wh):
    fact = wh.fact_revenue
    assert fact.count() == 6
    assert fact.agg(F.sum("amount")).first()[0] == Decimal("331.00")
    rejects = {(r["ds_municipio"], r["mes_referencia"]): r["reasons"] for r in wh.revenue_rejects.collect()}
    assert rejects == {("Lugar Nenhum", 6): ["municipality"], ("Vila Nova", 13): ["calendar"]}


def test_trade_facts_keep_every_line(wh):
    imports = wh.fact_import
    assert imports.count() == 8
    assert imports.agg(F.sum("fob_value")).first()[0] == 3_000_001_450
    assert imports.where(F.col("country_key").isNull()).count() == 1
    assert imports.where(F.col("municipality_key").isNull()).count() == 1
    assert wh.fact_export.count() == 4
    assert wh.fact_export.agg(F.sum("fob_value")).first()[0] == 565


def test_audits(wh):
    assert checks.audit_revenue_nulls(wh).first()[0] == 1
    # Only the unknown country; the unknown municipality is not part of this audit.
    assert checks.audit_trade_nulls(wh).first()[0] == 1
    assert checks.audit_trade_nulls(wh, columns=["municipality_key", "country_key"]).first()[0] == 2


def test_statements(wh):
    n, s = "SAO CARLOS", "SP"
    assert rows(reports.rollup_revenue_by_year(wh, n, s)) == [(2020, 100), (2021, 200)]
    assert [(r[0], r[3]) for r in rows(reports.rollup_exports_by_section(wh, n, s, "XVI"))] == \
        [(2019, 15), (2020, 500), (2021, 30)]
    assert reports.member_lookup(wh, n).count() == 2
    assert reports.distinct_members(wh).count() == 3
    assert [(r[0], r[2]) for r in rows(reports.imports_by_section_ranked(wh, n, s))] == \
        [("XVII", 410), ("I", 70), ("XVI", 40)]
    assert rows(reports.slice_dice_imports(wh, n, s, 8805)) == [(2020, 350), (2021, 60)]
    assert rows(reports.slice_dice_imports(wh, n, s, 101)) == [(2022, 70)]
    assert rows(reports.slice_dice_imports(wh, n, s)) == [(2020, 350), (2021, 60)]  # its top import is 8805
    assert rows(reports.slice_dice_imports(wh, "NOWHERE", s)) == []
    origin = {r[0]: r[2] for r in rows(reports.revenue_by_origin(wh, n, s, 2021))}
    assert origin == {"111": Decimal("200.50"), "112": Decimal("-0.25")}
    assert rows(reports.drill_across_trade_balance(wh, n, s)) == [(2020, 500, 350, 150), (2021, 50, 100, -50)]


def test_full_outer_drill_across_counts_missing_flow_as_zero(wh):
    got = rows(reports.drill_across_trade_balance(wh, "SAO CARLOS", "SP", full=True))
    assert got == [(2019, 15, 0, 15), (2020, 500, 350, 150), (2021, 50, 100, -50), (2022, 0, 70, -70)]


def test_rollup_subtotals_add_up(wh):
    out = rows(reports.rollup_subtotals(wh, "SAO CARLOS", "SP"))
    by_level = {lvl: [r for r in out if r[0] == lvl] for lvl in (0, 1, 2)}
    assert [r[4] for r in by_level[2]] == [565]
    for _, year, _, _, value in by_level[1]:
        assert value == sum(r[4] for r in by_level[0] if r[1] == year)
    assert sum(r[4] for r in by_level[1]) == 565


def test_rollups_without_rows_have_an_empty_grand_total(wh):
    assert rows(reports.rollup_subtotals(wh, "VILA NOVA", "SP")) == [(2, None, None, None, None)]
    assert rows(revenue.revenue_rollup_type_hierarchy(wh, year=1950)) == [("total", None, None, None, None, None)]
    assert [tuple(r)[-1] for r in trade.trade_rollup_region_state(wh, year=1950).collect()] == [None]


def test_pivot_matches_origin_totals(wh):
    wide = reports.pivot_wide(wh, "SAO CARLOS", "SP", 2021).collect()
    totals = {r["origin_code"]: sum((r[f"m{m:02d}"] or 0) for m in range(1, 13)) for r in wide}
    assert totals == {"111": Decimal("200.50"), "112": Decimal("-0.25")}


def test_top_imported_products_ranks(wh):
    got = rows(reports.top_imported_products(wh, "SAO CARLOS", "SP", k=2))
    assert [(r[0], r[1], r[3]) for r in got] == [(1, "8805", 410), (2, "0101", 70)]


def test_conservation(wh):
    got = {r["fact"]: r for r in checks.fact_conservation(wh).collect()}
    rev = got["fact_revenue"]
    assert (rev["input_rows"], rev["loaded_rows"], rev["rejected_rows"]) == (8, 6, 2)
    assert rev["input_total"] == rev["loaded_total"] + rev["rejected_total"] == Decimal("343.00")
    assert got["fact_import"]["loaded_total"] == Decimal("3000001450.00")


def test_key_uniqueness_reports_namesakes_and_relabels(wh):
    found = sorted(rows(checks.dimension_key_uniqueness(wh)))
    assert found == [("dim_municipality", "municipality_display_name", "São Carlos", 2),
                     ("dim_revenue_type", "item_code,subitem_code", "11220|112201", 2)]
    assert checks.surrogate_key_uniqueness(wh).count() == 0
    # The keys the fact loads join on are unique.
    assert checks.dimension_key_uniqueness(wh, lookup_keys_only=True).count() == 0
