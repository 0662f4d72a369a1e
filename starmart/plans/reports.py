"""OLAP reports about one municipality: roll-ups, slices, dices, pivots, drill-across.

Every report takes a `Warehouse` and plain parameters.  A municipality is
given by name and state; its rows are those whose key the matching dimension
rows (a handful) have.  A stored fact is sorted by that key within each year,
and only the parts of its files that can hold such keys are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import money, whole_units
from starmart.functions.calendar import calendar_month
from starmart.functions.codes import code_denotes_number
from starmart.operators.aggregates import drill_across, pivot_sum, rollup_levels, top_k
from starmart.operators.filters import drop_null_keys
from starmart.plans.warehouse import Warehouse


def municipality_rows(wh: Warehouse, name: str, state: str) -> DataFrame:
    """Dimension rows of the municipality named `name` in `state` (exact text)."""
    return wh.dim_municipality.where((F.col("municipality_name") == F.lit(name))
                                     & (F.col("state_code") == F.lit(state)))


def for_municipality(wh: Warehouse, fact: DataFrame, name: str, state: str) -> DataFrame:
    """Fact rows of one municipality: those that match its dimension rows.

    The scan of a stored fact gets the smallest and largest matching key as
    filters, once the dimension has told them.
    """
    members = municipality_rows(wh, name, state).select("municipality_key")
    if wh.stored:
        least = members.agg(F.min("municipality_key")).scalar()
        # Not F.max: Spark would merge two such subqueries into one whose parts it can't push into a scan.
        most = members.sort(F.desc("municipality_key")).limit(1).scalar()
        fact = fact.where((F.col("municipality_key") >= least) & (F.col("municipality_key") <= most))
    return fact.join(members, "municipality_key", "left_semi")


def _products(wh: Warehouse, *columns: str) -> DataFrame:
    return wh.dim_product.select("product_key", *columns)


def rollup_revenue_by_year(wh: Warehouse, name: str, state: str) -> DataFrame:
    """Yearly revenue of one municipality in whole units (truncated), ordered by year."""
    rows = for_municipality(wh, wh.fact_revenue, name, state)
    return (rows.groupBy("year").agg(whole_units(F.sum("amount")).alias("amount"))
            .orderBy("year"))


def rollup_exports_by_section(wh: Warehouse, name: str, state: str, section: str = "XVI") -> DataFrame:
    """Yearly export value of one municipality for one goods section, ordered by year."""
    rows = drop_null_keys(wh.fact_export, ["product_key", "calendar_key", "municipality_key"])
    rows = for_municipality(wh, rows, name, state)
    products = _products(wh, "section_code", "section_label").where(F.col("section_code") == F.lit(section))
    return (rows.join(products, "product_key")
            .groupBy("year", "section_code", "section_label")
            .agg(F.sum("fob_value").alias("fob_value"))
            .orderBy("year"))


def member_lookup(wh: Warehouse, name: str) -> DataFrame:
    """Every municipality with this exact name, in any state."""
    return wh.dim_municipality.where(F.col("municipality_name") == F.lit(name))


def distinct_members(wh: Warehouse) -> DataFrame:
    """Distinct (section label, section code, product key): one row per heading."""
    return wh.dim_product.select("section_label", "section_code", "product_key").distinct()


def imports_by_section_ranked(wh: Warehouse, name: str, state: str) -> DataFrame:
    """Import value of one municipality per goods section over all years, largest first."""
    rows = drop_null_keys(wh.fact_import, ["product_key", "municipality_key"])
    rows = for_municipality(wh, rows, name, state)
    return (rows.join(_products(wh, "section_code", "section_label"), "product_key")
            .groupBy("section_code", "section_label").agg(F.sum("fob_value").alias("fob_value"))
            .orderBy(F.desc_nulls_last("fob_value"), "section_code"))


def slice_dice_imports(wh: Warehouse, name: str, state: str, heading: int | None = None) -> DataFrame:
    """Yearly import value of one municipality for one heading number, ordered by year.

    Without a number, it is the heading that the municipality imports most.
    """
    rows = drop_null_keys(wh.fact_import, ["product_key", "calendar_key", "municipality_key"])
    rows = for_municipality(wh, rows, name, state)
    if heading is None:
        top = top_imported_products(wh, name, state, k=1).first()
        wanted = F.col("heading_code") == F.lit(top and top["heading_code"])
    else:
        wanted = code_denotes_number("heading_code", heading)
    products = _products(wh, "heading_code").where(wanted)
    return (rows.join(products.select("product_key"), "product_key", "left_semi")
            .groupBy("year").agg(F.sum("fob_value").alias("fob_value"))
            .orderBy("year"))


def _revenue_types(wh: Warehouse, *columns: str) -> DataFrame:
    return wh.dim_revenue_type.select("revenue_type_key", *columns)


def revenue_by_origin(wh: Warehouse, name: str, state: str, year: int = 2021) -> DataFrame:
    """Revenue of one municipality in one year per origin (third type level), to two places."""
    rows = for_municipality(wh, wh.fact_revenue.where(F.col("year") == F.lit(year)), name, state)
    per_type = rows.groupBy("revenue_type_key").agg(F.sum("amount").alias("amount"))
    return (per_type.join(_revenue_types(wh, "origin_code", "origin_label"), "revenue_type_key")
            .groupBy("origin_code", "origin_label").agg(money(F.sum("amount")).alias("amount")))


def _flow_by_year(wh: Warehouse, flow: str, name: str, state: str, alias: str) -> DataFrame:
    rows = drop_null_keys(wh.fact_trade(flow), ["calendar_key"])
    rows = for_municipality(wh, rows, name, state)
    return rows.groupBy("year").agg(F.sum("fob_value").alias(alias))


def drill_across_trade_balance(wh: Warehouse, name: str, state: str, full: bool = False) -> DataFrame:
    """Yearly exports, imports and balance of one municipality, ordered by year.

    By default only years with both flows are kept; `full` keeps every year
    with either flow and counts a missing flow (or all-NULL values) as 0.
    """
    exported = _flow_by_year(wh, "export", name, state, "exported")
    imported = _flow_by_year(wh, "import", name, state, "imported")
    if full:
        both = drill_across(exported, imported, ["year"], how="full")
        both = both.select("year", F.coalesce("exported", F.lit(0)).cast("bigint").alias("exported"),
                           F.coalesce("imported", F.lit(0)).cast("bigint").alias("imported"))
    else:
        both = drill_across(exported, imported, ["year"], how="inner")
    return (both.select("year", "exported", "imported", (F.col("exported") - F.col("imported")).alias("balance"))
            .orderBy("year"))


def rollup_subtotals(wh: Warehouse, name: str, state: str) -> DataFrame:
    """Export value by year and section, with a subtotal per year and a grand total.

    Section code and label form one level: grouping sets (year, code,
    label), (year) and ().  Without exports only the grand total is left,
    with a NULL value.
    """
    rows = drop_null_keys(wh.fact_export, ["product_key", "calendar_key", "municipality_key"])
    rows = for_municipality(wh, rows, name, state).join(_products(wh, "section_code", "section_label"), "product_key")
    out = rollup_levels(rows, [["year"], ["section_code", "section_label"]], [F.sum("fob_value").alias("fob_value")])
    return out.select("grouping_level", "year", "section_code", "section_label", "fob_value")


MONTH_COLUMNS = tuple(f"m{m:02d}" for m in range(1, 13))


def pivot_wide(wh: Warehouse, name: str, state: str, year: int = 2021) -> DataFrame:
    """Revenue of one municipality in one year per origin, one column per month."""
    rows = for_municipality(wh, wh.fact_revenue.where(F.col("year") == F.lit(year)), name, state)
    per_type = (rows.groupBy("revenue_type_key", calendar_month("calendar_key").alias("month"))
                .agg(F.sum("amount").alias("amount")))
    rows = per_type.join(_revenue_types(wh, "origin_code", "origin_label"), "revenue_type_key")
    return pivot_sum(rows, ["origin_code", "origin_label"], "month", list(range(1, 13)), "amount",
                     MONTH_COLUMNS, cast="decimal(20,2)")


def dice_member_list(wh: Warehouse, name: str, state: str, sections: Sequence[str] = ("I", "II", "XVI")) -> DataFrame:
    """Exported net weight of one municipality by year for a list of sections."""
    rows = drop_null_keys(wh.fact_export, ["product_key", "calendar_key", "municipality_key"])
    rows = for_municipality(wh, rows, name, state)
    products = _products(wh, "section_code", "section_label").where(F.col("section_code").isin(list(sections)))
    return (rows.join(products, "product_key")
            .groupBy("year", "section_code", "section_label").agg(F.sum("net_kg").alias("net_kg"))
            .orderBy("year", "section_code"))


def slice_by_surrogate_key(wh: Warehouse, product_key: int, municipality_key: int) -> DataFrame:
    """Import fact rows with known product and municipality keys, no dimension joined.

    The keys are literals, so the filter reaches the Parquet scan of a
    stored fact.
    """
    return wh.fact_import.where((F.col("product_key") == F.lit(product_key))
                                & (F.col("municipality_key") == F.lit(municipality_key)))


def top_imported_products(wh: Warehouse, name: str, state: str, k: int = 10) -> DataFrame:
    """The `k` headings one municipality imports most by value, ranked 1..k."""
    rows = drop_null_keys(wh.fact_import, ["product_key", "municipality_key"])
    rows = for_municipality(wh, rows, name, state)
    per_heading = (rows.groupBy("product_key").agg(F.sum("fob_value").alias("fob_value"))
                   .join(_products(wh, "heading_code", "heading_label"), "product_key"))
    ranked = top_k(per_heading, [F.desc_nulls_last("fob_value"), F.asc("heading_code")], k)
    return ranked.select(F.col("rank").cast("int"), "heading_code", "heading_label", "fob_value").orderBy("rank")
