"""Analytics and data-quality jobs over the import and export stars and feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_month
from starmart.functions.codes import ALL_DIGITS, pad_code
from starmart.operators.aggregates import rollup_levels, top_k_per_group
from starmart.operators.lookup import lookup
from starmart.operators.quality import duplicate_groups
from starmart.plans.facts import TRADE_CODES
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import TRADE_COLUMNS, TRADE_FLOWS, RawTables


def _dim(wh: Warehouse, table: str, *columns: str) -> DataFrame:
    dim = wh.table(table).select(*columns)
    return dim


def _both_flows(wh: Warehouse) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [wh.fact_trade(flow).withColumn("flow", F.lit(flow)) for flow in TRADE_FLOWS])


def trade_code_normalization(raw: RawTables) -> DataFrame:
    """Raw codes that lost leading zeros, their padded form and line counts, per flow."""
    parts = []
    for flow in TRADE_FLOWS:
        entries = [F.struct(F.lit(kind).alias("code_kind"), F.col(col).alias("raw_value"), F.lit(width).alias("w"))
                   for kind, (col, width) in TRADE_CODES.items()]
        long = raw.trade(flow).select(F.inline(F.array(*entries)))
        short = long.where(F.col("raw_value").rlike(ALL_DIGITS) & (F.length("raw_value") < F.col("w")))
        parts.append(short.groupBy("code_kind", "raw_value", "w").agg(F.count(F.lit(1)).alias("lines"))
                     .select(F.lit(flow).alias("flow"), "code_kind", "raw_value",
                             F.lpad("raw_value", F.col("w"), "0").alias("padded_value"),
                             F.col("lines").cast("bigint")))
    return reduce(DataFrame.unionByName, parts)


def trade_balance_all_municipalities(wh: Warehouse) -> DataFrame:
    """Yearly exports, imports and balance of every municipality-year present in both flows."""
    sums = []
    for flow, alias in (("export", "exported"), ("import", "imported")):
        rows = wh.fact_trade(flow).where(F.col("municipality_key").isNotNull() & F.col("calendar_key").isNotNull())
        sums.append(rows.groupBy("municipality_key", "year").agg(F.sum("fob_value").alias(alias)))
    both = sums[0].join(sums[1], ["municipality_key", "year"], "inner")
    return (both.join(_dim(wh, "dim_municipality", "municipality_key", "municipality_code"), "municipality_key")
            .select("municipality_code", "year", "exported", "imported",
                    (F.col("exported") - F.col("imported")).alias("balance")))


def exports_by_country_year(wh: Warehouse) -> DataFrame:
    """Yearly exported weight, value and line count per destination country."""
    rows = wh.fact_export.where(F.col("country_key").isNotNull() & F.col("calendar_key").isNotNull())
    per = rows.groupBy("country_key", "year").agg(
        F.sum("net_kg").alias("net_kg"), F.sum("fob_value").alias("fob_value"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    return (per.join(_dim(wh, "dim_country", "country_key", "country_code", "country_name"), "country_key")
            .select("country_code", "country_name", "year", "net_kg", "fob_value", "lines"))


def trade_monthly_totals(wh: Warehouse) -> DataFrame:
    """Monthly lines, weight and value per flow, over all municipalities."""
    rows = _both_flows(wh).where(F.col("calendar_key").isNotNull())
    per = rows.groupBy("flow", "calendar_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("net_kg").alias("net_kg"),
        F.sum("fob_value").alias("fob_value"))
    return (per.select("flow", (F.col("calendar_key") / 100).cast("int").alias("year"),
                       calendar_month("calendar_key").alias("month"), "lines", "net_kg", "fob_value")
            .orderBy("flow", "year", "month"))


def trade_value_per_kg_by_heading(wh: Warehouse) -> DataFrame:
    """Yearly exported value per kilogram of every heading (NULL when no weight)."""
    rows = wh.fact_export.where(F.col("product_key").isNotNull() & F.col("calendar_key").isNotNull()
                                & F.col("net_kg").isNotNull() & F.col("fob_value").isNotNull())
    per = rows.groupBy("product_key", "year").agg(F.sum("net_kg").alias("net_kg"), F.sum("fob_value").alias("fob_value"))
    ratio = F.when(F.col("net_kg") != 0, F.col("fob_value").cast("double") / F.col("net_kg").cast("double"))
    return (per.join(_dim(wh, "dim_product", "product_key", "heading_code"), "product_key")
            .select("heading_code", "year", "net_kg", "fob_value", ratio.alias("value_per_kg")))


def export_specialization(wh: Warehouse) -> DataFrame:
    """Each municipality's yearly exports per goods section, and how far their share exceeds the overall one.

    `specialization` is the section's share in the municipality's exports over
    its share in those of all municipalities; a quotient by zero is NULL.
    Lines are summed by their keys before any join.
    """
    rows = wh.fact_export.where("product_key is not null and calendar_key is not null and municipality_key is not null")
    sums = (rows.groupBy("municipality_key", "product_key", "year").agg(F.sum("fob_value").alias("value"))
            .join(_dim(wh, "dim_product", "product_key", "section_code"), "product_key")
            .groupBy("municipality_key", "year", "section_code").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("fob_value")))
    overall = sums.groupBy("year", "section_code").agg(F.sum("fob_value").alias("section_total")).withColumn(
        "overall_share", F.try_divide(F.col("section_total").cast("double"), F.sum("section_total").over(Window.partitionBy("year"))))
    own = F.sum("fob_value").over(Window.partitionBy("municipality_key", "year"))
    shares = sums.withColumn("share", F.try_divide(F.col("fob_value").cast("double"), own))
    same_section = (shares["year"] == overall["year"]) & shares["section_code"].eqNullSafe(overall["section_code"])
    return (shares.join(overall, same_section).drop(overall["year"], overall["section_code"])
            .join(_dim(wh, "dim_municipality", "municipality_key", "municipality_code"), "municipality_key")
            .select("municipality_code", "year", "section_code", "fob_value", "share", "overall_share",
                    F.try_divide("share", "overall_share").alias("specialization")))


def trade_rollup_region_state(wh: Warehouse, year: int = 2021) -> DataFrame:
    """Export value of one year rolled up municipality > state > region > total."""
    rows = wh.fact_export.where((F.col("year") == F.lit(year)) & F.col("municipality_key").isNotNull())
    # Lines are summed per municipality first, so that the levels are made of few rows.
    rows = rows.groupBy("municipality_key").agg(F.sum("fob_value").alias("fob_value")).join(
        _dim(wh, "dim_municipality", "municipality_key", "region_name", "state_code", "municipality_code"), "municipality_key")
    out = rollup_levels(rows, [["region_name"], ["state_code"], ["municipality_code"]],
                        [F.sum("fob_value").alias("fob_value")])
    return out.select("grouping_level", "region_name", "state_code", "municipality_code", "fob_value")


def trade_rollup_product_hierarchy(wh: Warehouse, year: int = 2021) -> DataFrame:
    """Import value of one year rolled up heading > chapter > section > total."""
    rows = wh.fact_import.where((F.col("year") == F.lit(year)) & F.col("product_key").isNotNull())
    rows = rows.groupBy("product_key").agg(F.sum("fob_value").alias("fob_value")).join(
        _dim(wh, "dim_product", "product_key", "section_code", "chapter_code", "heading_code"), "product_key")
    out = rollup_levels(rows, [["section_code"], ["chapter_code"], ["heading_code"]],
                        [F.sum("fob_value").alias("fob_value")])
    return out.select("grouping_level", "section_code", "chapter_code", "heading_code", "fob_value")


def top_partner_countries_per_state(wh: Warehouse, k: int = 3) -> DataFrame:
    """For every state and flow, the `k` partner countries with the largest value."""
    rows = _both_flows(wh).where(F.col("municipality_key").isNotNull() & F.col("country_key").isNotNull())
    rows = rows.join(_dim(wh, "dim_municipality", "municipality_key", "state_code"), "municipality_key")
    per = (rows.groupBy("flow", "state_code", "country_key").agg(F.sum("fob_value").alias("fob_value"))
           .join(_dim(wh, "dim_country", "country_key", "country_code", "country_name"), "country_key"))
    ranked = top_k_per_group(per, ["flow", "state_code"], [F.desc_nulls_last("fob_value"), F.asc("country_code")], k)
    return ranked.select("flow", "state_code", F.col("rank").cast("int"), "country_code", "country_name", "fob_value")


def top_products_per_municipality(wh: Warehouse, k: int = 5) -> DataFrame:
    """For every municipality, the `k` headings it imports most by value."""
    rows = wh.fact_import.where(F.col("municipality_key").isNotNull() & F.col("product_key").isNotNull())
    per = (rows.groupBy("municipality_key", "product_key").agg(F.sum("fob_value").alias("fob_value"))
           .join(_dim(wh, "dim_municipality", "municipality_key", "municipality_code"), "municipality_key")
           .join(_dim(wh, "dim_product", "product_key", "heading_code"), "product_key"))
    ranked = top_k_per_group(per, ["municipality_code"], [F.desc_nulls_last("fob_value"), F.asc("heading_code")], k)
    return ranked.select("municipality_code", F.col("rank").cast("int"), "heading_code", "fob_value")


def approx_distinct_headings_by_municipality(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct headings traded per flow and municipality (HyperLogLog++).

    The sketch merges map-side, so no municipality's lines meet in one task;
    `rsd` is the relative standard deviation of the estimate.
    """
    rows = _both_flows(wh).where(F.col("municipality_key").isNotNull() & F.col("product_key").isNotNull())
    per = rows.groupBy("flow", "municipality_key").agg(
        F.approx_count_distinct("product_key", rsd).cast("double").alias("distinct_headings_est"),
        F.count(F.lit(1)).cast("bigint").alias("lines"))
    return (per.join(_dim(wh, "dim_municipality", "municipality_key", "municipality_code"), "municipality_key")
            .select("flow", "municipality_code", "distinct_headings_est", "lines"))


def _calendar_text() -> Column:
    return F.concat(F.col("co_ano").cast("string"), F.lit("/"), F.coalesce(F.col("co_mes").cast("string"), F.lit("")))


def trade_unresolved_keys(wh: Warehouse) -> DataFrame:
    """Raw values that found no dimension row, per flow and key kind, with lines and value."""
    parts = []
    for flow in TRADE_FLOWS:
        resolved = wh.resolved_trade(flow)
        entries = [
            F.struct(F.lit("product").alias("key_kind"), F.col("sh4").alias("raw_value"),
                     F.col("product_key").isNull().alias("miss")),
            F.struct(F.lit("country").alias("key_kind"), F.col("co_pais").alias("raw_value"),
                     F.col("country_key").isNull().alias("miss")),
            F.struct(F.lit("municipality").alias("key_kind"), F.col("co_mun").alias("raw_value"),
                     F.col("municipality_key").isNull().alias("miss")),
            F.struct(F.lit("calendar").alias("key_kind"), _calendar_text().alias("raw_value"),
                     F.col("calendar_key").isNull().alias("miss")),
        ]
        long = resolved.select("vl_fob", F.inline(F.array(*entries))).where(F.col("miss"))
        parts.append(long.groupBy("key_kind", "raw_value").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("vl_fob").alias("fob_value"))
            .select(F.lit(flow).alias("flow"), "key_kind", "raw_value", "lines", "fob_value"))
    return reduce(DataFrame.unionByName, parts)


# Validation reasons in the order they are listed (alphabetical).
VALIDATION_REASONS = ("bad_month", "null_measure", "state_mismatch", "unknown_country", "unknown_municipality",
                      "unknown_product")


def validate_trade_lines(raw: RawTables) -> DataFrame:
    """Both flows' raw lines with `flow` and the sorted list of `reasons` they fail (empty when valid).

    Codes are zero-padded as in the fact loads and checked against the raw
    lookup lists.
    """
    headings = raw.products_sh.select(F.col("co_sh4").alias("k_product")).distinct()
    countries = raw.countries.select(F.col("co_pais").alias("k_country"))
    places = raw.municipalities.select(F.col("co_mun_geo").alias("k_mun"), F.col("sg_uf").alias("k_state"))
    lines = reduce(DataFrame.unionByName,
                   [raw.trade(flow).select(F.lit(flow).alias("flow"), *TRADE_COLUMNS) for flow in TRADE_FLOWS])
    out = lookup(lines, headings, [(pad_code("sh4", 4), "k_product")], ["k_product"], null_safe=False)
    out = lookup(out, countries, [(pad_code("co_pais", 3), "k_country")], ["k_country"], null_safe=False)
    out = lookup(out, places, [(pad_code("co_mun", 7), "k_mun")], ["k_mun", "k_state"], null_safe=False)
    checks = {
        "bad_month": ~F.coalesce(F.col("co_mes").between(1, 12), F.lit(False)),
        "null_measure": F.col("kg_liquido").isNull() | F.col("vl_fob").isNull(),
        "state_mismatch": F.col("k_mun").isNotNull() & ~F.coalesce(F.col("sg_uf_mun") == F.col("k_state"), F.lit(False)),
        "unknown_country": F.col("k_country").isNull(),
        "unknown_municipality": F.col("k_mun").isNull(),
        "unknown_product": F.col("k_product").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_REASONS]))
    return out.select("flow", *TRADE_COLUMNS, reasons.alias("reasons"))


def trade_duplicate_lines(raw: RawTables) -> DataFrame:
    """Groups of identical trade lines (all nine columns) within a flow, with their size."""
    lines = reduce(DataFrame.unionByName,
                   [raw.trade(flow).select(F.lit(flow).alias("flow"), *TRADE_COLUMNS) for flow in TRADE_FLOWS])
    return duplicate_groups(lines).withColumn("copies", F.col("copies").cast("bigint"))


def trade_port_concentration(wh: Warehouse, k: int = 3) -> DataFrame:
    """Per flow and year, the share of value handled by the `k` busiest municipalities.

    Values are summed per (flow, year, municipality) first; the top `k` are
    picked per (flow, year) with a per-partition limit before the shuffle.
    """
    rows = _both_flows(wh).where(F.col("municipality_key").isNotNull() & F.col("calendar_key").isNotNull())
    per = rows.groupBy("flow", "year", "municipality_key").agg(F.sum("fob_value").alias("fob_value"))
    per = per.join(_dim(wh, "dim_municipality", "municipality_key", "municipality_code"), "municipality_key")
    totals = per.groupBy("flow", "year").agg(F.sum("fob_value").alias("total_fob"),
                                             F.count(F.lit(1)).alias("municipalities"))
    top = (top_k_per_group(per, ["flow", "year"], [F.desc_nulls_last("fob_value"), F.asc("municipality_code")], k)
           .groupBy("flow", "year").agg(F.sum("fob_value").alias("top_fob")))
    share = F.when(F.col("total_fob") != 0, F.col("top_fob").cast("double") / F.col("total_fob").cast("double"))
    return (totals.join(top, ["flow", "year"])
            .select("flow", "year", "total_fob", "top_fob", share.alias("top_share"),
                    F.col("municipalities").cast("bigint")))
