"""Integrity checks and audits over the warehouse and its raw inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import WIDE_MONEY, parse_decimal_comma
from starmart.functions.codes import join_key_text
from starmart.operators.filters import any_null
from starmart.operators.quality import conflicting_values, count_any_null
from starmart.plans.warehouse import FACTS, TABLES, Warehouse

KEY_CHECK_SCHEMA = "dimension string, key_name string, natural_key string, members bigint"


def _repeated(df: DataFrame, dimension: str, columns: Sequence[str]) -> DataFrame:
    grouped = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    return grouped.select(
        F.lit(dimension).alias("dimension"),
        F.lit(",".join(columns)).alias("key_name"),
        join_key_text(columns).alias("natural_key"),
        F.col("members").cast("bigint").alias("members"),
    )


def dimension_key_uniqueness(wh: Warehouse, lookup_keys_only: bool = False) -> DataFrame:
    """Code-level natural keys that identify more than one dimension row.

    A lookup on such a key would multiply fact rows.  By default the codes
    users look up by are checked (including display names alone, which
    namesakes repeat); `lookup_keys_only` checks exactly the keys the fact
    loaders join on, display names within the feed state.
    """
    checks: list[tuple[str, DataFrame, list[str]]] = [
        ("dim_municipality", wh.dim_municipality, ["municipality_code"]),
        ("dim_country", wh.dim_country, ["country_code"]),
        ("dim_product", wh.dim_product, ["heading_code"]),
        ("dim_calendar", wh.dim_calendar, ["year", "month"]),
    ]
    if lookup_keys_only:
        feed = wh.dim_municipality.where(F.col("state_code") == F.lit(wh.feed_state))
        checks.append(("dim_municipality", feed, ["state_code", "municipality_display_name"]))
    else:
        checks += [
            ("dim_municipality", wh.dim_municipality, ["municipality_display_name"]),
            ("dim_revenue_type", wh.dim_revenue_type, ["item_code", "subitem_code"]),
            ("dim_funding_source", wh.dim_funding_source, ["fund_code", "earmark_code"]),
        ]
    return reduce(DataFrame.unionByName, [_repeated(df, name, cols) for name, df, cols in checks])


def surrogate_key_uniqueness(wh: Warehouse) -> DataFrame:
    """Surrogate keys shared by two or more rows of a dimension (hash collisions)."""
    keys = {
        "dim_calendar": "calendar_key", "dim_municipality": "municipality_key", "dim_country": "country_key",
        "dim_product": "product_key", "dim_revenue_type": "revenue_type_key",
        "dim_funding_source": "funding_source_key",
    }
    return reduce(DataFrame.unionByName, [_repeated(wh.table(t), t, [k]) for t, k in keys.items()])


def _totals(df: DataFrame, measure, prefix: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_rows"),
                  F.coalesce(F.sum(measure).cast(WIDE_MONEY), F.lit(0).cast(WIDE_MONEY)).alias(f"{prefix}_total"))


def fact_conservation(wh: Warehouse) -> DataFrame:
    """Per fact: input, loaded and rejected rows and measure totals.

    Loaded and rejected sides are computed from the fact and the reject
    tables themselves, the input side from the raw lines, so the laws
    input = loaded + rejected are checked, not assumed.
    """
    raw = wh._need_raw()
    rows = []
    rev_in = _totals(raw.revenue_lines, parse_decimal_comma("vl_arrecadacao"), "input")
    rev_loaded = _totals(wh.fact_revenue, F.col("amount"), "loaded")
    rev_rejected = _totals(wh.revenue_rejects, parse_decimal_comma("vl_arrecadacao"), "rejected")
    rows.append(rev_in.crossJoin(rev_loaded).crossJoin(rev_rejected).select(F.lit("fact_revenue").alias("fact"), "*"))
    for name, flow in (("fact_import", "import"), ("fact_export", "export")):
        t_in = _totals(raw.trade(flow), F.col("vl_fob"), "input")
        t_loaded = _totals(wh.fact_trade(flow), F.col("fob_value"), "loaded")
        rows.append(t_in.crossJoin(t_loaded).select(
            F.lit(name).alias("fact"), "*",
            F.lit(0).cast("bigint").alias("rejected_rows"), F.lit(0).cast(WIDE_MONEY).alias("rejected_total")))
    cols = ["fact", "input_rows", "loaded_rows", "rejected_rows", "input_total", "loaded_total", "rejected_total"]
    return reduce(DataFrame.unionByName, [r.select(*cols) for r in rows])


REVENUE_AUDIT_COLUMNS = ("municipality_key", "calendar_key", "revenue_type_key", "funding_source_key", "amount")
TRADE_AUDIT_COLUMNS = ("calendar_key", "country_key", "product_key", "net_kg", "fob_value")


def audit_revenue_nulls(wh: Warehouse, columns: Sequence[str] = REVENUE_AUDIT_COLUMNS) -> DataFrame:
    """Revenue fact rows with a NULL key or amount (one row, 0 when none)."""
    return count_any_null(wh.fact_revenue, list(columns))


def audit_trade_nulls(wh: Warehouse, flow: str = "import", columns: Sequence[str] = TRADE_AUDIT_COLUMNS) -> DataFrame:
    """Trade fact rows with a NULL in any of `columns` (one row, 0 when none)."""
    return count_any_null(wh.fact_trade(flow), list(columns))


def audit_fact_nulls_all_keys(wh: Warehouse) -> DataFrame:
    """Per fact, rows with a NULL in any key or measure, and NULLs per key."""
    null_long = F.lit(None).cast("bigint")

    def nulls(c: str):
        return F.count(F.when(F.col(c).isNull(), F.lit(1))).cast("bigint")

    rev_keys = ["municipality_key", "calendar_key", "revenue_type_key", "funding_source_key"]
    rev = wh.fact_revenue.agg(
        F.count(F.when(any_null(rev_keys + ["amount"]), F.lit(1))).cast("bigint").alias("null_rows"),
        nulls("municipality_key").alias("null_municipality_key"),
        nulls("calendar_key").alias("null_calendar_key"),
        null_long.alias("null_product_key"),
        null_long.alias("null_country_key"),
        nulls("revenue_type_key").alias("null_revenue_type_key"),
        nulls("funding_source_key").alias("null_funding_source_key"),
        nulls("amount").alias("null_measure"),
    ).select(F.lit("fact_revenue").alias("fact"), "*")
    parts = [rev]
    trade_keys = ["product_key", "country_key", "calendar_key", "municipality_key"]
    for name, flow in (("fact_import", "import"), ("fact_export", "export")):
        parts.append(wh.fact_trade(flow).agg(
            F.count(F.when(any_null(trade_keys + ["net_kg", "fob_value"]), F.lit(1))).cast("bigint").alias("null_rows"),
            nulls("municipality_key").alias("null_municipality_key"),
            nulls("calendar_key").alias("null_calendar_key"),
            nulls("product_key").alias("null_product_key"),
            nulls("country_key").alias("null_country_key"),
            null_long.alias("null_revenue_type_key"),
            null_long.alias("null_funding_source_key"),
            F.count(F.when(any_null(["net_kg", "fob_value"]), F.lit(1))).cast("bigint").alias("null_measure"),
        ).select(F.lit(name).alias("fact"), "*"))
    return reduce(DataFrame.unionByName, parts)


# Heading-level attributes of the goods list that all subheadings of a heading should share.
HEADING_ATTRIBUTES = ("no_sh4_por", "no_sh4_esp", "no_sh4_ing", "co_sh2", "no_sh2_por", "no_sh2_esp", "no_sh2_ing",
                      "co_ncm_secrom", "no_sec_por", "no_sec_esp", "no_sec_ing")


def product_heading_conflicts(products: DataFrame, attributes: Sequence[str] = HEADING_ATTRIBUTES) -> DataFrame:
    """Headings whose subheadings disagree on an attribute, one row per distinct value."""
    pairs = F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(a).cast("string").alias("value"))
                      for a in attributes])
    long = products.select(F.col("co_sh4").alias("heading_code"), F.inline(pairs))
    out = conflicting_values(long, ["heading_code"], "column_name", "value", "subheadings")
    return out.select("heading_code", "column_name", "value", F.col("subheadings").cast("bigint"))


def municipality_namesakes(municipalities: DataFrame) -> DataFrame:
    """Municipality names found in two or more states, with those states."""
    return (municipalities.groupBy(F.col("no_mun").alias("municipality_name"))
            .agg(F.countDistinct("sg_uf").cast("bigint").alias("state_count"),
                 F.array_sort(F.collect_set("sg_uf")).alias("state_codes"),
                 F.count(F.lit(1)).cast("bigint").alias("municipalities"))
            .where(F.col("state_count") >= 2))


#: The dimension that each key column of a fact refers to.
KEY_DIMENSIONS = {"municipality_key": "dim_municipality", "calendar_key": "dim_calendar", "product_key": "dim_product",
                  "country_key": "dim_country", "revenue_type_key": "dim_revenue_type",
                  "funding_source_key": "dim_funding_source"}


def fact_key_references(wh: Warehouse) -> DataFrame:
    """Per fact and key column: rows whose key is NULL or has no dimension row, and dimension rows never used.

    Facts are counted per key first, so only distinct keys meet the dimension.
    """
    def check(fact: str, key: str) -> DataFrame:
        used = wh.table(fact).groupBy(key).agg(F.count("*").alias("n"))
        members = wh.table(KEY_DIMENSIONS[key]).groupBy(F.col(key).alias("member")).agg(F.count("*").alias("m"))
        both = used.join(members, F.col(key) == F.col("member"), "full")
        counts = {"fact_rows": F.col("n"), "null_keys": F.when(F.col(key).isNull(), F.col("n")),
                  "dangling_keys": F.when(F.col(key).isNotNull() & F.col("m").isNull(), F.col("n")),
                  "members": F.col("m"), "unused_members": F.when(F.col("n").isNull(), F.col("m"))}
        sums = both.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in counts.items()))
        return sums.select(F.lit(fact).alias("fact"), F.lit(key).alias("key_column"), *counts)

    return reduce(DataFrame.unionByName, [check(fact, key) for fact in FACTS for key in KEY_DIMENSIONS
                                          if key in wh.table(fact).columns])


def stored_measures(wh: Warehouse) -> DataFrame:
    """Rows of each warehouse table and, for facts, the total of their measure."""
    measures = {"fact_revenue": "amount", "fact_import": "fob_value", "fact_export": "fob_value"}

    def total(name: str):
        return F.coalesce(F.sum(measures[name]), F.lit(0)) if name in measures else F.lit(None)

    return reduce(DataFrame.unionByName, [
        wh.table(name).agg(F.count("*").alias("row_count"), total(name).cast("decimal(38,2)").alias("measure_total"))
        .select(F.lit(name).alias("table_name"), "row_count", "measure_total") for name in TABLES])
