"""Fact loaders: resolve each raw line's dimension keys.

Trade lines keep every line, unresolved keys staying NULL.  Revenue lines
that miss a key are set aside as rejects with the keys they failed, so
loaded plus rejected lines always equal the input.

Plan shape: the calendar key is arithmetic on the line's year and month,
revenue type and funding source keys are hashes of the line's own raw
`code - label` texts (those dimensions are derived from the same lines and
keyed the same way), and the remaining
lookups are broadcast hash joins against size-checked dimensions.  A fact
load is therefore one scan and one pipelined stage, with no shuffle of the
(skewed) fact lines at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.amounts import parse_decimal_comma
from starmart.functions.calendar import calendar_key
from starmart.functions.codes import pad_code
from starmart.operators.filters import all_present
from starmart.operators.lookup import lookup
from starmart.plans.dimensions import funding_source_key, revenue_type_key
from starmart.sources.tables import REVENUE_COLUMNS

# Trade code kinds: raw column and the width its digits are padded to.
TRADE_CODES = {
    "product": ("sh4", 4),
    "country": ("co_pais", 3),
    "municipality": ("co_mun", 7),
}

FACT_TRADE_COLUMNS = ("product_key", "country_key", "calendar_key", "municipality_key", "net_kg", "fob_value", "year")
FACT_TRADE_SCHEMA = ("product_key bigint, country_key bigint, calendar_key bigint, municipality_key bigint, "
                     "net_kg bigint, fob_value bigint, year int")
FACT_REVENUE_COLUMNS = ("municipality_key", "calendar_key", "funding_source_key", "revenue_type_key", "amount", "year")
FACT_REVENUE_SCHEMA = ("municipality_key bigint, calendar_key bigint, funding_source_key bigint, revenue_type_key bigint, "
                       "amount decimal(20,2), year int")
FACT_REVENUE_KEYS = ("municipality_key", "calendar_key", "funding_source_key", "revenue_type_key")

REVENUE_REJECT_SCHEMA = (f"ano_exercicio int, mes_referencia int, {' string, '.join(REVENUE_COLUMNS[2:-1])} string, "
                         "published_at timestamp_ntz, reasons array<string>")

# Names of the keys a revenue line can fail to resolve, in sorted order.
REVENUE_KEY_REASONS = (
    ("calendar", "calendar_key"),
    ("funding_source", "funding_source_key"),
    ("municipality", "municipality_key"),
    ("revenue_type", "revenue_type_key"),
)


def resolve_trade_lines(lines: DataFrame, dim_product: DataFrame, dim_country: DataFrame,
                        dim_municipality: DataFrame) -> DataFrame:
    """Raw trade lines with their four keys added (NULL where unresolved).

    All-digit codes shorter than their width are zero-padded before
    matching; other codes match only exactly.  `sg_uf_mun` is not used.
    """
    sh4, w_product = TRADE_CODES["product"]
    pais, w_country = TRADE_CODES["country"]
    mun, w_mun = TRADE_CODES["municipality"]
    out = lookup(lines, dim_product, [(pad_code(sh4, w_product), "heading_code")], ["product_key"],
                 null_safe=False)
    out = lookup(out, dim_country, [(pad_code(pais, w_country), "country_code")], ["country_key"],
                 null_safe=False)
    out = lookup(out, dim_municipality, [(pad_code(mun, w_mun), "municipality_code")], ["municipality_key"],
                 null_safe=False)
    return out.withColumn("calendar_key", calendar_key("co_ano", "co_mes"))


def trade_fact_rows(resolved: DataFrame) -> DataFrame:
    """Fact columns of resolved trade lines; `year` is the matched calendar year."""
    return resolved.select(
        "product_key", "country_key", "calendar_key", "municipality_key",
        F.col("kg_liquido").cast("bigint").alias("net_kg"),
        F.col("vl_fob").cast("bigint").alias("fob_value"),
        F.when(F.col("calendar_key").isNotNull(), F.col("co_ano")).cast("int").alias("year"),
    )


def build_trade_fact(lines: DataFrame, dim_product: DataFrame, dim_country: DataFrame,
                     dim_municipality: DataFrame) -> DataFrame:
    """One fact row per trade line, repeated lines kept, none dropped."""
    return trade_fact_rows(resolve_trade_lines(lines, dim_product, dim_country, dim_municipality))


def resolve_revenue_lines(lines: DataFrame, municipality_lookup: DataFrame,
                          take: Sequence[str] = ("municipality_key",)) -> DataFrame:
    """Raw revenue lines with keys, parsed amount, year and a `resolved` flag.

    `municipality_lookup` maps the feed state's display names to keys (see
    `revenue_municipality_lookup`); the name must match exactly -- case,
    spaces and Unicode form count.  `take` names the columns to add from it,
    the key among them.
    """
    out = lookup(lines, municipality_lookup, [(F.col("ds_municipio"), "municipality_display_name")], take, null_safe=False)
    out = out.select(
        *lines.columns,
        *take,
        calendar_key("ano_exercicio", "mes_referencia").alias("calendar_key"),
        funding_source_key().alias("funding_source_key"),
        revenue_type_key().alias("revenue_type_key"),
        parse_decimal_comma("vl_arrecadacao").alias("amount"),
    )
    return (out.withColumn("year", F.when(F.col("calendar_key").isNotNull(), F.col("ano_exercicio")).cast("int"))
            .withColumn("resolved", all_present(FACT_REVENUE_KEYS)))


def revenue_fact_rows(resolved: DataFrame) -> DataFrame:
    """Kept lines: every key resolved; NULL amounts stay."""
    return resolved.where(F.col("resolved")).select(*FACT_REVENUE_COLUMNS)


def failed_keys() -> Column:
    """Sorted names of the keys that a resolved revenue line lacks."""
    return F.array_compact(F.array(*[F.when(F.col(key).isNull(), F.lit(name)) for name, key in REVENUE_KEY_REASONS]))


def revenue_reject_rows(resolved: DataFrame) -> DataFrame:
    """Dropped lines, raw columns unchanged, with the sorted list of failed keys."""
    return resolved.where(~F.col("resolved")).select(*REVENUE_COLUMNS, failed_keys().alias("reasons"))


def revenue_outcomes(resolved: DataFrame) -> DataFrame:
    """Every line once, with its fact row where `loaded`, and elsewhere as it was with the keys it failed."""
    loaded = F.col("resolved")
    fact = [F.when(loaded, F.col(c)).alias(c) for c in FACT_REVENUE_COLUMNS]
    raw = [F.when(~loaded, F.col(c)).alias(c) for c in REVENUE_COLUMNS]
    return resolved.select(loaded.alias("loaded"), *fact, *raw, F.when(~loaded, failed_keys()).alias("reasons"))


def build_revenue_fact(lines: DataFrame, municipality_lookup: DataFrame) -> DataFrame:
    return revenue_fact_rows(resolve_revenue_lines(lines, municipality_lookup))
