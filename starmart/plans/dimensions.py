"""Dimension builders of the revenue and trade warehouse.

Six dimensions: calendar (month grain), municipality (region > state >
municipality), country, product (section > chapter > heading), revenue type
(six code levels) and funding source (fund, earmark).  The last two are
derived from the revenue lines themselves.  Every key is a hash of the
dimension's natural key (see `starmart.functions.keys`), so a fact line
that carries the natural key can compute its key without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import (
    FIRST_YEAR,
    LAST_YEAR,
    PeriodLabels,
    month_name,
    period_label,
)
from starmart.functions.codes import CODE_LABEL_SEPARATOR, split_hierarchy
from starmart.functions.keys import hash_key

# Revenue type levels: raw column and output prefix, from the top of the hierarchy.
REVENUE_TYPE_LEVELS = (
    ("ds_categoria", "category"),
    ("ds_subcategoria", "subcategory"),
    ("ds_fonte", "origin"),
    ("ds_rubrica", "rubric"),
    ("ds_alinea", "item"),
    ("ds_subalinea", "subitem"),
)
# Funding source parts: raw column and output prefix.
FUNDING_SOURCE_PARTS = (
    ("ds_fonte_recurso", "fund"),
    ("ds_cd_aplicacao_fixo", "earmark"),
)

REVENUE_TYPE_ATTRIBUTES = tuple(f"{name}_{part}" for _, name in REVENUE_TYPE_LEVELS for part in ("code", "label"))
FUNDING_SOURCE_ATTRIBUTES = tuple(f"{name}_{part}" for _, name in FUNDING_SOURCE_PARTS for part in ("code", "label"))

DIM_MUNICIPALITY_COLUMNS = ("municipality_key", "municipality_code", "region_name", "state_code", "state_name",
                            "municipality_name", "municipality_display_name")
DIM_PRODUCT_COLUMNS = ("product_key", "heading_code", "heading_label", "heading_label_en", "chapter_code",
                       "chapter_label", "chapter_label_en", "section_code", "section_label", "section_label_en")


def dim_calendar(spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 labels: PeriodLabels = PeriodLabels()) -> DataFrame:
    """Every month of `first_year`..`last_year` with its period labels.

    Generated from one `range` of month numbers (no cross join); the key is
    `year * 100 + month`.
    """
    months = spark.range(first_year * 12, (last_year + 1) * 12, numPartitions=1)
    year = (F.col("id") / 12).cast("int")
    month = (F.col("id") % 12 + 1).cast("int")
    return (months.select(year.alias("year"), month.alias("month"))
            .select(
                (F.col("year").cast("bigint") * 100 + F.col("month")).alias("calendar_key"),
                "year",
                period_label("month", labels.half_year_span, labels.half_year_suffix).alias("half_year"),
                period_label("month", labels.bimester_span, labels.bimester_suffix).alias("bimester"),
                period_label("month", labels.quarter_span, labels.quarter_suffix).alias("quarter"),
                month_name("month", labels.month_names).alias("month_name"),
                "month",
            ))


def dim_municipality(states: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per municipality whose state is known, region and state flattened in.

    An inner match on the state code (exact text); the state list is tiny
    and the planner broadcasts it.  Text is copied unchanged.
    """
    joined = municipalities.join(states, on="sg_uf", how="inner")
    return joined.select(
        hash_key([F.col("co_mun_geo")]).alias("municipality_key"),
        F.col("co_mun_geo").alias("municipality_code"),
        F.col("no_regiao").alias("region_name"),
        F.col("sg_uf").alias("state_code"),
        F.col("no_uf").alias("state_name"),
        F.col("no_mun").alias("municipality_name"),
        F.col("no_mun_min").alias("municipality_display_name"),
    )


def dim_country(countries: DataFrame) -> DataFrame:
    """One row per country: code as stored, ISO-3 code and two names."""
    return countries.select(
        hash_key([F.col("co_pais")]).alias("country_key"),
        F.col("co_pais").alias("country_code"),
        F.col("co_pais_isoa3").alias("iso3"),
        F.col("no_pais").alias("country_name"),
        F.col("no_pais_ing").alias("country_name_en"),
    )


_PRODUCT_ATTRIBUTES = (
    ("no_sh4_por", "heading_label"),
    ("no_sh4_ing", "heading_label_en"),
    ("co_sh2", "chapter_code"),
    ("no_sh2_por", "chapter_label"),
    ("no_sh2_ing", "chapter_label_en"),
    ("co_ncm_secrom", "section_code"),
    ("no_sec_por", "section_label"),
    ("no_sec_ing", "section_label_en"),
)


def dim_product(products: DataFrame) -> DataFrame:
    """Reduce 6-digit subheadings to one row per 4-digit heading.

    Where a heading's subheadings disagree, every attribute comes from the
    subheading with the lowest code: `min` over a struct led by the
    subheading code, a hash aggregate with a map-side phase.
    """
    best = F.min(F.struct(F.col("co_sh6"), *[F.col(src) for src, _ in _PRODUCT_ATTRIBUTES])).alias("best")
    reduced = products.groupBy("co_sh4").agg(best)
    return reduced.select(
        hash_key([F.col("co_sh4")]).alias("product_key"),
        F.col("co_sh4").alias("heading_code"),
        *[F.col(f"best.{src}").alias(name) for src, name in _PRODUCT_ATTRIBUTES],
    )


def revenue_type_columns() -> list[Column]:
    """The twelve split attributes of a revenue line's type."""
    return split_hierarchy(REVENUE_TYPE_LEVELS)


def funding_source_columns() -> list[Column]:
    """The four split attributes of a revenue line's funding source."""
    return split_hierarchy(FUNDING_SOURCE_PARTS)


# Splitting at the first separator is one-to-one: a text gives one (code,
# label) pair and the pair gives the text back (`code - label`, or the code
# alone when the label is NULL).  Keys are therefore hashes of the raw texts:
# a fact line computes its key without splitting anything, and dimensions are
# deduplicated on the raw texts before the few distinct rows are split.

def revenue_type_key() -> Column:
    """Key of a revenue line's type, from its six raw `code - label` texts."""
    return hash_key([F.col(src) for src, _ in REVENUE_TYPE_LEVELS])


def funding_source_key() -> Column:
    """Key of a revenue line's funding source, from its two raw texts."""
    return hash_key([F.col(src) for src, _ in FUNDING_SOURCE_PARTS])


def joined_text(code: Column | str, label: Column | str) -> Column:
    """The `code - label` text a split came from (the code alone for a NULL label)."""
    c = F.col(code) if isinstance(code, str) else code
    lab = F.col(label) if isinstance(label, str) else label
    return F.when(lab.isNull(), c).otherwise(F.concat(c, F.lit(CODE_LABEL_SEPARATOR), lab))


def funding_source_key_of(fund_code: str, fund_label: str, earmark_code: str, earmark_label: str) -> Column:
    """The funding source key computed from split attributes (equal to `funding_source_key`)."""
    return hash_key([joined_text(fund_code, fund_label), joined_text(earmark_code, earmark_label)])


def revenue_texts(revenue_lines: DataFrame) -> DataFrame:
    """Distinct combinations of the eight `code - label` texts, all that the two dimensions below need of the lines."""
    return revenue_lines.select(*(src for src, _ in REVENUE_TYPE_LEVELS + FUNDING_SOURCE_PARTS)).distinct()


def dim_revenue_type(revenue_lines: DataFrame) -> DataFrame:
    """Every distinct six-level revenue type seen in the lines, NULL equal to NULL.

    A code seen with two labels gives two rows: the dimension keeps the
    grain at which lines are looked up, so no line matches twice.
    """
    distinct = revenue_lines.select(*[src for src, _ in REVENUE_TYPE_LEVELS]).distinct()
    return distinct.select(revenue_type_key().alias("revenue_type_key"), *revenue_type_columns())


def dim_funding_source(revenue_lines: DataFrame) -> DataFrame:
    """Every distinct (fund, earmark) code and label pair seen in the lines."""
    distinct = revenue_lines.select(*[src for src, _ in FUNDING_SOURCE_PARTS]).distinct()
    return distinct.select(funding_source_key().alias("funding_source_key"), *funding_source_columns())


def funding_source_keys(revenue_lines: DataFrame) -> DataFrame:
    """Funding source members with their hash keys, key last."""
    return dim_funding_source(revenue_lines).select(*FUNDING_SOURCE_ATTRIBUTES, "funding_source_key")


def revenue_municipality_lookup(dim_municipality_df: DataFrame, feed_state: str) -> DataFrame:
    """The feed state's municipalities by display name, one row per name.

    Revenue lines name their municipality by display name only, which is
    ambiguous across states; the feed covers one state, so names are looked
    up within it.  Should two municipalities of that state share a display
    name, the one with the lowest code is taken so that no line is doubled
    (the key uniqueness check reports such names).
    """
    pick = F.min(F.struct("municipality_code", "municipality_key")).alias("m")
    return (dim_municipality_df.where(F.col("state_code") == F.lit(feed_state))
            .groupBy("municipality_display_name").agg(pick)
            .select("municipality_display_name", F.col("m.municipality_key").alias("municipality_key"),
                    F.col("m.municipality_code").alias("municipality_code")))
