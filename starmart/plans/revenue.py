"""Analytics and data-quality jobs over the municipal revenue star and feed."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions.amounts import amount_is_readable, money
from starmart.functions.calendar import calendar_month
from starmart.functions.codes import split_code_label
from starmart.operators.aggregates import rollup_levels, top_k_per_group
from starmart.operators.quality import duplicate_groups
from starmart.plans.dimensions import FUNDING_SOURCE_PARTS, REVENUE_TYPE_LEVELS
from starmart.plans.reports import for_municipality
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import REVENUE_COLUMNS


def _municipalities(wh: Warehouse, *columns: str) -> DataFrame:
    dim = wh.dim_municipality.select("municipality_key", *columns)
    return dim


def revenue_by_municipality_year(wh: Warehouse) -> DataFrame:
    """Yearly revenue and line count of every feed municipality."""
    per = wh.fact_revenue.groupBy("municipality_key", "year").agg(
        money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("lines"))
    return (per.join(_municipalities(wh, "municipality_code", "municipality_name"), "municipality_key")
            .select("municipality_code", "municipality_name", "year", "amount", "lines"))


def revenue_by_funding_source_year(wh: Warehouse) -> DataFrame:
    """Yearly revenue and line count per funding source (fund and earmark)."""
    per = wh.fact_revenue.groupBy("funding_source_key", "year").agg(
        money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("lines"))
    sources = wh.dim_funding_source
    return (per.join(sources, "funding_source_key")
            .select("fund_code", "fund_label", "earmark_code", "earmark_label", "year", "amount", "lines"))


def top_municipalities_by_revenue(wh: Warehouse, k: int = 10) -> DataFrame:
    """For every year, the `k` feed municipalities that collected the most."""
    per = (wh.fact_revenue.groupBy("year", "municipality_key").agg(money(F.sum("amount")).alias("amount"))
           .join(_municipalities(wh, "municipality_code", "municipality_name"), "municipality_key"))
    ranked = top_k_per_group(per, ["year"], [F.desc_nulls_last("amount"), F.asc("municipality_code")], k)
    return ranked.select("year", F.col("rank").cast("int"), "municipality_code", "municipality_name", "amount")


# Level names of the revenue type roll-up, finest first.
TYPE_ROLLUP_LEVELS = ("rubric", "origin", "subcategory", "category", "total")


def revenue_rollup_type_hierarchy(wh: Warehouse, year: int = 2021) -> DataFrame:
    """Revenue of one year rolled up from rubric to category and a grand total, by codes only."""
    # Lines are summed per type before they meet the type's attributes.
    rows = (wh.fact_revenue.where(F.col("year") == F.lit(year))
            .groupBy("revenue_type_key").agg(F.sum("amount").alias("amount"))
            .join(wh.dim_revenue_type.select("revenue_type_key", "category_code", "subcategory_code",
                                             "origin_code", "rubric_code"), "revenue_type_key"))
    levels = [["category_code"], ["subcategory_code"], ["origin_code"], ["rubric_code"]]
    out = rollup_levels(rows, levels, [money(F.sum("amount")).alias("amount")], level_col="depth")
    names = F.element_at(F.array(*[F.lit(n) for n in TYPE_ROLLUP_LEVELS]), F.col("depth") + 1)
    return out.select(names.alias("level"), "category_code", "subcategory_code", "origin_code", "rubric_code", "amount")


def revenue_by_period_labels(wh: Warehouse, name: str, state: str, year: int = 2021) -> DataFrame:
    """Revenue of one municipality in one year by the calendar's half-year and quarter labels."""
    rows = for_municipality(wh, wh.fact_revenue.where(F.col("year") == F.lit(year)), name, state)
    # The calendar's size is fixed by its year range (201 years x 12 months).
    calendar = F.broadcast(wh.dim_calendar.select("calendar_key", "half_year", "quarter"))
    return (rows.join(calendar, "calendar_key").groupBy("half_year", "quarter")
            .agg(money(F.sum("amount")).alias("amount")))


def revenue_monthly_totals(wh: Warehouse) -> DataFrame:
    """Monthly revenue and line count per municipality (the batch form of the running totals)."""
    per = wh.fact_revenue.groupBy("municipality_key", "calendar_key").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
    return monthly_totals_with_codes(per, _municipalities(wh, "municipality_code"))


def monthly_totals_with_codes(per_key: DataFrame, municipalities: DataFrame) -> DataFrame:
    return (per_key.join(municipalities, "municipality_key")
            .select("municipality_code", (F.col("calendar_key") / 100).cast("int").alias("year"),
                    calendar_month("calendar_key").alias("month"), money(F.col("amount")).alias("amount"),
                    F.col("lines").cast("bigint").alias("lines")))


def approx_revenue_line_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per municipality.

    `percentile_approx` keeps a mergeable sketch per group, so a municipality
    with a third of all lines is summarised on every executor before the
    shuffle; its rank error is about 1/`accuracy` of the group's size.
    """
    rows = wh.fact_revenue.where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("municipality_key").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return (per.join(_municipalities(wh, "municipality_code"), "municipality_key")
            .select("municipality_code", F.col("lines").cast("bigint"),
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


# Levels whose codes may be relabelled: output level name and raw column.
RELABEL_LEVELS = tuple((name, src) for src, name in REVENUE_TYPE_LEVELS + FUNDING_SOURCE_PARTS)


def revenue_code_relabels(lines: DataFrame) -> DataFrame:
    """Codes seen under two or more labels, with line counts and the years of each label."""
    entries = []
    for level, src in RELABEL_LEVELS:
        code, label = split_code_label(src)
        entries.append(F.struct(F.lit(level).alias("level"), code.alias("code"), label.alias("label")))
    long = (lines.select(F.col("ano_exercicio").alias("y"), F.inline(F.array(*entries)))
            .where(F.col("code").isNotNull()))
    per_label = long.groupBy("level", "code", "label").agg(
        F.count(F.lit(1)).alias("lines"), F.min("y").alias("first_year"), F.max("y").alias("last_year"))
    # A code is relabelled when it has two or more rows here (one per label, NULL included);
    # the window runs over these per-label rows, never over raw lines.
    w = Window.partitionBy("level", "code")
    return (per_label.withColumn("__labels", F.count(F.lit(1)).over(w)).where(F.col("__labels") >= 2)
            .select("level", "code", "label", F.col("lines").cast("bigint"),
                    F.col("first_year").cast("int"), F.col("last_year").cast("int")))


@F.pandas_udf(StringType())
def name_form(names: pd.Series) -> pd.Series:
    """Comparable form of a name: Unicode NFC, outer white space stripped, lower case."""
    import unicodedata

    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def revenue_unmatched_names(lines: DataFrame, municipalities: DataFrame, feed_state: str) -> DataFrame:
    """Feed names that match no municipality of the feed state exactly.

    `near_match` flags names that differ from one only in Unicode form,
    outer spaces or case.  Lines are first counted per distinct name, so the
    Python normalisation sees each distinct name once, not every line.
    """
    names = lines.groupBy(F.col("ds_municipio").alias("raw_name")).agg(F.count(F.lit(1)).alias("lines"))
    feed = municipalities.where(F.col("sg_uf") == F.lit(feed_state)).select(F.col("no_mun_min").alias("raw_name"))
    unmatched = names.join(feed, "raw_name", "left_anti")
    forms = feed.select(name_form("raw_name").alias("form")).distinct()
    flagged = (unmatched.withColumn("form", name_form("raw_name"))
               .join(forms.withColumn("near_match", F.lit(True)), "form", "left"))
    return flagged.select("raw_name", F.col("lines").cast("bigint"),
                          F.coalesce("near_match", F.lit(False)).alias("near_match"))


def revenue_amount_parse_audit(lines: DataFrame) -> DataFrame:
    """Distinct non-NULL amount texts that do not read as a number, with line counts."""
    bad = lines.where(F.col("vl_arrecadacao").isNotNull() & ~amount_is_readable("vl_arrecadacao"))
    return bad.groupBy(F.col("vl_arrecadacao").alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def revenue_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Groups of revenue lines identical in all fourteen columns, with their size."""
    return duplicate_groups(lines.select(*REVENUE_COLUMNS)).withColumn("copies", F.col("copies").cast("bigint"))


def days_late(lines: DataFrame) -> DataFrame:
    """Add `days_late`: whole days from the end of the reference month to publication.

    The month ends at midnight starting the next month; month 13 (year-end
    closing) counts as December.  NULL when the month is NULL or outside 1-13.
    """
    m = F.col("mes_referencia")
    valid = m.between(1, 13) & F.col("ano_exercicio").between(1, 9998)
    month_end = F.add_months(F.make_date(F.col("ano_exercicio"), F.least(m, F.lit(12)), F.lit(1)), 1)
    end_ts = F.when(valid, month_end).cast("timestamp_ntz")
    micros = F.expr("timestampdiff(MICROSECOND, __end, published_at)")
    day = F.lit(86_400_000_000)
    return (lines.withColumn("__end", end_ts)
            .withColumn("days_late", F.floor(micros / day).cast("int"))
            .drop("__end"))


def late_flagged(lines: DataFrame, max_days: int = 90) -> DataFrame:
    """Add `days_late` and `late`: whether a line was published more than `max_days` after its month.

    A line with no valid reference month counts as late.
    """
    return days_late(lines.select(*REVENUE_COLUMNS)).withColumn(
        "late", F.col("days_late").isNull() | (F.col("days_late") > max_days))


def municipality_revenue_trade_drill_across(wh: Warehouse) -> DataFrame:
    """Yearly revenue, exports and imports of every feed municipality-year with revenue.

    Each star is aggregated to (municipality, year) on its own -- one row per
    member -- before the three are joined on the conformed keys.
    """
    revenue = wh.fact_revenue.groupBy("municipality_key", "year").agg(money(F.sum("amount")).alias("revenue"))
    trade = []
    for flow, alias in (("export", "exported"), ("import", "imported")):
        rows = wh.fact_trade(flow).where(F.col("municipality_key").isNotNull() & F.col("calendar_key").isNotNull())
        trade.append(rows.groupBy("municipality_key", "year").agg(F.sum("fob_value").alias(alias)))
    joined = (revenue.join(trade[0], ["municipality_key", "year"], "left")
              .join(trade[1], ["municipality_key", "year"], "left"))
    return (joined.join(_municipalities(wh, "municipality_code"), "municipality_key")
            .select("municipality_code", "year", "revenue",
                    F.coalesce("exported", F.lit(0)).cast("bigint").alias("exported"),
                    F.coalesce("imported", F.lit(0)).cast("bigint").alias("imported")))


def revenue_late_share_by_body(lines: DataFrame, max_days: int = 90) -> DataFrame:
    """Per reporting body and fiscal year: lines, late lines and their share.

    Late as in `late_flagged`: published more than `max_days`
    after the reference month ended, or without a valid month.  Shows which
    bodies publish late, the main source of restated totals.
    """
    flagged = days_late(lines.select("ds_orgao", "ano_exercicio", "mes_referencia", "published_at"))
    late = F.col("days_late").isNull() | (F.col("days_late") > max_days)
    per = flagged.groupBy(F.col("ds_orgao").alias("reporting_body"), F.col("ano_exercicio").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, F.lit(1))).alias("late_lines"))
    return per.select("reporting_body", "year", "lines", "late_lines",
                      (F.col("late_lines") / F.col("lines")).cast("double").alias("late_share"))


def revenue_yoy_growth(wh: Warehouse) -> DataFrame:
    """Yearly revenue of every feed municipality with the previous year's and the relative change.

    The window runs per municipality over its yearly totals (one row per
    year), never over lines.  `growth` is NULL without a previous year or
    when the previous total is NULL or zero.
    """
    per = wh.fact_revenue.groupBy("municipality_key", "year").agg(money(F.sum("amount")).alias("amount"))
    w = Window.partitionBy("municipality_key").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.when(prev_year == F.col("year") - 1, F.lag("amount").over(w))
    out = per.withColumn("previous_amount", prev)
    growth = F.when(F.col("previous_amount") != 0,
                    (F.col("amount") - F.col("previous_amount")).cast("double")
                    / F.col("previous_amount").cast("double"))
    return (out.join(_municipalities(wh, "municipality_code"), "municipality_key")
            .select("municipality_code", "year", "amount", "previous_amount", growth.alias("growth")))


def revenue_reporting_gaps(wh: Warehouse) -> DataFrame:
    """Runs of consecutive months without revenue, for every municipality of the feed state.

    Months run from the first to the last one that any municipality reported.
    Each municipality's reported months are put in order between the month
    before and the month after that span; where two of them are not adjacent,
    the months between are missing.
    """
    month = F.expr("calendar_key div 100 * 12 + calendar_key % 100 - 1")
    reported = wh.fact_revenue.select("municipality_key", month.cast("int").alias("month")).distinct()
    places = wh.dim_municipality.where(F.col("state_code") == F.lit(wh.feed_state)).select(
        "municipality_key", "municipality_code", "municipality_name")
    ends = F.array(reported.agg(F.min("month") - 1).scalar(), reported.agg(F.max("month") + 1).scalar())
    months = reported.unionByName(places.select("municipality_key", F.explode(ends).alias("month")))
    before = F.lag("month").over(Window.partitionBy("municipality_key").orderBy("month"))
    gaps = months.withColumn("before", before).where("month - before > 1")

    def first_day(index: str):
        return F.expr(f"make_date(cast(({index}) div 12 as int), ({index}) % 12 + 1, 1)")

    return gaps.join(places, "municipality_key").select(
        "municipality_code", "municipality_name", first_day("before + 1").alias("first_month"),
        first_day("month - 1").alias("last_month"), F.expr("month - before - 1").alias("months"))
