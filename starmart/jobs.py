"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw tables under `source_dir` (see
`starmart.sources.tables`), builds the part of the warehouse it needs and
returns a DataFrame.  Reports and audits also take the folder of a complete
build as `source_dir` and then read its stored tables.  Parameters left as None are taken from the data: the
feed state is the state whose municipality names the revenue lines match
most, and the default municipality is the feed's busiest one.  Jobs that
store tables write them under a fresh folder of the session's checkpoint
directory and return what they stored, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions import pad_code, parse_decimal_comma, period_label, split_code_label, whole_units
from starmart.functions.calendar import PeriodLabels, month_name
from starmart.functions.codes import ALL_DIGITS
from starmart.functions.keys import hash_key
from starmart.operators.filters import drop_null_keys, filter_any_null
from starmart.operators.lookup import lookup
from starmart.plans import checks, reports, revenue, trade
from starmart.plans import dimensions as dims
from starmart.plans import facts as fact_plans
from starmart.plans.upkeep import recover_revenue_rejects
from starmart.plans.warehouse import (
    Warehouse,
    build_warehouse,
    busiest_feed_municipality,
    is_stored_build,
    stored_row_counts,
    write_revenue_parts,
)
from starmart.sources import csv as csv_io
from starmart.sources.lake import land_trade_lines, read_lake, with_flow
from starmart.sources.parquet import overwrite_table, read_table, save_result, write_outcomes
from starmart.sources.tables import RAW_TABLE_NAMES, REVENUE_COLUMNS, TRADE_COLUMNS, TRADE_FLOWS, RawTables
from starmart.workspace import fresh_folder


def open_warehouse(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> Warehouse:
    """The warehouse stored in `source_dir`, or else defined lazily over the raw tables there."""
    if is_stored_build(spark, source_dir):
        return Warehouse.load(spark, source_dir, feed_state=feed_state)
    return Warehouse.from_raw(RawTables(spark, source_dir), feed_state=feed_state)


def _place(wh: Warehouse, municipality: str | None, state: str | None) -> tuple[str, str]:
    if municipality is None or state is None:
        name, found = busiest_feed_municipality(wh, state)
        return municipality or name, state or found
    return municipality, state


# -- dimensions ---------------------------------------------------------------

class LoadCountError(ValueError):
    """A load's stored rows do not add up to its input lines."""


def _write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write `df` and return how many rows were written, counted during the write."""
    written = Observation()
    overwrite_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path, partition_by)
    return written.get["rows"]


def _stored(spark: SparkSession, df: DataFrame, job: str, partition_by: list[str] | None = None) -> DataFrame:
    path = f"{fresh_folder(spark, job)}/{job}"
    overwrite_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _expect(what: str, got: int, expected: int) -> None:
    if got != expected:
        raise LoadCountError(f"{what}: {got} rows where {expected} were expected")


def _stored_trade_fact(spark: SparkSession, source_dir: str, flow: str) -> DataFrame:
    wh = open_warehouse(spark, source_dir)
    path = f"{fresh_folder(spark, f'fact_{flow}')}/fact_{flow}"
    stored = _write_counted(wh.fact_trade(flow), path, ["year"])
    _expect(f"fact_{flow}", stored, wh.raw.trade(flow).count())
    return spark.read.schema(fact_plans.FACT_TRADE_SCHEMA).parquet(path).select(*fact_plans.FACT_TRADE_COLUMNS)


def _unique_or_fail(df: DataFrame, columns: Sequence[str], what: str) -> None:
    dup = df.groupBy(*columns).count().where(F.col("count") > 1).collect()
    if dup:
        raise _key_error(what, columns, dup)


def _key_error(what: str, columns: Sequence[str], rows) -> ValueError:
    """The error raised when a stored dimension repeats a key, naming the keys."""
    keys = ", ".join("|".join("" if r[c] is None else str(r[c]) for c in columns) for r in rows)
    return ValueError(f"{what}: repeated {','.join(columns)}: {keys}")


def dim_calendar(spark: SparkSession, source_dir: str, first_year: int = 1900, last_year: int = 2100) -> DataFrame:
    """Every month of the year range with half-year, bimester and quarter labels."""
    return dims.dim_calendar(spark, first_year, last_year)


def dim_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region, state and municipality in one row per municipality of a known state; stored."""
    wh = open_warehouse(spark, source_dir)
    stored = _stored(spark, wh.dim_municipality, "dim_municipality")
    _unique_or_fail(stored, ["municipality_code"], "dim_municipality")
    return stored


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries with code, ISO-3 code and two names; stored."""
    wh = open_warehouse(spark, source_dir)
    stored = _stored(spark, wh.dim_country, "dim_country")
    _unique_or_fail(stored, ["country_code"], "dim_country")
    return stored


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per goods heading with chapter and section; stored."""
    return _stored(spark, open_warehouse(spark, source_dir).dim_product, "dim_product")


def dim_revenue_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six-level revenue type hierarchy derived from the revenue lines; stored."""
    return _stored(spark, open_warehouse(spark, source_dir).dim_revenue_type, "dim_revenue_type")


def dim_funding_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fund and earmark pairs derived from the revenue lines; stored."""
    return _stored(spark, open_warehouse(spark, source_dir).dim_funding_source, "dim_funding_source")


def surrogate_key_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funding source members with keys computed from their natural key alone."""
    return dims.funding_source_keys(RawTables(spark, source_dir).revenue_lines)


# -- facts ----------------------------------------------------------------------

def fact_revenue(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Revenue lines with their four keys and parsed amount, stored by year; unresolved lines stored beside them.

    Lines are resolved and written once.  The job fails unless stored facts and
    rejects add up to the input lines.
    """
    wh = open_warehouse(spark, source_dir, feed_state)
    parts = write_revenue_parts(fresh_folder(spark, "fact_revenue"), wh.resolved_revenue)
    _expect("fact_revenue and rejects", sum(rows for _, rows, _, _ in parts), wh.raw.revenue_lines.count())
    path = {name: path for name, _, path, _ in parts}["fact_revenue"]
    return spark.read.schema(fact_plans.FACT_REVENUE_SCHEMA).parquet(path).select(*fact_plans.FACT_REVENUE_COLUMNS)


def fact_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import lines with product, country, month and municipality keys, none dropped; stored by year.

    The stored rows are counted during the write and must equal the input lines.
    """
    return _stored_trade_fact(spark, source_dir, "import")


def fact_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export lines with product, country, month and municipality keys, none dropped; stored by year.

    The stored rows are counted during the write and must equal the input lines.
    """
    return _stored_trade_fact(spark, source_dir, "export")


def revenue_rejects_quarantine(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Revenue lines the fact load drops, with the keys they failed; stored as a quarantine table."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return _stored(spark, wh.revenue_rejects, "revenue_rejects")


def warehouse_build(spark: SparkSession, source_dir: str, feed_state: str | None = None,
                    target: str | None = None) -> DataFrame:
    """Build and store the nine tables in a fresh build folder; one row per table with its row count."""
    root = target or fresh_folder(spark, "warehouse")
    folder = build_warehouse(RawTables(spark, source_dir), root, feed_state=feed_state)
    return stored_row_counts(spark, folder)


# -- audits and checks ----------------------------------------------------------

def audit_revenue_nulls(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Revenue fact rows with a NULL key or amount (kept lines whose amount did not parse)."""
    return checks.audit_revenue_nulls(open_warehouse(spark, source_dir, feed_state))


def audit_trade_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import fact rows with a NULL calendar, country or product key, weight or value."""
    return checks.audit_trade_nulls(open_warehouse(spark, source_dir), "import")


def audit_fact_nulls_all_keys(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Per fact, rows with a NULL in any key or measure, and the NULLs of each key."""
    return checks.audit_fact_nulls_all_keys(open_warehouse(spark, source_dir, feed_state))


def dimension_key_uniqueness_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code-level natural keys that identify more than one dimension row."""
    return checks.dimension_key_uniqueness(open_warehouse(spark, source_dir))


def fact_conservation_check(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Per fact: input, loaded and rejected rows and measure totals, which must add up."""
    return checks.fact_conservation(open_warehouse(spark, source_dir, feed_state))


def product_heading_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods headings whose subheadings disagree on a heading, chapter or section attribute."""
    return checks.product_heading_conflicts(RawTables(spark, source_dir).products_sh)


def municipality_namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipality names found in two or more states, with those states."""
    return checks.municipality_namesakes(RawTables(spark, source_dir).municipalities)


def stored_warehouse_key_check(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Per key column of a stored warehouse's facts: rows without a key or dimension row, and members never used.

    From a folder of raw tables, the warehouse is built and stored first.
    """
    folder = source_dir
    if not is_stored_build(spark, folder):
        folder = build_warehouse(RawTables(spark, source_dir), fresh_folder(spark, "warehouse"), feed_state=feed_state)
    return checks.fact_key_references(Warehouse.load(spark, folder))


def revenue_rejects_recover(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Rejected revenue lines whose municipality is only written differently, loaded into the stored fact.

    From a folder of raw tables, the warehouse is built and stored first.
    """
    folder = source_dir
    if not is_stored_build(spark, folder):
        folder = build_warehouse(RawTables(spark, source_dir), fresh_folder(spark, "warehouse"), feed_state=feed_state)
    return recover_revenue_rejects(spark, folder)


# -- the municipality reports -------------------------------------------------------

def rollup_revenue_by_year(spark: SparkSession, source_dir: str, municipality: str | None = None,
                           state: str | None = None, feed_state: str | None = None) -> DataFrame:
    """Yearly revenue of one municipality in whole units, ordered by year."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return reports.rollup_revenue_by_year(wh, *_place(wh, municipality, state))


def rollup_exports_by_section(spark: SparkSession, source_dir: str, municipality: str | None = None,
                              state: str | None = None, section: str = "XVI") -> DataFrame:
    """Yearly export value of one municipality for one goods section, ordered by year."""
    wh = open_warehouse(spark, source_dir)
    return reports.rollup_exports_by_section(wh, *_place(wh, municipality, state), section=section)


def member_lookup(spark: SparkSession, source_dir: str, municipality: str | None = None) -> DataFrame:
    """Every municipality with the given name, in any state."""
    wh = open_warehouse(spark, source_dir)
    return reports.member_lookup(wh, _place(wh, municipality, None)[0] if municipality is None else municipality)


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (section label, section code, product key): one row per heading."""
    return reports.distinct_members(open_warehouse(spark, source_dir))


def imports_by_section_ranked(spark: SparkSession, source_dir: str, municipality: str | None = None,
                              state: str | None = None) -> DataFrame:
    """Import value of one municipality per goods section over all years, largest first."""
    wh = open_warehouse(spark, source_dir)
    return reports.imports_by_section_ranked(wh, *_place(wh, municipality, state))


def slice_dice_imports(spark: SparkSession, source_dir: str, municipality: str | None = None,
                       state: str | None = None, heading: int | None = None) -> DataFrame:
    """Yearly import value of one municipality for one heading number (by default its top import), ordered by year."""
    wh = open_warehouse(spark, source_dir)
    return reports.slice_dice_imports(wh, *_place(wh, municipality, state), heading=heading)


def revenue_by_origin(spark: SparkSession, source_dir: str, municipality: str | None = None,
                      state: str | None = None, year: int = 2021, feed_state: str | None = None) -> DataFrame:
    """Revenue of one municipality in one year per revenue origin, to two decimal places."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return reports.revenue_by_origin(wh, *_place(wh, municipality, state), year=year)


def drill_across_trade_balance(spark: SparkSession, source_dir: str, municipality: str | None = None,
                               state: str | None = None) -> DataFrame:
    """Yearly exports, imports and balance of one municipality, years with both flows."""
    wh = open_warehouse(spark, source_dir)
    return reports.drill_across_trade_balance(wh, *_place(wh, municipality, state))


def drill_across_full_outer(spark: SparkSession, source_dir: str, municipality: str | None = None,
                            state: str | None = None) -> DataFrame:
    """Yearly trade balance of one municipality over every year with either flow."""
    wh = open_warehouse(spark, source_dir)
    return reports.drill_across_trade_balance(wh, *_place(wh, municipality, state), full=True)


def rollup_subtotals(spark: SparkSession, source_dir: str, municipality: str | None = None,
                     state: str | None = None) -> DataFrame:
    """Export value of one municipality by year and section, with year subtotals and a total."""
    wh = open_warehouse(spark, source_dir)
    return reports.rollup_subtotals(wh, *_place(wh, municipality, state))


def pivot_wide(spark: SparkSession, source_dir: str, municipality: str | None = None, state: str | None = None,
               year: int = 2021, feed_state: str | None = None) -> DataFrame:
    """Revenue of one municipality in one year per origin, one column per month."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return reports.pivot_wide(wh, *_place(wh, municipality, state), year=year)


def dice_member_list(spark: SparkSession, source_dir: str, municipality: str | None = None,
                     state: str | None = None, sections: Sequence[str] = ("I", "II", "XVI")) -> DataFrame:
    """Exported net weight of one municipality by year for a list of goods sections."""
    wh = open_warehouse(spark, source_dir)
    return reports.dice_member_list(wh, *_place(wh, municipality, state), sections=sections)


def slice_by_surrogate_key(spark: SparkSession, source_dir: str, product_key: int | None = None,
                           municipality_key: int | None = None, municipality: str | None = None,
                           state: str | None = None) -> DataFrame:
    """Import rows of known product and municipality keys.

    Without keys, the municipality's key is looked up by name and state, and
    the product key is that of the heading it imports on the most lines.
    """
    wh = open_warehouse(spark, source_dir)
    if municipality_key is None:
        name, st = _place(wh, municipality, state)
        municipality_key = reports.municipality_rows(wh, name, st).first()["municipality_key"]
    if product_key is None:
        top = (wh.fact_import.where((F.col("municipality_key") == F.lit(municipality_key))
                                    & F.col("product_key").isNotNull())
               .groupBy("product_key").count().orderBy(F.desc("count"), "product_key").first())
        product_key = top["product_key"] if top else 0
    return reports.slice_by_surrogate_key(wh, product_key, municipality_key)


def top_imported_products(spark: SparkSession, source_dir: str, municipality: str | None = None,
                          state: str | None = None, k: int = 10) -> DataFrame:
    """The k goods headings one municipality imports most by value, ranked."""
    wh = open_warehouse(spark, source_dir)
    return reports.top_imported_products(wh, *_place(wh, municipality, state), k=k)


def revenue_by_period_labels(spark: SparkSession, source_dir: str, municipality: str | None = None,
                             state: str | None = None, year: int = 2021, feed_state: str | None = None) -> DataFrame:
    """Revenue of one municipality in one year by half-year and quarter label."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return revenue.revenue_by_period_labels(wh, *_place(wh, municipality, state), year=year)


# -- feed-wide revenue analytics ------------------------------------------------------

def revenue_by_municipality_year(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Yearly revenue and line count of every feed municipality."""
    return revenue.revenue_by_municipality_year(open_warehouse(spark, source_dir, feed_state))


def revenue_by_funding_source_year(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Yearly revenue and line count per funding source (fund and earmark)."""
    return revenue.revenue_by_funding_source_year(open_warehouse(spark, source_dir, feed_state))


def top_municipalities_by_revenue(spark: SparkSession, source_dir: str, k: int = 10,
                                  feed_state: str | None = None) -> DataFrame:
    """For every year, the k feed municipalities that collected the most."""
    return revenue.top_municipalities_by_revenue(open_warehouse(spark, source_dir, feed_state), k=k)


def revenue_rollup_type_hierarchy(spark: SparkSession, source_dir: str, year: int = 2021,
                                  feed_state: str | None = None) -> DataFrame:
    """Revenue of one year rolled up from rubric to category and a grand total."""
    return revenue.revenue_rollup_type_hierarchy(open_warehouse(spark, source_dir, feed_state), year=year)


def approx_revenue_line_quantiles(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per municipality."""
    return revenue.approx_revenue_line_quantiles(open_warehouse(spark, source_dir, feed_state))


def municipality_revenue_trade_drill_across(spark: SparkSession, source_dir: str,
                                            feed_state: str | None = None) -> DataFrame:
    """Yearly revenue, exports and imports of every feed municipality."""
    return revenue.municipality_revenue_trade_drill_across(open_warehouse(spark, source_dir, feed_state))


def revenue_reporting_gaps(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Runs of consecutive months for which a municipality of the feed state has no revenue."""
    return revenue.revenue_reporting_gaps(open_warehouse(spark, source_dir, feed_state))


def revenue_code_relabels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and funding codes seen under two or more labels, with the years of each."""
    return revenue.revenue_code_relabels(RawTables(spark, source_dir).revenue_lines)


def revenue_unmatched_names(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Feed names matching no municipality of the feed state, flagged when only the form differs."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return revenue.revenue_unmatched_names(wh.raw.revenue_lines, wh.raw.municipalities, wh.feed_state)


def revenue_amount_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amount texts that do not read as a number, with line counts."""
    return revenue.revenue_amount_parse_audit(RawTables(spark, source_dir).revenue_lines)


def revenue_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of revenue lines identical in every column, with their size."""
    return revenue.revenue_duplicate_lines(RawTables(spark, source_dir).revenue_lines)


def revenue_late_rows_split(spark: SparkSession, source_dir: str, max_days: int = 90) -> DataFrame:
    """Late revenue lines, written to a side table and returned; on-time lines go to the load."""
    lines = revenue.late_flagged(RawTables(spark, source_dir).revenue_lines, max_days)
    _, path = write_outcomes(lines, fresh_folder(spark, "revenue_late_rows"), "late")[True]
    return spark.read.parquet(path).select(*REVENUE_COLUMNS, "days_late")


# -- trade analytics --------------------------------------------------------------

def trade_code_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trade codes that lost leading zeros, their padded form and line counts."""
    return trade.trade_code_normalization(RawTables(spark, source_dir))


def trade_balance_all_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly exports, imports and balance of every municipality-year with both flows."""
    return trade.trade_balance_all_municipalities(open_warehouse(spark, source_dir))


def exports_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly exported weight, value and line count per destination country."""
    return trade.exports_by_country_year(open_warehouse(spark, source_dir))


def export_specialization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods sections in which each municipality's exports are specialised, per year."""
    return trade.export_specialization(open_warehouse(spark, source_dir))


def trade_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lines, weight and value per flow, over all municipalities."""
    return trade.trade_monthly_totals(open_warehouse(spark, source_dir))


def trade_value_per_kg_by_heading(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly exported value per kilogram of every goods heading."""
    return trade.trade_value_per_kg_by_heading(open_warehouse(spark, source_dir))


def trade_rollup_region_state(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """Export value of one year rolled up municipality > state > region > total."""
    return trade.trade_rollup_region_state(open_warehouse(spark, source_dir), year=year)


def trade_rollup_product_hierarchy(spark: SparkSession, source_dir: str, year: int = 2021) -> DataFrame:
    """Import value of one year rolled up heading > chapter > section > total."""
    return trade.trade_rollup_product_hierarchy(open_warehouse(spark, source_dir), year=year)


def top_partner_countries_per_state(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """For every state and flow, the k partner countries with the largest value."""
    return trade.top_partner_countries_per_state(open_warehouse(spark, source_dir), k=k)


def top_products_per_municipality(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """For every municipality, the k goods headings it imports most by value."""
    return trade.top_products_per_municipality(open_warehouse(spark, source_dir), k=k)


def approx_distinct_headings_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct headings traded per flow and municipality."""
    return trade.approx_distinct_headings_by_municipality(open_warehouse(spark, source_dir))


def trade_unresolved_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trade codes that found no dimension row, per flow and key kind, with lines and value."""
    return trade.trade_unresolved_keys(open_warehouse(spark, source_dir))


def trade_duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical trade lines within a flow, with their size."""
    return trade.trade_duplicate_lines(RawTables(spark, source_dir))


def trade_lines_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate both flows: valid lines and quarantined lines (with reasons) are stored; returns the quarantine."""
    raw = RawTables(spark, source_dir)
    checked = trade.validate_trade_lines(raw)
    stored = write_outcomes(checked.withColumn("valid", F.size("reasons") == 0), fresh_folder(spark, "trade_validation"),
                            "valid", ["flow"])
    _expect("valid + quarantined trade lines", sum(rows for rows, _ in stored.values()),
            raw.trade_imports.count() + raw.trade_exports.count())
    return spark.read.schema(checked.schema).parquet(stored[False][1]).select("flow", *TRADE_COLUMNS, "reasons")


def lake_land_partitioned(spark: SparkSession, source_dir: str, lake: str | None = None) -> DataFrame:
    """Land both flows into a lake partitioned by flow and year, and read the whole lake back."""
    raw = RawTables(spark, source_dir)
    lake = lake or f"{fresh_folder(spark, 'lake')}/trade"
    for flow in TRADE_FLOWS:
        land_trade_lines(with_flow(raw.trade(flow), flow), lake)
    return read_lake(spark, lake)


def reload_trade_year(spark: SparkSession, fact_path: str, wh: Warehouse, lines: DataFrame, year: int) -> None:
    """Replace partition `year` of a stored trade fact with the fact rows of `lines` of that year.

    Only the rows whose resolved calendar year is `year` are written: other years and the NULL-year partition
    stay untouched, and repeating the reload gives the same table.
    """
    lines_of_year = lines.where(F.col("co_ano") == F.lit(year))
    rows = fact_plans.build_trade_fact(lines_of_year, wh.dim_product, wh.dim_country, wh.dim_municipality)
    # The year's own folder is overwritten, so a reload without lines clears it.
    overwrite_table(rows.where(F.col("year") == F.lit(year)).drop("year"), f"{fact_path.rstrip('/')}/year={year}")


# -- exports, SQL and the report suite ------------------------------------------------------

BALANCE_SCHEMA = "year int, exported bigint, imported bigint, balance bigint"


def result_export_csv(spark: SparkSession, source_dir: str, municipality: str | None = None,
                      state: str | None = None, path: str | None = None) -> DataFrame:
    """Save the yearly trade balance as CSV with a header; returns the saved rows read back."""
    balance = drill_across_trade_balance(spark, source_dir, municipality, state)
    path = path or f"{fresh_folder(spark, 'exports')}/trade_balance_csv"
    csv_io.write_result_csv(balance.coalesce(1), path)
    return csv_io.read_result_csv(spark, path, BALANCE_SCHEMA).orderBy("year")


def register_views(wh: Warehouse) -> list[str]:
    """Register the nine tables as temporary views under their names."""
    names = []
    for name in ("dim_calendar", "dim_municipality", "dim_country", "dim_product", "dim_revenue_type",
                 "dim_funding_source", "fact_revenue", "fact_import", "fact_export"):
        wh.table(name).createOrReplaceTempView(name)
        names.append(name)
    return names


# An ad-hoc question over the views: what each region exports most, by chapter.
REGION_CHAPTERS_SQL = """
WITH totals AS (
    SELECT region_name, chapter_code, SUM(fob_value) AS exported
    FROM fact_export
    JOIN dim_product USING (product_key)
    JOIN dim_municipality USING (municipality_key)
    WHERE year BETWEEN :first_year AND :last_year
    GROUP BY ALL
)
SELECT region_name, chapter_code, exported,
       CAST(100 * exported / SUM(exported) OVER (PARTITION BY region_name) AS DECIMAL(5,2)) AS percent
FROM totals
"""


def sql_over_views(spark: SparkSession, source_dir: str, sql: str = REGION_CHAPTERS_SQL,
                   args: dict | None = None) -> DataFrame:
    """Register the warehouse as views and answer parameterised SQL over them."""
    wh = open_warehouse(spark, source_dir)
    register_views(wh)
    if args is None:
        args = {"first_year": 2019, "last_year": 2021}
    return spark.sql(sql, args=args)


def report_suite_export(spark: SparkSession, source_dir: str, municipality: str | None = None,
                        state: str | None = None, section: str = "XVI", heading: int | None = None, year: int = 2021,
                        feed_state: str | None = None) -> DataFrame:
    """Run the ten audit and OLAP statements over a stored warehouse; save three results.

    Returns one row per statement with the number of rows it returned.
    """
    raw = RawTables(spark, source_dir)
    lazy = Warehouse.from_raw(raw, feed_state)
    feed = lazy.feed_state
    name, st = _place(lazy, municipality, state)
    folder = build_warehouse(raw, fresh_folder(spark, "warehouse"), feed_state=feed)
    wh = Warehouse.load(spark, folder, feed_state=feed)
    statements = {
        "audit_revenue_nulls": checks.audit_revenue_nulls(wh),
        "audit_trade_nulls": checks.audit_trade_nulls(wh),
        "rollup_revenue_by_year": reports.rollup_revenue_by_year(wh, name, st),
        "rollup_exports_by_section": reports.rollup_exports_by_section(wh, name, st, section),
        "member_lookup": reports.member_lookup(wh, name),
        "distinct_members": reports.distinct_members(wh),
        "imports_by_section_ranked": reports.imports_by_section_ranked(wh, name, st),
        "slice_dice_imports": reports.slice_dice_imports(wh, name, st, heading),
        "revenue_by_origin": reports.revenue_by_origin(wh, name, st, year),
        "drill_across_trade_balance": reports.drill_across_trade_balance(wh, name, st),
    }
    out = f"{folder}/query_output"
    counts = []
    for query, df in statements.items():
        if query in ("rollup_revenue_by_year", "rollup_exports_by_section", "drill_across_trade_balance"):
            save_result(df, f"{out}/{query}")
            counts.append((query, spark.read.parquet(f"{out}/{query}").count()))
        else:
            counts.append((query, df.count()))
    return spark.createDataFrame(counts, "query_name string, row_count bigint")


# -- operator showcases over the raw tables -------------------------------------------------

def split_code_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct `code - label` texts of the revenue feed, of all eight columns, split into code and label."""
    columns = [name for name, _ in (*dims.REVENUE_TYPE_LEVELS, *dims.FUNDING_SOURCE_PARTS)]
    texts = RawTables(spark, source_dir).revenue_lines.select(*columns).distinct()
    code, label = split_code_label("text")
    return texts.select(F.explode(F.array(*columns)).alias("text")).distinct().select(
        "text", code.alias("code"), label.alias("label"))


def parse_decimal_comma_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct amount text of the feed with the decimal it reads as."""
    return (RawTables(spark, source_dir).revenue_lines
            .select("vl_arrecadacao", parse_decimal_comma("vl_arrecadacao").alias("amount")).distinct())


def period_labels_job(spark: SparkSession, source_dir: str, labels: PeriodLabels = PeriodLabels()) -> DataFrame:
    """Line counts per reference month of the feed with its name and period labels, NULL if it is not in the calendar."""
    lines = RawTables(spark, source_dir).revenue_lines
    per = lines.groupBy(F.col("mes_referencia").alias("month")).agg(F.count(F.lit(1)).alias("lines"))
    month = F.when(F.col("month").between(1, 12), F.col("month"))
    return per.select(
        "month", month_name(month, labels.month_names).alias("month_name"),
        period_label(month, labels.half_year_span, labels.half_year_suffix).alias("half_year"),
        period_label(month, labels.bimester_span, labels.bimester_suffix).alias("bimester"),
        period_label(month, labels.quarter_span, labels.quarter_suffix).alias("quarter"),
        "lines").orderBy("month")


def cast_whole_units_job(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Feed revenue per year in whole units (truncated toward zero)."""
    wh = open_warehouse(spark, source_dir, feed_state)
    return wh.fact_revenue.groupBy("year").agg(whole_units(F.sum("amount")).alias("amount")).orderBy("year")


def filter_any_null_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import fact rows with a NULL key or measure."""
    wh = open_warehouse(spark, source_dir)
    return filter_any_null(wh.fact_import, list(fact_plans.FACT_TRADE_COLUMNS[:-1]))


def drop_null_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export fact rows whose four keys all resolved."""
    wh = open_warehouse(spark, source_dir)
    return drop_null_keys(wh.fact_export, ["product_key", "country_key", "calendar_key", "municipality_key"])


def dedupe_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods list reduced to one row per heading, the lowest subheading winning."""
    return dims.dim_product(RawTables(spark, source_dir).products_sh).drop("product_key")


def parquet_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue lines as stored in Parquet; what a caller filters or leaves out is not read."""
    return read_table(spark, f"{source_dir.rstrip('/')}/revenue_lines.parquet")


def result_export_parquet(spark: SparkSession, source_dir: str, municipality: str | None = None,
                          state: str | None = None, path: str | None = None) -> DataFrame:
    """Save the yearly trade balance as its own Parquet folder; returns it read back."""
    balance = drill_across_trade_balance(spark, source_dir, municipality, state)
    path = path or f"{fresh_folder(spark, 'exports')}/trade_balance_parquet"
    save_result(balance, path)
    return read_table(spark, path).orderBy("year")


# Warehouse names of the raw trade columns.
TRADE_RENAMES = (("co_ano", "year"), ("co_mes", "month"), ("sh4", "heading_code"), ("co_pais", "country_code"),
                 ("sg_uf_mun", "state_code"), ("co_mun", "municipality_code"), ("kg_liquido", "net_kg"),
                 ("vl_fob", "fob_value"))


def project_rename_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import lines with the warehouse's column names, publication time dropped."""
    lines = RawTables(spark, source_dir).trade_imports
    return lines.select(*[F.col(src).alias(dst) for src, dst in TRADE_RENAMES])


def surrogate_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every goods heading with its surrogate key (a hash of the heading code)."""
    return dims.dim_product(RawTables(spark, source_dir).products_sh).select("heading_code", "product_key")


def filter_slice_job(spark: SparkSession, source_dir: str, municipality: str | None = None,
                     state: str | None = None) -> DataFrame:
    """Export fact rows of one municipality, fixed by name and state."""
    wh = open_warehouse(spark, source_dir)
    return reports.for_municipality(wh, wh.fact_export, *_place(wh, municipality, state))


def filter_dice_job(spark: SparkSession, source_dir: str, municipality: str | None = None,
                    state: str | None = None, sections: Sequence[str] = ("XVI", "XVII"),
                    years: Sequence[int] = tuple(range(2015, 2024))) -> DataFrame:
    """Import fact rows of one municipality restricted to some sections and years."""
    wh = open_warehouse(spark, source_dir)
    rows = reports.for_municipality(wh, wh.fact_import.where(F.col("year").isin(list(years))),
                                    *_place(wh, municipality, state))
    products = wh.dim_product.where(F.col("section_code").isin(list(sections))).select("product_key")
    return rows.join(products, "product_key", "left_semi")


def code_match_numeric_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw import heading codes matched to goods headings by number, leading zeros ignored.

    Both sides are padded to the heading width and compared as text, so the
    comparison needs no cast of the column.  Lines per (raw code, heading).
    """
    wh = open_warehouse(spark, source_dir)
    lines = wh.raw.trade_imports.where(F.col("sh4").rlike(ALL_DIGITS))
    headings = wh.dim_product.where(F.col("heading_code").rlike(ALL_DIGITS)).select(
        "heading_code", pad_code("heading_code", 4).alias("padded"))
    per_code = lines.groupBy("sh4").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    matched = per_code.join(headings,
                            pad_code("sh4", 4) == F.col("padded"))
    return matched.select(F.col("sh4").alias("raw_value"), "heading_code", "lines")


def lookup_null_safe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines per subitem text, looked up by that text alone with NULL matching NULL.

    Lines are counted per text first, so only distinct texts are joined.
    """
    lines = RawTables(spark, source_dir).revenue_lines
    code, label = split_code_label("ds_subalinea")
    subitems = lines.select("ds_subalinea").distinct().select(
        F.col("ds_subalinea").alias("text"), hash_key(["ds_subalinea"]).alias("subitem_key"), code.alias("code"),
        label.alias("label"))
    counts = lines.groupBy("ds_subalinea").agg(F.count("*").alias("lines"))
    return lookup(counts, subitems, [(F.col("ds_subalinea"), "text")], ["subitem_key", "code", "label"]).select(
        "subitem_key", "code", "label", "lines")


def lookup_null_safe_composite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lines matched to revenue types on all twelve split attributes, NULL matching NULL.

    A join-based check of the in-place type keys: per type key, the lines the
    composite lookup resolves and whether the lookup found the same key.
    Lines are counted per combination of texts first.
    """
    raw = RawTables(spark, source_dir)
    types = dims.dim_revenue_type(raw.revenue_lines)
    counts = raw.revenue_lines.groupBy(*(name for name, _ in dims.REVENUE_TYPE_LEVELS)).agg(F.count("*").alias("n"))
    counts = counts.select(dims.revenue_type_key().alias("line_key"), *dims.revenue_type_columns(), "n")
    pairs = [(F.col(a), a) for a in dims.REVENUE_TYPE_ATTRIBUTES]
    resolved = lookup(counts, types, pairs, ["revenue_type_key"], null_safe=True)
    return (resolved.groupBy("revenue_type_key")
            .agg(F.sum("n").alias("lines"), F.bool_and(F.col("line_key") == F.col("revenue_type_key")).alias("same_key")))


def join_star_job(spark: SparkSession, source_dir: str, municipality: str | None = None,
                  state: str | None = None) -> DataFrame:
    """Import lines of one municipality with the attributes of all four dimensions joined in."""
    wh = open_warehouse(spark, source_dir)
    rows = reports.for_municipality(wh, drop_null_keys(wh.fact_import, ["product_key", "country_key",
                                                                        "calendar_key"]),
                                    *_place(wh, municipality, state))

    def dim(name: str, *columns: str) -> DataFrame:
        return wh.table(name).select(*columns)

    return (rows.join(dim("dim_product", "product_key", "heading_code", "section_code"), "product_key")
            .join(dim("dim_country", "country_key", "country_code", "country_name"), "country_key")
            .join(F.broadcast(wh.dim_calendar.select("calendar_key", "month", "quarter")), "calendar_key")
            .join(dim("dim_municipality", "municipality_key", "municipality_code", "state_code"), "municipality_key")
            .select("year", "month", "quarter", "municipality_code", "state_code", "heading_code", "section_code",
                    "country_code", "country_name", "net_kg", "fob_value"))


def count_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table (0 for an empty one)."""
    raw = RawTables(spark, source_dir)
    parts = [raw.read(name).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(name).alias("table_name"), "rows") for name in RAW_TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)


def revenue_late_share_by_body(spark: SparkSession, source_dir: str, max_days: int = 90) -> DataFrame:
    """Per reporting body and fiscal year, how many revenue lines were published late."""
    return revenue.revenue_late_share_by_body(RawTables(spark, source_dir).revenue_lines, max_days)


def revenue_yoy_growth(spark: SparkSession, source_dir: str, feed_state: str | None = None) -> DataFrame:
    """Yearly revenue of every feed municipality with its change against the previous year."""
    return revenue.revenue_yoy_growth(open_warehouse(spark, source_dir, feed_state))


def trade_port_concentration(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Per flow and year, the share of value handled by the k busiest municipalities."""
    return trade.trade_port_concentration(open_warehouse(spark, source_dir), k=k)
