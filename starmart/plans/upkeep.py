"""Changes to a stored warehouse: newly published lines and repaired revenue lines.

Rows are added as new parts of the stored tables.  All parts of one change
are recorded in the manifest by one write, so a change that was stopped
leaves the warehouse as it was and can simply be run again.  Stored rows and
keys never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.amounts import money
from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.plans.revenue import name_form
from starmart.plans.warehouse import (
    REJECTS,
    TEXTS,
    Warehouse,
    record_parts,
    recorded,
    stored_row_counts,
    write_part,
    write_revenue_parts,
)
from starmart.sources.tables import RawTables


def refresh_warehouse(folder: str, delivered: RawTables, delivery: str) -> DataFrame:
    """Add the feed lines of `delivered` to the build in `folder`: (table_name, rows_before, rows_added, row_count).

    `delivery` names this delivery; one that the warehouse already has adds
    nothing.  Revenue types and funding sources that are not stored yet join
    their dimensions; municipalities, countries and goods stay as stored.
    """
    spark = delivered.spark
    wh = Warehouse.load(spark, folder)
    before, entry = stored_row_counts(spark, folder), f"_delivery:{delivery}"
    if not recorded(spark, folder, entry):
        lookup = dims.revenue_municipality_lookup(wh.dim_municipality, wh.feed_state)
        resolved = facts.resolve_revenue_lines(delivered.revenue_lines, lookup)
        texts = write_part(folder, TEXTS, dims.revenue_texts(delivered.revenue_lines))
        parts, delivered_texts = [(TEXTS, *texts, False)], spark.read.parquet(texts[1])
        new = {
            "dim_revenue_type": dims.dim_revenue_type(delivered_texts).join(wh.dim_revenue_type, "revenue_type_key", "left_anti"),
            "dim_funding_source": dims.dim_funding_source(delivered_texts).join(
                wh.dim_funding_source, "funding_source_key", "left_anti"),
        }
        for flow in ("import", "export"):
            new[f"fact_{flow}"] = facts.build_trade_fact(delivered.trade(flow), wh.dim_product, wh.dim_country,
                                                         wh.dim_municipality)
        parts += [(name, *write_part(folder, name, rows, ["year"] if name.startswith("fact") else None), False)
                  for name, rows in new.items()]
        parts += write_revenue_parts(folder, resolved)
        record_parts(spark, folder, [part for part in parts if part[1]] + [(entry, 0, None, False)])
    after = stored_row_counts(spark, folder)
    return before.withColumnRenamed("row_count", "rows_before").join(after, "table_name").select(
        "table_name", "rows_before", (F.col("row_count") - F.col("rows_before")).alias("rows_added"), "row_count")


def recover_revenue_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load rejected revenue lines whose municipality is only written differently into the stored fact.

    A line qualifies if its municipality was all that failed, and its name
    equals that of exactly one municipality of the feed state apart from
    Unicode form, outer white space and case.  The other rejects stay.
    Returns municipality_code, municipality_name, lines and amount of what was
    recovered; a second run recovers nothing.
    """
    wh = Warehouse.load(spark, folder)
    rejects = wh.table(REJECTS)
    places = wh.dim_municipality.where(F.col("state_code") == F.lit(wh.feed_state))
    forms = (places.groupBy(name_form("municipality_display_name").alias("form"))
             .agg(F.count("*").alias("places"), F.first("municipality_key").alias("municipality_key")).where("places = 1"))
    only_name = F.col("reasons") == F.array(F.lit("municipality"))
    names = rejects.where(only_name).select("ds_municipio").distinct().withColumn("form", name_form("ds_municipio"))
    found = names.join(forms, "form").select(F.col("ds_municipio").alias("municipality_display_name"), "municipality_key")
    recovered = facts.build_revenue_fact(rejects.where(only_name).drop("reasons"), found)
    rows, path = write_part(folder, "fact_revenue", recovered, ["year"])
    if rows:
        left = rejects.join(found, only_name & (F.col("ds_municipio") == F.col("municipality_display_name")), "left_anti")
        kept, kept_path = write_part(folder, REJECTS, left)
        record_parts(spark, folder, [("fact_revenue", rows, path, False), (REJECTS, kept, kept_path, True)])
    added = spark.read.schema(facts.FACT_REVENUE_SCHEMA).parquet(path)
    sums = added.groupBy("municipality_key").agg(F.count("*").alias("lines"), money(F.sum("amount")).alias("amount"))
    return sums.join(places, "municipality_key").select("municipality_code", "municipality_name", "lines", "amount")
