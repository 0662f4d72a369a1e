"""Streaming loads: a restarted stream gives exactly the batch result."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.facts import FACT_TRADE_COLUMNS, build_trade_fact
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import RawTables
from starmart.streaming import (
    batch_revenue_totals,
    read_revenue_totals,
    read_streamed_fact,
    revenue_line_stream,
    start_revenue_totals,
    start_trade_fact_append,
    trade_line_stream,
)
from tests import lake


def _land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_trade_stream_resumes_without_loss_or_doubles(spark, scratch):
    raw = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))
    wh = Warehouse.from_raw(raw)
    lines = raw.trade_imports
    # A line repeated on purpose: both copies must arrive.
    lines = lines.union(lines.limit(1))
    landing, fact, cp = f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/cp"
    _land(lines.where(F.col("co_ano") < 2021), landing)
    start_trade_fact_append(wh, trade_line_stream(spark, landing, 1), fact, cp).awaitTermination()
    _land(lines.where(F.col("co_ano") >= 2021), landing)
    start_trade_fact_append(wh, trade_line_stream(spark, landing, 1), fact, cp).awaitTermination()
    # A restart with nothing new adds nothing.
    start_trade_fact_append(wh, trade_line_stream(spark, landing, 1), fact, cp).awaitTermination()
    expected = build_trade_fact(lines, wh.dim_product, wh.dim_country, wh.dim_municipality)
    assert _bag(read_streamed_fact(spark, fact)) == _bag(expected.select(*FACT_TRADE_COLUMNS))
    assert read_streamed_fact(spark, fact).count() == raw.trade_imports.count() + 1


def test_revenue_totals_stream_equals_batch(spark, scratch):
    raw = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))
    wh = Warehouse.from_raw(raw)
    late = spark.createDataFrame(
        [(2020, 1, "São Carlos", "Prefeitura", "1 - Correntes", "11 - Tributária", "111 - Impostos",
          "1112 - Patrimônio", "11120 - Imóveis", "111201 - Predial", "01 - Tesouro", "110 - Geral", "1,25",
          dt.datetime(2023, 5, 1))], lake.SCHEMAS["revenue_lines"])
    lines = raw.revenue_lines.union(late)
    landing, totals, cp = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/cp"
    _land(lines.where(F.col("mes_referencia") <= 2), landing)
    start_revenue_totals(wh, revenue_line_stream(spark, landing, 1), totals, cp).awaitTermination()
    _land(lines.where(~(F.col("mes_referencia") <= 2) | F.col("mes_referencia").isNull()), landing)
    start_revenue_totals(wh, revenue_line_stream(spark, landing, 1), totals, cp).awaitTermination()
    got = _bag(read_revenue_totals(spark, totals))
    assert got == _bag(batch_revenue_totals(wh, lines))
    jan_2020 = [r for r in got if (r[1], r[2]) == (2020, 1)]
    assert [(r[3], r[4]) for r in jan_2020] == [(jan_2020[0][3], 2)]


def test_revenue_totals_join_each_line_to_its_municipality_once(spark, scratch):
    raw = RawTables(spark, lake.write_lake(spark, f"{scratch}/raw"))
    wh = Warehouse.from_raw(raw)
    line = raw.revenue_lines.where("ds_municipio = 'São Carlos'").limit(1)
    # Made-up lines: one that comes twice, one without a municipality and one of an unknown municipality.
    lines = reduce(DataFrame.union, [line, line, *(line.withColumn("ds_municipio", F.lit(name).cast("string")) for name in (None, "São Carlo"))])
    totals = batch_revenue_totals(wh, lines)
    assert [(r.municipality_code, r.lines) for r in totals.collect()] == [("1000001", 2)]
    plan = batch_revenue_totals(wh, raw.revenue_lines)._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Join "), plan.count("Aggregate ")) == (1, 1)
