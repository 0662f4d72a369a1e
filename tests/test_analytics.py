"""Analytics without exact reference SQL, checked against brute force over small inputs."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.plans import checks, revenue, trade
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import RawTables
from tests import lake


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Warehouse.from_raw(RawTables(spark, sample_dir))


def test_approx_distinct_headings_within_five_percent(sample):
    got = {(r["flow"], r["municipality_code"]): (r["distinct_headings_est"], r["lines"])
           for r in trade.approx_distinct_headings_by_municipality(sample).collect()}
    facts = []
    for flow in ("import", "export"):
        f = sample.fact_trade(flow).where(F.col("municipality_key").isNotNull() & F.col("product_key").isNotNull())
        facts.append(f.join(sample.dim_municipality, "municipality_key")
                     .select(F.lit(flow).alias("flow"), "municipality_code", "product_key").toPandas())
    exact = pd.concat(facts).groupby(["flow", "municipality_code"]).agg(n=("product_key", "nunique"),
                                                                         lines=("product_key", "size"))
    assert len(got) == len(exact)
    for (flow, code), row in exact.iterrows():
        est, lines = got[(flow, code)]
        assert lines == row["lines"]
        assert abs(est - row["n"]) <= 0.05 * row["n"]


def test_quantiles_are_amounts_within_rank_bound(sample):
    out = {r["municipality_code"]: r for r in revenue.approx_revenue_line_quantiles(sample).collect()}
    amounts = (sample.fact_revenue.where(F.col("amount").isNotNull()).join(sample.dim_municipality, "municipality_key")
               .select("municipality_code", F.col("amount").cast("double").alias("a")).toPandas())
    for code, group in amounts.groupby("municipality_code"):
        values = sorted(group["a"])
        n = len(values)
        assert out[code]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = out[code][col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (code, col)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (code, col)


def test_top_products_per_municipality_brute_force(sample):
    got = sorted(tuple(r) for r in trade.top_products_per_municipality(sample, k=5).collect())
    rows = (sample.fact_import.where(F.col("municipality_key").isNotNull() & F.col("product_key").isNotNull())
            .join(sample.dim_municipality, "municipality_key").join(sample.dim_product, "product_key")
            .select("municipality_code", "heading_code", "fob_value").toPandas())
    expected = []
    for code, g in rows.groupby("municipality_code"):
        sums = g.groupby("heading_code")["fob_value"].sum(min_count=1).reset_index()
        sums["nulls_last"] = sums["fob_value"].isna()
        sums = sums.sort_values(["nulls_last", "fob_value", "heading_code"], ascending=[True, False, True])
        for rank, (_, r) in enumerate(sums.head(5).iterrows(), start=1):
            expected.append((code, rank, r["heading_code"], None if pd.isna(r["fob_value"]) else int(r["fob_value"])))
    assert got == sorted(expected)


def test_validation_reasons(spark, scratch):
    frames = lake.frames(spark)
    t = dt.datetime(2024, 1, 1)
    # Made-up lines, each failing one or more rules.
    odd = spark.createDataFrame([
        (2021, 13, "101", "13", "SP", "1000001", 1, 1, t),
        (2021, None, "9999", "999", None, "7777777", None, 1, t),
        (2021, 2, "8414", "249", "SC", "1000001", 1, None, t),
        (2021, 2, "8414", "249", "SP", None, 1, 1, t),
    ], lake.SCHEMAS["trade_imports"])
    frames["trade_imports"] = frames["trade_imports"].union(odd)
    for name, df in frames.items():
        df.write.parquet(f"{scratch}/raw/{name}.parquet")
    out = trade.validate_trade_lines(RawTables(spark, f"{scratch}/raw"))
    reasons = {(r["co_mes"], r["sh4"], r["co_mun"]): r["reasons"] for r in out.where(F.size("reasons") > 0).collect()
               if r["flow"] == "import"}
    assert reasons[(13, "101", "1000001")] == ["bad_month"]
    assert reasons[(None, "9999", "7777777")] == ["bad_month", "null_measure", "unknown_country",
                                                  "unknown_municipality", "unknown_product"]
    assert reasons[(2, "8414", "1000001")] == ["null_measure", "state_mismatch"]
    assert reasons[(2, "8414", None)] == ["unknown_municipality"]
    assert (4, "0101", "2000001") not in reasons
    assert reasons[(3, "8805", "1000001")] == ["unknown_country"]
    assert out.count() == frames["trade_imports"].count() + frames["trade_exports"].count()


def test_late_rows_days(spark):
    t = dt.datetime
    lines = spark.createDataFrame([
        (2021, 1, "a", "b", None, None, None, None, None, None, None, None, "1,00", t(2021, 5, 2, 0, 0, 0)),
        (2021, 1, "a", "b", None, None, None, None, None, None, None, None, "1,00", t(2021, 5, 3, 0, 0, 0)),
        (2021, 13, "a", "b", None, None, None, None, None, None, None, None, "1,00", t(2022, 1, 1, 0, 0, 0)),
        (2021, 12, "a", "b", None, None, None, None, None, None, None, None, "1,00", t(2021, 12, 31, 23, 0, 0)),
        (2021, None, "a", "b", None, None, None, None, None, None, None, None, "1,00", t(2021, 1, 1)),
        (2021, 14, "a", "b", None, None, None, None, None, None, None, None, "1,00", t(2021, 1, 1)),
    ], lake.SCHEMAS["revenue_lines"])
    days = [r["days_late"] for r in revenue.days_late(lines).collect()]
    assert days == [90, 91, 0, -1, None, None]
    assert [r["late"] for r in revenue.late_flagged(lines).collect()] == [False, True, False, False, True, True]


def test_relabels_and_unmatched_names(spark):
    t = dt.datetime(2024, 1, 1)
    base = ["1 - A", "11 - B", "111 - C", "1111 - D", "11111 - E"]
    # Made-up feed lines: subitem 111111 is relabelled in 2021; names differ by form, space and case.
    lines = spark.createDataFrame([
        (2020, 1, "São Carlos", "o", *base, "111111 - Old", "01 - F", None, "1,00", t),
        (2021, 1, unicodedata.normalize("NFD", "São Carlos"), "o", *base, "111111 - New", "01 - F", None, "1,00", t),
        (2022, 1, "são carlos ", "o", *base, "111111", "01 - F", None, "1,00", t),
        (2022, 1, "Lugar Nenhum", "o", *base, "111111 - New", "01 - F", None, "1,00", t),
    ], lake.SCHEMAS["revenue_lines"])
    relabels = sorted((tuple(r) for r in revenue.revenue_code_relabels(lines).collect()), key=str)
    assert relabels == sorted([("subitem", "111111", None, 1, 2022, 2022), ("subitem", "111111", "New", 2, 2021, 2022),
                               ("subitem", "111111", "Old", 1, 2020, 2020)], key=str)
    munis = lake.frames(spark)["municipalities"]
    names = {r["raw_name"]: (r["lines"], r["near_match"])
             for r in revenue.revenue_unmatched_names(lines, munis, "SP").collect()}
    assert names == {unicodedata.normalize("NFD", "São Carlos"): (1, True), "são carlos ": (1, True),
                     "Lugar Nenhum": (1, False)}


def test_heading_conflicts_and_namesakes(spark):
    frames = lake.frames(spark)
    products = frames["products_sh"].union(spark.createDataFrame(
        [("010130", "e", None, "e", "0101", "CAVALOS", "x", "Horses", "01", "Animais", "x", "Animals", "I",
          "Reino animal", None, "Animal products")], lake.SCHEMAS["products_sh"]))
    got = sorted((tuple(r) for r in checks.product_heading_conflicts(products).collect()), key=str)
    assert got == sorted([("0101", "no_sec_esp", None, 1), ("0101", "no_sec_esp", "x", 2),
                          ("0101", "no_sh4_por", "CAVALOS", 1), ("0101", "no_sh4_por", "Cavalos", 2)], key=str)
    namesakes = [tuple(r) for r in checks.municipality_namesakes(frames["municipalities"]).collect()]
    assert namesakes == [("SAO CARLOS", 2, ["SC", "SP"], 2)]
