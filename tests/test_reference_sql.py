"""Every job that has reference SQL returns the same rows as DuckDB over the sample tables.

Each comparison runs twice: over the smallest sample and over the odd copy of
the tables, which holds NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import decimal

import duckdb
import pytest

from starmart import jobs
from starmart.plans.reference_sql import reference_sql, sql_files
from starmart.sources.tables import RAW_TABLE_NAMES

# Jobs whose row order is part of the answer.
ORDERED = {"rollup_revenue_by_year", "rollup_exports_by_section", "slice_dice_imports", "drill_across_trade_balance",
           "drill_across_full_outer", "dice_member_list", "top_imported_products", "trade_monthly_totals",
           "period_labels", "cast_whole_units"}


def _job(name: str):
    """The job answering query `name` (showcase jobs carry a `_job` suffix)."""
    return getattr(jobs, f"{name}_job", None) or getattr(jobs, name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sql_files())
def test_job_matches_reference_sql(spark, tables_dir, duck, name):
    got = [tuple(_norm(v) for v in r) for r in _job(name)(spark, tables_dir).collect()]
    expected = [tuple(_norm(v) for v in r) for r in duck.execute(reference_sql(name)).fetchall()]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)
