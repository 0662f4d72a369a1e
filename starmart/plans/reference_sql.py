"""Reference SQL (DuckDB dialect) for the queries whose results SQL can state.

Each `sql/<query>.sql` file is the final SELECT of one query; it runs after
`sql/warehouse_by_natural_keys.sql`, which rebuilds the warehouse from the
raw tables (registered as views under their own names) by natural keys.
Surrogate key values cannot be reproduced this way, so queries that return
keys have no reference SQL.  The tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "warehouse_by_natural_keys"


# Queries that return exactly what another query returns share its SQL.
SQL_ALIASES = {
    "result_export_csv": "drill_across_trade_balance",
    "result_export_parquet": "drill_across_trade_balance",
    "join_aggregates": "drill_across_trade_balance",
    "group_sum": "revenue_by_municipality_year",
    "group_hidden_keys": "slice_dice_imports",
    "sort_by_level": "rollup_revenue_by_year",
    "sort_by_measure_desc": "imports_by_section_ranked",
    "cast_money": "revenue_by_origin",
    "derived_difference": "trade_balance_all_municipalities",
}


def reference_sql(name: str) -> str:
    """Full DuckDB statement for query `name`: the warehouse prelude and its SELECT."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text(encoding="utf-8")
    body = (SQL_DIR / f"{SQL_ALIASES.get(name, name)}.sql").read_text(encoding="utf-8")
    return f"{prelude}\n{body}"


def sql_files() -> list[str]:
    """Names of the queries with their own SQL file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {name: reference_sql(name) for name in sql_files() + sorted(SQL_ALIASES)}
