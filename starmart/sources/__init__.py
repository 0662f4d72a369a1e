"""Sources and sinks: raw tables, the lake's CSV dialect, archives, Parquet."""

from starmart.sources.archives import read_zipped_csv
from starmart.sources.csv import (
    LAKE_DIALECT,
    PRODUCTS_CSV_SCHEMA,
    TRADE_CSV_SCHEMA,
    read_csv_declared,
    read_csv_directory,
    read_csv_inferred,
    read_csv_quoted,
    read_result_csv,
    write_lake_csv,
    write_result_csv,
)
from starmart.sources.lake import land_trade_lines, read_lake, replace_lake_part, with_flow
from starmart.sources.parquet import append_table, overwrite_table, read_table, replace_partitions, save_result
from starmart.sources.tables import RAW_TABLE_NAMES, REVENUE_COLUMNS, TRADE_COLUMNS, TRADE_FLOWS, RawTables

__all__ = [
    "LAKE_DIALECT",
    "PRODUCTS_CSV_SCHEMA",
    "RAW_TABLE_NAMES",
    "REVENUE_COLUMNS",
    "TRADE_COLUMNS",
    "TRADE_CSV_SCHEMA",
    "TRADE_FLOWS",
    "RawTables",
    "append_table",
    "land_trade_lines",
    "overwrite_table",
    "read_csv_declared",
    "read_csv_directory",
    "read_csv_inferred",
    "read_csv_quoted",
    "read_lake",
    "read_result_csv",
    "read_table",
    "read_zipped_csv",
    "replace_lake_part",
    "replace_partitions",
    "save_result",
    "with_flow",
    "write_lake_csv",
    "write_result_csv",
]
