"""The raw inputs of the warehouse, as Parquet tables in one folder.

Loading jobs receive the lake's files already split into columns, one
Parquet table per input.  Tables are read lazily, so a job that touches
three of them scans three, and only the columns it uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The raw tables a warehouse is built from.
RAW_TABLE_NAMES = (
    "states",
    "municipalities",
    "countries",
    "products_sh",
    "trade_imports",
    "trade_exports",
    "revenue_lines",
)

# Column order of the raw feeds.
TRADE_COLUMNS = ("co_ano", "co_mes", "sh4", "co_pais", "sg_uf_mun", "co_mun", "kg_liquido", "vl_fob", "published_at")
REVENUE_COLUMNS = (
    "ano_exercicio", "mes_referencia", "ds_municipio", "ds_orgao", "ds_categoria", "ds_subcategoria",
    "ds_fonte", "ds_rubrica", "ds_alinea", "ds_subalinea", "ds_fonte_recurso", "ds_cd_aplicacao_fixo",
    "vl_arrecadacao", "published_at",
)
TRADE_FLOWS = ("import", "export")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class RawTables:
    """Lazy handles on the raw tables stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def states(self) -> DataFrame:
        return self.read("states")

    @cached_property
    def municipalities(self) -> DataFrame:
        return self.read("municipalities")

    @cached_property
    def countries(self) -> DataFrame:
        return self.read("countries")

    @cached_property
    def products_sh(self) -> DataFrame:
        return self.read("products_sh")

    @cached_property
    def trade_imports(self) -> DataFrame:
        return self.read("trade_imports")

    @cached_property
    def trade_exports(self) -> DataFrame:
        return self.read("trade_exports")

    @cached_property
    def revenue_lines(self) -> DataFrame:
        return self.read("revenue_lines")

    def trade(self, flow: str) -> DataFrame:
        if flow == "import":
            return self.trade_imports
        if flow == "export":
            return self.trade_exports
        raise ValueError(f"unknown trade flow {flow!r}; expected one of {TRADE_FLOWS}")
