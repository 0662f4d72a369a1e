"""The raw inputs of the warehouse as the lake's original CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.csv import LAKE_DIALECT, PRODUCTS_CSV_COLUMNS
from starmart.sources.tables import REVENUE_COLUMNS, TRADE_COLUMNS, RawTables
from starmart.workspace import file_sizes

# Columns of each table's files; all are text but for these numbers.
CSV_COLUMNS = {
    "states": ("sg_uf", "no_uf", "no_regiao"),
    "municipalities": ("co_mun_geo", "no_mun", "no_mun_min", "sg_uf"),
    "countries": ("co_pais", "co_pais_isoa3", "no_pais", "no_pais_ing"),
    "products_sh": tuple(name.lower() for name in PRODUCTS_CSV_COLUMNS),
    "trade_imports": TRADE_COLUMNS[:-1],
    "trade_exports": TRADE_COLUMNS[:-1],
    "revenue_lines": REVENUE_COLUMNS[:-1],
}
NUMBER_TYPES = {"co_ano": "int", "co_mes": "int", "ano_exercicio": "int", "mes_referencia": "int",
                "kg_liquido": "bigint", "vl_fob": "bigint"}
# All CSV files of a table's folder, at any depth.
CSV_FILES = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


class CsvTables(RawTables):
    """Raw tables read from `<folder>/<table>/`, each with any number of CSV files at any depth.

    Every file's header must name the table's columns in order.  An empty field
    is NULL.  The files don't tell when a line was published, so `published_at`
    is NULL.  Large files are read by many tasks, unless a quoted field of the
    table holds a line break: then one task reads one file.  Whether one does is
    found by a pass over the files, which `multi_line` spares if it is known.
    Files too small to be split need no such pass.
    """

    def __init__(self, spark, folder: str, multi_line: bool | None = None):
        super().__init__(spark, folder)
        self.multi_line = multi_line

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    def has_line_breaks(self, name: str) -> bool:
        """Whether a quoted field of the table's files holds a line break, which leaves a line with an odd number of quotes."""
        lines = self.spark.read.options(**CSV_FILES).text(self.path(name))
        # Counted in bytes: a quote is the same byte in the lake's encoding, so that no line needs decoding.
        quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
        return bool(lines.agg(F.bool_or(quotes % 2 == 1)).first()[0])

    def is_split(self, name: str) -> bool:
        """Whether a file of the table is so large that Spark would have several tasks read it."""
        sizes, conf = file_sizes(self.spark, self.path(name), ".csv"), self.spark._jsparkSession.sessionState().conf()
        opening = conf.filesOpenCostInBytes()
        share = sum(size + opening for size in sizes) // self.spark.sparkContext.defaultParallelism
        return max(sizes, default=0) > min(conf.filesMaxPartitionBytes(), max(opening, share))

    def read(self, name: str) -> DataFrame:
        columns = CSV_COLUMNS[name]
        multi_line = self.multi_line
        if multi_line is None:
            multi_line = not self.is_split(name) or self.has_line_breaks(name)
        rows = (self.spark.read.schema(", ".join(f"{c} {NUMBER_TYPES.get(c, 'string')}" for c in columns))
                .options(**LAKE_DIALECT, **CSV_FILES, multiLine=multi_line, enforceSchema=False, columnPruning=False)
                .csv(self.path(name)))
        if name in ("trade_imports", "trade_exports", "revenue_lines"):
            return rows.withColumn("published_at", F.lit(None).cast("timestamp_ntz"))
        return rows
