"""Landing raw trade lines into a lake laid out by flow and year.

Each (flow, year) is its own partition folder.  Landing uses dynamic
partition overwrite, so a reload of one flow and year replaces exactly that
folder and leaves every other one untouched, and landing the same lines
twice gives the same lake.  A delivery that names its flow and year replaces
that part even if it has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.sources.parquet import overwrite_table, replace_partitions

LAKE_SCHEMA = (
    "co_mes int, sh4 string, co_pais string, sg_uf_mun string, co_mun string, "
    "kg_liquido bigint, vl_fob bigint, published_at timestamp_ntz, flow string, year int"
)
LAKE_COLUMNS = ("flow", "year", "co_mes", "sh4", "co_pais", "sg_uf_mun", "co_mun", "kg_liquido", "vl_fob",
                "published_at")


def with_flow(lines: DataFrame, flow: str) -> DataFrame:
    return lines.withColumn("flow", F.lit(flow))


def land_trade_lines(lines: DataFrame, lake_path: str) -> None:
    """Land trade lines that carry a `flow` column; replaces the (flow, year) parts they cover."""
    landed = lines.withColumnRenamed("co_ano", "year")
    replace_partitions(landed.select(*[c for c in LAKE_COLUMNS]), lake_path, ["flow", "year"])


def replace_lake_part(lines: DataFrame, lake_path: str, flow: str, year: int) -> None:
    """Make `lines` (raw trade columns) all that the lake holds of one flow and year.

    Without lines, that part of the lake is empty afterwards.  A line of
    another year stops the job before anything is replaced.
    """
    told = F.concat(F.lit(f"delivery of {flow} {year} has a line of year "), F.coalesce(F.col("co_ano").cast("string"), F.lit("NULL")))
    right = F.when(F.col("co_ano").eqNullSafe(F.lit(year)), True).otherwise(F.raise_error(told).cast("boolean"))
    landed, written = with_flow(lines.where(right), flow), Observation()
    land_trade_lines(landed.observe(written, F.count("*").alias("rows")), lake_path)
    if not written.get["rows"]:  # nothing told Spark which part to replace
        overwrite_table(lines.select(*LAKE_COLUMNS[2:]).limit(0), f"{lake_path.rstrip('/')}/flow={flow}/year={year}")


def read_lake(spark: SparkSession, lake_path: str) -> DataFrame:
    """The whole lake, with flow and year from the folder layout."""
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_path).select(*LAKE_COLUMNS)
