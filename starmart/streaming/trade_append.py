"""Continuous load of trade lines into a trade fact.

New files landing in a folder are read as a stream; each line is resolved
against static, size-checked dimensions exactly as the batch load does
(a stream-static broadcast left join), and the fact rows are appended to a
Parquet fact partitioned by year.

Exactly once: the file sink records every committed file in its own
metadata log, and the checkpoint records which input files each micro-batch
consumed.  A job stopped at any point and restarted with the same
checkpoint resumes after the last committed batch: a batch that was cut
short is redone, and its half-written files are never listed in the log,
so readers of the fact see each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans import facts
from starmart.plans.warehouse import Warehouse

TRADE_LINE_SCHEMA = ("co_ano int, co_mes int, sh4 string, co_pais string, sg_uf_mun string, co_mun string, "
                     "kg_liquido bigint, vl_fob bigint, published_at timestamp_ntz")


def trade_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Trade lines from Parquet files landing under `landing`, oldest files first."""
    return (spark.readStream.schema(TRADE_LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def start_trade_fact_append(wh: Warehouse, lines: DataFrame, fact_path: str, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start appending resolved fact rows of the streamed `lines` to `fact_path`.

    With `available_now`, the query consumes what has landed (in several
    micro-batches) and stops; otherwise it runs with the given trigger.
    """
    rows = facts.build_trade_fact(lines, wh.dim_product, wh.dim_country, wh.dim_municipality)
    writer = (rows.writeStream.format("parquet").partitionBy("year")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start(fact_path)


def read_streamed_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact as committed by the stream (only files listed in the sink's log)."""
    return spark.read.schema(facts.FACT_TRADE_SCHEMA).parquet(fact_path).select(*facts.FACT_TRADE_COLUMNS)
