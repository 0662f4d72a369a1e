"""Running monthly revenue totals per municipality, kept up to date from a stream.

Revenue lines landing in a folder are resolved and parsed as in the batch
fact load; unresolved lines are dropped.  A stateful streaming aggregation
keeps one (amount, lines) total per municipality and month in the state
store.  There is no watermark: a line counts however late it is published,
and the state stays bounded by the number of municipality-months.

After every micro-batch the totals it changed are appended to a totals
log, tagged with the batch id; the current totals are the latest row of
each municipality-month (`read_revenue_totals`).  Nothing is overwritten:
a batch replayed after a restart appends the same rows again, which reads
the same.  Progress and state live in the checkpoint, so a restarted query
resumes where it stopped, without losing or double-counting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.amounts import money
from starmart.plans import facts
from starmart.plans.warehouse import Warehouse
from starmart.sources.parquet import append_table

REVENUE_LINE_SCHEMA = (
    "ano_exercicio int, mes_referencia int, ds_municipio string, ds_orgao string, ds_categoria string, "
    "ds_subcategoria string, ds_fonte string, ds_rubrica string, ds_alinea string, ds_subalinea string, "
    "ds_fonte_recurso string, ds_cd_aplicacao_fixo string, vl_arrecadacao string, published_at timestamp_ntz"
)
TOTALS_COLUMNS = ("municipality_code", "year", "month", "amount", "lines")


def revenue_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    return (spark.readStream.schema(REVENUE_LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def monthly_totals(resolved: DataFrame) -> DataFrame:
    """Totals per (municipality_code, year, month) of resolved lines (batch or stream)."""
    kept = resolved.where(F.col("resolved"))
    return (kept.groupBy("municipality_code", F.col("year").alias("year"),
                         (F.col("calendar_key") % 100).cast("int").alias("month"))
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")))


def _resolve(wh: Warehouse, lines: DataFrame) -> DataFrame:
    return facts.resolve_revenue_lines(lines, wh.stored_municipality_lookup, ["municipality_key", "municipality_code"])


def start_revenue_totals(wh: Warehouse, lines: DataFrame, totals_path: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start maintaining the totals log at `totals_path` from the streamed `lines`."""
    totals = monthly_totals(_resolve(wh, lines))

    def append_changed(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("municipality_code", "year", "month", money("amount").alias("amount"),
                               F.col("lines").cast("bigint").alias("lines"), F.lit(batch_id).alias("batch_id"))
        append_table(changed, totals_path)

    writer = (totals.writeStream.outputMode("update").foreachBatch(append_changed)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def read_revenue_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current totals: the latest logged row of each municipality-month."""
    log = spark.read.parquet(totals_path)
    latest = F.max_by(F.struct("amount", "lines"), "batch_id").alias("t")
    return (log.groupBy("municipality_code", "year", "month").agg(latest)
            .select("municipality_code", "year", "month", F.col("t.amount").alias("amount"),
                    F.col("t.lines").alias("lines")))


def batch_revenue_totals(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """The same totals computed in one batch, for comparison with the stream."""
    totals = monthly_totals(_resolve(wh, lines))
    return totals.select("municipality_code", "year", "month", money("amount").alias("amount"),
                         F.col("lines").cast("bigint").alias("lines"))
