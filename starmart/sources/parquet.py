"""Parquet storage of warehouse tables and saved results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored table (footers give the schema; scans are pruned and pushed down)."""
    return spark.read.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the table at `path`; no file of the previous version stays."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_new_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write a table to a new place; fails rather than touch anything already there."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_outcomes(df: DataFrame, path: str, outcome: str, partition_by: Sequence[str] = (),
                   sort_by: Sequence[str] = ()) -> dict[bool, tuple[int, str]]:
    """Write `df` to a new place, parted by the boolean column `outcome`.

    Returns the number of rows and the folder of either outcome.  Each folder
    is a table of its own, parted by `partition_by` and without the column
    `outcome`; one without rows is there as well.  Rows are counted as they are
    written.

    Parted further or sorted, both outcomes are written in one pass.  Otherwise
    each is written by a pass of its own: one pass for both would have to sort
    all rows by outcome, and spill them.
    """
    if not partition_by and not sort_by:
        return {value: _write_counted(df.where(F.col(outcome) == value).drop(outcome), f"{path}/{outcome}={str(value).lower()}")
                for value in (True, False)}
    by, counted = [outcome, *partition_by], Observation()
    seen = df.observe(counted, F.count_if(F.col(outcome)).alias("true"), F.count_if(~F.col(outcome)).alias("false"))
    write_new_table(seen.sortWithinPartitions(*by, *sort_by), path, by)
    found = {value: (counted.get[str(value).lower()], f"{path}/{outcome}={str(value).lower()}") for value in (True, False)}
    for rows, folder in found.values():
        if not rows:
            write_new_table(df.drop(outcome).limit(0), folder)
    return found


def _write_counted(df: DataFrame, folder: str) -> tuple[int, str]:
    counted = Observation()
    write_new_table(df.observe(counted, F.count("*").alias("rows")), folder)
    return counted.get["rows"], folder


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions that `df` holds rows for; others stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_result(df: DataFrame, path: str) -> None:
    """Save a query result as its own Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def balanced_partitions(df: DataFrame, partition_col: str) -> DataFrame:
    """Lay rows out in evenly sized files per value of `partition_col`.

    Without this, every task writes one file per partition value it holds,
    which at scale means many small files.  The `rebalance` hint shuffles
    once on the partition value, and adaptive execution then splits
    oversized shuffle partitions by size (not by key, so a busy year or a
    heavily repeated line is spread over several tasks) and merges small
    ones, giving files near the advisory partition size.
    """
    return df.hint("rebalance", partition_col)
