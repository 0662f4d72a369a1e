"""Data-quality operators: NULL audits, exact-duplicate groups, conflicts.

Every operator returns a DataFrame and runs as an aggregation; none of them
collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import null_mask
from starmart.operators.filters import any_null

#: Hashes of repeated rows are marked in so many bits, 64 to a row, which bounds what is broadcast.
SIEVE_BITS = 1 << 27


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the row count; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_any_null(df: DataFrame, columns: Sequence[str], name: str = "null_rows") -> DataFrame:
    """One row: how many rows hold a NULL in any of `columns`."""
    return df.agg(F.count(F.when(any_null(columns), F.lit(1))).alias(name))


def null_counts(df: DataFrame, columns: Sequence[str], prefix: str = "null_") -> list:
    """Aggregate expressions counting NULLs per column (for one `agg`)."""
    return [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{prefix}{c}") for c in columns]


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None, copies: str = "copies") -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL), with size.

    Grouping by every column would shuffle every row in full, and mostly
    unique rows do not shrink in a map-side combine.  So rows are first
    reduced to a 64-bit hash over the columns and their NULL mask, and only
    the hashes are shuffled to find the ones that repeat.  These are marked in
    a sieve of bits that every task gets.  Only the rows that it lets through,
    the repeated ones and a few others, are shuffled for the exact grouping by
    all columns.
    """
    cols = list(columns) if columns is not None else df.columns
    keyed = df.select(*cols, F.xxhash64(null_mask(cols), *cols).alias("__hash"))
    repeated = keyed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= 2)
    place = F.pmod("__hash", F.lit(SIEVE_BITS))
    word, bit = F.shiftright(place, 6).alias("__word"), (place % 64).cast("int").alias("__bit")
    sieve = (repeated.select(word, bit).groupBy("__word")
             .agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits")))
    passed = (keyed.select(*cols, word, bit).join(F.broadcast(sieve), "__word")
              .where(F.getbit("__bits", F.col("__bit")) == 1))
    return (passed.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))
            .where(F.col(copies) >= 2))


def conflicting_values(long: DataFrame, entity: Sequence[str], attribute: str, value: str,
                       count_as: str) -> DataFrame:
    """Entities whose attribute takes two or more distinct values (NULL is a value).

    `long` holds one row per (entity, attribute, value) occurrence.  Rows are
    first counted per value, then an entity-attribute keeps its values when
    there are at least two; the window runs over the counted rows, one per
    distinct value, never over raw lines.
    """
    counted = long.groupBy(*entity, attribute, value).agg(F.count(F.lit(1)).alias(count_as))
    w = Window.partitionBy(*entity, attribute)
    return (counted.withColumn("__values", F.count(F.lit(1)).over(w))
            .where(F.col("__values") >= 2).drop("__values"))
