"""Shared steps of the operators that compare rows: stored steps, split groups, runs of a key, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart.workspace import fresh_folder, remove_folder


#: Folders of the tables stored within each `passing_tables` that is open, the innermost last.
_passing: list[list[str]] = []


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what `saved` stores within, but for tables with `keep`."""
    _passing.append([])
    try:
        yield
    finally:
        for folder in _passing.pop():
            remove_folder(spark, folder)


def saved(df: DataFrame, step: str, keep: bool = False) -> DataFrame:
    """`df` written to the session's shared folder and read back, so that later steps don't repeat its work.

    With `keep` it outlives the innermost `passing_tables`.
    """
    folder = fresh_folder(df.sparkSession, step)
    if len(_passing) > keep:
        _passing[-1 - keep].append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_frames(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: str | StructType) -> DataFrame:
    """`mapInPandas` for functions that only pass on the 64-bit integers of `rows`, under their names.

    These travel as text, since pandas rounds large ones where a batch holds nulls.
    """
    longs = {x.name for x in rows.schema if isinstance(x.dataType, LongType)}
    told = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = StructType([StructField(x.name, StringType() if x.name in longs else x.dataType) for x in told])
    found = rows.withColumns({x: F.col(x).cast("string") for x in longs}).mapInPandas(function, as_text)
    return found.withColumns({x.name: F.col(x.name).cast("long") for x in told if x.name in longs})


def split_groups(members: DataFrame, keys: list[str], row: str, weight: str, limit: int) -> DataFrame:
    """Deal each group of two or more members into pairs of blocks, so that no task gets a large group whole.

    A group whose weights sum to more than `limit` is cut by a hash of `row`
    into blocks of about that weight.  Each member is repeated once for each
    block that its own block must be compared with; columns `block`, `low` and
    `high` name its block and the pair.  Groups of one member are left out.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(weight).alias("w")).where("n > 1")
    sizes = saved(sizes.select(*keys, F.ceil(F.col("w") / limit).cast("int").alias("blocks")), "group_sizes")
    dealt = members.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select(*members.columns, "block", F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"))


def map_runs(df: DataFrame, keys: list[str], function: Callable[[dict[str, np.ndarray]], tuple | None],
             schema: str) -> DataFrame:
    """Apply `function` to the columns of each value of `keys`, streaming each partition in key order.

    It returns a tuple of equally long columns, or None for no rows.  Memory
    holds one value's rows and one Arrow batch.  Cheaper than a grouped map
    where most groups have only a few rows.
    """
    def each(columns: dict[str, np.ndarray], starts: np.ndarray) -> tuple | None:
        found = [out for a, b in zip(starts[:-1], starts[1:])
                 if (out := function({name: column[a:b] for name, column in columns.items()})) is not None]
        return tuple(np.concatenate(column) for column in zip(*found)) if found else None

    return map_run_batches(df, keys, each, schema)


def map_run_batches(df: DataFrame, keys: list[str], function: Callable[[dict[str, np.ndarray], np.ndarray], tuple | None],
                    schema: str) -> DataFrame:
    """Like `map_runs`, but `function` gets many values of `keys` at once, with the positions where each starts and the last ends."""
    names = [x.split()[0] for x in schema.split(",")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            starts = run_starts(rows, keys)
            yield from results(rows, starts)
            rest = rows.iloc[starts[-1]:] if len(rows) else None
        if rest is not None and len(rest):
            yield from results(rest, np.array([0, len(rest)]))

    def results(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        if len(starts) > 1 and (out := function({name: rows[name].to_numpy()[:starts[-1]] for name in rows}, starts)) is not None:
            yield pd.DataFrame(dict(zip(names, out)))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(stream, schema)


def run_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Positions where a new value of `keys` begins in sorted rows."""
    new = np.ones(len(rows), bool)
    if len(rows):
        new[1:] = False
        for key in keys:
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the lowest position reachable by links."""
    label = np.arange(len(linked))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): one row (node, component) per linked node.

    The component is its smallest node.  Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest neighbour; links shrink
    to stars in about a logarithmic number of rounds.  Rows with a null end and
    links from a node to itself are ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and a > b")
    links = saved(stars.where(F.col("b").isNotNull()).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        lowest = saved(both.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = saved(large.distinct(), "links")
        lowest = saved(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = saved(small.select("x.*").where("a <> b").distinct(), "links")
