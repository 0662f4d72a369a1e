"""Aggregation building blocks: sums, rollups, pivots, top-k and drill-across.

All of them are hash aggregates with a partial (map-side) phase, so a hot
key -- one municipality with a third of the lines -- is collapsed on every
executor before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_sum(df: DataFrame, levels: Sequence[str], measures: Sequence[str],
              count_as: str | None = None) -> DataFrame:
    """Sum measures by levels (NULLs skipped); optionally count rows too."""
    aggs = [F.sum(m).alias(m) for m in measures]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*levels).agg(*aggs)


def rollup_levels(df: DataFrame, levels: Sequence[Sequence[str]], aggs: Sequence[Column],
                  level_col: str = "grouping_level") -> DataFrame:
    """Roll up over a hierarchy whose levels may span several columns.

    `levels` lists the hierarchy from the top, each entry the columns that
    form one level (a code and its label, say).  Level 0 is the finest
    grouping, the last level the grand total; rolled-up columns are NULL.
    Built with grouping sets and `grouping_id`, so a NULL member of a level
    is kept apart from a subtotal.  The grand total is there even if `df` has
    no rows; its sums are then NULL.
    """
    flat = [c for level in levels for c in level]
    sets = [[c for level in levels[:n] for c in level] for n in range(len(levels), -1, -1)]
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in flat])
    gid = "__gid"
    out = grouped.agg(*aggs, F.grouping_id(*[F.col(c) for c in flat]).alias(gid))
    # A grouping set of the first n levels leaves the trailing columns rolled up.
    level_expr = None
    for depth in range(len(levels), -1, -1):
        rolled = sum(len(level) for level in levels[depth:])
        mask = (1 << rolled) - 1
        cond = F.col(gid) == F.lit(mask)
        value = F.lit(len(levels) - depth)
        level_expr = F.when(cond, value) if level_expr is None else level_expr.when(cond, value)
    out = out.withColumn(level_col, level_expr.cast("int")).drop(gid)
    # Grouping sets of no rows have no grand total, so one without values joins the few rows that are left.
    total = df.sparkSession.range(1).select(*(
        F.lit(len(levels) if field.name == level_col else None).cast(field.dataType).alias(field.name) for field in out.schema))
    measures = [name for name in out.columns if name not in (*flat, level_col)]
    return out.unionByName(total).groupBy(*flat, level_col).agg(*(F.max(name).alias(name) for name in measures))


def pivot_sum(df: DataFrame, rows: Sequence[str], column: str, members: Sequence[object],
              measure: str, names: Sequence[str], cast: str | None = None) -> DataFrame:
    """One output column per member of `column`, holding the sum of `measure`.

    Members are given explicitly, which spares the extra job Spark would run
    to discover them.
    """
    wide = df.groupBy(*rows).pivot(column, list(members)).agg(F.sum(measure))
    cols = [F.col(c) for c in rows]
    for member, name in zip(members, names):
        value = F.col(f"`{member}`")
        cols.append((value.cast(cast) if cast else value).alias(name))
    return wide.select(*cols)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the `k` first rows of each group under a total `order`, numbered 1..k.

    Spark turns a `row_number() <= k` filter into a partial per-partition
    limit ahead of the shuffle (WindowGroupLimit), so at most `k` rows per
    group leave each map task however large a group is.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The `k` first rows under a total `order`, numbered 1..k.

    The limit runs as a distributed take-ordered; only the `k` survivors are
    numbered, so the final single-partition window sees `k` rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))


def drill_across(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                 fill: dict[str, object] | None = None) -> DataFrame:
    """Join two aggregates that share conformed levels.

    `inner` keeps only members present on both sides; `full` keeps every
    member and `fill` supplies values for the side that lacks it.  Both
    inputs should already be aggregated to `keys`, so the join shuffles one
    row per member.
    """
    joined = left.join(right, list(keys), how)
    return joined.fillna(fill) if fill else joined
