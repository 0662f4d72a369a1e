"""Row filters: slices, dices and NULL screens.

Filters are written as plain comparisons on stored columns so Catalyst can
push them into the Parquet scan (and prune `year` partitions of the facts).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _and(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _or(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def slice_where(df: DataFrame, member: Mapping[str, object]) -> DataFrame:
    """Fix one member: ANDed equalities, e.g. name and state of a municipality."""
    return df.where(_and([F.col(c) == F.lit(v) for c, v in member.items()]))


def dice_where(df: DataFrame, members: Mapping[str, object]) -> DataFrame:
    """Restrict several dimensions at once; a list or tuple value means `isin`."""
    conds = []
    for c, v in members.items():
        conds.append(F.col(c).isin(list(v)) if isinstance(v, (list, tuple, set, frozenset)) else F.col(c) == F.lit(v))
    return df.where(_and(conds))


def any_null(columns: Sequence[str]) -> Column:
    return _or([F.col(c).isNull() for c in columns])


def all_present(columns: Sequence[str]) -> Column:
    return _and([F.col(c).isNotNull() for c in columns])


def filter_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where at least one of `columns` is NULL."""
    return df.where(any_null(columns))


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the key `columns` is NULL; NULL measures stay.

    Written as `isNotNull` conjuncts rather than `dropna`, which lets the
    optimizer turn the preceding outer lookups into inner joins.
    """
    return df.where(all_present(columns))
