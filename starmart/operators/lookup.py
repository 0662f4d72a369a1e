"""Key lookup: swap natural keys on fact lines for dimension surrogate keys.

A lookup is a left join, so a line whose code finds no dimension row keeps
its row with a NULL key instead of vanishing.  Whether the dimension is
broadcast is Spark's choice, by its size in bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[Column, str]], take: Sequence[str],
           null_safe: bool = True, how: str = "left") -> DataFrame:
    """Join `fact` to `dim` (left by default), adding the dimension columns `take`.

    `on` pairs a fact-side expression with a dimension column; the
    dimension must be unique on those columns, otherwise lines multiply.
    With `null_safe`, NULL matches NULL (composite natural keys may hold
    NULL parts).
    """
    probe_names = [f"__probe_{i}" for i in range(len(on))]
    build_names = [f"__build_{i}" for i in range(len(on))]
    probed = fact
    for name, (expr, _) in zip(probe_names, on):
        probed = probed.withColumn(name, expr)
    side = dim.select(*[F.col(dc).alias(bn) for bn, (_, dc) in zip(build_names, on)], *take)
    conds = [
        (F.col(p).eqNullSafe(F.col(b)) if null_safe else F.col(p) == F.col(b))
        for p, b in zip(probe_names, build_names)
    ]
    joined = probed.join(side, reduce(lambda a, b: a & b, conds), how)
    return joined.drop(*probe_names, *build_names)
