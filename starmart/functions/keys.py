"""Surrogate keys.

Keys are a 64-bit hash of the natural key, computed on the executors.  They
need no global ordering (a `row_number` over the whole table runs in one
task), do not depend on partitioning or input order, and stay the same when
a dimension is rebuilt or grows, so facts loaded in different runs agree.

`xxhash64` skips NULL inputs, which would make (NULL, 'a') and ('a', NULL)
collide; a bit mask of the NULL positions is hashed first to keep them
apart, and NULL apart from the empty text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_mask(columns: Sequence[Column | str]) -> Column:
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(columns):
        mask = mask + F.when(_col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    return mask


def hash_key(columns: Sequence[Column | str]) -> Column:
    """64-bit key computed from the natural key columns alone."""
    cols = [_col(c) for c in columns]
    return F.xxhash64(null_mask(cols), *cols)
