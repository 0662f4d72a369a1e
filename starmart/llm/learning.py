"""Shared steps of the operators that learn from labelled rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: a fixed quarter by a checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learning_sample(rows: DataFrame, size: int) -> pd.DataFrame:
    """About the `size` rows (doc_id and others) with the least hashes of doc_id, without held-out ones, in that order.

    Rows are counted first; only those below the hash that so many are expected
    under reach the driver, and never more than twice `size`.
    """
    open_rows = rows.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).withColumn("__hash", F.xxhash64("doc_id"))
    # A fifth more than wanted, so that enough are found.
    most = int(min(1, 1.2 * size / max(1, open_rows.count())) * (1 << 64)) - (1 << 63)
    found = open_rows.where(F.col("__hash") <= F.lit(min(most, (1 << 63) - 1))).limit(2 * size).toPandas()
    return found.sort_values(["__hash", *rows.columns], ignore_index=True).drop(columns="__hash")[:size]


def any_piece(text: str, size: int) -> Column:
    """At most `size` characters of a text column, from a place that doc_id decides."""
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.length(text) - size + 1)) + 1
    return F.substring(text, start.cast("int"), F.lit(size))


class Adam:
    """Gradient steps with running means of gradients and their squares; changes the arrays in place."""

    def __init__(self, parts: dict[str, np.ndarray], rate: float):
        self.parts, self.rate, self.steps = parts, rate, 0
        self.mean = {k: np.zeros_like(x) for k, x in parts.items()}
        self.square = {k: np.zeros_like(x) for k, x in parts.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.parts[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
