"""Near-duplicate vectors by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import components, lowest_linked, map_runs, saved, split_groups

#: 24 tables of 12 sign bits: a pair with cosine 0.93 shares a table's code with probability 0.997.
TABLES, BITS = 24, 12
#: Vectors compared at once.
BLOCK_ROWS = 1000


def sign_codes(unit: np.ndarray) -> np.ndarray:
    """For each vector and table, the sides of random hyperplanes that it lies on."""
    planes = np.random.default_rng(11).standard_normal((unit.shape[1], TABLES * BITS))
    sides = (unit @ planes > 0).reshape(len(unit), TABLES, BITS)
    return (sides @ (1 << np.arange(BITS))).astype(np.int16)


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link `vectors` (vec_id, embedding, label) of equal label by cosine: (vec_id, n_links, component_id, kept) each.

    n_links counts the other vectors with a cosine of at least `cosine`, in
    double precision; component_id is the smallest vec_id that a chain of such
    links reaches, itself included, and kept marks it.  Vectors are compared if
    they share a code in one of the tables.  A vector links with nothing if it,
    its label or its vec_id is null, or if it is empty, zero or holds a null or
    non-finite component; so do vectors of different lengths.  Equal vectors
    are compared once and counted each.  Repeated rows count each and are
    repeated in the result.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding", F.xxhash64("embedding").alias("h1"),
                          F.hash("embedding").alias("h2"))
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
                       & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0))
    classes = valid.groupBy("label", "h1", "h2").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    classes = saved(classes, "vector_classes")

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch.embedding.map(len)):
                unit = np.stack(part.embedding.to_numpy()).astype(np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = sign_codes(unit)
                yield part[["class_id", "copies", "label", "h1", "h2"]].assign(
                    size=size, codes=list(codes), packed=[x.tobytes() for x in codes], unit=[x.tobytes() for x in unit])

    firsts = valid.join(classes.withColumnRenamed("class_id", "vec_id"), ["label", "h1", "h2", "vec_id"])
    firsts = firsts.withColumnRenamed("vec_id", "class_id").dropDuplicates(["class_id", "label", "h1", "h2"])
    sketches = saved(firsts.mapInPandas(sketch, "class_id long, copies long, label long, h1 long, h2 int, size int, "
                                                "codes array<short>, packed binary, unit binary"), "vector_codes")
    coded = sketches.select("class_id", "h1", "h2", "label", "size", F.posexplode("codes").alias("table", "code"),
                            F.lit(1).alias("one"))
    keys = ["label", "size", "table", "code"]
    blocks = split_groups(coded, keys, "h1", "one", BLOCK_ROWS).drop("one").join(
        sketches.select("class_id", "h1", "h2", "label", "copies", "packed", "unit"), ["class_id", "h1", "h2", "label"])
    found = saved(map_runs(blocks, [*keys, "low", "high"], lambda rows: _count_links(rows, cosine),
                           "class_id long, label long, h1 long, h2 int, links long, first long"), "vector_links")
    grouped = saved(components(found.select(F.col("class_id").alias("a"), F.col("first").alias("b"))), "vector_components")
    links = found.groupBy("label", "h1", "h2").agg(F.sum("links").alias("links"))
    named = classes.join(links, ["label", "h1", "h2"], "left").join(
        grouped.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "label", "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "class_id").alias("component"))
    # Invalid vectors meet no class: classes come from valid ones only.
    result = rows.select("vec_id", "label", "h1", "h2").join(saved(named, "vector_groups"), ["label", "h1", "h2"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return result.select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _count_links(rows: dict[str, np.ndarray], cosine: float) -> tuple | None:
    """Links of each vector within one table's code, without pairs that an earlier table has brought together."""
    n, table = len(rows["class_id"]), rows["table"][0]
    unit = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(n, -1)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if rows["low"][0] != rows["high"][0]:
        linked &= rows["block"][:, None] != rows["block"]
    if not linked.any():
        return None
    first, codes = lowest_linked(linked), np.frombuffer(b"".join(rows["packed"]), np.int16).reshape(n, -1)
    for earlier in codes.T[:table]:
        linked &= earlier[:, None] != earlier
    some = np.flatnonzero((first != np.arange(n)) | linked.any(axis=1))
    return tuple(rows[x][some] for x in ("class_id", "label", "h1", "h2")) + (
        (linked @ rows["copies"])[some], rows["class_id"][first[some]])
