"""Near-duplicate documents by HyperMinHash.

Each document's set of word shingles is compressed into registers.  The
shingle hashes are dealt into equal ranges; for the smallest hash of a range a
register keeps the number of leading zeros of its remaining bits and the bits
that follow (the mantissa).  Documents that agree on a band of registers are
compared by the Jaccard similarity that all registers suggest, corrected for
registers that agree by chance; what lies near enough is gathered in clusters,
and in those the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import components, lowest_linked, map_frames, map_runs, passing_tables, saved, split_groups
from starmart.llm.words import shingle_hashes, word_hashes

#: 128 registers of 16 bits: 6 for the leading zeros, 10 for the mantissa.
RANGE_BITS, MANTISSA_BITS = 7, 10
REGISTERS = 1 << RANGE_BITS
EMPTY = 0xFFFF
#: 25 bands of 5 registers: a pair of similarity 0.8 shares a band with probability 0.99995.
BAND_ROWS, BANDS = 5, 25
#: How far below the threshold an estimate may lie for the full sets to be compared: about five standard errors.
SLACK = 0.2
#: Documents compared at once by registers; shingles (plus a share for each document) compared at once in full.
BLOCK_ROWS, BLOCK_SHINGLES, ROW_SHARE = 1000, 1_000_000, 4000


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted distinct shingle hashes."""
    out = np.full(REGISTERS, EMPTY, np.uint16)
    part = (shingles >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    rest = shingles[first] << np.uint64(RANGE_BITS) | np.uint64(1)
    high = np.frexp((rest >> np.uint64(11)).astype(np.float64))[1]  # exact: 53 bits; 0 if they are all zero
    zeros = np.minimum(53 - high, 62).astype(np.uint64)
    mantissa = (rest << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA_BITS)
    out[part[first]] = zeros << np.uint64(MANTISSA_BITS) | mantissa
    return out


def band_hashes(register: np.ndarray) -> np.ndarray:
    """A hash of each band; an empty register takes the value of the next one that is filled."""
    filled = np.flatnonzero(register != EMPTY)
    after = np.searchsorted(filled, np.arange(REGISTERS))
    dense = register[filled[after % len(filled)]].astype(np.uint64)
    rows, total = dense[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS), np.zeros(BANDS, np.uint64)
    for k in range(BAND_ROWS):
        total = total * np.uint64(0x9E3779B97F4A7C15) + rows[:, k] + np.uint64(1)
    return total.view(np.int64)


def estimated_similarity(register: np.ndarray) -> np.ndarray:
    """Jaccard similarity of all pairs of rows as their registers suggest, without agreements by chance."""
    filled, step = register != EMPTY, max(1, (1 << 22) // register.size)
    same, either = [], []
    for k in range(0, len(register), step):
        same.append(((register[k:k + step, None] == register) & filled).sum(axis=2))
        either.append((filled[k:k + step, None] | filled).sum(axis=2))
    # Two unrelated registers have equal zeros with probability 1/3, then an equal mantissa.
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return (np.concatenate(same) / np.concatenate(either) - chance) / (1 - chance)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets of hashes."""
    sizes = np.array([len(x) for x in sets])
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), times[at] > 1
    column = (np.cumsum(times > 1) - 1)[at[common]]
    row = row[common]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.diag(sizes).astype(np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)
    return shared


def near_documents(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group `docs` (doc_id, text) by chains of near-duplicates: one row (doc_id, n_shingles, component_id, kept) each.

    Words are runs of other than white space, A-Z compared as a-z.  Two
    documents are linked if their sets of `shingle` successive words have a
    Jaccard similarity of at least `similarity`; a shorter text counts as one
    shingle.  component_id is the smallest doc_id of a chain, kept marks it.
    Null and empty texts have no shingles and are linked with nothing; so are
    rows without doc_id, which are their own groups (component_id null, kept).
    Repeated rows are repeated in the result; rows that share a doc_id share
    its group.  Other columns are ignored.
    """
    with passing_tables(docs.sparkSession):
        return saved(_grouped(docs, shingle, similarity), "document_groups", keep=True)


def _grouped(docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.doc_id, batch.text):
                found = np.unique(shingle_hashes(word_hashes(text), shingle))
                if len(found):
                    register = registers(found)
                    rows.append((doc, len(found), *np.array([found.sum(), np.bitwise_xor.reduce(found)]).view(np.int64),
                                 register.tobytes(), band_hashes(register)))
                else:
                    rows.append((doc, 0, None, None, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "sum", "xor", "registers", "bands"])

    sketches = saved(map_frames(
        docs.select("doc_id", "text"), sketch, "doc_id long, n_shingles long, sum long, xor long, registers binary, bands array<long>"), "sketches")

    # Documents with equal sets are one class, named by its smallest doc_id.
    classes = saved(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "sum", "xor").agg(
        F.min("doc_id").alias("class_id")), "set_classes")
    firsts = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "sum", "xor").join(
        sketches, ["doc_id", "n_shingles", "sum", "xor"]).dropDuplicates(["doc_id", "sum", "xor"])
    firsts = saved(firsts, "class_sketches")
    banded = firsts.select("doc_id", F.posexplode("bands").alias("band", "hash"), F.lit(1).alias("one"))
    candidates = split_groups(banded, ["band", "hash"], "doc_id", "one", BLOCK_ROWS)
    candidates = candidates.drop("one").join(firsts.select("doc_id", "registers"), "doc_id")
    clusters = saved(components(map_runs(candidates, ["band", "hash", "low", "high"],
                                         lambda rows: _close_registers(rows, similarity - SLACK), "a long, b long")),
                     "clusters")

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(word_hashes(text), shingle)) for text in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "cluster": batch.cluster, "shingles": [x.tobytes() for x in sets],
                                "weight": [len(x) + ROW_SHARE for x in sets]})

    clustered = docs.select("doc_id", "text").join(clusters.select(F.col("node").alias("doc_id"),
                                                                   F.col("component").alias("cluster")), "doc_id")
    sets = saved(clustered.mapInPandas(full_sets, "doc_id long, cluster long, shingles binary, weight long"), "full_sets")
    # The few rows that repeat a doc_id are compared as they are.
    blocks = split_groups(sets, ["cluster"], "doc_id", "weight", BLOCK_SHINGLES)
    links = map_runs(blocks, ["cluster", "low", "high"], lambda rows: _linked_sets(rows, similarity), "a long, b long")
    grouped = saved(components(links), "near_components")

    named = classes.join(grouped.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "n_shingles", "sum", "xor", F.coalesce("component", "class_id").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "sum", "xor").join(saved(named, "set_groups"),
                                                                        ["n_shingles", "sum", "xor"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _close_registers(rows: dict[str, np.ndarray], least: float) -> tuple | None:
    """Chains of documents whose registers suggest a similarity of `least`, each linked with its chain's first."""
    register = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(-1, REGISTERS)
    return _chains(rows["doc_id"], estimated_similarity(register) >= least)


def _linked_sets(rows: dict[str, np.ndarray], similarity: float) -> tuple | None:
    """Chains of documents whose full sets have the given similarity, each linked with its chain's first."""
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    size, shared = np.array([len(x) for x in sets]), shared_counts(sets).astype(np.int64)
    return _chains(rows["doc_id"], 1000 * shared >= round(1000 * similarity) * (size[:, None] + size - shared))


def _chains(doc: np.ndarray, linked: np.ndarray) -> tuple | None:
    first = lowest_linked(linked)
    chained = np.flatnonzero(first != np.arange(len(first)))
    return (doc[chained], doc[first[chained]]) if len(chained) else None
