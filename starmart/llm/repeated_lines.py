"""Lines that repeat across documents, exactly or nearly: one of each group of near-copies is kept.

Lines that equal each other are found by their hashes, whatever their length.
Similar are lines by the Jaccard similarity of their sets of runs of five
characters; shorter lines have none.  A line's signature holds the smallest
hashes of these runs under several orders (MinHash).  Lines that share a band of
the signature, and agree on enough of the rest, get a finer signature.  Those
that agree on enough of that too are gathered in clusters; within those the full
sets decide, and links are followed to connected components.  Short signatures
alone would chain lines that have little in common to clusters which outgrow
the table.

Signatures and sets are computed with numpy for many lines at once.  Large bands
and clusters are dealt to many tasks in blocks, which pass on chains, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import components, lowest_linked, map_run_batches, passing_tables, saved, split_groups
from starmart.llm.near_documents import shared_counts
from starmart.llm.words import mix

#: Characters of the runs that are compared.
RUN_CHARS = 5
#: Bands and smallest hashes in each: lines with a similarity of 0.8 share a band with probability 0.997.
BANDS, BAND_ROWS = 8, 3
HASHES = BANDS * BAND_ROWS
#: Share of smallest hashes, below the similarity asked for, on which lines must agree for their sets to be compared.
SLACK = 0.3
#: The same for finer signatures: with so many hashes, a link is missed with a probability below 0.00001.
FINE_HASHES, FINE_SLACK = 96, 0.2
#: Lines compared at once by signatures; characters (plus a share for each line) compared at once in full.
BLOCK_ROWS, BLOCK_CHARS, ROW_SHARE = 1000, 1_000_000, 600
#: Runs hashed at once.
STRETCH = 1 << 15
#: Hashes are sorted out by at most so many remainders, which bounds what is broadcast.
REMAINDERS = 1 << 20

_ORDERS = np.random.default_rng(5).integers(1 << 31, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_FINE_ORDERS = np.random.default_rng(7).integers(1 << 31, 1 << 32, FINE_HASHES, dtype=np.uint32) | np.uint32(1)
_PLACES = np.random.default_rng(6).integers(1 << 63, dtype=np.uint64, high=(1 << 64) - 1, size=RUN_CHARS) | np.uint64(1)


def _id(doc_id: Column) -> Column:
    """Documents without an id come last."""
    return F.coalesce(doc_id, F.lit((1 << 63) - 1))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its document, its position and two hashes that name it."""
    lines = docs.select(_id(F.col("doc_id")).alias("id"), F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n")).alias("place", "line")).where(F.col("line").rlike(r"\S"))
    return lines.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64("line", F.lit(1))})


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose h1 may be among those of `wanted`: a first sieve, so that few rows are shuffled."""
    remainder = F.pmod("h1", F.lit(REMAINDERS)).alias("remainder")
    return rows.withColumn("remainder", remainder).join(
        F.broadcast(wanted.select(remainder).distinct()), "remainder", "left_semi").drop("remainder")


def run_hashes(lines: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of characters of `lines`, which hold no line feeds, a stretch at a time, each with its line's number."""
    points = np.frombuffer("\n".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    before = 0
    for at in range(0, len(points) - RUN_CHARS + 1, STRETCH):
        piece = points[at:at + STRETCH + RUN_CHARS - 1]
        count, feeds = len(piece) - RUN_CHARS + 1, piece == 10
        number = before + np.cumsum(feeds[:count])
        total, broken = np.zeros(count, np.uint64), np.zeros(count, bool)
        for k in range(RUN_CHARS):
            total += piece[k:k + count] * _PLACES[k]
            broken |= feeds[k:k + count]
        before = int(number[-1])
        yield mix(total[~broken]), number[~broken]


def least_hashes(lines: list[str], orders: np.ndarray = _ORDERS) -> np.ndarray:
    """The smallest hash of each line's runs under each order; the largest number for lines without runs."""
    least = np.full((len(lines), len(orders)), 0xFFFFFFFF, np.uint32)
    for found, number in run_hashes(lines):
        if len(found):
            starts = np.flatnonzero(np.diff(number, prepend=-1))
            rows, short = number[starts], (found >> np.uint64(32)).astype(np.uint32)
            new = np.stack([np.minimum.reduceat(short * order, starts) for order in orders], axis=1)
            least[rows] = np.minimum(least[rows], new)
    return least


def line_signatures(docs: DataFrame) -> DataFrame:
    """Each distinct line: (h1, h2, first_id, times, b0, b1, ..., s0, s1, ...).

    The b are hashes of the signature's bands, zero for lines without runs; the
    s hold eight bits of each smallest hash.
    """
    bands, parts = [f"b{k}" for k in range(BANDS)], [f"s{k}" for k in range(HASHES // 8)]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            least = least_hashes(batch.line.tolist())
            total = np.arange(1, BANDS + 1, dtype=np.uint64)[None].repeat(len(least), 0)
            for k in range(BAND_ROWS):
                total = mix(total + least[:, k::BAND_ROWS])
            total[(least == 0xFFFFFFFF).all(axis=1)] = 0
            sketch = np.ascontiguousarray(least.astype(np.uint8)).view(np.int64)
            yield pd.DataFrame({"h1": batch.h1, "h2": batch.h2, "id": batch.id, **dict(zip(bands, total.view(np.int64).T)),
                                **dict(zip(parts, sketch.T))})

    longs = ", ".join(f"{x} long" for x in ["h1", "h2", "id", *bands, *parts])
    signed = _lines(docs).select("h1", "h2", "id", "line").mapInPandas(sign, longs)
    return signed.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count("*").alias("times"),
                                          *(F.min(x).alias(x) for x in bands + parts))


def near_lines(docs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Groups (node, component) of distinct lines, by h1, chained by similar sets of runs of characters."""
    parts, bands = [f"s{k}" for k in range(HASHES // 8)], [f"b{k}" for k in range(BANDS)]
    links, by_band = "a long, b long", ["band", "low", "high"]
    alike = _in_bands(signatures.where("b0 <> 0")).join(signatures.select("h1", *parts), "h1")

    def near_signatures(rows: dict[str, np.ndarray], starts: np.ndarray) -> tuple:
        return _chains(rows["h1"], starts, np.stack([rows[x] for x in parts], axis=1).view(np.uint8), similarity - SLACK)

    paired = map_run_batches(alike, by_band, near_signatures, links).select(F.explode(F.array("a", "b")).alias("h1")).distinct()
    wanted = saved(paired.join(signatures.select("h1", "first_id", *bands), "h1"), "lines_to_compare")
    texts = saved(_among(_lines(docs).select("h1", F.col("id").alias("first_id"), "line"), wanted).join(
        wanted.select("h1", "first_id"), ["h1", "first_id"]).dropDuplicates(["h1"]).select("h1", "line"), "compared_lines")

    def sign_finely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketch = least_hashes(batch.line.tolist(), _FINE_ORDERS).astype(np.uint8)
            yield pd.DataFrame({"h1": batch.h1, "sketch": [x.tobytes() for x in sketch]})

    def near_sketches(rows: dict[str, np.ndarray], starts: np.ndarray) -> tuple:
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, FINE_HASHES)
        return _chains(rows["h1"], starts, sketch, similarity - FINE_SLACK)

    finer = _in_bands(wanted).join(texts.mapInPandas(sign_finely, "h1 long, sketch binary"), "h1")
    clusters = saved(components(map_run_batches(finer, by_band, near_sketches, links)), "line_clusters").toDF("h1", "cluster")
    members = texts.join(clusters, "h1").withColumn("weight", F.length("line") + ROW_SHARE)
    blocks = split_groups(members, ["cluster"], "h1", "weight", BLOCK_CHARS).drop("weight", "block")

    def near_sets(rows: dict[str, np.ndarray], starts: np.ndarray) -> tuple:
        found = [_similar(rows["h1"][a:b], rows["line"][a:b].tolist(), similarity) for a, b in zip(starts[:-1], starts[1:])]
        return tuple(np.concatenate(x) for x in zip(*found))

    return components(map_run_batches(blocks, ["cluster", "low", "high"], near_sets, links))


def _in_bands(lines: DataFrame) -> DataFrame:
    """Lines (h1, b0, b1, ...) once for each band that others share, dealt into blocks: (h1, band, low, high)."""
    banded = lines.select("h1", F.explode(F.array(*(f"b{k}" for k in range(BANDS)))).alias("band"), F.lit(1).alias("one"))
    return split_groups(banded, ["band"], "h1", "one", BLOCK_ROWS).drop("one", "block")


def _chains(names: np.ndarray, starts: np.ndarray, sketch: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Chains within each run of rows, each member linked with another of its chain.

    Rows are linked if at least this share of the bytes of their sketches agree.
    All rows are held against the first of their run; a run that this leaves in
    pieces is compared in full.
    """
    least = np.ceil(share * sketch.shape[1])

    def linked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Eight bytes at a time: each byte counts its own, and the product's highest byte holds their sum.
        agree = (sketch[a] == sketch[b]).view(np.uint64).sum(axis=-1)
        return (agree * np.uint64(0x0101010101010101)) >> np.uint64(56) >= least

    first = np.repeat(starts[:-1], np.diff(starts))
    rows = np.arange(len(names))
    to_first = linked(rows, first)
    a, b = [names[to_first]], [names[first[to_first]]]
    for k in np.flatnonzero((np.add.reduceat(~to_first, starts[:-1]) > 0) & (np.diff(starts) > 2)):
        members = rows[starts[k]:starts[k + 1]]
        step = max(1, (1 << 24) // (len(members) * sketch.shape[1]))
        held = np.concatenate([linked(members[x:x + step, None], members[None]) for x in range(0, len(members), step)])
        a.append(names[members])
        b.append(names[members[lowest_linked(held)]])
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def _similar(names: np.ndarray, lines: list[str], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Chains of lines whose sets of runs have the given similarity, each linked with its chain's first."""
    found, number = (np.concatenate(x) for x in zip(*run_hashes(lines)))
    sets = [np.unique(x) for x in np.split(found, np.searchsorted(number, np.arange(1, len(lines))))]
    size, shared = np.array([len(x) for x in sets]), shared_counts(sets).astype(np.int64)
    first = lowest_linked(1000 * shared >= round(1000 * similarity) * (size[:, None] + size - shared))
    chained = first != np.arange(len(first))
    return names[chained], names[first[chained]]


def repeated_places(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Positions of the lines of `docs` (doc_id, text) that repeat a kept one: (id, text_hash, places)."""
    signatures = saved(line_signatures(docs), "line_signatures")
    groups = saved(near_lines(docs, signatures, similarity), "line_groups")
    told = signatures.select("h1", "h2", "first_id", "times").join(groups.withColumnRenamed("node", "h1"), "h1", "left")
    told = told.where("times > 1 or component is not null").select("h1", "h2", "first_id",
                                                                  F.coalesce("component", "h1").alias("line_group"))
    told = saved(told, "repeated_lines")
    keepers = saved(told.groupBy("line_group").agg(F.min("first_id").alias("keeper")), "line_keepers")
    told = saved(told.drop("first_id").join(keepers, "line_group"), "lines_with_keepers")
    found = _among(_lines(docs).drop("line"), told).join(told, ["h1", "h2"])
    # The keeper's first line of the group stays.
    each = found.groupBy("id", "text_hash", "line_group", "keeper").agg(F.array_sort(F.collect_set("place")).alias("places"))
    dropped = F.when(F.col("id") == F.col("keeper"), F.expr("slice(places, 2, size(places))")).otherwise(F.col("places"))
    return each.groupBy("id", "text_hash").agg(F.flatten(F.collect_list(dropped)).alias("places")).where("size(places) > 0")


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` (doc_id, text and others) without repeated lines, and lines_dropped, the number taken out of each.

    Of all lines that equal each other or are linked by a Jaccard similarity of
    at least `similarity`, the first in the document of smallest doc_id stays.
    Blank lines stay; so do null texts.  Lines of fewer than five characters go
    only if they equal another.  A document of which nothing is left has an
    empty text.  Repeated rows are treated as one
    document and repeated; rows without doc_id come after all others.  Other
    columns are kept; a column lines_dropped is replaced.
    """
    docs = docs.drop("lines_dropped")
    with passing_tables(docs.sparkSession):
        places = saved(repeated_places(docs, similarity), "repeated_places", keep=True)
    places = places.toDF("__id", "__text_hash", "__places")
    joined = docs.join(places, (_id(F.col("doc_id")) == F.col("__id")) & (F.xxhash64("text") == F.col("__text_hash")), "left")
    lines = F.filter(F.split("text", "\n"), lambda _, k: ~F.array_contains("__places", k))
    text = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return joined.withColumns({"text": text, "lines_dropped": F.coalesce(F.size("__places"), F.lit(0))}).select(
        *docs.columns, "lines_dropped")
