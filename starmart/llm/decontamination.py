"""Benchmark passages in documents, found by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import map_frames, saved
from starmart.llm.words import NOT_ALPHANUMERIC, shingle_hashes, window_hashes, word_hashes

#: Words that a match must have at least.
LEAST_WORDS = 5
#: Size of the filter of seeds, whatever the number of benchmark items: 2**24 bits, 2 MB.
FILTER_BITS = 24


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text; case of A-Z and ASCII punctuation don't count."""
    return word_hashes(text, NOT_ALPHANUMERIC)


def common_windows(doc: np.ndarray, item: np.ndarray, free_doc: np.ndarray, free_item: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in `doc` and `item` of equal unmarked windows of `size` words, by Karp-Rabin hashes."""
    starts = []
    for free in (free_doc, free_item):
        taken = np.concatenate([[0], np.cumsum(~free)])
        starts.append(np.flatnonzero(taken[size:] == taken[:-size]) if len(free) >= size else np.zeros(0, int))
    in_doc, in_item = (window_hashes(x, at, at + size) if len(at) else np.zeros(0, np.uint64)
                       for x, at in zip((doc, item), starts))
    order = np.argsort(in_item, kind="stable")
    at = np.searchsorted(in_item[order], in_doc)
    hit = at < len(order)
    hit[hit] = in_item[order[at[hit]]] == in_doc[hit]
    return starts[0][hit], starts[1][order[at[hit]]]


def tiles(doc: np.ndarray, item: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in doc, start in item, words) of matches, longest first, none overlapping."""
    free_doc, free_item, found = np.ones(len(doc), bool), np.ones(len(item), bool), []
    longest = min(len(doc), len(item))
    while longest >= least:
        low, high, best = least, longest, None  # the longest common window, by halving
        while low <= high:
            size = (low + high) // 2
            windows = common_windows(doc, item, free_doc, free_item, size)
            if len(windows[0]):
                low, longest, best = size + 1, size, windows
            else:
                high = size - 1
        if best is None:
            break
        for a, b in zip(*best):
            if (free_doc[a:a + longest].all() and free_item[b:b + longest].all()
                    and (doc[a:a + longest] == item[b:b + longest]).all()):
                free_doc[a:a + longest] = free_item[b:b + longest] = False
                found.append((int(a), int(b), longest))
    return found


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter with two bits for each seed; what reaches the driver has a fixed largest size."""
    seed, mask = F.col("seed"), (1 << FILTER_BITS) - 1
    bits = seeds.select(F.explode(F.array(seed.bitwiseAND(mask), F.shiftright(seed, 32).bitwiseAND(mask))).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 5).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toPandas()
    packed = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    packed[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return packed


def maybe_seeds(hashes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Which hashes may be seeds: all that are, and few others."""
    mask, held = np.uint64((1 << FILTER_BITS) - 1), np.ones(len(hashes), bool)
    for bit in (hashes & mask, (hashes >> np.uint64(32)) & mask):
        held &= (packed[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)
    return held


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Benchmark items that `docs` contain: (doc_id, text_key, item_id, n_tiles, coverage) for each such pair.

    A document (doc_id, text) contains an item (item_id, text) if matches of at
    least five words, each word used once and in any order, cover at least
    `coverage` of the item's words.  Documents and items are brought together
    by the runs of five words that they share, if these are enough for that
    coverage.  text_key, the text's MD5,
    names the document where doc_id is null or repeated.  Items of fewer than
    five words and null or empty texts match nothing.  Repeated documents and
    items give repeated pairs only once; other columns are ignored.
    """
    def item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch.item_key, batch.text):
                if len(words := tokens(text)) >= LEAST_WORDS:
                    seed, times = np.unique(shingle_hashes(words, LEAST_WORDS), return_counts=True)
                    yield pd.DataFrame({"item_key": key, "words": len(words), "seed": seed.view(np.int64), "times": times})

    items = benchmark.select("item_id", "text", F.md5("text").alias("item_key")).where("item_key is not null")
    passages = items.select("item_key", F.col("text").alias("passage")).dropDuplicates(["item_key"])
    seeds = saved(passages.select("item_key", F.col("passage").alias("text")).mapInPandas(
        item_seeds, "item_key string, words int, seed long, times int"), "benchmark_seeds")
    packed = seed_filter(seeds)

    def seeded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch.text:
                hashes = shingle_hashes(words, LEAST_WORDS) if len(words := tokens(text)) >= LEAST_WORDS else words[:0]
                found.append(np.unique(hashes[maybe_seeds(hashes, packed)]).view(np.int64))
            some = np.array([len(x) > 0 for x in found], bool)
            if some.any():
                yield batch[some].assign(seeds=[x for x in found if len(x)])

    flagged = map_frames(
        docs.select("doc_id", "text").where("text <> ''"), seeded, "doc_id long, text string, seeds array<long>")
    flagged = saved(flagged.withColumn("text_key", F.md5("text")), "seeded_documents")
    hits = flagged.select("text_key", F.explode("seeds").alias("seed")).distinct()
    # A match holds a run of five words for every five that it covers, at least; pairs with fewer in common can't reach the coverage.
    shared = hits.join(seeds, "seed").groupBy("text_key", "item_key").agg(F.sum("times").alias("runs"), F.max("words").alias("words"))
    pairs = saved(shared.where(F.col("runs") * LEAST_WORDS >= F.col("words") * coverage - 1e-6).select("text_key", "item_key"),
                  "seeded_pairs")
    texts = flagged.select("text_key", "text").dropDuplicates(["text_key"])

    def tiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, item_key, text, passage in zip(batch.text_key, batch.item_key, batch.text, batch.passage):
                item = tokens(passage)
                found = tiles(tokens(text), item)
                share = sum(x[2] for x in found) / len(item)
                if share >= coverage:
                    rows.append((key, item_key, len(found), share))
            if rows:
                yield pd.DataFrame(rows, columns=["text_key", "item_key", "n_tiles", "coverage"])

    leaks = saved(texts.join(pairs, "text_key").join(passages, "item_key").select(
        "text_key", "item_key", "text", "passage").mapInPandas(
        tiled, "text_key string, item_key string, n_tiles int, coverage double"), "leaks")
    return flagged.select("doc_id", "text_key").distinct().join(leaks, "text_key").join(
        items.select("item_id", "item_key").distinct(), "item_key").select(
        "doc_id", "text_key", "item_id", "n_tiles", "coverage")
