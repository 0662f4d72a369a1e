"""Byte-pair encoding and decoding of whole texts, in numpy merge rounds over many words at once.

The vocabulary file is that of a byte-level tokenizer in the JSON format of
the tokenizers library: symbols are written in printable stand-ins for bytes,
merges are listed by rank, added tokens are cut out of the text first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from starmart.llm.groups import map_frames

#: Characters that Unicode counts as white space.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
#: Contractions, letters, digits and other signs, each with a space before it; then white space, whose last goes with what follows.
WORDS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words encoded together, and words remembered before the memory starts anew.
ROUND_WORDS, REMEMBERED = 250_000, 300_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder for one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        told = json.loads(vocabulary)
        ids, merges = told["model"]["vocab"], told["model"]["merges"]
        byte = byte_symbols()
        added = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.size = max([*ids.values(), *added.values()]) + 1
        tokens = [b""] * self.size
        for token, k in ids.items():
            tokens[k] = bytes(byte[c] for c in token)
        for token, k in added.items():
            tokens[k] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(x) for x in tokens])
        self.first = np.zeros(256, np.int64)
        for symbol, b in byte.items():
            self.first[b] = ids[symbol]
        pairs = [x.split(" ") if isinstance(x, str) else x for x in merges]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs])
        self.added = added
        self.cut = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.words = regex.compile(WORDS)
        self.forget()

    def forget(self) -> None:
        """Start the memory of encoded words anew, with the added tokens only."""
        self.known = {token: k for k, token in enumerate(self.added)}
        self.ids = np.array(list(self.added.values()), np.uint32)
        self.ends = np.arange(1, len(self.added) + 1)

    def split(self, text: str) -> Iterator[str]:
        """The words of `text` in order, added tokens whole."""
        at = 0
        for found in self.cut.finditer(text) if self.cut else ():
            yield from self.words.findall(text, at, found.start()) if found.start() - at < ROUND_WORDS else (
                x[0] for x in self.words.finditer(text[at:found.start()]))
            yield found[0]
            at = found.end()
        rest = text[at:] if at else text
        yield from self.words.findall(rest) if len(rest) < ROUND_WORDS else (x[0] for x in self.words.finditer(rest))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word ends in it."""
        if len(self.known) > REMEMBERED:
            self.forget()
        if new := list(set(words) - self.known.keys()):
            ids, ends = self.merge([x.encode("utf-8", "replace") for x in new])
            self.known.update(zip(new, range(len(self.ends), len(self.ends) + len(new))))
            self.ends = np.concatenate([self.ends, len(self.ids) + ends])
            self.ids = np.concatenate([self.ids, ids])
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return gather(self.ids, self.ends, at)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of all words at once; each round merges in every word its pair of lowest rank."""
        size = np.array([len(x) for x in words])
        symbol, word = self.first[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), size)
        done = []
        while len(symbol):
            key = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.full(len(symbol), NO_RANK)
            rank[:-1] = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], NO_RANK)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            ended = lowest == NO_RANK
            done.append((word[ended], symbol[ended]))
            chosen = (rank == lowest) & ~ended
            # Of pairs that overlap, as in "aaa", the first, third and so on are merged.
            place = np.arange(len(chosen))
            run = place - np.maximum.accumulate(np.where(chosen, -1, place))
            chosen &= run % 2 == 1
            symbol[chosen] = self.merged[rank[chosen]]
            left = ~ended
            left[1:] &= ~chosen[:-1]
            symbol, word = symbol[left], word[left]
        word, symbol = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, int))
        order = np.argsort(word, kind="stable")
        return symbol[order].astype(np.uint32), np.cumsum(np.bincount(word, minlength=len(words)))

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.token_bytes, self.token_ends, ids.astype(np.int64))[0].tobytes()


def gather(values: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the stretches `at` of `values`, which end at `ends`; also where each ends in the result."""
    start = np.where(at > 0, ends[at - 1], 0)
    size = ends[at] - start
    after = np.cumsum(size)
    return values[np.arange(after[-1] if len(after) else 0) + np.repeat(start - after + size, size)], after


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode `docs` (doc_id, text) with the vocabulary in the JSON file `vocabulary`: (doc_id, n_tokens, ids).

    ids are packed as little-endian unsigned 32-bit integers.  Added tokens in
    a text become their own id; none are put around it.  Null counts as empty
    and gives no ids.  Repeated rows are repeated; other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        told = file.read()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(told)
        for batch in batches:
            packed, held, words, ends = [[] for _ in batch.doc_id], [], [], []

            def flush() -> None:
                ids, after = pairs.encode(words)
                last = 0
                for row, end in zip(held, ends):
                    upto = after[end - 1] if end else 0
                    packed[row].append(ids[last:upto].astype("<u4").tobytes())
                    last = upto
                held.clear(), words.clear(), ends.clear()

            for row, text in enumerate(batch.text):
                split = pairs.split(text or "")
                while True:
                    before = len(words)
                    words.extend(islice(split, ROUND_WORDS - before))
                    held.append(row)
                    ends.append(len(words))
                    if len(words) < ROUND_WORDS:
                        break
                    flush()
            flush()
            ids = [b"".join(x) for x in packed]
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_tokens": [len(x) // 4 for x in ids], "ids": ids})

    return map_frames(docs.select("doc_id", "text"), encode, "doc_id long, n_tokens long, ids binary")


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add column `text` to `encoded` (doc_id, n_tokens, ids): what its packed ids stand for, added tokens included."""
    with open(vocabulary, encoding="utf-8") as file:
        told = file.read()

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(told)
        for batch in batches:
            yield batch.assign(text=[pairs.decode(np.frombuffer(x, "<u4")).decode("utf-8", "replace") for x in batch.ids])

    return map_frames(
        encoded.select("doc_id", "n_tokens", "ids"), decode, "doc_id long, n_tokens long, ids binary, text string")
