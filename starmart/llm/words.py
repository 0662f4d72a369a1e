"""Hashes of words and word sequences, computed for a whole text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Longest stretch of bytes that is hashed at once; longer texts are cut between words.
STRETCH = 1 << 18
#: White space: space and the control characters from tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither letter nor digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


@lru_cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.array([1] + [x] * size, np.uint64), dtype=np.uint64)
                     for x in (base, pow(base, -1, 1 << 64)))


@lru_cache
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, A-Z as a-z, and whether it separates words."""
    value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    value[65:91] = value[97:123]
    return value, np.isin(np.arange(256), list(separators))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Karp-Rabin hashes of values[start:end] for many windows at once."""
    power, inverse = _powers(max(STRETCH, 1 << int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def word_hashes(text: str | None, separators: bytes = SPACES) -> np.ndarray:
    """A 64-bit hash of each word of `text`, A-Z compared as a-z; empty for null."""
    data = (text or "").encode("utf-8", "surrogatepass")
    value, apart = _tables(separators)
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + STRETCH)
        piece = np.frombuffer(data, np.uint8, end - at, at)
        gaps = apart[piece]
        while end < len(data) and not gaps[-1]:  # cut at a separator; a longer word is read on to its end
            last = np.flatnonzero(gaps)
            end = at + last[-1] + 1 if len(last) else min(len(data), at + 2 * (end - at))
            piece = np.frombuffer(data, np.uint8, end - at, at)
            gaps = apart[piece]
        edge = np.diff(np.concatenate([[True], gaps, [True]]).astype(np.int8))
        found.append(mix(window_hashes(value[piece], np.flatnonzero(edge < 0), np.flatnonzero(edge > 0))))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words; of all words together if there are fewer; none for no words."""
    if not len(words):
        return words
    n = min(size, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - n + 1 + k]
    return mix(total + np.uint64(size - n))
