"""Secrets in texts, found by a trigram index and verified by regular expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starmart.llm.groups import map_frames


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


#: Credentials in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
#: Tokens with a published format.
KNOWN_FORMATS = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
#: Spellings of a stretch of a pattern that are still followed one by one.
SPELLINGS = 64
#: Characters indexed at once.
BLOCK_CHARS = 1 << 22


def spellings(parsed) -> set[str] | None:
    """All texts that a parsed pattern matches, in lower case; None if they are too many to list."""
    found = {""}
    for step, value in parsed:
        name = str(step)
        if name == "LITERAL":
            more = {chr(value).lower()}
        elif name == "IN" and all(str(x[0]) == "LITERAL" for x in value):
            more = {chr(x[1]).lower() for x in value}
        elif name == "SUBPATTERN":
            more = spellings(value[-1])
        elif name == "BRANCH":
            each = [spellings(x) for x in value[1]]
            more = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and value[1] <= 8 and (one := spellings(value[2])) is not None:
            more = {"".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)} if len(one) ** value[1] <= SPELLINGS else None
        else:
            more = None
        if more is None or len(found) * len(more) > SPELLINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Trigrams that every match must hold: each clause asks for all trigrams of one of its alternatives.

    A pattern is cut into the stretches whose spellings can be listed.  One
    with a spelling under three characters asks for nothing.
    """
    clauses, held = [], {""}

    def close() -> None:
        if min(map(len, held)) >= 3:
            clauses.append([{x[k:k + 3] for k in range(len(x) - 2)} for x in sorted(held)])

    for step in re._parser.parse(pattern):
        more = spellings([step])
        if more is not None and len(held) * len(more) <= SPELLINGS:
            held = {a + b for a, b in product(held, more)}
        else:
            close()
            held = more or {""}
    close()
    return clauses


def postings(texts: list[str], wanted: list[str]) -> dict[str, set[int]]:
    """For each wanted trigram, the positions of the texts that hold it in any case."""
    # Trigrams of patterns are ASCII; other characters only have to keep apart what they separate.
    data = [x.encode("ascii", "replace") for x in texts]
    code = np.frombuffer(b"\0\0".join(data).lower() + b"\0\0", np.uint8).astype(np.uint32)
    code = code[:-2] | code[1:-1] << 7 | code[2:] << 14
    told = np.zeros(1 << 21, bool)
    numbers = {a | b << 7 | c << 14: x for x in wanted for a, b, c in [x.encode()]}
    told[list(numbers)] = True
    place = np.flatnonzero(told[code])
    text = np.searchsorted(np.cumsum([len(x) + 2 for x in data]), place, side="right")
    found = {x: set() for x in wanted}
    for number, row in np.unique(np.stack([code[place], text], axis=1), axis=0).tolist() if len(place) else ():
        found[numbers[number]].add(row)
    return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + KNOWN_FORMATS) -> DataFrame:
    """Secrets in whole texts of `docs` (doc_id, text): (doc_id, spans), spans of (kind, start, end).

    Each rule's matches are the leftmost that don't overlap, less those whose
    group is too short.  Spans count code points, end exclusive, and are sorted
    by start, then by the order of the rules.  Blocks of texts get a trigram
    index; a rule's pattern runs only over texts in which the trigrams that it
    needs are found, and over all texts if it needs none.  Null and empty texts
    have no spans.  Repeated rows are repeated; other columns are ignored.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = sorted({x for query in queries for clause in query for option in clause for x in option})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = [re.compile(rule.pattern, re.ASCII | re.IGNORECASE * rule.any_case) for rule in rules]
        for batch in batches:
            texts = [x or "" for x in batch.text]
            block = np.cumsum([len(x) for x in texts]) // BLOCK_CHARS
            spans = []
            for k in np.unique(block):
                some = texts[np.searchsorted(block, k):np.searchsorted(block, k, side="right")]
                spans += _verified(some, postings(some, wanted), queries, rules, patterns)
            yield pd.DataFrame({"doc_id": batch.doc_id, "spans": spans})

    return map_frames(
        docs.select("doc_id", "text"), scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def _verified(texts, index, queries, rules, patterns) -> list[list[dict]]:
    """The spans of each text: its candidates by the index, confirmed by the patterns."""
    found: list[list[tuple]] = [[] for _ in texts]
    for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
        held = [set().union(*(set.intersection(*(index[x] for x in option)) for option in clause)) for clause in query]
        for row in sorted(set.intersection(*held)) if held else range(len(texts)):
            found[row] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[row])
                           if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
