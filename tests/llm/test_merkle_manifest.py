"""The manifest's hashes against plain Python, for datasets of several shapes."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle_manifest
from starmart.llm.merkle_manifest import build_manifest, check_documents, ways_up

DOCS = "doc_id long, source string, lang string, n_chars long, text string, hash string, first int, at string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row)


def climb(level):
    """The levels over some hashes, and for each its siblings up to the last one."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for k, place in enumerate(at):
            run = place // 3 * 3
            proofs[k].append((place % 3, level[run:run + 3]))
        level, at = [digest(level[k:k + 3]) for k in range(0, len(level), 3)], [x // 3 for x in at]
    return level[0] if level else None, proofs


def plainly(rows, now):
    """Result row for each place of `rows`, of which `now` holds the present versions."""
    groups = {}
    for k, row in enumerate(rows):
        groups.setdefault(row[1], []).append(k)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {x: sorted(groups[x], key=lambda k: (rows[k][0] is not None, rows[k][0], leaf(rows[k]))) for x in names}
    trees = {x: climb([leaf(rows[k]) for k in leaves[x]]) for x in names}
    root, tops = climb([trees[x][0] for x in names])
    out = []
    for x, top in zip(names, tops):
        for k, proof in zip(leaves[x], trees[x][1]):
            folded, siblings = leaf(now[k]), []
            for seat, run in proof + top:
                siblings += run[:seat] + run[seat + 1:]
                folded = digest(run[:seat] + [folded] + run[seat + 1:])
            out.append((rows[k][0], leaf(rows[k]), trees[x][0], root, digest(siblings), folded, folded == root))
    return sorted(out, key=str)


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "y") for row in rows], DOCS)


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 1}, {"a": 28}, {"a": 100, None: 3, "é": 1, "": 10, "z": 9, "b": 2}])
def test_hashes_equal_plain_ones(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "SHARED_NODES", 8)  # so that small trees have levels of both kinds
    rows, doc = [], 0
    for source, n in sizes.items():
        for k in range(n):
            doc += 7
            rows.append((None if k == 5 else 10_000 - doc, source, None if k % 4 else "xx", k, None if k % 9 == 8 else f"é line {k}\n" * (k % 3)))
    now = [(*r[:4], r[4] and r[4].replace("\n", "")) if r[0] is not None and r[0] % 2 else r for r in rows]
    got = check_documents(table(spark, now).repartition(3), build_manifest(table(spark, rows).repartition(5))).collect()
    assert sorted(map(tuple, got), key=str) == plainly(rows, now)


def test_repeated_missing_and_new_documents(spark):
    same = [(1, "a", None, 2, "x")] * 4
    rows = same + [(2, "a", None, 2, "gone"), (None, "a", None, 2, "y"), (None, "a", None, 2, "y"), (3, "b", None, 2, "z")]
    manifest = build_manifest(table(spark, rows))
    now = same + rows[5:] + [(9, "b", None, 2, "new"), (None, "c", None, 2, "new")]
    got = check_documents(table(spark, now), manifest).collect()
    assert len(got) == 10 and sorted(r.doc_id or 0 for r in got if r.verified) == [0, 0, 1, 1, 1, 1, 3]
    assert {(r.doc_id, r.leaf is None, r.folded_root is None) for r in got if not r.verified} == {
        (2, False, True), (9, True, False), (None, True, False)}


def test_documents_under_a_node_share_its_way_up(spark):
    nodes = build_manifest(table(spark, [(k, "a", None, 2, "x") for k in range(27)])).nodes
    ways = ways_up(nodes.where("level = 1"), nodes.where("level > 1")).collect()
    assert [(len(x.children), len(x.steps), x.next_parent) for x in ways] == [(3, 2, None)] * 9


def test_no_documents(spark):
    nothing = table(spark, []).limit(0)
    assert check_documents(nothing, build_manifest(nothing)).count() == 0
    assert not check_documents(table(spark, [(1, "a", None, 2, "x")]), build_manifest(nothing)).first().verified
