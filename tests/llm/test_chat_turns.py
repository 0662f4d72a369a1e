"""Chat records of several layouts, and formatted turns read back.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.chat_turns import (LAYOUTS, Layout, canonical_turns, fingerprints, format_turns, formatted_digests,
                                     nested_paths, read_turns)


def turns_of(spark, records):
    rows = [(k, 0, None if x is None else json.dumps(x), "x") for k, x in enumerate(records)]
    table = spark.createDataFrame(rows, "conv_id long, place int, json string, layout string")
    found = {k: [] for k in range(len(records))}
    for r in canonical_turns(table.withColumn("record", F.parse_json("json"))).orderBy("conv_id", "turn").collect():
        found[r.conv_id].append((r.layout, r.role, r.text))
    return list(found.values())


def test_each_layout_gives_the_same_turns(spark):
    asked = [("user", "2 + 2?"), ("assistant", "4")]
    records = {
        "messages": {"id": 7, "messages": [{"role": r, "content": t, "n": 1.5} for r, t in asked]},
        "conversations": {"conversations": [{"from": "human", "value": "2 + 2?"}, {"from": "gpt", "value": "4"}]},
        "instruction": {"instruction": "2 + 2?", "output": "4", "a b": {"c": None}},
        "response": {"prompt": "2 + 2?", "response": "4"}, "completion": {"prompt": "2 + 2?", "completion": "4"}}
    for name, turns in zip(records, turns_of(spark, records.values())):
        assert turns == [(name, *x) for x in asked]


def test_odd_records(spark):
    got = turns_of(spark, [
        {"role": "tool", "text": None}, {"instruction": "a", "input": "b", "system": "s", "output": 3}, {"messages": []},
        {"messages": [{"role": "user", "content": ["x", 1]}, {"role": "user"}]}, {"story": "x"}, None, 5])
    nothing = [(None, None, None)]
    assert got == [[("message", "tool", "")],
                   [("instruction", "system", "s"), ("instruction", "user", "a"), ("instruction", "user", "b"), ("instruction", "assistant", "3")],
                   nothing, [("messages", "user", '["x",1]'), ("messages", "user", "")], nothing, nothing, nothing]


def test_layouts_with_the_same_fields_are_refused():
    with pytest.raises(ValueError, match="same fields"):
        fingerprints((*LAYOUTS, Layout("other", parts=(("user", "prompt"), ("assistant", "response")))))


def test_paths_of_nested_fields():
    assert nested_paths("OBJECT<a: OBJECT<b: OBJECT<c: STRING>, d: ARRAY<ARRAY<OBJECT<e: DECIMAL(2,1)>>>>, `f``: g`: VOID>") == {
        "a", "a.b", "a.b.c", "a.d", "a.d[][].e", "f`: g"}
    assert nested_paths("VOID") == nested_paths("ARRAY<STRING>") == set()


def test_turns_with_marks_inside_are_read_back(spark):
    draw = random.Random(4)
    parts = ["[INST]", "[/INST]", "<s>", "</s>", "[TEXT]", "\\", "[", "<", "/INST]", "s>", "$1", "\n", "é😀", "assistant"]
    rows = [(k, draw.choice(["user", "assistant", "[TEXT]", "<s>\n", ""]), "".join(draw.choices(parts, k=draw.randint(0, 9))))
            for k in range(3000)] + [(3000, "assistant", "<s> [" * 100_000)]
    marked = format_turns(spark.createDataFrame(rows, "n int, role string, text string")).collect()
    assert all(r.formatted.count(x) <= 1 for r in marked for x in ("[TEXT]", "[INST]", "[/INST]", "<s>", "</s>"))
    back = read_turns(spark.createDataFrame([(r.n, r.formatted, r.loss_start, r.loss_chars) for r in marked],
                                            "n int, formatted string, loss_start int, loss_chars int"))
    assert {(r.n, r.role, r.text, r.loss_text) for r in back.collect()} == {(*r, r[2] if r[1] == "assistant" else "") for r in rows}


def test_digests_of_whole_conversations(spark):
    rows = [(c, t, role, f"{role} {c} {t} </s>") for c in range(40) for t, role in enumerate(["system", *["user", "assistant"] * (c % 4)])]
    rows += [(50, None, None, None), (50, 1, "assistant", ""), (None, 0, "user", "x"), (51, 2, "assistant", "x"), (51, 2, "assistant", "x")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, place string, record int")
    want = {}
    for c, _, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is not None, r[1])):
        n, turns, loss = want.get(c, (0, "", ""))
        want[c] = (n + 1, turns + f"{role or ''}\n{text or ''}\n", loss + (text or "") * (role == "assistant"))
    got = formatted_digests(table.repartition(7)).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == {
        c: (n, hashlib.sha256(turns.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        for c, (n, turns, loss) in want.items()}
    assert len(got) == len(want) and formatted_digests(table.limit(0)).count() == 0
