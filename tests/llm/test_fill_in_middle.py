"""Texts rearranged around their middle, against plain slicing of strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from starmart.llm.fill_in_middle import STRETCH, CharacterIndex, fill_in_middle, original_text


def plainly(doc_id, text, seed=1):
    text, told = text or "", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(told[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_every_character_is_found():
    draw = random.Random(1)
    for text in ("", "a", "é", "plain " * 50, "日本" * 400 + "x" * 900, "".join(draw.choices("aé日😀", k=STRETCH // 2))):
        data, at = text.encode(), np.cumsum([0] + [len(c.encode()) for c in text])
        index = CharacterIndex(np.frombuffer(data, np.uint8))
        places = range(len(at)) if len(at) < 5000 else [*draw.sample(range(len(at)), 3000), len(at) - 1]
        assert index.count == len(text) and all(index.byte_of(k) == at[k] for k in places)


def test_texts_are_cut_as_strings_are_and_put_back(spark):
    draw = random.Random(2)
    texts = {k: "".join(draw.choices("ab \n$é日😀", k=draw.randint(0, 60))) for k in range(400)}
    texts |= {500: None, 501: "", 502: "has <M> in it", 503: "é" * 700_000 + "x" * 700_000, 2 ** 60 + 1: "large id", None: "no id"}
    rows = [*texts.items(), (7, texts[7])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, form string, n int")
    made = fill_in_middle(docs)
    got = made.withColumn("back", original_text(made.output, made.form)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
