"""Chat records of any known layout as turns, and turns as marked text to train on.

A record is a JSON-like value: a whole conversation, a question with its answer
or a single message.  Its layout is told by a fingerprint, a hash of the paths
of all fields that some layout knows; each fingerprint selects a mapping that
says where the turns are.  Every turn becomes a piece of text by itself, so a
conversation of any length spreads over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Where a record holds its turns.

    With `turns`, they are the elements of that array, with fields `role` and
    `text`; a record that is one message has these fields itself.  Otherwise
    `parts` lists the role and the field of each turn.  Fields in `optional`
    may be missing.  `roles` renames roles.
    """

    name: str
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    parts: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def fields(self) -> list[str]:
        inside = f"{self.turns}[]." if self.turns else ""
        return [field for _, field in self.parts] or [inside + self.role, inside + self.text]


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value",
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("message", role="role", text="text"),
    Layout("instruction", parts=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout("response", parts=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("completion", parts=(("user", "prompt"), ("assistant", "completion"))),
)


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def fingerprints(layouts: tuple[Layout, ...]) -> dict[str, str]:
    """Layout by fingerprint, one for each choice of optional fields."""
    found = {}
    for layout in layouts:
        needed = set(layout.fields()) - set(layout.optional)
        for some in chain.from_iterable(combinations(layout.optional, n) for n in range(len(layout.optional) + 1)):
            key = fingerprint(needed | set(some))
            if found.setdefault(key, layout.name) != layout.name:
                raise ValueError(f"layouts {found[key]} and {layout.name} have the same fields")
    return found


def nested_paths(schema: str) -> set[str]:
    """Paths of all fields of a value whose schema reads like OBJECT<a: ARRAY<OBJECT<b: STRING>>>: here a and a[].b."""
    paths, around, path = set(), [], ""
    for quoted, plain, sign in re.findall(r"`((?:[^`]|``)*)`: |(\w+): |(ARRAY<|OBJECT<|>)", schema):
        if sign == ">":
            around.pop()
        elif sign:
            path += "[]" if sign == "ARRAY<" else ""
            around.append(path)
        else:
            path = ".".join(filter(None, (around[-1], quoted.replace("``", "`") or plain)))
            paths.add(path)
    return paths


def layout_names(schema: Column, layouts: tuple[Layout, ...]) -> Column:
    """Name of the layout that a record's schema fits; null if none does.  Fields that no layout names don't count."""
    known, names = {field for layout in layouts for field in layout.fields()}, fingerprints(layouts)

    @F.pandas_udf("string")
    def select(told: pd.Series) -> pd.Series:
        return told.map({x: names.get(fingerprint(nested_paths(x or "") & known)) for x in told.unique()})

    return select(schema)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The turns of `records` (conv_id, place, record): (conv_id, place, layout, turn, role, text) each.

    `record` is a variant, as made by parse_json or to_variant_object; `place`
    orders the records of a conversation, turn those within a record, from 0.
    Null roles and texts become empty, other values JSON text.  A record of no
    known layout, a null one and one without turns give one row whose turn,
    role and text are null, so that nothing is lost unseen.  Repeated rows are
    repeated; other columns are ignored.
    """
    record, turns = F.col("record"), F.lit(None).cast("array<struct<role: string, text: string>>")

    def field(path: str) -> Column:
        return F.try_variant_get(record, f"$.{path}", "string")

    def turn(role: Column, text: Column) -> Column:
        return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    for layout in layouts:
        if layout.turns:
            held = F.try_variant_get(record, f"$.{layout.turns}", f"array<struct<{layout.role}: string, {layout.text}: string>>")
            found = F.transform(held, lambda x: turn(renamed(x[layout.role], layout.roles), x[layout.text]))
        elif layout.parts:
            found = F.filter(F.array(*(F.when(F.lit(path not in layout.optional) | field(path).isNotNull(), turn(F.lit(role), field(path)))
                                       for role, path in layout.parts)), lambda x: x.isNotNull())
        else:
            found = F.array(turn(renamed(field(layout.role), layout.roles), field(layout.text)))
        turns = F.when(F.col("layout") == layout.name, found).otherwise(turns)
    named = records.select("conv_id", "place", "record", layout_names(F.schema_of_variant("record"), layouts).alias("layout"))
    return named.select("conv_id", "place", "layout", F.posexplode_outer(turns).alias("turn", "x")).select(
        "conv_id", "place", "layout", "turn", "x.role", "x.text")


def renamed(role: Column, roles: tuple[tuple[str, str], ...]) -> Column:
    for old, new in roles:
        role = F.when(role == old, F.lit(new)).otherwise(role)
    return role


#: Marks around a turn that is given, around one to be learnt, and between a turn's role and its text.
GIVEN, LEARNT, ROLE_END = ("[INST]", "[/INST]"), ("<s>", "</s>"), "[TEXT]"
#: The role whose texts a model learns to write.
LEARNT_ROLE = "assistant"
#: What follows the first character of a mark.
MARK_REST = "|".join(re.escape(x[1:]) for x in (*GIVEN, *LEARNT, ROLE_END))


def escaped(text: Column) -> Column:
    """`text` without marks: one more backslash stands after a mark's first character than did before."""
    return F.regexp_replace(text, rf"([\[<]\\*)(?={MARK_REST})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([\[<]\\*)\\(?={MARK_REST})", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """Mark `turns` (role, text and others): adds formatted, loss_start and loss_chars to each.

    A conversation's training text is its turns' `formatted`, joined in order.
    loss_chars characters from loss_start on, counted from 0 within the turn,
    are the text of LEARNT_ROLE, the only one that counts towards the loss; 0
    for other roles.  Marks within roles and texts are escaped, which
    `read_turns` reverts.  Null roles and texts count as empty.
    """
    role, text = (escaped(F.coalesce(x, F.lit(""))) for x in ("role", "text"))
    learnt = F.coalesce(F.col("role") == LEARNT_ROLE, F.lit(False))
    first, last = (F.when(learnt, F.lit(LEARNT[k])).otherwise(F.lit(GIVEN[k])) for k in (0, 1))
    start = len(LEARNT[0] + LEARNT_ROLE + ROLE_END)
    return turns.withColumns({
        "formatted": F.concat(first, role, F.lit(ROLE_END), text, last),
        "loss_start": F.when(learnt, start).otherwise(0), "loss_chars": F.when(learnt, F.length(text)).otherwise(0)})


def read_turns(formatted: DataFrame) -> DataFrame:
    """Role, text and loss_text of each row, read back from the columns that `format_turns` adds."""
    body = F.regexp_replace("formatted", rf"^(?:{'|'.join(map(re.escape, (GIVEN[0], LEARNT[0])))})|"
                                         rf"(?:{'|'.join(map(re.escape, (GIVEN[1], LEARNT[1])))})$", "")
    parts = F.split(body, re.escape(ROLE_END), 2)
    loss = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    return formatted.withColumns({"role": unescaped(parts[0]), "text": unescaped(parts[1]), "loss_text": unescaped(loss)})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest of each conversation in `formatted` (conv_id, place, turn and what `format_turns` adds), read back from it.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars).  The first digest covers each turn's role and text with a
    line feed behind either, the second all text that counts towards the loss.
    A conversation's turns pass by in order and are never held together.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []

        def ended() -> list:
            conv, n, turns, loss_chars, loss, chars = now
            return [conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            for conv, role, text, loss, chars in zip(*(x.to_pylist() for x in batch.columns)):
                if now is None or now[0] != conv:
                    done += [ended()] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(loss)
                now[4].update(loss.encode())
                now[5] += chars
            yield table(done)
            done = []
        yield table([ended()] if now else [])

    def table(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=names)

    columns = ["conv_id", "place", "turn", "formatted", "loss_start", "loss_chars"]
    ordered = formatted.select(*columns).repartition("conv_id").sortWithinPartitions(*columns[:4])
    return read_turns(ordered).select("conv_id", "role", "text", "loss_text", F.length("formatted")).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format `conversations` (conv_id, turn, role, text), a message in each row, and digest what was made of each."""
    records = conversations.select("conv_id", F.col("turn").alias("place"), F.to_variant_object(F.struct("role", "text")).alias("record"))
    return conversation_digests(format_turns(canonical_turns(records).where("layout is not null")))
