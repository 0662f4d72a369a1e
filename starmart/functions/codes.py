"""Column expressions for the `code - label` texts and numeric codes of the lake.

Revenue classifications and funding sources arrive as one text per level,
`<code> - <label>`.  Trade codes are digit strings whose leading zeros are
sometimes lost on the way (`101` for heading `0101`).  Everything here is a
plain Catalyst expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between a code and its label: space, hyphen, space.
CODE_LABEL_SEPARATOR = " - "

# Only the digits 0-9; `\z` anchors at the very end of the text.
ALL_DIGITS = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_code_label(text: Column | str) -> tuple[Column, Column]:
    """Split `code - label` at the first separator.

    The label keeps any further separators (`1 - a - b` gives `1` and
    `a - b`).  Text without a separator is all code with a NULL label, and
    NULL gives NULL for both.  Nothing is trimmed.
    """
    # Plain substring search: `split` would treat the separator as a regular
    # expression and compile it again for every value.
    t = _col(text)
    at = F.instr(t, CODE_LABEL_SEPARATOR)
    code = F.when(at > 0, F.substring_index(t, CODE_LABEL_SEPARATOR, 1)).otherwise(t)
    label = F.when(at > 0, F.substring(t, at + F.lit(len(CODE_LABEL_SEPARATOR)), F.length(t)))
    return code, label


def split_hierarchy(targets: Sequence[tuple[str, str]]) -> list[Column]:
    """Split several `code - label` columns into `<name>_code`, `<name>_label`.

    `targets` pairs each source column with the output prefix, e.g.
    `[("ds_categoria", "category"), ...]`; the result is one list of columns
    for a single `select`.
    """
    out: list[Column] = []
    for source, name in targets:
        code, label = split_code_label(source)
        out.append(code.alias(f"{name}_code"))
        out.append(label.alias(f"{name}_label"))
    return out


def pad_code(code: Column | str, width: int) -> Column:
    """Left-pad an all-digit code that is shorter than `width` with zeros.

    Other texts, including codes of full or greater length, are returned
    unchanged: `lpad` alone would cut longer values.
    """
    c = _col(code)
    return F.when(c.rlike(ALL_DIGITS) & (F.length(c) < width), F.lpad(c, width, "0")).otherwise(c)


def lost_leading_zeros(code: Column | str, width: int) -> Column:
    """True for an all-digit code shorter than its width (NULL for NULL)."""
    c = _col(code)
    return c.rlike(ALL_DIGITS) & (F.length(c) < width)


def code_denotes_number(code: Column | str, number: int) -> Column:
    """True when an all-digit code spells `number`, leading zeros ignored.

    `code_denotes_number('heading_code', 101)` selects `0101`.  The literal
    side is normalised, not the column, so the comparison stays cheap.
    """
    c = _col(code)
    digits = str(int(number)).lstrip("0")
    return c.rlike(ALL_DIGITS) & (F.regexp_replace(c, "^0+", "") == F.lit(digits))


def join_key_text(columns: Iterable[Column | str], sep: str = "|") -> Column:
    """Values joined by `sep` with NULL written as empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in columns])
