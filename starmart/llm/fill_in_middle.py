"""Texts rearranged so that a model learns to fill in their middle.

Each text is cut at two places that its doc_id decides; the part between them
moves to the end, behind marks.  Cuts are counted in characters but made in
UTF-8 bytes.  Where each character starts is held as an index: straight lines
that predict the byte of any character to within a fixed error, and for each
character the one byte by which the line is off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the first part, the last part and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many are rearranged; of 100 such, how many start with the last part.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes by which a line may be off, so that each error fits in one byte.
MOST_OFF = 127
#: Bytes for which lines are fitted at once, which bounds the memory for long texts.
STRETCH = 1 << 20


class CharacterIndex:
    """Where each character starts in UTF-8 bytes: lines fitted to all starts, and how far each start is off."""

    def __init__(self, data: np.ndarray):
        first, at, slope, off, count = [0], [0], [0.0], [np.zeros(0, np.int8)], 0
        for begin in range(0, len(data), STRETCH):
            starts = np.flatnonzero((data[begin:begin + STRETCH] & 0xC0) != 0x80) + begin
            left = [(0, len(starts))] if len(starts) else []
            while left:
                a, b = left.pop()
                rise = (starts[b - 1] - starts[a]) / max(1, b - 1 - a)
                error = starts[a:b] - self.on_line(starts[a], rise, np.arange(b - a))
                if np.abs(error).max() > MOST_OFF:
                    left += [((a + b) // 2, b), (a, (a + b) // 2)]
                    continue
                first.append(count + a)
                at.append(starts[a])
                slope.append(rise)
                off.append(error.astype(np.int8))
            count += len(starts)
        self.first, self.at, self.slope = np.array(first), np.array(at), np.array(slope)
        self.off, self.count, self.size = np.concatenate(off), count, len(data)

    @staticmethod
    def on_line(at: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return at + np.rint(slope * steps).astype(np.int64)

    def byte_of(self, character: int) -> int:
        """The byte at which a character starts; for the number of characters, the end."""
        if character == self.count:
            return self.size
        line = np.searchsorted(self.first, character, side="right") - 1
        return int(self.on_line(self.at[line], self.slope[line], character - self.first[line]) + self.off[character])


def rearranged(data: bytes, doc_id: int | None, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """A text's number of characters, form, characters before and within the middle, and what it becomes."""
    index = CharacterIndex(np.frombuffer(data, np.uint8))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, whether, which = np.frombuffer(digest[:16], ">u4").tolist()
    marks = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    if not data or any(x in data for x in marks) or whether % 100 >= REARRANGED:
        return index.count, "plain", None, None, data
    low, high = sorted(x % (index.count + 1) for x in (one, other))
    a, b = index.byte_of(low), index.byte_of(high)
    before, after = marks[0] + data[:a], marks[1] + data[b:]
    form, parts = ("spm", (after, before)) if which % 100 < SUFFIX_FIRST else ("psm", (before, after))
    return index.count, form, low, high - low, b"".join((*parts, marks[2], data[a:b]))


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange each text of `docs` (doc_id, text): (doc_id, n, form, prefix_chars, middle_chars, output).

    n is the text's number of characters.  Both cuts and the form follow from
    `seed` and doc_id.  Form psm puts the middle last, spm also the last part
    first; plain leaves the text as it is: about one in ten, empty texts, and
    those that contain a mark.  Null counts as empty, a null doc_id as no
    number.  Texts of any length are cut whole.  Repeated rows are repeated and
    alike; other columns are ignored.
    """
    kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            rows = [rearranged(text.as_buffer().to_pybytes() if text.is_valid else b"", doc.as_py(), seed)
                    for doc, text in zip(ids, texts)]
            *told, output = (pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values()))
            yield pa.RecordBatch.from_arrays([ids, *told, output.cast(pa.string())], names=["doc_id", *kinds])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made `output` of."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
