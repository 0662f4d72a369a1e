"""Language of texts by a convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import map_frames
from starmart.llm.learning import Adam, any_piece, learning_sample

#: Bytes per window; successive windows share the bytes of the widest filter but one, so that no run of bytes is cut.
WINDOW = 256
#: Widths of the filters in bytes, and filters of each width.
WIDTHS, FILTERS = (2, 3, 4), 16
STRIDE = WINDOW - max(WIDTHS) + 1
#: Labelled documents learnt from at most, characters of each, and passes over them.
LEARNT_DOCS, LEARNT_CHARS, PASSES = 6000, 1000, 8
#: Windows put through the network at once.
BATCH = 512
#: What a text without any letter is given.
UNDETERMINED = "und"


class ByteNetwork:
    """Filters over successive bytes, the maximum of each over a window, and a softmax over languages."""

    def __init__(self, languages: list[str]):
        random = np.random.default_rng(3)
        self.languages = languages
        self.parts = {f"filter{w}": random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.parts |= {"weight": random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                       "bias": np.zeros(len(languages), np.float32)}
        for w in WIDTHS:
            self.parts[f"filter{w}"][:, 0] = 0  # bytes of value 0 fill up short windows

    def pooled(self, window: np.ndarray, where: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest value of each filter in each window, at least 0; with `where`, also its place."""
        most, places = [], []
        for w in WIDTHS:
            table, size = self.parts[f"filter{w}"], window.shape[1] - w + 1
            value = table[0].take(window[:, :size], axis=0)
            for k in range(1, w):
                value += table[k].take(window[:, k:k + size], axis=0)
            most.append(value.max(axis=1))
            if where:
                places.append(value.argmax(axis=1))
        return np.maximum(np.concatenate(most, axis=1), 0), places

    def shares(self, pooled: np.ndarray) -> np.ndarray:
        value = pooled @ self.parts["weight"] + self.parts["bias"]
        value = np.exp(value - value.max(axis=1, keepdims=True))
        return value / value.sum(axis=1, keepdims=True)

    def gradients(self, window: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy; only the place of each maximum gets one."""
        pooled, places = self.pooled(window, where=True)
        error = self.shares(pooled)
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        back = (error @ self.parts["weight"].T) * (pooled > 0)
        out = {"weight": pooled.T @ error, "bias": error.sum(axis=0)}
        filters = np.arange(FILTERS)
        for n, (w, place) in enumerate(zip(WIDTHS, places)):
            grad = np.zeros_like(self.parts[f"filter{w}"])
            for k in range(w):
                np.add.at(grad[k], (np.take_along_axis(window, place + k, axis=1), filters),
                          back[:, n * FILTERS:(n + 1) * FILTERS])
            grad[:, 0] = 0
            out[f"filter{w}"] = grad
        return out

    def learn(self, texts: list[str], wanted: np.ndarray) -> None:
        """Train on a piece of random place and length of each text, anew in each pass."""
        random, adam = np.random.default_rng(5), Adam(self.parts, 0.01)
        data = [text.encode("utf-8", "replace") for text in texts]
        for _ in range(PASSES):
            pieces = []
            for x in data:
                start = int(random.integers(0, max(1, len(x) - WINDOW // 4)))
                pieces.append(x[start:start + int(random.integers(16, WINDOW + 1))].ljust(WINDOW, b"\0"))
            window, order = np.frombuffer(b"".join(pieces), np.uint8).reshape(-1, WINDOW), random.permutation(len(data))
            for k in range(0, len(order), 64):
                some = order[k:k + 64]
                adam.step(self.gradients(window[some], wanted[some]))

    def text_shares(self, texts: list[str]) -> np.ndarray:
        """Each text's probability for each language: the mean over all its windows, weighted by their length."""
        total = np.zeros((len(texts), len(self.languages)))
        held, owner, size = [], [], []

        def flush() -> None:
            if held:
                window = np.frombuffer(b"".join(held), np.uint8).reshape(-1, WINDOW)
                np.add.at(total, owner, self.shares(self.pooled(window)[0]) * np.array(size)[:, None])
                held.clear(), owner.clear(), size.clear()

        for row, text in enumerate(texts):
            data = text.encode("utf-8", "replace")
            for start in range(0, max(1, len(data) - WINDOW + STRIDE), STRIDE):
                piece = data[start:start + WINDOW]
                held.append(piece.ljust(WINDOW, b"\0"))
                owner.append(row)
                size.append(len(piece))
                if len(held) == BATCH:
                    flush()
        flush()
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)


def train_languages(labelled: DataFrame, learnt: int = LEARNT_DOCS) -> ByteNetwork:
    """Learn languages from `labelled` (doc_id, text, lang), without held-out documents.

    Rows without doc_id, lang or a letter are left out.  At most `learnt` rows
    are used, of each a piece of LEARNT_CHARS characters from anywhere in the
    text; a language that is not among them is not learnt.
    """
    rows = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select(
        "doc_id", any_piece("text", LEARNT_CHARS).alias("text"), "lang")
    sample = learning_sample(rows, learnt)
    network = ByteNetwork(sorted(set(sample.lang)))
    if len(network.languages):
        network.learn(sample.text.tolist(), np.searchsorted(network.languages, sample.lang.to_numpy(str)))
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add to `docs` the columns lang_pred and score: the likeliest language of the whole text, its probability.

    Null texts and texts without a letter get UNDETERMINED and 0; so do all
    texts if no language was learnt.  All rows and other columns are kept;
    columns of `docs` that have the new names are replaced.
    """
    columns = [x for x in docs.columns if x not in ("lang_pred", "score")]
    docs = docs.select(*columns)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = np.array([bool(network.languages) and x is not None and any(map(str.isalpha, x)) for x in batch.text], bool)
            lang, score = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            if known.any():
                share = network.text_shares(batch.text[known].tolist())
                lang[known], score[known] = np.array(network.languages, object)[share.argmax(axis=1)], share.max(axis=1)
            yield batch.assign(lang_pred=lang, score=np.minimum(score, 1))

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return map_frames(docs, identify, schema)
