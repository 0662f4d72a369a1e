"""Toxicity of texts by a recurrent network over characters and words, trained in numpy.

A window of successive words runs through a gated recurrent network in both
directions; attention weighs the words' states, and a logistic unit scores
their sum.  A text's score is that of its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import map_frames
from starmart.llm.learning import Adam, any_piece, held_out, learning_sample
from starmart.llm.words import NOT_ALPHANUMERIC, word_hashes

#: Words per window, and from one window's start to the next.
WINDOW, STRIDE = 64, 48
#: Inputs for each word, states of each direction, and characters from either end of a word.
INPUTS, STATES, ENDS = 16, 12, 4
#: Labelled documents learnt from at most, and characters of each.
LEARNT_DOCS, LEARNT_CHARS = 3000, 10_000
#: A word is known if so many of them have it.
KNOWN_DOCS = 3
#: Steps of learning, windows in each, and steps after which each text's window is chosen anew.
STEPS, BATCH, CHOSEN_FOR = 160, 96, 40
WORDS_AT_ONCE = 1 << 18
SPLIT = bytes(b if b not in NOT_ALPHANUMERIC else 32 for b in range(256))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WordNetwork:
    """Bidirectional gated recurrent network with attention over character and word inputs."""

    def __init__(self, known: np.ndarray, odds: np.ndarray):
        """known: sorted hashes of the known words; odds: log odds of toxic texts to have each, its first input."""
        random = np.random.default_rng(9)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.known = known
        word = np.zeros((len(known) + 1, INPUTS), np.float32)  # the last is for all other words
        word[:-1, 0] = odds
        self.parts = {"word": word, "char": 0.01 * random.normal(0, 1, (2 * ENDS * 256, INPUTS)).astype(np.float32)}
        for way in ("on", "back"):
            self.parts |= {f"in_{way}": draw(INPUTS, 3 * STATES), f"gate_{way}": draw(STATES, 2 * STATES),
                           f"new_{way}": draw(STATES, STATES), f"bias_{way}": np.zeros(3 * STATES, np.float32)}
        self.parts |= {"look": draw(2 * STATES, 1)[:, 0], "out": draw(2 * STATES, 1)[:, 0], "end": np.full(1, -2, np.float32)}

    def inputs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all texts' words: position among the known ones, characters at either end; and each text's word count."""
        hashes, chars, counts = [], [], []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").translate(SPLIT).lower().split()
            found = word_hashes(text, NOT_ALPHANUMERIC)
            hashes.append(found)
            chars.append(b"".join([x[:ENDS].ljust(ENDS, b"\0") + x[-ENDS:].rjust(ENDS, b"\0") for x in words]))
            counts.append(len(found))
        told = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        at = np.minimum(np.searchsorted(self.known, told), max(0, len(self.known) - 1))
        at = np.where(self.known[at] == told, at, len(self.known)) if len(self.known) else np.zeros(len(told), int)
        return at, np.frombuffer(b"".join(chars), np.uint8).reshape(-1, 2 * ENDS), np.array(counts, int)

    def embed(self, word: np.ndarray, char: np.ndarray) -> np.ndarray:
        return self.parts["word"][word] + self.parts["char"][char + 256 * np.arange(2 * ENDS)].sum(axis=-2)

    def run(self, given: np.ndarray, filled: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States (time, window, state) of one direction for gate inputs (time, window, 3 states)."""
        gate, new = self.parts[f"gate_{way}"], self.parts[f"new_{way}"]
        state, states = np.zeros((given.shape[1], STATES), np.float32), np.empty((*given.shape[:2], STATES), np.float32)
        for t in range(len(given)) if way == "on" else range(len(given) - 1, -1, -1):
            gates = sigmoid(given[t, :, :2 * STATES] + state @ gate)
            keep, reset = gates[:, :STATES], gates[:, STATES:]
            fresh = np.tanh(given[t, :, 2 * STATES:] + (reset * state) @ new)
            if steps is not None:
                steps.append((t, state, keep, reset, fresh))
            state = np.where(filled[t, :, None], keep * state + (1 - keep) * fresh, state)
            states[t] = state
        return states

    def attend(self, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window scores, with the attention and the attended states."""
        look = np.where(filled, states @ self.parts["look"], -1e9)
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        seen = np.einsum("tn,tns->ns", look, states)
        return sigmoid(seen @ self.parts["out"] + self.parts["end"]), look, seen

    def windows(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of the words of all overlapping windows (time, window), which are filled, and each window's text."""
        each = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
        text = np.repeat(np.arange(len(counts)), each)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE
        place = start + np.arange(WINDOW)[:, None]
        filled = place < counts[text]
        return np.where(filled, place + (np.cumsum(counts) - counts)[text], 0), filled, text

    def scores(self, word: np.ndarray, char: np.ndarray, place: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Scores of windows; each distinct word's gate inputs are computed once."""
        _, first, at = np.unique(np.concatenate([char.view(np.uint64), word[:, None].astype(np.uint64)], axis=1)
                                 @ np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64),
                                 return_index=True, return_inverse=True)
        told, out = self.embed(word[first], char[first]), []
        given = {way: told @ self.parts[f"in_{way}"] + self.parts[f"bias_{way}"] for way in ("on", "back")}
        for k in range(0, place.shape[1], 4096):
            rows, some = at[place[:, k:k + 4096]], filled[:, k:k + 4096]
            states = np.concatenate([self.run(given[way][rows], some, way) for way in ("on", "back")], axis=2)
            out.append(self.attend(states, some)[0])
        return np.concatenate(out)

    def gradients(self, word: np.ndarray, char: np.ndarray, filled: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over windows given as words (time, window) and their characters."""
        parts, told = self.parts, self.embed(word, char)
        steps, states = {"on": [], "back": []}, []
        for way, done in steps.items():
            states.append(self.run(told @ parts[f"in_{way}"] + parts[f"bias_{way}"], filled, way, done))
        states = np.concatenate(states, axis=2)
        score, look, seen = self.attend(states, filled)
        error = ((score - wanted) / len(wanted)).astype(np.float32)
        to_seen = error[:, None] * parts["out"]
        to_look = np.einsum("tns,ns->tn", states, to_seen)
        to_look = look * (to_look - (look * to_look).sum(axis=0))
        to_states = look[:, :, None] * to_seen + to_look[:, :, None] * parts["look"]
        out = {"out": seen.T @ error, "end": error.sum(keepdims=True), "look": np.einsum("tns,tn->s", states, to_look)}
        to_told = np.zeros_like(told)
        for n, (way, done) in enumerate(steps.items()):
            gate, new, to_given = parts[f"gate_{way}"], parts[f"new_{way}"], np.zeros((*word.shape, 3 * STATES), np.float32)
            to_gate, to_new, carried = np.zeros_like(gate), np.zeros_like(new), np.zeros((word.shape[1], STATES), np.float32)
            for t, state, keep, reset, fresh in reversed(done):
                to_state, some = carried + to_states[t, :, n * STATES:(n + 1) * STATES], filled[t, :, None]
                moved = np.where(some, to_state, 0)
                to_fresh = moved * (1 - keep) * (1 - fresh ** 2)
                to_held = to_fresh @ new.T
                gates = np.concatenate([moved * (state - fresh) * keep * (1 - keep),
                                        to_held * state * reset * (1 - reset)], axis=1)
                to_gate += state.T @ gates
                to_new += (reset * state).T @ to_fresh
                to_given[t] = np.concatenate([gates, to_fresh], axis=1)
                carried = np.where(some, moved * keep + to_held * reset + gates @ gate.T, to_state)
            out |= {f"gate_{way}": to_gate, f"new_{way}": to_new, f"bias_{way}": to_given.sum(axis=(0, 1)),
                    f"in_{way}": told.reshape(-1, INPUTS).T @ to_given.reshape(-1, 3 * STATES)}
            to_told += to_given @ parts[f"in_{way}"].T
        out |= {"word": np.zeros_like(parts["word"]), "char": np.zeros_like(parts["char"])}
        np.add.at(out["word"], word, to_told)
        out["word"][-1] = 0  # words that are not known stay without a word input
        for k in range(2 * ENDS):
            np.add.at(out["char"], char[..., k].astype(int) + 256 * k, to_told)
        return out

    def learn(self, texts: list[str], toxic: np.ndarray) -> None:
        """Train on each text's window that looks most toxic: first by its words' odds, then by the network."""
        word, char, counts = self.inputs(texts)
        place, filled, text = self.windows(counts)
        random, adam = np.random.default_rng(13), Adam(self.parts, 0.01)
        score = np.where(filled, np.maximum(self.parts["word"][word[place], 0], 0), 0).sum(axis=0)
        for n in range(0, STEPS, CHOSEN_FOR):
            if n:
                score = self.scores(word, char, place, filled)
            order = np.lexsort((score, text))
            most = order[np.flatnonzero(np.diff(text[order], append=-1))]
            # Any other window of a text that isn't toxic is an example as well.
            others = random.choice(len(text), len(most) // 4)
            most = np.concatenate([most, others[toxic[text[others]] == 0]])
            for _ in range(CHOSEN_FOR):
                some = random.choice(most, min(BATCH, len(most)), replace=False)
                at = place[:, some]
                adam.step(self.gradients(word[at], char[at], filled[:, some], toxic[text[some]]))

    def text_scores(self, texts: list[str | None]) -> np.ndarray:
        """Score of each whole text: the highest of all its windows; a text without words scores 0."""
        out, start = np.zeros(len(texts)), 0
        size = np.cumsum([len(x or "") for x in texts]) // (8 * WORDS_AT_ONCE)
        for end in [*np.flatnonzero(np.diff(size)) + 1, len(texts)]:
            word, char, counts = self.inputs(texts[start:end])
            place, filled, text = self.windows(counts)
            for k in range(0, len(text), WORDS_AT_ONCE // WINDOW):
                some = slice(k, k + WORDS_AT_ONCE // WINDOW)
                low, high = place[0, some][0], place[:, some].max() + 1
                np.maximum.at(out, start + text[some], self.scores(
                    word[low:high], char[low:high], np.maximum(place[:, some] - low, 0), filled[:, some]))
            start = end
        return out


def train_toxicity(docs: DataFrame, labels: DataFrame, learnt: int = LEARNT_DOCS) -> WordNetwork:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) covers, without held-out documents.

    At most `learnt` labels are chosen first, and only their texts fetched.
    Rows with a null in any of these are left out, as are empty texts.  Of a
    text over LEARNT_CHARS that isn't toxic, a piece from anywhere is used; a
    toxic one is left out, as nothing tells which part is toxic.
    """
    chosen = learning_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"), learnt)
    chosen = docs.sparkSession.createDataFrame(chosen.astype("int64"), "doc_id long, toxic int")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        (F.col("text") != "") & ((F.col("toxic") == 0) | (F.length("text") <= LEARNT_CHARS)))
    sample = learning_sample(rows.withColumn("text", any_piece("text", LEARNT_CHARS)), learnt)
    toxic = sample.toxic.to_numpy(np.float32)
    words = [np.unique(word_hashes(text, NOT_ALPHANUMERIC)) for text in sample.text]
    told, at = np.unique(np.concatenate(words) if words else np.zeros(0, np.uint64), return_inverse=True)
    owner = np.repeat(toxic, [len(x) for x in words])
    bad, good = np.bincount(at, owner, len(told)), np.bincount(at, 1 - owner, len(told))
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    some = bad + good >= KNOWN_DOCS
    network = WordNetwork(told[some], odds[some])
    if len(told):
        network.learn(sample.text.tolist(), toxic)
    return network


def score_toxicity(docs: DataFrame, network: WordNetwork, threshold: float = 0.3) -> DataFrame:
    """Score whole texts of `docs` (doc_id, text): (doc_id, held_out, score, predicted) each.

    score is from 0 to 1, predicted 1 from `threshold` on.  Null texts and
    texts without words score 0.  Repeated rows are repeated; other columns
    are ignored.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "score": network.text_scores(batch.text.tolist())})

    scored = map_frames(docs.select("doc_id", "text"), score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
