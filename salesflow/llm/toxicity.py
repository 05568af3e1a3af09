"""Toxicity scores from a small recurrent network over overlapping windows.

A word enters as two embeddings: one of the word itself and the mean of those of
its character trigrams, so that unseen spellings share what their parts teach.
A bidirectional gated recurrent layer reads windows of words, attention pools
its states, and a logistic unit scores the window.  Windows overlap and
cover the whole text; its score is that of the worst one, calibrated.

Labels belong to texts, not windows.  Training therefore treats a text as toxic
if any of its windows is (noisy-or), which moves the blame to the right windows
by itself.  The network is trained in numpy on a bounded sample.

Null texts count as empty and get a score like any other.  Without labelled
texts of both classes every score is the share of toxic labels.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame

from salesflow.llm.common import (Calibration, LabelledSample, WordCache, labelled_sample,
                                  with_scores)

WORD = re.compile(r"[^\W\d_]+")
WORDS, TRIGRAMS = 1 << 15, 1 << 13   # embedding rows; trigram 0 stays zero
DIM, HIDDEN = 8, 8
WINDOW, STRIDE, WINDOWS_AT_ONCE = 24, 16, 2048
EPOCHS, TEXTS_AT_ONCE, WINDOWS_PER_TEXT = 6, 64, 40
RATE = 0.01


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def sum_rows(at: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """A table of ``rows`` rows where each row sums the values sent to it."""
    out = np.zeros((rows, values.shape[1]), dtype=np.float32)
    order = at.argsort(kind="stable")
    at = at[order]
    first = np.flatnonzero(np.diff(at, prepend=-1))
    if len(first):
        out[at[first]] = np.add.reduceat(values[order], first)
    return out


def word_parts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its embedding row, and the rows of its trigrams (those of
    all words in one array, with the start of each word's part)."""
    data = [w.encode("utf-8", "surrogatepass") for w in words]
    rows = np.array([zlib.crc32(w) % WORDS for w in data], dtype=np.int64)
    text = np.frombuffer(b"\n" + b"\n".join(data) + b"\n\n", dtype=np.uint8).astype(np.int64)
    grams = (text[:-2] * 961 + text[1:-1] * 31 * 257 + text[2:] * 7) % (TRIGRAMS - 1) + 1
    grams[text[1:-1] == ord("\n")] = 0
    size = np.array([len(w) + 1 for w in data], dtype=np.int64)
    return rows, grams[:size.sum()], size.cumsum() - size


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts that lie one after the other: (text of each window,
    positions of its words with -1 for none).  A text's last window ends with
    it; an empty text has one empty window."""
    lengths = np.asarray(lengths, dtype=np.int64)
    count = np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(count.cumsum() - count, count)
    start = np.minimum(nth * STRIDE, np.maximum(0, lengths[text] - WINDOW))
    place = start[:, None] + np.arange(WINDOW)
    base = (lengths.cumsum() - lengths)[text][:, None]
    return text, np.where(place < lengths[text][:, None], base + place, -1)


def parts_of(words: list[str]) -> list[list[str]]:
    """Parts of a long text that together have exactly its windows."""
    step, last = WINDOWS_AT_ONCE * STRIDE, max(0, len(words) - WINDOW)
    count = max(0, -(-last // STRIDE)) + 1
    return [words[min(at, last):at + step - STRIDE + WINDOW]
            for at in range(0, count * STRIDE, step)]


class Network:
    """The weights and their passes.  Arrays have a column for each window, which
    keeps every step of the recurrence on contiguous memory."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.p = {
            "words": draw(0, 0.1, (WORDS, DIM)), "grams": draw(0, 0.1, (TRIGRAMS, DIM)),
            "in": draw(0, 0.3, (2 * DIM, 6 * HIDDEN)), "in_bias": np.zeros(6 * HIDDEN),
            "back": draw(0, 0.3, (2, HIDDEN, 3 * HIDDEN)),
            "attend": draw(0, 0.3, 2 * HIDDEN), "out": draw(0, 0.3, 2 * HIDDEN),
            "bias": np.array([-3.0])}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.p["grams"][0] = 0

    def embed(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        rows, grams, start = word_parts(words)
        size = np.diff(np.append(start, len(grams)))
        parts = np.add.reduceat(self.p["grams"][grams], start) / (size - 1)[:, None]
        return np.hstack([self.p["words"][rows], parts]).astype(np.float32), (rows, grams, size)

    def gates(self, embedded: np.ndarray) -> np.ndarray:
        """Gate inputs of words, one column for each."""
        return (embedded @ self.p["in"] + self.p["in_bias"]).T

    def forward(self, table: np.ndarray, place: np.ndarray, keep: bool = False) -> tuple:
        """Logits of windows whose words are columns of ``table`` (-1: no word)."""
        n = len(place)
        states = np.empty((WINDOW, 2 * HIDDEN, n), dtype=np.float32)
        steps, columns = [], np.ascontiguousarray(place.T) % table.shape[1]
        for side in (0, 1):
            own, back = table[side * 3 * HIDDEN:][:3 * HIDDEN], self.p["back"][side].T
            h = np.zeros((HIDDEN, n), dtype=np.float32)
            for t in range(WINDOW) if side == 0 else reversed(range(WINDOW)):
                x, u = own.take(columns[t], axis=1, mode="clip"), back @ h
                zr = sigmoid(x[:2 * HIDDEN] + u[:2 * HIDDEN])
                z, r = zr[:HIDDEN], zr[HIDDEN:]
                c = np.tanh(x[2 * HIDDEN:] + r * u[2 * HIDDEN:])
                if keep:
                    steps.append((side, t, h, z, r, c, u[2 * HIDDEN:]))
                h = states[t, side * HIDDEN:(side + 1) * HIDDEN] = c + z * (h - c)
        weight = np.where(place.T < 0, np.float32(-30), self.p["attend"] @ states)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,thn->hn", weight, states)
        return self.p["out"] @ pooled + self.p["bias"][0], (states, steps, weight, pooled)

    def backward(self, kept: tuple, place: np.ndarray, slope: np.ndarray,
                 rows: int) -> tuple[dict, np.ndarray]:
        """Gradients of the recurrent part, and of the words' gate inputs."""
        states, steps, weight, pooled = kept
        to_pooled = self.p["out"][:, None] * slope
        to_weight = np.einsum("thn,hn->tn", states, to_pooled)
        to_weight = weight * (to_weight - (weight * to_weight).sum(axis=0))
        to_weight[place.T < 0] = 0
        to_states = (weight[:, None] * to_pooled
                     + to_weight[:, None] * self.p["attend"][:, None])
        grads = {"out": pooled @ slope, "bias": np.array([slope.sum()]),
                 "attend": np.einsum("tn,thn->h", to_weight, states),
                 "back": np.zeros_like(self.p["back"])}
        inputs = np.empty((WINDOW, 6 * HIDDEN, len(place)), dtype=np.float32)
        carried, last = 0, None
        for side, t, h, z, r, c, u in reversed(steps):
            d = to_states[t, side * HIDDEN:(side + 1) * HIDDEN] + (carried if side == last else 0)
            to_c = d * (1 - z) * (1 - c * c)
            to_z, to_r = d * (h - c) * z * (1 - z), to_c * u * r * (1 - r)
            to_u = np.concatenate([to_z, to_r, to_c * r])
            grads["back"][side] += h @ to_u.T
            carried, last = d * z + self.p["back"][side] @ to_u, side
            inputs[t, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN] = np.concatenate([to_z, to_r, to_c])
        return grads, sum_rows(place.T.ravel() % rows,
                               inputs.transpose(0, 2, 1).reshape(-1, 6 * HIDDEN), rows)

    def learn(self, words: list[str], place: np.ndarray, text: np.ndarray,
              labels: np.ndarray) -> dict:
        """Gradients for some texts: their distinct words, the windows as rows
        of those words, the text of each window and the texts' labels."""
        embedded, (rows, grams, size) = self.embed(words)
        table = np.hstack([self.gates(embedded), np.zeros((6 * HIDDEN, 1), np.float32)])
        logits, _ = self.forward(table, place)
        # Noisy-or: a text is clean only if all of its windows are.
        doubt = np.zeros(len(labels))
        np.add.at(doubt, text, np.logaddexp(0, logits))
        blame = np.where(labels == 1, -1 / np.expm1(np.clip(doubt, 1e-3, 30)), 1.0)
        slope = (sigmoid(logits) * blame[text] / len(labels)).astype(np.float32)
        # Windows that are settled would only add vanishing gradients.
        open_ = np.abs(slope) > 1e-4 * np.abs(slope).max()
        place, slope = place[open_], slope[open_]
        grads, to_table = self.backward(self.forward(table, place, keep=True)[1], place, slope,
                                        len(words) + 1)
        to_table = to_table[:-1]
        to_words = to_table @ self.p["in"].T
        parts = np.repeat(to_words[:, DIM:] / (size - 1)[:, None], size, axis=0)
        grads |= {"in": embedded.T @ to_table, "in_bias": to_table.sum(axis=0),
                  "words": sum_rows(rows, to_words[:, :DIM], WORDS),
                  "grams": sum_rows(grams, parts, TRIGRAMS)}
        grads["grams"][0] = 0
        return grads


class ToxicityModel:
    """The trained network and the calibration of a text's worst window."""

    def __init__(self, sample: LabelledSample, seed: int = 0):
        self.share, self.calibration, self.network = sample.share, None, Network(seed)
        if len(set(sample.labels)) == 2:
            self._train(sample, np.random.default_rng(seed))
            self.calibration = Calibration(self.worst(sample.texts)[:, None], sample.labels,
                                           sample.share)

    def _train(self, sample: LabelledSample, chance: np.random.Generator) -> None:
        vocabulary: dict[str, int] = {}
        texts = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in
                           WORD.findall(t.lower())], dtype=np.int64) for t in sample.texts]
        words = np.array(list(vocabulary) or [""], dtype=object)
        p, first, second = self.network.p, {}, {}
        by_class = [np.flatnonzero(sample.labels == c) for c in (0, 1)]
        steps = EPOCHS * -(-len(texts) // TEXTS_AT_ONCE)
        for step in range(1, steps + 1):
            chosen = np.concatenate([chance.choice(c, TEXTS_AT_ONCE // 2) for c in by_class])
            text, place = windows([len(texts[i]) for i in chosen])
            order = chance.permutation(len(text))
            order = order[np.argsort(text[order], kind="stable")]
            nth = np.arange(len(text)) - np.searchsorted(text, text)
            order = order[nth < WINDOWS_PER_TEXT]
            flat = np.concatenate([*(texts[i] for i in chosen), [-1]])
            used, place = np.unique(flat[place[order]], return_inverse=True)
            place = place.reshape(-1, WINDOW)
            if used[0] < 0:
                used, place = used[1:], place - 1
            if not len(used):
                continue
            grads = self.network.learn(words[used].tolist(), place, text[order],
                                       sample.labels[chosen])
            rate = RATE * min(1, 2 * (1 - (step - 1) / steps))
            for k, g in grads.items():  # Adam; tiny values would become slow subnormal numbers
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                first[k][np.abs(first[k]) < 1e-12] = 0
                second[k] = 0.99 * second.get(k, 0) + 0.01 * np.maximum(np.abs(g), 1e-12) ** 2
                move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
                p[k] -= (rate * move).astype(np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_cache"}

    def _words(self) -> WordCache:
        """Rows of gate inputs for words, in a table that the cache refills."""
        if "_cache" not in self.__dict__:
            def encode(words: list[str]) -> range:
                at = len(cache.seen)
                for i in range(0, len(words), 4096):
                    part = words[i:i + 4096]
                    self._table[:, at + i:at + i + len(part)] = self.network.gates(
                        self.network.embed(part)[0])
                return range(at, at + len(words))

            cache = self._cache = WordCache(encode, 200_000)
            self._table = np.zeros((6 * HIDDEN, cache.limit + 1), dtype=np.float32)
        return self._cache

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest logit among all windows of each text."""
        parts = [parts_of(WORD.findall(t.lower())) for t in texts]
        highest = self._highest([part for found in parts for part in found])
        count = np.array([len(found) for found in parts], dtype=np.int64)
        return np.maximum.reduceat(highest, count.cumsum() - count) if len(texts) else highest

    def _highest(self, found: list[list[str]]) -> np.ndarray:
        """The highest logit among the windows of each list of words."""
        cache, out, at = self._words(), np.zeros(len(found)), 0
        while at < len(found):
            end, held = at + 1, len(found[at])
            while end < len(found) and held + len(found[end]) <= 50_000:
                held, end = held + len(found[end]), end + 1
            known = cache.learn(w for words in found[at:end] for w in words)
            flat = np.array([known[w] for words in found[at:end] for w in words] + [-1])
            text, place = windows([len(words) for words in found[at:end]])
            logits = np.concatenate([self.network.forward(self._table, flat[place[i:i + 4096]])[0]
                                     for i in range(0, len(place), 4096)])
            out[at:end] = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(end - at)))
            at = end
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        if self.calibration is None:
            return np.full(len(texts), self.share)
        return self.calibration(self.worst(texts)[:, None])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from at most ``per_class`` texts of either label of ``toxic``."""
    return ToxicityModel(labelled_sample(docs, labels, "toxic", per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with ``held_out``, ``score`` and ``predicted``
    (1 if the score reaches ``threshold``)."""
    return with_scores(docs, model, threshold)
