"""Toxicity scores by a bidirectional gated recurrent network with attention, over all windows of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.frames import with_arrow_columns
from clickflow.llm.samples import labelled_sample, logistic, sigmoid
from clickflow.llm.text import LOWER, SPACED, mix, run_hashes, slices, utf8, word_bounds
from clickflow.sources.tables import read_table

#: Words of a window, and words from the start of one to the start of the next.
WINDOW, STEP = 48, 32

#: Bytes of the character sequences, the word's edges included.
CHARACTERS = (5, 7)

#: Words and character sequences are kept in tables of 2 to this power entries.
BITS = 19

HIDDEN = 8
BATCH, TRAIN_STEPS, RATE = 256, 700, 0.01

#: Training documents of each class at most.
PER_CLASS = 5000

PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]|"))


def _keys(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For words and for each length of character sequence: table entries, and where each word's entries start. Then the words of each row."""
    lower = np.where(PUNCTUATION[data], np.uint8(32), LOWER[data])
    starts, ends, counts = word_bounds(lower, offsets, SPACED)
    shift = np.uint64(64 - BITS)
    keys = [((run_hashes(lower, starts, SPACED) >> shift).astype(np.int64), np.arange(len(starts)))]
    padded = np.concatenate([[32], lower, np.full(8, 32)]).astype(np.uint64)
    for n in CHARACTERS:
        value = np.zeros(len(lower), dtype=np.uint64)
        for k in range(n):
            value = value << np.uint64(8) | padded[k : k + len(lower)]
        size = np.maximum(ends - starts + 3 - n, 1)
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(first - starts, size)
        keys.append(((mix(value[at] + np.uint64(n)) >> shift).astype(np.int64), first))
    return keys, counts


def _log_odds(present: list[list[np.ndarray]], toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Per table and entry, how much likelier a toxic document holds it, shrunk towards 0 for rare entries."""
    table = np.zeros((len(CHARACTERS) + 1, 1 << BITS), dtype=np.float32)
    for k in range(len(table)):
        seen = np.zeros((2, 1 << BITS))
        for entries, is_toxic, w in zip(present, toxic, weight, strict=True):
            seen[int(is_toxic), entries[k]] += w
        total = np.array([weight[toxic == c].sum() for c in (0, 1)])
        base = seen.sum(axis=0) / max(total.sum(), 1e-9)
        prior = 2.0
        rate = (seen + prior * base) / (total[:, None] + prior)
        table[k] = np.log((rate[1] + 1e-5) / (rate[0] + 1e-5)) * (seen.sum(axis=0) >= 2)
    return table


def _inputs(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's inputs for each word: the evidence of the word and of its strongest character sequences."""
    keys, counts = _keys(data, offsets)
    rows = [table[0][keys[0][0]]]
    for values, (entries, first) in zip(table[1:], keys[1:], strict=True):
        rows.append(np.maximum.reduceat(values[entries], first) if len(first) else np.zeros(0, dtype=np.float32))
    return np.stack(rows).astype(np.float32), counts


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every window of the rows, and the number of windows in each row."""
    n = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STEP), 0)
    row = np.repeat(np.arange(len(counts)), n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = (np.cumsum(counts) - counts)[row] + nth * STEP
    return start, np.minimum(WINDOW, np.cumsum(counts)[row] - start), n


def _gather(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by step, feature and window, with a constant 1 as the last feature; and which steps hold a word."""
    at = start + np.arange(WINDOW)[:, None]
    held = (np.arange(WINDOW)[:, None] < length).astype(np.float32)
    x = np.ones((WINDOW, len(inputs) + 1, len(start)), dtype=np.float32)
    x[:, :-1] = inputs[:, np.minimum(at, inputs.shape[1] - 1)].transpose(1, 0, 2)
    x[:, :-1] *= held[:, None]
    return x, held


class Network:
    """Two gated recurrent layers that read a window forwards and backwards; attention pools their states to one logit.

    w, u: by direction, weights of the inputs and of the last state for the update gate, the reset gate and the
    candidate. attend, out: weights of the pooled states for attention and for the logit; the last is the bias.
    """

    NAMES = ("w", "u", "attend", "out")

    def __init__(self, features: int, seed: int = 7) -> None:
        draw = np.random.default_rng(seed).normal
        self.w = draw(0, 0.4, (2, 3 * HIDDEN, features + 1)).astype(np.float32)
        self.u = draw(0, 0.3, (2, 3 * HIDDEN, HIDDEN)).astype(np.float32)
        self.attend = draw(0, 0.1, 2 * HIDDEN).astype(np.float32)
        self.out = np.append(draw(0, 0.3, 2 * HIDDEN), 0).astype(np.float32)

    def _read(self, x: np.ndarray, held: np.ndarray, way: int, trace: list | None) -> np.ndarray:
        states = np.zeros((WINDOW, HIDDEN, x.shape[2]), dtype=np.float32)
        h = np.zeros((HIDDEN, x.shape[2]), dtype=np.float32)
        for t in range(WINDOW)[:: 1 - 2 * way]:
            a, b = self.w[way] @ x[t], self.u[way] @ h
            gates = sigmoid(a[: 2 * HIDDEN] + b[: 2 * HIDDEN])
            z, r = gates[:HIDDEN] * held[t], gates[HIDDEN:]
            c = np.tanh(a[2 * HIDDEN :] + r * b[2 * HIDDEN :])
            if trace is not None:
                trace.append((t, h, gates[:HIDDEN], r, c, b[2 * HIDDEN :]))
            h = h + z * (c - h)
            states[t] = h
        return states

    def logits(self, x: np.ndarray, held: np.ndarray, trace: list | None = None) -> np.ndarray:
        traces = ([], []) if trace is not None else (None, None)
        states = np.concatenate([self._read(x, held, way, traces[way]) for way in (0, 1)], axis=1)
        score = np.einsum("k,tkn->tn", self.attend, states) - 1e9 * (1 - held)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tkn->kn", share, states)
        if trace is not None:
            trace.extend([traces, states, share, pooled])
        return self.out[:-1] @ pooled + self.out[-1]

    def gradients(self, x: np.ndarray, held: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted mean log loss."""
        trace: list = []
        error = (sigmoid(self.logits(x, held, trace)) - y) * weight / weight.sum()
        traces, states, share, pooled = trace
        grad = {name: np.zeros_like(getattr(self, name)) for name in self.NAMES}
        grad["out"][:-1], grad["out"][-1] = pooled @ error, error.sum()
        d_pooled = self.out[:-1, None] * error
        d_share = np.einsum("kn,tkn->tn", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        grad["attend"] += np.einsum("tn,tkn->k", d_score, states)
        d_states = share[:, None] * d_pooled + d_score[:, None] * self.attend[:, None]
        for way in (0, 1):
            d_h = np.zeros_like(states[0, :HIDDEN])
            for t, before, z, r, c, from_state in reversed(traces[way]):
                d_h = d_h + d_states[t, way * HIDDEN : (way + 1) * HIDDEN]
                kept = z * held[t]
                d_c = d_h * kept * (1 - c * c)
                d_z = d_h * (c - before) * held[t] * z * (1 - z)
                d_r = d_c * from_state * r * (1 - r)
                d_a = np.concatenate([d_z, d_r, d_c])
                d_b = np.concatenate([d_z, d_r, d_c * r])
                grad["w"][way] += d_a @ x[t].T
                grad["u"][way] += d_b @ before.T
                d_h = d_h * (1 - kept) + self.u[way].T @ d_b
        return grad

    def train(self, x: np.ndarray, start: np.ndarray, length: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Adam over batches in which half of the windows come from each class."""
        draw = np.random.default_rng(11)
        classes = [np.flatnonzero(y == c) for c in (0, 1)]
        moments = {name: (np.zeros_like(getattr(self, name)), np.zeros_like(getattr(self, name))) for name in self.NAMES}
        for step in range(1, TRAIN_STEPS + 1):
            batch = np.concatenate([draw.choice(own, BATCH // 2) for own in classes])
            grad = self.gradients(*_gather(x, start[batch], length[batch]), y[batch], weight[batch])
            rate = RATE * min(1.0, 2 * (1 - step / (TRAIN_STEPS + 1)))
            for name, (m, v) in moments.items():
                m += 0.1 * (grad[name] - m)
                v += 0.01 * (grad[name] ** 2 - v)
                getattr(self, name)[...] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


@dataclass
class ToxicityModel:
    """Evidence tables, the network over windows, and the regression that joins the windows of a document."""

    table: np.ndarray
    network: Network
    joined: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        data, offsets = utf8(texts)
        parts = [np.zeros(0)]
        for a, b in slices(offsets):
            inputs, counts = _inputs(self.table, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            parts.append(sigmoid(np.column_stack([_summary(self.network, inputs, counts), np.ones(b - a)]) @ self.joined))
        return np.concatenate(parts)


def _summary(network: Network, inputs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Of the logits of each row's windows: their largest, their mean, and their sum on a scale that levels off."""
    start, length, n = _windows(counts)
    logits = np.concatenate([np.zeros(0)] + [network.logits(*_gather(inputs, start[k : k + 2048], length[k : k + 2048])) for k in range(0, len(start), 2048)])
    out, full = np.zeros((len(counts), 3)), n > 0
    if full.any():
        first = (np.cumsum(n) - n)[full]
        total = np.add.reduceat(logits, first)
        out[full] = np.column_stack([np.maximum.reduceat(logits, first), total / n[full], np.arcsinh(total)])
    return out


def train_toxicity(sample: pd.DataFrame) -> ToxicityModel | None:
    """Fit the model to documents with text, label and weight; None if they are not of both classes.

    The network learns from evidence tables of the other half of the documents, so that it sees how the
    evidence looks in documents that the tables don't know.
    """
    y, weight = sample["label"].to_numpy(float), sample["weight"].to_numpy(float)
    if len(set(y)) < 2:
        return None
    data, offsets = utf8(pa.array(sample["text"], pa.string()))
    present: list[list[np.ndarray]] = []
    for k in range(len(y)):
        keys, _ = _keys(data[offsets[k] : offsets[k + 1]], np.array([0, offsets[k + 1] - offsets[k]]))
        present.append([np.unique(entries).astype(np.int32) for entries, _ in keys])
    half = np.zeros(len(y), dtype=int)
    for c in (0, 1):
        half[y == c] = np.arange((y == c).sum()) % 2
    order = np.argsort(half, kind="stable")
    inputs, counts = [], []
    for h in (0, 1):
        other = half != h
        table = _log_odds([p for p, o in zip(present, other, strict=True) if o], y[other], weight[other])
        for k in order[half[order] == h]:
            x, n = _inputs(table, data[offsets[k] : offsets[k + 1]], np.array([0, offsets[k + 1] - offsets[k]]))
            inputs.append(x)
            counts.append(n)
    x, n_words = np.concatenate(inputs, axis=1), np.concatenate(counts)
    start, length, n = _windows(n_words)
    of = np.repeat(order, n)
    network = Network(len(CHARACTERS) + 1)
    if len(set(y[of])) == 2:
        network.train(x, start, length, y[of], np.ones(len(of)))
    joined = logistic(_summary(network, x, n_words), y[order], weight[order])
    return ToxicityModel(_log_odds(present, y, weight), network, joined)


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Adds score, the probability that a document is toxic; drops the text.

    Every window of the text is scored, however long it is. A text without words gets the score of no evidence,
    and without a model every score is 0.
    """
    if model is None:
        return documents.drop("text").withColumn("score", F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(documents, lambda batch: [pa.array(shared.value.scores(batch["text"]))], "score double", drop=("text",))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never sees the labels of the held-out quarter."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(labelled_sample(documents, labels, "toxic", PER_CLASS, ~held_out))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
