"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, labels every byte
with a probability for each language, and a text's probabilities are the means
over all its bytes.  It is small enough to be trained on the driver, by
backpropagation through time over a fixed number of sampled excerpts; scoring
reads whole texts, cut into windows that run through the network side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import drawn, id_remainder, read_documents

#: Excerpts to train on, each from another document, and their characters.
EXCERPTS, EXCERPT_CHARS = 6000, 96
HIDDEN = 8
#: Bytes that the network reads in one go, and windows that it reads side by side.
WINDOW, LANES = 128, 4096
STEPS, BATCH, RATE = 400, 192, 0.02
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One gated recurrent layer; gates are stacked as update, reset, candidate."""

    byte: np.ndarray
    recur: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> Direction:
        byte = rng.normal(0, 0.3, (3 * HIDDEN, 256))
        return cls(byte.astype(np.float32), rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32), np.zeros((3 * HIDDEN, 1), np.float32))

    def run(self, text: np.ndarray, inside: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each row of ``text`` (time by lane); outside a text the state is zero."""
        h = np.zeros((HIDDEN, text.shape[1]), np.float32)
        out = np.empty((len(text), *h.shape), np.float32)
        for t, now in enumerate(text):
            x, u = self.byte.take(now, axis=1), self.recur @ h + self.bias
            gates = _sigmoid(x[: 2 * HIDDEN] + u[: 2 * HIDDEN])
            z, r = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(x[2 * HIDDEN :] + r * u[2 * HIDDEN :])
            if trace is not None:
                trace.append((h, z, r, new, u[2 * HIDDEN :]))
            h = (new + z * (h - new)) * inside[t]
            out[t] = h
        return out

    def backward(self, text: np.ndarray, inside: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the parameters, given those of the states."""
        byte, recur, bias = np.zeros_like(self.byte), np.zeros_like(self.recur), np.zeros_like(self.bias)
        carried = np.zeros_like(wanted[0])
        for t in range(len(text) - 1, -1, -1):
            h, z, r, new, u = trace[t]
            g = (wanted[t] + carried) * inside[t]
            g_new = g * (1 - z) * (1 - new * new)
            g_reset = g_new * u * r * (1 - r)
            g_update = g * (h - new) * z * (1 - z)
            g_recur = np.concatenate([g_update, g_reset, g_new * r])
            np.add.at(byte.T, text[t], np.concatenate([g_update, g_reset, g_new]).T)
            recur += g_recur @ h.T
            bias += g_recur.sum(1, keepdims=True)
            carried = g * z + self.recur.T @ g_recur
        return [byte, recur, bias]


@dataclass
class Network:
    languages: list[str]
    ahead: Direction
    back: Direction
    out: np.ndarray
    offset: np.ndarray
    _moments: list = field(default_factory=list)

    @classmethod
    def new(cls, languages: list[str], seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        out = rng.normal(0, 0.1, (len(languages), 2 * HIDDEN)).astype(np.float32)
        return cls(languages, Direction.new(rng), Direction.new(rng), out, np.zeros((len(languages), 1), np.float32))

    def label(self, text: np.ndarray, inside: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each byte's language probabilities (time, language, lane) and the states they come from."""
        ahead = self.ahead.run(text, inside, traces and traces[0])
        back = self.back.run(text[::-1], inside[::-1], traces and traces[1])[::-1]
        states = np.concatenate([ahead, back], axis=1)
        odds = np.exp(self.out @ states + self.offset)
        return odds / odds.sum(1, keepdims=True), states

    def train(self, text: np.ndarray, inside: np.ndarray, truth: np.ndarray, step: int) -> None:
        """One step of gradient descent with running moments (Adam)."""
        traces: tuple[list, list] = ([], [])
        found, states = self.label(text, inside, traces)
        found[:, truth, np.arange(len(truth))] -= 1
        found *= (inside / inside.sum())[:, None, :]
        wanted = self.out.T @ found
        gradients = [np.einsum("tkl,tsl->ks", found, states), found.sum((0, 2))[:, None]]
        gradients += self.ahead.backward(text, inside, traces[0], wanted[:, :HIDDEN])
        gradients += self.back.backward(text[::-1], inside[::-1], traces[1], wanted[::-1, HIDDEN:])
        parameters = [self.out, self.offset, *(p for d in (self.ahead, self.back) for p in (d.byte, d.recur, d.bias))]
        self._moments = self._moments or [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        rate = RATE * (1 - step / STEPS)
        for p, g, (mean, square) in zip(parameters, gradients, self._moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p -= rate * (mean / (1 - 0.9 ** (step + 1))) / (np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-8)


def _windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of ``size`` bytes: the rows, the bytes used in each, and the text each belongs to."""
    rows = np.array([-(-len(t) // size) for t in texts], np.int64)
    out, used = np.zeros(int(rows.sum()) * size, np.uint8), np.full(int(rows.sum()), size)
    for text, end, n in zip(texts, np.cumsum(rows).tolist(), rows.tolist(), strict=True):
        if n:
            out[(end - n) * size : (end - n) * size + len(text)] = np.frombuffer(text, np.uint8)
            used[end - 1] = len(text) - (n - 1) * size
    return out.reshape(-1, size), used, np.repeat(np.arange(len(texts)), rows)


def fit(texts: list[str], languages: list[str]) -> Network:
    """Train on excerpts with known languages."""
    known = sorted(set(languages))
    network = Network.new(known)
    network.languages = known
    if len(known) > 1:
        rows, used, owner = _windows([t.encode("utf-8", "replace") for t in texts], EXCERPT_CHARS)
        truth = np.array([known.index(x) for x in languages])[owner]
        rng = np.random.default_rng(11)
        for step in range(STEPS):
            some = rng.integers(0, len(rows), BATCH)
            inside = (np.arange(EXCERPT_CHARS)[:, None] < used[some]).astype(np.float32)
            network.train(rows[some].T, inside, truth[some], step)
    network._moments = []
    return network


def probabilities(network: Network, texts: list[bytes]) -> np.ndarray:
    """Language probabilities of whole texts: the mean over all their bytes."""
    rows, used, owner = _windows(texts, WINDOW)
    sums = np.zeros((len(texts), len(network.languages)))
    for i in range(0, len(rows), LANES):
        inside = (np.arange(WINDOW)[:, None] < used[i : i + LANES]).astype(np.float32)
        found, _ = network.label(np.ascontiguousarray(rows[i : i + LANES].T), inside)
        np.add.at(sums, owner[i : i + LANES], np.einsum("tkl,tl->lk", found, inside))
    return sums / np.maximum(1, np.array([len(t) for t in texts]))[:, None]


def sample_excerpts(docs: DataFrame, id_column: str, text: str, language: str, count: int = EXCERPTS) -> tuple[list[str], list[str]]:
    """``count`` excerpts at random places of as many documents with a known language."""
    draw = F.xxhash64(F.col(id_column), F.lit(1))
    start = F.pmod(draw, F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))) + 1
    excerpts = (
        docs.where(F.col(language).isNotNull() & (F.length(text) > 0))
        .select(F.col(text).substr(start.cast("int"), F.lit(EXCERPT_CHARS)).alias("t"), F.col(language).alias("l"), draw.alias("d"))
    )
    found = drawn(excerpts, "d", count).collect()
    return [r["t"] for r in found], [r["l"] for r in found]


def identify(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Learn from the rows where ``held_out`` is false and predict the language of every row from its text.

    Returns one row per input row: ``id_column``, ``held_out``, ``lang_pred`` and
    ``score``, its probability.  Texts that are NULL or have no letter are ``und``
    with score 0, and so is every text when no language is known.
    """
    network = fit(*sample_excerpts(docs.where(~held_out), id_column, text, language))
    kind = docs.schema[id_column].dataType
    rows = docs.select(F.col(id_column).alias("_id"), held_out.alias("held_out"), F.col(text).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t and network.languages and _LETTER.search(t) else "" for t in batch["_text"].to_pylist()]
            found = probabilities(network, [t.encode("utf-8", "replace") for t in texts])
            best = found.argmax(1).tolist() if network.languages else [0] * len(texts)
            names = [network.languages[k] if t else UNDETERMINED for t, k in zip(texts, best, strict=True)]
            scores = [float(found[i, k]) if t else 0.0 for i, (t, k) in enumerate(zip(texts, best, strict=True))]
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], batch["held_out"], pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1), pa.float64())],
                [id_column, "held_out", "lang_pred", "score"],
            )

    return rows.mapInArrow(predict, f"`{id_column}` {kind.simpleString()}, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text; a quarter is held out from training."""
    return identify(read_documents(spark, data_dir, "doc_id", "text", "lang"), id_remainder("doc_id", 4) == 2)
