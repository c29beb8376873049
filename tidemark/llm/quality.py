"""A quality classifier for documents: a linear-chain conditional random field over their lines.

Every line is labelled good or bad from its own features and those of its
neighbours, together with the labels next to it.  A document's quality is the
probability that its lines are good, weighted by their length.  The field is
fitted to a bounded sample of labelled documents, whose lines all take the
document's label; scoring reads whole texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.llm.common import drawn, id_remainder, read_documents

#: Labelled documents to fit to, and characters of each that are used for fitting.
TRAINING_DOCUMENTS, TRAINING_CHARS = 4000, 8192
STEPS, RATE, DECAY = 300, 0.1, 1e-3
_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_MARKS = string.punctuation.translate({ord(c): None for c in ".,;:'\"-()"}).encode()
_LETTERS = string.ascii_letters.encode()
#: Shares above which a line's feature is set.
_LEVELS = np.array([0.05, 0.15, 0.3, 0.6])
RATIOS = 6
OWN = 1 + RATIOS * (1 + len(_LEVELS))
FEATURES = 3 * OWN


def line_ratios(line: bytes) -> tuple[float, ...]:
    """Capitals, digits, marks and non-letters by length; words said before and words with marks by count."""
    n, words = len(line) or 1, line.split()
    w = len(words) or 1
    marks = n - len(line.translate(None, _MARKS))
    letters = n - len(line.translate(None, _LETTERS)) or 1
    return (
        (n - len(line.translate(None, _UPPER))) / letters,
        (n - len(line.translate(None, _DIGITS))) / n,
        marks / n,
        min(1.0, marks / w),
        1 - len(set(words)) / w,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / w,
    )


@dataclass
class Lines:
    """Lines of many documents: features, lengths in bytes, and the first line of each document."""

    features: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def read_lines(texts: list[str | None]) -> Lines:
    """Features of each line, its own and its neighbours'; an empty text is one empty line."""
    split = [(t or "").encode("utf-8", "replace").split(b"\n") for t in texts]
    counts = np.array([len(x) for x in split], np.int64)
    starts = np.cumsum(counts) - counts
    flat = [line for lines in split for line in lines]
    ratios = np.array([line_ratios(x) for x in flat], np.float32).reshape(-1, RATIOS)
    levels = (ratios[:, :, None] > _LEVELS).reshape(len(flat), -1)
    own = np.concatenate([np.ones((len(flat), 1), np.float32), ratios, levels], axis=1).astype(np.float32)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[starts], after[starts + counts - 1] = 0, 0
    return Lines(np.concatenate([own, before, after], axis=1), np.array([len(x) + 1 for x in flat]), starts, counts)


@dataclass
class Field:
    """Weights of the features for label good, and of each pair of labels in a row (bad: 0, good: 1)."""

    weights: np.ndarray
    pairs: np.ndarray

    def _messages(self, lines: Lines, evidence: np.ndarray, pairs: np.ndarray, step: int) -> np.ndarray:
        """Log odds of good that reach each line from one side, all documents moving line by line together."""
        out = np.zeros(len(evidence))
        order = np.argsort(-lines.counts, kind="stable")
        starts, counts = lines.starts[order], lines.counts[order]
        at = starts if step > 0 else starts + counts - 1
        good, bad = pairs[:, 1], pairs[:, 0]
        for t in range(1, int(counts.max(initial=0))):
            here = at[: np.searchsorted(-counts, -t, side="left")] + step * t
            odds = out[here - step] + evidence[here - step]
            out[here] = np.logaddexp(good[0], good[1] + odds) - np.logaddexp(bad[0], bad[1] + odds)
        return out

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each line's probability of being good, its own evidence, and the messages from above and below."""
        evidence = (lines.features @ self.weights).astype(float)
        above = self._messages(lines, evidence, self.pairs, 1)
        below = self._messages(lines, evidence, self.pairs.T, -1)
        return 1 / (1 + np.exp(-np.clip(evidence + above + below, -500, 500))), evidence, above, below

    def step(self, lines: Lines, truth: np.ndarray, rate: float) -> None:
        """Climb the likelihood of the lines' labels."""
        good, evidence, above, below = self.marginals(lines)
        n = len(good)
        self.weights += rate * (lines.features.T @ (truth - good) / n * 20 - DECAY * self.weights)
        last = np.zeros(n, bool)
        last[lines.starts + lines.counts - 1] = True
        i = np.flatnonzero(~last)
        if len(i):
            upper, lower = (evidence + above)[i], (evidence + below)[i + 1]
            joint = self.pairs[:, :, None] + np.array([[0], [1]])[:, :, None] * upper + np.array([[0, 1]])[:, :, None] * lower
            joint = np.exp(joint - joint.max((0, 1)))
            expected = (joint / joint.sum((0, 1))).sum(2)
            seen = np.zeros((2, 2))
            np.add.at(seen, (truth[i].astype(int), truth[i + 1].astype(int)), 1)
            self.pairs += rate * ((seen - expected) / n * 20 - DECAY * self.pairs)

    def quality(self, lines: Lines) -> np.ndarray:
        """Each document's share of good text: its lines' probabilities weighted by length."""
        good = self.marginals(lines)[0] * lines.lengths
        return np.add.reduceat(good, lines.starts) / np.add.reduceat(lines.lengths, lines.starts) if len(good) else good


def fit(texts: list[str], labels: list[int]) -> Field:
    """Fit the field to labelled texts; without any, every text scores one half."""
    field = Field(np.zeros(FEATURES), np.zeros((2, 2)))
    if texts:
        lines = read_lines(texts)
        truth = np.repeat(np.array(labels, float), lines.counts)
        for step in range(STEPS):
            field.step(lines, truth, RATE * (1 - step / STEPS))
    return field


def sample_labelled(docs: DataFrame, labels: DataFrame, id_column: str, text: str, quality: str) -> tuple[list[str], list[int]]:
    """Texts and labels of ``TRAINING_DOCUMENTS`` random labelled documents.

    Of longer ones, it takes the lines in ``TRAINING_CHARS`` characters from a random place on.
    """
    marked = labels.where(F.col(quality).isin(0, 1) & F.col(id_column).isNotNull())
    marked = marked.select(F.col(id_column).alias("_id"), F.col(quality).alias("q"), F.xxhash64(id_column).alias("_order"))
    some = drawn(marked, "_order", TRAINING_DOCUMENTS)
    # At most TRAINING_DOCUMENTS ids, so the broadcast is bounded.
    whole = F.coalesce(F.col(text), F.lit(""))
    start = F.pmod("_order", F.greatest(F.length(whole) - TRAINING_CHARS, F.lit(0)) + 1).cast("int")
    excerpt = whole.substr(start + 1, F.lit(TRAINING_CHARS))
    # An excerpt from within a text starts with its first whole line.
    excerpt = F.when(start > 0, F.regexp_replace(excerpt, r"^[^\n]*\n", "")).otherwise(excerpt)
    found = docs.join(F.broadcast(some), F.col(id_column) == F.col("_id")).select(excerpt.alias("t"), "q", "_id")
    rows = sorted(found.collect(), key=lambda r: (r["_id"], r["q"], r["t"]))
    return [r["t"] for r in rows], [r["q"] for r in rows]


def quality_of(field: Field, text: Column) -> Column:
    """The quality of each whole text, from 0 to 1."""

    @F.arrow_udf(DoubleType())
    def rate(texts: pa.Array) -> pa.Array:
        out = [field.quality(read_lines(texts[i : i + 512].to_pylist())) for i in range(0, len(texts), 512)]
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return rate(text)


def drop_poor_documents(docs: DataFrame, labels: DataFrame, threshold: float, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, all columns unchanged, by a field fitted to ``labels``."""
    field = fit(*sample_labelled(docs, labels, id_column, text, "quality"))
    return docs.where(quality_of(field, F.col(text)) >= threshold)


def rate_documents(
    docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float, id_column: str = "doc_id", text: str = "text", quality: str = "quality"
) -> DataFrame:
    """Learn from the labels of rows where ``held_out``, a column over the id, is false; score every row by its text.

    Returns one row per input row: ``id_column``, ``held_out``, ``score`` (higher
    is better) and ``predicted`` (1 from ``threshold`` on).  NULL and empty texts
    are scored as one empty line; NULL labels are ignored.
    """
    field = fit(*sample_labelled(docs, labels.where(~held_out), id_column, text, quality))
    rated = docs.select(id_column, quality_of(field, F.col(text)).alias("score"))
    return rated.select(id_column, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out from training."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return rate_documents(read_documents(spark, data_dir, "doc_id", "text"), labels, id_remainder("doc_id", 5) == 0, threshold=0.3)
