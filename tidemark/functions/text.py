"""Per-document text helpers used inside Arrow batches.

These are the small pieces of per-row Python that have no built-in Spark
equivalent: splitting at paragraphs, lines and words and a deterministic hashing
embedder that serves as the default model for embedding jobs.
"""

from __future__ import annotations

import math

import numpy as np

#: Where a text may be cut, best first: after a paragraph, a line or a word.
SEPARATORS = ("\n\n", "\n", " ")


def _chunk_end(text: str, earliest: int, latest: int, separators) -> int:
    """The last place up to ``latest`` that follows the best separator found after ``earliest``."""
    for sep in separators:
        at = text.rfind(sep, max(0, earliest + 1 - len(sep)), latest)
        if at >= 0:
            return at + len(sep)
    return latest


def _chunk_start(text: str, earliest: int, end: int, separators) -> int:
    """The first place from ``earliest`` to ``end`` that follows a separator, or ``earliest``."""
    found = [(text.find(sep, max(0, earliest - len(sep)), end), len(sep)) for sep in separators]
    return min((at + n for at, n in found if at >= 0), default=earliest)


def split_recursive(text: str | None, size: int = 1000, overlap: int = 500, separators=SEPARATORS) -> list[str]:
    """Cut a text into spans of at most ``size`` characters that overlap by up to ``overlap``.

    A span ends after a paragraph if one ends far enough into it, else after a
    line, a word, or at its full size; the next one starts at a word within the
    overlap.  Spans are copied as they are, white space included, so every
    character of the text is in one.
    """
    if overlap >= size:
        raise ValueError("overlap must be smaller than size")
    spans, start = [], 0
    while text and start + size < len(text):
        end = _chunk_end(text, start + overlap, start + size, separators)
        spans.append(text[start:end])
        start = _chunk_start(text, end - overlap, end, separators)
    return [*spans, text[start:]] if text else []


class HashingEmbedder:
    """A deterministic bag-of-character-trigrams model.

    Each trigram of the lower-cased text adds a signed count to one of
    ``dimensions`` slots chosen by a multiplicative hash of its three code
    points; the vector is L2-normalized.  Equal texts give equal vectors on
    every machine, so it can stand in for a remote model and gives a useful
    similarity baseline on its own.  The hashing runs on NumPy arrays, one
    text at a time, with no per-character Python loop.
    """

    _MUL = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, dimensions: int = 64):
        self.dimensions = dimensions

    def _vector(self, text: str) -> np.ndarray:
        t = f"  {(text or '').lower()} "
        cps = np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        vec = np.zeros(self.dimensions, dtype=np.float64)
        if len(cps) >= 3:
            with np.errstate(over="ignore"):
                h = (cps[:-2] * np.uint64(1_000_003) + cps[1:-1]) * np.uint64(1_000_003) + cps[2:]
                h = h * self._MUL
            slots = ((h >> np.uint64(20)) % np.uint64(self.dimensions)).astype(np.int64)
            signs = np.where((h >> np.uint64(63)) == 1, -1.0, 1.0)
            np.add.at(vec, slots, signs)
        norm = math.sqrt(float(vec @ vec))
        return vec / norm if norm else vec

    def __call__(self, texts: list[str]) -> list[list[float]]:
        return [self._vector(t).astype(np.float32).tolist() for t in texts]
