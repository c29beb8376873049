"""Document fingerprints by consistent weighted sampling.

A text is a bag of words weighted by their counts.  For each of ``samples``
independent draws every word gets gamma-distributed values r and c and a
uniform value b that depend only on the word and the draw; the word whose
``c / (y * exp(r))`` is smallest wins, with ``y`` the weight rounded down on a
grid of step r shifted by b.  Two texts have the same winner on the same grid
point with a probability equal to their generalised Jaccard similarity (the sum
of the smaller weights over the sum of the larger), so the share of equal
positions in two fingerprints estimates it.

Only DataFrame functions are used: the draws are hashes of the word, and the
winner's value is a plain minimum, so partial sums happen before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import SPACE_CHARS, SPACES

SAMPLES = 32
#: Hex digits kept of each sample.
DIGITS = 4


def _uniform(bits: str, shift: int, width: int) -> str:
    """SQL for the ``width`` bits of a hash above ``shift`` as a number strictly between 0 and 1."""
    return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}L) + 0.5D) * {2.0 ** -width!r}D"


def _sample(number: int) -> Column:
    """A word's value in one draw, from columns ``_term`` (a hash) and ``_log_weight``.

    With u and v uniform, ``r = -ln(u * v)`` is gamma-distributed and
    ``b = ln(v) / ln(u * v)`` is uniform and independent of it.  The value
    ``c / (y * exp(r))`` is then ``c * u * (u * v) ** t`` on grid point
    ``t = floor((log_weight - ln(v)) / r)``, and t is 0 for a weight of one, so
    most words need a single logarithm, that of c.
    """
    first = f"xxhash64(_term, {2 * number})"
    u, v = _uniform(first, 0, 20), _uniform(f"xxhash64(_term, {2 * number + 1})", 0, 53)
    value = f"-ln({_uniform(first, 20, 22)} * {_uniform(first, 42, 22)}) * {u}"
    grid_point = f"floor((_log_weight - ln({v})) / -ln({u} * {v}))"
    return F.expr(f"{value} * CASE WHEN _log_weight = 0D THEN 1D ELSE power({u} * {v}, {grid_point}) END")


def fingerprint(docs: DataFrame, key: list[str], text: str, samples: int = SAMPLES) -> DataFrame:
    """One row per ``key`` with its ``fingerprint``, a string of ``samples`` groups of hex digits.

    Rows that share a key are one document.  Equal texts have equal fingerprints;
    NULL, empty and blank texts share one of their own.  No rows are shuffled
    when the input is already partitioned by columns of the key.
    """
    blank = F.coalesce(F.btrim(F.col(text), F.lit(SPACE_CHARS)), F.lit(""))
    words = docs.select(*key, F.explode(F.split(blank, SPACES)).alias("_word"))
    weighted = (
        words.select(*key, F.xxhash64("_word").alias("_term"))
        .groupBy(*key, "_term")
        .agg(F.count("*").alias("_weight"))
        .select(*key, "_term", F.log(F.col("_weight").cast("double")).alias("_log_weight"))
    )
    smallest = weighted.groupBy(*key).agg(*[F.min(_sample(n)).alias(f"_s{n}") for n in range(samples)])
    digits = [F.substring(F.lpad(F.hex(F.xxhash64(f"_s{n}")), 16, "0"), 1, DIGITS) for n in range(samples)]
    return smallest.select(*key, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(left: str, right: str, samples: int = SAMPLES) -> Column:
    """The share of equal samples in two fingerprint columns: an estimate of generalised Jaccard similarity.

    Its standard error is at most ``1 / (2 * sqrt(samples))``.
    """
    same = [F.substring(left, 1 + n * DIGITS, DIGITS) == F.substring(right, 1 + n * DIGITS, DIGITS) for n in range(samples)]
    return sum((s.cast("int") for s in same[1:]), same[0].cast("int")) / F.lit(float(samples))


def standard_error(samples: int = SAMPLES) -> float:
    return 1 / (2 * math.sqrt(samples))
