"""Sample distinct segmentations of texts into SentencePiece pieces, and decode them.

Every way to cut a text into pieces is a path through a lattice.  Gumbel top-k
draws ``samples`` paths without replacement: each path's log probability is
perturbed by Gumbel noise, and the paths with the largest sums win.  They are
found by A* search.  The search keeps sets of paths, each with the exact largest
perturbed value in it; the set with the largest value is split at the next
piece, top down, until single paths come out in order.  The value at which the
search stops gives each path its inclusion score, the log of the probability
that it is drawn, for unbiased estimates over segmentations.

Pieces don't span spaces, so the lattice is a row of words, and each distinct
word's part is built once for many texts.  Noise depends on the row's key alone:
the same row gives the same samples in any partitioning.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_documents

SAMPLES = 2
MODEL = "piece_bpe_32k.model"
#: Characters of texts whose words share one lattice; longer texts get their own.
TOGETHER = 1 << 19
_SPACE = "▁"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(1099511628211)


def _scramble(x: np.ndarray) -> np.ndarray:
    """Turn consecutive 64-bit numbers into unrelated ones; overflow wraps around, as it should."""
    with np.errstate(over="ignore"):
        x = (x + _MIX) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _uniform(keys: np.ndarray, number: int | np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on key and number only."""
    bits = _scramble(keys ^ _scramble(np.asarray(number, np.uint64) * _MIX))
    return ((bits >> np.uint64(12)).astype(float) + 0.5) * 2.0**-52


class Vocabulary:
    """The pieces of a model file, their log weights, and a table of all their beginnings."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.decoded: list[bytes] = [b""] * size
        self.bytes = np.zeros(256, np.int32)
        beginnings: dict[str, int] = {}
        scores = np.array([model.get_score(i) for i in range(size)])
        # Merge-based models number pieces by rank instead of scoring them; their frequency falls about as 1 / rank.
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranked = bool(np.all(scores[plain] == np.round(scores[plain])))
        self.weights = -np.log(2 - scores) if ranked else scores
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.decoded[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.decoded[i] = piece.replace(_SPACE, " ").encode()
                if _SPACE not in piece[1:]:
                    for n in range(1, len(piece)):
                        beginnings.setdefault(piece[:n], -1)
                    beginnings[piece] = i
        self.fallback = float(self.weights[plain].min()) - 1
        hashes = np.array([self._hash(p) for p in beginnings], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], np.array(list(beginnings.values()), np.int64)[order]

    @staticmethod
    def _hash(text: str) -> int:
        h = 0
        for c in text:
            h = (h * int(_PRIME) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        return h

    def decode(self, ids: list[int]) -> str:
        """The text of a segmentation; exact for every text that was encoded."""
        return b"".join([self.decoded[i] for i in ids])[1:].decode("utf-8")


class Lattice:
    """The ways to cut words into pieces.  Places are numbered by their distance from the end of the word.

    Edges are sorted by the place they leave.  ``chance`` is an edge's
    probability given its place, summed over all ways to finish the word.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        chars = np.frombuffer("".join([_SPACE + w for w in words]).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) + 1 for w in words])
        ends = np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(len(chars))
        by_left = np.argsort(left, kind="stable")
        place = np.empty(len(chars) + 1, np.int64)
        place[by_left] = np.arange(len(chars))
        self.end = len(chars)
        self.start = place[ends - sizes]
        # A space sign inside a word is a character of the text, which no piece may take for a space.
        matched = np.where(chars == ord(_SPACE), 0, chars + 1)
        matched[ends - sizes] = ord(_SPACE) + 1
        levels = self._match(vocabulary, matched.astype(np.uint64), left, by_left, chars, place)

        count = np.zeros(self.end, np.int64)
        for at, _, _ in levels:
            count[at] += 1
        self.first = np.concatenate([[0], np.cumsum(count)])
        fill = self.first[:-1].copy()
        self.piece, self.to = np.empty(self.first[-1], np.int64), np.empty(self.first[-1], np.int64)
        for at, to, piece in reversed(levels):  # Longer pieces are likelier, and so are tried first.
            self.piece[fill[at]], self.to[fill[at]] = piece, to
            fill[at] += 1
        self.place = np.repeat(np.arange(self.end), count)
        self.chance = self._chances(np.where(self.piece >= 0, vocabulary.weights[self.piece], vocabulary.fallback), left)
        with np.errstate(divide="ignore"):
            self.log = np.log(self.chance)
            self.log_rest = np.where(count[self.place] > 1, np.log(np.maximum(0, 1 - self.chance)), -np.inf)

    def _match(self, vocabulary, matched, left, at, chars, place) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        levels, hashes, n = [], np.zeros(len(at), np.uint64), 0
        while len(at):
            hashes = hashes * _PRIME + matched[at + n]
            n += 1
            found = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
            known = vocabulary.hashes[found] == hashes
            piece = np.where(known, vocabulary.pieces[found], -1)
            to = np.where(left[at] == n, self.end, place[np.minimum(at + n, len(chars))])
            if n == 1:  # Characters that are no piece are spelled in bytes.
                piece = np.where(piece < 0, ~chars[at], piece)
                levels.append((place[at], to, piece))
            else:
                levels.append((place[at[piece >= 0]], to[piece >= 0], piece[piece >= 0]))
            more = known & (left[at] > n)
            at, hashes = at[more], hashes[more]
        return levels

    def _chances(self, weights: np.ndarray, left: np.ndarray) -> np.ndarray:
        finish, chance = np.zeros(self.end + 1), np.empty(len(weights))
        bounds = np.cumsum(np.bincount(left))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            e, f = self.first[a], self.first[b]
            value, starts = weights[e:f] + finish[self.to[e:f]], self.first[a:b] - e
            top, sizes = np.maximum.reduceat(value, starts), np.diff(self.first[a : b + 1])
            odds = np.exp(value - np.repeat(top, sizes))
            total = np.add.reduceat(odds, starts)
            finish[a:b] = top + np.log(total)
            chance[e:f] = odds / np.repeat(total, sizes)
        return chance

    def _choose(self, places: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """An edge from each place, by its chance."""
        edge, last = self.first[places], self.first[places + 1] - 1
        open_ = np.flatnonzero((draw > self.chance[edge]) & (edge < last))
        while len(open_):
            draw[open_] -= self.chance[edge[open_]]
            edge[open_] += 1
            open_ = open_[(draw[open_] > self.chance[edge[open_]]) & (edge[open_] < last[open_])]
        return edge

    def walk(self, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way from each place to its word's end: all edges in order, and how many belong to each."""
        walker, now, steps = np.arange(len(places)), places, []
        while len(walker):
            edge = self._choose(now, _uniform(keys[walker], len(steps)))
            steps.append((walker, edge))
            going = self.to[edge] < self.end
            walker, now = walker[going], self.to[edge][going]
        count = np.zeros(len(places), np.int64)
        for walker, _ in steps:
            count[walker] += 1
        at, edges = np.cumsum(count) - count, np.empty(int(count.sum()), np.int64)
        for n, (walker, edge) in enumerate(steps):
            edges[at[walker] + n] = edge
        return edges, count


@dataclass
class Path:
    """One drawn segmentation, and the sets of paths that leave it at each edge from ``own`` on."""

    edges: np.ndarray
    word: np.ndarray
    log: np.ndarray
    value: float
    best: np.ndarray


def _largest(log_mass: np.ndarray, below: float, keys: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The largest perturbed value in sets of paths with these masses, given that it lies under ``below``."""
    with np.errstate(divide="ignore", over="ignore"):
        out = log_mass - np.log(np.exp(log_mass - below) - np.log(_uniform(keys, number)))
    return np.where(np.isneginf(log_mass), -np.inf, out)


def _path(lattice: Lattice, edges: np.ndarray, word: np.ndarray, value: float, key: np.uint64, own: int = 0, taken: list[int] | None = None) -> Path:
    log = np.cumsum(lattice.log[edges])
    mass = log - lattice.log[edges] + lattice.log_rest[edges]
    if taken:
        place = lattice.place[edges[own]]
        others = [e for e in range(lattice.first[place], lattice.first[place + 1]) if e not in taken]
        mass[own] = log[own] - lattice.log[edges[own]] + np.log(lattice.chance[others].sum()) if others else -np.inf
    mass[:own] = -np.inf
    return Path(edges, word, log, value, _largest(mass, value, key, np.arange(len(edges)) + (1 << 40)))


def sample_paths(lattice: Lattice, texts: list[np.ndarray], keys: np.ndarray, samples: int) -> list[tuple[list[Path], float]]:
    """For each text (its words' numbers) up to ``samples`` distinct paths, and the next largest value."""
    sizes = np.array([len(t) for t in texts])
    noise = [_scramble(_scramble(keys + np.uint64(n)) * _MIX) for n in range(samples)]
    word = np.concatenate([np.arange(n) for n in sizes])
    edges, count = lattice.walk(lattice.start[np.concatenate(texts)], _scramble(np.repeat(noise[0], sizes) + word.astype(np.uint64)))
    bounds, word = np.cumsum(np.add.reduceat(count, np.cumsum(sizes) - sizes))[:-1], np.repeat(word, count)
    first = -np.log(-np.log(_uniform(noise[0], 1 << 41)))
    drawn = [
        [_path(lattice, e, w, float(g), k)]
        for e, w, g, k in zip(np.split(edges, bounds), np.split(word, bounds), first, noise[0], strict=True)
    ]
    taken: list[dict[tuple[int, int], list[int]]] = [{} for _ in texts]
    for n in range(1, samples):
        branches, places, seeds = [], [], []
        for i, paths in enumerate(drawn):
            top = [float(p.best.max()) for p in paths]
            which = int(np.argmax(top))
            if np.isneginf(top[which]):
                continue
            path, at = paths[which], int(paths[which].best.argmax())
            path.best[at] = -np.inf
            gone = [*taken[i].get((which, at), []), int(path.edges[at])]
            place = lattice.place[path.edges[at]]
            open_ = np.array([e for e in range(lattice.first[place], lattice.first[place + 1]) if e not in gone])
            odds = np.cumsum(lattice.chance[open_])
            draw = float(_uniform(noise[n][i : i + 1], 1 << 42)[0]) * odds[-1]
            edge = int(open_[min(int(np.searchsorted(odds, draw, side="right")), len(open_) - 1)])
            # The new path owns what is left at its first edge of its own.
            taken[i][(len(paths), at)] = gone
            now = int(path.word[at])
            later = np.arange(now + 1, sizes[i])
            inner = lattice.to[edge] < lattice.end
            places.append(np.concatenate([[lattice.to[edge]] if inner else [], lattice.start[texts[i][later]]]).astype(np.int64))
            words = np.concatenate([[now] if inner else [], later]).astype(np.int64)
            seeds.append(_scramble(noise[n][i] + words.astype(np.uint64)))
            branches.append((i, path, at, edge, gone, top[which], words))
        if not branches:
            break
        edges, count = lattice.walk(np.concatenate(places), np.concatenate(seeds))
        e = c = 0
        for i, path, at, edge, gone, value, words in branches:
            counts = count[c : c + len(words)]
            more = int(counts.sum())
            whole = np.concatenate([path.edges[:at], [edge], edges[e : e + more]])
            where = np.concatenate([path.word[: at + 1], np.repeat(words, counts)])
            drawn[i].append(_path(lattice, whole, where, value, noise[n][i], at, [*gone, edge]))
            e, c = e + more, c + len(words)
    return [(paths, max(float(p.best.max()) for p in paths)) for paths in drawn]


def _ids(vocabulary: Vocabulary, pieces: np.ndarray) -> np.ndarray:
    """Piece numbers, with characters that are no piece spelled in bytes."""
    spelled = np.flatnonzero(pieces < 0)
    if not len(spelled):
        return pieces.astype(np.int32)
    out, before = [], 0
    for i in spelled.tolist():
        out += [pieces[before:i], vocabulary.bytes[list(chr(~int(pieces[i])).encode())]]
        before = i + 1
    return np.concatenate([*out, pieces[before:]]).astype(np.int32)


def encode(vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, samples: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text its samples: piece numbers, log probability and log inclusion probability."""
    numbers: dict[str, int] = {}
    rows = [np.array([numbers.setdefault(w, len(numbers)) for w in t.split(" ")]) for t in texts]
    lattice = Lattice(vocabulary, list(numbers))
    for paths, threshold in sample_paths(lattice, rows, keys, samples):
        out = []
        for path in paths:
            over = float(path.log[-1]) - threshold
            inclusion = over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 50.0)))))
            out.append((_ids(vocabulary, lattice.piece[path.edges]), float(path.log[-1]), inclusion))
        yield out


def sample_segmentations(
    docs: DataFrame, model_file: str, samples: int = SAMPLES, seed: int = 42, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per input row and sample: ``id_column``, ``sample``, ``pieces``, ``log_probability``, ``log_inclusion``, ``exact``.

    Samples come in the order drawn and are all different; a text with fewer
    segmentations gives them all, with ``log_inclusion`` 0.  ``exact`` says that
    the pieces decode to the very text.  NULL counts as empty, and an empty text
    is one space piece.  Rows with the same id and text get the same samples.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"), F.xxhash64(F.lit(seed), F.col(id_column)).alias("_key"))

    def groups(texts: list[str]) -> Iterator[slice]:
        start = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > TOGETHER:
                yield slice(start, i)
                start, size = i, 0
            size += len(t)
        if texts:
            yield slice(start, len(texts))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        for batch in batches:
            texts, keys = batch["_text"].to_pylist(), batch["_key"].to_numpy().view(np.uint64)
            for part in groups(texts):
                out = []
                for i, found in zip(range(part.start, part.stop), encode(vocabulary, texts[part], keys[part], samples), strict=True):
                    out += [(i, n, *row, vocabulary.decode(row[0].tolist()) == texts[i]) for n, row in enumerate(found)]
                index, number, pieces, log, inclusion, exact = zip(*out, strict=True)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int32), np.concatenate(pieces))
                columns = [batch["_id"].take(pa.array(index)), pa.array(number, pa.int32()), lists]
                columns += [pa.array(log, pa.float64()), pa.array(inclusion, pa.float64()), pa.array(exact)]
                names = [id_column, "sample", "pieces", "log_probability", "log_inclusion", "exact"]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, sample int, pieces array<int>, log_probability double, log_inclusion double, exact boolean"
    return rows.mapInArrow(draw, schema)


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different segmentations of every document, drawn at random."""
    return sample_segmentations(read_documents(spark, data_dir, "doc_id", "text"), default_model())
