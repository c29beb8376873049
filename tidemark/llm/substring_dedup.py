"""Remove passages that repeat earlier text, with suffix automata over words.

A window is ``window`` consecutive words of one document.  Every word covered by
a window that also starts earlier (in a document with a smaller id, or further
up in the same one) is removed; windows are judged on the input.

One automaton over the whole corpus would have to be streamed past every
document.  Instead the reference text is cut into shards such that equal
windows always meet: each window is filed under its anchor, the ``anchor``
consecutive words in it with the smallest hash, and a run of windows on one
anchor is a segment.  Then

1. anchors that occur once are dropped, with all their windows;
2. of segments that are equal throughout only the earliest can hold new text;
3. the earliest segments of each shard are streamed in order through the
   shard's suffix automaton, whose matching statistics show the windows seen
   before, and are then added to it.

An anchor at the edge of a passage in very many documents has as many different
segments.  Such crowded anchors are split further: their windows are filed
under their own hash, where a partial minimum finds the earliest.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidemark.llm.common import read_documents
from tidemark.session import saved

WINDOW = 20
ANCHOR = 5
#: Distinct segments above which an anchor's windows are filed one by one.
CROWDED = 500
_ODD = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class WordHashes:
    """Hashes of any run of a document's words, from one running sum."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        self.up, self.down = _powers(1 << max(10, n.bit_length()))
        codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * self.up[:n], dtype=np.uint64)])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        h = (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def segments(words: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """A document's segments: anchor hash, hash of all words, first window and number of windows."""
    windows = len(words) - window + 1
    hashes = WordHashes(words)
    grams = hashes.of(np.arange(len(words) - anchor + 1), anchor)
    place = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1).argmin(axis=1) + np.arange(windows)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(first, append=windows)
    return grams[place[first]], hashes.of(first, count + window - 1), first, count


class SuffixAutomaton:
    """Suffix automaton over words, to which texts are added one after another."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, arcs: dict, link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for ``state``'s longest text followed by ``word``, apart from longer ones."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """For each word, how many words up to and including it occur in the added texts."""
        state, length, out = 0, 0, []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append(length)
        return out


def _words(packed: bytes) -> list[bytes]:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True).split(b" ") if packed else []


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """The words of each text joined by single spaces, compressed for the shuffles."""
    codec, out = pa.Codec("zstd"), []
    for text in texts.to_pylist():
        line = b" ".join((text or "").encode("utf-8", "surrogatepass").split())
        out.append(len(line).to_bytes(8, "little") + codec.compress(line, asbytes=True) if line else b"")
    return pa.array(out, pa.binary())


def _all_segments(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text in zip(batch["_id"].to_pylist(), batch["_text"].to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                if len(words) >= window:
                    key, content, first, count = segments(words, window, anchor)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(key.view(np.int64)),
                            pa.array(content.view(np.int64)),
                            pa.array(np.full(len(key), id_, np.int64)),
                            pa.array(first.astype(np.int32)),
                            pa.array(count.astype(np.int32)),
                        ],
                        ["anchor", "content", "_id", "first", "count"],
                    )

    return docs.where("_id is not null").mapInArrow(find, "anchor long, content long, _id long, first int, count int")


def _shard_rows(wanted: DataFrame, window: int) -> DataFrame:
    """The words of the wanted segments; for those on crowded anchors a row and hash for each window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, ids, firsts, counts, lines = [], [], [], [], []
            for id_, packed, *segments_ in zip(*(batch[c].to_pylist() for c in ("_id", "_packed", "anchor", "first", "count", "crowded")), strict=True):
                words, hashes = _words(packed), None
                for anchor, first, count, crowded in zip(*segments_, strict=True):
                    if crowded:
                        hashes = hashes or WordHashes(words)
                        starts = np.arange(first, first + count)
                        shards += hashes.of(starts, window).view(np.int64).tolist()
                        firsts += starts.tolist()
                        lines += [None] * count
                        counts += [1] * count
                        ids += [id_] * count
                    else:
                        shards.append(anchor)
                        firsts.append(first)
                        lines.append(b" ".join(words[first : first + count + window - 1]))
                        counts.append(count)
                        ids.append(id_)
            columns = [pa.array(shards, pa.int64()), pa.array(ids, pa.int64()), pa.array(firsts, pa.int32()), pa.array(counts, pa.int32())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.binary())], ["shard", "_id", "first", "count", "words"])

    return wanted.mapInArrow(cut, "shard long, _id long, first int, count int, words binary")


def _seen_before(shards: DataFrame, window: int) -> DataFrame:
    """Stream each shard's segments, in order, through its automaton; give the windows already in it."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = last = automaton = None
        for batch in batches:
            out = []
            for key, id_, first, line in zip(batch["shard"], batch["_id"], batch["first"], batch["words"], strict=True):
                if key != shard:
                    shard, automaton = key, SuffixAutomaton()
                elif (id_, first) == last:
                    continue
                last, words = (id_, first), line.split(b" ")
                lengths = automaton.matches(words)
                out += [(id_, first + i, 1) for i, n in enumerate(lengths[window - 1 :]) if n >= window]
                automaton.add(words)
            yield pd.DataFrame(out, columns=["_id", "first", "count"])

    ordered = shards.repartition("shard").sortWithinPartitions("shard", "_id", "first")
    return ordered.mapInPandas(stream, "_id long, first int, count int")


def repeated_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Runs of windows (``_id``, ``first``, ``count``) that also start earlier; ``docs`` has ``_id`` and ``_text``."""
    found = saved(_all_segments(docs, window, anchor), "segments")
    shared = saved(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    rows = saved(found.join(shared, "anchor"), "shared-segments")
    earliest = rows.groupBy("content").agg(F.min("anchor").alias("anchor"), F.min(F.struct("_id", "first", "count")).alias("e"))
    earliest = saved(earliest.select("content", "anchor", "e.*"), "earliest-segments")
    varied = earliest.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    varied = saved(varied.select("anchor", (F.col("n") > CROWDED).alias("crowded")), "varied-anchors")
    again = rows.join(earliest.select("content", F.col("_id").alias("e_id"), F.col("first").alias("e_first")), "content")
    again = again.where("_id <> e_id or first <> e_first").select("_id", "first", "count")

    # None of the columns is ever NULL, so the four lists of a document run in parallel.
    listed = [F.collect_list(c).alias(c) for c in ("anchor", "first", "count", "crowded")]
    wanted = earliest.join(varied, "anchor").groupBy("_id").agg(*listed)
    texts = docs.select("_id", _packed("_text").alias("_packed"))
    shards = saved(_shard_rows(texts.join(wanted, "_id"), window), "shards")
    single = shards.where("words is null")
    least = saved(single.groupBy("shard").agg(F.min(F.struct("_id", "first")).alias("e")), "earliest-windows")
    crowded = single.join(least, "shard").where("_id <> e._id or first <> e.first").select("_id", "first", "count")
    return again.unionByName(_seen_before(shards.where("words is not null"), window)).unionByName(crowded)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per input row: ``id_column``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    Words are runs of characters other than ASCII white space, compared as they
    are.  NULL texts have no words.  Ids are integers; rows that share an id are
    one document, and rows without one are neither cleaned nor compared.
    """
    plain = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text).alias("_text"))
    runs = saved(repeated_windows(plain, window), "repeated-windows")
    runs = runs.groupBy("_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("count").alias("counts"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, firsts, counts in zip(*(batch[c].to_pylist() for c in ("_packed", "firsts", "counts")), strict=True):
                words = _words(packed)
                edge = np.zeros(len(words) + 1, np.int64)
                if firsts:
                    np.add.at(edge, firsts, 1)
                    np.add.at(edge, np.add(firsts, counts) + window - 1, -1)
                keep = np.cumsum(edge[:-1]) == 0
                kept = b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k] if firsts else words)
                out.append((len(words), int((~keep).sum()), kept.decode("utf-8", "surrogatepass")))
            n, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                [id_column, "n_words", "n_removed", "kept"],
            )

    joined = plain.select("_id", _packed("_text").alias("_packed")).join(runs, "_id", "left")
    return joined.mapInArrow(clean, f"`{id_column}` long, n_words long, n_removed long, kept string")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words without passages of 20 words or more that already stood earlier in the corpus."""
    cleaned = remove_repeats(read_documents(spark, data_dir, "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
