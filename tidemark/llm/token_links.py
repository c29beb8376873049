"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers cut the same bytes.  The two rows of tokens are merged by their
ends, for very many documents at the same time: NumPy vectors hold the place of
each document in both rows, and every step links the two current tokens, moves past
the one that ends first, or past both where they end together, which closes a
group.  Documents that are through leave the vectors.  Long documents take several
places in them, each from one common end to another, so that they don't keep
all others waiting.

A pair of token ids is as good as the number of documents that link it.  These
counts grow with the corpus and stay in Spark; the most frequent pairs, a fixed
number of them, are sent to the tasks, and the others reach their documents by a join.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_documents
from tidemark.session import saved

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Pairs of ids whose counts are sent to the tasks.
FREQUENT = 1 << 19
#: Characters of texts that are merged at a time, and tokens after which a document takes another place.
TOGETHER, STRETCH = 1 << 22, 512
_HELD = 1 << 22
#: Where byte-level tokenizers split texts before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Tokenizers:
    """A byte-level BPE vocabulary and a SentencePiece model, by their files."""

    byte_file: str
    piece_file: str

    @cached_property
    def byte_tokens(self) -> dict[bytes, int]:
        with open(self.byte_file, encoding="utf-8") as file:
            model = json.load(file)
        letters, special = _byte_of_letter(), {t["content"] for t in model["added_tokens"]}
        return {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}

    @cached_property
    def byte_encoding(self):
        import tiktoken

        return tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=self.byte_tokens, special_tokens={})

    @cached_property
    def plain_encoding(self):
        """The same vocabulary in a slower library, for texts with so much white space that the other gives up."""
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(self.byte_file)
        plain.encode_special_tokens = True
        return plain

    def encode_bytes(self, text: str) -> np.ndarray:
        try:
            return self.byte_encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:
            return np.array(self.plain_encoding.encode(text, add_special_tokens=False).ids, np.int64)

    @cached_property
    def piece_model(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=self.piece_file)

    @cached_property
    def contents(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of every id of both."""
        first = [b""] * (max(self.byte_tokens.values()) + 1)
        for token, i in self.byte_tokens.items():
            first[i] = token
        model, second = self.piece_model, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            second.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
        return first, second

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        first, second = ([len(t) for t in c] for c in self.contents)
        return np.array(first), np.array(second)

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of a space and each text; none where either tokenizer changes the text."""
        none, out = np.zeros(0, np.int64), []
        first, second = self.contents
        for text, pieces in zip(texts, self.piece_model.encode([t or "" for t in texts], num_threads=1)):
            spaced = f" {text}".encode()
            if not text or b"".join(map(second.__getitem__, pieces)) != spaced:
                out.append((none, none))
                continue
            ids = self.encode_bytes(f" {text}")
            same = b"".join(map(first.__getitem__, ids.tolist())) == spaced
            out.append((ids, np.array(pieces, np.int64)) if same else (none, none))
        return out


@cache
def _loaded(byte_file: str, piece_file: str) -> Tokenizers:
    """One of each in a process."""
    return Tokenizers(byte_file, piece_file)


def _stretches(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places in the first row at which merging can start: the documents' ``starts``, and common ends in long ones."""
    at = np.arange(STRETCH, len(a_ends), STRETCH)
    found = [starts]
    while len(at):
        common = b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]
        found.append(at[common] + 1)
        at = at[~common] + 1
    found = np.unique(np.concatenate(found))
    return found[found < len(a_ends)]


def merge(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Link the tokens of two rows whose byte ranges overlap.

    The rows hold the ends of all documents' tokens, one after the other, and ``starts``
    each document's first place in the first row.  Returns the places of each link in both
    rows, and for each token of both whether both rows end with it.
    """
    i = _stretches(a_ends, b_ends, starts)
    stop = np.append(i[1:], len(a_ends))
    j = np.searchsorted(b_ends, np.append(0, a_ends)[i], side="right")
    a_cuts, b_cuts = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    links_a, links_b = [], []
    while len(i):
        links_a.append(i)
        links_b.append(j)
        a, b = a_ends[i], b_ends[j]
        both = a == b
        a_cuts[i[both]] = True
        b_cuts[j[both]] = True
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    nothing = np.zeros(0, np.int64)
    return np.concatenate([nothing, *links_a]), np.concatenate([nothing, *links_b]), a_cuts, b_cuts


def _written_ids(size: int) -> np.ndarray:
    """Each id followed by a comma, a bar and a semicolon."""
    return np.array([f"{i}{mark}".encode() for i in range(size) for mark in ",|;"])


def align(texts: list[str | None], tokenizers: Tokenizers, written: np.ndarray) -> dict[str, list]:
    """The columns of ``aligned_documents`` for some texts."""
    encoded = tokenizers.encode(texts)
    (a_lengths, b_lengths), pieces = tokenizers.lengths, len(tokenizers.contents[1])
    a_ids, b_ids = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    a_stops, b_stops = np.cumsum(n_a), np.cumsum(n_b)
    i, j, a_cuts, b_cuts = merge(np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids]), (a_stops - n_a)[n_a > 0])

    document = np.repeat(np.arange(len(texts)), n_a)
    keys, times = np.unique((document[i] << 40) + a_ids[i] * pieces + b_ids[j], return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << 40)
    pairs = keys & ((1 << 40) - 1)

    # Each group is written as its tokens of the first row and then those of the second.
    a_group, b_group = np.cumsum(a_cuts) - a_cuts, np.cumsum(b_cuts) - b_cuts
    a_group_stops, b_group_starts = np.flatnonzero(a_cuts) + 1, np.append(0, np.flatnonzero(b_cuts) + 1)
    codes = np.zeros(len(a_ids) + len(b_ids), np.int64)
    codes[np.arange(len(a_ids)) + b_group_starts[a_group]] = a_ids * 3 + a_cuts
    codes[np.arange(len(b_ids)) + a_group_stops[b_group]] = b_ids * 3 + 2 * b_cuts
    stops = a_stops + b_stops
    groups = [written[codes[s:e]].tobytes().translate(None, b"\0")[:-1] for s, e in zip(stops - n_a - n_b, stops)]
    return {
        "n_a": n_a.tolist(),
        "n_b": n_b.tolist(),
        "n_groups": np.bincount(document[a_cuts], minlength=len(texts)).tolist(),
        "n_links": np.bincount(document[i], minlength=len(texts)).tolist(),
        "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
        "_pairs": [pairs[s:e].tobytes() for s, e in zip(bounds, bounds[1:])],
        "_times": [times[s:e].astype(np.int32).tobytes() for s, e in zip(bounds, bounds[1:])],
    }


def _portions(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``TOGETHER`` characters each."""
    sizes = np.cumsum([len(t) if t else 0 for t in batch[column].to_pylist()])
    cuts = np.flatnonzero(np.diff(sizes // TOGETHER, prepend=0)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(batch)]):
        if stop > start:
            yield batch.slice(start, stop - start)


def aligned_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Replace ``_text`` by its counts, its groups' digest and its distinct linked pairs of ids, packed."""
    kept = [c for c in docs.columns if c != "_text"]
    added = {c: "long" for c in ("n_a", "n_b", "n_groups", "n_links")} | {"groups_sha256": "string", "_pairs": "binary", "_times": "binary"}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded(byte_file, piece_file)
        written = _written_ids(max(map(len, tokenizers.contents)))
        for batch in batches:
            for part in _portions(batch, "_text"):
                columns = align(part["_text"].to_pylist(), tokenizers, written)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *(pa.array(v) for v in columns.values())], [*kept, *columns])

    schema = docs.select(*kept).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(convert, schema)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """The number ``n`` of documents that link each ``pair``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 1024):
                found, n = np.unique(np.frombuffer(b"".join(batch["_pairs"].slice(start, 1024).to_pylist()), np.int64), return_counts=True)
                both = np.concatenate([pairs, found])
                pairs, at = np.unique(both, return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
                if len(pairs) > _HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])
                    pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

    return aligned.select("_pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rated_documents(aligned: DataFrame, rated: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` from the ``n`` of each ``pair`` and whether it is its first id's ``best``.

    ``aligned`` has a unique ``_row``.
    """
    top = saved(rated.orderBy(F.desc("n"), "pair").limit(FREQUENT), "frequent-pairs").toArrow().sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(top[c].to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in aligned.columns if not c.startswith("_p") and not c.startswith("_t")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = sent.value
        for batch in batches:
            sums, bests, rare, rare_times = [], [], [], []
            for pairs, times in zip(batch["_pairs"].to_pylist(), batch["_times"].to_pylist()):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, np.int32).astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs
                sums.append(int(n[at[found]] @ times[found]))
                bests.append(int(best[at[found]] @ times[found]))
                rare.append(pairs[~found])
                rare_times.append(times[~found])
            columns = [pa.array(sums, pa.int64()), pa.array(bests, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(rare_times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, "_sum", "_best", "_rare", "_rare_times"])

    schema = aligned.select(*kept).schema.add("_sum", "long").add("_best", "long")
    found = aligned.mapInArrow(rate, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema) + ", _rare array<long>, _rare_times array<long>")
    found = saved(found, "rated-by-frequent-pairs")
    rare = found.where("size(_rare) > 0").select("_row", F.explode(F.arrays_zip("_rare", "_rare_times")).alias("p")).select("_row", F.col("p._rare").alias("pair"), F.col("p._rare_times").alias("times"))
    rest = rare.join(rated, "pair").groupBy("_row").agg(F.sum(F.col("n") * F.col("times")).alias("_more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("_more_best"))
    sums = found.drop("_rare", "_rare_times").join(rest, "_row", "left")
    nothing = F.lit(0)
    sums = sums.withColumns({"n_best": F.col("_best") + F.coalesce("_more_best", nothing), "count_sum": F.col("_sum") + F.coalesce("_more", nothing)})
    return sums.drop("_sum", "_best", "_more", "_more_best")


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) in every text.

    Returns one row per input row: ``id_column``, ``n_a``, ``n_b``, ``n_groups`` (stretches
    between common ends), ``n_links`` (overlapping tokens), ``n_best`` (links to the B id that
    most documents link with the A id), ``count_sum`` (documents that link each link's ids,
    added up) and ``groups_sha256`` (of all groups' ids).

    Texts that are NULL or empty, or that a tokenizer can't give back byte by byte, have zeros
    and an empty digest.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text")).withColumn("_row", F.monotonically_increasing_id())
    aligned = saved(aligned_documents(rows, byte_file, piece_file), "aligned-documents")
    counts = saved(count_pairs(aligned), "pair-counts")
    pieces = len(_loaded(byte_file, piece_file).contents[1])
    most = F.max("n").over(Window.partitionBy(F.expr(f"pair div {pieces}")))
    rated = saved(counts.withColumn("best", F.col("n") == most), "rated-pairs")
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return rated_documents(aligned, rated).select(F.col("_id").alias(id_column), *columns)


def document_token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document; their folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return link_tokens(read_documents(spark, data_dir, "doc_id", "text"), os.path.join(folder, BYTE_MODEL), os.path.join(folder, PIECE_MODEL))
