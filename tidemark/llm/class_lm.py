"""Score texts with a class-based bigram model learnt from the corpus (Brown et al.).

Words belong to classes, and a word's probability is that of its class after
the class before it, times that of the word within its class, mixed with its
overall frequency.  The classes come from exchange clustering: word after word
moves to the class that explains its neighbours best.

The most frequent words exchange classes among themselves, in rounds.  Then every
other word of the corpus moves to the class that explains its frequent neighbours
best; other neighbours have no class yet that could tell anything.  How often
classes follow each other is counted over all words.  What grows with the corpus
stays in Spark: word counts, neighbour counts and each word's class are tables.
Only the classes of the ``HEAD`` most frequent words and the class-by-class matrix,
both of fixed size, are sent to the tasks; the counts and classes of other words
reach the texts by one join, which serves both the class counts and the scores.

Texts are split into words once.  Each portion of them keeps a list of its distinct
words, so that later steps look up and exchange a word once a portion, not once a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tidemark.llm.common import WORD, id_remainder, read_documents
from tidemark.session import discard, saved

HEAD = 1 << 16
HEAD_BYTES = 64
CLASSES = 64
#: Rounds of exchange among the ``HEAD`` most frequent words.
ROUNDS = 10
#: Weight of the class model against plain word frequency.
MIX = 0.9
#: Added to every count, also that of unknown words.
SMOOTH = 0.1
#: Stands for the end of a text, and for what comes before its first word; no word is empty.
END = b""
#: Bytes of text whose words are numbered together.
PORTION = 1 << 23
#: Words are dealt into so many parts by their numbers; each part is grouped as a whole.
PARTS = 1 << 10
_TEXTS = 1024
#: Stands for the class of a less frequent word until that is joined.
_OPEN = 255

#: Set in the number of every word that is not among the most frequent, which are numbered from 0.
_HASHED = 1 << 55


def word_number(word: bytes) -> int:
    """A less frequent word's number, from its hash."""
    return xxhash.xxh64_intdigest(word, 42) >> 8 | _HASHED


def word_number_column(word: Column) -> Column:
    """``word_number`` of a column."""
    return F.shiftrightunsigned(F.xxhash64(word), 8).bitwiseOR(F.lit(_HASHED))


def _joined(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The words between each two bounds as one value; no word has a space."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), b" ")


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between each two bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _values(packed: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column that ``_cut`` made."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _part_bounds(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct parts of a sorted array, and where each begins and the last ends."""
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    return parts[starts].astype(np.int32), np.append(starts, len(parts))


def numbered(texts: DataFrame) -> DataFrame:
    """The words of column ``_text``, split once for all steps: one row for each portion of the texts.

    ``_words`` has the portion's distinct lower-cased (A-Z) words, joined by spaces,
    and ``_tokens`` the place of every token among them, as 32-bit numbers.  The
    tokens of a text are its words and one end; ``_sizes`` says how many it has.
    Other columns become arrays.  A table that is numbered already stays as it is.
    """
    if "_tokens" in texts.columns:
        return texts
    kept = [c for c in texts.columns if c != "_text"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch["_text"]), 0).to_numpy(), dtype=np.int64)
            cuts = np.append(np.flatnonzero(np.diff(ends // PORTION, prepend=-1)), len(batch)).tolist()
            for some in (batch.slice(i, j - i) for i, j in zip(cuts, cuts[1:])):
                trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(some["_text"], "")))
                # A space after the last word is followed by an empty word, the end.
                ended = pc.if_else(pc.equal(trimmed, ""), trimmed, pc.binary_join_element_wise(trimmed, "", " "))
                split = pc.ascii_split_whitespace(ended)
                found = split.flatten().dictionary_encode()
                whole = np.array([0, len(found)])
                columns = [pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), some[c]) for c in kept]
                columns += [_joined(found.dictionary.cast(pa.binary()), np.array([0, len(found.dictionary)]))]
                columns += [_cut(pc.list_value_length(split).to_numpy(), np.array([0, len(some)])), _cut(found.indices.to_numpy(), whole)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "_words", "_sizes", "_tokens"])

    schema = StructType([StructField(c, ArrayType(texts.schema[c].dataType)) for c in kept])
    return texts.mapInArrow(number, schema.add("_words", "binary").add("_sizes", "binary").add("_tokens", "binary"))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Each row of a ``numbered`` table, its words and its tokens."""
    for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
        yield row, pc.split_pattern(row["_words"], b" ").flatten(), _values(row["_tokens"], np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of each ``word`` in column ``_text``, or in ``numbered`` texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, tokens in _portions(batches):
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(tokens, minlength=len(words)))], ["word", "n"])

    return numbered(texts).select("_words", "_tokens").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places(words: pa.Array, head: pa.Array) -> np.ndarray:
    """The place of each word in ``head``, or -1."""
    return pc.fill_null(pc.index_in(words, value_set=head), -1).to_numpy()


def _numbers(words: pa.Array) -> np.ndarray:
    """``word_number`` of each word."""
    listed = _joined(words, np.array([0, len(words)]))[0].as_py().split(b" ") if len(words) else []
    return np.fromiter(map(word_number, listed), np.int64, len(listed))


@dataclass
class Neighbours:
    """Texts in which words stand next to each other, and the words that are told apart there as neighbours."""

    #: ``numbered``.
    texts: DataFrame
    head: Broadcast[list[bytes]]


def count_neighbours(texts: DataFrame, head: list[bytes]) -> Neighbours:
    """Make the words of column ``_text``, or of ``numbered`` texts, countable by their neighbours in ``head``.

    The tasks of ``neighbour_lists`` and ``classes_by_frequent_neighbours`` count them
    portion by portion, so that no table of all pairs has to be written.
    """
    return Neighbours(numbered(texts).select("_words", "_tokens"), texts.sparkSession.sparkContext.broadcast(head))


def _gain(between: np.ndarray) -> np.ndarray:
    """How much likelier each class is after each other than by chance, as a logarithm."""
    likely = between + 0.5 / len(between)
    return np.log(likely) - np.log(likely.sum(1))[:, None] - np.log(likely.sum(0))[None, :]


def neighbour_lists(neighbours: Neighbours, size: int) -> DataFrame:
    """For the words numbered below ``size``, their neighbours among these words and how often they have them.

    Each row has the words of one ``part``, those whose numbers leave it as the
    remainder by ``PARTS``; ``word`` counts them from 0.  In ``near``, the words that
    follow have their own numbers, and those before it ``size`` more.
    """
    most, sent = size // PARTS + 1, neighbours.head

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(sent.value, pa.binary())
        for _, words, tokens in _portions(batches):
            b = _places(words, known).astype(np.int64)[tokens]
            # An end is followed by the next text's first word, as every text's first word follows an end.
            a = np.append(0, b[:-1])
            among = (a >= 0) & (b >= 0)
            a, b = a[among], b[among]
            keys = np.concatenate([((w % PARTS) * most + w // PARTS) * 2 * size + near for w, near in ((a, b), (b, a + size))])
            key, n = np.unique(keys, return_counts=True)
            parts, bounds = _part_bounds(key // (most * 2 * size))
            yield pa.RecordBatch.from_arrays([pa.array(parts), _cut((key % (most * 2 * size)).astype(np.int32), bounds), _cut(n.astype(np.int32), bounds)], ["part", "key", "n"])

    def add_up(rows: pa.Table) -> pa.Table:
        both = _values(rows["key"], np.int32).astype(np.int64) << 32 | _values(rows["n"], np.int32)
        both.sort()
        key, n = both >> 32, both & 0xFFFFFFFF
        first = np.flatnonzero(np.diff(key, prepend=-1))
        key, n, whole = key[first], np.add.reduceat(n, first), np.array([0, len(first)])
        columns = [_cut((key // (2 * size)).astype(np.int32), whole), _cut((key % (2 * size)).astype(np.int32), whole), _cut(n, whole)]
        return pa.table([rows["part"].slice(0, 1), *columns], ["part", "word", "near", "n"])

    among = neighbours.texts.mapInArrow(listed, "part int, key binary, n binary")
    return saved(among.groupBy("part").applyInArrow(add_up, "part int, word binary, near binary, n binary"), "neighbour-lists", "zstd")


def exchange_classes(lists: DataFrame, size: int, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Assign the words numbered below ``size``, a fixed number, to classes by their ``neighbour_lists``.

    Each round counts, in Spark, every word's neighbours by class, and moves
    half of the words to the class under which those are likeliest.  The
    likeliest assignment of all rounds wins; it is returned with how often
    its classes follow each other.
    """
    assigned, best = np.arange(size) % classes, (-math.inf, None, None)
    for turn in range(rounds + 1):
        cells = np.concatenate([assigned, assigned + classes])

        def count(batches: Iterator[pa.RecordBatch], cells: np.ndarray = cells) -> Iterator[pa.RecordBatch]:
            for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
                word, near, n = (_values(row[c], kind) for c, kind in (("word", np.int32), ("near", np.int32), ("n", np.int64)))
                counted = np.bincount(word * 2 * classes + cells[near], n, (word[-1] + 1) * 2 * classes).astype(np.float32)
                yield pa.RecordBatch.from_arrays([row["part"], _cut(counted, np.array([0, len(counted)]))], ["part", "near"])

        near = np.zeros((size, 2 * classes), np.float32)
        for part, counted in zip(*lists.mapInArrow(count, "part int, near binary").toArrow().to_pydict().values()):
            rows = np.frombuffer(counted, np.float32).reshape(-1, 2 * classes)
            near[part::PARTS][: len(rows)] = rows
        between = np.zeros((classes, classes))
        np.add.at(between, assigned, near[:, :classes])
        gain = _gain(between)
        total = float((between * gain).sum())
        if total > best[0]:
            best = (total, assigned, between)
        fit = near @ np.concatenate([gain.T, gain]).astype(np.float32)
        moving = (np.arange(size) * 2654435761 >> 7) % 2 == turn % 2
        assigned = np.where(moving & near.any(1), fit.argmax(1), assigned)
    return best[1:]


def classes_by_frequent_neighbours(neighbours: Neighbours, head: np.ndarray, between: np.ndarray) -> DataFrame:
    """The ``class`` of each less frequent ``word``: the one under which its frequent neighbours are likeliest.

    ``head`` has the classes of the most frequent words, and ``between`` how often
    these classes follow each other.  Words without a frequent neighbour have no row.
    """
    classes, sent = len(between), neighbours.head
    cells, gain = 2 * classes, _gain(between)
    weight = np.concatenate([gain.T, gain])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A cell is the class of the word that follows, or ``classes`` more than that of the word before."""
        known = pa.array(sent.value, pa.binary())
        for _, words, tokens in _portions(batches):
            places = _places(words, known)
            others = np.flatnonzero(places < 0)
            numbers = _numbers(words.take(pa.array(others)))
            order = np.argsort(numbers % PARTS)
            numbers, rank = numbers[order], np.zeros(len(places), np.int64)
            rank[others[order]] = np.arange(len(others))
            at = np.append(places[tokens], 0)
            here = np.flatnonzero(at < 0)
            # The last place is an end, which also comes before the first token.
            after, before, word = at[here + 1], at[here - 1], rank[tokens[here]] * cells
            keys = [word[near >= 0] + side + head[near[near >= 0]] for near, side in ((after, 0), (before, classes))]
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            word = numbers[key // cells]
            parts, bounds = _part_bounds(word % PARTS)
            columns = [_cut(v, bounds) for v in (word, (key % cells).astype(np.int32), n.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(parts), *columns], ["part", "word", "cell", "n"])

    def choose(rows: pa.Table) -> pa.Table:
        word, cell, n = (_values(rows[c], kind) for c, kind in (("word", np.int64), ("cell", np.int32), ("n", np.int32)))
        order = np.argsort(word)
        word, cell, n = word[order], cell[order], n[order]
        starts = np.append(np.flatnonzero(np.diff(word, prepend=-1)), len(word))
        chosen = []
        for i in range(0, len(starts) - 1, 1 << 14):
            some = starts[i : i + (1 << 14) + 1]
            at, every = slice(some[0], some[-1]), len(some) - 1
            near = np.bincount(np.repeat(np.arange(every), np.diff(some)) * cells + cell[at], n[at], every * cells)
            chosen.append((near.reshape(every, cells) @ weight).argmax(1).astype(np.int32))
        return pa.table([pa.array(word[starts[:-1]]), pa.array(np.concatenate(chosen))], ["word", "class"])

    return neighbours.texts.mapInArrow(add_up, "part int, word binary, cell binary, n binary").groupBy("part").applyInArrow(choose, "word long, class int")


@dataclass
class FrequentWords:
    """The part of the model that has a fixed size and is sent to every task."""

    #: The most frequent words' places in ``log_count`` and ``classes``; the end's is 0.
    head: dict[bytes, int]
    log_count: np.ndarray
    classes: np.ndarray


def cluster(texts: DataFrame, counts: DataFrame) -> tuple[FrequentWords, DataFrame, np.ndarray]:
    """Give every word of column ``_text``, or of ``numbered`` texts, a class; ``counts`` are its saved word counts.

    Returns the most frequent words, the table of all others (``word``, ``n`` and
    ``class``), and the number of words in each class.
    """
    short = counts.where(F.length("word") <= HEAD_BYTES).where(F.length("word") > 0)
    # Written first, so that executors and not the driver merge the tasks' most frequent words.
    top = saved(short.orderBy(F.desc("n"), "word").limit(HEAD), "frequent-words").toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    ends = counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    head = [(END, ends), *zip(top["word"].to_pylist(), top["n"].to_pylist())]
    size = len(head)
    neighbours = count_neighbours(texts, [w for w, _ in head])
    lists = neighbour_lists(neighbours, size)
    classes, between = exchange_classes(lists, size)
    discard(lists)

    frequent = F.broadcast(texts.sparkSession.createDataFrame(pa.table({"word": pa.array([w for w, _ in head], pa.binary())})))
    others = counts.join(frequent, "word", "left_anti").withColumn("number", word_number_column(F.col("word")))
    chosen = classes_by_frequent_neighbours(neighbours, classes, between).withColumnRenamed("word", "number")
    # Two words may very rarely have one number; they share a class then.
    own = F.coalesce("class", (F.col("number") % CLASSES).cast("int")).alias("class")
    known = saved(others.join(chosen, "number", "left").select("word", "n", own), "classed-words")
    discard(counts)
    words = np.bincount(classes, minlength=CLASSES)
    for r in known.groupBy("class").count().collect():
        words[r["class"]] += r["count"]
    log_count = np.log10(np.array([c for _, c in head], float) + SMOOTH)
    return FrequentWords({w: i for i, (w, _) in enumerate(head)}, log_count, classes), known, words


def classed_texts(texts: DataFrame, frequent: FrequentWords, known: DataFrame) -> DataFrame:
    """Replace the words of ``numbered`` texts (with a unique ``_portion``) by the classes of their tokens, one byte each, in ``_classes``.

    Returns one row for each text, with ``n_tokens``, ``n_known`` and ``_logs``, the
    sum of the logarithms of the tokens' counts.  Words not seen in training have the
    class ``CLASSES``.  A portion asks for each of its less frequent words once.
    """
    sent = texts.sparkSession.sparkContext.broadcast(frequent)
    kept = [c for c in texts.columns if c not in ("_portion", "_words", "_sizes", "_tokens")]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = pa.array(list(sent.value.head), pa.binary())
        for row in (b.slice(i, 1) for b in batches for i in range(len(b))):
            words = pc.split_pattern(row["_words"], b" ").flatten()
            others = np.flatnonzero(_places(words, head) < 0)
            part = _numbers(words.take(pa.array(others))) % PARTS
            order = np.argsort(part)
            parts, bounds = _part_bounds(part[order])
            portion = pa.array(row["_portion"].to_pylist() * len(parts), pa.string())
            columns = [pa.array(parts), portion, _cut(others[order].astype(np.int32), bounds), _joined(words.take(pa.array(others[order])), bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "_portion", "places", "words"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        """The class and the count of each word that the portions ask for."""
        words = pc.split_pattern(asked["words"].combine_chunks(), b" ") if len(asked) else pa.array([], pa.list_(pa.binary()))
        bounds = np.append(0, np.cumsum(pc.list_value_length(words).to_numpy()))
        at = _places(words.flatten(), known["word"].combine_chunks()) if len(known) else np.full(bounds[-1], -1)
        # The last place is for words that are not known.
        classes = np.append(known["class"].to_numpy() if len(known) else [], CLASSES).astype(np.uint8)
        n = np.append(known["n"].to_numpy() if len(known) else [], 0).astype(np.int64)
        columns = [asked["_portion"], asked["places"]] if len(asked) else [pa.array([], pa.string()), pa.array([], pa.binary())]
        return pa.table([*columns, _cut(classes[at], bounds), _cut(n[at], bounds)], ["_portion", "places", "classes", "n"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Class the most frequent words; the others stay open, with their places."""
        m = sent.value
        head = pa.array(list(m.head), pa.binary())
        for row, words, tokens in _portions(batches):
            places = _places(words, head)
            classes = np.where(places < 0, _OPEN, m.classes[places]).astype(np.uint8)[tokens]
            starts = np.append(0, np.cumsum(_values(row["_sizes"], np.int32))[:-1])
            logs = np.add.reduceat(np.where(places < 0, 0.0, m.log_count[places])[tokens], starts)
            columns = [_cut(v, np.array([0, len(v)])) for v in (logs, classes, tokens[classes == _OPEN])]
            yield pa.RecordBatch.from_arrays([*(row[c] for c in ("_portion", *kept, "_sizes")), *columns], ["_portion", *kept, "_sizes", "_logs", "_classes", "_open"])

    def resolve(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The rows of one portion's texts, with the classes of all their tokens."""
        sizes, logs, classes = _values(texts["_sizes"], np.int32), _values(texts["_logs"], float), _values(texts["_classes"], np.uint8).copy()
        unknown = np.zeros(len(sizes), np.int64)
        if len(answers):
            places, at = _values(answers["places"], np.int32), _values(texts["_open"], np.int32)
            of, n = np.zeros(places.max() + 1, np.uint8), np.zeros(places.max() + 1, np.int64)
            of[places], n[places] = _values(answers["classes"], np.uint8), _values(answers["n"], np.int64)
            text = np.repeat(np.arange(len(sizes)), sizes)[classes == _OPEN]
            classes[classes == _OPEN] = of[at]
            logs = logs + np.bincount(text, np.log10(n + SMOOTH)[at], len(sizes))
            unknown = np.bincount(text, n[at] == 0, len(sizes)).astype(np.int64)
        columns = [texts[c].combine_chunks().flatten() for c in kept]
        columns += [pa.array(sizes.astype(np.int64)), pa.array(sizes - unknown), pa.array(logs), _cut(classes, np.append(0, np.cumsum(sizes)))]
        return pa.table(columns, [*kept, "n_tokens", "n_known", "_logs", "_classes"])

    asked = texts.select("_portion", "_words").mapInArrow(ask, "part int, _portion string, places binary, words binary")
    dealt = known.select((word_number_column(F.col("word")) % PARTS).cast("int").alias("part"), "word", "n", "class")
    answers = asked.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(answer, "_portion string, places binary, classes binary, n binary")
    lists = texts.select("_portion", *kept, "_sizes").schema
    looked_up = texts.mapInArrow(look_up, lists.add("_logs", "binary").add("_classes", "binary").add("_open", "binary"))
    schema = StructType([StructField(c, texts.schema[c].dataType.elementType) for c in kept])
    schema = schema.add("n_tokens", "long").add("n_known", "long").add("_logs", "double").add("_classes", "binary")
    return saved(looked_up.groupBy("_portion").cogroup(answers.groupBy("_portion")).applyInArrow(resolve, schema), "classed-texts")


def _class_pairs(packed: pa.Array, end: int) -> np.ndarray:
    """The class before each token and its own, as one number; every text ends with an end, which the next one follows."""
    of = np.frombuffer(bytes([end]) + b"".join(packed.to_pylist()), np.uint8)
    return of[:-1].astype(np.int32) * (CLASSES + 1) + of[1:]


def count_classes(texts: DataFrame, end: int) -> np.ndarray:
    """How often each class follows each other in ``classed_texts``; ``end`` is the class of a text's end."""
    cells = (CLASSES + 1) ** 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in (b.slice(i, _TEXTS) for b in batches for i in range(0, len(b), _TEXTS)):
            total += np.bincount(_class_pairs(batch["_classes"], end), minlength=cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], ["cell", "n"])

    between = np.zeros(cells)
    for r in texts.select("_classes").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        between[r["cell"]] = r["n"]
    return between.reshape(CLASSES + 1, CLASSES + 1)


def class_weights(between: np.ndarray, words: np.ndarray, mass: float) -> np.ndarray:
    """log10 of each class's weight after each other; with log10 of a word's count it gives the word's probability.

    The last class is that of words not seen in training, which has no counts; after it, classes are as frequent as overall.
    """
    follow = between.copy()
    follow[CLASSES] = follow.sum(0)
    follow += SMOOTH
    follow /= follow.sum(1, keepdims=True)
    within = 1 / (between.sum(0) + SMOOTH * np.maximum(np.append(words, 1), 1))
    return np.log10(MIX * follow * within + (1 - MIX) / mass)


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where the column ``held_out`` is false and score every row.

    Returns one row per input row: ``id_column``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score`` (log10 probability by word frequency alone and by
    the model) and ``perplexity``.  NULL and empty texts have one token, their end.
    With nothing to learn from, both scores are 0.
    """
    rows = docs.select(F.col(id_column).alias("_id"), held_out.alias("_held_out"), F.col(text).alias("_text"))
    # No portion has texts of both kinds.
    both = numbered(rows.where("not _held_out")).union(numbered(rows.where("_held_out")))
    portions = saved(both.withColumn("_portion", F.uuid()), "numbered-texts", "zstd")
    training = portions.where("not _held_out[0]")
    counts = saved(count_words(training), "word-counts")
    if not counts.where("n > 0").head(1):
        discard(portions, counts)
        size, nothing = F.regexp_count(F.coalesce("_text", F.lit("")), F.lit(WORD)).cast("long") + 1, F.lit(0).cast("long")
        rows = rows.select(F.col("_id").alias(id_column), F.col("_held_out").alias("held_out"), size.alias("n_tokens"), nothing.alias("n_known"), nothing.alias("train_tokens"))
        return rows.withColumns({"base_score": F.lit(0.0), "score": F.lit(0.0), "perplexity": F.lit(1.0)})
    train_tokens, vocabulary = counts.agg(F.sum("n"), F.count("*")).first()
    mass = train_tokens + SMOOTH * (vocabulary + 1)
    frequent, known, words = cluster(training, counts)
    classed = classed_texts(portions, frequent, known)
    discard(portions)
    end = int(frequent.classes[0])
    weight = class_weights(count_classes(classed.where("not _held_out"), end), words, mass).ravel()

    @F.arrow_udf("double")
    def weigh(packed: pa.Array) -> pa.Array:
        """The sum of the weights of each text's tokens."""
        out = [np.zeros(0)]
        for part in (packed.slice(i, _TEXTS) for i in range(0, len(packed), _TEXTS)):
            starts = np.append(0, np.cumsum(pc.binary_length(part).to_numpy())[:-1])
            out.append(np.add.reduceat(weight[_class_pairs(part, end)], starts))
        return pa.array(np.concatenate(out))

    return classed.select(
        F.col("_id").alias(id_column),
        F.col("_held_out").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("_logs") - F.col("n_tokens") * F.lit(math.log10(mass))).alias("base_score"),
        (F.col("_logs") + weigh("_classes")).alias("score"),
    ).withColumn(
        "perplexity",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a model of nine tenths of them."""
    return score_texts(read_documents(spark, data_dir, "doc_id", "text"), id_remainder("doc_id", 10) == 0)
