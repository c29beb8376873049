"""Odd cases of the class-based language model; the texts are made up for the tests."""

import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import class_lm


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = class_lm.score_texts(rows, F.lit(True)).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in got] == [(3, 0, 0, 0.0, 0.0), (1, 0, 0, 0.0, 0.0)]


def test_frequent_words_with_like_neighbours_share_a_class(spark):
    texts = [f"{a} {b}" for a in ("red", "blue", "green") for b in ("car", "house", "tree")] * 4
    rows = spark.createDataFrame([(t,) for t in texts], "_text string")
    head = [class_lm.END, b"red", b"blue", b"green", b"car", b"house", b"tree"]
    neighbours = class_lm.count_neighbours(rows, head)
    classes = class_lm.exchange_classes(class_lm.neighbour_lists(neighbours, len(head)), len(head), classes=4)[0].tolist()
    assert len(set(classes[1:4])) == 1 and len(set(classes[4:])) == 1 and len(set(classes)) == 3


def test_less_frequent_words_join_the_class_of_words_with_like_neighbours(spark):
    texts = [f"{a} {b}" for a in ("red", "blue") for b in ("car", "house")] * 4 + ["pink car", "pink house", "red tent", "blue tent"]
    rows = spark.createDataFrame([(t,) for t in texts], "_text string")
    head = [class_lm.END, b"red", b"blue", b"car", b"house"]
    neighbours = class_lm.count_neighbours(rows, head)
    classes, between = class_lm.exchange_classes(class_lm.neighbour_lists(neighbours, len(head)), len(head), classes=3)
    got = {r["word"]: r["class"] for r in class_lm.classes_by_frequent_neighbours(neighbours, classes, between).collect()}
    assert got == {class_lm.word_number(b"pink"): classes[1], class_lm.word_number(b"tent"): classes[3]}


def test_scores_match_counting_the_classes_text_by_text(spark, monkeypatch):
    """All words get their classes from the model; its scores are then worked out again token by token."""
    monkeypatch.setattr(class_lm, "HEAD", 3)
    texts = ["a b a c", "B d  a", "", None, "e f g a b", "a b zz", "é a\tb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("held", F.col("doc_id") >= 5)
    words = [[*(t or "").lower().split(), ""] for t in texts]
    training = [w for t in words[:5] for w in t]
    counts = {w: training.count(w) for w in training}
    mass = len(training) + 0.1 * (len(counts) + 1)

    kept = rows.where("not held").select(F.col("text").alias("_text"))
    frequent, known, sizes = class_lm.cluster(kept, class_lm.saved(class_lm.count_words(kept), "word-counts"))
    of = {w.decode(): int(frequent.classes[i]) for w, i in frequent.head.items()} | {bytes(r["word"]).decode(): r["class"] for r in known.collect()}
    assert set(of) == set(counts) and sizes.tolist() == [list(of.values()).count(c) for c in range(class_lm.CLASSES)]
    pairs = [(of[a], of[b]) for t in words[:5] for a, b in zip(["", *t], t)]

    def probability(before, word):
        c, n = of.get(word), counts.get(word, 0) + 0.1
        b = of.get(before)
        after = [q for p, q in pairs if b is None or p == b]
        follow = (after.count(c) + 0.1) / (len(after) + 0.1 * (class_lm.CLASSES + 1))
        size = 1 if c is None else max(1, list(of.values()).count(c))
        return 0.9 * follow * n / (sum(q == c for _, q in pairs) + 0.1 * size) + 0.1 * n / mass

    got = class_lm.score_texts(rows, F.col("held")).orderBy("doc_id").collect()
    for r, t in zip(got, words, strict=True):
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in counts for w in t), len(training))
        assert abs(r["base_score"] - sum(math.log10((counts.get(w, 0) + 0.1) / mass) for w in t)) < 1e-9
        assert abs(r["score"] - sum(math.log10(probability(a, b)) for a, b in zip(["", *t], t))) < 1e-9


def test_texts_are_split_once_with_a_list_of_words_for_each_portion(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "PORTION", 12)
    texts = ["b A b", " a\x0b\tC\x1cc\r\n", None, "", "  ", "\u00c9 b a", "a a a a a a a a a a"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, _text string").coalesce(1)
    found, portions = {}, class_lm.numbered(rows).collect()
    for r in portions:
        words = bytes(r["_words"]).split(b" ")
        assert len(set(words)) == len(words)
        tokens = [words[i] for i in np.frombuffer(r["_tokens"], np.int32)]
        ends = np.cumsum(np.frombuffer(r["_sizes"], np.int32)).tolist()
        found |= {i: tokens[a:b] for i, a, b in zip(r["id"], [0, *ends], ends, strict=False)}
    assert len(portions) > 1
    assert found == {i: [*(t or "").encode().lower().split(), class_lm.END] for i, t in enumerate(texts)}


def test_classes_do_not_depend_on_how_words_are_dealt_out(spark, monkeypatch):
    texts = [f"{a} {b}" for a in ("red", "blue", "green") for b in ("car", "house", "tree")] * 4 + ["pink car", "pink house", "red tent", "blue tent"]
    rows = spark.createDataFrame([(t,) for t in texts], "_text string")
    head = [class_lm.END, b"red", b"blue", b"green", b"car", b"house", b"tree"]
    got = []
    for parts in (1, 3, 1024):
        monkeypatch.setattr(class_lm, "PARTS", parts)
        neighbours = class_lm.count_neighbours(rows, head)
        classes, between = class_lm.exchange_classes(class_lm.neighbour_lists(neighbours, len(head)), len(head), classes=4)
        others = class_lm.classes_by_frequent_neighbours(neighbours, classes, between).collect()
        got.append((classes.tolist(), between.tolist(), sorted(map(tuple, others))))
    assert got[0] == got[1] == got[2] and len(got[0][2]) == 2
