"""Training and mixing use whole texts, and only rows with a near copy are dropped; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from tidemark.llm import language_id, mixing, quality, simhash

COLUMNS = "doc_id long, text string, source string"


def test_long_labelled_documents_are_learnt_from_throughout(spark):
    """Junk far down in long documents reaches the training sample."""
    text = "good line\n" * 2000 + "junk junk junk\n" * 2000
    docs = spark.createDataFrame([(i, text, "a") for i in range(60)], COLUMNS)
    labels = docs.select("doc_id", F.lit(0).alias("quality"))
    texts, _ = quality.sample_labelled(docs, labels, "doc_id", "text", "quality")
    assert any("junk" in t for t in texts) and any("good" in t for t in texts)
    assert all(len(t) <= quality.TRAINING_CHARS and t.startswith(("good line", "junk junk")) for t in texts)


def test_excerpts_in_other_scripts_are_used_whole(monkeypatch):
    seen = []
    monkeypatch.setattr(language_id.Network, "train", lambda self, rows, *rest: seen.append(rows.shape))
    cut = language_id._windows
    monkeypatch.setattr(language_id, "_windows", lambda texts, size: seen.append(sum(map(len, texts))) or cut(texts, size))
    language_id.fit(["\u4eac" * language_id.EXCERPT_CHARS, "a" * 10], ["zh", "en"])
    assert seen[0] == 3 * language_id.EXCERPT_CHARS + 10


def test_mixed_documents_stay_whole_unless_very_large(spark):
    rng = random.Random(2)
    many = [(i, "\n".join(["w x"] * rng.randint(1, 5)), "many") for i in range(500)]
    docs = spark.createDataFrame([*many, (900, "a b\nc  d\te f", "one")], COLUMNS)
    mixed = mixing.mix(docs, (1, 1), 0.51, 2).cache()
    texts = {i: t for i, t, _ in [*many, (900, "a b\nc  d\te f", "one")]}
    out = mixing.repeat_documents(mixed).collect()
    assert all(r["text"] == texts[r["doc_id"]] for r in out if r["source"] == "many")
    large = mixing.mix(docs.where("source = 'one'"), (1,), 0.5, 2)
    assert [r["text"] for r in mixing.repeat_documents(large).collect()] == ["a b\nc"]


def test_a_row_without_a_copy_stays_whatever_its_id(spark):
    same = " ".join(f"w{i}" for i in range(50))
    other = " ".join(f"v{i}" for i in range(50))
    docs = spark.createDataFrame([(1, same, "a"), (2, same, "a"), (2, other, "a"), (None, same, "b")], COLUMNS)
    assert sorted((r["doc_id"], r["text"]) for r in simhash.drop_near_copies(docs).collect()) == [(1, same), (2, other)]
