"""The training-text operators against brute force, on small rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import class_lm, exact_dedup, fingerprints, language_id, mixing, pieces, quality, simhash, substring_dedup, tool_chat

COLUMNS = "doc_id long, text string, lang string, source string, kept string"


def made_up_documents():
    """Random words, with copies, near copies, a shared passage, odd rows and a column that clashes with results."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n "), texts[1] + " x", f"{texts[2]} {passage} {texts[3]}", f"{passage} {texts[4]}", "a b " * 40]
    texts += [None, "", " \t", "é▁ 北京  🎉\n", "x" * 5000, "W " * 3000]
    return [(i, t, "en" if i % 2 else "de", None if i % 9 == 0 else f"s{i % 4}", "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), COLUMNS).cache()


def words(text):
    return (text or "").encode().split()


def test_exact_copies(docs):
    groups = {}
    for i, text, *_ in made_up_documents():
        plain = text or ""
        for c in "\t\n\r\x0b\x0c":
            plain = plain.replace(c, " ")
        while "  " in plain:
            plain = plain.replace("  ", " ")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(i)
    want = sorted((i, min(g), len(g), i == min(g), sha) for sha, g in groups.items() for i in g)
    assert sorted(map(tuple, exact_dedup.copy_groups(docs).collect())) == want
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(min(g) for g in groups.values())


def test_rows_that_repeat_an_id_leave_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    assert exact_dedup.copy_groups(rows).where("kept").count() == 2


def test_near_copies_are_components_of_close_fingerprints(docs):
    rows = simhash.near_copies(docs).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    assert prints == {i: simhash.simhash(t) for i, t, *_ in made_up_documents()}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= simhash.MAX_BITS:
                    label[a] = label[b] = min(label[a], label[b])
    assert {r["doc_id"]: r["component_id"] for r in rows} == label


def test_pigeonring_loses_no_near_pair():
    rng = random.Random(5)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 3):
            b ^= 1 << bit
        pair = np.array([a], np.uint64), np.array([b], np.uint64)
        assert any(simhash._near(*pair, ring)[0, 0] for ring in range(simhash.SEGMENTS))


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeated_passages(docs, crowded, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    seen, want = set(), {}
    for i, text, *_ in made_up_documents():
        w = words(text)
        keep = [True] * len(w)
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            if window in seen:
                keep[s : s + 20] = [False] * 20
            seen.add(window)
        want[i] = (len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep, strict=True) if k).decode())
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(docs).collect()} == want


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs, (3, 1, 2), 1.5, 2).select("row.source", "size", "source_size", "target", "taken").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight, capped, total = dict(zip(names, [3, 1, 2, 3, 1], strict=True)), set(), 1.5 * sum(sizes.values())
    while True:
        level = (total - sum(2 * sizes[s] for s in capped)) / (sum(weight[s] for s in names if s not in capped) or 1)
        over = {s for s in names if s not in capped and level * weight[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for s in names:
        assert math.isclose(targets[s], 2 * sizes[s] if s in capped else level * weight[s])
        assert abs(taken[s] - targets[s]) <= 1
    mixed = mixing.repeat_documents(mixing.mix(docs, (3, 1, 2), 1.5, 2))
    assert mixed.columns == docs.columns
    assert sum(len(words(r["text"])) for r in mixed.collect()) == sum(taken.values())


def test_fingerprints_estimate_weighted_overlap(docs):
    rows = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(docs, ["doc_id"], "text", 64).collect()}
    assert len(rows) == docs.count()
    assert rows[0] == rows[60] == rows[61]
    bags = {i: Counter(words(t)) for i, t, *_ in made_up_documents()}
    for a, b in ((1, 62), (2, 63), (4, 64), (5, 6)):
        same = sum(rows[a][k : k + 4] == rows[b][k : k + 4] for k in range(0, 256, 4)) / 64
        assert abs(same - (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total()) < 5 * fingerprints.standard_error(64)


def test_base_score_is_word_frequency(docs):
    rows = {r["doc_id"]: r for r in class_lm.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    texts = {i: [w.lower() for w in words(t)] + [b""] for i, t, *_ in made_up_documents()}
    seen = Counter(w for i, t in texts.items() if i % 5 for w in t)
    mass = seen.total() + 0.1 * (len(seen) + 1)
    for i, text in texts.items():
        assert math.isclose(rows[i]["base_score"], sum(math.log10((seen[w] + 0.1) / mass) for w in text), rel_tol=1e-9)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(text), sum(w in seen for w in text))


def test_infrequent_words_have_classes_of_their_own(spark):
    # Made-up words: all infrequent ones end alike, but half of them follow "the" and half follow "he".
    rng = random.Random(4)
    common = [f"w{i}" for i in range(4200)] * 4
    rng.shuffle(common)
    texts = [" ".join(common[i : i + 100]) for i in range(0, len(common), 100)]
    texts += [f"the n{i}zz . he v{i}zz ." for i in range(60)] * 3
    held_out = [f"{first} {kind}{i}zz ." for i in range(20) for first, kind in (("the", "n"), ("the", "v"))]
    docs = spark.createDataFrame(list(enumerate(texts + held_out)), "doc_id long, text string")
    rows = {r["doc_id"] - len(texts): r for r in class_lm.score_texts(docs, F.col("doc_id") >= len(texts)).where("held_out").collect()}
    for i in range(0, 40, 2):
        assert math.isclose(rows[i]["base_score"], rows[i + 1]["base_score"])
        assert rows[i]["score"] > rows[i + 1]["score"] + 0.5


def test_language_from_bytes(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(("the cat runs", "with that"), k=9)) if i % 2 else " ".join(rng.choices(("der Hund läuft", "und nicht"), k=9)), "en" if i % 2 else "de") for i in range(80)]
    rows += [(80, None, "en"), (81, "123 !", "de"), (82, "", None)]
    out = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 == 2).collect()
    for r in out:
        assert r["lang_pred"] == (rows[r["doc_id"]][2] if r["doc_id"] < 80 else "und")


def test_quality_of_lines(spark):
    rng = random.Random(2)
    line = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(12))
    rows = [(i, "\n".join(line() if i % 2 else line().upper().replace(" ", "!! ") for _ in range(4))) for i in range(60)] + [(60, None), (61, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(60, None)], "doc_id long, quality int")
    out = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels, F.col("doc_id") % 5 == 0, 0.3).collect()
    assert all(r["predicted"] == r["doc_id"] % 2 for r in out if r["doc_id"] < 60)
    assert all(0 <= r["score"] <= 1 for r in out) and len(out) == 62


def test_segmentations_are_distinct_and_decode(docs):
    out = pieces.sample_segmentations(docs, pieces.default_model(), samples=3).collect()
    assert all(r["exact"] for r in out)
    assert len({(r["doc_id"], tuple(r["pieces"])) for r in out}) == len(out)
    assert {r["doc_id"] for r in out} == {i for i, *_ in made_up_documents()}


def test_inclusion_scores_are_unbiased():
    vocabulary = pieces.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    n = 4000
    found = pieces.encode(vocabulary, ["ab cd ef"] * n, np.arange(n, dtype=np.uint64), 3)
    assert abs(sum(math.exp(p - q) for row in found for _, p, q in row) / n - 1) < 0.01


def test_tool_calls_are_linked_and_checked(spark):
    # Made-up chat turns: a result logged before its call, a bad argument, an unknown tool and an orphan.
    rows = [
        (1, 0, "user", "hi", None, None), (1, 1, "tool", "42", "a", None), (1, 2, "assistant", '{"n": 1, "w": "x"}', "a", "f"),
        (1, 3, "assistant", '{"n": "1"}', "b", "f"), (1, 4, "assistant", "{}", "c", "g"), (1, 5, "tool", "?", "z", None), (1, 6, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string")
    tools = spark.createDataFrame([("f", [("w", "string", True), ("n", "integer", False)])], "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    out = tool_chat.format_messages(tool_chat.link_calls(messages, tools)).orderBy("place", "turn").collect()
    assert [(r["turn"], r["status"], r["errors"]) for r in out] == [
        (0, "ok", []), (2, "ok", []), (1, "ok", []), (3, "invalid", ["missing w", "mistyped n"]), (4, "unknown tool", []), (5, "orphan", []), (6, "ok", []),
    ]
    assert out[1]["message"] == '{"call":{"arguments":{"n":1,"w":"x"},"name":"f"},"call_id":"a","role":"assistant"}'


def test_list_and_object_arguments(spark):
    # Made-up arguments of a tool that takes a list and an object.
    calls = ['{"ids": [1, 2], "where": {"a": 1}}', '{"ids": [], "where": {}}', '{"ids": {"a": 1}, "where": [1]}']
    parameters = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type"), F.lit(True).alias("required")) for n, t in (("ids", "array"), ("where", "object"))])
    rows = spark.createDataFrame(list(enumerate(calls)), "n int, text string").select("n", tool_chat.argument_errors(F.col("text"), parameters).alias("errors"))
    assert {r["n"]: r["errors"] for r in rows.collect()} == {0: [], 1: [], 2: ["mistyped ids", "mistyped where"]}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    fold = F.col("doc_id") % 2 == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        exact_dedup.copy_groups(empty), simhash.near_copies(empty), substring_dedup.remove_repeats(empty), mixing.mix(empty, (1,), 1.5, 2),
        fingerprints.fingerprint(empty, ["doc_id"], "text"), class_lm.score_texts(empty, fold), language_id.identify(empty, fold),
        quality.rate_documents(empty, labels, fold, 0.3), pieces.sample_segmentations(empty, pieces.default_model()),
    ]
    assert [r.count() for r in results] == [0] * len(results)
