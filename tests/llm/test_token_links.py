"""Token links against a comparison of all ranges, with the tokenizers' own libraries; the texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tidemark.llm import token_links

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in (token_links.BYTE_MODEL, token_links.PIECE_MODEL)]


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeéß京🎉'1.\n", k=rng.randint(1, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(40)]
    return [*texts, texts[0], None, "", " ", "  a", "▁ not kept", "<|endoftext|></s><s> <unk>", "ﬁ ① \x00 \r\n\t", "the cat " * 2000, "x" * 3000, " " * 3000, "  a b"]


def tokenized(texts):
    """Ids and byte ranges, as the libraries give them."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = token_links._byte_of_letter()
    for text in texts:
        if not text:
            yield [], []
            continue
        found = first.encode(f" {text}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        b = [(i, bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in second.encode(text) for p in [second.id_to_piece(i)]]
        whole = f" {text}".encode()
        yield (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def ranges(tokens):
    at = 0
    for i, token in tokens:
        yield i, at, at + len(token)
        at += len(token)


def compared(texts):
    linked, rows = [], []
    for a, b in tokenized(texts):
        a, b = list(ranges(a)), list(ranges(b))
        starts, links = 0, []
        for i, start, stop in a:
            while starts < len(b) and b[starts][2] <= start:
                starts += 1
            at = starts
            while at < len(b) and b[at][1] < stop:
                links.append((i, b[at][0]))
                at += 1
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, at, bt = [], 0, 0
        for end in ends:
            parts = []
            for row, place in ((a, at), (b, bt)):
                stop = place
                while stop < len(row) and row[stop][2] <= end:
                    stop += 1
                parts.append((",".join(str(i) for i, *_ in row[place:stop]), stop))
            at, bt = parts[0][1], parts[1][1]
            groups.append(f"{parts[0][0]}|{parts[1][0]}")
        linked.append(links)
        rows.append((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(pair for links in linked for pair in set(links))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    return [(*row[:4], sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), row[4]) for row, links in zip(rows, linked)]


@pytest.mark.parametrize(("frequent", "stretch"), [(1 << 19, 512), (50, 3)])
def test_links_equal_all_overlapping_ranges(spark, frequent, stretch, monkeypatch):
    monkeypatch.setattr(token_links, "FREQUENT", frequent)
    monkeypatch.setattr(token_links, "STRETCH", stretch)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    got = {r[0]: tuple(r)[1:] for r in token_links.link_tokens(rows, *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == compared(texts)


def test_rows_without_an_id_and_an_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in token_links.link_tokens(rows, *FILES).collect()) == [(0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert token_links.link_tokens(rows.limit(0), *FILES).collect() == []
