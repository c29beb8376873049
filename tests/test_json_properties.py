"""The span-preserving JSON editor agrees with edits made on parsed documents."""

import copy
import hashlib
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.json_text import cut, split_path
from tidemark.operators import json_ops

KEYS = st.sampled_from(["a", "b", "c", "k.d", "é", "x y"])
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=6), st.floats(allow_nan=False, allow_infinity=False, width=32))
DOCS = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(KEYS, inner, max_size=4)), max_leaves=12)
SEPARATORS = st.sampled_from([(",", ":"), (", ", ": "), (" ,", " : ")])


def remove(text, path):
    pieces = cut(text, [split_path(path)], members=True)
    return text if pieces is None else "".join(t for t, n in pieces if n is None)


def redact(text, path, prefix):
    pieces = cut(text, [split_path(path)])
    return text if pieces is None else "".join(t if n is None else f'"{prefix} {hashlib.sha256(t.encode()).hexdigest()}"' for t, n in pieces)


def paths_of(doc, prefix=()):
    """Every (path segments) addressing a value inside containers."""
    if isinstance(doc, dict):
        for k, v in doc.items():
            yield prefix + (k,)
            yield from paths_of(v, prefix + (k,))
    elif isinstance(doc, list):
        for i, v in enumerate(doc):
            yield prefix + (str(i),)
            yield from paths_of(v, prefix + (str(i),))


def render(segs):
    return ".".join(s.replace(".", "\\.") for s in segs)


def get(doc, segs):
    for s in segs:
        doc = doc[int(s)] if isinstance(doc, list) else doc[s]
    return doc


def parent_and_key(doc, segs):
    parent = get(doc, segs[:-1])
    last = segs[-1]
    return parent, (int(last) if isinstance(parent, list) else last)


@settings(max_examples=300, deadline=None)
@given(DOCS.filter(lambda d: isinstance(d, (dict, list))), SEPARATORS, st.data())
def test_remove_matches_deleting_from_parsed(doc, seps, data):
    paths = list(paths_of(doc))
    if not paths:
        return
    segs = data.draw(st.sampled_from(paths))
    text = json.dumps(doc, separators=seps, ensure_ascii=False)
    out = remove(text, render(segs))
    expected = copy.deepcopy(doc)
    parent, key = parent_and_key(expected, segs)
    del parent[key]
    assert json.loads(out) == expected


@settings(max_examples=300, deadline=None)
@given(DOCS.filter(lambda d: isinstance(d, (dict, list))), SEPARATORS, st.data())
def test_redact_matches_hashing_the_raw_value(doc, seps, data):
    paths = list(paths_of(doc))
    if not paths:
        return
    segs = data.draw(st.sampled_from(paths))
    text = json.dumps(doc, separators=seps, ensure_ascii=False)
    out = redact(text, render(segs), "P")
    expected = copy.deepcopy(doc)
    parent, key = parent_and_key(expected, segs)
    raw = json.dumps(get(doc, segs), separators=seps, ensure_ascii=False)
    parent[key] = "P " + hashlib.sha256(raw.encode("utf-8")).hexdigest()
    assert json.loads(out) == expected


def upper_all(v):
    if isinstance(v, str):
        return v.upper()
    if isinstance(v, list):
        return [upper_all(x) for x in v]
    if isinstance(v, dict):
        return {k.upper(): upper_all(x) for k, x in v.items()}
    return v


def edited(spark, docs, edit):
    """Pairs of each document and what the edit of a table makes of its text."""
    texts = [(i, json.dumps(d, separators=s, ensure_ascii=i % 2 == 0)) for i, (d, s) in enumerate(docs)]
    rows = edit(spark.createDataFrame(texts, "i int, d string")).orderBy("i").collect()
    return [(d, r["d"]) for (d, _), r in zip(docs, rows, strict=True)]


MANY = st.lists(st.tuples(DOCS, SEPARATORS), min_size=30, max_size=60)
IN_SPARK = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@IN_SPARK
@given(MANY)
def test_whole_document_case_matches_parsed(spark, docs):
    for doc, out in edited(spark, docs, lambda df: json_ops.change_case_json(df, "d", "upper")):
        if not (isinstance(doc, dict) and len({k.upper() for k in doc}) != len(doc)):
            assert json.loads(out) == upper_all(doc)


@IN_SPARK
@given(MANY)
def test_sanitize_is_idempotent_and_keeps_values(spark, docs):
    def values(v):
        if isinstance(v, dict):
            return [values(x) for x in v.values()]
        if isinstance(v, list):
            return [values(x) for x in v]
        return v

    def keys(v):
        inner = v.values() if isinstance(v, dict) else v if isinstance(v, list) else []
        return [*(v if isinstance(v, dict) else []), *(k for x in inner for k in keys(x))]

    once = edited(spark, docs, lambda df: json_ops.sanitize_json_keys(df, ["d"]))
    twice = edited(spark, docs, lambda df: json_ops.sanitize_json_keys(json_ops.sanitize_json_keys(df, ["d"]), ["d"]))
    assert once == twice
    for doc, out in once:
        # Keys that become equal are all kept in the text, so the pairs are compared.
        pairs = json.loads(out, object_pairs_hook=lambda p: {(i, k): v for i, (k, v) in enumerate(p)})
        assert values(pairs) == values(doc)
        assert [k for _, k in keys(pairs)] == [re.sub("[^A-Za-z0-9_]", "_", k) for k in keys(doc)]


@settings(max_examples=200, deadline=None)
@given(DOCS, SEPARATORS)
def test_untouched_documents_come_back_byte_for_byte(doc, seps):
    text = json.dumps(doc, separators=seps, ensure_ascii=False)
    assert remove(text, "no_such_key.deeper") == text
    assert redact(text, "no_such_key", "P") == text
