"""Span-preserving JSON edits on small fixture documents, odd spacing included."""

import hashlib
import json

from tidemark.operators import json_ops


def edited(spark, edit, *docs):
    """The documents after an edit of the table whose column ``d`` holds them."""
    rows = spark.createDataFrame(list(enumerate(docs)), "i int, d string")
    return [r["d"] for r in edit(rows).orderBy("i").collect()]


def remove(spark, text, paths):
    return edited(spark, lambda df: json_ops.remove_json_paths(df, [f"d.{p}" for p in paths]), text)[0]


def redact(spark, text, paths, prefix):
    return edited(spark, lambda df: json_ops.obfuscate_json_paths(df, [f"d.{p}" for p in paths], prefix), text)[0]


def upper(spark, text, paths):
    return edited(spark, lambda df: json_ops.change_case_json_paths(df, [f"d.{p}" for p in paths], "upper"), text)[0]


DOC = '{"foo":{"bar":["a","b","c"]},"hello":"world"}'


def test_remove_index_and_key(spark):
    assert remove(spark, DOC, ["foo.bar.0", "hello"]) == '{"foo":{"bar":["b","c"]}}'


def test_redact_hashes_raw_text_with_quotes(spark):
    out = json.loads(redact(spark, DOC, ["foo.bar.0"], "Redacted |"))
    assert out["foo"]["bar"][0] == "Redacted | ac8d8342bbb2362d13f0a559a3621bb407011368895164b628a54f7fc33fc43c"
    assert out["foo"]["bar"][1:] == ["b", "c"]


def test_upper_case_paths_and_whole_document(spark):
    assert upper(spark, DOC, ["foo.bar.0", "foo.bar.1", "hello"]) == '{"foo":{"bar":["A","B","c"]},"hello":"WORLD"}'
    assert edited(spark, lambda df: json_ops.change_case_json(df, "d", "upper"), DOC)[0] == '{"FOO":{"BAR":["A","B","C"]},"HELLO":"WORLD"}'


def test_whole_document_case_keeps_literals_valid(spark):
    (out,) = edited(spark, lambda df: json_ops.change_case_json(df, "d", "upper"), '{"ok":true,"n":null,"x":1.50,"s":"stra\\u00dfe"}')
    assert out == '{"OK":true,"N":null,"X":1.50,"S":"STRASSE"}'
    json.loads(out)


def test_wildcards(spark):
    doc = '{"top_foo":[{"foo":"x","keep":1},{"foo":"y","keep":2}],"other":3}'
    assert remove(spark, doc, ["top_foo.#.foo"]) == '{"top_foo":[{"keep":1},{"keep":2}],"other":3}'
    red = json.loads(redact(spark, doc, ["top_foo.#.foo"], "R"))
    assert red["top_foo"][0]["foo"] == red["top_foo"][1]["foo"]
    assert red["top_foo"][0]["foo"] == "R " + hashlib.sha256(b'["x","y"]').hexdigest()
    assert remove(spark, '[{"env":[{"name":1,"value":2}]}]', ["#.env.#.value"]) == '[{"env":[{"name":1}]}]'
    nested = '{"a":[{"b":[{"c":1,"d":2}]},{"b":[{"c":3}]}]}'
    assert remove(spark, nested, ["a.#.b.#.c"]) == '{"a":[{"b":[{"d":2}]},{"b":[{}]}]}'


def test_removal_keeps_spacing_and_separators(spark):
    assert remove(spark, '{"a":1, "b":2 ,"c":3}', ["b", "c"]) == '{"a":1}'
    assert remove(spark, '{"a":1, "b":2 ,"c":3}', ["a", "c"]) == '{"b":2}'
    assert remove(spark, '{ "a" : 1 }', ["a"]) == "{  }"
    assert remove(spark, '{"a":{"b":1},"c":2}', ["a", "a.b"]) == '{"c":2}'


def test_missing_paths_invalid_json_and_null_pass_through(spark):
    assert remove(spark, DOC, ["nope.x", "foo.bar.9"]) == DOC
    assert redact(spark, "not json {", ["a"], "R") == "not json {"
    assert upper(spark, None, ["a"]) is None


def test_sanitize_keys_at_every_depth_and_is_idempotent(spark):
    # made-up keys with characters a file sink would reject
    doc = '{"ta.rget*": "localhost**", "x":[{"a-b":{"c d":1}}]}'
    (once,) = edited(spark, lambda df: json_ops.sanitize_json_keys(df, ["d"]), doc)
    assert once == '{"ta_rget_": "localhost**", "x":[{"a_b":{"c_d":1}}]}'
    assert edited(spark, lambda df: json_ops.sanitize_json_keys(df, ["d"]), once) == [once]


def test_escaped_dot_in_path(spark):
    assert remove(spark, '{"a.b":1,"a":{"b":2}}', ["a\\.b"]) == '{"a":{"b":2}}'


def test_strip_nul_only_in_values(spark):
    assert edited(spark, lambda df: json_ops.strip_nul(df, ["d"]), '{"k\\u0000":"x\\u0000y","z":"\\\\u0000"}') == ['{"k\\u0000":"xy","z":"\\\\u0000"}']


def test_whole_document_edits_leave_other_text_alone(spark):
    # made-up texts that are not one JSON document, though parsers that allow more would take some of them
    broken = [None, "", "not json {", '{"a-b":"x"', "{'a-b':'x'}", '{"a-b":"x"} {"a-b":"y"}', '{"a-b":"x"}] junk', '"a-b",0] junk', '{"a-b":"x\ty"}', '{"a-b":"\\q"}']
    assert edited(spark, lambda df: json_ops.change_case_json(df, "d", "upper"), *broken) == broken
    assert edited(spark, lambda df: json_ops.sanitize_json_keys(df, ["d"]), *broken) == broken


def test_escapes_and_repeated_keys_in_whole_document_edits(spark):
    docs = [r'{"a\n":"\ud801\udc28 \"q\" \\n","a\n":"\u00e9"}', r'{"\u0041\ud83d\ude00" : 1e5}', '{"a":"' + "x" * 100_000 + r"\n" * 50_000 + '"}']
    changed = edited(spark, lambda df: json_ops.change_case_json(df, "d", "upper"), *docs)
    assert changed == [r'{"A\n":"\ud801\udc28 \"Q\" \\N","A\n":"É"}', docs[1], '{"A":"' + "X" * 100_000 + r"\n" * 50_000 + '"}']
    assert edited(spark, lambda df: json_ops.sanitize_json_keys(df, ["d"]), *docs) == [docs[0].replace(r"a\n", "a_"), '{"A_" : 1e5}', docs[2]]
