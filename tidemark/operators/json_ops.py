"""JSON column operators.

Documents are kept as text so that redaction can hash the exact bytes a
source delivered.  Edits of whole documents (case change, key sanitizing, NUL
stripping) cut the text into strings and what lies between them and change these
pieces with Spark's text functions; reads of declared keys (flattening) use Spark's
variant type.  Only edits at paths (remove, redact, case change) need an
Arrow-batched UDF that cuts the text at the paths' values, as no Spark function tells
where these stand; what becomes of the values is again left to Spark's functions.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json_text
from tidemark.functions.hashing import DEFAULT_PREFIX
from tidemark.functions.timestamps import parse_timestamp_text


def edit_paths(col: str, paths: list[str], edit, members: bool = False) -> Column:
    """Cut a JSON text at the values of ``paths`` and join what ``edit`` makes of the pieces.

    ``edit`` takes the array of pieces (``text``, and the number of its ``path`` or
    NULL) and returns an array of texts.  Text that is not JSON is returned unchanged.
    """
    split = [json_text.split_path(p) for p in paths]
    piece = pa.struct([("text", pa.string()), ("path", pa.int32())])

    @F.arrow_udf("array<struct<text string, path int>>")
    def pieces(docs: pa.Array) -> pa.Array:
        cuts = (None if doc is None else json_text.cut(doc, split, members) for doc in docs.to_pylist())
        return pa.array([c and [{"text": t, "path": n} for t, n in c] for c in cuts], pa.list_(piece))

    # The lambda gives the pieces a name, so that they are cut once however often the edit reads them.
    joined = F.transform(F.array(pieces(F.col(col))), lambda cut: F.array_join(edit(cut), ""))
    return F.coalesce(F.get(joined, F.lit(0)), F.col(col))


# Possessive, so that long strings neither backtrack nor exhaust the stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRICT_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
_SPACE = r"[ \t\n\r]*+"
#: An object key with its colon, another string, or the text up to the next string.
_PIECE = f'{_STRING}{_SPACE}:|{_STRING}|[^"]++'


def is_json(doc: Column) -> Column:
    """Whether a text is exactly one JSON document, nested at most 1,000 levels deep."""
    # The parser stops at the end of an array and allows single quotes and raw control characters.
    one = (F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1) & (F.json_array_length(F.concat(F.lit("["), doc, F.lit(",0]"))) == 2)
    return F.coalesce(one & ~F.regexp_replace(doc, _STRICT_STRING, "").rlike("[\"']"), F.lit(False))


def edit_strings(col: str, edit) -> Column:
    """Apply ``edit`` to each string of a JSON text, object keys with their colon; other text is returned unchanged."""
    doc = F.col(col)
    pieces = F.transform(F.regexp_extract_all(doc, F.lit(_PIECE), F.lit(0)), lambda p: F.when(p.startswith('"'), edit(p)).otherwise(p))
    return F.when(is_json(doc), F.array_join(pieces, "")).otherwise(doc)


def _string_case(text: Column, change) -> Column:
    """Change the case of a JSON string; escapes stay, but for those of letters that have the other case."""

    def part(p: Column) -> Column:
        letter = F.decode(F.unhex(F.substring(p, 3, 4)), "UTF-16BE")
        # Halves of a surrogate pair are no letters by themselves.
        escaped = F.when(p.rlike(r"^\\u[dD][89a-fA-F]"), p).otherwise(F.when(change(letter) == letter, p).otherwise(change(letter)))
        return F.when(p.startswith("\\u"), escaped).when(p.startswith("\\"), p).otherwise(change(p))

    parts = F.regexp_extract_all(text, F.lit(r"\\u[0-9a-fA-F]{4}|\\.|[^\\]++"), F.lit(0))
    return F.when(text.contains("\\"), F.array_join(F.transform(parts, part), "")).otherwise(change(text))


def _safe_key(text: Column) -> Column:
    """Replace the unsafe characters of an object key, given with its colon; an escape counts as the character it stands for."""
    key = F.regexp_extract(text, _STRING, 0)
    name = F.get_json_object(F.concat(F.lit('{"k":'), key, F.lit("}")), "$.k")
    safe = F.concat(F.lit('"'), F.regexp_replace(name, "[^A-Za-z0-9_]", "_"), F.lit('"'), F.regexp_extract(text, f"{_SPACE}:$", 0))
    return F.when(text.endswith(":") & ~text.rlike(f'^"[A-Za-z0-9_]*+"{_SPACE}:$'), safe).otherwise(text)


def _without_nul(text: Column) -> Column:
    """Remove the escaped NULs of a string value; a backslash that is itself escaped starts none."""
    return F.when(text.endswith(":"), text).otherwise(F.regexp_replace(text, r"(?<!\\)((?:\\\\)*+)\\u0000", "$1"))


def group_paths(df: DataFrame, paths) -> dict[str, list[str]]:
    """Split ``column.path`` names by column; unknown columns are ignored."""
    out: dict[str, list[str]] = {}
    for path in paths:
        parts = json_text.split_path(path)
        if len(parts) < 2 or parts[0] not in df.columns:
            continue
        rest = ".".join(p.replace(".", "\\.") for p in parts[1:])
        out.setdefault(parts[0], []).append(rest)
    return out


def _with_edits(df: DataFrame, edits: dict[str, Column]) -> DataFrame:
    return df.withColumns(edits) if edits else df


def remove_json_paths(df: DataFrame, paths) -> DataFrame:
    """Delete keys or array elements at ``column.path`` paths.

    All paths are resolved against the original document; NULL stays NULL and
    text that is not JSON passes unchanged.
    """
    grouped = group_paths(df, paths)

    def kept(pieces: Column) -> Column:
        return F.filter(pieces, lambda p: p["path"].isNull())["text"]

    return _with_edits(df, {c: edit_paths(c, ps, kept, members=True) for c, ps in grouped.items()})


def obfuscate_json_paths(df: DataFrame, paths, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Replace values at paths by the prefix and the SHA-256 of their raw JSON text.

    All matches of a path with ``#`` share one digest: that of the array of their raw texts.
    """
    grouped = group_paths(df, paths)
    start = F.lit(json.dumps(f"{prefix} ")[:-1])

    def redacted(pieces: Column, paths: list[str]) -> Column:
        def digest(number: int, path: str) -> Column:
            raw = F.array_join(F.filter(pieces, lambda p: p["path"] == number)["text"], ",")
            return F.sha2(F.concat(F.lit("["), raw, F.lit("]")) if "#" in json_text.split_path(path) else raw, 256)

        digests = F.array(F.array(*(digest(n, p) for n, p in enumerate(paths))))
        texts = F.transform(digests, lambda d: F.transform(pieces, lambda p: F.when(p["path"].isNull(), p["text"]).otherwise(F.concat(start, F.get(d, p["path"]), F.lit('"')))))
        return F.get(texts, F.lit(0))

    return _with_edits(df, {c: edit_paths(c, ps, lambda pieces, ps=ps: redacted(pieces, ps)) for c, ps in grouped.items()})


def obfuscate_json(df: DataFrame, column: str, key: str = "redacted") -> DataFrame:
    """Replace a whole document with ``{"<key>":"<sha256 of its text>"}``."""
    c = F.col(column)
    return df.withColumn(column, F.when(c.isNotNull(), F.concat(F.lit('{"' + key + '":"'), F.sha2(c, 256), F.lit('"}'))))


def _check_case(case: str) -> bool:
    if case not in ("upper", "lower", "uppercase", "lowercase"):
        raise ValueError(f"unknown case {case!r}")
    return case.startswith("upper")


def change_case_json_paths(df: DataFrame, paths, case: str) -> DataFrame:
    """Change the case of string values at paths; other values stay."""
    change = F.upper if _check_case(case) else F.lower

    def changed(pieces: Column) -> Column:
        return F.transform(pieces, lambda p: F.when(p["path"].isNotNull() & p["text"].startswith('"'), _string_case(p["text"], change)).otherwise(p["text"]))

    return _with_edits(df, {c: edit_paths(c, ps, changed) for c, ps in group_paths(df, paths).items()})


def change_case_json(df: DataFrame, column: str, case: str) -> DataFrame:
    """Change the case of every key and string of a document, keeping it valid."""
    upper = _check_case(case)
    change = F.upper if upper else F.lower
    return df.withColumn(column, edit_strings(column, lambda p: _string_case(p, change)))


def sanitize_json_keys(df: DataFrame, columns) -> DataFrame:
    """Make keys safe for file sinks: non-word characters become ``_`` at any depth."""
    return _with_edits(df, {c: edit_strings(c, _safe_key) for c in columns if c in df.columns})


def strip_nul(df: DataFrame, json_columns=()) -> DataFrame:
    """Remove NUL characters from text columns and from JSON string values.

    Plain text columns use a JVM-side ``translate``; JSON columns drop the
    escaped NULs inside string values and never touch keys.
    """
    edits = {}
    for field in df.schema.fields:
        if not isinstance(field.dataType, T.StringType):
            continue
        if field.name in json_columns:
            edits[field.name] = edit_strings(field.name, _without_nul)
        else:
            edits[field.name] = F.translate(F.col(field.name), "\u0000", "")
    return _with_edits(df, edits)


# --- flattening ---------------------------------------------------------

FLAT_TYPES = {
    "bool": T.BooleanType(),
    "utf8": T.StringType(),
    "int64": T.LongType(),
    "float64": T.DoubleType(),
    "json": T.StringType(),
    "timestamp": T.TimestampType(),
    "uuid": T.StringType(),
}

_UUID = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def snake_case(name: str) -> str:
    """``isPublic`` -> ``is_public``, ``HTTPServer`` -> ``http_server``."""
    s = re.sub(r"[\s\-.]+", "_", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


def _snake_case_col(c: Column) -> Column:
    s = F.regexp_replace(c, r"[\s\-.]+", "_")
    s = F.regexp_replace(s, "([A-Z]+)([A-Z][a-z])", "$1_$2")
    s = F.regexp_replace(s, "([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(s)


def _typed_value(v: Column, raw_text: Column, type_name: str) -> Column:
    """Read a variant value as a declared type, NULL when the JSON type differs."""
    kind = F.schema_of_variant(v)
    is_int = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    is_number = is_int | kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE")
    if type_name == "bool":
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if type_name in ("utf8", "uuid", "timestamp"):
        s = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        if type_name == "uuid":
            return F.when(s.rlike(_UUID), F.lower(s))
        if type_name == "timestamp":
            return parse_timestamp_text(s)
        return s
    if type_name == "int64":
        whole_digits = F.split(F.try_variant_get(v, "$", "string"), r"\.").getItem(0)
        return (
            F.when(is_int, F.try_variant_get(v, "$", "bigint"))
            .when(kind.startswith("DECIMAL"), whole_digits.try_cast("bigint"))
            .when(is_number, F.try_variant_get(v, "$", "double").try_cast("bigint"))
        )
    if type_name == "float64":
        return F.when(is_number, F.try_variant_get(v, "$", "double"))
    if type_name == "json":
        nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
        return F.when(kind == "VOID", None).when(nested, F.coalesce(raw_text, F.to_json(v))).otherwise(F.to_json(v))
    raise ValueError(f"unsupported flatten type {type_name!r}")


def flatten_json(df: DataFrame, type_schemas: dict[str, dict[str, str]]) -> DataFrame:
    """Add one typed, nullable column per declared top-level key of JSON columns.

    Columns are named ``<column>__<snake_case key>`` and ordered by column,
    then key.  A document key matches a declared key as written or after
    snake-casing.  A missing key, JSON null, or a value of another JSON type
    gives NULL: nothing is coerced.  Integers truncate toward zero.  Objects
    (``object``, ``struct``, ``map``), lists, ``any`` and ``binary`` stay JSON; a
    key named ``utf8`` is skipped.
    """
    new_cols: list[tuple[str, Column]] = []
    taken = set(df.columns)
    for column in sorted(type_schemas):
        if column not in df.columns:
            continue
        doc = F.try_parse_json(F.col(column))
        fields = F.try_variant_get(doc, "$", "map<string,variant>")
        # A list, not a map: two keys of a document may be the same in snake case.
        snake_fields = F.transform(F.map_entries(fields), lambda e: F.struct(_snake_case_col(e["key"]).alias("key"), e["value"].alias("value")))
        for key in sorted(type_schemas[column], key=snake_case):
            if key == "utf8":
                continue
            type_name = type_schemas[column][key]
            nested = "OBJECT" if type_name.startswith(("struct", "map", "object")) else "ARRAY" if type_name.startswith("list") else ""
            if nested or type_name in ("any", "binary"):
                type_name = "json"
            if type_name not in FLAT_TYPES:
                raise ValueError(f"unsupported flatten type {type_name!r} for {column}.{key}")
            alike = F.filter(snake_fields, lambda e: e["key"] == F.lit(snake_case(key)))
            v = F.coalesce(F.element_at(fields, F.lit(key)), F.get(alike, F.lit(0))["value"])
            if nested:
                v = F.when(F.schema_of_variant(v).startswith(nested), v)
            raw = F.get_json_object(F.col(column), "$." + key) if re.fullmatch(r"\w+", key) else F.lit(None)
            name = f"{column}__{snake_case(key)}"
            while name in taken:
                name += "_"
            taken.add(name)
            new_cols.append((name, _typed_value(v, raw, type_name).cast(FLAT_TYPES[type_name]).alias(name)))
    return df.select("*", *[c for _, c in new_cols])


def parse_timestamps(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Parse timestamp text in any accepted layout; no match gives NULL."""
    return df.withColumn(output or column, parse_timestamp_text(F.col(column)))


# --- type conforming ----------------------------------------------------


def conform_types(df: DataFrame, max_name_length: int = 63, json_nested: bool = True, widen_unsigned=()) -> DataFrame:
    """Lower a table to the types a relational or file sink accepts.

    Arrays and structs and maps become compact JSON text (NULL elements of
    arrays dropped first), listed unsigned columns widen one step, and names
    longer than ``max_name_length`` are cut; where that gives a name twice, the
    later one ends in a number.
    """
    out, names = [], {f.name for f in df.schema.fields if len(f.name) <= max_name_length}
    widen = {"tinyint": "smallint", "smallint": "int", "int": "bigint", "bigint": "decimal(20,0)"}
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        dt = field.dataType
        if json_nested and isinstance(dt, T.ArrayType):
            c = F.to_json(F.array_compact(c))
        elif json_nested and isinstance(dt, (T.StructType, T.MapType)):
            c = F.to_json(c)
        elif field.name in widen_unsigned:
            c = c.cast(widen[dt.simpleString()])
        name, number = field.name, 1
        if len(name) > max_name_length:
            name = name[:max_name_length]
            while name in names:
                number += 1
                name = f"{field.name[: max_name_length - len(str(number)) - 1]}_{number}"
            names.add(name)
        out.append(c.alias(name))
    return df.select(*out)
