"""Find where the values at given paths stand in the text of a JSON document.

Spark can read a value at a path, but not tell where it stands, and parsing a
document into a map or variant reorders keys and rewrites numbers.  ``cut`` splits
the text at the values, so that Spark's functions can change these and leave every
other byte alone.

Paths are dotted keys; a number selects an array element; ``#`` selects every
element of an array; ``\\.`` escapes a dot inside a key.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

_SPACE = re.compile(r"[ \t\n\r]*")


class JsonDepthError(ValueError):
    """The document is nested too deeply to be edited; passing it on could leak what an edit should hide."""


def _reject(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers stay text: Python refuses to convert integers of several thousand digits.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_reject)


def split_path(path: str) -> list[str]:
    """Split a dotted path; ``\\.`` keeps a dot inside a key."""
    return [re.sub(r"\\(.)", r"\1", part) for part in re.findall(r"(?:^|\.)((?:[^.\\]|\\.|\\$)*)", path)]


def _after_space(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _children(text: str, at: int) -> Iterator[tuple[str, int, int, int]]:
    """Key or index, start, start of the value and end of all that the object or array at ``at`` holds."""
    keyed, index, at = text[at] == "{", 0, _after_space(text, at + 1)
    while text[at] not in "}]":
        name, start = str(index), at
        if keyed:
            name, at = _DECODER.raw_decode(text, at)
            at = _after_space(text, _after_space(text, at) + 1)
        end = _DECODER.raw_decode(text, at)[1]
        yield name, start, at, end
        index, at = index + 1, _after_space(text, end)
        if text[at] == ",":
            at = _after_space(text, at + 1)


def _find(text: str, at: int, path: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """Start of the container, index in it, start and end of each value that ``path`` selects below ``at``."""
    if text[at] not in "{[":
        return
    every = path[0] == "#" and text[at] == "["
    for index, (name, _, start, end) in enumerate(_children(text, at)):
        if every or name == path[0]:
            if len(path) == 1:
                yield at, index, start, end
            else:
                yield from _find(text, start, path[1:])
            if not every:
                return


def _with_separators(text: str, container: int, chosen: set[int]) -> Iterator[tuple[int, int, int]]:
    """The spans to leave out so that a container loses its ``chosen`` members, and commas stay right."""
    spans = [(start, end) for _, start, _, end in _children(text, container)]
    kept = [i for i in range(len(spans)) if i not in chosen]
    if not kept:
        yield spans[0][0], spans[-1][1], 0
        return
    for before, after in zip([-1, *kept], kept):
        if after > before + 1:
            yield spans[before + 1][0], spans[after][0], 0
    if kept[-1] < len(spans) - 1:
        yield spans[kept[-1]][1], spans[-1][1], 0


def cut(text: str, paths: list[list[str]], members: bool = False) -> list[tuple[str, int | None]] | None:
    """Split a document into the values at ``paths``, each with its path's number, and the text between them, with None.

    With ``members``, the pieces are what has to go to delete the values: their keys
    and commas too.  A value inside another one that is selected is no piece of its
    own.  Text that is not JSON gives None.
    """
    # Without escapes, a key stands in the text as it is, so most documents without it need no parsing.
    if "\\" not in text and not any(all(p == "#" or p.isdigit() or f'"{p}"' in text for p in path) for path in paths):
        return None
    try:
        start = _after_space(text, 0)
        if _after_space(text, _DECODER.raw_decode(text, start)[1]) != len(text):
            return None
    except RecursionError:
        raise JsonDepthError("JSON document nested too deeply to edit") from None
    except ValueError:
        return None
    found = [(*match, number) for number, path in enumerate(paths) for match in _find(text, start, path)]
    if members:
        chosen: dict[int, set[int]] = {}
        for container, index, *_ in found:
            chosen.setdefault(container, set()).add(index)
        spans = [span for container, which in chosen.items() for span in _with_separators(text, container, which)]
    else:
        spans = [match[2:] for match in found]
    out, at = [], 0
    for start, end, number in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [(text[at:start], None), (text[start:end], number)]
            at = end
    return [*out, (text[at:], None)]
