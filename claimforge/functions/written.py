"""JSON objects with their values as written.

Spark's JSON functions write numbers and nested values anew (1e2 as 100.0).  Here
the standard library's parser finds where each value ends, and its own characters
are kept.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection

_SPACE = re.compile(r"[ \t\r\n]*")


def _refused(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refused)


def _next(text: str, at: int) -> tuple[str, int]:
    """The first character from ``at`` on that is no space, and its place."""
    at = _SPACE.match(text, at).end()
    return text[at:at + 1], at


def _object(text: str, at: int, keys: Collection[str]) -> tuple[dict[str, str | None], int]:
    """The object that begins at ``at``, reduced to ``keys``, and where it ends."""
    found = dict.fromkeys(keys)
    sign, at = _next(text, at)
    if sign != "{":
        raise ValueError("no object")
    sign, at = _next(text, at + 1)
    while sign != "}":
        if sign != '"':
            raise ValueError("no key")
        key, at = _DECODER.raw_decode(text, at)
        sign, at = _next(text, at)
        if sign != ":":
            raise ValueError("no colon")
        sign, begin = _next(text, at + 1)
        value, at = _DECODER.raw_decode(text, begin)
        if key in found:
            # A lone half of a surrogate pair can't be stored as UTF-8.
            found[key] = value.encode("utf-8", "replace").decode() if sign == '"' else None if value is None else text[begin:at]
        sign, at = _next(text, at)
        if sign == ",":
            sign, at = _next(text, at + 1)
            if sign != '"':
                raise ValueError("nothing after a comma")
        elif sign != "}":
            raise ValueError("no comma")
    return found, at + 1


def written_object(text: str, keys: Collection[str]) -> dict[str, str | None] | None:
    """The values of ``keys`` in the one object that ``text`` consists of, or None if it is anything else.

    A string gives its content, null and a missing key None, any other value its characters; the last of a
    repeated key counts.  Nesting beyond the parser's depth, about a thousand levels, is not read.
    """
    try:
        found, end = _object(text, 0, keys)
        return found if _next(text, end)[1] == len(text) else None
    except (ValueError, RecursionError):
        return None


def written_objects(text: str, keys: Collection[str]) -> list[dict[str, str | None]] | None:
    """Like :func:`written_object`, for every object of the one array of objects that ``text`` consists of."""
    out = []
    try:
        sign, at = _next(text, 0)
        if sign != "[":
            return None
        sign, at = _next(text, at + 1)
        while sign != "]":
            found, at = _object(text, at, keys)
            out.append(found)
            sign, at = _next(text, at)
            if sign == ",":
                sign, at = _next(text, at + 1)
                if sign != "{":
                    return None
            elif sign != "]":
                return None
        return out if _next(text, at + 1)[1] == len(text) else None
    except (ValueError, RecursionError):
        return None
