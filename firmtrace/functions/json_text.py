"""Python JSON parsing for input that Spark's parser cannot handle: arbitrary depth or length, and duplicate keys."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# This module is pickled by value and shipped to executors, so it must import nothing else from the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CONTAINERS = {"{": dict, "[": list}
_CLOSING_BRACKETS = {dict: "}", list: "]"}


class RawJson(str):
    """JSON text that is serialized verbatim. Numbers are parsed into this type to avoid precision loss."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_STRICT_DECODER_OPTIONS = {
    "parse_int": RawJson,
    "parse_float": RawJson,
    "parse_constant": _reject_constant,
}


def read_object(text: str | None) -> dict | None:
    """Parse ``text`` as a JSON object, returning None for anything else. Duplicate keys keep the last value."""
    try:
        try:
            value = json.loads(text or "", **_STRICT_DECODER_OPTIONS)
        except RecursionError:
            value = read_without_recursion(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def read_without_recursion(text: str) -> object:
    """Parse JSON like ``json.loads``, but with an explicit container stack. Scalars use the standard decoder."""
    read_scalar = json.JSONDecoder(**_STRICT_DECODER_OPTIONS).raw_decode

    def consume(symbol: str, pos: int) -> int:
        if not text.startswith(symbol, pos):
            raise ValueError(f"{symbol} expected at {pos}")
        return _WHITESPACE.match(text, pos + len(symbol)).end()

    root, pos = [], consume("", 0)
    stack: list[list | dict] = [root]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            consume('"', pos)
            key, pos = read_scalar(text, pos)
            pos = consume(":", consume("", pos))
        container_type = _CONTAINERS.get(text[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1) if container_type else read_scalar(text, pos)
        )
        pos = consume("", pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)

        if container_type:
            stack.append(value)
            if not text.startswith(_CLOSING_BRACKETS[container_type], pos):
                continue
        while stack[-1] is not root and not text.startswith(",", pos):
            pos = consume(_CLOSING_BRACKETS[type(stack.pop())], pos)
        if stack[-1] is root:
            if pos < len(text):
                raise ValueError(f"end expected at {pos}")
            return root[0]
        pos = consume(",", pos)


def as_text(value: object) -> str | None:
    """Return strings, numbers and None unchanged, and serialize any other value as compact JSON."""
    if value is None or isinstance(value, str):
        return value
    fragments, stack = [], [value]
    while stack:
        value = stack.pop()
        if not isinstance(value, dict | list):
            fragments.append(
                value
                if isinstance(value, RawJson)
                else json.dumps(value, ensure_ascii=False)
            )
            continue
        is_object = isinstance(value, dict)
        members = [
            (member, RawJson(":"), value[member]) if is_object else (member,)
            for member in value
        ]
        parts = [part for member in members for part in (RawJson(","), *member)][1:]
        fragments.append("{" if is_object else "[")
        stack += [RawJson(_CLOSING_BRACKETS[type(value)]), *reversed(parts)]
    return "".join(fragments)


def conform_to_type(value: object, data_type: DataType) -> object:
    """Prune ``value`` to the schema in ``data_type``, replacing structurally mismatched parts with None.

    For variants, strings and booleans are preserved; other values keep only their JSON type.
    """
    match data_type, value:
        case StringType(), _:
            return as_text(value)
        case StructType(), dict():
            return {
                field.name: conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case MapType(), dict():
            return {
                key: conform_to_type(member, data_type.valueType)
                for key, member in value.items()
            }
        case ArrayType(), list():
            return [
                conform_to_type(element, data_type.elementType) for element in value
            ]
        case VariantType(), _:
            return {dict: {}, list: [], RawJson: 0}.get(type(value), value)
    return None
