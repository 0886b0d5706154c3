"""Extract field paths and types from a search index mapping.

A mapping is a JSON object from field names to definitions. A definition may have a ``type``, child definitions under
``properties``, and multi-fields (alternate representations of the same value) under ``fields``.

This is the only expression implemented as a Python UDF. Built-in functions would need one pass over the data per
nesting level, and the depth is unbounded, whereas the UDF parses each document once.
"""

import json
import re
from collections import deque
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Field types that only contain other fields.
CONTAINER_TYPES = ("object", "nested")


class MappingEntry(NamedTuple):
    """A field path and its type. Only multi-fields have a parent: the field that supplies their value."""

    field_path: str
    field_type: str
    depth: int
    parent_path: str | None = None
    parent_type: str | None = None


_ENTRIES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            (name, pa.int32() if name == "depth" else pa.string())
            for name in MappingEntry._fields
        ]
    )
)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]', re.DOTALL)


def extract_mapping_entries(document: Column) -> Column:
    """Return an array of all mapping entries, or null if the document isn't a JSON object. Paths may be duplicated."""

    @F.arrow_udf(from_arrow_type(_ENTRIES_ARROW_TYPE))
    def extract_entries(documents: pa.Array) -> pa.Array:
        mappings = map(_parse_mapping, documents.to_pylist())
        return pa.array(
            [
                None if mapping is None else list(_walk_mapping(mapping))
                for mapping in mappings
            ],
            _ENTRIES_ARROW_TYPE,
        )

    return extract_entries(document)


def _parse_mapping(document: str | None) -> dict | None:
    """Parse the document as strict JSON, returning None if it is invalid or not an object."""
    try:
        try:
            mapping = _parse_json_with_placeholders(document or "", deque())
        except RecursionError:
            mapping = _parse_json_iteratively(document)
    except ValueError:
        return None
    return mapping if isinstance(mapping, dict) else None


def _parse_json_with_placeholders(text: str, children: deque) -> Any:
    """Parse JSON, replacing each NaN placeholder with the next value from ``children``."""
    # int() rejects any extra NaN or Infinity, which Python would otherwise accept; float() has no digit limit.
    return json.loads(
        text,
        parse_constant=lambda name: children.popleft() if children else int(name),
        parse_int=float,
    )


def _parse_json_iteratively(document: str) -> Any:
    """Parse JSON nested beyond the recursion limit, one object or array at a time."""
    stack, offset = [([], deque())], 0
    for token in _STRING_OR_BRACKET.finditer(document):
        if token[0] in "{[":
            stack[-1][0].append(f"{document[offset : token.start()]}NaN")
            stack.append(([], deque()))
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            fragments, children = stack.pop()
            stack[-1][1].append(
                _parse_json_with_placeholders(
                    "".join(fragments) + document[offset : token.end()], children
                )
            )
            offset = token.end()
    fragments, children = stack.pop()
    return _parse_json_with_placeholders(
        "".join(fragments) + document[offset:], children
    )


def _walk_mapping(mapping: dict) -> Iterator[MappingEntry]:
    stack = [("", 1, mapping)]
    while stack:
        prefix, depth, fields = stack.pop()
        for name, field_type, definition in _iter_field_definitions(fields):
            path = prefix + name
            if field_type is not None:
                yield MappingEntry(path, field_type, depth)
            if "properties" in definition:
                stack.append((f"{path}.", depth + 1, definition["properties"]))
            if "fields" in definition:
                for subfield_name, subfield_type, _ in _iter_field_definitions(
                    definition["fields"]
                ):
                    if subfield_type is not None:
                        yield MappingEntry(
                            f"{path}.{subfield_name}",
                            subfield_type,
                            depth + 1,
                            path,
                            field_type,
                        )


def _iter_field_definitions(fields: Any) -> Iterator[tuple[str, str | None, dict]]:
    """Yield ``(name, type, definition)`` for each field whose definition is a JSON object."""
    for name, definition in fields.items() if isinstance(fields, dict) else ():
        if isinstance(definition, dict):
            field_type = definition.get("type")
            yield _replace_lone_surrogates(name), (
                _replace_lone_surrogates(field_type)
                if isinstance(field_type, str)
                else None
            ), definition


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with question marks. They are valid as JSON escapes but can't be encoded as UTF-8."""
    return text if text.isascii() else text.encode(errors="replace").decode()
