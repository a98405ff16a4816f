"""Extract JSON object fields without Spark's parser limits on nesting depth, number length and keys."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}])', re.DOTALL)


def extract_json_fields(
    body: Column, field_names: Sequence[str], bool_strings: tuple[str, str]
) -> Column:
    """Extract the named top-level fields as a struct of strings, or null if `body` is not a single valid JSON object.

    `bool_strings` contains the string representations of false and true, in that order.
    """
    schema = pa.struct(dict.fromkeys(field_names, pa.string()))

    def encode_value(value: object) -> bytes | None:
        text = bool_strings[value] if isinstance(value, bool) else value
        return None if text is None else str(text).encode(errors="replace")

    @arrow_udf(from_arrow_type(schema))
    def extract_fields(batch: pa.Array) -> pa.Array:
        objects = (
            _parse_json_object(raw.decode(errors="replace")) if raw else None
            for raw in batch.to_pylist()
        )
        return pa.array(
            [
                (
                    None
                    if obj is None
                    else tuple(map(encode_value, map(obj.get, field_names)))
                )
                for obj in objects
            ],
            schema,
        )

    return extract_fields(body.cast("binary"))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON.")


def _parse_flat_json(tokens: list[str]) -> object:
    return json.loads(
        "".join(tokens), parse_int=str, parse_float=str, parse_constant=_reject_constant
    )


def _parse_json_object(text: str) -> dict | None:
    """Parse a JSON object without recursion, validating each nested array or object and replacing it with `[]`."""
    stack: list[list[str]] = [[]]
    try:
        for token in _STRING_OR_BRACKET.split(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_flat_json(stack.pop())
                stack[-1].append("[]")
        value = (
            _parse_flat_json([token for level in stack for token in level])
            if len(stack) == 2
            else None
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None
