"""Decoding of raw request bodies (JSON objects or URL-encoded forms).

This is the one per-row Python helper in request parsing. It runs as an
Arrow UDF because the rules need the exact text of JSON
numbers as written, last-wins handling of repeated keys and the JSON type of
each value (a JSON number is readable as a number, a text "1e5" is not),
which Spark's map-typed JSON reader does not preserve. Everything after
decoding is built-in Spark expressions.

Output per body: ``valid``; ``fields`` as (key, text) entries for top-level
scalar values (JSON strings unquoted, numbers as written, booleans lower
case, nulls and nested values left out); ``numbers`` naming the keys whose
value was a JSON number; and ``items``/``item_numbers``, the same for each
element of an ``items`` array, in body order.
"""

from __future__ import annotations

import json
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

ENTRY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
DECODED = T.StructType([
    T.StructField("valid", T.BooleanType()),
    T.StructField("fields", T.ArrayType(ENTRY)),
    T.StructField("numbers", T.ArrayType(T.StringType())),
    T.StructField("items", T.ArrayType(T.ArrayType(ENTRY))),
    T.StructField("item_numbers", T.ArrayType(T.ArrayType(T.StringType()))),
])

# Request kinds whose body carries a list of document lines under "items".
ITEM_KINDS = ("order_create", "loading", "return")


class _Number(str):
    """Marks the text of a JSON number so its type survives decoding."""


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


# One decoder for all bodies: making one costs more than reading a short body.
_JSON = json.JSONDecoder(parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant)


def _scalar_entries(obj: dict) -> tuple[list[tuple[str, str]], list[str]]:
    entries, numbers = [], []
    for key, value in obj.items():
        if value is None or isinstance(value, (dict, list)):
            continue
        if isinstance(value, bool):
            text = "true" if value else "false"
        elif isinstance(value, _Number):
            text = str.__str__(value)
            numbers.append(key)
        else:
            text = str(value)
        entries.append((key, text))
    return entries, numbers


def decode_json(body: str) -> tuple | None:
    """Decode a JSON object body, or None when it is not one."""
    try:
        obj = _JSON.decode(body)
        if "\\u" in body:
            # An escape for half a character gives text that cannot be stored.
            json.dumps(obj, ensure_ascii=False).encode("utf-8")
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    fields, numbers = _scalar_entries(obj)
    return fields, numbers, obj.get("items")


def decode_form(body: str) -> tuple | None:
    """Decode a URL-encoded ``key=value&...`` body, or None when malformed.

    Every non-empty part must hold an '=' and a non-empty key; later repeats
    of a key replace earlier ones. An empty body has no pairs and is invalid.
    """
    if body is None:
        return None
    parts = [p for p in body.split("&") if p != ""]
    if not parts:
        return None
    values: dict[str, str] = {}
    for part in parts:
        if "=" not in part:
            return None
        key, value = part.split("=", 1)
        if "%" in part or "+" in part:
            try:
                key = unquote_plus(key, errors="strict")
                value = unquote_plus(value, errors="strict")
            except UnicodeDecodeError:
                return None
        if key == "":
            return None
        values.pop(key, None)
        values[key] = value
    return list(values.items()), [], None


def decode_body(content_type: str | None, body: str | None, kind: str | None) -> dict:
    """Decode one body into the DECODED structure (as plain Python values)."""
    invalid = {"valid": False, "fields": [], "numbers": [], "items": [], "item_numbers": []}
    if body is None:
        return invalid
    ctype = (content_type or "").split(";")[0].strip().lower()
    decoded = decode_json(body) if ctype == "application/json" else decode_form(body)
    if decoded is None:
        return invalid
    fields, numbers, raw_items = decoded
    items, item_numbers = [], []
    if kind in ITEM_KINDS and isinstance(raw_items, list):
        for element in raw_items:
            if isinstance(element, dict):
                entries, nums = _scalar_entries(element)
            else:
                entries, nums = [], []
            items.append([{"key": k, "value": v} for k, v in entries])
            item_numbers.append(nums)
    return {"valid": True, "fields": [{"key": k, "value": v} for k, v in fields], "numbers": numbers,
            "items": items, "item_numbers": item_numbers}


@F.arrow_udf(DECODED)
def decode_bodies(content_type: pa.Array, body: pa.Array, kind: pa.Array) -> pa.Array:
    """Decode a batch of bodies."""
    return pa.array(map(decode_body, content_type.to_pylist(), body.to_pylist(), kind.to_pylist()), to_arrow_type(DECODED))
