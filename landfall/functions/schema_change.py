"""How records written under one Avro schema are read under a newer one.

A field of the newer schema takes the older field of its name, or else of one of its
aliases, wherever that stands. Whole numbers widen to long, float and double, and
float to double. A field that the older schema lacks takes its default, and fields
that the newer one lacks are dropped. Any other change can't be resolved.
"""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from landfall.functions.avro_schema import RecordSchema

_WIDER = {"int": ("bigint", "float", "double"), "bigint": ("float", "double"), "float": ("double",)}


class SchemaChangeError(ValueError):
    """Records under the older schema can't be read under the newer one."""


class Source(NamedTuple):
    """Where a field of the newer schema comes from: a position in the older record
    with its type, or the default when there is none."""

    name: str
    position: int | None
    spark_type: str | None
    optional: bool
    default: Any


def sources(older: RecordSchema, newer: RecordSchema, newer_json: str) -> list[Source]:
    """The source of every field of the newer schema, in order."""
    at = {f.name: i for i, f in enumerate(older.fields)}
    written = {f["name"]: f for f in json.loads(newer_json)["fields"]}
    found = []
    for field in newer.fields:
        names = [n for n in (field.name, *written[field.name].get("aliases", ())) if n in at]
        if not names:
            if "default" not in written[field.name]:
                raise SchemaChangeError(f"field {field.name!r} is new and has no default")
            found.append(Source(field.name, None, None, False, written[field.name]["default"]))
            continue
        old = older.fields[at[names[0]]]
        if old.spark_type != field.spark_type and field.spark_type not in _WIDER.get(old.spark_type, ()):
            raise SchemaChangeError(f"field {field.name!r} can't change from {old.spark_type} to {field.spark_type}")
        found.append(Source(field.name, at[names[0]], old.spark_type, old.optional, None))
    return found
