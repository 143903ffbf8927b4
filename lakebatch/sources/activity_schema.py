"""Declared schema of a landed activity line, for readers that must not infer (streams, large loads)."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakebatch.sources.landing import CORRUPT_COLUMN


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B = StringType(), LongType(), BooleanType()

# JSON keys of one landed activity event, nested payload fields included, in landed order.
ACTIVITY_LINE_SCHEMA = _struct(
    ("id", S),
    ("type", S),
    ("actor", _struct(("id", L), ("login", S), ("display_login", S), ("url", S), ("avatar_url", S))),
    ("repo", _struct(("id", L), ("name", S), ("url", S))),
    ("payload", _struct(
        ("action", S), ("ref", S), ("ref_type", S), ("push_id", L), ("size", L), ("distinct_size", L),
        ("head", S), ("before", S), ("number", L), ("forkee_id", L), ("forkee_name", S),
        ("commits", ArrayType(_struct(("sha", S), ("author_name", S), ("message", S), ("distinct", B)), True)),
        ("title", S), ("body", S),
    )),
    ("public", B),
    ("created_at", S),
    ("org", _struct(("id", L), ("login", S), ("url", S))),
    (CORRUPT_COLUMN, S),
)


def activity_line_schema() -> StructType:
    """The declared schema (a fresh copy)."""
    return StructType.fromJson(ACTIVITY_LINE_SCHEMA.jsonValue())
