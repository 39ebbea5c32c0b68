"""Helpers for loosely typed JSON values stored in Spark's ``variant`` type.

Producers use inconsistent types, and the parsing rules distinguish the number ``0`` from the
string ``"0"``, and ``{}`` from an object with unknown fields. Variants preserve these
distinctions, whereas strings and structs lose them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's string representations of the falsy JSON values, excluding null and "".
_EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")


def as_text(value: Column) -> Column:
    """Return strings unchanged, JSON null as null, and any other value as JSON text."""
    return value.try_cast("string")


def is_given(value: Column) -> Column:
    """Check truthiness: false, zero, ``""``, ``[]`` and ``{}`` are falsy, and null returns null."""
    return is_truthy_with_text(as_text(value), value)


def is_truthy_with_text(text: Column, value: Column) -> Column:
    """Evaluate :func:`is_given` using precomputed ``text`` to avoid an expensive string cast."""
    is_string = F.schema_of_variant(value) == "STRING"
    return ~text.isin("", *_EMPTY_VALUES) | (is_string & (text != ""))


def first_truthy(*values: Column) -> Column:
    """Return the first truthy value (see :func:`is_given`), or null if there is none."""
    return F.get(F.filter(F.array(*values), is_given), 0)


def is_scalar(value: Column) -> Column:
    """Check whether the value is neither an array nor an object."""
    return ~F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)")
