"""Column expressions shared by corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def typed_literal(value: Any, schema: str) -> Column:
    """Convert nested lists and dictionaries to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def unit_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def is_ascii(text: Column) -> Column:
    """Check whether ``text`` contains only ASCII (single-byte) characters."""
    return F.octet_length(text) == F.length(text)


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A to Z, using the much faster ``lower`` when ``text`` is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii(text), F.lower(text)).otherwise(translated)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in ``O(n log n)`` by doubling the stride at each step."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        )

    return bind(numbers, scan)
