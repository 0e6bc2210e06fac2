"""Expressions over positional lists, where the list position carries meaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import parse_count


def first_element(items: Column | str) -> Column:
    """The first item of a list; null for an empty or null list."""
    col = F.col(items) if isinstance(items, str) else items
    return F.get(col, 0)


def unpivot_positions(items: Column | str, labels: Sequence[str], label_col: str, value_col: str) -> Column:
    """Generator: one (label, count) row per label, from list positions 1..len(labels).

    Missing items give a null count, and items past the last label are ignored,
    so every list yields exactly ``len(labels)`` rows.  Use with ``select``.
    """
    col = F.col(items) if isinstance(items, str) else items
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(label).alias(label_col), parse_count(F.get(col, i)).alias(value_col))
                for i, label in enumerate(labels)
            ]
        )
    )


def widen_positions(items: Column | str, labels: Sequence[str]) -> list[Column]:
    """One parsed integer column per label, from list positions 1..len(labels)."""
    col = F.col(items) if isinstance(items, str) else items
    return [parse_count(F.get(col, i)).alias(label) for i, label in enumerate(labels)]
