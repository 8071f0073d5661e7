"""Small helpers for working with columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

PAIR = ["user_left", "user_right"]


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def constant_array(values: Sequence, element_type: str) -> Column:
    """Embed a short list as one plan constant. ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def canonical_pair(user_a: ColumnOrName, user_b: ColumnOrName) -> list[Column]:
    """Order a pair of non-null ids as ``user_left`` (the greater) and ``user_right``."""
    return [
        F.greatest(user_a, user_b).alias("user_left"),
        F.least(user_a, user_b).alias("user_right"),
    ]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))


def span(start: Column, end: Column) -> Column:
    """Return the inclusive sequence from ``start`` to ``end``, or null if ``end < start``."""
    return F.when(start <= end, F.sequence(start, end))
