"""Text helpers: case- and trailing-space-insensitive comparison, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Comparison form of a text value: lower case, trailing spaces removed.

    Status and country values in the export are compared this way, so that
    ``'COMPLETE '`` and ``'complete'`` are the same value. Leading spaces are
    kept on purpose: a leading space makes a different value.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def ordinal(n: int) -> str:
    """English ordinal of a positive integer: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    if 10 <= n % 100 <= 20:
        suffix = "th"
    else:
        suffix = {1: "st", 2: "nd", 3: "rd"}.get(n % 10, "th")
    return f"{n}{suffix}"


def ordinal_label(position: Column, k: int, n: int = 9) -> Column:
    """Label of a trail position: 1 is '<k-th> Negative Order', 2..n are
    '1st Order After' .. '<n-1>th Order After'; other positions give NULL."""
    labels = [f"{ordinal(k)} Negative Order"] + [
        f"{ordinal(i)} Order After" for i in range(1, n)
    ]
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), position.cast("int"))
