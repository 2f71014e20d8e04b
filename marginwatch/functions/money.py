"""Exact money arithmetic helpers.

Money is ``decimal(18,2)``. Sums are widened to ``decimal(38,2)`` so that
totals over very large histories cannot overflow. Where values are summed
along an order (the ordered scan), they are whole cents in a ``bigint``
so that no float rounding is involved.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(38,2); NULLs skipped, NULL if all NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def cents(c: Column | str) -> Column:
    """Whole cents of a two-place decimal as bigint (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * 100).cast("bigint")


def from_cents(c: Column | str) -> Column:
    """Inverse of :func:`cents`: bigint cents back to decimal(38,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(MONEY)
