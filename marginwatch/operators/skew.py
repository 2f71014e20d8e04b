"""Skew-safe attachment of per-key facts to rows.

Many jobs attach one row per customer (loss anchors, totals) or per item
(correction summaries) to every order or item row of that key. A plain
shuffle join sends every row of a key to one task, and one customer may hold
a third of all rows. :func:`attach_by_key` splits such hot keys:

1. Count rows per key with a partially aggregated ``groupBy`` (cheap).
2. Keys with more than ``max_rows_per_key`` rows are hot. There are at most
   ``rows / max_rows_per_key`` of them, a proven bound, so the hot-key list
   is broadcast.
3. Rows of a hot key get a salt in ``[0, splits)`` from a hash of their own
   columns; the small side's row for that key is repeated ``splits`` times.
   The replication is bounded by the same count.
4. Both sides are joined on key plus salt, so every task receives at most
   about ``max_rows_per_key`` rows of any key.

Rows whose key is NULL never match; they get a spread salt so that they too
are not piled into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_KEY = 1_000_000
CONF_MAX_ROWS_PER_KEY = "spark.marginwatch.skew.maxRowsPerKey"
NULL_KEY_SPREAD = 1024


def max_rows_per_key(spark, override: int | None = None) -> int:
    """Rows of one key that one task may receive; session setting
    ``spark.marginwatch.skew.maxRowsPerKey`` or the default."""
    if override:
        return int(override)
    return int(spark.conf.get(CONF_MAX_ROWS_PER_KEY, str(DEFAULT_MAX_ROWS_PER_KEY)))


def hot_keys(big: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Keys with more than ``limit`` rows and the number of splits each needs.

    The result has at most ``rows(big) / limit`` rows.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        big.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > limit)
        .select(*keys, F.ceil(F.col("_rows") / F.lit(limit)).cast("int").alias("_splits"))
    )


def _any_null(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def attach_by_key(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    salt_cols: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Join ``small`` (at most one row per key, or a few) onto ``big`` by
    ``keys`` without sending a hot key's rows to one task.

    ``salt_cols`` are columns of ``big`` hashed to spread a hot key's rows
    (default: all of its columns). ``how`` is ``'left'`` or ``'inner'``.
    """
    if how not in {"left", "inner"}:
        raise ValueError("attach_by_key supports 'left' and 'inner' joins")
    limit = max_rows_per_key(big.sparkSession, limit)
    hot = F.broadcast(hot_keys(big, keys, limit))
    salt_src = [F.col(c) for c in (salt_cols or big.columns)]
    row_hash = F.xxhash64(*salt_src)
    big_salted = (
        big.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.when(_any_null(keys), F.pmod(row_hash, F.lit(NULL_KEY_SPREAD)))
            .when(F.col("_splits").isNull(), F.lit(0))
            .otherwise(F.pmod(row_hash, F.col("_splits")))
            .cast("int"),
        )
        .drop("_splits")
    )
    small_salted = (
        small.join(hot, keys, "left")
        .withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)),
        )
        .drop("_splits")
    )
    return big_salted.join(small_salted, keys + ["_salt"], how).drop("_salt")
