"""Ordered scans within groups that may be larger than one task can hold.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one
task. For numbering a customer's orders, running totals, consecutive-loss
runs or request gaps of one address, a single group can hold a third of all
rows. :func:`ordered_scan` computes the same values in three distributed
steps:

1. **Range split.** ``repartitionByRange`` on (group, order) cuts the sorted
   sequence into contiguous chunks of similar size; a hot group simply spans
   many chunks. The rows are stored with their chunk number, which fixes the
   split and cuts lineage.
2. **Chunk windows.** Plain window functions partitioned by chunk and group
   give the row number, running sums and previous values within the chunk.
3. **Stitch.** Only the first group of a chunk can continue from the chunk
   before it. A summary with one row per chunk carries the running totals of
   the group that ends each chunk; the totals before a chunk are added to its
   first group.

The result equals the plain window computation, including NULL handling:
running sums skip NULLs and stay NULL until the first non-NULL value. Values
keep their types throughout, so ids, decimals and dates are exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.sources.sinks import stage

CHUNK_BYTES = 256 << 20
CHUNK_COLUMNS = ["_chunk", "_pos"]  # a row's chunk and its position in the order


def chunk_count(df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Chunks for a scan: one per ``chunk_bytes`` of the tables that ``df`` reads, and
    at least as many as the session's shuffle partitions."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    known = sum(size for size in sizes if size < 1 << 60)  # larger ones mean "unknown"
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-known // chunk_bytes))


def _all_equal(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [a.eqNullSafe(b) for a, b in zip(left, right)])


def _plus(a: Column, b: Column) -> Column:
    """Sum that is NULL only if both sides are."""
    return F.coalesce(a + b, a, b)


def ordered_scan(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    sums: list[str] = (),
    lags: list[str] = (),
    partitions: int | None = None,
    spread_ties: bool = True,
) -> DataFrame:
    """Row number, running sums and previous values within ordered groups.

    Adds ``seq`` (1-based position of the row in its group), for each column
    ``c`` in ``sums`` (a bigint, e.g. cents) ``run_c`` (inclusive running
    sum, NULLs skipped, NULL until the first non-NULL value) and for each
    ``c`` in ``lags`` ``prev_c`` (the value in the previous row of the group,
    NULL on the first row). ``order_by`` are sort expressions; groups sort
    ascending with NULLs first. Rows equal in every sort expression take
    their positions in an unspecified order; with ``spread_ties`` a hash of the
    whole row and a random number are appended to the sort so that even a group
    of identical rows is split across tasks.
    """
    stored = ordered_chunks(df, group_cols, order_by, partitions, spread_ties)
    return scan_chunks(stored, group_cols, sums, lags).drop(*CHUNK_COLUMNS, "_tie")


def ordered_chunks(
    df: DataFrame, group_cols: list[str], order_by: list[Column], partitions: int | None = None, spread_ties: bool = True
) -> DataFrame:
    """The rows, stored in sorted chunks, with ``CHUNK_COLUMNS`` for
    :func:`scan_chunks`. A chunk is one task's share of the sorted rows."""
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + list(order_by)
    prepared = df
    if spread_ties:
        prepared = df.withColumn("_tie", F.struct(F.xxhash64(*df.columns), F.rand(17)))
        sort_exprs.append(F.col("_tie").asc())
    ranged = prepared.repartitionByRange(partitions or chunk_count(df), *sort_exprs).sortWithinPartitions(*sort_exprs)
    # Ascending within a chunk, and from chunk to chunk.
    ranged = ranged.withColumns({"_chunk": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    return stage(ranged, "ordered-scan")


def scan_chunks(stored: DataFrame, group_cols: list[str], sums: list[str] = (), lags: list[str] = ()) -> DataFrame:
    """Adds the values of :func:`ordered_scan` to rows that are stored in chunks.

    The chunk columns stay, so a second scan can build on the results of the
    first without sorting or storing the rows again.
    """
    sums, lags = list(sums), list(lags)
    order = Window.partitionBy("_chunk", *group_cols).orderBy("_pos")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored.withColumns(
        {
            "_seq": F.row_number().over(order).cast("bigint"),
            **{f"_run_{c}": F.sum(F.col(c).cast("bigint")).over(so_far) for c in sums},
            **{f"_prev_{c}": F.lag(c).over(order) for c in lags},
        }
    )

    # One row per chunk: the key it starts with, and the key, totals and last
    # values it ends with.
    totals = ["_seq", *[f"_run_{c}" for c in sums]]
    chunks = local.groupBy("_chunk").agg(
        F.min_by(F.struct(*group_cols), "_pos").alias("_first"),
        F.max_by(F.struct(F.struct(*group_cols).alias("key"), *totals, F.struct(F.lit(0), *lags).alias("values")), "_pos").alias("_end"),
    )
    ended = Window.partitionBy("_end.key").orderBy("_chunk")
    before = Window.orderBy("_chunk")
    summed = chunks.select("_chunk", "_first", "_end", *[F.sum(f"_end.{t}").over(ended).alias(f"_sum{t}") for t in totals])
    offsets = summed.select(
        F.col("_chunk").alias("_at"),
        "_first",
        F.lag("_end").over(before).alias("_before"),
        *[F.lag(f"_sum{t}").over(before).alias(f"_off{t}") for t in totals],
    ).where(
        F.col("_before").isNotNull()
        & _all_equal([F.col(f"_first.{g}") for g in group_cols], [F.col(f"_before.key.{g}") for g in group_cols])
    )

    # At most one small row per chunk, so the broadcast stays small at any size.
    joined = local.join(
        F.broadcast(offsets),
        (F.col("_chunk") == F.col("_at"))
        & _all_equal([F.col(g) for g in group_cols], [F.col(f"_first.{g}") for g in group_cols]),
        "left",
    )
    results = {"seq": F.col("_seq") + F.coalesce("_off_seq", F.lit(0))}
    for c in sums:
        results[f"run_{c}"] = _plus(F.col(f"_run_{c}"), F.col(f"_off_run_{c}"))
    for c in lags:
        continues = (F.col("_seq") == 1) & F.col("_off_seq").isNotNull()
        results[f"prev_{c}"] = F.when(continues, F.col(f"_before.values.{c}")).otherwise(F.col(f"_prev_{c}"))
    return joined.withColumns(results).select(*stored.columns, *results)
