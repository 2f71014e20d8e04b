"""Durable sinks: stored tables and named views over them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marginwatch.session import delete_at_exit, new_work_dir, read_marker, write_marker

CURRENT = "_CURRENT"


def save_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    input_paths: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return a
    DataFrame that reads it back.

    Each version has a folder of its own, and a small ``_CURRENT`` file, replaced
    once the version is complete, names the one that :func:`read_table` reads. A
    write that fails half-way leaves the earlier version in place. Old versions
    are kept; who owns the table decides when to delete them.

    Writing onto one of the job's own inputs is refused: an overwrite would
    delete the data the plan is still reading.
    """
    target = path.rstrip("/")
    for src in input_paths or []:
        src = src.rstrip("/")
        if target == src or target.startswith(src + "/") or src.startswith(target + "/"):
            raise ValueError(f"refusing to write {path!r} over the job input {src!r}")
    version = f"version-{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target}/{version}")
    write_marker(df.sparkSession, f"{target}/{CURRENT}", version)
    # The schema is known, also for a partitioned table without any row.
    return df.sparkSession.read.schema(df.schema).parquet(f"{target}/{version}")


def stage(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` in a fresh folder under the shared checkpoint folder and
    read it back; the folder goes when the application ends."""
    path = new_work_dir(df.sparkSession, purpose)
    stored = save_table(df, path, partition_by)
    delete_at_exit(df.sparkSession, path)
    return stored


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table stored by :func:`save_table`."""
    target = path.rstrip("/")
    return spark.read.parquet(f"{target}/{read_marker(spark, f'{target}/{CURRENT}')}")


def publish_view(spark: SparkSession, name: str, df: DataFrame, global_view: bool = False) -> str:
    """Create or replace a named view over ``df`` for SQL users."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"
    df.createOrReplaceTempView(name)
    return name
