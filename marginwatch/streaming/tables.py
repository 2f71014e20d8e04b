"""Restart-safe stored tables fed by micro-batches.

Every micro-batch writes into its own ``_batch=<id>`` partition with dynamic
partition overwrite. When a stopped stream restarts, Structured Streaming
replays the unfinished batch with the same id and the same input, so the
replay replaces that partition instead of adding rows twice. Readers see:

* :class:`KeyedLog` - the newest row per key (an upsert table); a row with
  ``_deleted`` set removes its key;
* :class:`DeltaLog` - the sum of all batches' partial aggregates per key.

Both readers are partially aggregated ``groupBy`` plans, so a hot key costs
no more than its number of stored versions.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginwatch.session import path_exists, read_marker, write_marker

BATCH = "_batch"
SCHEMA = "_schema.json"
DELETED = "_deleted"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the partition of ``batch_id`` under ``path`` with ``df``.

    The schema is stored beside the batches, as an empty one writes no file."""
    rows = df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
    if not path_exists(df.sparkSession, f"{path}/{SCHEMA}"):
        write_marker(df.sparkSession, f"{path}/{SCHEMA}", rows.schema.json())
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """All stored batches, or those with a number below ``before``."""
    schema = StructType.fromJson(json.loads(read_marker(spark, f"{path}/{SCHEMA}")))
    stored = spark.read.schema(schema).parquet(path)
    return stored if before is None else stored.where(F.col(BATCH) < before)


class KeyedLog:
    """An upsert table: the newest stored version of each key wins."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = list(keys)

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def upsert(self, df: DataFrame, batch_id: int, deleted_keys: DataFrame | None = None) -> None:
        """Store ``df`` as the newest version of its keys; ``deleted_keys``
        (key columns only) are stored as removals."""
        rows = df.withColumn(DELETED, F.lit(False))
        if deleted_keys is not None:
            fill = {
                f.name: F.lit(None).cast(f.dataType) for f in df.schema.fields if f.name not in self.keys
            }
            tomb = deleted_keys.select(*self.keys).withColumns(fill).select(*df.columns)
            rows = rows.unionByName(tomb.withColumn(DELETED, F.lit(True)))
        write_batch(rows, self.path, batch_id)

    def current(self, spark: SparkSession, before: int | None = None, columns: list[str] | None = None) -> DataFrame:
        """Newest non-deleted row per key (NULL is a key value of its own), as of
        all batches or of those numbered below ``before``. With ``columns``, only
        these and the keys are read and merged."""
        stored = read_batches(spark, self.path, before)
        cols = [c for c in stored.columns if c not in (BATCH, DELETED)]
        if columns is not None:
            cols = [c for c in cols if c in {*self.keys, *columns}]
        others = [c for c in cols if c not in self.keys]
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*[F.col(c) for c in others + [DELETED]]), F.col(BATCH)).alias("_v")
        )
        return latest.where(~F.col(f"_v.{DELETED}")).select(
            *self.keys, *[F.col(f"_v.{c}").alias(c) for c in others]
        ).select(*cols)


class DeltaLog:
    """Per-batch partial aggregates; readers sum them per key."""

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = list(keys)

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def read(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """The partial aggregates of all batches, or of one."""
        stored = read_batches(spark, self.path)
        return (stored if batch_id is None else stored.where(F.col(BATCH) == batch_id)).drop(BATCH)
