"""Incremental load of export batches into the cleaned item table.

Batches land as parquet files in a folder; :func:`load_batches` loads every
batch not loaded yet (the stream checkpoint records which files are done)
and upserts its cleaned rows by order_item_id. Any split of the export into
batches, in any arrival order, ends in the same table because rows sharing
an item id are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwatch.streaming.jobs import IncrementalItemLoad
from marginwatch.streaming.tables import read_batches


def load_batches(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Load all new batch files from ``landing_dir`` and return the current
    cleaned item table (one row per order_item_id)."""
    job = IncrementalItemLoad(state_dir)
    job.run(spark, landing_dir)
    return job.read(spark)


def loaded_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, IncrementalItemLoad(state_dir).quarantine_path).drop("_batch")
