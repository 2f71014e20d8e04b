"""Shared pieces of the jobs: where stored outputs go and cached inputs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from marginwatch.operators.cleaning import clean_items
from marginwatch.operators.corrections import apply_corrections
from marginwatch.operators.losses import ORDER_COLS
from marginwatch.operators.rollup import order_rollup
from marginwatch.session import checkpoint_root
from marginwatch.sources.sinks import stage
from marginwatch.sources.items import (
    dataset_path,
    read_access_log,
    read_corrections,
    read_order_items,
)


def dataset_key(base_dir: str) -> str:
    """Short stable name of a dataset folder, used to keep outputs apart."""
    norm = os.path.abspath(base_dir) if "://" not in base_dir else base_dir
    return hashlib.sha1(norm.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_root(spark: SparkSession, base_dir: str) -> str:
    """Folder for the stored outputs of jobs over one dataset (in the shared
    checkpoint folder unless ``spark.marginwatch.outputDir`` names another)."""
    root = spark.conf.get("spark.marginwatch.outputDir", None) or f"{checkpoint_root(spark)}/marginwatch/outputs"
    return f"{root.rstrip('/')}/{dataset_key(base_dir)}"


def output_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{output_root(spark, base_dir)}/{name}"


def input_paths(base_dir: str) -> list[str]:
    return [dataset_path(base_dir, t) for t in ("order_items", "item_corrections", "access_log")]


def raw_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_order_items(spark, base_dir)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_items(read_order_items(spark, base_dir))


def rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_rollup(cleaned(spark, base_dir))


def staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as parquet to a fresh folder under the shared
    checkpoint folder and read it back.

    A job that uses one derived table in several branches (totals, anchors,
    hot-key counts, salted joins) would otherwise rebuild it, scans and
    shuffles included, once per branch. The staged copy is built once, cuts
    lineage (a lost executor does not send the job back to the export), and
    each branch reads only the columns it needs. The folder is new for every
    call, so repeated or concurrent runs never share one, and is deleted when
    the application ends.
    """
    return stage(df, purpose)


def staged_rollup(spark: SparkSession, base_dir: str, also: tuple[str, ...] = ()) -> DataFrame:
    """The order rollup, staged (see :func:`staged`) with the columns that loss
    analyses use and those named in ``also``."""
    return staged(spark, rollup(spark, base_dir).select(*ORDER_COLS, *also), "order-rollup")


def corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return apply_corrections(cleaned(spark, base_dir), read_corrections(spark, base_dir))


def corrected_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_rollup(corrected(spark, base_dir))


def staged_corrected_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order rollup over corrected items, staged (see :func:`staged`)."""
    return staged(spark, corrected_rollup(spark, base_dir).select(*ORDER_COLS), "corrected-order-rollup")


def corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_corrections(spark, base_dir)


def access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_access_log(spark, base_dir)
