"""Reading the input tables and running Arrow functions over their texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One step of array work covers about this many characters, so that the
# arrays beside the texts stay within some tens of megabytes.
STEP_CHARS = 1 << 19


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").select(*columns)


def tokenizer_dir() -> str:
    """Folder of the public tokenizer files, from ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def fold_of(key: str, folds: int):
    """Fold number of a row: CRC-32 of the key's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def steps(texts: list[str | None], limit: int = STEP_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts of about ``limit`` characters (null: empty).

    A text is never cut: one longer than the limit forms a run of its own.
    """
    run: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if run and size + len(text) > limit:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def hashed_share(key: str, seed: int):
    """A repeatable uniform number from 0 to 1 for each key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / F.lit(float(1 << 53))


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the key.

    Labels with fewer rows are kept whole. The choice needs one count per
    label and no sort, so a label that holds most rows costs nothing extra.
    """
    counts = rows.groupBy(label).count().collect()
    share = hashed_share(key, seed)
    wanted = F.lit(False)
    for value, count in counts:
        wanted = wanted | ((F.col(label) == F.lit(value)) & (share < min(1.0, per_label / count)))
    return rows.where(wanted)
