"""From raw documents to training sequences.

Each stage takes the documents that the one before kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwatch.llm.language_id import keep_known_languages
from marginwatch.llm.mixing import apply_mix
from marginwatch.llm.near_duplicates import drop_near_duplicates
from marginwatch.llm.packing import pack_stage
from marginwatch.llm.secrets import redact_secrets
from marginwatch.llm.tables import read_table
from marginwatch.plans.common import staged

STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mixing", apply_mix),
    ("packing", pack_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    documents = read_table(spark, base_dir, "documents", "*")
    for name, stage in STAGES:
        documents = staged(spark, stage(spark, documents, base_dir), name.replace(" ", "-"))
    return documents
