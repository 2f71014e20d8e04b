"""One row for each sold item, however often it was exported."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.operators.cleaning import clean_valid_rows, with_date_validity
from marginwatch.operators.quality import repeat_bitmaps, with_possible_repeats
from marginwatch.sources.sinks import stage

COUNTS = ["exported_rows", "exported_ids"]


def deduplicated_items(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned items without repeats, and the id kept for each dropped one.

    Export rows are one item if they are equal in every column but
    order_item_id (exact text, NULL equal to NULL). The smallest id stays;
    ``exported_rows`` and ``exported_ids`` say how many rows and ids it stands for.

    Few rows are repeated. Bitmaps of hashes tell which may be, so only those are
    grouped by all columns, and the others are not shuffled.
    """
    others = [c for c in raw.columns if c != "order_item_id"]
    valid = with_date_validity(raw).where("_dates_ok").drop("_dates_ok")
    valid = with_possible_repeats(valid, others, stage(repeat_bitmaps(valid, others), "repeated-hashes"))
    valid = valid.withColumn("_hash", F.xxhash64(*others))
    single = valid.where("not _again").drop("_again").withColumns({name: F.lit(1).cast("long") for name in COUNTS})

    ids = valid.where("_again").groupBy("_hash", "order_item_id", *others).agg(F.count(F.lit(1)).alias("rows"))
    ids = stage(ids, "repeated-items")
    kept = ids.groupBy("_hash", *others).agg(
        F.min("order_item_id").alias("order_item_id"), F.sum("rows").alias("exported_rows"), F.count(F.lit(1)).alias("exported_ids")
    )
    items = clean_valid_rows(single.unionByName(kept), also=COUNTS)

    several = kept.where("exported_ids > 1").alias("kept")
    same = reduce(lambda a, b: a & b, [F.col(f"ids.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in others])
    dropped = ids.alias("ids").join(several, (F.col("ids._hash") == F.col("kept._hash")) & same)
    dropped = dropped.where("ids.order_item_id != kept.order_item_id")
    return items, dropped.select("ids.order_item_id", F.col("kept.order_item_id").alias("kept_item_id"))
