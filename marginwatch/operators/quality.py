"""Audits of the raw export: duplicates, re-exports, spellings and gaps.

Audits only report; nothing they find is removed from later outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.operators.cleaning import (
    CUSTOMER_COUNTRY_RECODE,
    ORDER_COUNTRY_RECODE,
    live_items,
    recode,
    status_group,
)
from marginwatch.operators.sequence import ordered_scan
from marginwatch.operators.skew import attach_by_key
from marginwatch.sources.sinks import stage

REPEAT_PLACES = 1 << 27  # for hashes of repeated rows; a power of two

# Raw columns that together identify a repeated export row in the audit.
DUPLICATE_KEYS = [
    "benefit_per_order",
    "customer_id",
    "customer_lname",
    "customer_street",
    "order_date_dateorders",
    "order_customer_id",
    "order_item_discount_rate",
    "order_item_total",
    "shipping_date_dateorders",
]


def repeat_bitmaps(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Bitmaps with a place for every hash over ``columns`` that occurs more than once.

    Only hashes are shuffled, and the bitmaps take 16 MB at most, whatever the rows."""
    again = rows.select(F.xxhash64(*columns).alias("_hash")).groupBy("_hash").count().where("count > 1")
    place = F.col("_hash").bitwiseAND(REPEAT_PLACES - 1) + 1  # bitmaps number their bits from 1
    again = again.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    # Dealt by bitmap first, as every task would pass on nearly all bitmaps otherwise.
    return again.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def with_possible_repeats(rows: DataFrame, columns: list[str], bitmaps: DataFrame) -> DataFrame:
    """Adds ``_again``: true for every row with an equal one, and for few others.
    The rows stay where they are."""
    place = F.xxhash64(*columns).bitwiseAND(REPEAT_PLACES - 1) + 1
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})
    byte = F.expr("cast(conv(hex(substring(_bits, cast(_bit div 8 as int) + 1, 1)), 16, 10) as int)")
    again = F.coalesce(F.getbit(byte, F.expr("cast(_bit % 8 as int)")) == 1, F.lit(False))
    return placed.join(F.broadcast(bitmaps), "_bucket", "left").withColumn("_again", again).select(*rows.columns, "_again")


def possibly_repeated(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every row with an equal one in ``columns``, and few others."""
    return with_possible_repeats(rows, columns, repeat_bitmaps(rows, columns)).where("_again").drop("_again")


def duplicate_report(raw: DataFrame, keys=DUPLICATE_KEYS) -> DataFrame:
    """The second and later rows of every group of raw rows equal on the
    audit key (exact text, NULL equal to NULL), ranked 2..n.

    A group of copies can be huge, so the ranking uses the range-split
    ordered scan instead of a window over the whole group."""
    rows = possibly_repeated(raw.select("order_item_id", *keys), list(keys))
    ranked = ordered_scan(rows, list(keys), [F.col("order_item_id").asc_nulls_first()])
    return ranked.where(F.col("seq") > 1).select(
        "order_item_id", *keys, F.col("seq").alias("duplicate_rank")
    )


def order_status_audit(raw: DataFrame) -> DataFrame:
    """Every raw status spelling, its row count and its status group."""
    return (
        raw.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("items"))
        .withColumn("status_group", status_group(F.col("order_status")))
    )


def country_spelling_audit(raw: DataFrame) -> DataFrame:
    """Every raw customer and destination country spelling with its count and
    the value cleaning turns it into."""
    columns = {"customer_country": CUSTOMER_COUNTRY_RECODE, "order_country": ORDER_COUNTRY_RECODE}
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    counts = raw.select(F.inline(F.array(*values))).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("items"))
    customer, order = (recode(F.col("raw_value"), mapping) for mapping in columns.values())
    return counts.withColumn("cleaned_value", F.when(F.col("column_name") == "customer_country", customer).otherwise(order))


def reexported_item_groups(raw: DataFrame) -> DataFrame:
    """Groups of item ids whose rows are equal in every other column.

    Copies sharing an id are collapsed first; then rows are grouped by all
    other columns (NULL equal to NULL). The id list of a group is the output
    itself, so its size is that of the group."""
    other = [c for c in raw.columns if c != "order_item_id"]
    ids = possibly_repeated(raw, other).dropDuplicates(["order_item_id"])
    return (
        ids.groupBy(*other)
        .agg(
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.array_sort(F.collect_list("order_item_id")).alias("item_ids"),
        )
        .where(F.col("copies") >= 2)
        .select(F.col("item_ids")[0].alias("first_item_id"), "item_ids", "copies")
    )


def unattributed_items(clean: DataFrame) -> DataFrame:
    """Cleaned items missing order, customer, order time or profit, with the
    names of the missing columns."""
    checked = ["order_id", "customer_id", "order_ts", "order_profit_per_order"]
    any_missing = None
    for c in checked:
        cond = F.col(c).isNull()
        any_missing = cond if any_missing is None else any_missing | cond
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]),
        lambda x: x.isNotNull(),
    )
    return clean.where(any_missing).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "order_ts",
        "status_group",
        "order_profit_per_order",
        missing.alias("missing"),
    )


def unusual_margin_items(clean: DataFrame) -> DataFrame:
    """Live items whose profit ratio lies far outside the usual range of their
    product: more than 1.5 times the distance of its quartiles beyond them.

    The quartiles are values that occur. They come from counts per ratio, so a
    product's share of a task depends on its different ratios, not on its items.
    """
    ratio = "order_item_profit_ratio"
    items = live_items(clean).where(F.col("product_id").isNotNull() & F.col(ratio).isNotNull())
    items = items.select("order_item_id", "product_id", ratio, "order_profit_per_order").dropDuplicates(["order_item_id"])
    items = stage(items, "item-margins")
    quartile = lambda share: F.expr(f"percentile_disc({share}) within group (order by {ratio})").cast("decimal(9,6)")
    ranges = items.groupBy("product_id").agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    limits = ranges.selectExpr(
        "product_id",
        "cast(q1 - 1.5 * (q3 - q1) as decimal(18,7)) as low_limit",
        "cast(q3 + 1.5 * (q3 - q1) as decimal(18,7)) as high_limit",
    )
    judged = attach_by_key(items, limits, ["product_id"], "inner", salt_cols=["order_item_id"])
    return judged.where(f"{ratio} < low_limit or {ratio} > high_limit").select(*items.columns, "low_limit", "high_limit")
