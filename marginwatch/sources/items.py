"""Readers for the order-item export, the correction feed and the request log.

Export labels arrive in many spellings (``Order Item Discount Rate``,
``Days for shipping (real)``). On load every label is lower-cased, each run
of other characters becomes ``_`` and outer underscores are trimmed, so the
jobs address columns by one stable snake_case name. Reads are plain
``spark.read`` scans; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# The 47 source columns the cleaning job names, in normalized form: the kept
# and renamed ones first, then the two date columns, then the 21 dropped ones.
REQUIRED_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "delivery_status",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_total",
    "order_profit_per_order",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_segment",
    "order_city",
    "order_state",
    "order_country",
    "order_region",
    "market",
    "type",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "category_name",
    "department_name",
    "order_item_cardprod_id",
    "sales",
    "order_date_dateorders",
    "shipping_date_dateorders",
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
    "latitude",
    "longitude",
    "order_zipcode",
    "product_description",
    "product_image",
    "benefit_per_order",
    "sales_per_customer",
    "late_delivery_risk",
    "category_id",
    "product_price",
    "order_customer_id",
    "product_status",
    "department_id",
    "product_card_id",
    "product_category_id",
]

_NON_ALNUM = re.compile(r"[^0-9a-z]+")


def normalize_label(label: str) -> str:
    """``'Days for shipping (real)'`` -> ``'days_for_shipping_real'``."""
    return _NON_ALNUM.sub("_", label.lower()).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized label (a pure projection)."""
    renames = {c: normalize_label(c) for c in df.columns if normalize_label(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def missing_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> list[str]:
    """Required columns that the table lacks; names match ignoring case."""
    present = {c.lower() for c in df.columns}
    return [c for c in required if c.lower() not in present]


class MissingColumnsError(ValueError):
    """The export lacks columns that cleaning needs."""


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail early, naming every missing column, before any work is planned."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(
            "order-item export lacks required columns: " + ", ".join(missing)
        )


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a table given as a path (parquet, csv, json, orc) or a catalog name
    (``fmt='table'``)."""
    if fmt == "table":
        return spark.read.table(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def load_items(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The raw order-item export with normalized column names."""
    return normalize_columns(read_table(spark, path, fmt, **options))


def dataset_path(base_dir: str, table: str) -> str:
    """Location of one table inside a dataset folder (``<base>/<table>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_items(spark, dataset_path(base_dir, "order_items"))


def read_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_columns(spark.read.parquet(dataset_path(base_dir, "item_corrections")))


def read_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize_columns(spark.read.parquet(dataset_path(base_dir, "access_log")))
