"""Cleaning of the raw order-item export.

Every step is a projection, so the whole chain fuses into one pipelined,
code-generated stage with no shuffle: parse the two date columns, drop
personal and redundant columns, derive item cost and status group, rename
eight columns and recode Spanish country names. Rows whose date text cannot
be parsed are not cleaned; they go to a quarantine instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginwatch.functions.dates import export_ts_is_valid, parse_export_ts
from marginwatch.functions.text import fold
from marginwatch.sources.items import REQUIRED_COLUMNS, require_columns

LIVE = "Complete or Expecting"
INCOMPLETE = "Incomplete"

# Status spellings (compared folded) and the status group each one falls into.
STATUS_GROUPS = {
    "complete": LIVE,
    "pending": LIVE,
    "closed": INCOMPLETE,
    "payment_review": LIVE,
    "suspected_fraud": INCOMPLETE,
    "on_hold": LIVE,
    "processing": LIVE,
    "canceled": INCOMPLETE,
    "pending_payment": LIVE,
}

# Country recoding, compared folded; each mapping applies to its own column only.
CUSTOMER_COUNTRY_RECODE = {"ee. uu.": "United States"}
ORDER_COUNTRY_RECODE = {"estados unidos": "United States", "reino unido": "United Kingdom"}

# Renamed columns, old name -> new name, in the order the cleaning applies them.
RENAMES = {
    "type": "payment_type",
    "days_for_shipping_real": "shipment_days_actual",
    "days_for_shipment_scheduled": "shipment_days_scheduled",
    "category_name": "product_category",
    "department_name": "product_department",
    "market": "seller_market",
    "order_item_cardprod_id": "product_id",
    "sales": "order_item_sales",
}

# Columns removed by cleaning: personal data and copies of other columns.
DROPPED_COLUMNS = [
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

# Columns of the cleaned item table, in order.
CLEAN_COLUMNS = [
    "order_item_id",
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
    "payment_type",
    "shipment_days_actual",
    "shipment_days_scheduled",
    "product_category",
    "product_department",
    "seller_market",
    "product_id",
    "order_item_sales",
    "order_item_quantity",
    "order_item_product_price",
    "order_item_profit_ratio",
    "product_name",
    "order_ts",
    "shipping_ts",
    "order_cost",
    "status_group",
]

COST_TYPE = "decimal(10,2)"

DATE_FIELDS = {
    "order_date": "order_date_dateorders",
    "shipping_date": "shipping_date_dateorders",
}


def status_group(status) -> "F.Column":
    """Status group of a raw status; unknown, misspelt or NULL give NULL."""
    folded = fold(status)
    expr = None
    for spelling, group in STATUS_GROUPS.items():
        expr = (F.when if expr is None else expr.when)(folded == spelling, F.lit(group))
    return expr


def recode(c, mapping: dict) -> "F.Column":
    """Replace folded matches of ``mapping`` keys; keep every other value."""
    col = F.col(c) if isinstance(c, str) else c
    folded = fold(col)
    expr = None
    for spelling, new in mapping.items():
        expr = (F.when if expr is None else expr.when)(folded == spelling, F.lit(new))
    return expr.otherwise(col)


def item_cost(total, profit) -> "F.Column":
    """Item cost = item total - item profit, as decimal(10,2) (NULL if either is)."""
    t = F.col(total) if isinstance(total, str) else total
    p = F.col(profit) if isinstance(profit, str) else profit
    return (t - p).cast(COST_TYPE)


def with_date_validity(raw: DataFrame) -> DataFrame:
    """Adds ``_dates_ok``: both date texts are NULL or valid."""
    return raw.withColumn(
        "_dates_ok",
        export_ts_is_valid("order_date_dateorders")
        & export_ts_is_valid("shipping_date_dateorders"),
    )


def clean_valid_rows(raw: DataFrame, also: list[str] = ()) -> DataFrame:
    """Cleaning of rows whose date text is valid (no filtering here). Columns
    named in ``also`` stay as they are."""
    df = raw.withColumns(
        {
            "order_ts": parse_export_ts("order_date_dateorders"),
            "shipping_ts": parse_export_ts("shipping_date_dateorders"),
            "order_cost": item_cost("order_item_total", "order_profit_per_order"),
            "status_group": status_group(F.col("order_status")),
            "customer_country": recode("customer_country", CUSTOMER_COUNTRY_RECODE),
            "order_country": recode("order_country", ORDER_COUNTRY_RECODE),
        }
    )
    df = df.withColumnsRenamed(RENAMES)
    return df.select(*CLEAN_COLUMNS, *also)


def clean_items(raw: DataFrame, check_columns: bool = True) -> DataFrame:
    """The cleaned item table: one row per raw row with valid date text,
    repeats included. Fails before planning if a source column is missing."""
    if check_columns:
        require_columns(raw)
    valid = with_date_validity(raw).where(F.col("_dates_ok"))
    return clean_valid_rows(valid)


def invalid_date_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: one row per raw row and invalid date field, with the text
    exactly as stored. These are exactly the rows :func:`clean_items` skips.
    Both fields are tested in one scan."""
    invalid = [
        F.when(~export_ts_is_valid(source), F.struct(F.lit(field).alias("field"), F.col(source).alias("raw_text")))
        for field, source in DATE_FIELDS.items()
    ]
    return raw.select("order_item_id", F.inline(F.array_compact(F.array(*invalid))))


def live_items(clean: DataFrame) -> DataFrame:
    """Items that count toward revenue and profit (status group live)."""
    return clean.where(F.col("status_group") == LIVE)


def column_check(raw: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """One row per required source column with whether the table has it.

    Built from the table's schema, a list of 47 names; nothing is scanned.
    """
    present = {c.lower() for c in raw.columns}
    rows = [(c, c.lower() in present) for c in required]
    return raw.sparkSession.createDataFrame(rows, "column_name string, present boolean")
