"""Product-site request log: cleaning, views, visits and traffic reports.

One crawler address makes a large share of all requests, so visits are
built with the range-split ordered scan rather than a window over each
address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginwatch.operators.cleaning import live_items
from marginwatch.operators.sequence import CHUNK_COLUMNS, ordered_chunks, ordered_scan, scan_chunks
from marginwatch.operators.skew import attach_by_key

VISIT_GAP = "INTERVAL 30 MINUTES"
APPROX_RSD = 0.01


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per log_id (resent requests are identical)."""
    return log.dropDuplicates(["log_id"])


def page_type(path: F.Column) -> F.Column:
    return (
        F.when(path.contains("/product/"), "product")
        .when(path.contains("/category/"), "category")
        .when(path.startswith("/department/"), "department")
        .when(path == "/cart", "cart")
        .when(path == "/", "home")
        .otherwise("other")
    )


def log_path() -> F.Column:
    """Path of the requested address, lower-cased and without query text."""
    return F.lower(F.substring_index(F.col("url"), "?", 1))


def clean_log(log: DataFrame) -> DataFrame:
    """Deduplicated requests with the lower-cased path (query text removed)
    and the page type."""
    return (
        dedupe_log(log)
        .withColumn("path", log_path())
        .withColumn("page_type", page_type(F.col("path")))
        .select("log_id", "event_ts", "received_ts", "ip", "path", "page_type", "http_status", "product_id")
    )


def _is_view() -> F.Column:
    return F.col("product_id").isNotNull() & (F.col("http_status") < 400)


def product_views(log: DataFrame) -> DataFrame:
    return dedupe_log(log).where(_is_view())


def product_views_hourly(log: DataFrame) -> DataFrame:
    return (
        product_views(log)
        .groupBy("product_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour"))
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("ip").alias("visitors"))
    )


def visit_numbered_requests(log: DataFrame, **also: F.Column) -> DataFrame:
    """Deduplicated requests with ``visit_no``, the number of the request's
    visit within its address: a new visit starts at an address's first
    request and after every gap of more than thirty minutes. The requests are
    sorted and stored once, for the gaps and for the count of visits. ``also``
    names further columns to keep."""
    reqs = dedupe_log(log).select(
        "ip", "event_ts", "log_id", "product_id", _is_view().cast("bigint").alias("_view"),
        *[column.alias(name) for name, column in also.items()],
    )
    order = [F.col("event_ts").asc_nulls_first(), F.col("log_id").asc()]
    gaps = scan_chunks(ordered_chunks(reqs, ["ip"], order, spread_ties=False), ["ip"], lags=["event_ts"])
    starts = gaps.withColumn(
        "_start",
        (F.col("prev_event_ts").isNull()
         | (F.col("event_ts") > F.col("prev_event_ts") + F.expr(VISIT_GAP))).cast("bigint"),
    ).drop("seq", "prev_event_ts")
    numbered = scan_chunks(starts, ["ip"], sums=["_start"])
    return numbered.withColumnRenamed("run__start", "visit_no").drop("seq", "_start", *CHUNK_COLUMNS)


def visit_sessions(log: DataFrame) -> DataFrame:
    """Visits per address (see :func:`visit_numbered_requests`)."""
    numbered = visit_numbered_requests(log)
    return numbered.groupBy("ip", "visit_no").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("_view").alias("product_views"),
    ).drop("visit_no")


def cart_visits_by_product(log: DataFrame) -> DataFrame:
    """Per product: the visits that view it, and those among them that open the
    cart later than they first viewed the product.

    A visit comes down to its last cart request and its first view of each
    product, both found by partial aggregation, so a visit with a great many
    requests is never gathered in one task.
    """
    is_cart = (page_type(log_path()) == "cart") & (F.col("http_status") < 400)
    requests = visit_numbered_requests(log, _cart=is_cart)
    visit = ["ip", "visit_no"]
    views = requests.where("_view = 1").groupBy(*visit, "product_id").agg(F.min("event_ts").alias("first_view"))
    carts = requests.where("_cart").groupBy(*visit).agg(F.max("event_ts").alias("last_cart"))
    counts = views.join(carts, visit, "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("last_cart") > F.col("first_view")).alias("cart_visits")
    )
    return counts.withColumn("cart_share", F.col("cart_visits") / F.col("visits"))


def approx_distinct_visitors_daily(log: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    return dedupe_log(log).groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("approx_visitors"),
    )


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_viewed_products(log: DataFrame, n: int = 10) -> DataFrame:
    views = product_views(log).groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    order = [F.col("views").desc(), F.col("product_id").asc()]
    return _ranked(views, order, n).select("rank", "product_id", "views")


def error_pages_by_department(log: DataFrame) -> DataFrame:
    return (
        dedupe_log(log)
        .groupBy("department_name")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("http_status") >= 400, True)).alias("errors"),
        )
        .withColumn("error_share", F.col("errors") / F.col("requests"))
    )


def top_requesting_ips(log: DataFrame, n: int = 20) -> DataFrame:
    """The busiest addresses and their share of all requests. The total is
    one scalar aggregate, read back as a literal."""
    reqs = dedupe_log(log)
    per_ip = reqs.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    total = reqs.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    order = [F.col("requests").desc(), F.col("ip").asc()]
    return _ranked(per_ip, order, n).select(
        "rank", "ip", "requests", (F.col("requests") / F.lit(float(total or 0) or None)).alias("share")
    )


def view_to_purchase_daily(log: DataFrame, clean: DataFrame) -> DataFrame:
    """Per product and day: page views next to units sold in live orders."""
    views = (
        dedupe_log(log)
        .where(F.col("product_id").isNotNull() & (F.col("http_status") < 400))
        .groupBy("product_id", F.to_date("event_ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    units = (
        live_items(clean)
        .where(F.col("product_id").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy("product_id", F.to_date("order_ts").alias("day"))
        .agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    both = views.join(units, ["product_id", "day"], "full_outer").select(
        "product_id",
        "day",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    return both.where((F.col("views") > 0) | (F.col("units") > 0)).withColumn(
        "units_per_view",
        F.when(F.col("views") > 0, F.col("units").cast("double") / F.col("views")),
    )


ATTRIBUTION_ITEM_COLUMNS = ["order_item_id", "order_id", "customer_id", "product_id", "order_ts"]
ATTRIBUTION_VIEW_COLUMNS = ["view_log_id", "view_ts", "ip", "visit_start", "visit_end"]


def visit_to_order_attribution(log: DataFrame, clean: DataFrame) -> DataFrame:
    """Live order items matched to the latest successful view of the same
    product on the same day at or before the order time (ties broken by
    log id), with the visit that view belongs to.

    This is an as-of join done without pairing rows. Views and items of one
    (product, day) form one time-ordered stream (views first at equal
    times); the range-split ordered scan keeps a running count of views, so
    each item learns the number of the latest view before it, and an
    equi-join on (product, day, view number) attaches that view. A view
    number is unique on the view side, and hot keys of the item side go
    through the salted join, so a product sold a million times after one
    view is spread over many tasks. Items without such a view are left out.
    """
    numbered = visit_numbered_requests(log)
    visits = numbered.groupBy("ip", "visit_no").agg(
        F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end")
    )
    views = attach_by_key(
        numbered.where(F.col("_view") == 1).select("ip", "visit_no", "log_id", "event_ts", "product_id"),
        visits, ["ip", "visit_no"], "inner", salt_cols=["log_id"],
    )
    view_events = views.select(
        "product_id",
        F.to_date("event_ts").alias("_day"),
        F.col("event_ts").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.lit(1).cast("bigint").alias("_is_view"),
        F.col("log_id").alias("view_log_id"),
        F.col("event_ts").alias("view_ts"),
        "ip", "visit_start", "visit_end",
    )
    items = live_items(clean).where(F.col("product_id").isNotNull() & F.col("order_ts").isNotNull())
    item_events = items.select(
        *ATTRIBUTION_ITEM_COLUMNS,
        F.to_date("order_ts").alias("_day"),
        F.col("order_ts").alias("_ts"),
        F.lit(1).alias("_kind"),
        F.lit(0).cast("bigint").alias("_is_view"),
    )
    stream = view_events.unionByName(item_events, allowMissingColumns=True)
    order = [F.col("_ts").asc(), F.col("_kind").asc(), F.col("view_log_id").asc_nulls_last(), F.col("order_item_id").asc_nulls_last()]
    scanned = ordered_scan(stream, ["product_id", "_day"], order, sums=["_is_view"])
    keys = ["product_id", "_day", "run__is_view"]
    item_side = scanned.where((F.col("_kind") == 1) & (F.col("run__is_view") > 0)).select(
        *ATTRIBUTION_ITEM_COLUMNS, *[k for k in keys if k != "product_id"]
    )
    view_side = scanned.where(F.col("_kind") == 0).select(*keys, *ATTRIBUTION_VIEW_COLUMNS)
    matched = attach_by_key(item_side, view_side, keys, "inner",
                            salt_cols=["order_item_id", "order_id", "order_ts"])
    minutes = F.lit(60_000_000.0)
    return matched.select(
        *ATTRIBUTION_ITEM_COLUMNS,
        *ATTRIBUTION_VIEW_COLUMNS,
        (F.timestamp_diff("MICROSECOND", F.col("visit_start"), F.col("visit_end")).cast("double")
         / minutes).alias("visit_minutes"),
        (F.timestamp_diff("MICROSECOND", F.col("view_ts"), F.col("order_ts")).cast("double")
         / minutes).alias("minutes_before_order"),
    )
