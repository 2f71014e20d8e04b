"""Structured Streaming jobs over landing folders of parquet files.

Each job reads a folder as a file stream (one file per micro-batch, in
arrival order), processes every micro-batch with ``foreachBatch`` and keeps
its stored results in the restart-safe tables of
:mod:`marginwatch.streaming.tables`. Progress lives in the stream's
checkpoint: the file source records which files were read and the commit
log which batches finished, so a restarted job resumes with the first
unfinished batch and a replayed batch overwrites its own partition.

Lateness never drops data: sums are kept as per-batch partial aggregates
(order-independent), correction summaries merge with ``max`` (order- and
repeat-independent), and results that depend on order in time (loss
anchors, visits) are recomputed for the keys a batch touches.

``run_*`` functions process everything available and return; ``read_*``
functions return the current stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginwatch.functions.money import MONEY
from marginwatch.operators import cleaning, corrections as corr, losses, weblog
from marginwatch.operators.rollup import ORDER_KEYS, exact_order_sums, merge_spellings
from marginwatch.sources.items import normalize_columns
from marginwatch.streaming.tables import DeltaLog, KeyedLog, read_batches, write_batch

FILES_PER_BATCH = 1
# Hash groups of customers; a batch broadcasts the numbers of those it touches.
CUSTOMER_GROUPS = 1 << 16


def file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of parquet files (schema read once)."""
    schema = spark.read.parquet(landing_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def run_until_caught_up(stream: DataFrame, handle_batch, checkpoint_dir: str) -> None:
    """Process every file available now, one micro-batch at a time."""
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- item export stream -------------------------------------------------------

class ItemStream:
    """The order-item export as a stream: quarantine of invalid dates, order
    partial sums, customer partial sums and current loss anchors."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.quarantine_path = f"{self.state_dir}/invalid_date_rows"
        self.orders = DeltaLog(f"{self.state_dir}/order_sums", ORDER_KEYS)
        self.customers = DeltaLog(f"{self.state_dir}/customer_sums", ["customer_id"])
        self.anchors = KeyedLog(f"{self.state_dir}/loss_anchors", ["customer_id"])
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        raw = normalize_columns(batch)
        write_batch(cleaning.invalid_date_rows(raw), self.quarantine_path, batch_id)
        live = cleaning.live_items(cleaning.clean_items(raw, check_columns=False))
        self.orders.append(exact_order_sums(live), batch_id)
        # All that follows needs the orders only, which are stored now.
        own = self.orders.read(spark, batch_id)
        profit = F.sum("order_profit").cast("decimal(28,2)").alias("profit")
        self.customers.append(own.groupBy("customer_id").agg(profit), batch_id)
        touched = self.customers.read(spark, batch_id).where(F.col("customer_id").isNotNull()).select("customer_id")
        lost = losses.loss_orders(merge_spellings(self._orders_near(touched))).persist()
        anchors = losses.loss_anchors(lost).join(touched, "customer_id", "left_semi").persist()
        gone = touched.join(anchors.select("customer_id"), "customer_id", "left_anti")
        self.anchors.upsert(anchors, batch_id, deleted_keys=gone)
        anchors.unpersist()
        lost.unpersist()

    def _orders_near(self, customers: DataFrame) -> DataFrame:
        """Stored orders of ``customers`` and of those few that share a hash group
        with them. The groups are broadcast, so orders stay where they are and are
        then merged by their whole key: a join by customer would bring all orders
        of a large customer into one task."""
        group = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_GROUPS))
        groups = customers.select(group.alias("_group")).distinct()
        orders = self.orders.read(customers.sparkSession).where(F.col("customer_id").isNotNull())
        return orders.withColumn("_group", group).join(F.broadcast(groups), "_group", "left_semi").drop("_group")

    def run(self, spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        run_until_caught_up(file_stream(spark, landing_dir, files_per_batch), self.handle, self.checkpoint)

    def read_rollup(self, spark: SparkSession) -> DataFrame:
        return merge_spellings(self.orders.read(spark))

    def read_customer_profit(self, spark: SparkSession) -> DataFrame:
        sums = self.customers.read(spark).groupBy("customer_id").agg(
            F.sum("profit").cast(MONEY).alias("customer_profit")
        )
        return sums.withColumn("profit_category", losses.profit_category(F.col("customer_profit")))

    def read_loss_anchors(self, spark: SparkSession) -> DataFrame:
        return self.anchors.current(spark).select(
            "customer_id", "anchor_1", "anchor_2", "anchor_3", "losses"
        )

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine_path).drop("_batch")


# --- correction feed stream ----------------------------------------------------

class CorrectionStream:
    """The correction feed as a stream merged into per-item summaries."""

    def __init__(self, state_dir: str, known_items: DataFrame):
        self.state_dir = state_dir.rstrip("/")
        self.known_items = known_items.select("order_item_id").distinct()
        self.summaries = DeltaLog(f"{self.state_dir}/summaries", ["order_item_id"])
        self.quarantine_path = f"{self.state_dir}/correction_quarantine"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        feed = normalize_columns(batch)
        flagged = corr.dedupe_corrections(feed).join(
            self.known_items.withColumn("_known", F.lit(True)), "order_item_id", "left"
        ).persist()
        reason = F.when(F.col("_known").isNull(), F.lit("unknown_item")).when(
            ~corr.action_of().isin(corr.UPDATE, corr.DELETE), F.lit("unknown_action")
        )
        write_batch(
            flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
                "correction_id", "order_item_id", "corrected_at", "action", "reason"
            ),
            self.quarantine_path,
            batch_id,
        )
        usable = flagged.where(F.col("_known").isNotNull()).drop("_known")
        self.summaries.append(corr.correction_summary(usable), batch_id)
        flagged.unpersist()

    def run(self, spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        run_until_caught_up(file_stream(spark, landing_dir, files_per_batch), self.handle, self.checkpoint)

    def read_summary(self, spark: SparkSession) -> DataFrame:
        return corr.combine_summaries(self.summaries.read(spark))

    def read_corrected(self, spark: SparkSession, clean: DataFrame) -> DataFrame:
        return corr.apply_summary(clean, self.read_summary(spark))

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine_path).drop("_batch").dropDuplicates(["correction_id"])


# --- request log streams -------------------------------------------------------

class ProductViewStream:
    """Hourly product views from the request log, exact under resends.

    Native streaming state does the work: ``dropDuplicates`` on log_id keeps
    every id seen (no watermark, so no request is ever dropped as late) and
    a stateful count per (product, hour, address) emits changed groups in
    update mode, which are upserted into a keyed table."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.counts = KeyedLog(f"{self.state_dir}/view_counts", ["product_id", "hour", "ip"])
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def run(self, spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        views = (
            file_stream(spark, landing_dir, files_per_batch)
            .where(F.col("product_id").isNotNull() & (F.col("http_status") < 400))
            .dropDuplicates(["log_id"])
            .withColumn("hour", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"))
            .groupBy("product_id", "hour", "ip")
            .agg(F.count(F.lit(1)).alias("views"))
        )
        query = (
            views.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: self.counts.upsert(df, batch_id))
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.counts.current(spark).groupBy("product_id", "hour").agg(
            F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors")
        )


class VisitStream:
    """Visits from the request log: each batch's requests are stored, and
    the visits of every address the batch touches are rebuilt from all of
    that address's requests, so late requests join or split visits."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.requests = DeltaLog(f"{self.state_dir}/requests", ["log_id"])
        self.visits = KeyedLog(f"{self.state_dir}/visits", ["ip", "session_start"])
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reqs = normalize_columns(batch).select("log_id", "ip", "event_ts", "product_id", "http_status")
        self.requests.append(reqs, batch_id)
        touched = reqs.select("ip").distinct()
        history = self.requests.read(spark).join(touched, "ip", "left_semi")
        rebuilt = weblog.visit_sessions(history).persist()
        if self.visits.exists(spark):
            # A replayed batch has stored its own removals already, so only
            # older batches tell which visits it replaces.
            before = self.visits.current(spark, before=batch_id).join(touched, "ip", "left_semi")
            gone = before.join(rebuilt, ["ip", "session_start"], "left_anti").select("ip", "session_start")
        else:
            gone = None
        self.visits.upsert(rebuilt, batch_id, deleted_keys=gone)
        rebuilt.unpersist()

    def run(self, spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        run_until_caught_up(file_stream(spark, landing_dir, files_per_batch), self.handle, self.checkpoint)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.visits.current(spark).select(
            "ip", "session_start", "session_end", "requests", "product_views"
        )


# --- incremental load ------------------------------------------------------------

class IncrementalItemLoad:
    """Export batches upserted into the cleaned item table by order_item_id.

    The file source's log records which batch files were loaded; each batch
    is cleaned like the batch job, its invalid rows quarantined, and its
    rows stored as the newest version of their item ids. Copies of an item are
    stored as they come and merged when the table is read."""

    def __init__(self, state_dir: str):
        self.state_dir = state_dir.rstrip("/")
        self.items = KeyedLog(f"{self.state_dir}/items", ["order_item_id"])
        self.quarantine_path = f"{self.state_dir}/invalid_date_rows"
        self.checkpoint = f"{self.state_dir}/_checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raw = normalize_columns(batch)
        write_batch(cleaning.invalid_date_rows(raw), self.quarantine_path, batch_id)
        self.items.upsert(cleaning.clean_items(raw, check_columns=False), batch_id)

    def run(self, spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        run_until_caught_up(file_stream(spark, landing_dir, files_per_batch), self.handle, self.checkpoint)

    def read(self, spark: SparkSession, *columns: str) -> DataFrame:
        """The cleaned item table, or the named columns of it."""
        columns = columns or cleaning.CLEAN_COLUMNS
        return self.items.current(spark, columns=columns).select(*columns)
