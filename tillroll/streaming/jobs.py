"""Continuous versions of the cleaning and reporting steps.

Each job reads Parquet extract files as they land (file source, any order),
keeps its state in a checkpoint under the session's checkpoint folder and
writes a keyed result table. Restarting a job from its checkpoint resumes
where it stopped, with no row lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.functions.dates import utc_date
from tillroll.functions.money import MONEY, as_money
from tillroll.functions.text import status_rank
from tillroll.operators.dedupe import ordering_struct
from tillroll.plans import cleaning
from tillroll.schemas import SOURCE_FIELDS, struct_from_fields
from tillroll.session import new_run_folder
from tillroll.sources.tables import read_changes, read_source
from tillroll.streaming.sinks import KeyedBatchSink, land_files, run_available


def _stream(spark: SparkSession, folder: str, fields, extra: str = "") -> DataFrame:
    schema = struct_from_fields(fields)
    if extra:
        schema = schema.add(extra, "string")
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder))


# -- item lines ------------------------------------------------------------------

def item_line_stream(items: DataFrame) -> DataFrame:
    """Running line state per (order_id, product_id) over an item stream.

    The survivor is a running ``min`` over the ordering struct of every
    arriving row; units are the distinct item ids seen on the line (a set
    bounded by the line's units) plus one per row without an id. Both live
    in checkpointed operator state.
    """
    keyed = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    carry = ["id", "created_at", "user_id", "status", "shipped_at", "delivered_at",
             "returned_at", "sale_price"]
    ordering = ordering_struct(cleaning.ITEM_SURVIVOR_ORDER, F.struct(*carry))
    lines = keyed.groupBy(*cleaning.ITEM_KEYS).agg(
        F.min(ordering).alias("_best"), F.collect_set("id").alias("_ids"),
        F.count_if(F.col("id").isNull()).alias("_unnamed"))
    return lines.select(*cleaning.ITEM_KEYS, "_best",
                        (F.size("_ids") + F.col("_unnamed")).cast("int").alias("item_quantity"))


def _silver_lines(lines: DataFrame, clean_orders: DataFrame) -> DataFrame:
    def row(c: str):
        return F.col(f"_best._row.{c}")

    typed = lines.select(
        "order_id", "product_id", row("user_id").alias("user_id"), row("status").alias("status"),
        utc_date(row("shipped_at")).alias("shipped_at"),
        utc_date(row("delivered_at")).alias("delivered_at"),
        utc_date(row("returned_at")).alias("returned_at"),
        row("sale_price").alias("sale_price"), "item_quantity")
    dated = typed.join(clean_orders, "order_id", "left")
    return dated.select("order_id", "product_id", "user_id", "status", "shipped_at",
                        "delivered_at", "returned_at", "sale_price",
                        F.col("created_at").cast("date"), "item_quantity")


def ingest_items(spark: SparkSession, landing: str, clean_orders: DataFrame, work: str) -> DataFrame:
    """Run the item ingest over everything landed so far; returns silver lines."""
    sink = KeyedBatchSink(f"{work}/silver_order_items", cleaning.ITEM_KEYS)
    lines = item_line_stream(_stream(spark, landing, SOURCE_FIELDS["order_items"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(_silver_lines(batch, clean_orders), batch_id)

    run_available(lambda ckpt: lines.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", ckpt).trigger(availableNow=True).start(),
                  f"{work}/checkpoint_items")
    return sink.read(spark)


def streaming_item_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Items arrive in two drops; the job stops after the first and resumes."""
    work = new_run_folder(spark, "stream-items")
    items = read_source(spark, folder, "order_items")
    orders = cleaning.clean_orders(read_source(spark, folder, "orders"))
    first, second = items.randomSplit([0.5, 0.5], seed=11)
    land_files(first, f"{work}/landing", "drop1")
    ingest_items(spark, f"{work}/landing", orders, work)
    land_files(second, f"{work}/landing", "drop2")
    return ingest_items(spark, f"{work}/landing", orders, work)


# -- order state --------------------------------------------------------------------

# How long after a later sale an item may still arrive.
LATENESS = "48 hours"
ORDER_STATE_COLUMNS = ["user_id", "status", "created_at", "shipped_at", "delivered_at",
                       "returned_at", "source"]


def order_state_stream(orders: DataFrame) -> DataFrame:
    """Latest state per order: the change extract beats the snapshot; then the
    latest creation time, the furthest status and the latest event times."""
    keyed = orders.where(F.col("order_id").isNotNull())
    status = F.initcap(F.lower(F.trim(F.col("status"))))
    ranked = keyed.select(
        "order_id", "user_id", status.alias("status"), "created_at", "shipped_at",
        "delivered_at", "returned_at", "source",
        F.when(F.col("source") == "changes", 1).otherwise(0).alias("_source_rank"),
        status_rank(status).alias("_status_rank"))
    order = ["_source_rank", "created_at", "_status_rank", "shipped_at", "delivered_at",
             "returned_at"]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNotNull().alias(f"_set{i}"), F.col(c).alias(f"_v{i}")]
    best = F.max(F.struct(*fields, F.struct(*ORDER_STATE_COLUMNS).alias("_row")))
    return ranked.groupBy("order_id").agg(best.alias("_best"))


def track_orders(spark: SparkSession, landing: str, work: str) -> DataFrame:
    sink = KeyedBatchSink(f"{work}/order_state", ["order_id"])
    state = order_state_stream(_stream(spark, landing, SOURCE_FIELDS["orders"], extra="source"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.select("order_id", *[F.col(f"_best._row.{c}").alias(c)
                                                    for c in ORDER_STATE_COLUMNS]), batch_id)

    run_available(lambda ckpt: state.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", ckpt).trigger(availableNow=True).start(),
                  f"{work}/checkpoint_orders")
    return sink.read(spark)


def streaming_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """The day-1 snapshot streams in, then the next day's extract."""
    work = new_run_folder(spark, "stream-orders")
    land_files(read_source(spark, folder, "orders").withColumn("source", F.lit("snapshot")),
               f"{work}/landing", "snapshot")
    track_orders(spark, f"{work}/landing", work)
    land_files(read_changes(spark, folder, "orders").withColumn("source", F.lit("changes")),
               f"{work}/landing", "changes")
    out = track_orders(spark, f"{work}/landing", work)
    return out.select("order_id", "user_id", "status", "created_at", "shipped_at",
                      "delivered_at", "returned_at", "source")


# -- hourly revenue -----------------------------------------------------------------

def hourly_revenue_stream(items: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Lines and revenue per UTC hour of item creation, for append mode.

    A window is final once the watermark on ``created_at`` has passed it; it is then
    written and leaves the state. Copies of an id count once if they arrive before the
    watermark is past the first of them by ``lateness``; then the id leaves the state too.
    """
    valid = items.where(F.col("created_at").isNotNull() & F.col("id").isNotNull()
                        & F.col("sale_price").isNotNull())
    first = valid.withWatermark("created_at", lateness).dropDuplicatesWithinWatermark(["id"])
    return first.groupBy(F.window("created_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(as_money("sale_price")).alias("revenue"))


def add_hourly_revenue(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Process what has landed since the last call; returns all windows that are final so far."""
    stream = spark.readStream.schema(struct_from_fields(SOURCE_FIELDS["order_items"])) \
        .option("recursiveFileLookup", "true").parquet(landing)
    windows = hourly_revenue_stream(stream).select(
        F.col("window.start").alias("window_start"), F.col("lines").cast("bigint"), F.col("revenue").cast(MONEY))
    run_available(lambda ckpt: windows.writeStream.outputMode("append").format("parquet").option("path", f"{work}/hourly")
                  .option("checkpointLocation", ckpt).trigger(availableNow=True).start(), f"{work}/checkpoint")
    return spark.read.schema(windows.schema).parquet(f"{work}/hourly")


def close_windows(spark: SparkSession, items: DataFrame, landing: str) -> None:
    """End a stream: land one row so far ahead of ``items`` that every window with sales becomes final.

    Its own window stays open and is never written.
    """
    end = items.agg((F.max("created_at") + F.expr(f"INTERVAL {LATENESS}") + F.expr("INTERVAL 2 HOURS")).alias("created_at"))
    fields = {"id": F.lit(-1), "created_at": F.col("created_at"), "sale_price": F.lit(0.0)}
    land_files(end.where("created_at is not null").select(
        *[fields.get(n, F.lit(None)).cast(kind).alias(n) for n, kind in SOURCE_FIELDS["order_items"]]), landing, "end")


def streaming_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all order items, then end the stream, which makes its last windows final."""
    work = new_run_folder(spark, "stream-hourly")
    items = read_source(spark, folder, "order_items")
    land_files(items, f"{work}/landing", "items")
    add_hourly_revenue(spark, f"{work}/landing", work)
    close_windows(spark, items, f"{work}/landing")
    return add_hourly_revenue(spark, f"{work}/landing", work)


# -- item dedupe --------------------------------------------------------------------

def item_copies_stream(items: DataFrame) -> DataFrame:
    """Copies per item id and the table of its first arrival."""
    keyed = items.where(F.col("id").isNotNull())
    first = F.min(F.struct(F.when(F.col("source") == "order_items", 0).otherwise(1),
                           F.col("source")))
    return keyed.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))


def streaming_item_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """order_items stream in, then order_item_changes; first rows are forwarded once."""
    work = new_run_folder(spark, "stream-dedupe")
    landing = f"{work}/landing"
    counts = KeyedBatchSink(f"{work}/copies", ["id"])

    def run() -> None:
        stream = _stream(spark, landing, SOURCE_FIELDS["order_items"], extra="source")
        forwarded = stream.where(F.col("id").isNotNull()).dropDuplicates(["id"])
        run_available(lambda ckpt: forwarded.writeStream.format("parquet")
                      .option("path", f"{work}/first_rows").option("checkpointLocation", ckpt)
                      .outputMode("append").trigger(availableNow=True).start(),
                      f"{work}/checkpoint_first")
        copies = item_copies_stream(stream)

        def write(batch: DataFrame, batch_id: int) -> None:
            counts.write_batch(batch.select("id", F.col("copies").cast("bigint"),
                                            F.col("_first.source").alias("first_table")), batch_id)

        run_available(lambda ckpt: copies.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", ckpt).trigger(availableNow=True).start(),
                      f"{work}/checkpoint_copies")

    land_files(read_source(spark, folder, "order_items").withColumn("source", F.lit("order_items")),
               landing, "base")
    run()
    land_files(read_changes(spark, folder, "order_items")
               .withColumn("source", F.lit("order_item_changes")), landing, "changes")
    run()
    return counts.read(spark)
