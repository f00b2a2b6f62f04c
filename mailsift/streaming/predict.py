"""Always-on scoring of prediction requests.

``predict_request_stream`` scores each distinct request once and appends the
response to a Parquet sink.  Redelivered requests are dropped with streaming
deduplication on ``request_id``; without a horizon the state keeps every id
seen, and with
``dedup_horizon`` the state is bounded by a watermark on ``received_at``.

``hourly_folder_counts_stream`` counts distinct requests per hour of
``sent_at`` and predicted folder.  A watermark of ``lateness`` on the earlier of
``sent_at`` and ``received_at``, which no wrong client clock can push ahead, bounds both the deduplication and the aggregation state; requests arriving up
to that long after they were sent still count in their own hour.  Counts are
emitted in update mode and appended, tagged with the micro-batch id, to a
Parquet log; ``read_hourly_counts`` keeps the newest value per key, so a
replayed micro-batch after a restart changes nothing.  The log is kept in spans of micro-batches.  At the end of a span, the newest values so far are written
as a snapshot, from the one before and this span alone; readers need the last snapshot and what came after it.  Updates and snapshots older than the last one can be deleted.

Both keep their state in RocksDB, on disk and in the checkpoint, so it may
outgrow the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsift.functions.requests import request_body
from mailsift.operators import models
from mailsift.sources.tables import read_if_written

SPAN = 100  # micro-batches between snapshots of the hourly counts

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting comes back afterwards."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def _bodies(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "sent_at", "received_at", request_body(F.col("payload")).alias("body"))


def predict_request_stream(spark: SparkSession, requests: DataFrame, model_path: str, output_path: str,
                           checkpoint: str, trigger: dict | None = None, dedup_horizon: str | None = None,
                           name: str | None = None) -> StreamingQuery:
    """Score a stream of requests with the stored model, one response per ``request_id``.

    The model is loaded once when the query starts; bad payloads give NULL
    probability and prediction and never stop the query.
    """
    model, _ = models.load_model(model_path)
    if dedup_horizon:
        distinct = requests.withWatermark("received_at", dedup_horizon).dropDuplicatesWithinWatermark(["request_id"])
    else:
        distinct = requests.dropDuplicates(["request_id"])
    scored = models.score(model, _bodies(distinct), keep=["request_id"])
    writer = (
        scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    with _state_in_rocksdb(spark):
        return writer.start(output_path)


def hourly_folder_counts_stream(spark: SparkSession, requests: DataFrame, model_path: str, output_path: str,
                                checkpoint: str, lateness: str = "3 days 1 hour", trigger: dict | None = None,
                                name: str | None = None, span: int = SPAN) -> StreamingQuery:
    """Append per-micro-batch updates of ``(clock_hour, hour, prediction, requests)`` to a Parquet log, with a snapshot every ``span`` micro-batches.

    ``hour`` is that of ``sent_at``.  ``clock_hour`` differs from it only for requests dated after their arrival.
    """
    model, _ = models.load_model(model_path)
    timed = requests.where(F.col("sent_at").isNotNull()).withColumn("clock", F.least("sent_at", "received_at"))
    distinct = timed.withWatermark("clock", lateness).dropDuplicates(["request_id", "clock"])
    bodies = distinct.select("request_id", "sent_at", "clock", request_body(F.col("payload")).alias("body"))
    scored = models.score(model, bodies, keep=["request_id", "sent_at", "clock"])
    counts = scored.groupBy(F.window("clock", "1 hour").alias("w"), F.date_trunc("hour", "sent_at").alias("hour"), "prediction").agg(
        F.count(F.lit(1)).alias("requests")
    )
    updates = counts.select(F.col("w.start").alias("clock_hour"), "hour", "prediction", F.col("requests").cast("bigint"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        number = batch_id // span
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").parquet(f"{output_path}/updates/span={number}")
        if (batch_id + 1) % span == 0:
            # A replay after a restart writes the same snapshot again; until it is there, readers use the one before.
            newest = _newest_counts(batch.sparkSession, output_path, number)
            newest.coalesce(1).write.mode("overwrite").parquet(f"{output_path}/snapshots/span={number}")

    writer = (
        updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(append_batch).trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    with _state_in_rocksdb(spark):
        return writer.start()


def _newest_counts(spark: SparkSession, output_path: str, until: int | None = None) -> DataFrame:
    """The newest update of every key up to the end of span ``until``, from the last snapshot before it and the updates since."""
    log, snapshots = spark.read.parquet(output_path + "/updates"), read_if_written(spark, output_path + "/snapshots")
    if until is not None:
        log, snapshots = (t if t is None else t.where(condition) for t, condition in ((log, F.col("span") <= until), (snapshots, F.col("span") < until)))
    last = None if snapshots is None else snapshots.agg(F.max("span")).first()[0]
    if last is not None:
        log = log.where(F.col("span") > last).unionByName(snapshots.where(F.col("span") == last))
    newest = F.row_number().over(Window.partitionBy("clock_hour", "hour", "prediction").orderBy(F.desc("batch_id"), F.desc("requests")))
    return log.drop("span").withColumn("_n", newest).where(F.col("_n") == 1).drop("_n")


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Current ``(hour, prediction, requests)``: the newest update of every key, summed over clock hours."""
    return _newest_counts(spark, output_path).groupBy("hour", "prediction").agg(F.sum("requests").alias("requests"))
