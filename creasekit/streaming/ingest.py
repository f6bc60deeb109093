"""Structured Streaming jobs: file ingest into raw, change-feed consumers, live sixes.

Every stream writes through foreachBatch into the TableStore with the
micro-batch's epoch in the batch id.  foreachBatch may replay an epoch after
a failure; the store skips a batch id it has already committed, so each
micro-batch lands exactly once, and the checkpoint keeps the source
position across restarts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..schemas import MATCH_RAW, STAR_TABLES
from ..sources.store import TableStore
from .refresh import load_new_files, process_pending

DELIVERED = T.StructType([
    T.StructField("consumer", T.StringType()), T.StructField("stg_file_name", T.StringType()),
    T.StructField("stg_file_row_number", T.LongType()),
    T.StructField("stg_file_hashkey", T.StringType()),
])
MATCH_SIXES = T.StructType([
    T.StructField("match_id", T.LongType()), T.StructField("sixes", T.LongType()),
])
LANDED_FEED = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("last_modified", T.TimestampType()), T.StructField("body", T.StringType()),
])

STREAM_SCHEMAS = {"change_feed": DELIVERED, "match_sixes": MATCH_SIXES}


def stream_store(spark: SparkSession, root: str, raw_paths: list[str] | None = None,
                 commit: str = "rename") -> TableStore:
    return TableStore(spark, root, commit=commit, external={"match_raw": list(raw_paths or [])},
                      schemas={**STAR_TABLES, **STREAM_SCHEMAS})


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def read_landed_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed-file records (source, file_name, last_modified, body) in Parquet.

    Files are taken oldest first; each Parquet file of the feed is one
    arrival group.
    """
    reader = spark.readStream.schema(LANDED_FEED).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _batch_id(store: TableStore, name: str, epoch: int) -> str:
    """Names a micro-batch by its checkpoint's query id, as a new checkpoint counts epochs from 0 again."""
    query = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}-{query}-{epoch:08d}"


def start_ingest(files: DataFrame, store: TableStore, checkpoint: str, name: str,
                 trigger: str | None = "available_now") -> StreamingQuery:
    """Load each micro-batch of arriving files into raw, continuing past rejects.

    trigger: "available_now" processes what has arrived and stops; a
    processing-time interval such as "5 minutes" runs on a schedule; an empty
    micro-batch does no work.
    """
    def load(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        load_new_files(store, batch, on_error="continue", batch_id=_batch_id(store, name, epoch))

    writer = files.writeStream.queryName(name).foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_refresh(files: DataFrame, store: TableStore, checkpoint: str, name: str,
                  trigger: str | None = "5 minutes") -> StreamingQuery:
    """Standing refresh: carry each micro-batch of arriving files through raw, clean tables, dimensions and facts.

    A batch that stopped half-way is replayed from the checkpoint and completes its
    missing writes; when no file arrived, nothing runs.
    """
    def carry(batch: DataFrame, epoch: int) -> None:
        load_new_files(store, batch, on_error="continue", batch_id=_batch_id(store, name, epoch))
        process_pending(store)

    writer = files.writeStream.queryName(name).foreachBatch(carry).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_change_feed(store: TableStore, consumer: str, checkpoint: str,
                      trigger: str | None = "available_now",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One consumer's cursor over rows appended to raw: each row delivered exactly once.

    The consumer's position lives in its own checkpoint; delivered rows are
    recorded in the change_feed table under the consumer's epoch.  A consumer's
    first start marks the batches that raw already has, and these are never delivered.
    """
    cursor = f"feed-{consumer}"
    if not store.acknowledged(cursor, "match_raw"):
        store.acknowledge(cursor, "match_raw", [*store.batches("match_raw"), "start"])
    before = store.acknowledged(cursor, "match_raw")
    spark = store.spark
    reader = spark.readStream.schema(MATCH_RAW).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(store.ensure("match_raw")).select("*", F.col("_metadata.file_path").alias("path"))

    def deliver(batch: DataFrame, epoch: int) -> None:
        batch = batch.where(~F.regexp_extract("path", "/b-([^/]+)/", 1).isin(before))
        if batch.isEmpty():
            return
        out = batch.select(F.lit(consumer).alias("consumer"), "stg_file_name",
                           "stg_file_row_number", "stg_file_hashkey")
        store.append("change_feed", out, _batch_id(store, consumer, epoch))

    writer = rows.writeStream.queryName(f"feed_{consumer}").foreachBatch(deliver) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_live_sixes(store: TableStore, checkpoint: str, trigger: str | None = "available_now",
                     name: str = "live_sixes") -> StreamingQuery:
    """Keep sixes per venue current while delivery_fact grows.

    Each micro-batch of new delivery-fact rows is reduced to sixes per match.
    Matches meet their venues when the answer is read (live_sixes_by_venue), so one
    that enters match_fact after its balls counts from then on.
    """
    spark = store.spark
    rows = (spark.readStream.schema(STAR_TABLES["delivery_fact"])
            .option("recursiveFileLookup", "true").parquet(store.ensure("delivery_fact")))

    def fold(batch: DataFrame, epoch: int) -> None:
        per_match = (batch.where(F.col("runs") == 6).groupBy("match_id")
                     .agg(F.count(F.lit(1)).alias("sixes")))
        store.append("match_sixes", per_match, _batch_id(store, name, epoch))

    writer = rows.writeStream.queryName(name).foreachBatch(fold).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def live_sixes_by_venue(store: TableStore) -> DataFrame:
    return (store.read("match_sixes").groupBy("match_id").agg(F.sum("sixes").alias("sixes"))
            .join(store.read("match_fact").select("match_id", "venue_id"), "match_id")
            .join(store.read("venue_dim").select("venue_id", "venue_name"), "venue_id")
            .groupBy("venue_name")
            .agg(F.sum("sixes").cast("bigint").alias("sixes"))
            .orderBy(F.col("sixes").desc(), "venue_name"))


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
