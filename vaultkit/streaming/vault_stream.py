"""Feed the vault continuously from the change log read as a stream.

Each micro-batch is decoded once (undecodable records go to the quarantine
table with a reason and the batch goes on), then merged into all 21 vault
tables with the same loaders as a batch build. There is no watermark: nothing
is dropped as late, and within a batch the log position (partition, offset)
orders the events, so the last arrival is current.

Restart safety: the checkpoint records the committed micro-batches, and each
vault table records the batch ids it has applied. A micro-batch replayed after
a stop finds its tables committed and changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaultkit.plans.warehouse import Warehouse
from vaultkit.sources.extracts import CHANGE_LOG_SCHEMA

log = logging.getLogger("vaultkit")


def change_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The change log as a stream of Parquet files landing in ``path`` (earliest first)."""
    r = spark.readStream.schema(CHANGE_LOG_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def kafka_change_stream(spark: SparkSession, servers: str, topics: list[str]) -> DataFrame:
    """The change topics read from Kafka from the earliest offset, in the log record shape."""
    from pyspark.sql import functions as F
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest").load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("ingested_at"))


class VaultBatchWriter:
    """The foreachBatch body: stream batch b becomes vault batch b + 1 (0 is the snapshot)."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        vault_batch = batch_id + 1
        staged = self.wh.stage_changes(batch, vault_batch)
        self.wh.apply_batch(vault_batch, staged, with_snapshot=False)
        log.info("stream batch %s applied", batch_id)


def start_vault_stream(wh: Warehouse, changes: DataFrame, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the stream into the warehouse's vault.

    The extracts must be loaded first; they are applied as the starting snapshot
    (vault batch 0) unless that batch is already committed.
    """
    if not wh.store.committed("hub_user", 0):
        wh.apply_batch(0, None, with_snapshot=True)
    w = (changes.writeStream.foreachBatch(VaultBatchWriter(wh))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
