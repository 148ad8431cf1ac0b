"""Payloads that a retrying producer sent again, reported while the topic streams in.

A message is a redelivery if the same bytes stand at a lower offset of its partition and
no more than a given time passed in between. Time is told by each partition's own clock, the
greatest timestamp so far, so late messages and partitions that lag behind change nothing.

For every batch, the watch keeps the last place of each payload as a digest, and each
partition's clock. The next batch reads only digests recent enough to match; older ones are
forgotten. A batch that runs again replaces what it wrote and reads only earlier batches, so
restarts neither lose nor repeat a row. Batches must bring each partition in the order of offsets,
as topics do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from feedline.operators.topic_audits import DEFAULT_BUCKET_WIDTH, with_clock
from feedline.sources.tables import BATCH_COLUMN, ParquetTable
from feedline.streaming.batches import AVAILABLE_NOW, finish, start_batches

_PART = ("topic", "partition")
_PAYLOAD = (*_PART, "digest")


def find_redeliveries(
    messages: DataFrame, earlier: DataFrame, hours: int, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Messages whose payload came before: ``topic, partition, offset, timestamp, previous_offset``.

    ``messages`` have ``offset, timestamp, clock`` beside ``topic, partition, digest``;
    ``earlier`` has the last ``offset`` and ``clock`` of payloads before them. A payload sent very often is
    compared within ranges of offsets, each of which hands on its last place only.
    """
    ranged = messages.withColumn("_range", F.expr(f"offset div {int(bucket_width)}"))
    last = [F.max("offset").alias("last_offset"), F.max("clock").alias("last_clock")]  # clocks never turn back
    per_range = ranged.groupBy(*_PAYLOAD, "_range").agg(*last)
    before = earlier.groupBy(*_PAYLOAD).agg(*last).withColumn("_range", F.lit(-1).cast("long"))
    in_order = Window.partitionBy(*_PAYLOAD).orderBy("_range")
    handed_on = (
        per_range.unionByName(before)
        .withColumns({c: F.lag(c).over(in_order) for c in ("last_offset", "last_clock")})
        .where("last_offset is not null")
    )
    inside = Window.partitionBy(*_PAYLOAD, "_range").orderBy("offset")
    own = ranged.withColumns({"own_offset": F.lag("offset").over(inside), "own_clock": F.lag("clock").over(inside)})
    found = own.join(handed_on, [*_PAYLOAD, "_range"], "left")
    previous_clock = F.coalesce("own_clock", "last_clock")
    return found.where(F.col("clock") <= previous_clock + F.expr(f"INTERVAL {int(hours)} HOURS")).select(
        *_PART, "offset", "timestamp", F.coalesce("own_offset", "last_offset").alias("previous_offset")
    )


@dataclass
class RedeliveryWatch:
    """Reports redeliveries of a topic to a table in the folder ``output``, which belongs to one checkpoint."""

    topic: object  # FileTopic or KafkaTopic
    output: str
    checkpoint: str
    hours: int = 168

    def _table(self, name: str, schema: str) -> ParquetTable:
        return ParquetTable(f"{self.output}/{name}", T.StructType.fromDDL(schema))

    @property
    def found(self) -> ParquetTable:
        columns = "topic string, partition int, offset long, timestamp timestamp, previous_offset long"
        return self._table("redeliveries", columns)

    @property
    def _payloads(self) -> ParquetTable:
        return self._table("payloads", "topic string, partition int, digest binary, offset long, clock timestamp")

    @property
    def _clocks(self) -> ParquetTable:
        return self._table("clocks", "topic string, partition int, clock timestamp")

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, f"{batch_id:020d}"
        last_key = f"{batch_id - 1:020d}"
        clocks = self._clocks.read_batch(spark, last_key) if batch_id else spark.createDataFrame([], self._clocks.schema)
        # One row for each topic partition, however many messages there are.
        clocks = spark.createDataFrame(clocks.collect(), self._clocks.schema)
        digest = F.unhex(F.sha2("value", 256)).alias("digest")
        told = with_clock(batch.select(*_PART, "offset", "timestamp", digest))
        carried = F.broadcast(clocks.withColumnRenamed("clock", "_before"))
        told = told.join(carried, list(_PART), "left").withColumn("clock", F.greatest("clock", "_before")).drop("_before")
        told = told.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            sent = told.where("digest is not null")
            oldest = clocks.agg(F.min("clock")).first()[0]
            earlier = self._payloads.read_batches(spark).where(F.col(BATCH_COLUMN) < key).drop(BATCH_COLUMN)
            if oldest is not None:
                earlier = earlier.where(F.col("clock") >= F.lit(oldest) - F.expr(f"INTERVAL {int(self.hours)} HOURS"))
            self.found.append(find_redeliveries(sent, earlier, self.hours), key, again=True)
            last = sent.groupBy(*_PAYLOAD).agg(F.max("offset").alias("offset"), F.max("clock").alias("clock"))
            self._payloads.append(last, key, again=True)
            now = told.select(*_PART, "clock").unionByName(clocks).groupBy(*_PART).agg(F.max("clock").alias("clock"))
            self._clocks.append(now, key, again=True)
        finally:
            told.unpersist()

    def run(self, spark: SparkSession, trigger: str = AVAILABLE_NOW, wait_seconds: float | None = None) -> None:
        """Go on from the checkpoint: to the end of the topic, or at an interval."""
        finish(start_batches(self.topic.read_stream(spark), self._write, self.checkpoint, trigger), wait_seconds)
