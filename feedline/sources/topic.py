"""Topics: reading messages as a stream or a table, and publishing lines to them.

Two kinds of topic share one interface:

* ``KafkaTopic`` -- a Kafka topic through Spark's Kafka source and sink
  (needs the spark-sql-kafka package on the classpath).
* ``FileTopic``  -- a folder (or single file) of Parquet files with Kafka's
  columns ``topic, partition, offset, timestamp, key, value``. It serves as
  an archive of a topic and as an offline stand-in: the file stream source
  turns every new file into new messages, and its checkpoint records which
  files were read, so a restart resumes after the last committed batch.

Starting offsets follow Kafka's convention: ``"earliest"``, ``"latest"`` or
a mapping ``{partition: first offset to read}`` (-2 meaning earliest).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import layouts as L

StartingOffsets = str | Mapping[int, int]


@dataclass
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _reader(self, reader):
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        reader = reader.option("subscribe", self.name)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader

    @staticmethod
    def _offsets_json(name: str, starting: StartingOffsets) -> str:
        if isinstance(starting, str):
            return starting
        inner = ", ".join(f'"{p}": {o}' for p, o in sorted(starting.items()))
        return f'{{"{name}": {{{inner}}}}}'

    def read_stream(self, spark: SparkSession, starting_offsets: StartingOffsets = "earliest") -> DataFrame:
        reader = self._reader(spark.readStream).option(
            "startingOffsets", self._offsets_json(self.name, starting_offsets)
        )
        return reader.load().select(*L.TOPIC_SCHEMA.fieldNames())

    def read_batch(self, spark: SparkSession) -> DataFrame:
        reader = self._reader(spark.read).option("startingOffsets", "earliest").option("endingOffsets", "latest")
        return reader.load().select(*L.TOPIC_SCHEMA.fieldNames())

    def publish(self, messages: DataFrame) -> None:
        """Send ``key, value`` rows; each task flushes its producer before it succeeds."""
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.name)
            .save()
        )


def _as_pattern(path: str) -> str:
    """A path the file stream source accepts for a single file as well as a folder.

    The source insists that a non-pattern path is a folder; wrapping the
    last character of a ``.parquet`` file name in a character class makes it
    a pattern that matches just that file.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


@dataclass
class FileTopic:
    """A topic kept as Parquet files with Kafka's columns."""

    path: str
    name: str = "approvals.raw"
    partitions: int = 8
    # Bounds a micro-batch, so a long topic is read in many of them.
    max_files_per_trigger: int = 64

    def read_batch(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(L.TOPIC_SCHEMA).parquet(self.path)
        except Exception as exc:  # an empty topic has no folder yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return spark.createDataFrame([], L.TOPIC_SCHEMA)
            raise

    def read_stream(self, spark: SparkSession, starting_offsets: StartingOffsets = "earliest") -> DataFrame:
        # Archived files keep their old dates, and all of them count.
        reader = spark.readStream.schema(L.TOPIC_SCHEMA).option("maxFileAge", "36500d")
        reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        stream = reader.parquet(_as_pattern(self.path))
        return self._from_offsets(spark, stream, starting_offsets)

    def next_offsets(self, spark: SparkSession) -> dict[int, int]:
        """The offset after the last message of each partition (one row per partition)."""
        ends = self.read_batch(spark).groupBy("partition").agg(F.max("offset").alias("end")).collect()
        return {r["partition"]: r["end"] + 1 for r in ends}

    def _from_offsets(self, spark: SparkSession, stream: DataFrame, starting: StartingOffsets) -> DataFrame:
        if starting == "earliest":
            return stream
        if starting == "latest":
            starting = self.next_offsets(spark)
        cond = F.lit(True)
        for part, first in starting.items():
            if first >= 0:
                cond = cond & ~((F.col("partition") == part) & (F.col("offset") < first))
        return stream.filter(cond)

    def publish(self, messages: DataFrame) -> None:
        """Append ``key, value`` rows as new messages.

        Like a broker, the topic assigns each message a partition (by key
        hash, or by the writing task when the key is NULL), an offset that
        increases within the partition, and the publish time. Offsets
        continue after the largest offset already in the topic.
        """
        existing = self.read_batch(spark=messages.sparkSession).agg(F.max("offset").alias("m")).first()
        base = 0 if existing is None or existing["m"] is None else existing["m"] + 1
        part = F.when(
            F.col("key").isNull(), F.pmod(F.spark_partition_id(), F.lit(self.partitions))
        ).otherwise(F.pmod(F.hash("key"), F.lit(self.partitions)))
        out = messages.select(
            F.lit(self.name).alias("topic"),
            part.cast("int").alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
        )
        out.write.mode("append").parquet(self.path)


def kept_start(spark: SparkSession, topic: object, starting: StartingOffsets, checkpoint: str) -> StartingOffsets:
    """Where a stream with this checkpoint starts, the same at every restart.

    For a file topic, ``latest`` means the end of the topic at the first start;
    these offsets are kept beside the checkpoint. Kafka's source does this itself.
    """
    if starting != "latest" or not isinstance(topic, FileTopic):
        return starting
    path = f"{checkpoint.rstrip('/')}-start"
    try:
        return {r["partition"]: r["offset"] for r in spark.read.schema("partition int, offset long").parquet(path).collect()}
    except Exception as exc:  # the first start
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    start = topic.next_offsets(spark)
    spark.createDataFrame(list(start.items()), "partition int, offset long").coalesce(1).write.parquet(path)
    return start
