"""A directory of companies, kept up to date while the approval topic streams in.

The stream's state has one row for each company: what its newest message says, and how
many messages it had. A late message counts but never replaces a newer one. After a
batch, only the companies that it touched are written, as new versions of their rows.
A company's count grows with every version, so the version with the largest count is the
current one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import layouts as L
from feedline.operators import records as P
from feedline.sources.tables import ParquetTable
from feedline.sources.topic import StartingOffsets, kept_start
from feedline.streaming.batches import AVAILABLE_NOW, batch_key, finish, start_batches

#: What the directory tells of a company, all from its newest message.
DETAILS = ("designation", "sigle", "activite", "code_postal", "ville", "departement", "pays")
_POSITION = ("timestamp", *L.TOPIC_POSITION)

DIRECTORY_SCHEMA = T.StructType(
    [
        T.StructField("numero_siren", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in DETAILS],
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("messages", T.LongType()),
    ]
)


def newest_by_company(parsed: DataFrame) -> DataFrame:
    """The newest accepted message of each company number but 0, on tables and streams alike.

    Newest is the greatest timestamp, then topic, partition and offset.
    """
    known = parsed.where(F.col(P.REASON).isNull() & (F.col("numero_siren") != 0))
    newest = known.groupBy("numero_siren").agg(
        F.max_by(F.struct(*DETAILS), F.struct(*_POSITION)).alias("newest"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("messages"),
    )
    return newest.select("numero_siren", "newest.*", "last_seen", "messages")


@dataclass
class CompanyDirectory:
    """A directory stored in the folder ``output``, fed by an approval topic."""

    topic: object  # FileTopic or KafkaTopic
    output: str
    checkpoint: str

    @property
    def versions(self) -> ParquetTable:
        return ParquetTable(self.output, DIRECTORY_SCHEMA)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch.sparkSession, self.checkpoint, "companies", batch_id)
        # Always run, even for a batch already written: computing it brings the state up to date.
        self.versions.append(batch, key, again=True)

    def run(
        self,
        spark: SparkSession,
        trigger: str = AVAILABLE_NOW,
        wait_seconds: float | None = None,
        starting_offsets: StartingOffsets = "earliest",
    ) -> None:
        """Go on from the checkpoint: to the end of the topic, or at an interval."""
        start = kept_start(spark, self.topic, starting_offsets, self.checkpoint)
        parsed = P.parse_messages(self.topic.read_stream(spark, start), L.APPROVALS, _POSITION, "directory_records")
        finish(start_batches(newest_by_company(parsed), self._write, self.checkpoint, trigger, "update"), wait_seconds)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every company."""
        row = F.struct(*DIRECTORY_SCHEMA.fieldNames())
        newest = F.max_by(row, "messages").alias("row")
        return self.versions.read(spark).groupBy("numero_siren").agg(newest).select("row.*")
