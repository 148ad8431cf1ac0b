"""What a company's stored approvals say about each approval that streams in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import layouts as L
from feedline.functions.text import scheme
from feedline.operators import records as P
from feedline.sources.tables import ParquetTable
from feedline.streaming.batches import AVAILABLE_NOW, batch_key, finish, start_batches

CLASSIFIED_SCHEMA = T.StructType(
    [
        *[field for field in L.TOPIC_SCHEMA.fields if field.name in L.TOPIC_POSITION],
        T.StructField("numero_siren", T.IntegerType()),
        T.StructField("scheme", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def approval_history(approvals: DataFrame) -> DataFrame:
    """``held``: the different (start, end) years of each company and scheme, a small set for any company.

    Approvals without a company, scheme or start year and those that end before they start are left out.
    """
    years = approvals.select(
        "numero_siren",
        scheme("dispositif").alias("scheme"),
        F.col("debut_agrement").alias("start"),
        F.col("fin_agrement").alias("end"),
    ).where("numero_siren <> 0 and scheme is not null and start <> 0 and (`end` = 0 or `end` >= start)")
    return years.groupBy("numero_siren", "scheme").agg(F.collect_set(F.struct("start", "end")).alias("held"))


def classify(records: DataFrame, history: DataFrame) -> DataFrame:
    """Accepted records with ``status``, the first that applies.

    ``incomplete``: no company or start year. ``stored``: the same years are stored.
    ``renewal``: an earlier approval is open-ended or lasts until the year before at least.
    ``return``: there is an earlier approval. ``first``: none of these.
    """
    start, end = F.col("debut_agrement"), F.col("fin_agrement")

    def any_held(condition):
        return F.coalesce(F.exists("held", condition), F.lit(False))

    status = (
        F.when((F.col("numero_siren") == 0) | (start == 0), "incomplete")
        .when(any_held(lambda h: (h["start"] == start) & (h["end"] == end)), "stored")
        .when(any_held(lambda h: (h["start"] < start) & ((h["end"] == 0) | (h["end"] >= start - 1))), "renewal")
        .when(any_held(lambda h: h["start"] < start), "return")
        .otherwise("first")
    )
    known = records.withColumn("scheme", scheme("dispositif")).join(history, ["numero_siren", "scheme"], "left")
    return known.withColumn("status", status)


@dataclass
class IncomingApprovals:
    """Classifies a topic's accepted records into ``table``; ``history`` stays the same throughout."""

    topic: object  # FileTopic or KafkaTopic
    history: DataFrame
    table: ParquetTable
    checkpoint: str

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch.sparkSession, self.checkpoint, "classified", batch_id)
        self.table.append(classify(P.accepted(batch, L.APPROVALS, L.TOPIC_POSITION), self.history), key)

    def run(self, spark: SparkSession, trigger: str = AVAILABLE_NOW, wait_seconds: float | None = None) -> None:
        """Go on from the checkpoint: to the end of the topic, or at an interval."""
        parsed = P.parse_messages(self.topic.read_stream(spark), L.APPROVALS, L.TOPIC_POSITION, "incoming_records")
        finish(start_batches(parsed, self._write, self.checkpoint, trigger), wait_seconds)
