"""Reports kept up to date while a topic streams in.

A live report is a streaming aggregation over the parsed messages. Its
state lives in Spark's checkpointed state store, so it survives restarts
and executor loss. After every micro-batch the complete result (one row per
group, so bounded by the number of groups, not by the data) is appended as a
new epoch partition of a Parquet folder; ``latest`` reads the newest one. Epochs
are numbered by the checkpoint, so an output folder belongs to one checkpoint.
Earlier epochs stay as a small history (one row per group each); nothing is
removed.

The hourly counts keep no watermark on purpose: a late message still counts
in its own hour, however late it arrives, and the state holds one row per
hour of producer time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedline import layouts as L
from feedline.operators import records as P
from feedline.operators import reports as R
from feedline.operators.partitioning import spread_stream
from feedline.sources.tables import ParquetTable
from feedline.sources.topic import StartingOffsets, kept_start
from feedline.streaming.batches import AVAILABLE_NOW, finish, start_batches


def accepted_report(report: R.Report) -> Callable[[DataFrame], DataFrame]:
    """Counts of a configured report over the accepted records of the stream."""

    def build(parsed: DataFrame) -> DataFrame:
        return report.counts(P.accepted(parsed, L.APPROVALS))

    return build


def reject_counts(parsed: DataFrame) -> DataFrame:
    """Rejected messages per reason."""
    rejected = parsed.filter(F.col(P.REASON).isNotNull())
    return rejected.groupBy(P.REASON).agg(F.count(F.lit(1)).alias("messages"))


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Accepted and rejected messages per UTC hour of producer time.

    The hour is cut on epoch microseconds, so it is the UTC hour whatever the
    session time zone.
    """
    micros = F.unix_micros(F.col("timestamp"))
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour_start")
    return parsed.groupBy(hour).agg(
        F.count_if(F.col(P.REASON).isNull()).alias("accepted"),
        F.count_if(F.col(P.REASON).isNotNull()).alias("rejected"),
    )


@dataclass
class LiveReport:
    """A streaming aggregation over an approval topic and where its snapshots go."""

    topic: object  # FileTopic or KafkaTopic
    build: Callable[[DataFrame], DataFrame]
    output: str
    checkpoint: str
    spread_to: int | None = None  # round-robin micro-batches over this many tasks before parsing

    _schema: T.StructType | None = field(default=None, init=False, repr=False)

    def _write(self, batch: DataFrame, epoch: int) -> None:
        # Always run: computing the result is what brings the state of this epoch up to date.
        self._snapshots().append(batch, f"{epoch:020d}", again=True)

    def _snapshots(self) -> ParquetTable:
        return ParquetTable(self.output, self._schema)

    def start(
        self, spark: SparkSession, trigger: str = "10 seconds", starting_offsets: StartingOffsets = "earliest"
    ) -> StreamingQuery:
        start = kept_start(spark, self.topic, starting_offsets, self.checkpoint)
        stream = spread_stream(self.topic.read_stream(spark, start), self.spread_to)
        parsed = P.parse_messages(stream, L.APPROVALS, ("timestamp",), "live_report_records")
        result = self.build(parsed)
        self._schema = result.schema
        return start_batches(result, self._write, self.checkpoint, trigger, "complete")

    def drain(self, spark: SparkSession) -> DataFrame:
        """Process every available message, stop, and return the final result."""
        finish(self.start(spark, AVAILABLE_NOW))
        return self.latest(spark)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The complete result written last."""
        return self._snapshots().read_newest(spark)
