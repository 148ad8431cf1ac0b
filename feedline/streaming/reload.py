"""Loading one time span of a topic again and replacing just the rows that came from it.

Rows keep the position and time of their message. A reload writes the span's records anew
and then one row for each topic partition that says which time span it covers, and up to which
offset. From then on, older rows within that cover no longer count. Nothing stored is
rewritten, messages that arrive later keep their rows, and a reload that broke off changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import layouts as L
from feedline.operators import records as P
from feedline.sources.tables import BATCH_COLUMN, ParquetTable
from feedline.streaming.ingest import REJECT_COLUMNS, reject_table

_POSITION = [field for field in L.TOPIC_SCHEMA.fields if field.name in (*L.TOPIC_POSITION, "timestamp")]
_COVER = "version long, topic string, partition int, from_time timestamp, to_time timestamp, end_offset long"


@dataclass
class ReloadableTable:
    """Approval records by message in the folder ``path``, of which time spans can be loaded again."""

    path: str

    @property
    def rows(self) -> ParquetTable:
        return ParquetTable(f"{self.path}/rows", T.StructType([*_POSITION, *L.APPROVAL_SCHEMA.fields]))

    @property
    def rejects(self) -> ParquetTable:
        """The rejected messages of every reload."""
        return reject_table(f"{self.path}/rejects")

    @property
    def _covers(self) -> ParquetTable:
        return ParquetTable(f"{self.path}/reloads", T.StructType.fromDDL(_COVER))

    def _reloads(self, spark: SparkSession) -> int:
        newest = self._covers.newest_batch(spark)
        return int(newest.split("-")[1]) if newest else 0

    def append(self, records: DataFrame, batch_key: str) -> None:
        """Add records with their message's position and time; a batch is stored once."""
        self.rows.append(records, batch_key)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every row that counts: position, time and record."""
        version = F.coalesce(F.regexp_extract(BATCH_COLUMN, r"^reload-(\d+)$", 1).try_cast("long"), F.lit(0))
        rows = self.rows.read_batches(spark).withColumn("_version", version)
        rows = rows.where(F.col("_version") <= self._reloads(spark)).alias("row")
        # One row for each reload and topic partition, however many messages these cover.
        cover = F.broadcast(self._covers.read(spark)).alias("cover")
        replaced = F.expr(
            "row.topic = cover.topic and row.partition = cover.partition and row._version < cover.version "
            "and row.timestamp >= cover.from_time and row.timestamp < cover.to_time and row.offset <= cover.end_offset"
        )
        return rows.join(cover, replaced, "left_anti").select(*self.rows.schema.fieldNames())

    def reload(self, messages: DataFrame, start: dt.datetime, end: dt.datetime) -> None:
        """Replace the rows of messages sent from ``start`` to before ``end`` by what ``messages`` has for that span."""
        spark = messages.sparkSession
        version = self._reloads(spark) + 1
        key = f"reload-{version:08d}"
        span = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        parsed = P.parse_messages(span, L.APPROVALS, (*REJECT_COLUMNS[:4], "timestamp")).persist(StorageLevel.DISK_ONLY)
        try:
            # Another try at a reload that broke off writes again, as messages may have come in between.
            self.rows.append(P.accepted(parsed, L.APPROVALS, (*L.TOPIC_POSITION, "timestamp")), key, again=True)
            self.rejects.append(P.rejected(parsed, REJECT_COLUMNS[:4]), key, again=True)
            cover = parsed.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
            times = {"version": F.lit(version), "from_time": F.lit(start), "to_time": F.lit(end)}
            self._covers.append(cover.withColumns(times), key)
        finally:
            parsed.unpersist()
