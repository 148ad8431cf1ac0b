"""Winning back records from the messages that an ingest rejected.

A retry parses every message that is still rejected once more, forgiving two faults (see
``records.parse_rejected``). Recovered records are appended to the stored table, and
their messages are never tried again. The others are listed with their latest reason.

Each retry writes the recovered records under a key of its own, then appends them to the
stored table, and last writes what stays rejected under the same key. A retry that was cut
short is therefore known by the missing list; the next one first finishes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import layouts as L
from feedline.operators import records as P
from feedline.sources.tables import ParquetTable
from feedline.streaming.ingest import REJECT_COLUMNS, reject_table

RECOVERED_SCHEMA = T.StructType(
    [
        *[field for field in L.TOPIC_SCHEMA.fields if field.name in L.TOPIC_POSITION],
        T.StructField("ingest_reason", T.StringType()),
        *L.APPROVAL_SCHEMA.fields,
    ]
)


@dataclass
class Recovery:
    """Retries of what ``rejects`` holds, with their results in the folder ``output``."""

    rejects: ParquetTable
    table: object  # ParquetTable or JdbcTable
    output: str

    @property
    def recovered(self) -> ParquetTable:
        """Every recovered record with its message's position and why the ingest had rejected it."""
        return ParquetTable(f"{self.output}/recovered", RECOVERED_SCHEMA)

    @property
    def _remaining(self) -> ParquetTable:
        return reject_table(f"{self.output}/remaining")

    def still_rejected(self, spark: SparkSession) -> DataFrame:
        """Messages that the latest retry could not recover, with its reason."""
        return self._remaining.read_newest(spark)

    def run(self, spark: SparkSession) -> None:
        """Try every message that was rejected and not recovered yet."""
        last = self.recovered.newest_batch(spark)
        if last != self._remaining.newest_batch(spark):
            self._store(spark, last)
        done = self.recovered.read(spark).select(*L.TOPIC_POSITION)
        rejected = self.rejects.read(spark).withColumnRenamed("reason", "ingest_reason")
        waiting = rejected.join(done, list(L.TOPIC_POSITION), "left_anti")
        parsed = P.parse_rejected(waiting, L.APPROVALS, (*REJECT_COLUMNS[:4], "ingest_reason"))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            key = f"retry-{int(last.split('-')[1]) + 1 if last else 0:08d}"
            self.recovered.append(P.accepted(parsed, L.APPROVALS, RECOVERED_SCHEMA.fieldNames()[:4]), key)
            self._store(spark, key)
            self._remaining.append(P.rejected(parsed, REJECT_COLUMNS[:4]), key)
        finally:
            parsed.unpersist()

    def _store(self, spark: SparkSession, key: str) -> None:
        """Append the records of the latest retry to the stored table."""
        self.table.append(self.recovered.read_newest(spark).select(*L.APPROVAL_COLUMNS), key)
