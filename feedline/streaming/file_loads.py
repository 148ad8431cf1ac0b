"""Loading the export files that arrive in a folder, each file once.

Every run reads the files that no earlier run has finished, however old they are,
and appends their records to the stored table. A file source with a checkpoint
remembers the files by name. The files of a run are read in batches; a batch that
breaks off is loaded again by the next run, and what it had already written counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import layouts as L
from feedline.operators import records as P
from feedline.sources import files as FS
from feedline.sources.tables import ParquetTable
from feedline.streaming.batches import batch_key, finish, start_batches

LOADED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def file_accounts(parsed: DataFrame) -> DataFrame:
    """Lines of each file without its header, and how many of them were accepted and rejected."""
    record = F.col("line_no") > 1
    return parsed.groupBy("file_name").agg(
        F.count_if(record).alias("lines"),
        F.count_if(record & F.col(P.REASON).isNull()).alias("accepted"),
        F.count_if(record & F.col(P.REASON).isNotNull()).alias("rejected"),
    )


@dataclass
class FileLoads:
    """A folder of export files and where their records go.

    ``loaded`` gets one row for each file with any line, even if that is its header alone.
    ``rejects`` keeps the lines that are no records, with their place and reason.
    """

    folder: str
    table: object  # ParquetTable or JdbcTable
    rejects: ParquetTable
    loaded: ParquetTable
    checkpoint: str
    layout: L.RecordLayout = L.APPROVALS
    name: str = "files"
    # Bounds what a batch keeps on disk for its three writes.
    max_files_per_batch: int = 1000

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = FS.number_lines(batch).withColumn("line", FS.strip_final_cr("line"))
        parsed = P.parse_lines(lines, self.layout, FS.LINE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            key = batch_key(batch.sparkSession, self.checkpoint, self.name, batch_id)
            records = parsed.where(F.col("line_no") > 1)
            self.table.append(P.accepted(records, self.layout), key)
            self.rejects.append(P.rejected(records, FS.LINE_COLUMNS), key)
            self.loaded.append(file_accounts(parsed), key)
        finally:
            parsed.unpersist()

    def run(self, spark: SparkSession) -> None:
        """Load every file that no earlier run has finished."""
        reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d")
        files = reader.option("maxFilesPerTrigger", str(self.max_files_per_batch)).text(self.folder)
        finish(start_batches(files.selectExpr(*FS.FILE_LINE), self.write_batch, self.checkpoint))


def loaded_table(path: str) -> ParquetTable:
    """The table of loaded files stored at ``path``."""
    return ParquetTable(path, LOADED_SCHEMA)


def line_reject_table(path: str) -> ParquetTable:
    """A table of rejected lines (file, line number, text, reason) stored at ``path``."""
    return ParquetTable(path, FS.LINE_REJECT_SCHEMA)
