"""Stored tables: reading them and appending to them.

A stored table is where accepted records land and what reports read. Two
kinds share one small interface:

* ``JdbcTable`` -- a database table reached through Spark's JDBC reader and
  writer (the production store). Reads can be split into parallel ranges on
  a numeric column; writes are batched and bind parameters, so text with
  apostrophes is stored intact.
* ``ParquetTable`` -- a folder of Parquet files, optionally on top of
  earlier snapshots (read-only paths holding rows stored before). Every
  write gets a folder of its own and counts only once a marker says that it
  is complete, so a replayed batch adds no copies and half a batch is never
  read. Nothing stored is ever removed.

``read_table`` opens one of the named input tables of a data folder.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Partition columns of Parquet tables: the batch, and the write that stored it.
BATCH_COLUMN = "ingest_batch"
WRITE_COLUMN = "ingest_write"
# Markers of complete writes; readers of the table skip a folder of this name.
MARKERS = "_complete"
_MARKER_SCHEMA = f"{WRITE_COLUMN} string, finished_ns long, {BATCH_COLUMN} string"


def _missing(exc: Exception) -> bool:
    """True for the error of reading a folder that does not exist yet."""
    return "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table of either kind: one that writes were appended to, or plain Parquet files.

    Of the first kind, only rows of complete writes count (see ``ParquetTable``).
    """
    try:
        plain = spark.read.parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):  # no write has got as far as a file
            raise
        return ParquetTable(path, schema).read(spark)
    return ParquetTable(path, schema).read(spark) if BATCH_COLUMN in plain.columns else plain


@dataclass
class ParquetTable:
    """A table stored as Parquet: earlier snapshots plus an append folder."""

    path: str
    schema: T.StructType
    snapshots: Sequence[str] = field(default_factory=tuple)

    def read(self, spark: SparkSession) -> DataFrame:
        names = [f.name for f in self.schema.fields]
        parts = [spark.read.schema(self.schema).parquet(p).select(*names) for p in self.snapshots]
        appended = self._read_appended(spark)
        if appended is not None:
            parts.append(appended.select(*names))
        if not parts:
            return spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_appended(self, spark: SparkSession) -> DataFrame:
        """Only the rows appended to this table, not those of its snapshots."""
        appended = self._read_appended(spark)
        if appended is None:
            return spark.createDataFrame([], self.schema)
        return appended.select(*[f.name for f in self.schema.fields])

    def read_batches(self, spark: SparkSession) -> DataFrame:
        """The appended rows with their batch key column (``ingest_batch``)."""
        appended = self._read_appended(spark)
        if appended is None:
            full = T.StructType(list(self.schema.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
            return spark.createDataFrame([], full)
        return appended

    def compact(self, spark: SparkSession, new_path: str, rows_per_file: int = 1_000_000) -> "ParquetTable":
        """Rewrite the appended batches into ``new_path`` with fewer, larger files.

        Each micro-batch leaves one small file per task; here every batch is
        rewritten as about ``rows / rows_per_file`` files. A large batch is
        split by a hash of its rows, so no batch, however big, lands in one
        task. The batch column is kept, so replayed batches are still
        recognised. Nothing is removed: the returned table reads the new
        folder, and retiring the old one is left to its owner. Run it while
        no stream writes to the table.
        """
        names = [f.name for f in self.schema.fields]
        batches = self.read_batches(spark)
        files = batches.groupBy(BATCH_COLUMN).agg(
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))).alias("_files")
        )
        sized = batches.join(files, BATCH_COLUMN)
        part = F.pmod(F.xxhash64(*[F.col(c) for c in names]), F.col("_files")).alias("_file")
        (
            sized.select(*names, BATCH_COLUMN, F.lit("compacted").alias(WRITE_COLUMN), part)
            .repartition(BATCH_COLUMN, "_file")
            .drop("_file")
            .write.mode("errorifexists")
            .partitionBy(BATCH_COLUMN, WRITE_COLUMN)
            .parquet(new_path)
        )
        markers = self.complete_writes(spark)
        if markers is not None:
            marked = markers.withColumn(WRITE_COLUMN, F.lit("compacted"))
            marked.write.partitionBy(BATCH_COLUMN).parquet(f"{new_path}/{MARKERS}")
        return ParquetTable(new_path, self.schema, tuple(self.snapshots))

    def complete_writes(self, spark: SparkSession) -> DataFrame | None:
        """The newest complete write of every batch, or None before the first one."""
        try:
            markers = spark.read.schema(_MARKER_SCHEMA).parquet(f"{self.path}/{MARKERS}")
        except Exception as exc:
            if _missing(exc):
                return None
            raise
        newest = F.max_by(WRITE_COLUMN, "finished_ns").alias(WRITE_COLUMN)
        return markers.groupBy(BATCH_COLUMN).agg(newest, F.max("finished_ns").alias("finished_ns"))

    def _read_appended(self, spark: SparkSession) -> DataFrame | None:
        markers = self.complete_writes(spark)
        if markers is None:
            return None
        keys = [T.StructField(c, T.StringType()) for c in (BATCH_COLUMN, WRITE_COLUMN)]
        stored = spark.read.schema(T.StructType(list(self.schema.fields) + keys)).parquet(self.path)
        return stored.join(markers, [BATCH_COLUMN, WRITE_COLUMN], "left_semi").select(
            *[f.name for f in self.schema.fields], BATCH_COLUMN
        )

    def has_batch(self, spark: SparkSession, batch_key: str) -> bool:
        """True when a write of ``batch_key`` is complete.

        Only the batch's own marker is looked up, so this costs the same
        however many batches the table holds. Batch keys must be plain
        path-safe text (letters, digits, ``-``, ``_``).
        """
        try:
            marker = spark.read.parquet(f"{self.path}/{MARKERS}/{BATCH_COLUMN}={batch_key}")
            return bool(marker.take(1))
        except Exception as exc:
            if _missing(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def newest_batch(self, spark: SparkSession) -> str | None:
        """The greatest key of a complete batch, or None before the first one.

        Keys are taken from the names of the markers, none of which is opened.
        """
        try:
            markers = spark.read.schema(_MARKER_SCHEMA).parquet(f"{self.path}/{MARKERS}").inputFiles()
        except Exception as exc:
            if _missing(exc):
                return None
            raise
        return max((marker.rpartition(f"/{BATCH_COLUMN}=")[2].split("/")[0] for marker in markers), default=None)

    def read_newest(self, spark: SparkSession) -> DataFrame:
        """The rows of the batch with the greatest key, empty before the first one."""
        key = self.newest_batch(spark)
        return spark.createDataFrame([], self.schema) if key is None else self.read_batch(spark, key)

    def read_batch(self, spark: SparkSession, key: str) -> DataFrame:
        """The rows of one complete batch."""
        marker = spark.read.parquet(f"{self.path}/{MARKERS}/{BATCH_COLUMN}={key}").orderBy(F.desc("finished_ns")).first()
        return spark.read.schema(self.schema).parquet(self._folder(key, marker[WRITE_COLUMN]))

    def _folder(self, batch_key: str, write: str) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_key}/{WRITE_COLUMN}={write}"

    def append(self, df: DataFrame, batch_key: str | None = None, again: bool = False) -> None:
        """Append rows as one batch; nothing stored is ever removed.

        The rows go to a folder of this write alone, and a marker written after
        them makes them count. A write that fails or is cut short has no marker,
        so its rows are never read. With a ``batch_key`` (say a stream and its
        micro-batch), a batch that is complete is not written again, unless
        ``again`` asks for it: then the newest write of the batch counts. Without
        a key, the rows are a batch of their own.
        """
        spark = df.sparkSession
        if batch_key is not None and not again and self.has_batch(spark, batch_key):
            return
        key, write = batch_key or f"load-{uuid.uuid4().hex}", uuid.uuid4().hex
        df.select(*[f.name for f in self.schema.fields]).write.parquet(self._folder(key, write))
        marker = spark.range(1).select(F.lit(write).alias(WRITE_COLUMN), F.lit(time.time_ns()).alias("finished_ns"))
        marker.coalesce(1).write.mode("append").parquet(f"{self.path}/{MARKERS}/{BATCH_COLUMN}={key}")


@dataclass
class JdbcTable:
    """A database table reached through Spark's JDBC data source."""

    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict)
    # Parallel read: column and bounds used to split the scan into ranges.
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int | None = None
    fetch_size: int = 10_000
    batch_size: int = 10_000
    # At most this many concurrent connections when writing (the rows are
    # coalesced to as many tasks); None writes from every task.
    write_connections: int | None = None
    column_types: str | None = None  # createTableColumnTypes for a new table

    def bounds_query(self) -> str:
        """A one-row query for the smallest and largest value of the partition column."""
        c = self.partition_column
        return f"(SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {self.table}) bounds"

    def read_options(self, lower: int | None = None, upper: int | None = None, tasks: int = 1) -> dict[str, str]:
        """Reader options; with a partition column the scan is split into ``tasks`` ranges."""
        options = {"url": self.url, "dbtable": self.table, "fetchsize": str(self.fetch_size), **self.properties}
        if self.partition_column and lower is not None and upper is not None:
            options.update(
                partitionColumn=self.partition_column,
                lowerBound=str(lower),
                upperBound=str(upper),
                numPartitions=str(self.num_partitions or tasks),
            )
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """The table with its database types; split into parallel range scans when possible.

        Without explicit bounds, they come from one pushed-down MIN/MAX query.
        Filters and column selections on the result are pushed to the database.
        """
        lower, upper = self.lower_bound, self.upper_bound
        if self.partition_column and (lower is None or upper is None):
            bounds = (
                spark.read.format("jdbc")
                .options(**{**self.properties, "url": self.url, "dbtable": self.bounds_query()})
                .load()
                .first()
            )
            lower, upper = bounds["lo"], bounds["hi"]
        tasks = spark.sparkContext.defaultParallelism
        return spark.read.format("jdbc").options(**self.read_options(lower, upper, tasks)).load()

    def append(self, df: DataFrame, batch_key: str | None = None) -> None:
        """Append rows in batched, parameter-bound inserts; a failure fails the batch.

        Delivery is at least once: a batch replayed after a failed write can
        insert its rows again.
        """
        writer = (
            df.write.format("jdbc")
            .mode("append")
            .option("url", self.url)
            .option("dbtable", self.table)
            .option("batchsize", str(self.batch_size))
        )
        if self.write_connections:
            writer = writer.option("numPartitions", str(self.write_connections))
        if self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types)
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()
