"""Export files: their lines as a table, and CSV exports of reports.

Export files arrive as a table of lines (``file_name, line_no, line``) or as
raw files (``read_export_files`` numbers their lines). Line 1 of each file
is its header; Windows files end lines with a carriage return. ``data_lines``
turns the lines into those that carry records.

Reports are exported as folders of comma-separated parts with a header.
``export_run`` writes every report of one run under one shared local-time
stamp, so each run gets new folders and earlier runs stay.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

STAMP_FORMAT = "%Y%m%d_%H%M%S"

#: Where a line stands, and its text.
LINE_COLUMNS = ("file_name", "line_no", "line")
LINE_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

#: A line as a text source reads it, with the file and the split of the file that it comes from.
FILE_LINE = (
    "_metadata.file_path as _path",
    "url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name",
    "_metadata.file_block_start as _split",
    "value as line",
)


def strip_final_cr(line: Column | str) -> Column:
    """Remove one final carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r\\z", "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of export files without each file's header (line 1), final CR removed."""
    return lines.filter(F.col("line_no") != 1).select(
        "file_name", "line_no", strip_final_cr("line").alias("line")
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw UTF-8 export files as ``file_name, line_no, line`` (every line, header included).

    Lines end at ``\\n``; a carriage return before it stays in the line (see
    ``data_lines``). A byte-order mark at the very start of a file is dropped
    by the line reader, so a header line comes back without it.
    """
    return number_lines(spark.read.option("lineSep", "\n").text(path).selectExpr(*FILE_LINE))


def number_lines(lines: DataFrame) -> DataFrame:
    """``LINE_COLUMNS`` of lines read as ``FILE_LINE``, also those of a stream's batch.

    Line numbers are exact and need no sort: a file split keeps its lines in
    order, so a line's number is its place within its split plus the lines of
    the file's earlier splits, taken from a small summary with one row per
    split.
    """
    tagged = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = tagged.groupBy("_path", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select(
        "_path", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(starts, ["_path", "_split"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return numbered.select("file_name", line_no.alias("line_no"), "line")


def export_csv(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write comma-separated parts with a header.

    Leading and trailing white space of values is removed and values with
    commas or quotes are quoted (the CSV writer's defaults). An existing
    folder is an error unless ``replace`` is set, which replaces its
    content; set it only for an export folder the caller owns.
    """
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).option("header", True).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read an export back with a known schema (empty and NULL text both read as NULL).

    Values may hold line breaks, so each part is read as a whole.
    """
    return spark.read.schema(schema).option("header", True).option("multiLine", True).csv(path)


def run_stamp(when: _dt.datetime | None = None) -> str:
    """The run's local start time as ``yyyyMMdd_HHmmss``."""
    return (when or _dt.datetime.now()).strftime(STAMP_FORMAT)


@dataclass(frozen=True)
class Export:
    report: str
    directory: str
    path: str


def export_run(
    reports: Mapping[str, DataFrame],
    root: str,
    stamp: str,
    prefixes: Mapping[str, str] | None = None,
) -> list[Export]:
    """Export each report to ``<prefix><stamp>.csv`` under ``root``; earlier runs stay.

    The prefix of report ``requestN`` defaults to ``resultN``.
    """
    done = []
    for name, df in reports.items():
        prefix = (prefixes or {}).get(name, name.replace("request", "result"))
        directory = f"{prefix}{stamp}.csv"
        path = f"{root.rstrip('/')}/{directory}"
        df.write.mode("errorifexists").option("header", True).csv(path)
        done.append(Export(name, directory, path))
    return done


def exported_row_counts(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """``report, directory, rows``: data rows read back from each exported folder."""
    out = None
    for e in exports:
        n = spark.read.option("header", True).option("multiLine", True).csv(e.path).select(
            F.lit(e.report).alias("report"), F.lit(e.directory).alias("directory")
        )
        part = n.groupBy("report", "directory").agg(F.count(F.lit(1)).alias("rows"))
        # A report with no groups still has its row, with 0 rows.
        empty = spark.createDataFrame([(e.report, e.directory, 0)], "report string, directory string, rows long")
        part = part.unionByName(empty).groupBy("report", "directory").agg(F.max("rows").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out
