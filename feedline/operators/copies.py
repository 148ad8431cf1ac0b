"""Rows that are equal in every column.

Tables of wide rows are mostly free of copies, so counting whole rows would keep nearly
all of a task's rows in memory. Their fingerprints are counted instead, and only
rows that share one are compared in full: two different rows never count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRINT = "_fingerprint"


def _marked(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with their fingerprints, and the fingerprints of more than one row."""
    marked = rows.withColumn(_PRINT, F.xxhash64(*rows.columns))
    shared = marked.groupBy(_PRINT).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(_PRINT)
    return marked, shared


def _counted(marked: DataFrame, shared: DataFrame, columns: list[str]) -> DataFrame:
    alike = marked.join(shared, _PRINT, "left_semi")
    return alike.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row that occurs more than once, with its number of ``copies``; a null equals a null."""
    return _counted(*_marked(rows), rows.columns).where("copies > 1")


def merge_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once, with its number of ``copies``; a null equals a null."""
    marked, shared = _marked(rows)
    single = marked.join(shared, _PRINT, "left_anti").select(*rows.columns, F.lit(1).cast("long").alias("copies"))
    return single.unionByName(_counted(marked, shared, rows.columns))
