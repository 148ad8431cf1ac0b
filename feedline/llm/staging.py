"""Intermediate tables that several steps of one operator read, and look-ups in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.workspace import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared folder and return it as read back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Keys that are looked up apart are fewer than this.
FREQUENT_KEYS = 1000


def look_up(
    rows: DataFrame, found: DataFrame, key: str, copies: str = "copies", frequent_keys: int = FREQUENT_KEYS
) -> DataFrame:
    """``rows`` with the columns of ``found``, null where it lacks the key.

    ``found`` has one row for each key, and in ``copies`` how many of ``rows`` have it. A
    key that more than one in ``frequent_keys`` rows have would fill a task of its own in a shuffle. There are fewer
    than ``frequent_keys`` such keys, so they are broadcast, and their rows and those without a key stay
    where they are. Both tables are read several times.
    """
    total = found.agg(F.sum(copies)).first()[0] or 0
    often = F.col(copies) * frequent_keys > total
    frequent, others = found.where(often), found.where(~often)
    in_place = rows.join(F.broadcast(frequent), key, "left").where(F.col(key).isNull() | F.col(copies).isNotNull())
    moved = rows.where(F.col(key).isNotNull()).join(F.broadcast(frequent.select(key)), key, "left_anti")
    return in_place.unionByName(moved.join(others, key, "left"))
