"""Reports over the stored approval table.

The two configured reports filter the table, count rows per pair of keys and
order the groups by count. They are written with the DataFrame API so that
Catalyst prunes the scan to the three columns used, pushes the equality
filter into the Parquet (or JDBC) scan, and counts with a partial
aggregation before the shuffle -- so a department holding a large share of
the rows costs no more than any other.

Ties in the count are broken by the group keys (ascending in code-point
order, NULLs first) so that every ordering is total and repeatable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedline.workspace import checkpoint_root

COUNT_ALIAS = "Nombre_Agrements"
DISPLAY_LIMIT = 30_000

# Named report SQL as configured for the reporting job, keyed by name. The
# view they read is named ``dataset``.
CONFIGURED_REPORT_SQL = {
    "request1": (
        "SELECT annee_agrement, departement, COUNT(*) AS Nombre_Agrements FROM dataset "
        "WHERE annee_agrement LIKE '%2015%' AND Pays = 'France' "
        "GROUP BY annee_agrement, departement ORDER BY Nombre_Agrements DESC;"
    ),
    "request2": (
        "SELECT activite, departement, COUNT(*) AS Nombre_Agrements FROM dataset "
        "WHERE activite = 'Chimie' AND Pays = 'France' "
        "GROUP BY activite, departement ORDER BY Nombre_Agrements DESC;"
    ),
}
REPORT_VIEW = "dataset"


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches the SQL LIKE ``pattern`` (case-sensitive); NULL never matches."""
    return df.filter(F.col(column).like(pattern))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` anywhere; NULL never matches."""
    return df.filter(F.col(column).contains(text))


def filter_equals_and(df: DataFrame, equals: Mapping[str, str]) -> DataFrame:
    """Rows where every ``column == value`` holds exactly; NULL never matches."""
    cond: Column | None = None
    for column, value in equals.items():
        term = F.col(column) == F.lit(value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def group_count(df: DataFrame, keys: Sequence[str], alias: str = COUNT_ALIAS) -> DataFrame:
    """Rows per distinct key tuple; NULL and empty text are groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_order(keys: Sequence[str], alias: str = COUNT_ALIAS) -> list[Column]:
    """Count descending, then the keys ascending with NULLs first."""
    return [F.col(alias).desc(), *[F.col(k).asc_nulls_first() for k in keys]]


def order_by_count(df: DataFrame, keys: Sequence[str], alias: str = COUNT_ALIAS) -> DataFrame:
    """Sort groups globally by count, largest first, ties by the keys."""
    return df.orderBy(*count_order(keys, alias))


@dataclass(frozen=True)
class Report:
    """A filtered group count: ``equals`` and ``contains`` filters, then count per ``keys``."""

    name: str
    keys: tuple[str, ...]
    equals: tuple[tuple[str, str], ...] = ()
    contains: tuple[tuple[str, str], ...] = ()

    def predicate(self) -> Column:
        """The row filter of the report; NULL comparisons count as false."""
        cond = F.lit(True)
        for column, text in self.contains:
            cond = cond & F.col(column).contains(text)
        for column, value in self.equals:
            cond = cond & (F.col(column) == F.lit(value))
        return cond

    def counts(self, table: DataFrame) -> DataFrame:
        df = table
        for column, text in self.contains:
            df = filter_contains(df, column, text)
        df = filter_equals_and(df, dict(self.equals))
        return group_count(df.select(*self.keys), self.keys)

    def run(self, table: DataFrame) -> DataFrame:
        return order_by_count(self.counts(table), self.keys)


def year_by_department(year: str = "2015", country: str | None = "France") -> Report:
    """Report request1: year text containing ``year`` (and the country), per year text and department."""
    equals = (("pays", country),) if country is not None else ()
    return Report("request1", ("annee_agrement", "departement"), equals, (("annee_agrement", year),))


def activity_by_department(activity: str | None = "Chimie", country: str = "France") -> Report:
    """Report request2: one activity (or all when ``None``) in the country, per activity and department."""
    equals = ((("activite", activity),) if activity is not None else ()) + (("pays", country),)
    return Report("request2", ("activite", "departement"), equals)


CONFIGURED_REPORTS = (year_by_department(), activity_by_department())


def as_long_form(name: str, report: DataFrame) -> DataFrame:
    """One report's rows as ``report, group_value, departement, Nombre_Agrements``."""
    key0, key1 = report.columns[0], report.columns[1]
    return report.select(
        F.lit(name).alias("report"),
        F.col(key0).alias("group_value"),
        F.col(key1).alias("departement"),
        F.col(COUNT_ALIAS),
    )


def counts_in_one_pass(table: DataFrame, reports) -> DataFrame:
    """Group counts of several two-key reports from one scan, in long form.

    Every row emits one ``(report, group_value, departement)`` entry per
    report whose filter it passes; one partially aggregated count then
    serves all reports. Rows passing no filter are dropped before the
    shuffle. Columns: report, group_value, departement, Nombre_Agrements.
    """
    entries = [
        F.when(
            r.predicate(),
            F.struct(
                F.lit(r.name).alias("report"),
                F.col(r.keys[0]).alias("group_value"),
                F.col(r.keys[1]).alias("departement"),
            ),
        )
        for r in reports
    ]
    # The OR of the filters reaches the scan (Catalyst factors out the shared
    # country equality and pushes it down).
    any_report = None
    for r in reports:
        any_report = r.predicate() if any_report is None else any_report | r.predicate()
    kept = table.filter(any_report)
    tagged = kept.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    flat = tagged.select("e.report", "e.group_value", "e.departement")
    return group_count(flat, ["report", "group_value", "departement"])


def rank_in_order(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position in a total order without moving all rows into one task.

    The rows are range-partitioned and sorted, each row records its
    partition and place within it, and the result is checkpointed so both
    passes below see the same partitioning. Partition sizes (one row per
    partition, a bounded broadcast) give each partition its first rank.
    """
    pos = "__pos"
    ordered = df.orderBy(*order).withColumn(pos, F.monotonically_increasing_id())
    checkpoint_root(df.sparkSession)
    tagged = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col(pos), 33)
    local = F.col(pos).bitwiseAND(F.lit((1 << 33) - 1))
    sizes = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__start"),
    )
    ranked = tagged.withColumn("__part", part).join(F.broadcast(starts), "__part")
    rank = (F.col("__start") + local + F.lit(1)).cast("int").alias(rank_col)
    return ranked.select(rank, *[F.col(c) for c in df.columns])


def rank_by_count(counts: DataFrame, keys: Sequence[str], alias: str = COUNT_ALIAS) -> DataFrame:
    """Group counts with a distinct ``rank``: count descending, ties by the keys."""
    ranked = rank_in_order(counts, count_order(keys, alias))
    return ranked.select("rank", *keys, alias)


def preview(counts: DataFrame, keys: Sequence[str], n: int = DISPLAY_LIMIT, alias: str = COUNT_ALIAS) -> DataFrame:
    """The first ``n`` groups in count order, with their rank.

    A top-``n`` sort keeps at most ``n`` rows per task, so the final
    numbering handles a bounded number of rows.
    """
    top = counts.orderBy(*count_order(keys, alias)).limit(n)
    rank = F.row_number().over(Window.orderBy(*count_order(keys, alias))).cast("int")
    return top.select(rank.alias("rank"), *keys, alias)


def show_report(df: DataFrame, n: int = DISPLAY_LIMIT) -> None:
    """Print the first ``n`` rows of a report without truncating any cell."""
    df.show(n, truncate=False)


def top_per_group(counts: DataFrame, group: str, other: str, n: int = 5, alias: str = COUNT_ALIAS) -> DataFrame:
    """For each ``group`` value, the ``n`` rows with the largest count, ties by ``other``.

    The rank filter lets Spark cut each group to ``n`` rows in every task
    before the shuffle (window group limit), so no group grows with the data.
    """
    w = Window.partitionBy(group).orderBy(F.col(alias).desc(), F.col(other).asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select(group, "rank", other, alias)


def run_named_sql(
    spark: SparkSession,
    table: DataFrame,
    queries: Mapping[str, str] = CONFIGURED_REPORT_SQL,
    view: str = REPORT_VIEW,
) -> dict[str, DataFrame]:
    """Register ``table`` as ``view`` and run each named SQL text; one DataFrame per name."""
    table.createOrReplaceTempView(view)
    return {name: spark.sql(text.strip().rstrip(";")) for name, text in queries.items()}
