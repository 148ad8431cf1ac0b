"""Companies over the years and across departments, from the stored approval table.

Each job is a function of ``(spark, data_dir)``; the functions that they call work on
any table of approvals. The SQL constants state the same results over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedline.functions import json_codec as J
from feedline.functions.text import scheme
from feedline.plans import sql_rules as Q
from feedline.sources import files as FS
from feedline.sources.tables import read_table
from feedline.workspace import checkpoint_root, new_run_dir

# The jobs this module offers, each a function of (spark, data_dir).
JOB_NAMES = ("company_approval_periods", "department_company_network", "approval_renewal_cohorts")

#: The end of an approval without an end year; later than any 32-bit year.
_OPEN = 1 << 32


def approval_periods(approvals: DataFrame) -> DataFrame:
    """The unbroken spans of years in which each company held approvals of a scheme.

    Years that overlap or follow on directly are one span; an open-ended approval gives
    a null ``to_year``. Approvals without a company or start year (0) and those that end before
    they start count nowhere. Approvals are first counted by their start year, so a company
    of very many approvals brings one row a year to the search for gaps.
    """
    start, end = F.col("debut_agrement").cast("long"), F.col("fin_agrement").cast("long")
    years = approvals.select(
        "numero_siren",
        scheme("dispositif").alias("scheme"),
        start.alias("start"),
        F.when(end == 0, F.lit(_OPEN)).otherwise(end).alias("end"),
    ).where("numero_siren <> 0 and start <> 0 and end >= start")
    by_start = years.groupBy("numero_siren", "scheme", "start").agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("approvals")
    )
    in_order = Window.partitionBy("numero_siren", "scheme").orderBy("start")
    last_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gaps = by_start.withColumn("gap", F.when(F.col("start") > last_end + 1, 1).otherwise(0))
    spans = gaps.withColumn("span", F.sum("gap").over(in_order))
    to_year = F.max("end")
    return (
        spans.groupBy("numero_siren", "scheme", "span")
        .agg(
            F.min("start").cast("int").alias("from_year"),
            F.when(to_year < _OPEN, to_year.cast("int")).alias("to_year"),
            F.sum("approvals").alias("approvals"),
        )
        .drop("span")
    )


def company_approval_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's unbroken spans of approval by scheme, which show lapses and renewals."""
    return approval_periods(read_table(spark, data_dir, "approvals"))


COMPANY_APPROVAL_PERIODS_SQL = f"""
WITH years AS (
  SELECT numero_siren, {Q.SCHEME.format("dispositif")} AS scheme,
         debut_agrement::BIGINT AS s, CASE WHEN fin_agrement = 0 THEN 4294967296 ELSE fin_agrement END AS e
  FROM approvals WHERE numero_siren <> 0 AND debut_agrement <> 0
), ordered AS (
  SELECT *, max(e) OVER (PARTITION BY numero_siren, scheme ORDER BY s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM years WHERE e >= s
), spans AS (
  SELECT *, count(*) FILTER (WHERE s > before + 1) OVER (PARTITION BY numero_siren, scheme ORDER BY s) AS span
  FROM ordered
)
SELECT numero_siren, scheme, min(s)::INTEGER AS from_year,
       CASE WHEN max(e) < 4294967296 THEN max(e)::INTEGER END AS to_year, count(*) AS approvals
FROM spans GROUP BY numero_siren, scheme, span
"""


def companies_by_department(approvals: DataFrame, country: str = "France") -> DataFrame:
    """Each ``department`` of the country with each company approved there, once.

    Literal escapes in department names are repaired and outer spaces dropped.
    """
    places = approvals.where((F.col("pays") == country) & (F.col("numero_siren") != 0))
    spelled = places.select("departement", "numero_siren").distinct()  # repair each spelling once a company
    name = F.trim(J.repair_literal_escapes("departement"))
    return spelled.select(name.alias("department"), "numero_siren").where("department <> ''").distinct()


def shared_companies(places: DataFrame) -> DataFrame:
    """``source, target, weight``: pairs of departments and how many companies have both.

    ``places`` has each department of a company once. A company's departments are a
    small set, from which its pairs follow without a join; the smaller name comes first.
    """
    sets = places.groupBy("numero_siren").agg(F.array_sort(F.collect_set("department")).alias("names"))

    def with_later(name, i):
        later = F.slice("names", i + 2, F.size("names"))
        return F.transform(later, lambda other: F.struct(name.alias("source"), other.alias("target")))

    pairs = sets.where(F.size("names") > 1).select(F.inline(F.flatten(F.transform("names", with_later))))
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("weight"))


def export_company_network(approvals: DataFrame, path: str, country: str = "France") -> tuple[DataFrame, DataFrame]:
    """Write the graph of departments linked by companies to ``path``, and return its edges and nodes.

    ``edges.csv`` has ``shared_companies``; ``nodes.csv`` has every department, linked or
    not, with its number of companies.
    """
    checkpoint_root(approvals.sparkSession)
    places = companies_by_department(approvals, country).checkpoint()
    edges = shared_companies(places).checkpoint()
    nodes = places.groupBy("department").agg(F.count(F.lit(1)).alias("companies"))
    FS.export_csv(edges, f"{path}/edges.csv")
    FS.export_csv(nodes, f"{path}/nodes.csv")
    return edges, nodes


def department_company_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """French departments linked by companies approved in both, written as files for a graph viewer; the links."""
    approvals = read_table(spark, data_dir, "approvals")
    return export_company_network(approvals, f"{new_run_dir(spark, 'department_company_network')}/network")[0]


def renewal_cohorts(approvals: DataFrame) -> DataFrame:
    """Of the companies first approved for an activity in a year, how many hold an approval in each later year.

    ``companies`` is the size of the cohort, ``active`` how many of it an approval covers in ``year``.
    Years are those from 1000 to the last one named anywhere in the table; open-ended approvals last
    until then. An approval without a company, without such a start year, or that ends before
    it starts counts nowhere.
    """
    named = approvals.select(F.explode(F.array("debut_agrement", "fin_agrement")).alias("year"))
    last = named.where("year between 1000 and 9999").agg(F.max("year")).first()[0] or 0
    end = F.when(F.col("fin_agrement") == 0, last).otherwise(F.least("fin_agrement", F.lit(last)))
    rows = approvals.where("numero_siren <> 0 and debut_agrement between 1000 and 9999")
    held = (
        rows.select("activite", "numero_siren", F.col("debut_agrement").alias("start"), end.alias("end"))
        .where("end >= start")
        .distinct()  # repeated approvals and spellings are repaired once
        .withColumn("activite", J.repair_literal_escapes("activite"))
    )
    # One row for each company, activity and year covered, however many approvals cover it.
    covered = held.select("activite", "numero_siren", F.explode(F.sequence("start", "end")).alias("year")).distinct()
    first = F.min("year").over(Window.partitionBy("activite", "numero_siren"))
    active = (
        covered.withColumn("cohort_year", first).groupBy("activite", "cohort_year", "year").agg(F.count(F.lit(1)).alias("active"))
    )
    at = F.collect_list(F.struct("year", "active"))
    counts = active.groupBy("activite", "cohort_year").agg(F.map_from_entries(at).alias("active"))  # at most 9,000 years
    years = F.explode(F.sequence("cohort_year", F.lit(last))).alias("year")
    return counts.select("activite", "cohort_year", "active", years).select(
        "activite",
        "cohort_year",
        "year",
        F.try_element_at("active", "cohort_year").alias("companies"),
        F.coalesce(F.try_element_at("active", "year"), F.lit(0)).cast("long").alias("active"),
    )


def approval_renewal_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many companies of each activity and first year still hold an approval in each later year."""
    return renewal_cohorts(read_table(spark, data_dir, "approvals"))
