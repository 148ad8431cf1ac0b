"""Jobs over the stored approval table.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. The SQL constants beside them state the same results in
plain SQL over views named after the tables; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedline import layouts as L
from feedline.functions import json_codec as J
from feedline.operators import reports as R
from feedline.operators.copies import repeated_rows
from feedline.sources.tables import read_table

# The jobs this module offers, each a function of (spark, data_dir).
JOB_NAMES = (
    "approvals_active_by_year",
    "department_spelling_merges",
    "code_spelling_variants",
    "company_designation_variants",
    "year_coverage_by_department",
    "scan_stored_approvals",
    "filter_like_year",
    "filter_equals_and",
    "group_count",
    "order_by_count",
    "preview_rows",
    "report_year_by_department",
    "report_activity_by_department",
    "year_report_any_country",
    "activity_report_all_activities",
    "top_departments_per_activity",
    "run_named_sql",
    "escaped_text_audit",
    "repair_escaped_text",
    "activity_report_after_repair",
    "stored_duplicate_rows",
    "approx_distinct_companies_by_department",
)


COLS = ", ".join(L.APPROVAL_COLUMNS)


def _approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "approvals").select(*L.APPROVAL_COLUMNS)


def scan_stored_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored approval row with its own column types (a parallel Parquet scan)."""
    return _approvals(spark, data_dir)


SCAN_STORED_APPROVALS_SQL = f"SELECT {COLS} FROM approvals"


def filter_like_year(spark: SparkSession, data_dir: str, year: str = "2015") -> DataFrame:
    """Stored rows whose year text contains ``year``."""
    return R.filter_like(_approvals(spark, data_dir), "annee_agrement", f"%{year}%")


FILTER_LIKE_YEAR_SQL = f"SELECT {COLS} FROM approvals WHERE annee_agrement LIKE '%2015%'"


def filter_equals_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose activity is exactly Chimie and country exactly France."""
    return R.filter_equals_and(_approvals(spark, data_dir), {"activite": "Chimie", "pays": "France"})


FILTER_EQUALS_AND_SQL = f"SELECT {COLS} FROM approvals WHERE activite = 'Chimie' AND pays = 'France'"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (activite, departement) over the whole stored table."""
    return R.group_count(_approvals(spark, data_dir), ["activite", "departement"])


GROUP_COUNT_SQL = (
    "SELECT activite, departement, COUNT(*) AS Nombre_Agrements FROM approvals "
    "GROUP BY activite, departement"
)


def order_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-department counts with a distinct rank: count descending, ties by the keys."""
    keys = ["activite", "departement"]
    return R.rank_by_count(R.group_count(_approvals(spark, data_dir), keys), keys)


ORDER_BY_COUNT_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY Nombre_Agrements DESC, activite ASC NULLS FIRST, "
    "departement ASC NULLS FIRST) AS INTEGER) AS rank, activite, departement, Nombre_Agrements "
    f"FROM ({GROUP_COUNT_SQL}) g"
)


def preview_rows(spark: SparkSession, data_dir: str, n: int = R.DISPLAY_LIMIT) -> DataFrame:
    """The first ``n`` ranked activity-department counts, cells untruncated."""
    keys = ["activite", "departement"]
    return R.preview(R.group_count(_approvals(spark, data_dir), keys), keys, n)


PREVIEW_ROWS_SQL = f"SELECT * FROM ({ORDER_BY_COUNT_SQL}) r WHERE rank <= 30000"


def report_year_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request1: approvals in France whose year text contains 2015, per year text and department."""
    return R.year_by_department().run(_approvals(spark, data_dir))


REPORT_YEAR_BY_DEPARTMENT_SQL = (
    "SELECT annee_agrement, departement, COUNT(*) AS Nombre_Agrements FROM approvals "
    "WHERE annee_agrement LIKE '%2015%' AND pays = 'France' GROUP BY annee_agrement, departement"
)


def report_activity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request2: Chimie approvals in France per activity and department, largest first."""
    return R.activity_by_department().run(_approvals(spark, data_dir))


REPORT_ACTIVITY_BY_DEPARTMENT_SQL = (
    "SELECT activite, departement, COUNT(*) AS Nombre_Agrements FROM approvals "
    "WHERE activite = 'Chimie' AND pays = 'France' GROUP BY activite, departement"
)


def year_report_any_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request1 without the country filter: year text containing 2015, per year text and department."""
    return R.year_by_department(country=None).run(_approvals(spark, data_dir))


YEAR_REPORT_ANY_COUNTRY_SQL = (
    "SELECT annee_agrement, departement, COUNT(*) AS Nombre_Agrements FROM approvals "
    "WHERE annee_agrement LIKE '%2015%' GROUP BY annee_agrement, departement"
)


def activity_report_all_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals in France per activity and department, all activities: edges for a graph viewer."""
    return R.activity_by_department(activity=None).run(_approvals(spark, data_dir))


ACTIVITY_REPORT_ALL_ACTIVITIES_SQL = (
    "SELECT activite, departement, COUNT(*) AS Nombre_Agrements FROM approvals "
    "WHERE pays = 'France' GROUP BY activite, departement"
)


def top_departments_per_activity(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each activity, the ``n`` departments with the most approvals in France."""
    counts = R.activity_by_department(activity=None).counts(_approvals(spark, data_dir))
    return R.top_per_group(counts, "activite", "departement", n)


TOP_DEPARTMENTS_PER_ACTIVITY_SQL = (
    "SELECT activite, rank, departement, Nombre_Agrements FROM ("
    "SELECT activite, departement, Nombre_Agrements, CAST(ROW_NUMBER() OVER (PARTITION BY activite "
    "ORDER BY Nombre_Agrements DESC, departement ASC NULLS FIRST) AS INTEGER) AS rank "
    f"FROM ({ACTIVITY_REPORT_ALL_ACTIVITIES_SQL}) g) r WHERE rank <= 5"
)


def run_named_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured named SQL reports over view ``dataset``, stacked with their name."""
    results = R.run_named_sql(spark, _approvals(spark, data_dir))
    out = None
    for name, df in results.items():
        part = R.as_long_form(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def escaped_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding literal ``\\uXXXX`` escapes, per string column (zero counts included).

    One scan and one partial aggregation count all 29 columns at once; the
    single result row is then unpivoted.
    """
    df = _approvals(spark, data_dir)
    counts = df.agg(
        *[F.count_if(J.has_literal_escape(c)).alias(c) for c in L.APPROVAL_STRING_COLUMNS]
    )
    return counts.unpivot([], list(L.APPROVAL_STRING_COLUMNS), "column_name", "rows_with_escapes")


ESCAPED_TEXT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE regexp_matches({c}, '\\\\u[0-9a-fA-F]{{4}}')) "
    f"AS rows_with_escapes FROM approvals"
    for c in L.APPROVAL_STRING_COLUMNS
)


def repair_escaped(df: DataFrame) -> DataFrame:
    """Stored rows with literal escapes in every string column turned into characters."""
    return df.select(
        *[
            J.repair_literal_escapes(c).alias(c) if c in L.APPROVAL_STRING_COLUMNS else F.col(c)
            for c in L.APPROVAL_COLUMNS
        ]
    )


def repair_escaped_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row, with literal escapes left by an older loader decoded."""
    return repair_escaped(_approvals(spark, data_dir))


def activity_report_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request2 after escape repair, so escaped and plain department spellings count together.

    Only the three report columns are repaired, after the country and
    activity filters have been applied to repaired values.
    """
    df = _approvals(spark, data_dir).select("activite", "departement", "pays")
    repaired = df.select(*[J.repair_literal_escapes(c).alias(c) for c in df.columns])
    return R.activity_by_department().run(repaired)


def stored_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored rows occurring more than once, with their number of copies."""
    return repeated_rows(_approvals(spark, data_dir))


STORED_DUPLICATE_ROWS_SQL = (
    f"SELECT {COLS}, COUNT(*) AS copies FROM approvals GROUP BY ALL HAVING COUNT(*) > 1"
)


def approx_distinct_companies_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct company numbers per department (HyperLogLog++, about 1% error).

    The sketch merges partial states, so a department with a large share of
    the rows is estimated without gathering its rows in one task. Its state
    is a fixed 2^14 registers per department, whatever the data size.
    """
    df = _approvals(spark, data_dir).select("departement", "numero_siren")
    return df.groupBy("departement").agg(
        F.approx_count_distinct("numero_siren", rsd=0.01).cast("double").alias("companies_estimate")
    )


def company_designation_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies stored under more than one spelling of their name.

    Per company number: distinct exact spellings, distinct spellings once
    literal escapes are repaired, and distinct normalised spellings
    (repaired, lower-cased, white space collapsed and trimmed). Names are
    first reduced to distinct (company, spelling) pairs with a partial
    aggregation, so the repair runs once per spelling, not once per row.
    """
    pairs = (
        _approvals(spark, data_dir)
        .select("numero_siren", "designation")
        .filter(F.col("designation").isNotNull())
        .groupBy("numero_siren", "designation")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    repaired = J.repair_literal_escapes("designation")
    normalised = F.trim(F.regexp_replace(F.lower(repaired), r"\s+", " "))
    spelled = pairs.select("numero_siren", "designation", repaired.alias("_repaired"), normalised.alias("_normal"))
    out = spelled.groupBy("numero_siren").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.count_distinct("_repaired").alias("repaired_spellings"),
        F.count_distinct("_normal").alias("normalised_spellings"),
    )
    return out.filter(F.col("spellings") > 1)


def year_coverage_by_department(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """Approvals covering each single year, per department, in one country.

    A year text such as ``2014,2015`` counts once for 2014 and once for 2015;
    empty pieces are skipped. Each row yields at most a handful of years, so
    the explode stays narrow and the count is partially aggregated.
    """
    df = R.filter_equals_and(_approvals(spark, data_dir), {"pays": country})
    years = df.select(F.explode(F.split("annee_agrement", ",", -1)).alias("year"), "departement")
    counted = R.group_count(years.filter(F.col("year") != ""), ["year", "departement"])
    return R.order_by_count(counted, ["year", "departement"])


YEAR_COVERAGE_BY_DEPARTMENT_SQL = """
SELECT year, departement, COUNT(*) AS Nombre_Agrements
FROM (SELECT unnest(string_split(annee_agrement, ',')) AS year, departement
      FROM approvals WHERE pays = 'France') y
WHERE year <> '' GROUP BY year, departement
"""


def _trim_lower(c: Column) -> Column:
    return F.lower(F.trim(c))


def spelling_variants(df: DataFrame, columns: list[str], normalise=_trim_lower) -> DataFrame:
    """Raw spellings of columns that normalise (by default trim and lower case) to a shared value.

    One row per (column_name, normalised, value) whose normalised value has
    more than one raw spelling, with the rows holding that spelling. Rows are
    first counted per distinct spelling (a partial aggregation), so a value
    held by most rows costs one row in the shuffle, and ``normalise`` runs
    once per distinct spelling.
    """
    out = None
    for c in columns:
        values = df.select(F.col(c).alias("value")).filter(F.col("value").isNotNull())
        counted = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        normalised = normalise(F.col("value")).alias("normalised")
        part = counted.select(F.lit(c).alias("column_name"), normalised, "value", "rows")
        out = part if out is None else out.unionByName(part)
    per_norm = Window.partitionBy("column_name", "normalised")
    spelled = out.withColumn("_spellings", F.count(F.lit(1)).over(per_norm))
    return spelled.filter(F.col("_spellings") > 1).drop("_spellings")


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of the scheme and country codes (rows that exact report filters miss)."""
    return spelling_variants(_approvals(spark, data_dir), ["dispositif", "pays"])


def department_spelling_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department spellings that become one department once literal escapes are repaired."""
    return spelling_variants(_approvals(spark, data_dir), ["departement"], J.repair_literal_escapes)


CODE_SPELLING_VARIANTS_SQL = """
WITH v AS (
  SELECT 'dispositif' AS column_name, lower(trim(dispositif)) AS normalised, dispositif AS value, COUNT(*) AS rows
  FROM approvals WHERE dispositif IS NOT NULL GROUP BY dispositif
  UNION ALL
  SELECT 'pays', lower(trim(pays)), pays, COUNT(*) FROM approvals WHERE pays IS NOT NULL GROUP BY pays
)
SELECT column_name, normalised, value, rows FROM v
WHERE (column_name, normalised) IN (
  SELECT column_name, normalised FROM v GROUP BY column_name, normalised HAVING COUNT(*) > 1
)
"""


def approvals_active_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approvals in force in each year per department and activity, open-ended ones up to the last year known.

    A start year outside 1000-9999 (0 stands for an empty field) is no year, so
    its row counts nowhere. Each approval adds 1 at its start and takes it back after
    its end; sums over the years of a group give the counts.
    """
    table = _approvals(spark, data_dir)
    years = table.select(F.explode(F.array("debut_agrement", "fin_agrement")).alias("year"))
    last = years.where("year between 1000 and 9999").agg(F.max("year")).first()[0] or 0
    start, end = F.col("debut_agrement"), F.col("fin_agrement")
    until = F.when(end == 0, last).otherwise(F.least(end, F.lit(last)))
    changes = F.array(
        F.struct(start.alias("year"), F.lit(1).alias("change")),
        F.struct((until + 1).alias("year"), F.lit(-1).alias("change")),
    )
    keys = ("departement", "activite")
    by_year = Window.partitionBy(*keys).orderBy("year")
    return (
        table.where(start.between(1000, 9999) & (until >= start))
        .select(*keys, F.inline(changes))
        .groupBy(*keys, "year")
        .agg(F.sum("change").alias("change"))
        .select(*keys, "year", F.sum("change").over(by_year).alias("active"), F.lead("year").over(by_year).alias("next"))
        .where("active > 0")
        .select(*keys, F.explode(F.sequence("year", F.col("next") - 1)).alias("year"), F.col("active").alias(R.COUNT_ALIAS))
    )


APPROVALS_ACTIVE_BY_YEAR_SQL = """
WITH known AS (SELECT debut_agrement AS year FROM approvals UNION ALL SELECT fin_agrement FROM approvals),
years AS (SELECT unnest(range(1000, (SELECT max(year) + 1 FROM known WHERE year BETWEEN 1000 AND 9999))) AS year)
SELECT departement, activite, CAST(year AS INTEGER) AS year, count(*) AS Nombre_Agrements
FROM approvals JOIN years ON debut_agrement <= year AND (year <= fin_agrement OR fin_agrement = 0)
WHERE debut_agrement BETWEEN 1000 AND 9999
GROUP BY ALL
"""
