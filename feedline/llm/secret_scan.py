"""Secrets in texts, and who else has them.

Patterns find candidates; what a candidate is worth shows in the whole corpus.
A credential that appears under many owners is an example that everyone copied,
one that appears under a few is likely live. So the hashes of all candidates are
counted by distinct repositories and owners, and every span gets that verdict.
Everything here is built-in functions of Spark; candidates leave a row only as
hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.staging import stored

#: Kinds of secrets in the order in which spans of one start are listed: pattern, group that holds
#: the secret, least length of it.
KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "vendor": (
        r"gh[opsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
        r"|eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
        0,
        10,
    ),
}
#: Kinds that count whoever has them; the others count only while few owners do.
ALWAYS = ("assign", "access", "hex")
#: A candidate of more owners than this is a copied example.
MOST_OWNERS = 2

NO_SPANS = "array<struct<kind:string,start:int,end:int,hash:string>>"
FOUND = "array<struct<start:int,rank:int,kind:string,end:int,owners:bigint,repositories:bigint,copied:boolean>>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind, leftmost first, without overlap; places are code points, the end exclusive."""
    pattern, group, least = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), matches.alias("match"), secrets.alias("secret")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(
            F.lit(kind).alias("kind"),
            begin.alias("start"),
            end.alias("end"),
            F.sha2(part["secret"], 256).alias("hash"),
        )
        kept = F.when(F.length(part["secret"]) >= least, F.array(span)).otherwise(F.array().cast(NO_SPANS))
        return F.struct(F.coalesce(end, begin).alias("at"), F.concat(state["spans"], kept).alias("spans"))

    every = F.aggregate(found, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), every).otherwise(F.array().cast(NO_SPANS))


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "source",
    spans_col: str = "secrets",
) -> DataFrame:
    """``docs`` with the secrets of each whole text, by start and then by kind.

    A span has its ``start`` and ``end`` in characters, its ``kind``, how many
    distinct ``owners`` and ``repositories`` have the same secret, and whether it
    is ``copied`` (more than ``MOST_OWNERS`` have it). Copied spans are left out,
    but for the kinds in ``ALWAYS``. A column of the name ``spans_col`` is
    replaced; texts without secrets, empty and null ones have an empty list. A null owner counts as none.

    The scanned rows are stored, and only those with a candidate are shuffled.
    """
    text = F.col(text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != spans_col.lower()]).alias("row")
    scanned = stored(
        docs.select(
            row,
            F.unhex(F.md5(text)).alias("text_key"),
            F.col(owner_col).alias("owner"),
            F.col(repository_col).alias("repository"),
            F.concat(*[_spans(text, kind) for kind in KINDS]).alias("spans"),
        ),
        "scanned-texts",
    )
    candidates = scanned.where(F.size("spans") > 0)
    spread = (
        candidates.select("owner", "repository", F.explode("spans.hash").alias("hash"))
        .groupBy("hash")
        .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories"))
    )
    copied = F.col("owners") > MOST_OWNERS
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).cast("int")
    verdicts = (
        candidates.dropDuplicates(["text_key"])
        .select("text_key", F.explode("spans").alias("span"))
        .withColumn("hash", F.col("span.hash"))
        .join(spread, "hash")
        .where(F.col("span.kind").isin(*ALWAYS) | ~copied)
        .groupBy("text_key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "span.start",
                        rank.alias("rank"),
                        "span.kind",
                        "span.end",
                        "owners",
                        "repositories",
                        copied.alias("copied"),
                    )
                )
            ).alias("found")
        )
    )
    none = F.array().cast(FOUND)
    judged = candidates.select("text_key", "row").join(verdicts, "text_key", "left")
    clean = scanned.where(F.size("spans") == 0)
    return judged.select("row.*", F.coalesce("found", none).alias(spans_col)).union(
        clean.select("row.*", none.alias(spans_col))
    )


def mask_secrets(found: DataFrame, text_col: str = "text", spans_col: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """The rows of ``find_secrets`` with every secret of the text replaced; overlapping ones by one mask."""
    text = F.col(text_col)
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def hide(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask)))
            .otherwise(state["out"])
            .alias("out"),
            F.greatest(span["end"], state["at"]).alias("at"),
        )

    masked = F.aggregate(
        spans_col, start, hide, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    return found.withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(text))
