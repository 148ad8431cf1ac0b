"""A web archive that stores every payload once.

The archive is two tables in one folder. ``payloads`` has each distinct payload
under its SHA-256 digest; ``headers`` has, for every record, its exact WARC
header block and the digest of what it captured. Joining them gives the original
records, and ``write_warc`` writes these as ordinary WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes get a full record each; a reference to another record would save nothing.
LEAST_REVISIT_BYTES = 1000
_END = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or null for a null value; line breaks in the value become spaces."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Archive one record per row of ``pages``; ``path`` must not exist yet.

    Of the records with the same payload of at least ``LEAST_REVISIT_BYTES``, that
    of the largest id is the response and the others are revisits of it; so are
    records with a null id, unless no record of the payload has one. Rows that
    repeat the largest id are all responses. A null payload is an empty one, a null
    url has no header line. Other columns aren't archived.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    captured = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    captured.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    records = captured.select(
        "id", "url", "digest", F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1")
    )
    latest = records.groupBy("digest").agg(F.max("id").alias("latest"))
    revisits = (F.col("bytes") >= LEAST_REVISIT_BYTES) & ~F.coalesce(
        F.col("id") == F.col("latest"), F.col("latest").isNull()
    )

    def name(record: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(record).cast("string"), F.lit("")), F.lit(">"))

    header = F.concat_ws(
        _END,
        F.lit("WARC/1.1"),
        _field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name("id")),
        _field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssXXX")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisits, _field("WARC-Refers-To", name("latest"))),
        F.when(revisits, _field("WARC-Profile", F.lit(_SAME_PAYLOAD))),
        _field("Content-Type", F.lit("text/html")),
        _field("Content-Length", F.when(revisits, 0).otherwise(F.col("bytes"))),
        F.lit(_END),
    )
    records.join(latest, "digest").select("digest", header.alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``header, payload`` of every record, a revisit with the payload it captured.

    Fails if a payload doesn't have the digest under which it is stored.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    )
    return (
        spark.read.parquet(f"{path}/headers")
        .join(payloads.select("digest", sound.alias("payload")), "digest")
        .select("header", "payload")
    )


def header_field(name: str) -> Column:
    """The value of a field of ``header``, null if it has none."""
    # Only line feeds end a line here (flag d); a URL may hold other line separators of Unicode.
    value = F.regexp_extract("header", rf"(?md)^{name}: (.*?)\r?$", 1)
    return F.when(value != "", value)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed WARC files; payloads must be UTF-8 text.

    Spark ends each line it writes with the separator given; a WARC record ends
    with two line breaks, so each "line" is one record.
    """
    body = F.when(header_field("WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    records.select(F.concat("header", body)).write.option("lineSep", _END * 2).option("compression", "gzip").text(path)
