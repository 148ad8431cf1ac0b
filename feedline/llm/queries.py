"""The operators applied to the tables ``documents``, ``pages`` and ``embeddings``.

Each function takes a session and the folder of the tables. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.filter_audit import audit_filters
from feedline.llm.license_scan import find_licenses
from feedline.llm.near_duplicates import Likeness, near_duplicate_groups
from feedline.llm.piece_codec import round_trip
from feedline.llm.quality_network import learn_quality, score_quality
from feedline.llm.quality_rules import fails, measures_of, weigh
from feedline.llm.secret_scan import ALWAYS, find_secrets
from feedline.llm.staging import stored
from feedline.llm.target_resampling import draw_like_target
from feedline.llm.text_fingerprints import fingerprint_edits
from feedline.llm.token_counts import Edit, count_edited_tokens
from feedline.llm.token_packing import pack_documents
from feedline.llm.vector_duplicates import vector_groups
from feedline.llm.web_archive import header_field, read_archive, write_archive
from feedline.workspace import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as digests of both."""
    model = _tokenizer("piece_bpe_32k.model")
    texts = _table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(texts, model).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of at most 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), like=Likeness(3, 85))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether weighed rules keep it."""
    documents = _table(spark, data_dir, "documents")
    judged = weigh(stored(documents.select("doc_id", measures_of("text").alias("measures")), "measures"))
    measures = F.col("measures")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *[measures[c].alias(c) for c in columns],
        fails(measures).alias("base_failed"),
        (~fails(measures) & (F.col("good_chance") >= 0.5)).alias("kept"),
        "good_chance",
    )


#: A document counts as good from this score on.
GOOD_SCORE = 0.3


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, of which no label is learnt."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by a network that learnt from the labels of those not held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(documents, learn_quality(documents, labels))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with those that few sources have told from copied examples."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    spans = F.col("secrets")
    always = F.filter(spans, lambda s: s["kind"].isin(*ALWAYS))
    return found.select(
        "doc_id",
        *[_count_of(spans, kind).alias(f"n_{kind}") for kind in ALWAYS],
        F.sha2(_listed(always), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: ~s["copied"])).cast("long").alias("n_live"),
    )


def documents_with_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and where the three best-known phrases stand."""
    found = find_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    matches = F.col("license_matches")
    phrases = F.filter(matches, lambda m: m["exact"] & m["label"].isin("mit", "apache-2", "cc-by-nc"))
    return found.select("doc_id", F.col("license_words").alias("n_words"), matches.alias("m"), phrases.alias("p")).select(
        "doc_id",
        "n_words",
        F.size("p").cast("long").alias("n_base"),
        F.array_min("p.start").cast("long").alias("first_word"),
        F.array_max("p.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("p.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("m.label")), ",").alias("labels"),
        F.coalesce(F.array_max("m.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back from it."""
    path = f"{new_run_dir(spark, 'web-archive')}/archive"
    pages = _table(spark, data_dir, "pages")
    write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType

    def page(field: str) -> Column:
        return F.nullif(F.regexp_extract(header_field(field), "<urn:page:(.*)>", 1), F.lit("")).cast(id_type)

    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are nearly alike."""
    return vector_groups(_table(spark, data_dir, "embeddings"), cosine=0.93)


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn for their likeness to the benchmark texts, and every document's score."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    drawn = draw_like_target(documents, _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes from every source, in all orders."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, next to those of an edited copy and of the next document."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


#: Mail addresses and telephone numbers. An address starts where its first word does, so that no
#: place within a long word is tried again.
_CONTACTS = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+|\+?\(?\d[\d ().-]{7,}\d")


def mask_contacts(text: str) -> list[Edit]:
    """Edits that put ``[contact]`` in place of each mail address and telephone number."""
    return [(m.start(), m.end(), "[contact]") for m in _CONTACTS.finditer(text)]


def token_counts_without_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and what is left once mail addresses and telephone numbers are masked."""
    texts = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_edited_tokens(texts, _tokenizer("byte_bpe_50k.tiktoken"), mask_contacts)
    return counted.select(
        "doc_id",
        F.col("tokens").cast("long").alias("n_tokens"),
        F.col("edits").cast("long").alias("n_masked"),
        F.col("edited_tokens").cast("long").alias("n_tokens_masked"),
        F.length("edited_text").cast("long").alias("n_characters_masked"),
        F.col("encoded_characters").cast("long").alias("n_characters_encoded"),
    )
