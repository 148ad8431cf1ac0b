"""From raw documents to training sequences: filter, deduplicate, mask and pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns
a table that is written before the next step reads it; all but the last return the
columns of ``documents``. ``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.near_duplicates import without_near_duplicates
from feedline.llm.quality_network import learn_quality, score_quality
from feedline.llm.quality_rules import good_texts
from feedline.llm.queries import GOOD_SCORE, held_out
from feedline.llm.secret_scan import find_secrets, mask_secrets
from feedline.llm.staging import stored
from feedline.llm.token_packing import pack_documents


def keep_well_scored(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the network, trained on the table ``labels``, scores as bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    scored = score_quality(docs.select(row, F.col("text").alias("text")), learn_quality(docs, labels))
    return scored.where(F.col("score") >= GOOD_SCORE).select("row.*")


def keep_well_ruled(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules hold for bad."""
    return good_texts(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    masked = mask_secrets(find_secrets(docs, spans_col="_secrets"), spans_col="_secrets").drop("_secrets")
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences of at most 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_well_scored),
    ("quality rules", keep_well_ruled),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage in turn over the whole table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
