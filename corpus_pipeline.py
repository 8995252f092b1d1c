"""Prepare the documents of a folder for training: filter, deduplicate, mix and encode.

``run`` applies all stages to the ``documents`` table; each can also be called on its own.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassline.llm import byte_bpe, line_dedup, mixing, quality, simhash
from glassline.llm.tables import store


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; ``labels`` names the trusted ones."""
    labels = spark.read.parquet(posixpath.join(sf_dir, "labels.parquet"))
    ratios = quality.log_ratios(quality.gram_counts(
        docs, labels.where("quality = 1").select("doc_id")))
    packed = docs.select("text", F.struct("*").alias("document"))
    return quality.score_documents(packed, ratios).where("kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that five documents or more share, except where they stand last."""
    return line_dedup.drop_shared_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words_each=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mixing.mix(docs, mixing.repetition_rates(docs, mixing.tempered_weights(docs, 0.7)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is stored for the next."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
