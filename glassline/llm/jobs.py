"""The corpus operators over the tables of a folder, with digests of what they find.

Each function takes the session and a folder with one Parquet table per name and returns one
row per document or vector, except where it says otherwise. Spans are written as
``kind:start:end``, joined by commas.
"""

from __future__ import annotations

import os
import posixpath
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glassline.llm import (byte_bpe, embedding_dups, language_id, line_dedup, merkle, mixing,
                           personal_data, piece_bpe, quality, secret_scan, simhash, source_audit,
                           token_files)


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(location, f"{name}.parquet"))


def _tokenizer(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _spans(found: Column) -> Column:
    return F.concat_ws(",", F.transform(
        found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _of(found: str, *kinds: str) -> Column:
    return F.filter(found, lambda s: s["kind"].isin(*kinds))


def _count(found: str, kind: str) -> Column:
    return F.size(_of(found, kind)).cast("long").alias(f"n_{kind}")


def encode_bytes(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = byte_bpe.read_ranks(_tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, location, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, location, "documents"), words_each=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def group_near_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Each embedding's number of near duplicates and its group."""
    return embedding_dups.near_duplicate_vectors(_table(spark, location, "embeddings"), min_cosine=0.9)


def mix_sources(spark: SparkSession, location: str, exponent: float = 0.7) -> DataFrame:
    """The documents, repeated so that small sources weigh more, in a mixed order."""
    docs = _table(spark, location, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs, mixing.tempered_weights(docs, exponent)))


def scan_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, location, "documents"))
    strict = personal_data.STRICT
    return found.select("doc_id", *[_count("personal_data", k) for k in strict],
                        F.sha2(_spans(_of("personal_data", *strict)), 256).alias("base_sha256"),
                        _spans(F.col("personal_data")).alias("spans"))


def judge_quality(spark: SparkSession, location: str) -> DataFrame:
    """Text statistics and the quality verdict for each document."""
    docs = _table(spark, location, "documents")
    trusted = _table(spark, location, "labels").where("quality = 1").select("doc_id")
    ratios = quality.log_ratios(quality.gram_counts(docs, trusted))
    return (quality.score_documents(docs.select("doc_id", "text"), ratios)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "score"))


def drop_shared_lines(spark: SparkSession, location: str) -> DataFrame:
    """How many lines each document has and loses because many others hold them."""
    left = line_dedup.drop_shared_lines(_table(spark, location, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def scan_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = secret_scan.find_secrets(_table(spark, location, "documents").select("doc_id", "text"))
    base = [r.kind for r in secret_scan.BASE_RULES]
    return found.select("doc_id", *[_count("secrets", k) for k in base],
                        F.sha2(_spans(_of("secrets", *base)), 256).alias("base_sha256"),
                        _spans(F.col("secrets")).alias("spans"))


def identify_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, location, "documents")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = docs.select("doc_id", "text", "lang", F.coalesce(part == 2, F.lit(False)).alias("held_out"))
    model = language_id.train(language_id.training_texts(docs.where("NOT held_out")))
    return (language_id.predict(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def write_token_ids(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as files of token ids; what the files hold for each of them."""
    docs = _table(spark, location, "documents")
    tokenizer = Path(_tokenizer(tokenizer_dir, "word_bpe_49k.json")).read_text(encoding="utf-8")
    manifest = token_files.write_token_files(docs, tokenizer, end_id=1)
    return (token_files.read_token_files(manifest, docs.schema["doc_id"].dataType)
            .select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.crc32("token_ids").alias("ids_crc32")))


def encode_pieces(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    vocabulary = piece_bpe.read_vocabulary(_tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    docs = _table(spark, location, "documents").select("doc_id", "text")
    coded = piece_bpe.decode(piece_bpe.encode(docs, vocabulary).drop("text"), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def verify_rows(spark: SparkSession, location: str) -> DataFrame:
    """Prove that every document belongs to the dataset, and that edited ones do not.

    Half of the documents, chosen by their ids, are checked after their line feeds were deleted.
    """
    docs = _table(spark, location, "documents")

    def leaf(text: Column) -> Column:
        return merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    edited = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    without = F.replace("text", F.lit("\n"), F.lit(""))
    rows = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                       F.when(edited, leaf(without)).alias("edited"))
    proofs = merkle.prove(merkle.build(rows, "source", "doc_id"))
    folded = merkle.fold(F.coalesce("edited", "leaf"), F.col("path"))
    return (proofs.select("doc_id", "leaf", "subroot", "root",
                          F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def audit_sources(spark: SparkSession, location: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which terms."""
    counts, groups = source_audit.count_terms(_table(spark, location, "documents"), min_docs=30)
    return source_audit.audit_sources(counts, groups, top_terms=50)
