"""The operators over a folder of tables, each with its production settings; each takes ``(spark, folder)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import best_fit, content_sort, fill_in_middle, language_model, mixing, packing, quality, secrets, sharding, similarity, toxicity, vector_codes
from mailsift.sources.tables import read_table

TOKENISER = "word_bpe_49k.json"
BYTE_TOKENISER = "byte_bpe_50k.json"


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of each group stays."""
    return content_sort.equal_text_groups(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str, tokenisers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its token ids."""
    path = os.path.join(tokenisers or os.environ["TOKENIZER_DIR"], TOKENISER)
    packed = packing.pack_documents(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and distances of every document, and whether it is good enough to keep."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model holds every document."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def shard_places(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and place of every document, with shards of near equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similarity.link_groups(read_table(spark, folder, "documents"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    arranged = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored, 256).alias("restored_sha256"))


def vector_codes_with_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Short codes of all vectors, how far they are off, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def closely_packed_pieces(spark: SparkSession, folder: str, tokenisers: str | None = None) -> DataFrame:
    """Where each piece of every document lies when as few sequences as possible are used, with a checksum of its token ids."""
    path = os.path.join(tokenisers or os.environ["TOKENIZER_DIR"], BYTE_TOKENISER)
    packed = best_fit.pack_best_fit(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
