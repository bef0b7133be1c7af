"""Named corpus jobs: each takes the session and a folder of tables and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlytics.llm.common import texts_of, tokenizer_path
from vidlytics.llm.decontamination import find_leaks
from vidlytics.llm.line_dedup import drop_common_lines
from vidlytics.llm.mixing import mix
from vidlytics.llm.near_copies import near_copies as find_near_copies
from vidlytics.llm.personal_data import personal_data_digest
from vidlytics.llm.quality import MEASURES, judge
from vidlytics.llm.secrets import secrets_digest
from vidlytics.llm.sequences import document_digests, sequence_folder, write_sequences
from vidlytics.llm.similar_documents import similar_documents
from vidlytics.llm.token_counts import count_tokens
from vidlytics.llm.vector_codes import code_digests


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    docs = texts_of(spark, folder).select("doc_id", "text", "source")
    mixed = mix(docs, keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, card, phone and bank account numbers in each document."""
    return personal_data_digest(texts_of(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a 2,048-token window."""
    return count_tokens(texts_of(spark, folder), tokenizer_path("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    judged = judge(texts_of(spark, folder).select("doc_id", "text", "source"), keep=["doc_id"])
    return judged.select("row.doc_id", *MEASURES, "base_failed", "kept", "bad_host")


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents as fixed-length token sequences and returns a digest of each, read back from the files."""
    docs = texts_of(spark, folder)
    return document_digests(write_sequences(docs, sequence_folder(docs), tokenizer_path("byte_bpe_50k.json")))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because at least five documents share them."""
    cleaned = drop_common_lines(texts_of(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, place and similarity."""
    return find_leaks(texts_of(spark, folder), texts_of(spark, folder, "benchmark")).withColumnRenamed("key", "doc_id")


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are linked by similar shingle sets."""
    return similar_documents(texts_of(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and other secrets in each document."""
    return secrets_digest(texts_of(spark, folder))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of the embeddings, with the error of each code and of each label."""
    return code_digests(texts_of(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85% common three-word shingles, and the one kept of each."""
    return find_near_copies(texts_of(spark, folder))
