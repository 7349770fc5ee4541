"""Queries that run each corpus operator with default settings on a full table in a data directory.

Large outputs, such as token ids, are reported as digests so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from slabworks.llm import bpe, credentials, privacy
from slabworks.llm.embeddings import cluster_by_cosine
from slabworks.llm.jaccard import cluster_by_jaccard
from slabworks.llm.main_text import extract_main_text
from slabworks.llm.packing import pack_documents, explode_pieces
from slabworks.llm.quality import clean_lines
from slabworks.llm.sharding import assign_shards
from slabworks.llm.spans import format_spans, filter_spans_by_kind
from slabworks.llm.substrings import remove_duplicate_passages
from slabworks.llm.vocabularies import vocabulary_path

N_SHARDS = 16
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def _read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_columns(spark, data_dir, "documents", "doc_id", "text")


def _summarize_findings(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = col("spans")
    return findings.select(
        "doc_id",
        *[
            size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the line-level filter."""
    return clean_lines(_read_documents(spark, data_dir)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"n_navigation_lines n_boilerplate_lines n_punctuation_lines lost_chars".split(),
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by row count."""
    doc_stats = _read_documents(spark, data_dir).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)) + 1).cast("long").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return assign_shards(doc_stats, N_SHARDS).select(
        *doc_stats.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        # With bounded loads, the key alone does not determine where a row goes if a shard is added.
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_documents(spark, data_dir), vocabulary_path(BYTE_RANKS_FILE)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        _read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first, and report what was removed."""
    return remove_duplicate_passages(_read_documents(spark, data_dir))


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its ids' checksum."""
    sequences = pack_documents(
        documents, vocabulary_path(WORD_TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return explode_pieces(sequences).select(
        *"doc_id start length".split(),
        crc32("ids").alias("ids_crc32"),
        *"doc_tokens sequence_id offset size_class ids".split(),
    )


def harmonic_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(_read_documents(spark, data_dir)).drop("ids")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges, connected component and keep flag at cosine similarity 0.9."""
    vectors = _read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return cluster_by_cosine(vectors).drop("embedding")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document and the terms that could disclose PII."""
    return _summarize_findings(
        privacy.sanitise(_read_documents(spark, data_dir)), [*privacy.ENTITY_PATTERNS]
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edges and component at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_by_jaccard(_read_documents(spark, data_dir)).drop("key")


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document and their associated credential fields."""
    strong_kinds = [rule.kind for rule in credentials.CREDENTIAL_RULES if rule.strong]
    return _summarize_findings(
        credentials.find_secrets(_read_documents(spark, data_dir)), strong_kinds
    )


REPORTS = (
    page_texts,
    line_quality,
    near_copies,
    embedding_duplicates,
    repeated_passages,
    personal_data,
    leaked_credentials,
    byte_pair_tokens,
    harmonic_pieces,
    ring_shards,
)
