"""Queries that run each operator on its full table with production settings, given a session and a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.contamination import flag_contamination
from duewatch.llm.corpus import read_corpus, stage_to_scratch
from duewatch.llm.jaccard import jaccard_components
from duewatch.llm.katz import fit_katz, katz_scores
from duewatch.llm.licenses import built_in_licenses, scan_licenses
from duewatch.llm.mixing import mix_sources, tempered_weights
from duewatch.llm.quality import score_quality
from duewatch.llm.repeats import remove_repeats
from duewatch.llm.style_tree import extract_main_text, build_site_style_trees
from duewatch.llm.surrogates import replace_personal_data, get_secret_key
from duewatch.llm.vocabulary import unigram_scores
from duewatch.llm.warc import (
    build_response_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from duewatch.operators.sizing import ensure_parallelism
from duewatch.session import new_scratch_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on length, repetition and distance from ordinary prose."""
    return score_quality(ensure_parallelism(read_corpus(spark, data_dir, "documents")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on 4-word shingles."""
    return jaccard_components(
        read_corpus(spark, data_dir, "documents"), width=4, percent=85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 100 bytes, keeping the first occurrence, and report per-document results."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_repeats(read_corpus(spark, data_dir, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding the site template and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, build_site_style_trees(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(
        read_corpus(spark, data_dir, "documents"), built_in_licenses(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, either verbatim or within a few edits."""
    return flag_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with revisit records for duplicate payloads, then read them back and resolve revisits."""
    path = new_scratch_dir(spark, "archives")
    write_archives(
        build_response_records(
            read_corpus(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        path,
    )
    metadata = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_sha256": F.sha2("payload", 256),
    }
    headers = stage_to_scratch(
        read_archives(spark, path).withColumns(metadata).drop("http_head", "payload"),
        "warc-index",
    )
    return resolve_revisits(headers, list(metadata)).select(
        "page_id",
        "payload_bytes",
        F.col("payload_sha256").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data (PII) in each document with synthetic surrogate values."""
    return replace_personal_data(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"),
        get_secret_key(spark),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the documents, then score all documents with it and a unigram baseline."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit_katz(docs.filter(~is_held_out), new_scratch_dir(spark, "katz"))
    vocab_head = model.layout.head
    scores = unigram_scores(docs, model.table("tokens"), vocab_head).join(
        katz_scores(docs, model), "doc_id"
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocab_head.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents so that each source's share is proportional to the square root of its row count."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


QUERIES = {
    query.__name__: query
    for query in (
        quality_verdicts,
        near_duplicate_components,
        repeated_passages,
        page_main_texts,
        document_licenses,
        benchmark_contamination,
        warc_round_trip,
        surrogate_texts,
        language_model_scores,
        source_mix,
    )
}
