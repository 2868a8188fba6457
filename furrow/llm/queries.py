"""Queries that run each corpus operator with its standard settings on the tables in a directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.decontamination import find_contamination
from furrow.llm.main_text import extract_main_text
from furrow.llm.mixing import MixConfig, plan_mix
from furrow.llm.near_duplicates import find_duplicate_groups
from furrow.llm.pii import find_pii, fit_span_classifier
from furrow.llm.pii_rules import STRICT_KINDS
from furrow.llm.quality import (
    QUALITY_THRESHOLD,
    compute_document_statistics,
    fit_quality_model,
)
from furrow.llm.quotas import Source
from furrow.llm.repeats import remove_duplicate_substrings
from furrow.llm.rows import read_table
from furrow.llm.search import is_valid_vector, top_k
from furrow.llm.spans import format_spans
from furrow.llm.warc import read_warc, write_warc
from furrow.workspace import new_scratch_path


def _cyclic_weights(sources: Sequence[Source]) -> dict[Source, int]:
    return dict(zip(sources, cycle((3, 1, 2))))


STANDARD_MIX = MixConfig(_cyclic_weights, budget=1.5, max_repeats=2)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate the quality classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching passage for every benchmark item it contains."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("key")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strict PII spans, plus a list of all its spans."""
    docs = read_table(spark, sf_dir, "documents")
    kinds = F.col("sure_spans.kind")
    return find_pii(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in STRICT_KINDS
        ),
        F.sha2(format_spans(F.col("sure_spans")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector, excluding itself, quantized as ``floor(256 * x)``."""
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    valid_embeddings = read_table(spark, sf_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    doc_stats = compute_document_statistics(read_table(spark, sf_dir, "documents"))
    model = fit_quality_model(doc_stats, training_labels(spark, sf_dir))
    scored = doc_stats.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    groups = find_duplicate_groups(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining content."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a 150% budget, with source weights cycling 3, 1, 2."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), STANDARD_MIX).withColumn(
        "quota", F.col("quotas")[0]
    )
    return plan.select("doc_id", "size", "quota.source_size", "quota.target", "taken")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive that stores duplicate payloads as revisit records."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
