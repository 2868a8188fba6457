"""Training corpus pipeline: quality filtering, deduplication, decontamination, PII masking and source mixing.

Each stage takes the session, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.decontamination import drop_contaminated
from furrow.llm.mixing import mix
from furrow.llm.near_duplicates import drop_near_duplicates
from furrow.llm.pii import fit_span_classifier, mask_pii
from furrow.llm.quality import (
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from furrow.llm.queries import STANDARD_MIX, training_labels
from furrow.llm.rows import read_table
from furrow.workspace import new_scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that score below 0.7 on a quality classifier trained on ``labels``.

    Null text is scored as empty text, and duplicates are kept or dropped together. Without labels, all rows are kept.
    """
    return drop_low_quality(
        docs,
        fit_quality_model(
            compute_document_statistics(docs), training_labels(spark, sf_dir)
        ),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingles, similarity threshold 0.8).

    Null ids sort last. Rows without words are not clustered and are kept, except for exact duplicates.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table.

    Rows with null or empty text are kept. Duplicates are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``.

    No rows are dropped, and rows with null text are unchanged.
    """
    masked_df = mask_pii(docs, fit_span_classifier(docs))
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target; the ``copy`` column numbers the copies of each row.

    Null is treated as a separate source, and rows without words are dropped.
    """
    return mix(docs, STANDARD_MIX)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to the shared directory and read back, and its intermediate tables are cleaned up.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
