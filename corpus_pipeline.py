"""Pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
return the `documents` schema. Extra input columns are dropped, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.contamination import drop_contaminated
from duewatch.llm.corpus import SCHEMAS, read_corpus, stage_to_scratch
from duewatch.llm.jaccard import drop_near_duplicates
from duewatch.llm.mixing import mix_sources, tempered_weights
from duewatch.llm.quality import filter_by_quality
from duewatch.llm.surrogates import replace_personal_data, get_secret_key
from duewatch.operators.sizing import ensure_parallelism
from duewatch.sources.tables import conform_to_schema


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short, too repetitive or non-prose documents. Each full text is evaluated independently."""
    return filter_by_quality(ensure_parallelism(_conform_documents(docs)))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose 5-word shingles overlap by at least 80%, keeping one row with the lowest id.

    Full texts are compared. Rows with null or blank text or a null id never match, so they are kept.
    """
    return drop_near_duplicates(_conform_documents(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of any document containing a benchmark passage. Null or empty texts and null ids are kept."""
    return drop_contaminated(
        _conform_documents(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and rows without PII are unchanged."""
    pseudonymized_df = replace_personal_data(
        _conform_documents(docs), get_secret_key(spark)
    )
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _conform_documents(pseudonymized_df.withColumn("n_chars", n_chars))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a mix the same size as the corpus, weighting each source by the square root of its size.

    Read the result in `position` order. Large sources are downsampled and small ones repeat in a later `epoch`.
    Null and very rare sources are pooled. Every row counts as a document, regardless of its id and text.
    """
    mixed_df = mix_sources(_conform_documents(docs), tempered_weights(docs))
    return mixed_df.filter("in_mix").drop(
        "in_mix", "block", "release", "deadline", "slot"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in shared scratch storage for the next stage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_scratch(stage(spark, docs, sf_dir), name)
    return docs


def _conform_documents(docs: DataFrame) -> DataFrame:
    return conform_to_schema(docs, SCHEMAS["documents"])
