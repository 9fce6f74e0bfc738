"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last return documents.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Every stage processes the full text, accepts nulls in any column, and returns an empty result for
empty input. All but the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tarnview.llm.decontamination import drop_contaminated
from tarnview.llm.minhash import SimilarityConfig
from tarnview.llm.near_duplicates import drop_near_duplicates
from tarnview.llm.pii import redact_personal_data
from tarnview.llm.plans import tokenize_and_pack, read_table, get_trusted_documents
from tarnview.llm.quality_rules import LikelihoodRatio, drop_low_quality
from tarnview.llm.staging import discard, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or dissimilar to those labelled good.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, LikelihoodRatio.fit(get_trusted_documents(spark, docs, sf_dir), docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates.

    Keeps a single row with the smallest id (nulls last). Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Keeps all rows and preserves nulls."""
    return redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a sequence.

    Null or empty text yields only the EOS token, long text is split, and duplicate rows are each packed.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage_fn in STAGES:
        output = stage(stage_fn(spark, docs, sf_dir))
        discard(*previous_outputs)
        docs, previous_outputs = output.rows, [output]
    return docs
