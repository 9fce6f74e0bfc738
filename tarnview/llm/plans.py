"""Reports that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Reports contain counts and digests instead of texts, so two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tarnview.folders import Folder, get_scratch_folder
from tarnview.llm.batches import ship_package
from tarnview.llm.decontamination import mark_contamination
from tarnview.llm.expressions import text_or_empty
from tarnview.llm.minhash import SimilarityConfig
from tarnview.llm.near_duplicates import mark_near_duplicates
from tarnview.llm.packing import pack_sequences
from tarnview.llm.perplexity_filter import held_out_perplexity, threshold_by_language
from tarnview.llm.pii import IDENTIFIER, find_personal_data
from tarnview.llm.pii_rules import RULES
from tarnview.llm.quality_rules import LikelihoodRatio, score_quality
from tarnview.llm.revisits import (
    resolve_revisits,
    build_response_records,
    write_deduplicated,
)
from tarnview.llm.sharding import assign_stratified_shards
from tarnview.llm.staging import filter_by_keys, stage
from tarnview.llm.tokenizing import ids_crc32, tokenize_into_pieces
from tarnview.llm.warc_format import read_archives

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
NUM_SHARDS = 16

_SMALL_BYTES_PER_CORE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Small tables with few files are repartitioned to avoid idle cores."""
    table = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(table.path)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < num_cores
        and table.size() < num_cores * _SMALL_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def get_trusted_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the documents with a label that marks them as good quality and does not flag them as toxic."""
    labels = read_table(spark, data_dir, "labels")
    trusted_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return filter_by_keys(docs, col("doc_id"), trusted_labels.select("doc_id"))


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack the pieces into sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_path,
        end_id=EOD_TOKEN_ID,
        max_tokens=SEQUENCE_TOKENS,
        by_word=True,
    )
    return pack_sequences(pieces, SEQUENCE_TOKENS)


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, deduplicating large payloads, and report the resulting records."""
    archive_dir = get_scratch_folder(spark).fresh() / "archives"
    write_deduplicated(
        build_response_records(read_table(spark, data_dir, "pages")), archive_dir.path
    )
    resolved = resolve_revisits(read_archives(spark, archive_dir.path))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, at 85% Jaccard similarity of three-word shingles."""
    marked = mark_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed sequences."""
    ship_package(spark)
    packed = tokenize_and_pack(read_table(spark, data_dir, "documents"))
    checksum = ids_crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by row count, so adding one requires resharding."""
    text_bytes = text_or_empty().cast("binary")
    return assign_stratified_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, likelihood ratio and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(
        docs, LikelihoodRatio.fit(get_trusted_documents(spark, docs, data_dir), docs)
    ).drop("text")


def perplexity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity and band.

    The fraction kept per language is at least the overall fraction of good-quality labels.
    """
    docs = read_table(spark, data_dir, "documents")
    # Add the flag before scoring, so that the join with the scores does not need the text column.
    flagged = docs.withColumn("has_words", text_or_empty().rlike(r"\S"))
    scored = held_out_perplexity(flagged, get_trusted_documents(spark, docs, data_dir))
    scored = stage(scored.select("doc_id", "lang", "perplexity", "has_words")).rows
    good_fraction = coalesce(avg((col("quality") == 1).cast("int")), lit(1.0))
    (keep_fraction,) = (
        read_table(spark, data_dir, "labels").select(good_fraction).first()
    )
    # Exclude blank texts: one labelled as good would raise the threshold above all low-quality documents.
    trusted = get_trusted_documents(spark, scored.filter("has_words"), data_dir)
    return threshold_by_language(scored.drop("has_words"), keep_fraction, trusted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based matches."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span.kind != IDENTIFIER)),
            256,
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
