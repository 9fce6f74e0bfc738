"""Streaming word count plans."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tarnview.changes import KIND, VERSION
from tarnview.jobs.words import (
    WORD_COUNT,
    WORD_TALLY,
    count_words,
    tally_words,
    upsert_tallied_counts,
)
from tarnview.lake import Table
from tarnview.lake.upkeep import compact
from tarnview.plans import inputs


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table of running counts after processing the entire word stream."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for word_stream in feeds.replay("word_feed"):
        count_words(warehouse, word_stream).run()
    return warehouse.table(WORD_COUNT).read()


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upserts to the word count table: each updated word's count at each commit."""
    upserts_df = _build_word_count_table(spark, data_dir).snapshot().changelog()
    return upserts_df.select(
        col(VERSION).alias("commit_no"), "word", col(KIND).alias("row_kind"), "cnt"
    )


def compact_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write-only word count table and return it with the number of rows merged per word."""
    table = _build_word_count_table(spark, data_dir)
    row_counts_df = (
        table.snapshot().stored().groupBy("word").agg(count("*").alias("rows_folded"))
    )
    compact(table)
    compacted_df = (
        table.snapshot()
        .last_changes()
        .select("word", "cnt", col(VERSION).alias("last_commit_no"))
    )
    return compacted_df.join(row_counts_df, "word")


def _build_word_count_table(spark: SparkSession, data_dir: str) -> Table:
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for _ in inputs.fill_table(
        warehouse,
        WORD_TALLY,
        partial(tally_words, warehouse),
        feeds.deliveries("word_feed"),
    ):
        upsert_tallied_counts(warehouse).run()
    return warehouse.table(WORD_COUNT)
