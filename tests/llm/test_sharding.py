from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tarnview.llm.sharding import assign_stratified_shards, write_shards
from tests.llm.corpus import collect_records
from tests.support import to_multiset, frame

SCHEMA = "doc_id bigint, text string, source string"
DOC_COUNTS_BY_SOURCE = {"hot": 700, "warm": 200, None: 90, "rare": 13}


@pytest.fixture(scope="module")
def docs(spark):
    sources = list(Counter(DOC_COUNTS_BY_SOURCE).elements())
    return frame(
        spark, [(n, f"text {n}", source) for n, source in enumerate(sources)], SCHEMA
    )


@pytest.fixture(scope="module")
def sharded(docs):
    return assign_stratified_shards(docs, 7)


def test_shards_are_balanced_contiguous_and_stratified_by_source(sharded):
    rows = sorted(collect_records(sharded), key=lambda row: (row["shard"], row["slot"]))
    sizes = Counter(row["shard"] for row in rows)
    assert sorted(sizes) == list(range(7)) and set(sizes.values()) == {143, 144}
    assert [row["slot"] for row in rows] == [
        slot for size in sizes.values() for slot in range(size)
    ]
    counts = Counter((row["shard"], row["source"]) for row in rows)
    # In any range of fractional ranks, each source is within one row of its proportional share.
    # The tolerance allows for that error in this source and in each of the others.
    for source, count in DOC_COUNTS_BY_SOURCE.items():
        share = count / len(rows)
        tolerance = (1 - share) + share * (len(DOC_COUNTS_BY_SOURCE) - 1)
        assert all(
            abs(counts[shard, source] - share * size) <= tolerance
            for shard, size in sizes.items()
        )

    running_counts, fractional_ranks = Counter(), []
    for row in rows:
        fractional_ranks.append(
            (running_counts[row["source"]] + 0.5) / DOC_COUNTS_BY_SOURCE[row["source"]]
        )
        running_counts[row["source"]] += 1
    assert fractional_ranks == sorted(fractional_ranks)


def test_order_depends_on_seed_but_not_on_partitioning(docs, sharded):
    assert (
        to_multiset(assign_stratified_shards(docs.repartition(5), 7))
        == to_multiset(sharded)
        != to_multiset(assign_stratified_shards(docs, 7, seed=1))
    )


def test_edge_case_rows_get_distinct_shard_assignments(spark):
    rows = [(None, None, None)] * 3 + [(1, "", "a"), (1, "x" * 10**6, "a")]
    sharded_df = assign_stratified_shards(
        frame(spark, rows, SCHEMA).withColumns({"slot": lit("old"), "rank": lit(9)}), 16
    )
    assert to_multiset(sharded_df.drop("shard")) == to_multiset(
        (*row, 9, 0) for row in rows
    )
    assert len(to_multiset(sharded_df.select("shard"))) == len(rows)


def test_shard_files_are_sorted_by_slot(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"), rows_per_part=100)
    for shard in range(7):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(len(slots)))
