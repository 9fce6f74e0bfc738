"""Tests for the reports and the pipeline on sample, synthetic edge-case and empty corpora."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tarnview.llm import plans, plans_sql
from tarnview.llm.staging import stage
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, collect_records
from tests.support import to_arrow_table, to_multiset, frame, get_physical_plan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SQL_QUERIES = {
    plans.warc_revisits: plans_sql.WARC_REVISITS,
    plans.near_duplicates: plans_sql.NEAR_DUPLICATES,
    plans.benchmark_overlap: plans_sql.BENCHMARK_OVERLAP,
}
JVM_ONLY_PLANS = [plans.quality_rules, plans.personal_data, plans.stratified_shards]
PER_DOCUMENT_PLANS = [*JVM_ONLY_PLANS, plans.perplexity_bands, plans.best_fit_packing]

CLEAN_DOCS = dict(enumerate(prose(seed, 120) for seed in range(40)))
INJECTED_DOCS = {
    "junk": "### ".join(prose("junk").split()),
    "copy": CLEAN_DOCS[3],
    "near copy": CLEAN_DOCS[4] + " more",
    "leak": f"{prose('leak')} {prose('item', 12)}",
    "address": f"{prose('address')} someone@mail.example",
}
INJECTED_DOC_IDS = {name: 100 + index for index, name in enumerate(INJECTED_DOCS)}


def write_corpus(folder, is_empty=False):
    texts = (
        CLEAN_DOCS
        | {INJECTED_DOC_IDS[name]: text for name, text in INJECTED_DOCS.items()}
        | dict(enumerate(EDGE_CASE_TEXTS, 200))
    )
    tables = {
        "documents": [
            (n, text, [None, "xx"][n % 2], [None, "web"][n % 3 > 0], len(text or ""))
            for n, text in texts.items()
        ],
        "labels": [
            *((n, 1, [0, None][n % 2]) for n in range(20)),
            (0, 1, 0),
            (None, 1, 0),
            (100, 0, 0),
            (30, None, 1),
        ],
        "benchmark": [(10, prose("item", 12)), (9, prose("item", 11)), (1, None)],
        "pages": [
            (n, None, html)
            for n, html in enumerate([None, "", "p" * 999, "é" * 500] * 3)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table([] if is_empty else rows, SCHEMAS[name]),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def run(request, spark, recorded_feeds, tmp_path_factory):
    """Return futures of each report's rows and physical plan, and a DuckDB connection over the same tables."""
    folder = recorded_feeds
    if request.param != "sample":
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), request.param == "empty"
        )
    database = duckdb.connect()
    for name in SCHEMAS:
        database.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(name)

    def execute(plan):
        result = plan(spark, folder)
        return result.toArrow(), get_physical_plan(result)

    with ThreadPoolExecutor(4) as pool:
        return {
            plan: pool.submit(execute, plan)
            for plan in [*SQL_QUERIES, *PER_DOCUMENT_PLANS]
        }, database


@pytest.mark.parametrize("plan", SQL_QUERIES)
def test_matches_reference_sql(run, plan):
    futures, database = run
    expected = database.sql(SQL_QUERIES[plan])
    actual = database.from_arrow(futures[plan].result()[0])
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert to_multiset(actual.fetchall()) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("plan", PER_DOCUMENT_PLANS)
def test_covers_every_document(run, plan):
    futures, database = run
    table, physical_plan = futures[plan].result()
    doc_ids = [(row["doc_id"],) for row in table.to_pylist() if not row.get("piece")]
    assert to_multiset(doc_ids) == to_multiset(
        database.sql("SELECT doc_id FROM documents").fetchall()
    )
    assert "CartesianProduct" not in physical_plan and "NestedLoop" not in physical_plan
    assert plan not in JVM_ONLY_PLANS or not (
        "Python" in physical_plan or "Arrow" in physical_plan
    )


def test_perplexity_bands_does_not_shuffle_text_column(
    spark, tmp_path, as_if_large, monkeypatch
):
    shuffle_inputs = []

    def stage_spy(df):
        shuffle_inputs.extend(
            re.findall(
                r"Exchange\nInput (.*)\nArguments: hashpartitioning",
                get_physical_plan(df),
            )
        )
        return stage(df)

    monkeypatch.setattr(plans, "stage", stage_spy)
    plans.perplexity_bands(spark, write_corpus(tmp_path))
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_each_pipeline_stage_affects_only_its_injected_documents(spark, tmp_path):
    folder = write_corpus(tmp_path)
    docs, affected_ids = plans.read_table(spark, folder, "documents"), {}
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, transform in cleaning_stages:
        input_docs, docs = docs, stage(transform(spark, docs, folder)).rows
        assert docs.dtypes == input_docs.dtypes
        affected_ids[name] = {
            row[0] for row in to_multiset(input_docs) - to_multiset(docs)
        }
    assert affected_ids == {
        "quality_rules": {
            INJECTED_DOC_IDS["junk"],
            *range(200, 200 + len(EDGE_CASE_TEXTS)),
        },
        "near_dedup": {INJECTED_DOC_IDS["copy"], INJECTED_DOC_IDS["near copy"]},
        "decontamination": {INJECTED_DOC_IDS["leak"]},
        "pii": {INJECTED_DOC_IDS["address"]},
    }
    (redacted,) = (
        row
        for row in collect_records(docs)
        if row["doc_id"] == INJECTED_DOC_IDS["address"]
    )
    assert redacted["text"] == f"{prose('address')} [EMAIL]" and redacted[
        "n_chars"
    ] == len(redacted["text"])
    assert to_multiset(pack(spark, docs, folder).select("doc_id")) == to_multiset(
        zip([*CLEAN_DOCS, INJECTED_DOC_IDS["address"]])
    )


def test_each_stage_handles_nulls_duplicates_long_texts_and_column_name_collisions(
    spark, tmp_path
):
    folder = write_corpus(tmp_path)
    long_text = prose("long", 20_000)
    duplicate_row = (None, CLEAN_DOCS[0], None, None, len(CLEAN_DOCS[0]))
    blank_rows = [(None,) * 5, (1, "", "xx", "web", 0)]
    rows = [
        duplicate_row,
        duplicate_row,
        (1, long_text, "xx", "web", len(long_text)),
        *blank_rows,
    ]
    colliding_columns = [
        "kept",
        "score",
        "component_id",
        "n_words",
        "spans",
        "length",
        "col",
        "count",
    ]
    docs = frame(spark, rows, SCHEMAS["documents"]).withColumns(
        {name: lit(name) for name in colliding_columns}
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, transform), expected_rows in zip(
        cleaning_stages, [rows[:3], rows[1:], rows, rows], strict=True
    ):
        assert to_multiset(transform(spark, docs, folder)) == to_multiset(
            (*row, *colliding_columns) for row in expected_rows
        )
    assert pack(spark, docs, folder).filter("piece = 0").count() == len(rows)


def test_pipeline_runs_on_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, is_empty=True)).isEmpty()
