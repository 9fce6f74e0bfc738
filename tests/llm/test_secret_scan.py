"""Tests for secret scanning. All credentials are synthetic random strings."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, lit

from tarnview.llm.forest import Forest
from tarnview.llm.secret_scan import (
    SecretScanner,
    find_secret_candidates,
    find_common_words,
    finding_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_records
from tests.support import to_multiset, frame, get_physical_plan

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
FILES_SCHEMA = "doc_id bigint, text string, source string"
DICTIONARY = ["account", "manager", "service", "request", "handler", "default", "the"]


def finding(seed):
    """Generate a labelled finding.

    Hex strings are labelled by their surrounding text and keys by their file path. Dictionary words are never secrets.
    """
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randrange(16, 40))
    )
    return rng.choice(
        [
            ("app.py", 'token = "', rng.randbytes(20).hex(), '"', True),
            ("app.py", "fixed in commit ", rng.randbytes(20).hex(), " today", False),
            ("app.py", "use ", key, " here", True),
            ("tests/data.py", "use ", key, " here", False),
            ("app.py", "use ", "".join(rng.sample(DICTIONARY, 4)), " here", False),
        ]
    )


@pytest.fixture(scope="module")
def scanner(spark):
    invalid_rows = [(None, None, None, None, True), ("a", "b", "c", "d", None)]
    labelled_df = frame(
        spark, [*map(finding, range(600)), *invalid_rows], FINDINGS_SCHEMA
    )
    return SecretScanner.fit(labelled_df, DICTIONARY, max_examples=500)


def test_detects_held_out_secrets_and_ignores_non_secrets(spark, scanner):
    held_out = [finding(seed) for seed in range(1000, 1200)]
    files_df = frame(
        spark,
        [(n, "".join(parts), path) for n, (path, *parts, _) in enumerate(held_out)],
        FILES_SCHEMA,
    )
    findings_df = scanner.scan(files_df.withColumn("value", lit("clash")))
    actual = set(to_multiset(findings_df.select("doc_id", "start", "value")))
    expected = {
        (n, len(before), value)
        for n, (_, before, value, _, is_secret) in enumerate(held_out)
        if is_secret
    }
    assert len(actual ^ expected) <= 0.02 * len(held_out)
    assert not any(
        operator in get_physical_plan(findings_df)
        for operator in ("Exchange", "Python", "UDF")
    )


def test_candidates_include_long_tokens_assigned_values_and_pem_blocks(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\nBB==\n-----END RSA PRIVATE KEY-----"
    )
    text = f"\U0001f30d pwd: 'p@ss!w0rd', short=abc https://a.example {pem_block} "
    text += f"{'QUJD' * 5}== or {'x' * 15} {'y' * 10**5}"
    rows = [
        (None, text, None),
        (None, text, None),
        *((1, edge_case, "a") for edge_case in EDGE_CASE_TEXTS),
    ]
    candidates = collect_records(
        find_secret_candidates(frame(spark, rows, FILES_SCHEMA))
    )
    assert [row["value"] for row in candidates] == [
        "p@ss!w0rd",
        pem_block,
        "QUJD" * 5 + "==",
        "y" * 10**5,
    ] * 2
    assert all(
        text[row["start"] : row["end"]] == row["value"] and row["path"] == ""
        for row in candidates
    )


def test_transition_and_dictionary_share_features(spark):
    features = finding_features(DICTIONARY)
    values_df = frame(
        spark, zip(["theManager_9", "xthe", "aB3-", "the" * 20_000]), "value string"
    )
    features_df = values_df.select(
        features["transition_share"], features["dictionary_share"]
    )
    assert to_multiset(features_df) == to_multiset(
        [(4 / 12, 10 / 12), (0, 3 / 4), (3 / 4, 0), (0, 1)]
    )


def test_flags_every_candidate_without_training_examples(spark):
    scanner = SecretScanner.fit(frame(spark, [], FINDINGS_SCHEMA), [])
    assert to_multiset(
        scanner.scan(frame(spark, [(1, "x" * 16, "a")], FILES_SCHEMA)).select(
            "doc_id", "probability"
        )
    ) == to_multiset([(1, 1)])
    assert (
        scanner.scan(frame(spark, [], FILES_SCHEMA)).isEmpty()
        and find_common_words(frame(spark, [], FILES_SCHEMA)) == []
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(
        spark, ["The the zebra, ant; to to to", None, "bee unreasonably unreasonably"]
    )
    assert find_common_words(docs, 3) == ["the", "ant", "bee"]


def test_forest_expression_matches_spark_ml_probabilities(spark):
    rng = random.Random(0)
    points = [
        (x := rng.random(), y := rng.random(), x + rng.gauss(0, 0.2) > y)
        for _ in range(300)
    ]
    training_df = frame(spark, points, "x double, y double, above boolean").coalesce(1)
    forest = Forest.fit(training_df, ["x", "y"], "above", trees=5, depth=4, seed=3)
    vectors_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        training_df
    )
    vectors_df = vectors_df.withColumn("label", col("above").cast("double"))
    reference_model = RandomForestClassifier(
        numTrees=5, maxDepth=4, minInstancesPerNode=2, seed=3
    ).fit(vectors_df)
    for features, probability in vectors_df.select(
        "features", forest.probability()
    ).collect():
        assert probability == pytest.approx(
            reference_model.predictProbability(features)[1]
        )
