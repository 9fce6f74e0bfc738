import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tarnview.llm.quality_rules import LikelihoodRatio, drop_low_quality, score_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_records,
    words,
)
from tests.support import to_multiset, frame, get_physical_plan

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text):
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def junk(seed):
    """Deliberately corrupted prose."""
    return (" | " if seed % 2 else "### ").join(words(seed, 80))


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\r\n\n \n \na b c",
        "#*$%&|<> !",
        prose(0, 150_000),
    ]
    texts += ["".join(rng.choices("ab  \n", k=size)) for size in range(5, 300, 7)]
    distinct_words = [f"w{n}" for n in range(75)]
    texts += [" ".join(distinct_words[:size]) for size in (49, 50)] + [
        " ".join(distinct_words + distinct_words[:n]) for n in (25, 26)
    ]
    scored_df = score_quality(documents(spark, texts), LikelihoodRatio((0,)))
    expected = [
        (doc_id, *reference_statistics(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert to_multiset(scored_df.select("doc_id", *STATISTIC_COLUMNS)) == to_multiset(
        expected
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    def extract_ngrams(text):
        tokens = text.split()
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    trusted, raw = ["a b a", "b c"], ["a b a", "b c", "c c ## c", "d"]
    target, background = (
        Counter(gram for text in texts for gram in extract_ngrams(text))
        for texts in (trusted, raw)
    )
    scale = target.total() / background.total()
    model = LikelihoodRatio.fit(
        documents(spark, trusted), documents(spark, raw), smoothing=0.5
    )
    for row in collect_records(score_quality(documents(spark, raw), model)):
        log_ratios = [
            math.log((target[gram] + 0.5) / (scale * background[gram] + 0.5))
            for gram in extract_ngrams(row["text"])
        ]
        assert row["score"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_keeps_unseen_clean_text_and_drops_low_quality_text(spark):
    clean_texts = [prose(seed) for seed in range(300)]
    raw_df = documents(spark, [*clean_texts, *map(junk, range(300, 360))])
    model = LikelihoodRatio.fit(documents(spark, clean_texts[:100]), raw_df)
    assert to_multiset(drop_low_quality(raw_df, model).select("doc_id")) == to_multiset(
        zip(range(300))
    )


def test_keeps_clean_text_whose_duplicates_are_a_third_of_the_corpus(spark):
    clean_texts = [prose(seed) for seed in range(300)]
    duplicated_text = ". ".join(prose(-part, 10) for part in range(1, 21))
    raw_df = documents(
        spark,
        [
            *clean_texts,
            *[duplicated_text] * 75,
            *(f"{duplicated_text}. {n}" for n in range(75)),
        ],
    )
    assert (
        drop_low_quality(
            raw_df, LikelihoodRatio.fit(documents(spark, clean_texts[:100]), raw_df)
        ).count()
        == 450
    )


def test_drops_distinct_low_quality_texts_with_shared_footer(spark):
    clean_texts = [prose(seed) for seed in range(300)]
    footer = " ".join(f"{prose(-part, 8)}." for part in range(1, 21))
    # Synthetic low-quality text with a symbol after every word.
    noisy_texts = [
        f"{' ~ '.join(words(seed, 150))}. {footer}" for seed in range(300, 360)
    ]
    raw_df = documents(spark, [*clean_texts, *noisy_texts])
    model = LikelihoodRatio.fit(documents(spark, clean_texts[:100]), raw_df)
    assert to_multiset(drop_low_quality(raw_df, model).select("doc_id")) == to_multiset(
        zip(range(300))
    )

    last_sentence = f"{prose(-20, 8)}."
    deduplicated_texts = [
        noisy_texts[0],
        *(text.replace(footer, last_sentence) for text in noisy_texts[1:]),
    ]
    assert model == LikelihoodRatio.fit(
        documents(spark, clean_texts[:100]),
        documents(spark, [*clean_texts, *deduplicated_texts]),
    )


def test_fit_counts_duplicates_once_when_many_texts_are_duplicated(spark, any_size):
    texts = [
        f"{prose(n, 12)}.\nOk. {prose(-n, 12)}... (so.) {prose(n + 0.5, 12)}. "
        for n in range(1, 1201)
    ]
    texts += [*EDGE_CASE_TEXTS, "." * 50_000]
    model = LikelihoodRatio.fit(documents(spark, texts), documents(spark, texts * 3))
    assert set(model.weights) == {0}


def test_only_base_rules_apply_without_trusted_text(spark):
    rows = [(None, junk(0)), (None, junk(0)), (1, None)]
    docs = frame(spark, rows, DOCUMENT_SCHEMA).withColumn("kept", lit("mine"))
    model = LikelihoodRatio.fit(docs.limit(0), docs)
    assert to_multiset(drop_low_quality(docs, model)) == to_multiset(
        (*row, "mine") for row in rows[:2]
    )
    assert to_multiset(score_quality(docs, model).select("kept", "score")) == {
        (True, 0): 2,
        (False, 0): 1,
    }
