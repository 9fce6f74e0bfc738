import random
import re

import pytest
from pyspark.sql.functions import lit

from tarnview.llm.decontamination import drop_contaminated, mark_contamination
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose, collect_records
from tests.support import to_multiset, frame, get_physical_plan

ITEMS = "item_id bigint, text string"


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items, window_words, containment):
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split(item)
        window_size = min(len(item_words), window_words)
        shingle_size = min(window_size, 3)
        for item_start in range(
            len(item_words) - window_size + 1 if window_size else 0
        ):
            for doc_start in range(len(doc_words) - window_size + 1):
                shingle_matches = [
                    doc_words[doc_start + i : doc_start + i + shingle_size]
                    == item_words[item_start + i : item_start + i + shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= containment * len(shingle_matches):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("window_words", "containment", "block_bytes"),
    [(10, 1.0, 10**6), (6, 1.0, 150), (10, 0.5, 10**6), (2, 1.0, 10**6)],
)
def test_contamination_matches_brute_force_sliding_window(
    spark, window_words, containment, block_bytes
):
    rng = random.Random(window_words)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [
        (i % 7, make_text(num_words))
        for i, num_words in enumerate([4, 5, 7, 9, 10, 11, 25, 12])
    ]
    items += [
        (8, "One"),
        (9, "ONE two"),
        (10, items[4][1]),
        (None, make_text(5)),
        (11, None),
        (12, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(rng.randrange(60)) for _ in range(40)),
        *(make_text(3) + (item or "") for _, item in items),
    ]
    # An item split across adjacent documents must not count as a match.
    texts += ["c d", "e f"]
    items.append((13, "c d e f"))
    docs_df = (
        frame(spark, [(None, text) for text in texts], DOCUMENT_SCHEMA)
        .withColumn("n_words", lit("clash"))
        .coalesce(1)
    )
    actual = collect_records(
        mark_contamination(
            docs_df, frame(spark, items, ITEMS), window_words, containment, block_bytes
        )
    )
    assert to_multiset(zip(row["text"] for row in actual)) == to_multiset(zip(texts))
    for row in actual:
        expected = brute_force_contamination(
            row["text"], items, window_words, containment
        )
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == expected


def test_detects_contamination_at_end_of_long_text_without_shuffle(spark):
    item = " ".join(f"q{n}" for n in range(30))
    long_text = prose(0, 500_000)
    rows = [(1, f"{long_text} {item[-45:]}"), (2, long_text), (3, None)]
    docs_df = frame(spark, rows, DOCUMENT_SCHEMA).withColumn("hit_words", lit(0))
    clean_df = drop_contaminated(
        docs_df, frame(spark, [("q-1", item)], "item_id string, text string")
    )
    assert to_multiset(clean_df.drop("text")) == to_multiset(
        [(2, 0), (3, 0)]
    ) and "Exchange" not in get_physical_plan(clean_df)
