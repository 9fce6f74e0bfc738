"""Tests for PII detection and redaction. All addresses, numbers and handles are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit, size, struct

from tarnview.llm import pii
from tarnview.llm.expressions import find_match_ends
from tarnview.llm.pii import (
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from tarnview.llm.pii_rules import rule_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    collect_records,
    words,
)
from tests.support import to_multiset, frame, get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        "x@y.z",
        ".",
        "-",
        "_",
        "+",
        " ",
        "(",
        "1",
        "255",
        "256",
        "007",
        "1.2.3",
    ]
    parts += ["4111 1111-1111 1111", "+1 555 0100", "\n", "\U0001f30d", "\u0663"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    kinds = set()
    for row in collect_records(
        documents(spark, texts).withColumn("spans", rule_spans(col("text")))
    ):
        expected = [
            {"kind": kind, "start": match.start(), "end": match.end()}
            for kind, pattern, is_valid in REFERENCE_RULES
            for match in re.finditer(pattern, row["text"])
            if is_valid(match[0])
        ]
        assert row["spans"] == expected, row["text"]
        kinds |= {span["kind"] for span in expected}
    assert len(kinds) == 4


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "x@y" + ".z" * 100_000,
        "+1" + " " * 300_000,
        "1.2.3.4 x " * 10_000,
    ]
    result_df = find_personal_data(documents(spark, texts))
    assert to_multiset(result_df.select("doc_id", size("spans"))) == to_multiset(
        enumerate([0, 0, 1, 0, 10_000])
    )


@pytest.fixture(scope="module")
def texts():
    """Return texts where seed emails bootstrap ``ping _``, whose matched handles then bootstrap ``alias _``."""
    phrases = [f"ping user{n}@mail.example" for n in range(30)]
    phrases += [
        f"{prefix} handle_{n}" for prefix in ("ping", "alias") for n in range(8)
    ] + ["alias unseen_99"]
    # No pattern should be learned from a word that mostly precedes non-PII tokens, or from a duplicated phrase.
    phrases += [f"see user{n}@mail.example" for n in range(5)] + [
        f"see {word}" for word in [*words(0, 60), "fig_12"]
    ]
    phrases += ["sent by@mail.example"] * 40 + ["sent batch_7", "sent batch_8"]
    return [
        f"{prose(n, 3)}{n}x. {phrase} {n}y {prose(-n, 3)}"
        for n, phrase in enumerate(phrases)
    ]


def test_bootstrapping_discovers_unseen_identifiers_from_seeds(spark, texts, any_size):
    rows = collect_records(
        find_personal_data(documents(spark, texts).withColumn("spans", lit("clash")))
    )
    identifiers = {
        row["text"][s["start"] : s["end"]]
        for row in rows
        for s in row["spans"]
        if s["kind"] == "identifier"
    }
    assert identifiers == {*(f"handle_{n}" for n in range(8)), "unseen_99"}


def test_learned_patterns_redact_identifiers_of_any_format_but_not_common_words(
    spark, texts
):
    cases = {
        "Ping 4821 now": "Ping [IDENTIFIER] now",
        "ping jane.doe, or ask jane.doe": "ping [IDENTIFIER], or ask jane.doe",
        "ping Janedoe": "ping [IDENTIFIER]",
        "ping ka": "ping ka",
        "see 4821": "see 4821",
    }
    redacted_df = redact_personal_data(documents(spark, [*cases, *texts]))
    assert to_multiset(redacted_df.filter(col("doc_id") < len(cases))) == to_multiset(
        enumerate(cases.values())
    )


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plan of each staged DataFrame."""
    plans, original_stage = [], pii.stage

    def stage_spy(df, **metrics):
        plans.append(get_physical_plan(df, "simple"))
        return original_stage(df, **metrics)

    monkeypatch.setattr(pii, "stage", stage_spy)
    return plans


def test_exploded_token_rows_exclude_text_column(spark, texts, staged_plans):
    long_text = "\U0001f30d " + "ka " * 5_000
    redacted_df = redact_personal_data(
        documents(spark, [f"{long_text}ping janedoe, ping handle_3", *texts])
    )
    assert to_multiset(redacted_df.filter("doc_id = 0")) == to_multiset(
        [(0, f"{long_text}ping [IDENTIFIER], ping [IDENTIFIER]")]
    )
    passthrough_cols = re.findall(
        r"Generate .*, \[(.*)\], false, ", "".join(staged_plans)
    )
    assert passthrough_cols and not [
        cols for cols in passthrough_cols if "text#" in cols
    ]


def test_identifier_spans_are_unique_and_ordered_without_per_token_rule_evaluation(
    spark, texts, staged_plans
):
    text = "ping janedoe ping handle_3 ping a@b.example ping 4821"
    (row,) = collect_records(
        find_personal_data(documents(spark, [text, *texts])).filter("doc_id = 0")
    )
    assert [text[s["start"] : s["end"]] for s in row["spans"]] == [
        "a@b.example",
        "janedoe",
        "handle_3",
        "4821",
    ]
    assert not re.search("Filter .*kind, email", "".join(staged_plans))


def test_identifier_discovery_adds_one_token_pass_and_does_not_sort_texts(
    spark, texts, staged_plans, as_if_large
):
    redacted_df = redact_personal_data(
        documents(spark, ["ping janedoe, ping ka", *texts])
    )
    assert to_multiset(redacted_df.filter("doc_id = 0")) == to_multiset(
        [(0, "ping [IDENTIFIER], ping ka")]
    )
    assert (
        len(
            [
                plan
                for plan in staged_plans
                if re.search("Generate (pos)?explode.*(tokens|text)#", plan)
            ]
        )
        == 2
    )
    assert "Sort " not in get_physical_plan(redacted_df, "simple")


def test_tokens_and_end_offsets_match_reference_regex(spark):
    token_char = "[A-Za-z%+\u00c0-\u1fff0-9@_]"
    reference_pattern = f"[+(]?[0-9](?:[ ().-]{{0,2}}[0-9]){{5,40}}+(?![./-]?{token_char})|{token_char}++(?:[./-]{token_char}++)*+"
    rng, rows = random.Random(0), []
    for _ in range(2000):
        text = "".join(
            rng.choices(
                [*"aZé%+@_./-() \n\U0001f30d\u2003", "12", "555 0100"],
                k=rng.randrange(40),
            )
        )
        if matches := list(re.finditer(reference_pattern, text)):
            positions = sorted(
                rng.sample(range(len(matches)), rng.randint(1, len(matches)))
            )
            rows.append(
                (
                    text,
                    positions,
                    [match[0] for match in matches],
                    [matches[i].end() for i in positions],
                )
            )
    rows.append(("!" * 300_000 + "a" + "!" * 300_000, [0], ["a"], [300_001]))
    rows.append(
        ("a " * 50_000, list(range(50_000)), ["a"] * 50_000, list(range(1, 100_000, 2)))
    )
    cases_df = frame(
        spark,
        rows,
        "text string, positions array<int>, tokens array<string>, ends array<int>",
    )
    actual = struct(
        pii._tokenize(col("text")),
        find_match_ends(col("text"), pii._TOKEN_PATTERN, col("positions")),
    )
    assert not to_multiset(
        cases_df.filter(~actual.eqNullSafe(struct("tokens", "ends"))).select("text")
    )


def test_single_iteration_learns_only_seed_patterns(spark, texts):
    ((pattern, confidence),) = learn_patterns(
        documents(spark, texts), BootstrapConfig(iterations=1)
    ).collect()
    assert (pattern, float(confidence)) == ("ping _", pytest.approx(30 / 39, abs=0.03))


def test_redaction_replaces_all_pii_spans_and_preserves_other_data(spark, texts):
    pii_text = (
        "\U0001f30d Ping handle_77, a@b.example or +1 555 010 0199; 10.0.0.1@c.example"
    )
    rows = [
        *enumerate(texts),
        (None, pii_text),
        (None, pii_text),
        *((-1, text) for text in EDGE_CASE_TEXTS),
    ]
    redacted_df = redact_personal_data(
        frame(spark, rows, DOCUMENT_SCHEMA).withColumn("spans", lit("mine"))
    )
    expected = [(None, "\U0001f30d Ping [IDENTIFIER], [EMAIL] or [PHONE]; [IP]")] * 2
    expected += [(-1, text) for text in EDGE_CASE_TEXTS]
    assert to_multiset(
        redacted_df.filter("doc_id IS NULL OR doc_id < 0")
    ) == to_multiset((*row, "mine") for row in expected)
