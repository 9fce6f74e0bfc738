"""Secret detection: a high-recall regex finds candidates, and a random forest filters out false positives.

A finding has a ``value``, the text ``before`` and ``after`` it, and its document's ``path``.
The scan uses only column expressions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
)

from tarnview.llm.expressions import find_matches, text_or_empty, with_struct_fields
from tarnview.llm.forest import Forest
from tarnview.llm.staging import discard, distinct_sample, stage

#: Matches a private key block, an assigned value of 8+ characters, or any run of 16+ key characters.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"""|(?=[!-~]{8})(?<=[=:] ?["']?)(?!//)[!-~&&[^"',;]]{8,}+"""
    r"|[A-Za-z0-9_+/-]{16,}+(?:={1,2}+(?![A-Za-z0-9]))?)"
)

# Context keywords that suggest a candidate is, or is not, a credential.
_SECRET_KEYWORD_PATTERN = "secret|passw|pwd|token|key|auth|bearer|credential"
_BENIGN_KEYWORD_PATTERN = r"commit|sha-?\d|md5|checksum|digest|hash|uuid|\bid\b|_id\b|version|example|sample|dummy|fake"
# Path patterns for config files, and for files that contain examples or checksums.
_CONFIG_PATH_PATTERN = (
    r"\.env|conf|setting|secret|credential|\.(ya?ml|ini|properties|pem|tf)$"
)
_SAMPLE_PATH_PATTERN = r"test|example|sample|fixture|docs?/|\.(md|rst|lock|sum)$"

_CONTEXT_CHARS = 32
_SHORTEST_WORD, _LONGEST_WORD = 3, 10
_CHAR_TRANSITION_PATTERN = (
    r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
)


@dataclass(frozen=True)
class SecretScanner:
    """Random forest classifier for findings, with the word list used by its dictionary feature."""

    dictionary: tuple[str, ...]
    forest: Forest

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        *,
        max_examples: int = 20_000,
        trees: int = 20,
        depth: int = 8,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on findings labelled ``is_secret``, taking a seeded sample if there are more than ``max_examples``.

        Findings without a label or value are skipped, other nulls become empty strings, and duplicates
        count once. With no training examples, nothing can be ruled out, so every candidate is classified as a secret.
        """
        dictionary = tuple(
            word.lower() for word in dictionary if word.isascii() and word.isalpha()
        )
        text_columns = [
            text_or_empty(name).alias(name)
            for name in ("path", "before", "value", "after")
        ]
        labelled = (
            findings.select(*text_columns, col("is_secret").cast("boolean"))
            .dropna()
            .filter(col("value") != "")
        )
        features = finding_features(dictionary)
        sample = distinct_sample(labelled, max_examples, seed)
        examples = stage(sample.withColumns(features).select("is_secret", *features))
        forest = Forest(("1D",))
        if examples.count:
            forest = Forest.fit(
                examples.rows.coalesce(1),
                list(features),
                "is_secret",
                trees,
                depth,
                seed,
            )
        discard(examples)
        return cls(dictionary, forest)

    def classify(self, findings: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the predicted ``probability`` and ``is_secret`` columns. Findings must not contain nulls."""
        features = finding_features(self.dictionary)
        with_features = with_struct_fields(
            findings, struct(*(value.alias(name) for name, value in features.items()))
        )
        scored = with_struct_fields(
            with_features, struct(self.forest.probability().alias("probability"))
        ).drop(*features)
        return scored.withColumn("is_secret", col("probability") >= min_probability)

    def scan(self, docs: DataFrame, path: str = "source") -> DataFrame:
        """Return the findings from `find_secret_candidates` classified as secrets, with their ``probability``.

        The full text of every row is scanned, so duplicate rows produce duplicate findings. Null texts,
        empty texts and empty tables produce none. A tied vote counts as a secret.
        """
        return (
            self.classify(find_secret_candidates(docs, path))
            .filter("is_secret")
            .drop("is_secret")
        )


def find_secret_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one finding per `CANDIDATE_PATTERN` match, with ``doc_id`` and code point offsets ``start`` and ``end``.

    Null and empty texts produce no findings, a null path becomes an empty string, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        text_or_empty(path).alias("path"),
        inline(find_matches(text_or_empty(), CANDIDATE_PATTERN, _CONTEXT_CHARS)),
    )


def find_common_words(docs: DataFrame, size: int = 5_000) -> list[str]:
    """Return the corpus's most frequent ASCII words for use as a dictionary, breaking ties alphabetically."""
    pattern = f"(?<![A-Za-z])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![A-Za-z])"
    words = docs.select(explode(regexp_extract_all("text", lit(pattern), 0)))
    counts = words.groupBy(lower("col").alias("word")).count()
    return [row.word for row in counts.orderBy(desc("count"), "word").take(size)]


def finding_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Return the classifier's feature expressions for a finding, keyed by name."""
    value = col("value")
    length = greatest(F.length("value"), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def contains_pattern(column_name: str, pattern: str) -> Column:
        return col(column_name).rlike(f"(?i){pattern}")

    features = {
        "value_length": length,
        "transition_share": match_ratio(_CHAR_TRANSITION_PATTERN),
        "repeat_share": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]"),
        "upper_share": match_ratio("[A-Z]"),
        "sign_share": match_ratio("[^A-Za-z0-9]"),
        "dictionary_share": _count_dictionary_chars(dictionary) / length,
        "settings_path": contains_pattern("path", _CONFIG_PATH_PATTERN),
        "sample_path": contains_pattern("path", _SAMPLE_PATH_PATTERN),
        "assigned": contains_pattern("before", r"""[=:] ?["']?$"""),
        "secret_word_before": contains_pattern("before", _SECRET_KEYWORD_PATTERN),
        "harmless_word_before": contains_pattern("before", _BENIGN_KEYWORD_PATTERN),
        "harmless_word_after": contains_pattern("after", _BENIGN_KEYWORD_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of ``value`` that are covered by a dictionary word."""
    words_sql = ", ".join(f"'{word}'" for word in dictionary) or "NULL"
    # Binary values can be sliced at any offset without scanning from the start. This is safe as candidates are ASCII.
    longest_match_lengths = expr(
        f"""transform(array(cast(lower(value) AS binary)), letters ->
              transform(sequence(1, greatest(length(letters), 1)), place ->
                array_max(transform(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), size ->
                  if(cast(substring(letters, place, size) AS string) IN ({words_sql}),
                     least(size, length(letters) - place + 1), 0)))))[0]"""
    )

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining = greatest(acc.reach - 1, match_length)
        return struct(
            remaining.alias("reach"),
            (acc.covered + (remaining > 0).cast("int")).alias("covered"),
        )

    return aggregate(
        longest_match_lengths,
        struct(lit(0).alias("reach"), lit(0).alias("covered")),
        update_coverage,
    ).covered
