"""Quality rules: basic text statistics and a hashed n-gram likelihood ratio (based on Xie et al., 2023).

All rules are column expressions. Fitting detects duplicate sentences by hash, and scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tarnview.llm.expressions import (
    long_array_literal,
    let,
    text_or_empty,
    total,
    with_struct_fields,
)
from tarnview.llm.staging import ROW_ID, discard, filter_by_keys, stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Model tokenization: runs of ASCII punctuation are split from adjacent words.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_WINDOW_WORDS = 3
_FIXED_POINT_SCALE = 1_000_000
_MIN_SENTENCE_LENGTH = 30
# A sentence ends at a standalone period token. Short sentences may repeat by chance, so they merge with the next one.
_SENTENCE_END_PATTERN = r"(?<!\p{Punct})\.(?!\p{Punct})"
_SENTENCE_PATTERN = rf"(?s)\S.{{0,{_MIN_SENTENCE_LENGTH - 1}}}+[^.]*+(?:(?!{_SENTENCE_END_PATTERN})\.[^.]*+)*+\.?"

_WORDS = f"{ROW_ID}_words"
_WINDOWS = f"{ROW_ID}_windows"


@dataclass(frozen=True)
class LikelihoodRatio:
    """Hashed unigram and bigram model that stores ``log(p_trusted / p_raw)`` per bucket, in millionths."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = 16_384,
        smoothing: float = 2.0,
    ) -> LikelihoodRatio:
        """Fit the weights from the n-gram counts of both corpora.

        Exact duplicate sentences in the same position (first, middle, last or only sentence of a
        text) count once. Otherwise, a clean text that is heavily duplicated in the raw corpus would make
        its own n-grams look untrusted. The remaining sentences of texts that share a passage count in full.

        Raw counts are scaled to the trusted total, and ``smoothing`` is added to both. Sparse counts
        therefore give weights near zero, and a model fitted on no data rejects nothing.
        """
        trusted_counts = _bucket_counts(trusted, buckets)
        raw_counts = _bucket_counts(raw, buckets)
        scale = sum(trusted_counts) / max(sum(raw_counts), 1)
        ratios = (
            (n_trusted + smoothing) / (scale * n_raw + smoothing)
            for n_trusted, n_raw in zip(trusted_counts, raw_counts)
        )
        return cls(
            tuple(round(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios)
        )

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none. Sums are exact and order-independent."""
        weights = long_array_literal(self.weights)

        def mean_log_ratio(tokens: Column) -> Column:
            def weight_at(index: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    get(tokens, index), get(tokens, index + 1), len(self.weights)
                )
                return get(weights, unigram) + get(weights, bigram)

            count = size(tokens)
            return when(
                count > 0,
                total(sequence(lit(0), count - 1), weight_at)
                / count
                / (2 * _FIXED_POINT_SCALE),
            )

        return coalesce(let(_tokenize(text), mean_log_ratio), lit(0.0))


def score_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = -0.2
) -> DataFrame:
    """Add text statistics, the model ``score`` and a ``kept`` flag to each document.

    Words are delimited by ASCII whitespace. The statistics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in a repeated three-word window). ``base_failed`` flags texts with
    fewer than `MIN_WORDS` words, including null and empty texts, or with more than
    `MAX_REPEATED_PERCENT` of their words repeated. The rest are kept if they score at least ``min_score``.

    The default threshold requires a text's n-grams to be, on average, at least 82% as likely in trusted
    text as in the raw corpus. A threshold of zero would drop half of a clean corpus due to noise.

    Each row is scored only on its own full text, so duplicate rows and identical texts get the same
    result. Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    return _with_quality_fields(docs, _verdict(model, min_score))


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = -0.2
) -> DataFrame:
    """Return the documents that `score_quality` marks as kept, with only their original columns."""
    return (
        _with_quality_fields(
            docs, struct(_verdict(model, min_score).kept.alias(ROW_ID))
        )
        .filter(col(ROW_ID))
        .drop(ROW_ID)
    )


def _with_quality_fields(docs: DataFrame, fields: Column) -> DataFrame:
    """Add ``fields`` from `_verdict`. Windows are sorted in a separate step so Spark compiles a primitive sort."""
    words = col(_WORDS)

    def hash_window(first_word: Column, index: Column) -> Column:
        next_words = (get(words, index + offset) for offset in range(1, _WINDOW_WORDS))
        return xxhash64(first_word, *next_words).bitwiseAND(-1 << 32).bitwiseOR(index)

    windows = sort_array(
        transform(
            F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0))),
            hash_window,
        )
    )
    prepared = docs.withColumn(
        _WORDS, regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0)
    ).withColumn(_WINDOWS, windows)
    return with_struct_fields(prepared, fields).drop(_WORDS, _WINDOWS)


def _verdict(model: LikelihoodRatio, min_score: float) -> Column:
    text, words = text_or_empty(), col(_WORDS)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    statistics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda values: size(values) - size(array_distinct(values))
        ),
        "n_repeat_words": _count_repeated_words(words, col(_WINDOWS)),
    }
    counts = (value.cast("bigint").alias(name) for name, value in statistics.items())

    def apply_thresholds(metrics: Column) -> Column:
        failed = (metrics.n_words < MIN_WORDS) | (
            100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics.score >= min_score)
        )

    return let(struct(*counts, model.score(text).alias("score")), apply_thresholds)


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, size(values))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return a token's unigram and bigram hash buckets. A null ``next_token`` marks the end of the text."""
    return [
        pmod(ngram_hash, lit(buckets))
        for ngram_hash in (F.hash(token), F.hash(token, lit(" "), next_token))
    ]


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    """Count n-grams per bucket over the full texts, subtracting those from extra copies of a sentence."""
    sentences = docs.select(inline(_split_sentences(text_or_empty())))
    key = xxhash64(*sentences.columns)
    duplicate_keys = (
        sentences.groupBy(key).count().filter(col("count") > 1).drop("count")
    )
    sentence_groups = filter_by_keys(sentences, key, duplicate_keys).groupBy(
        *sentences.columns
    )
    duplicates = stage(sentence_groups.agg((1 - F.count("*")).alias("weight")))

    full_texts = docs.select(
        text_or_empty().alias("text"),
        lit(True).alias("is_last"),
        lit(1).alias("weight"),
    )
    weighted_texts = full_texts.union(duplicates.rows.select(*full_texts.columns))
    tokens = col("tokens")
    tokenized = weighted_texts.withColumn("tokens", _tokenize(col("text")))
    pairs = tokenized.select(
        inline(arrays_zip(tokens, _array_tail(tokens))), "is_last", "weight"
    )
    unigram, bigram = _ngram_buckets(pairs[0], pairs[1], buckets)
    # A bigram that spans a sentence boundary is attributed to the second sentence.
    token_buckets = array(unigram, when(pairs[1].isNotNull() | col("is_last"), bigram))
    _, boundary_bigram = _ngram_buckets(
        lit("."), regexp_extract("text", _TOKEN_PATTERN, 0), buckets
    )
    ngrams = pairs.select(explode(token_buckets), "weight").union(
        duplicates.rows.filter("NOT is_first").select(boundary_bigram, "weight")
    )
    counts = dict(ngrams.groupBy("col").sum("weight").collect())
    discard(duplicates)
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _split_sentences(text: Column) -> Column:
    """Split text into sentence structs (``text``, ``is_first``, ``is_last``). Each token belongs to exactly one."""

    def add_position_flags(sentences: Column) -> Column:
        def to_struct(sentence: Column, index: Column) -> Column:
            return struct(
                sentence.alias("text"),
                (index == 0).alias("is_first"),
                (index == size(sentences) - 1).alias("is_last"),
            )

        return transform(sentences, to_struct)

    return let(regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0), add_position_flags)


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    The sorted ``windows`` pack a hash in the high bits and a position in the low bits, which identifies
    the few candidate duplicates. Only those are re-sorted by their words, which makes the count exact.
    """

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND(0x7FFFFFFF).cast("int")
        window_words = (words[start + offset] for offset in range(_WINDOW_WORDS))
        return struct(concat_ws(" ", *window_words).alias("words"), start.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        return total(
            zip_with(
                starts,
                _array_tail(starts),
                lambda start, next_start: least(next_start - start, lit(_WINDOW_WORDS)),
            )
        )

    candidates = sort_array(
        transform(
            _find_adjacent_duplicates(windows, lambda window: shiftright(window, 32)),
            decode_window,
        )
    )
    repeated = let(
        candidates,
        lambda sorted_values: _find_adjacent_duplicates(
            sorted_values, lambda candidate: candidate.words
        ),
    )
    return let(sort_array(repeated["at"]), count_covered_words)


def _find_adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share their ``key`` with an adjacent element."""
    return F.filter(
        sorted_values,
        lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
        | (key(x) == key(get(sorted_values, i + 1))),
    )
