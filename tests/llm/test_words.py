import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnview.llm.words import (
    SPLIT_ON_PUNCTUATION,
    SPLIT_ON_WHITESPACE,
    ISOLATE_PUNCTUATION,
    Words,
    mix64,
)

TEXTS = st.lists(st.text("aAbÉé \n\x0b\x00,.1\U0001f30d", max_size=30), max_size=5)


@pytest.mark.parametrize(
    ("splitting", "pattern"),
    [
        (SPLIT_ON_WHITESPACE, rb"\S+"),
        (SPLIT_ON_PUNCTUATION, rb"[a-z0-9\x80-\xff]+"),
        (ISOLATE_PUNCTUATION, rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+"),
    ],
    ids=["at white space", "at signs", "signs apart"],
)
@given(texts=TEXTS)
def test_hashes_match_if_and_only_if_words_match(splitting, pattern, texts):
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    words = Words.of([text.encode() for text in texts], splitting)
    assert words.counts.tolist() == list(map(len, expected))
    tokens = [word for text_tokens in expected for word in text_tokens]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_mix64_matches_splitmix64_and_does_not_mutate_input():
    values = np.array([0x9E3779B97F4A7C15], np.uint64)
    assert mix64(values).tolist() == [0xE220A8397B1DCDAF]
    assert values.tolist() == [0x9E3779B97F4A7C15]


def test_word_hash_is_sum_over_eight_byte_chunks_for_any_length():
    tokens = [b"abcdefghijklmnopqrstuvwxyz"[:length] for length in range(1, 27)]
    for word, actual_hash in zip(
        tokens, Words.of(tokens, SPLIT_ON_WHITESPACE).hashes, strict=True
    ):
        chunks = np.frombuffer(word + bytes(-len(word) % 8), "<u8")
        assert (
            actual_hash
            == mix64(mix64(chunks) + np.arange(len(word), 0, -8).view(np.uint64)).sum()
        )
