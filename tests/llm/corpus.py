"""Synthetic text corpus for the tests."""

import random
from itertools import accumulate, product

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "ve", "zu", "dé", "bo"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

#: Edge cases for word splitting, letter classification and code point handling.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "One  TWO"]
EDGE_CASE_TEXTS += ["É é \U0001f30d\u00a0x\u2003y \x00 z\x1f", "\ufeffa, b; c!"]


def words(seed, count):
    """Sample ``count`` words from a Zipf distribution, to mimic natural language."""
    return random.Random(seed).choices(
        VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count
    )


def prose(seed, count=80):
    return " ".join(words(seed, count))


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return frame(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_records(df):
    return df.toArrow().to_pylist()
