import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tarnview.llm.packing import assemble_sequences, best_fit_runs, pack_sequences
from tarnview.llm.tokenizing import ids_crc32, tokenize_into_pieces
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose, collect_records
from tests.support import to_multiset, frame


def brute_force_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_best_fit_runs_match_brute_force_packing(case):
    capacity, lengths = case
    bin_loads = Counter()
    for run in best_fit_runs(Counter(lengths), capacity):
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.pieces // run.per_sequence
        ):
            assert bin_loads[sequence_id] == run.filled
            bin_loads[sequence_id] += run.per_sequence * run.length
    assert sorted(bin_loads.values()) == brute_force_best_fit(lengths, capacity)
    assert sorted(bin_loads) == list(range(len(bin_loads)))


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            list(
                best_fit_runs(
                    {length: 10**12 // length for length in range(1, 4097)}, 4096
                )
            )
        )
        < 10 * 4096
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_full_text_tokenization(spark, name, by_word):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*EDGE_CASE_TEXTS, "It's 42,  e\u0301 \u0301 ΟΔΟΣ İ <|endoftext|>"]
    texts += ["a " * 15, "a " * 16, "z" * 3000, prose(0, 9000)]
    rng = random.Random(0)
    parts = [*"aZé1 \n.,!'*»=\u0301\u0338\u00a0", "'s", "<|endoftext|>"]
    texts += ["".join(rng.choices(parts, k=12)) for _ in range(500)]
    rows = [*enumerate(texts), (None, "again"), (None, "again")]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), 16)):
            piece = token_ids[start : start + 16]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece),
                    zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
                )
            )
    docs_df = (
        frame(spark, rows, DOCUMENT_SCHEMA).withColumn("ids", lit("clash")).coalesce(2)
    )
    pieces_df = tokenize_into_pieces(
        docs_df, tokenizer_path, end_id=1, max_tokens=16, by_word=by_word
    )
    assert to_multiset(pieces_df.withColumn("ids", ids_crc32("ids"))) == to_multiset(
        expected
    )


def test_packs_pieces_without_gaps_or_overlaps(spark, any_size):
    lengths = [20] * 30 + [3] * 400 + [1 + 7 * n % 19 for n in range(200)]
    rows = [
        (n % 50 or None, 0, length, [n] * length, "clash")
        for n, length in enumerate(lengths)
    ]
    schema = "doc_id bigint, piece int, length bigint, ids array<int>, offset string"
    packed_df = pack_sequences(
        frame(spark, [*rows, (1, 0, 0, [], ""), (1, 0, None, None, "")], schema), 20
    )
    assert packed_df.filter(col("sequence_id").isNull()).count() == 2

    sequences = collect_records(assemble_sequences(packed_df))
    unpacked = defaultdict(list)
    assert sorted(
        len(sequence["ids"]) for sequence in sequences
    ) == brute_force_best_fit(lengths, 20)
    for sequence in sequences:
        for start, end in zip(sequence["offsets"], [*sequence["offsets"][1:], None]):
            unpacked[sequence["ids"][start]] += sequence["ids"][start:end]
    assert unpacked == {n: [n] * length for n, length in enumerate(lengths)}


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces have a length outside"):
        pack_sequences(
            frame(spark, [(1, 0, 21)], "doc_id bigint, piece int, length int"), 20
        )
