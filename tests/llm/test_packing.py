"""Test Karmarkar-Karp against a reference implementation and packed pieces against their source documents."""

import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playworth.llm.differencing import balance_windows, fill_windows
from playworth.llm.packing import PackingConfig, pack, assemble_sequences
from playworth.llm.queries import WORD_TOKENIZER_FILE
from playworth.llm.tokenising import tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)


def reference_karmarkar_karp(lengths, count):
    partitions = [[0] * (count - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        first, second = partitions.pop(), partitions.pop()
        partitions.append(sorted(map(sum, zip(first, reversed(second), strict=True))))
    return partitions[0]


def pack_documents(docs_df, **config_kwargs):
    return pack(
        docs_df,
        tokenizer_path(WORD_TOKENIZER_FILE),
        PackingConfig(end_id=2, **config_kwargs),
    )


def get_sequence_lengths(pieces, window):
    """Return each sequence's length, asserting that its pieces are contiguous and fit the window."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return lengths


def test_balance_windows_matches_textbook_example():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("count", [1, 2, 5, 17])
def test_balance_windows_matches_reference_karmarkar_karp(count):
    lengths = random.Random(count).sample(range(1, 10**9), 60)
    assert sorted(
        load for load, _ in balance_windows(lengths, count)
    ) == reference_karmarkar_karp(lengths, count)


@given(st.lists(st.integers(1, 20)))
def test_fill_windows_assigns_each_item_once_within_capacity(lengths):
    windows = fill_windows(lengths, 20)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(lengths))
    )
    assert all(
        load == sum(lengths[item] for item in items) <= 20 for load, items in windows
    )


def test_fill_windows_adds_window_on_overflow():
    assert len(fill_windows([6, 6, 6], 10)) == 3


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, word_tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, "")] * 200,
        *((40 + n, generate_text(n, 7 * n)) for n in range(30)),
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), window=96, pool_bytes=4_000
    ).collect()
    get_sequence_lengths(pieces, 96)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    encoded_docs = [
        (doc_id, [*word_tokenizer.encode(text or "").ids, 2]) for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )


def test_packing_adds_little_padding_and_splits_few_documents(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(doc_id, 1 + int(rng.expovariate(1 / 25))))
        for doc_id in range(1_500)
    ]
    pieces = pack_documents(make_documents_df(spark, rows), window=256).collect()
    lengths = get_sequence_lengths(pieces, 256)
    assert sum(lengths.values()) >= 0.98 * 256 * len(lengths)
    assert len(pieces) < 1.1 * len(rows)


def test_splits_documents_that_would_waste_half_a_window(spark):
    pieces = pack_documents(
        make_documents_df(spark, [(doc_id, "a " * 33) for doc_id in range(200)]),
        window=64,
    ).collect()
    assert len(get_sequence_lengths(pieces, 64)) <= 1.015 * math.ceil(200 * 34 / 64)


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(1, 120)]
    )
    baseline_df, repartitioned_df = (
        pack_documents(df, window=64, pool_bytes=9_000)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert collect_sorted(baseline_df) == collect_sorted(repartitioned_df)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, word_tokenizer):
    word_ids = word_tokenizer.encode("a").ids
    for extra_words, padding in [(3, []), (4, [9] * 11)]:
        pieces_df = pack_documents(
            make_documents_df(spark, [(7, "a " * (16 + extra_words))]), window=16
        )
        result = assemble_sequences(pieces_df, pad_id=9).orderBy("n_tokens").collect()
        short_ids, full_ids = (unpack_token_ids(row.ids) for row in result)
        assert (short_ids, full_ids) == (
            word_ids * extra_words + [2] + padding,
            word_ids * 16,
        )
        assert [(row.offsets, row.doc_ids) for row in result] == [([0], [7])] * 2
