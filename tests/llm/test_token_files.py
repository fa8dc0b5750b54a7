"""Test the rANS entropy coder and token file round trips."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from playworth.llm import rans
from playworth.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets
from playworth.llm.queries import BYTE_TOKENIZER_FILE
from playworth.llm.token_files import read_token_files, write_token_files
from playworth.llm.tokenising import tokenise, tokenizer_path
from playworth.sources import files
from playworth.sources.scratch import get_checkpoint_dir
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)


def rans_encode_docs(docs):
    ids = np.array([token for doc in docs for token in doc], TOKEN_ID_DTYPE)
    freq_table = rans.FrequencyTable.from_counts(np.bincount(ids))
    return freq_table, *rans.encode(
        ids, lengths_to_offsets([len(doc) for doc in docs]), freq_table
    )


def generate_zipf_ids(count):
    return np.minimum(np.random.default_rng(0).zipf(1.3, count), 70_000)


@given(st.lists(st.lists(st.integers(0, 70_000), max_size=12), max_size=6))
def test_each_document_decodes_independently(docs):
    freq_table, words, offsets = rans_encode_docs(docs)
    assert [
        rans.decode(doc_words, freq_table).tolist()
        for doc_words in np.split(words, offsets[1:])[:-1]
    ] == docs


@pytest.mark.parametrize(
    "doc", [[5] * 9_000, generate_zipf_ids(4_096), generate_zipf_ids(3 * 4_096 + 1)]
)
def test_multi_block_documents_round_trip(doc):
    freq_table, words, _ = rans_encode_docs([doc])
    assert rans.decode(words, freq_table).tolist() == list(doc)


def test_encoded_size_is_close_to_entropy():
    ids = generate_zipf_ids(300_000)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bits = -(counts * np.log2(counts / len(ids))).sum()
    assert entropy_bits < 32 * len(rans_encode_docs([ids])[1]) < 1.02 * entropy_bits


def test_decode_detects_corruption_in_any_word():
    freq_table, words, _ = rans_encode_docs(
        [generate_zipf_ids(200), generate_zipf_ids(50)]
    )
    for index in range(len(words)):
        corrupted = words.copy()
        corrupted[index] ^= 4
        with pytest.raises(rans.CorruptTokensError):
            rans.decode(corrupted, freq_table)


def test_encode_rejects_id_missing_from_frequency_table():
    freq_table, _, _ = rans_encode_docs([[1, 3]])
    with pytest.raises(ValueError, match="missing"):
        rans.encode(np.array([2], TOKEN_ID_DTYPE), np.array([0, 1]), freq_table)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, spread_out, tmp_path, byte_tokenizer
):
    rows = [
        *EDGE_CASE_ROWS,
        *((900 - 7 * n, generate_text(n, 20 * n)) for n in range(1, 40)),
    ]
    tokens_df = tokenise(
        make_documents_df(spark, rows).repartition(3),
        tokenizer_path(BYTE_TOKENIZER_FILE),
        2,
    )
    write_token_files(
        tokens_df, str(tmp_path / "a b"), max_shard_tokens=3_000, segment_tokens=1_000
    )
    stored_rows = (
        read_token_files(spark, str(tmp_path / "a b")).orderBy("start").collect()
    )

    assert Counter(
        (row.doc_id, tuple(unpack_token_ids(row.ids))) for row in stored_rows
    ) == Counter(
        (doc_id, (*byte_tokenizer.encode(text or "").ids, 2)) for doc_id, text in rows
    )
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *doc_ids]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    assert len(list(tmp_path.glob("a b/*.rans"))) > 8
    assert not any(
        "token-ids" in name
        for name in files.list_child_names(spark, get_checkpoint_dir(spark))
    )


def test_read_ignores_orphaned_files_and_rejects_corrupt_shards(spark, tmp_path):
    rows = [
        (1, None, "x"),
        (2, generate_zipf_ids(500).astype(TOKEN_ID_DTYPE).tobytes(), "x"),
    ]
    tokens_df = spark.createDataFrame(rows, "doc_id long, ids binary, n_tokens string")
    write_token_files(tokens_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(tokens_df, str(tmp_path))

    (shard,) = tmp_path.glob("*.rans")
    # Simulate an orphaned file from a failed attempt, then a corrupt shard.
    (tmp_path / "shard-000000-0.rans").write_bytes(b"half a file")
    stored_df = read_token_files(spark, str(tmp_path))
    assert collect_sorted(stored_df, "doc_id", "n_tokens") == [(1, 0), (2, 500)]
    shard.write_bytes(shard.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PythonException, match=f"{shard.name} at 0"):
        read_token_files(spark, str(tmp_path)).collect()
