"""Test token encoding, decoding and counting against reference tokenizers run on unsplit texts."""

import base64
import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playworth.llm import byte_bpe
from playworth.llm.queries import (
    BYTE_RANKS_FILE,
    BYTE_TOKENIZER_FILE,
    WORD_TOKENIZER_FILE,
)
from playworth.llm.token_counts import (
    PrefixTokenCounter,
    chars_within_budget,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
)
from playworth.llm.tokenising import (
    TextEncoder,
    tokenise,
    tokenizer_path,
    supports_wordwise_encoding,
)
from playworth.llm.word_memo import WordCache
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u205f\u3000\ufeff",
    *"'sStrevmld1.,!-<|>=éà\u0301Σİ語🙂",
    *[
        "  ",
        "\n\n",
        "'re",
        "'ll",
        " the",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


def generate_edge_case_texts(count):
    """Generate random texts from fragments that affect pre-tokenization boundaries."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]


def load_tokenizer_definition(name):
    return json.loads(Path(tokenizer_path(name)).read_bytes())


def encode_to_lists(definition, texts):
    ids, offsets = TextEncoder(json.dumps(definition).encode()).encode(pa.array(texts))
    return pa.LargeListArray.from_arrays(offsets, ids).tolist()


@pytest.fixture(scope="module")
def plain_tiktoken():
    lines = Path(tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def codec():
    return byte_bpe.BpeCodec(Path(tokenizer_path(BYTE_RANKS_FILE)).read_bytes())


@pytest.mark.parametrize("name", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
def test_wordwise_encoding_matches_reference_tokenizer(name):
    texts = generate_edge_case_texts(20_000)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert supports_wordwise_encoding(load_tokenizer_definition(name))
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_to_lists(load_tokenizer_definition(name), texts) == expected


def test_falls_back_to_full_text_when_wordwise_encoding_is_unsupported():
    definition = load_tokenizer_definition(BYTE_TOKENIZER_FILE)
    texts = generate_edge_case_texts(300)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not supports_wordwise_encoding(definition)
    reference_tokenizer = Tokenizer.from_str(json.dumps(definition))
    assert encode_to_lists(definition, texts) == [
        reference_tokenizer.encode(text).ids for text in texts
    ]


def test_word_cache_stays_bounded_and_retains_frequent_words():
    cache_misses = Counter()

    def encode_code_points(words):
        cache_misses.update(words)
        return pa.array([list(map(ord, word)) for word in words], pa.list_(pa.int32()))

    cache = WordCache(encode_code_points, max_bytes=2_000)
    for seed in range(20):
        text = generate_text(seed, 200) + " often" * 50 + " " + "y" * 3_000
        assert cache(pa.array([text]))[0].tolist() == list(map(ord, text))
        assert cache.nbytes <= 2_000
    assert cache_misses[" often"] == 1


def test_tokenise_handles_edge_case_rows(spark, word_tokenizer):
    result_df = tokenise(
        make_documents_df(spark, EDGE_CASE_ROWS),
        tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
    )
    expected = Counter(
        (doc_id, (*word_tokenizer.encode(text or "").ids, 2))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter(
            (doc_id, tuple(unpack_token_ids(ids)))
            for doc_id, ids in result_df.collect()
        )
        == expected
    )


@pytest.mark.parametrize("segment_chars", [1, 3, 8])
def test_segment_size_does_not_change_token_ids(codec, plain_tiktoken, segment_chars):
    for text in generate_edge_case_texts(4_000):
        assert unpack_token_ids(
            codec.encode(text, segment_chars)
        ) == plain_tiktoken.encode_ordinary(text)


def test_segments_exceed_size_limit_only_without_safe_boundary():
    text = generate_text(1, 500) + " " + "z" * 300 + ", " + generate_text(2, 500)
    segments = list(byte_bpe.split_at_safe_boundaries(text, 100))
    assert "".join(segments) == text
    assert [segment for segment in segments if len(segment) > 100] == [" " + "z" * 300]


@pytest.mark.parametrize("unit", ["a", " ", "語"])
def test_regex_match_over_a_million_characters_round_trips(codec, unit):
    text = unit * 1_100_000 + "x"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_bpe_round_trips_edge_case_rows(spark, plain_tiktoken):
    ranks_path = tokenizer_path(BYTE_RANKS_FILE)
    rows = [*EDGE_CASE_ROWS, (30, generate_text(3, 40_000))]
    result = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, rows), ranks_path), ranks_path
    ).collect()
    assert Counter(
        (doc_id, tuple(unpack_token_ids(ids)), bytes(decoded))
        for doc_id, ids, decoded in result
    ) == Counter(
        (
            doc_id,
            tuple(plain_tiktoken.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(spark, codec):
    first_id = codec.encode("🙂")[:4]
    rows = [(1, first_id), (2, None), (3, b"\xff\xff\xff\x00"), (4, b"\x01")]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids binary")
    decoded = dict(
        byte_bpe.decode(encoded_df, tokenizer_path(BYTE_RANKS_FILE))
        .drop("ids")
        .collect()
    )
    assert 0 < len(decoded[1]) < 4 and "🙂".encode().startswith(decoded[1])
    assert [decoded[2], decoded[3], decoded[4]] == [b"", None, None]


def test_prefix_counts_match_encoding_each_prefix(byte_tokenizer):
    texts = [
        *generate_edge_case_texts(3_000),
        generate_text(4, 80),
        "=" * 200,
        "ab" * 70,
        "0" * 90,
        " " * 40 + "x",
    ]
    counts_per_text = (
        PrefixTokenCounter(load_tokenizer_definition(BYTE_TOKENIZER_FILE))
        .tables(pa.array(texts))
        .tolist()
    )
    for text, prefix_counts in zip(texts, counts_per_text, strict=True):
        encodings = byte_tokenizer.encode_batch(
            [text[:n_chars] for n_chars in range(len(text) + 1)]
        )
        assert prefix_counts == [len(encoding) for encoding in encodings], repr(text)


def test_counts_bytes_and_tokens_of_edge_case_rows(spark, byte_tokenizer):
    prefix_counts_df = prefix_token_counts(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    result_df = prefix_counts_df.select(
        "doc_id", "n_bytes", total_tokens(F.col("prefix_tokens"))
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (doc_id, len((text or "").encode()), len(byte_tokenizer.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_budget_and_prefix_lookups_match_reference_counts(spark, byte_tokenizer):
    text = "Internationalization, understandably 🙂"
    counts = [
        len(byte_tokenizer.encode(text[:n_chars])) for n_chars in range(len(text) + 1)
    ]
    assert counts != sorted(counts)
    prefix_tokens_col = F.col("prefix_tokens")
    budgets = range(-1, 9)
    prefix_counts_df = prefix_token_counts(
        make_documents_df(spark, [(1, text)]), tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    max_prefix_lengths, token_counts = prefix_counts_df.select(
        F.array(
            *[chars_within_budget(prefix_tokens_col, budget) for budget in budgets]
        ),
        F.array(
            *[
                tokens_in_prefix(prefix_tokens_col, n_chars)
                for n_chars in (-3, 0, 7, 999)
            ]
        ),
    ).first()
    assert max_prefix_lengths == [
        max(
            (n_chars for n_chars, count in enumerate(counts) if count <= budget),
            default=None,
        )
        for budget in budgets
    ]
    assert token_counts == [0, 0, counts[7], counts[-1]]


def test_truncation_keeps_longest_prefix_within_budget(spark, byte_tokenizer):
    text = "é🙂 " + generate_text(5, 30)
    prefixes_within_budget = [
        text[:n] for n in range(len(text)) if len(byte_tokenizer.encode(text[:n])) <= 20
    ]
    docs_df = make_documents_df(spark, [(1, text), (2, "Short."), (3, None)])
    truncated_rows = sorted(
        truncate_to_budget(docs_df, tokenizer_path(BYTE_TOKENIZER_FILE), 20).collect()
    )
    assert truncated_rows == [
        (1, prefixes_within_budget[-1], 20, True),
        (2, "Short.", 2, False),
        (3, "", 0, False),
    ]


def test_prefix_token_counts_requires_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_token_counts(
            make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER_FILE)
        )
