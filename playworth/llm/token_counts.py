"""Compute the exact token count of every prefix of a text using dynamic programming.

Truncating a text changes its final tokens, so prefix counts cannot be derived from the full text's
token offsets; a longer prefix may even have fewer tokens. However, a BPE token sequence is the
encoding of its bytes if and only if every adjacent pair re-encodes to the same two tokens
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Among the tokens ending at a
given position, exactly one can therefore follow the last token of the preceding prefix, and

    count[end] = count[end - len(that token)] + 1.

The resulting lookup table supports truncation and token budget queries without a tokenizer.
"""

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from playworth.llm.arrays import iter_chunks
from playworth.llm.documents import select_id_and_text
from playworth.llm.tasks import Batches, map_batches
from playworth.llm.tokenising import supports_wordwise_encoding
from playworth.llm.word_memo import WordCache

_CHUNK_BYTES = 4 * 2**20
_PAIR_CACHE_SIZE = 2**18

# Truncating within this many characters of the start of a split can change the pre-tokenisation:
# "'r" is not a contraction, and a trailing space merges with the preceding whitespace.
_UNSTABLE_SUFFIX_CHARS = 2

# BPE model options under which the merges alone do not determine the tokens.
_MODEL_OPTIONS = ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")


def prefix_token_counts(
    docs: DataFrame, tokenizer_file: str, with_text: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and ``prefix_tokens`` lookup table.

    Element ``i`` (zero-based) is the number of tokens the ``tokenizers`` library produces for the
    first ``i`` characters without adding special tokens; a special token appearing in the text
    counts as one. Empty or null text yields ``[0]``. See :mod:`.documents` for other edge cases.
    The file must define a plain byte-level BPE tokenizer.
    """
    definition = Path(tokenizer_file).read_bytes()
    _require_plain_byte_bpe(json.loads(definition), tokenizer_file)
    schema = (
        "doc_id long, n_bytes long, prefix_tokens array<int>"
        + ", text string" * with_text
    )
    return map_batches(
        select_id_and_text(docs),
        partial(_count_prefix_batches, definition, with_text),
        schema,
    )


def truncate_to_budget(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """Return each row's ``doc_id`` and the longest prefix of its ``text`` within a token budget.

    ``n_tokens`` is the prefix's exact token count, and ``truncated`` flags shortened texts.
    """
    if budget < 0:
        raise ValueError("a budget cannot be negative")
    prefix_counts = F.col("prefix_tokens")
    n_chars = F.col("chars")
    return (
        prefix_token_counts(docs, tokenizer_file, with_text=True)
        .withColumn("chars", chars_within_budget(prefix_counts, budget).cast("int"))
        .select(
            "doc_id",
            F.left("text", n_chars).alias("text"),
            tokens_in_prefix(prefix_counts, n_chars).alias("n_tokens"),
            (n_chars < F.size(prefix_counts) - 1).alias("truncated"),
        )
    )


def total_tokens(prefix_counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_counts, -1).cast("long")


def tokens_in_prefix(prefix_counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if shorter."""
    return F.get(
        prefix_counts,
        F.greatest(F.lit(0), F.least(F.lit(n_chars), F.size(prefix_counts) - 1)).cast(
            "int"
        ),
    )


def chars_within_budget(prefix_counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens; null for a negative budget."""
    within_budget = F.transform(
        F.reverse(prefix_counts), lambda n_tokens: n_tokens <= budget
    )
    return F.size(prefix_counts) - F.nullif(
        F.array_position(within_budget, True), F.lit(0)
    )


class PrefixTokenCounter:
    """Computes prefix token counts for one tokenizer definition."""

    def __init__(self, definition: dict) -> None:
        merges = definition["model"]["merges"]
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
        ]
        self._rank = {pair: rank for rank, pair in enumerate(pairs)}
        # Maps each reachable token to its merge rank and its left and right parts.
        self._made = {byte: (-1, "", "") for byte in ByteLevel.alphabet()}
        for rank, (left, right) in enumerate(pairs):
            if (
                left in self._made
                and right in self._made
                and self._stay_apart(left, right, rank)
            ):
                self._made[left + right] = (rank, left, right)
        self._endings = ahocorasick.Automaton()
        for token in self._made:
            self._endings.add_word(token, token)
        self._endings.make_automaton()
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(added_tokens))) or '(?!)'})"
        )
        self._steps_of = WordCache(self._word_steps)

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of every prefix of each text, starting with the empty prefix."""
        deltas, offsets = self._steps_of(texts)
        counts = np.insert(deltas, offsets[:-1], 0)
        offsets += np.arange(len(offsets))
        for text_counts in np.split(counts, offsets[1:-1]):
            np.cumsum(text_counts, out=text_counts)
        return pa.ListArray.from_arrays(offsets, counts)

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        Undoes each token's merges in reverse order. At every step, the parts adjacent to the
        boundary must not form a merge that takes priority over the one just undone.
        """
        while self._rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_tail = self._made[left]
            right_rank, right_head, _ = self._made[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _byte_counts(self, split: str) -> list[int]:
        """Return the token count of each prefix of a split encoded as one character per byte."""
        last_tokens, counts, next_position = [""], [0], 0
        for position, token in self._endings.iter(split):
            if position == next_position:
                start = position + 1 - len(token)
                if start == 0 or self._may_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    counts.append(counts[start] + 1)
                    next_position += 1
        return counts

    def _spans(self, word: str) -> Iterator[tuple[str, str | None]]:
        """Yield the text and byte-level form (None for special tokens) of each split of a word."""
        for index, part in enumerate(self._special.split(word)):
            if index % 2:
                yield part, None
            else:
                for split, (start, end) in self._split(part):
                    yield part[start:end], split

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of every non-empty prefix of a word."""
        counts, prev_text, prev_base_count, base_count = [], "", 0, 0
        for text, split in self._spans(word):
            if split is None:
                split_counts, n_unstable = [1] * len(text), len(text) - 1
            else:
                split_counts = self._byte_counts(split)[1:]
                if len(split) > len(text):
                    split_counts = [
                        split_counts[end - 1]
                        for end in accumulate(len(c.encode()) for c in text)
                    ]
                n_unstable = (
                    min(len(text), _UNSTABLE_SUFFIX_CHARS)
                    if prev_text or text[0] == "'"
                    else 0
                )
            for n_chars in range(1, n_unstable + 1):
                tail_spans = self._spans(prev_text + text[:n_chars])
                tail_counts = (
                    1 if part is None else self._byte_counts(part)[-1]
                    for _, part in tail_spans
                )
                counts.append(prev_base_count + sum(tail_counts))
            counts += (
                [base_count + count for count in split_counts[n_unstable:]]
                if base_count
                else split_counts[n_unstable:]
            )
            prev_text, prev_base_count, base_count = (
                text,
                base_count,
                base_count + split_counts[-1],
            )
        return counts

    def _word_steps(self, words: list[str]) -> pa.ListArray:
        """Return the per-character token count deltas for each word."""
        prefix_counts = pa.array(
            [self._word_counts(word) for word in words], pa.list_(pa.int32())
        )
        counts = prefix_counts.values.to_numpy()
        word_starts = prefix_counts.offsets.to_numpy()[:-1]
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[word_starts] = counts[word_starts]
        return pa.ListArray.from_arrays(prefix_counts.offsets, deltas)


def _require_plain_byte_bpe(definition: dict, name: str) -> None:
    model = definition["model"]
    if not (
        supports_wordwise_encoding(definition)
        and definition["normalizer"] is None
        and definition["pre_tokenizer"]["type"] == "ByteLevel"
        and model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")


@lru_cache(maxsize=1)
def _get_cached_counter(definition: bytes) -> PrefixTokenCounter:
    return PrefixTokenCounter(json.loads(definition))


def _count_prefix_batches(
    definition: bytes, with_text: bool, batches: Batches
) -> Batches:
    counter = _get_cached_counter(definition)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
            "prefix_tokens": counter.tables(chunk["text"]),
        }
        yield pa.record_batch(
            columns | {"text": chunk["text"]} if with_text else columns
        )
