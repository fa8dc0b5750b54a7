"""Tokenise text with the ``tokenizers`` library, caching each distinct word's ids per worker."""

import json
import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from playworth.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    iter_chunks,
    to_values_and_offsets,
    lengths_to_offsets,
)
from playworth.llm.documents import select_id_and_text
from playworth.llm.tasks import Batches, map_batches
from playworth.llm.word_memo import LOOKUP_BYTES, WordCache, find_word_offsets

# Tokenizer pipeline steps known to process each word independently.
_WORDWISE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_POST_SPLIT_STEPS = ({"type": "ByteLevel", "add_prefix_space": False},)
_PLAIN_ADDED_TOKEN = {
    "single_word": False,
    "lstrip": False,
    "rstrip": False,
    "normalized": False,
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def tokenise(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, packed as little-endian 32-bit integers.

    The only special token added is ``end_id``, if given; empty or null text then yields just that
    token. Special tokens appearing in the text are encoded as such, matching the library.
    The tokenizer file is read on the driver, so executors do not need a copy.
    """
    encode = partial(_tokenise_batches, Path(tokenizer_file).read_bytes(), end_id)
    return map_batches(select_id_and_text(docs), encode, "doc_id long, ids binary")


def _tokenise_batches(
    definition: bytes, end_id: int | None, batches: Batches
) -> Batches:
    encoder = worker_encoder(definition)
    for chunk in iter_chunks(batches, "text", LOOKUP_BYTES):
        ids = to_binary_array(*encoder.encode(chunk["text"], end_id))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    normalisers = _get_stage_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")
    added_tokens = definition["added_tokens"]
    added_strings = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        bool(pre_tokenizers)
        and _matches_known_step(pre_tokenizers[0], _WORD_PRE_TOKENIZERS)
        and all(
            _matches_known_step(step, _POST_SPLIT_STEPS) for step in pre_tokenizers[1:]
        )
        and all(
            _matches_known_step(step, _WORDWISE_NORMALISERS) for step in normalisers
        )
        and all(
            _matches_known_step(token, (_PLAIN_ADDED_TOKEN,)) for token in added_tokens
        )
        and len(find_word_offsets(*to_values_and_offsets(added_strings)))
        == len(added_tokens) + 1
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _matches_known_step(step: dict, known_steps: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in expected.items())
        for expected in known_steps
    )


class TextEncoder:
    """Encodes text columns word by word when safe, falling back to full-text encoding."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        is_wordwise = supports_wordwise_encoding(json.loads(definition))
        self._ids_of = (
            WordCache(self._encode_words) if is_wordwise else self._encode_whole
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending any ``end_id`` to each text."""
        ids, offsets = self._ids_of(texts)
        ids = ids.astype(TOKEN_ID_DTYPE)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), pa.array(encoding.ids, pa.int32())
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids = pa.array(
            (encode(text).ids for text in texts.tolist()), pa.list_(pa.int32())
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)


@lru_cache(maxsize=1)
def worker_encoder(definition: bytes) -> TextEncoder:
    """Return this Python worker's cached encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)
