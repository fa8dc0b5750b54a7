"""Byte-level BPE encoding and decoding with ``tiktoken``, using a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.llm.arrays import TOKEN_ID_DTYPE, iter_chunks
from playworth.llm.documents import document_id, select_id_and_text
from playworth.llm.tasks import Batches, map_batches

# Pre-tokenisation pattern for GPT-2 style vocabularies. BPE merges apply to each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SEGMENT_CHARS = 2**15

# The split pattern never matches or looks ahead across a transition from non-whitespace to
# whitespace, or from a letter or digit to punctuation. This finds the last such boundary.
_LAST_BOUNDARY_RE = re.compile(
    r".*(?:\S(?=[ \t\r\n])|[A-Za-z0-9](?=[!-/:-@]))", re.DOTALL
)
_BOUNDARY_RE = re.compile(_LAST_BOUNDARY_RE.pattern.removeprefix(".*"))
_SPLIT_RE = regex.compile(SPLIT_PATTERN)
_DECODE_CHUNK_SIZE = 2**16


def encode(
    docs: DataFrame, rank_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Tokenise each row into ``doc_id`` and ``ids``, packed as little-endian 32-bit integers.

    No special tokens are used, and empty or null text produces no ids. Long texts are encoded in
    segments of at most ``segment_chars``, split at boundaries that cannot change the ids, to bound
    the memory and stack usage of tiktoken's regex engine. See :mod:`.documents` for other edge cases.
    """
    transform = partial(_encode_batches, Path(rank_file).read_bytes(), segment_chars)
    return map_batches(select_id_and_text(docs), transform, "doc_id long, ids binary")


def decode(encoded_df: DataFrame, rank_file: str) -> DataFrame:
    """Decode token ids to raw bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    The bytes are not decoded as UTF-8, since a slice of ids may start or end mid-character. Null
    ids are treated as empty. ``decoded`` is null if ``ids`` is malformed or has an unknown token.
    """
    ids_df = encoded_df.select(
        document_id(), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    transform = partial(_decode_batches, Path(rank_file).read_bytes())
    return map_batches(ids_df, transform, "doc_id long, ids binary, decoded binary")


def split_at_safe_boundaries(text: str, max_chars: int) -> Iterator[str]:
    """Split text at safe boundaries; a segment exceeds ``max_chars`` only if it contains none."""
    start = 0
    while len(text) - start > max_chars:
        limit = start + max_chars
        boundary = _LAST_BOUNDARY_RE.match(
            text, start, limit + 1
        ) or _BOUNDARY_RE.search(text, limit)
        if not boundary:
            break
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class BpeCodec:
    """BPE encoder and decoder for a rank file with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes) -> None:
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._with_pattern = partial(
            tiktoken.Encoding, mergeable_ranks=ranks, special_tokens={}
        )
        self._splitting = self._with_pattern("splitting", pat_str=SPLIT_PATTERN)
        self._unsplit = None

    def encode(self, text: str, segment_chars: int = SEGMENT_CHARS) -> bytes:
        """Encode the full text as packed token ids."""
        packed_segments = []
        for segment in split_at_safe_boundaries(text, segment_chars):
            within_limit = len(segment) <= segment_chars
            ids = (
                self._splitting.encode_ordinary(segment)
                if within_limit
                else self._by_match(segment)
            )
            packed_segments.append(np.fromiter(ids, TOKEN_ID_DTYPE).tobytes())
        return b"".join(packed_segments)

    def decode(self, packed_ids: bytes) -> bytes | None:
        """Decode packed token ids to bytes; return None if truncated or an id is unknown."""
        if len(packed_ids) % TOKEN_ID_DTYPE.itemsize:
            return None
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        chunks = (
            ids[i : i + _DECODE_CHUNK_SIZE].tolist()
            for i in range(0, len(ids), _DECODE_CHUNK_SIZE)
        )
        try:
            return b"".join(map(self._splitting.decode_bytes, chunks))
        except KeyError:
            return None

    def _by_match(self, segment: str) -> Iterator[int]:
        """Pre-tokenise outside tiktoken, whose regex engine overflows its stack on long matches."""
        self._unsplit = self._unsplit or self._with_pattern(
            "unsplit", pat_str=r"(?s).+"
        )
        for match in _SPLIT_RE.finditer(segment):
            yield from self._unsplit.encode_ordinary(match.group())


@lru_cache(maxsize=1)
def _get_cached_codec(rank_file: bytes) -> BpeCodec:
    return BpeCodec(rank_file)


def _encode_batches(rank_file: bytes, segment_chars: int, batches: Batches) -> Batches:
    codec = _get_cached_codec(rank_file)
    for chunk in iter_chunks(batches, "text"):
        ids = [codec.encode(text, segment_chars) for text in chunk["text"].tolist()]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "ids": pa.array(ids, pa.binary())}
        )


def _decode_batches(rank_file: bytes, batches: Batches) -> Batches:
    codec = _get_cached_codec(rank_file)
    for chunk in iter_chunks(batches, "ids"):
        decoded = [codec.decode(packed_ids) for packed_ids in chunk["ids"].tolist()]
        yield chunk.append_column("decoded", pa.array(decoded, pa.binary()))
