"""Pack documents into fixed-length training sequences with minimal padding.

Documents are hash-partitioned into pools of bounded size, which also mixes sources for training.
This is the only shuffle: each task tokenises its pools and bin-packs the pieces into windows
using :mod:`.differencing`. The result is independent of input partitioning and row order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    chunk_slices,
    split_batches_by_key,
    lengths_to_offsets,
    spread,
)
from playworth.llm.differencing import PackedWindow, fill_windows
from playworth.llm.documents import select_id_and_text
from playworth.llm.tasks import Batches, map_batches, get_shuffle_partitions
from playworth.llm.tokenising import worker_encoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, padded_length long, ids binary"
)

# Added to each row's text size when sizing pools, so that empty texts also count towards the limit.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``window`` is the maximum number of tokens per sequence, and ``end_id`` is appended to every
    document. A document is split only into full windows and one remainder, unless a pool would
    then exceed its minimum window count by more than the fraction ``max_padding``; in that case
    the maximum remainder piece length is halved until the pool is within that limit. Each pool
    holds about ``pool_bytes`` of text.
    """

    end_id: int
    window: int = 4096
    max_padding: float = 0.015
    pool_bytes: int = 5 * 2**20

    def __post_init__(self) -> None:
        if min(self.window, self.pool_bytes) < 1 or self.max_padding < 0:
            raise ValueError(
                "window and pool_bytes must be positive, and max_padding not negative"
            )


def pack(docs: DataFrame, tokenizer_file: str, packing: PackingConfig) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    ``start`` and ``length`` locate the piece within the document's ``doc_tokens`` tokens, each of
    which belongs to exactly one piece. The pieces of a sequence are contiguous from ``offset`` 0.
    Sequence ids are unique but not consecutive. ``padded_length`` is the window size, unless the
    unpadded sequence length is a power of two, in which case it is that length.

    An empty or null text produces one piece containing the end id, and duplicate rows are each
    packed. See :mod:`.documents` for other edge cases.
    """
    text_df = select_id_and_text(docs)
    (total_bytes,) = text_df.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()
    pools = math.ceil((total_bytes or 1) / packing.pool_bytes)
    pooled_df = (
        text_df.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(pools)).cast("int")
        )
        .repartitionById(min(pools, get_shuffle_partitions(docs.sparkSession)), "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
    )
    transform = partial(_pack_pools, Path(tokenizer_file).read_bytes(), packing, pools)
    return map_batches(pooled_df, transform, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into one row per training sequence.

    ``ids`` is padded with ``pad_id`` after the first ``n_tokens``. ``offsets`` and ``doc_ids`` list
    the pieces, for attention masks and provenance.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequence_tokens = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_bytes = (F.col("padded_length") * TOKEN_ID_DTYPE.itemsize).cast("int")
    return (
        pieces.groupBy("sequence_id", "padded_length")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                sequence_tokens,
                padded_bytes,
                F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _pack_pools(
    definition: bytes, packing: PackingConfig, pools: int, batches: Batches
) -> Batches:
    encoder = worker_encoder(definition)
    for pool_id, keyed_batches in groupby(
        split_batches_by_key(batches, "pool"), itemgetter(0)
    ):
        window_offset = 0
        for batch in _split_pool_batches(
            map(itemgetter(1), keyed_batches), 2 * packing.pool_bytes
        ):
            ids, doc_offsets = encoder.encode(batch["text"], packing.end_id)
            doc_tokens = np.diff(doc_offsets)
            doc_idx, starts, lengths, window_idx = _assign_pieces_to_windows(
                doc_tokens, packing
            )
            piece_offsets = lengths_to_offsets(lengths)
            seq_lengths = np.bincount(window_idx, lengths).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": (window_offset + window_idx) * pools + pool_id,
                    "offset": piece_offsets[:-1]
                    - lengths_to_offsets(seq_lengths)[window_idx],
                    "padded_length": np.where(
                        seq_lengths & (seq_lengths - 1), packing.window, seq_lengths
                    )[window_idx],
                    "ids": to_binary_array(
                        ids[spread(doc_offsets[doc_idx] + starts, lengths)],
                        piece_offsets,
                    ),
                }
            )
            window_offset += len(seq_lengths)


def _split_pool_batches(
    pool_batches: Batches, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one batch, or as several if duplicate rows push it over ``max_bytes``."""
    pending = []
    for batch in pool_batches:
        combined = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = chunk_slices(
            combined["text"], max_bytes, _ROW_OVERHEAD_BYTES
        )
        yield from (combined[row_slice] for row_slice in full_slices)
        pending = [combined[last_slice]]
    yield from pending


def _assign_pieces_to_windows(
    doc_tokens: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, ...]:
    """Return each piece's document index, start, length and window index, ordered by window."""
    min_windows = math.ceil(doc_tokens.sum() / packing.window)
    max_piece_len = packing.window
    while True:
        doc_idx, starts, lengths = _split_documents(
            doc_tokens, packing.window, max_piece_len
        )
        windows = _build_windows(lengths, packing.window)
        if (
            len(windows) <= min_windows * (1 + packing.max_padding)
            or max_piece_len == 1
        ):
            break
        max_piece_len //= 2
    order = np.concatenate([pieces for _, pieces in windows])
    window_idx = np.repeat(
        np.arange(len(windows)), [len(pieces) for _, pieces in windows]
    )
    return doc_idx[order], starts[order], lengths[order], window_idx


def _split_documents(
    doc_tokens: np.ndarray, window_size: int, max_piece_len: int
) -> np.ndarray:
    """Split documents into full windows, and each remainder into pieces of up to ``max_piece_len``."""
    pieces = []
    for doc_idx, n_tokens in enumerate(doc_tokens.tolist()):
        tail_start = n_tokens - n_tokens % window_size
        pieces += [
            (doc_idx, start, window_size) for start in range(0, tail_start, window_size)
        ]
        pieces += [
            (doc_idx, pos, min(max_piece_len, n_tokens - pos))
            for pos in range(tail_start, n_tokens, max_piece_len)
        ]
    return np.array(pieces, np.int64).T


def _build_windows(lengths: np.ndarray, window_size: int) -> list[PackedWindow]:
    """Assign each full-length piece its own window, then bin-pack the remaining pieces."""
    partial_pieces = np.flatnonzero(lengths < window_size)
    packed_windows = fill_windows(lengths[partial_pieces].tolist(), window_size)
    full_windows = [
        (window_size, [piece])
        for piece in np.flatnonzero(lengths == window_size).tolist()
    ]
    return full_windows + [
        (n_tokens, sorted(partial_pieces[items].tolist()))
        for n_tokens, items in packed_windows
    ]
