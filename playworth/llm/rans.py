"""A static range asymmetric numeral system (rANS) codec for token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014).
Each document is split into *blocks* that share only a frequency table. A block interleaves its ids
across a few coder *lanes*, which write to one stream. It is stored as little-endian 32-bit words:

    number of ids | number of stream words | CRC-32 of the ids | each lane's 64-bit state | stream

Decoding starts from the stored states, so each block can be decoded independently. Encoding and
decoding are both vectorised across all lanes of thousands of blocks.
"""

import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np

from playworth.llm.arrays import TOKEN_ID_DTYPE, lengths_to_offsets, spread

BLOCK_IDS = 4096
NUM_LANES = 4
PRECISION_BITS = 20

WORD_DTYPE = np.dtype("<u4")
_STATE_DTYPE = np.dtype("<u8")
_STATE_LOWER_BOUND = 2**32
_NUM_HEADER_FIELDS = 3
_HEADER_WORDS = _NUM_HEADER_FIELDS + 2 * NUM_LANES


class CorruptTokensError(ValueError):
    """Raised when stored token ids fail checksum or framing validation."""


class FrequencyTable:
    """Token id frequencies, normalised to sum to ``2**PRECISION_BITS``."""

    def __init__(self, frequencies: np.ndarray | list[int]) -> None:
        self.frequencies = np.asarray(frequencies, _STATE_DTYPE)
        if self.frequencies.sum() != 2**PRECISION_BITS:
            raise CorruptTokensError("the frequencies do not fill the coding range")
        self.starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Normalise raw counts into a table, giving every observed id at least one slot."""
        counts = counts if counts.any() else np.ones(1)
        free_slots = 2**PRECISION_BITS - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(
                f"more than {2**PRECISION_BITS} different ids cannot be coded"
            )
        frequencies = (counts / counts.sum() * free_slots).astype(np.int64) + (
            counts > 0
        )
        frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def checksum(self) -> int:
        """CRC-32 of the frequencies, which identifies the table in files encoded with it."""
        return zlib.crc32(self.frequencies)

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from each slot in the coding range to its token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode(
    ids: np.ndarray, doc_offsets: np.ndarray, table: FrequencyTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode documents into blocks, returning the encoded words and each document's word offset."""
    if len(ids) and (
        ids.max() >= len(table.frequencies) or not table.frequencies[ids].all()
    ):
        raise ValueError("an id is missing from the frequency table")
    blocks_per_doc = -(-np.diff(doc_offsets) // BLOCK_IDS)
    block_idx_in_doc = spread(np.zeros_like(blocks_per_doc), blocks_per_doc)
    block_starts = (
        np.repeat(doc_offsets[:-1], blocks_per_doc) + block_idx_in_doc * BLOCK_IDS
    )
    layout = _BlockLayout(np.diff(block_starts, append=len(ids)))

    symbols = np.full(layout.shape, table.frequencies.argmax(), TOKEN_ID_DTYPE)
    symbols[layout.occupied()] = ids
    stream = np.empty(layout.shape, WORD_DTYPE)
    emitted = np.empty(layout.shape, bool)
    states = np.full((len(block_starts), NUM_LANES), _STATE_LOWER_BOUND, _STATE_DTYPE)
    for rows in layout.steps(backwards=True):
        symbol, state = symbols[rows], states[: len(rows)]
        frequency = table.frequencies.take(symbol)
        needs_renorm = state >> (64 - PRECISION_BITS) >= frequency
        stream[rows], emitted[rows] = state, needs_renorm
        quotient, remainder = np.divmod(
            np.where(needs_renorm, state >> 32, state), frequency
        )
        state[:] = (quotient << PRECISION_BITS) + remainder + table.starts.take(symbol)

    # Row-major order (by row, then by lane) matches the order in which the decoder reads words.
    emitted_positions = np.flatnonzero(emitted)
    stream_sizes = np.diff(
        np.searchsorted(emitted_positions, layout.row_offsets * NUM_LANES)
    )
    headers = np.empty((len(block_starts), _HEADER_WORDS), WORD_DTYPE)
    headers[:, :_NUM_HEADER_FIELDS] = np.c_[
        layout.sizes, stream_sizes, _compute_checksums(ids, layout.sizes)
    ]
    headers[layout.longest_first, _NUM_HEADER_FIELDS:] = states.view(WORD_DTYPE)
    header_positions = np.repeat(lengths_to_offsets(stream_sizes)[:-1], _HEADER_WORDS)
    words = np.insert(stream.take(emitted_positions), header_positions, headers.ravel())
    return (
        words,
        lengths_to_offsets(stream_sizes + _HEADER_WORDS)[
            lengths_to_offsets(blocks_per_doc)
        ],
    )


def decode(words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """Decode consecutive complete blocks into ids. Raises :class:`CorruptTokensError` on corruption."""
    block_starts = _find_block_offsets(words)
    headers = words[block_starts[:, None] + np.arange(_HEADER_WORDS)]
    layout = _BlockLayout(headers[:, 0].astype(np.int64))
    states = np.ascontiguousarray(
        headers[layout.longest_first, _NUM_HEADER_FIELDS:]
    ).view(_STATE_DTYPE)
    last_read_pos = block_starts[layout.longest_first] + _HEADER_WORDS - 1

    symbols = np.empty(layout.shape, TOKEN_ID_DTYPE)
    for rows in layout.steps():
        num_active = len(rows)
        slot = states[:num_active] & (2**PRECISION_BITS - 1)
        symbols[rows] = symbol = table.owners.take(slot.view(np.int64))
        state = table.frequencies.take(symbol) * (states[:num_active] >> PRECISION_BITS)
        state += slot - table.starts.take(symbol)
        needs_renorm = state < _STATE_LOWER_BOUND
        read_pos = last_read_pos[:num_active, None] + needs_renorm.cumsum(axis=1)
        states[:num_active] = np.where(
            needs_renorm, state << 32 | words.take(read_pos, mode="clip"), state
        )
        last_read_pos[:num_active] = read_pos[:, -1]

    ids = symbols[layout.occupied()]
    if (states != _STATE_LOWER_BOUND).any() or _compute_checksums(
        ids, layout.sizes
    ) != headers[:, 2].tolist():
        raise CorruptTokensError("a block of ids fails its checksum")
    return ids


class _BlockLayout:
    """A 2D layout of stacked blocks, with one column per lane and each block's last row padded."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.sizes = sizes
        self._rows = -(-sizes // NUM_LANES)
        self.row_offsets = lengths_to_offsets(self._rows)
        self.shape = (self.row_offsets[-1], NUM_LANES)
        self.longest_first = np.argsort(-self._rows, kind="stable")

    def occupied(self) -> np.ndarray:
        """Return a mask of the cells that hold an id rather than padding."""
        mask = np.ones(self.shape, bool)
        mask[self.row_offsets[1:] - 1] = (
            np.arange(NUM_LANES) <= (self.sizes[:, None] - 1) % NUM_LANES
        )
        return mask

    def steps(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """For each step n, yield the index of row n of every block that has one, longest first."""
        steps = np.arange(self._rows.max(initial=0))[:: -1 if backwards else 1]
        active_counts = np.searchsorted(-self._rows[self.longest_first], -steps)
        first_rows = self.row_offsets[self.longest_first]
        for step, num_active in zip(
            steps.tolist(), active_counts.tolist(), strict=True
        ):
            yield first_rows[:num_active] + step


def _find_block_offsets(words: np.ndarray) -> np.ndarray:
    offsets, position = [], 0
    while position + _HEADER_WORDS <= len(words) and 0 < words[position] <= BLOCK_IDS:
        offsets.append(position)
        position += _HEADER_WORDS + int(words[position + 1])
    if position != len(words):
        raise CorruptTokensError("a block header does not match the data")
    return np.array(offsets, np.int64)


def _compute_checksums(ids: np.ndarray, sizes: np.ndarray) -> list[int]:
    return [
        zlib.crc32(block) for block in np.split(ids, lengths_to_offsets(sizes)[1:])[:-1]
    ]
