"""Text feature extraction for the classifiers: hashed word counts and structural statistics."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playworth.llm.arrays import to_values_and_offsets, lengths_to_offsets, spread

# Byte classes whose proportions are used as features. Any other ASCII byte counts as a symbol.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
)

NUM_STRUCTURE_FEATURES = len(_BYTE_CLASSES) + 8

_IS_WORD_BYTE = np.array([code >= 128 or chr(code).isalnum() for code in range(256)])
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
# 2**64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CsrMatrix:
    """A compressed sparse row matrix. ``offsets`` delimits each row in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def dense(cls, columns: np.ndarray, values: np.ndarray | float) -> Self:
        """Build a matrix with a fixed number of entries per row, broadcasting the arguments."""
        columns, values = np.broadcast_arrays(columns, values)
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return cls(
            offsets, columns.ravel().astype(np.int32), values.ravel().astype(np.float32)
        )

    @classmethod
    def from_arrow(cls, table: pa.Table, order: np.ndarray) -> Self:
        """Build a matrix from the ``columns`` and ``values`` list columns, copying them only once."""
        offsets = lengths_to_offsets(
            pc.list_value_length(table["columns"]).to_numpy()[order]
        )
        matrix = cls(
            offsets, np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32)
        )
        for dst, src in (
            (matrix.columns, table["columns"]),
            (matrix.values, table["values"]),
        ):
            for dst_row, src_row in enumerate(order.tolist()):
                dst[offsets[dst_row] : offsets[dst_row + 1]] = src[src_row].values
        return matrix

    def to_arrow(self) -> dict[str, pa.Array]:
        """Convert the matrix to the Arrow list columns ``columns`` and ``values``."""
        arrays = {"columns": self.columns, "values": self.values}
        return {
            name: pa.ListArray.from_arrays(self.offsets, array)
            for name, array in arrays.items()
        }

    def take(self, row_indices: np.ndarray) -> Self:
        """Select rows by index."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_idx = spread(self.offsets[row_indices], lengths)
        return type(self)(
            lengths_to_offsets(lengths), self.columns[entry_idx], self.values[entry_idx]
        )

    def among(self, columns: np.ndarray) -> Self:
        """Filter every row to its entries in the given columns."""
        column_mask = np.zeros(
            max(self.columns.max(initial=0), columns.max(initial=0)) + 1, bool
        )
        column_mask[columns] = True
        entry_idx = np.flatnonzero(column_mask[self.columns])
        offsets = np.searchsorted(entry_idx, self.offsets)
        return type(self)(offsets, self.columns[entry_idx], self.values[entry_idx])

    def beside(self, other: Self) -> Self:
        """Concatenate each row with the corresponding row of ``other``."""
        insert_positions = other.per_entry(self.offsets[1:])
        return type(self)(
            self.offsets + other.offsets,
            np.insert(self.columns, insert_positions, other.columns),
            np.insert(self.values, insert_positions, other.values),
        )

    def per_entry(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        sums = np.zeros((len(self), *entry_values.shape[1:]), entry_values.dtype)
        non_empty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[non_empty_rows] = np.add.reduceat(
            entry_values, self.offsets[non_empty_rows]
        )
        return sums


class TokenisedWords:
    """A text column tokenised into lowercase alphanumeric words."""

    def __init__(self, texts: pa.Array) -> None:
        # Padding separates the texts and makes an eight-byte read safe from the start of any word.
        content, text_offsets = to_values_and_offsets(
            pc.binary_join_element_wise(
                pc.utf8_lower(texts).cast(pa.string()), " " * 8, ""
            )
        )
        boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE[content], prepend=False))
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._eight_bytes = np.ndarray(
            max(len(content) - 7, 0), "<u8", content, strides=1
        )
        self.per_text = np.diff(np.searchsorted(self._starts, text_offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def counts(self, bits: int, prefix_lengths: Sequence[int] = ()) -> CsrMatrix:
        """Count the occurrences of each of ``2**bits`` hashed features in each text.

        A word is hashed on its length and its first and last eight bytes. For each of
        ``prefix_lengths``, a longer word is also counted under its prefix of that many bytes.
        """
        suffixes = (
            self._eight_bytes[self._starts + np.maximum(self.lengths - 8, 0)]
            & self._visible
        )
        buckets = [
            _mix_hash(_mix_hash(self._first + self.lengths.view(np.uint64)) + suffixes)
            >> (64 - bits)
        ]
        text_indices = [self.text]
        for prefix_len in prefix_lengths:
            is_longer = self.lengths > prefix_len
            buckets.append(
                _mix_hash(self._first[is_longer] & _PREFIX_MASKS[prefix_len])
                >> (64 - bits)
            )
            text_indices.append(self.text[is_longer])
        flat_idx = np.concatenate(text_indices) << bits | np.concatenate(buckets).view(
            np.int64
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        offsets = np.searchsorted(flat_idx, np.arange(len(self.per_text) + 1) << bits)
        return CsrMatrix(
            offsets, (flat_idx % 2**bits).astype(np.int32), counts.astype(np.float32)
        )

    @cached_property
    def _visible(self) -> np.ndarray:
        return _PREFIX_MASKS[np.minimum(self.lengths, 8)]

    @cached_property
    def _first(self) -> np.ndarray:
        return self._eight_bytes[self._starts] & self._visible


def compute_structure_features(
    texts: pa.Array, words: TokenisedWords, counts: CsrMatrix
) -> np.ndarray:
    """Compute byte class proportions, word length and lexical diversity features for each text."""
    content, offsets = to_values_and_offsets(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 2
    flat_idx = (
        np.repeat(np.arange(len(texts), dtype=np.int32) * num_classes, sizes)
        + _BYTE_CLASS_LOOKUP[content]
    )
    class_counts = np.bincount(flat_idx, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    num_words = np.maximum(words.per_text, 1)
    num_distinct = np.diff(counts.offsets)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text, values, len(texts)) / num_words

    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
            np.log1p(words.per_text),
            np.log1p(num_distinct),
            num_distinct / num_words,
            np.sqrt(counts.row_sums(np.square(counts.values))) / num_words,
            np.log1p(average_over_words(words.lengths)),
            average_over_words(words.lengths <= 3),
        ]
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _build_byte_class_lookup() -> np.ndarray:
    lookup = np.where(
        np.arange(256) < 128, len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        lookup[list(chars.encode())] = class_id
    return lookup


_BYTE_CLASS_LOOKUP = _build_byte_class_lookup()
