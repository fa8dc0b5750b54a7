"""Cache tokenizer results so each distinct word is processed once rather than per occurrence.

A tokenizer that splits its input by character class never produces a token that spans from a
visible character into whitespace, or from a letter into punctuation. Texts are split into *words*
at these boundaries, so results can be computed per word and then concatenated.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playworth.llm.arrays import to_binary_array, chunk_slices, to_values_and_offsets

# Target bytes of text per lookup, large enough to amortise the cost of rebuilding the hash table.
LOOKUP_BYTES = 6 * 2**20

_COMPUTE_BYTES = 2**16
_MAX_CACHED_WORD_BYTES = 64

# ASCII whitespace and punctuation that can follow a word boundary; all are at or below ord(".").
_WHITESPACE_BYTES = list(b" \t\n\r")
_PUNCTUATION_BYTES = list(b"!\"#$%&'()*+,-.")


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs between which a word may end."""
    table = np.zeros((256, 256), bool)
    table[ord("!") :, _WHITESPACE_BYTES] = True
    table[
        np.ix_([code for code in range(128) if chr(code).isalpha()], _PUNCTUATION_BYTES)
    ] = True
    return table


def _build_unicode_space_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a non-ASCII whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(
        str.isspace, map(chr, range(128, ord("\N{IDEOGRAPHIC SPACE}") + 1))
    ):
        table[tuple(character.encode()[-2:])] = True
    return table


_IS_WORD_BOUNDARY = _build_word_boundary_table()
_IS_UNICODE_SPACE_SUFFIX = _build_unicode_space_table()


def find_word_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the word offsets of UTF-8 texts. The boundaries also hold for any prefix of a text."""
    candidates = np.flatnonzero(content[1:] <= max(_PUNCTUATION_BYTES))
    last_bytes = content[candidates]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:][candidates] = _IS_WORD_BOUNDARY[last_bytes, content[1:][candidates]]
    non_ascii = candidates[last_bytes >= 128]
    is_boundary[1:][
        non_ascii[_IS_UNICODE_SPACE_SUFFIX[content[non_ascii - 1], content[non_ascii]]]
    ] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Maps texts to integers word by word, using an LFU cache limited to ``max_bytes``.

    ``compute_fn`` takes a batch of uncached words and returns a list of 32-bit integers for each.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 24 * 2**20,
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    @property
    def nbytes(self) -> int:
        """The size of the cached words and values in bytes."""
        return self._words.nbytes + self._values.nbytes

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all words, and each text's offset into them."""
        content, text_offsets = to_values_and_offsets(texts)
        word_offsets = find_word_offsets(content, text_offsets)
        indices = self._learn(to_binary_array(content, word_offsets))
        results = self._values.take(indices)
        if self.nbytes > self._max_bytes:
            self._forget()
        # Arrow would otherwise hold the hash table's memory pages for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        first_words = np.searchsorted(word_offsets, text_offsets)
        return results.values.to_numpy(), results.offsets.to_numpy()[
            first_words
        ].astype(np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's index in the cache.

        Dictionary encoding preserves first-seen order, so new words come after the cached ones.
        """
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        misses = encoded.dictionary[num_cached:].cast(pa.string())
        computed = [
            self._compute(misses[rows].tolist())
            for rows in chunk_slices(misses, _COMPUTE_BYTES)
        ]
        indices = encoded.indices.to_numpy()[num_cached:]
        use_counts = np.bincount(indices, minlength=len(encoded.dictionary))
        use_counts[:num_cached] += self._uses
        self._words, self._uses = encoded.dictionary, use_counts
        self._values = pa.concat_arrays([self._values, *computed])
        return indices

    def _forget(self) -> None:
        """Evict down to two thirds of capacity, and halve use counts to track a changing corpus."""
        word_lengths = pc.binary_length(self._words).to_numpy()
        entry_sizes = word_lengths + 4 * self._values.value_lengths().to_numpy() + 8
        ranked = np.argsort(-self._uses, kind="stable")
        ranked = ranked[word_lengths[ranked] <= _MAX_CACHED_WORD_BYTES]
        retained = ranked[np.cumsum(entry_sizes[ranked]) <= self._max_bytes * 2 // 3]
        self._words, self._values = self._words.take(retained), self._values.take(
            retained
        )
        self._uses = self._uses[retained] // 2
