"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002)."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playworth.llm.arrays import iter_chunks
from playworth.llm.byte_index import find_near_duplicate_edges
from playworth.llm.documents import (
    document_id,
    filter_kept_documents,
    text_hash,
    sanitise_text,
)
from playworth.llm.tasks import Batches, map_batches, get_shuffle_partitions
from playworth.operators.components import find_connected_components
from playworth.operators.joins import join_dimension
from playworth.sources.scratch import materialise

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

_WORD_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group rows into connected components of fingerprints within Hamming distance ``max_distance``.

    Each row is returned with its ``fingerprint``, ``text_hash``, ``component_id`` (the smallest
    ``doc_id`` in its component), ``component_size`` and a ``kept`` flag marking the row to retain.
    Exact duplicates share a fingerprint, so they are collapsed before any pairs are compared.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. A null
    ``doc_id`` ranks last. Duplicate rows get the same ``kept`` value. See :mod:`.documents` for
    other edge cases.
    """
    fingerprints_df = materialise(compute_fingerprints(docs, shingle_words))
    # Fingerprints are small but expand into many index entries, so avoid coalescing their partitions.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(num_partitions, "fingerprint")
    )
    edges_df = find_near_duplicate_edges(materialise(distinct_df), max_distance)
    roots_df = find_connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    root = F.coalesce("root", "fingerprint")
    members_df = join_dimension(fingerprints_df, roots_df, ["fingerprint"]).withColumn(
        "root", root
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "text_hash")
    groups_df = (
        members_df.groupBy("root")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    canonical_key = F.coalesce("best", sort_key)
    return join_dimension(members_df, groups_df, ["root"]).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
        (sort_key == canonical_key).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and 64-bit ``fingerprint`` (a signed long)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    text_df = docs.select(
        document_id(), text_hash(), sanitise_text().cast("binary").alias("text")
    )
    schema = "doc_id long, text_hash long, fingerprint long"
    return map_batches(text_df, partial(_fingerprint_batches, shingle_words), schema)


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_SIZE) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_shingle_batches(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield batches of ASCII-lowercased ``size``-word shingles. A shorter text is one shingle."""
    words, remaining, is_short = [], text.lower(), True
    while remaining:
        new_words = remaining.split(maxsplit=_WORD_BATCH_SIZE)
        remaining = new_words.pop() if len(new_words) > _WORD_BATCH_SIZE else b""
        words = words[max(0, len(words) - size + 1) :] + new_words
        is_short = is_short and len(words) < size
        shifted = [islice(words, offset, None) for offset in range(size)]
        yield map(b" ".join, zip(*shifted, strict=False))
    if is_short and words:
        yield iter([b" ".join(words)])


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text"):
        fingerprints = [
            compute_simhash(text, shingle_words) for text in chunk["text"].tolist()
        ]
        yield chunk.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )
