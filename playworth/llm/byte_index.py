"""Find 64-bit fingerprints within a small Hamming distance using an inverted index of their bytes.

Fingerprints within ``d`` bits differ in at most ``d`` of their 8 bytes, so they share at least
``8 - d`` posting lists in an index keyed by (position, byte). Count filtering counts the shared
bytes of each pair, keeps the candidates that reach this threshold, and verifies their distance.

A single posting list holds 1/256 of all fingerprints, far too many for pairwise comparison. The
lists are therefore first intersected three at a time in a shuffle: co-located pairs already share
three bytes, and a task counts the other five positions. No pair that can reach the threshold is
missed. Long lists are split into blocks, and each pair of blocks forms a *tile* of bounded size.
Each task emits a spanning forest of its verified edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.llm.tasks import Batches, map_batches, get_shuffle_partitions
from playworth.operators.joins import broadcast_if_small, join_dimension
from playworth.sources.scratch import materialise

BLOCK_SIZE = 2048

_FINGERPRINT_BYTES = 8
_INTERSECTED_LISTS = 3
_LOW_7_BITS_MASK = 0x7F7F7F7F7F7F7F7F
_MAX_PENDING_EDGES = 2**16


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) linking fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs.
    ``fingerprints_df`` must have a ``fingerprint`` column of distinct longs, and is read twice.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"only distances from 0 to {_FINGERPRINT_BYTES - 1} guarantee a shared byte"
        )
    postings_df = _build_postings(fingerprints_df, _FINGERPRINT_BYTES - max_distance)
    oversized_lists_df = materialise(
        postings_df.groupBy("list")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    tile_id = F.least(block_id, "partner") * num_blocks + F.greatest(
        block_id, "partner"
    )
    tiles_df = (
        join_dimension(postings_df, broadcast_if_small(oversized_lists_df), ["list"])
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select((F.shiftleft(tile_id, 32) + F.col("list")).alias("tile"), "fingerprint")
        .repartition(get_shuffle_partitions(fingerprints_df.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(
        tiles_df, partial(_compute_tile_edges, max_distance), "one long, other long"
    )


def _build_postings(fingerprints_df: DataFrame, min_shared_bytes: int) -> DataFrame:
    """Explode each fingerprint into every posting list that could hold a match's first shared bytes.

    The ``list`` key encodes the combination of byte positions and the byte values at them.
    """
    key_bytes = min(_INTERSECTED_LISTS, min_shared_bytes)
    key_exprs = []
    for combination_id, positions in enumerate(
        combinations(
            range(_FINGERPRINT_BYTES - min_shared_bytes + key_bytes), key_bytes
        )
    ):
        byte_exprs = [
            f"(shiftright(fingerprint, {8 * position}) & 255)" for position in positions
        ]
        terms = [
            f"{part} * {256**i}" for i, part in enumerate([*byte_exprs, combination_id])
        ]
        key_exprs.append(f"int({' + '.join(terms)})")
    return fingerprints_df.selectExpr(
        "fingerprint", f"explode(array({', '.join(key_exprs)})) AS list"
    )


def _compute_tile_edges(max_distance: int, batches: Batches) -> Batches:
    for tile_ids, fingerprints in _iter_complete_tiles(batches):
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        pending_edges = []
        num_pending = 0
        for pairs in _find_near_pairs(
            tile_ids, fingerprints.view(np.uint64), max_distance
        ):
            endpoints = roots[node_indices[pairs]]
            pending_edges.append(endpoints[:, endpoints[0] != endpoints[1]])
            num_pending += pending_edges[-1].shape[1]
            if num_pending > _MAX_PENDING_EDGES:
                roots = _union_components(roots, pending_edges)
                pending_edges = []
                num_pending = 0
        roots = _union_components(roots, pending_edges)
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )


def _iter_complete_tiles(batches: Batches) -> Iterator[np.ndarray]:
    """Rechunk sorted batches into arrays of tile ids and fingerprints without splitting a tile."""
    remainder = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [remainder, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_tiles, remainder = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_tiles
    yield remainder


def _find_near_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of verified pairs in each tile, comparing rows at offset 1, 2 and so on."""
    offset = 1
    left = np.flatnonzero(tile_ids[:-1] == tile_ids[1:])
    remaining = np.searchsorted(tile_ids, tile_ids[left], "right") - left
    while len(left):
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        candidates = np.flatnonzero(
            _count_zero_bytes(diff_bits) >= _FINGERPRINT_BYTES - max_distance
        )
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        yield np.stack([verified, verified + offset])
        offset += 1
        left = left[remaining > offset]
        remaining = remaining[remaining > offset]


def _count_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count the zero bytes in each word, first carrying any set bit into its byte's high bit."""
    return np.bitwise_count(
        ~((words & _LOW_7_BITS_MASK) + _LOW_7_BITS_MASK | words | _LOW_7_BITS_MASK)
    )


def _union_components(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return each node's root after union-find on the edges; the lower root becomes the parent."""
    endpoints = np.hstack([np.empty((2, 0), np.int64), *edges])
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return roots
