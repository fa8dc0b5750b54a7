"""Exact top-k inner product search using branch and bound over a columnar layout.

The method follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (SIGMOD
2002). Scores are accumulated one block of dimensions at a time. The contribution of the remaining
dimensions is bounded by the product of the two vectors' residual norms, so candidates that cannot
reach a query's k-th best score are pruned, and the rest are compacted before the next block.

Neither queries nor candidates need to fit on one machine. Each side is partitioned into groups of
bounded size, and each task searches one tile: a query group paired with a candidate group.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playworth.functions.numbers import is_finite
from playworth.llm.tasks import ship_package

GROUP_VALUES = 2**21
MAX_SCORE = 2**63 - 1

_DIMENSION_BLOCKS = 8
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# Switch to per-pair scoring below this fraction of active pairs; above it, a matmul is faster.
_COMPACTION_THRESHOLD = 1 / 16
# Bounds are computed as doubles and widened by this fraction of the norms to cover rounding error.
_TOLERANCE = 1e-9


def quantise(
    df: DataFrame, id_column: str, vector_column: str, scale: int = 1024
) -> DataFrame:
    """Convert each valid row to a ``vec_id`` and integer ``vector`` of ``floor(scale * component)``.

    Rows with a null id, a null vector, or any null or non-finite component are dropped.
    Components outside the range of a long are clamped to that range.
    """
    components = F.col(vector_column).cast("array<double>")
    return df.where(F.isnotnull(id_column) & F.forall(components, is_finite)).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    group_values: int = GROUP_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs use the :func:`quantise` output schema. Self-matches (same id) are excluded, ties
    are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates gets them all.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated. Scores are clamped to ``[-MAX_SCORE, MAX_SCORE]``.
    Each task holds about ``group_values`` vector components from each side.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    ship_package(spark)
    queries = queries.select("vec_id", "vector").distinct()
    num_query_groups = _compute_num_groups(queries, group_values)
    min_candidate_groups = math.ceil(
        spark.sparkContext.defaultParallelism / num_query_groups
    )
    num_candidate_groups = max(
        _compute_num_groups(candidates, group_values), min_candidate_groups
    )
    group_counts = {
        "query_group": num_query_groups,
        "candidate_group": num_candidate_groups,
    }
    matches_df = (
        _replicate_to_tiles(queries, "query_group", group_counts)
        .cogroup(
            _replicate_to_tiles(
                _limit_duplicate_candidates(candidates, k),
                "candidate_group",
                group_counts,
            )
        )
        .applyInArrow(
            lambda query_table, candidate_table: _search_tile(
                query_table, candidate_table, k
            ),
            "query_id long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _compute_num_groups(vectors: DataFrame, group_values: int) -> int:
    (total_values,) = vectors.agg(F.sum(F.size("vector") + 1)).first()
    return math.ceil((total_values or 1) / group_values)


def _limit_duplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row before the shuffle, since only ``k`` can be ranked."""
    repeated_ids = F.array_repeat("vec_id", F.least("count", F.lit(k)).cast("int"))
    counts_df = candidates.groupBy("vec_id", "vector").count()
    return counts_df.select(F.explode(repeated_ids).alias("vec_id"), "vector")


def _replicate_to_tiles(
    vectors: DataFrame, group_column: str, group_counts: dict[str, int]
):
    """Hash each vector into a group on its own side and replicate it across the other's groups."""
    (other_column,) = set(group_counts) - {group_column}
    replicated_df = vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(group_counts[group_column])).alias(
            group_column
        ),
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(group_counts[other_column] - 1))
        ).alias(other_column),
    )
    tile = F.col("query_group") * group_counts["candidate_group"] + F.col(
        "candidate_group"
    )
    return replicated_df.select(tile.alias("tile"), "vec_id", "vector").groupBy("tile")


class _ColumnarVectors:
    """Vectors sorted by ascending id and stored in dimension-major layout."""

    def __init__(self, table: pa.Table, blocks: list[slice]) -> None:
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.integers = np.zeros((blocks[-1].stop, len(table)), np.int64)
        value_mask = (
            np.arange(len(self.integers)) < vectors.value_lengths().to_numpy()[:, None]
        )
        self.integers.T[value_mask] = vectors.flatten().to_numpy()
        self.columns = self.integers.astype(np.float64)
        squared_norms = np.array(
            [np.square(self.columns[block]).sum(axis=0) for block in blocks]
        )
        # Residual norms: row b is the norm over blocks b and later, and the last row is zero.
        self.rest = np.sqrt(
            np.cumsum(np.vstack([squared_norms, np.zeros(len(table))])[::-1], axis=0)
        )[::-1]


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        vector_lengths = [
            table["vector"].combine_chunks().value_lengths()
            for table in (query_table, candidate_table)
        ]
        block_size = max(
            1, math.ceil(max(map(np.max, vector_lengths)) / _DIMENSION_BLOCKS)
        )
        blocks = [
            slice(i * block_size, (i + 1) * block_size)
            for i in range(_DIMENSION_BLOCKS)
        ]
        search = partial(
            _search_query_batch,
            _ColumnarVectors(query_table, blocks),
            _ColumnarVectors(candidate_table, blocks),
            blocks,
            k,
        )
        batch_starts = range(0, len(query_table), _QUERY_BATCH_SIZE)
        results += [
            search(slice(start, start + _QUERY_BATCH_SIZE)) for start in batch_starts
        ]
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _search_query_batch(
    queries: _ColumnarVectors,
    candidates: _ColumnarVectors,
    blocks: list[slice],
    k: int,
    asking: slice,
) -> np.ndarray:
    """Return the top ``k`` query ids, candidate ids and scores for the query slice ``asking``.

    The first candidate batches are small, since they only serve to raise the pruning threshold.
    """
    query_ids = queries.ids[asking]
    best = np.empty((3, 0), np.int64)
    kth_scores = np.full(len(query_ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        candidate_slice = slice(
            start, start + min(max(4 * k, start), _CANDIDATE_BATCH_SIZE)
        )
        start = candidate_slice.stop
        # Later candidates have larger ids and lose ties, so they must exceed the k-th score.
        query_idx, candidate_idx = _prune_candidate_pairs(
            queries, asking, candidates, candidate_slice, blocks, kth_scores + 1
        )
        scores = _compute_exact_scores(
            queries,
            asking.start + query_idx,
            candidates,
            candidate_slice.start + candidate_idx,
        )
        matches = np.stack(
            [query_idx, candidates.ids[candidate_slice][candidate_idx], scores]
        )
        best = np.hstack([best, matches[:, matches[1] != query_ids[query_idx]]])
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        kth_scores[best[0, rank == k - 1]] = best[2, rank == k - 1]
        best = best[:, rank < k]
    return np.stack([query_ids[best[0]], best[1], best[2]])


def _compute_exact_scores(
    queries: _ColumnarVectors,
    query_idx: np.ndarray,
    candidates: _ColumnarVectors,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Score the given pairs, using arbitrary-precision integers where a long could overflow."""
    left = queries.integers[:, query_idx]
    right = candidates.integers[:, candidate_idx]
    scores = (left * right).sum(axis=0)
    may_overflow = (
        queries.rest[0, query_idx] * candidates.rest[0, candidate_idx] > MAX_SCORE / 2
    )
    bigint_scores = (
        left[:, may_overflow].astype(object) * right[:, may_overflow].astype(object)
    ).sum(axis=0)
    scores[may_overflow] = bigint_scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _prune_candidate_pairs(
    queries: _ColumnarVectors,
    asking: slice,
    candidates: _ColumnarVectors,
    candidate_slice: slice,
    blocks: list[slice],
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slice-relative indices of pairs whose upper bound stays at least ``min_scores``."""
    left = queries.columns[:, asking]
    left_residuals = queries.rest[:, asking]
    right = candidates.columns[:, candidate_slice]
    right_residuals = candidates.rest[:, candidate_slice]
    min_scores = min_scores - _TOLERANCE * left_residuals[0] * right_residuals[0].max()
    block_iter = enumerate(blocks, start=1)

    partial_scores = np.zeros((left.shape[1], right.shape[1]))
    for next_block, block in block_iter:
        partial_scores += left[block].T @ right[block]
        active = (
            partial_scores
            + np.outer(left_residuals[next_block], right_residuals[next_block])
            >= min_scores[:, None]
        )
        if np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size:
            break
    (query_idx, candidate_idx), partial_scores = (
        np.nonzero(active),
        partial_scores[active],
    )
    for next_block, block in block_iter:
        partial_scores += (
            left[block][:, query_idx] * right[block][:, candidate_idx]
        ).sum(axis=0)
        active = (
            partial_scores
            + left_residuals[next_block][query_idx]
            * right_residuals[next_block][candidate_idx]
            >= min_scores[query_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        partial_scores = partial_scores[active]
    return query_idx, candidate_idx
