"""Test exact and near deduplication against brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playworth.llm.byte_index import find_near_duplicate_edges
from playworth.llm.exact_dedup import (
    drop_exact_duplicates,
    assign_content_groups,
    find_exact_duplicates,
)
from playworth.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from tests.helpers import make_df, collect_sorted, session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def reference_exact_dedup(rows, prefer_longest):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or "") * prefer_longest, doc_id is None, doc_id or 0)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((sort_key, doc_id))
    for content, members in groups.items():
        members.sort(key=lambda member: member[0])
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, (_, doc_id) in enumerate(members):
            yield doc_id, members[0][1], len(members), rank == 0, digest


def reference_simhash(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_near_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints).view(np.uint64)
    pair_indices = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return np.array(fingerprints)[pair_indices].tolist()


@pytest.mark.parametrize("prefer_longest", [False, True])
def test_exact_dedup_matches_reference_with_hot_key_across_partitions(
    spark, spread_out, prefer_longest
):
    hot_key_rows = [(1_000 + n, " " * (n % 3) + "the same\ttext") for n in range(300)]
    duplicate_pairs = [
        (100 + n, "a long shared beginning " + generate_text(n // 2, 5) + "\n" * n)
        for n in range(90)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *hot_key_rows,
        *duplicate_pairs,
        (50, "The same text"),
        (51, "the same\u00a0text"),
    ]
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        result = find_exact_duplicates(
            make_documents_df(spark, rows), prefer_longest
        ).drop("text_hash")
        assert Counter(collect_sorted(result)) == Counter(
            reference_exact_dedup(rows, prefer_longest)
        )


def test_hash_collisions_do_not_merge_distinct_texts(spark, spread_out):
    df = spark.range(200).select(
        F.col("id").alias("doc_id"),
        F.col("id").alias("text_hash"),
        F.lit(1).alias("chars"),
        F.lit(b"collision").alias("digest"),
        F.concat(F.lit("x" * 40), F.col("id") % 5).cast("binary").alias("content"),
    )
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        groups = (
            assign_content_groups(df)
            .groupBy("group")
            .agg(F.collect_set(F.col("doc_id") % 5))
        )
        assert sorted(members for _, members in groups.collect()) == [
            [0],
            [1],
            [2],
            [3],
            [4],
        ]


def test_identical_rows_span_multiple_tasks_but_form_one_group(spark, spread_out):
    df = spark.range(4_000, numPartitions=8).select(
        *[F.lit(7).cast("long").alias(name) for name in ("doc_id", "text_hash")],
        F.lit(4).alias("chars"),
        *[F.lit(b"same").alias(name) for name in ("digest", "content")],
    )
    task_count = F.count_distinct(F.shiftright("row", 33)).alias("tasks")
    (group,) = (
        assign_content_groups(df)
        .groupBy("group")
        .agg(F.count("*"), task_count)
        .collect()
    )
    assert group[1] == 4_000 and group.tasks >= 4


@pytest.mark.parametrize("size", [1, 4])
def test_simhash_matches_reference(size):
    for text in [
        *EDGE_CASE_TEXTS,
        "A b",
        "A b c D",
        "a b c d e",
        "x y " * 9,
        generate_text(1, 2**15 + 2) + " ",
    ]:
        assert compute_simhash((text or "").encode(), size) == reference_simhash(
            text, size
        )


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(4, 2048), (4, 40), (1, 40), (6, 2048)]
)
def test_edges_give_same_components_as_brute_force(spark, max_distance, block_size):
    rng = random.Random(max_distance)
    fingerprints = set()
    for _ in range(80):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            # Flip one bit in each of several bytes to minimise shared bytes for that distance.
            for byte in rng.sample(range(8), rng.randint(1, max_distance + 1)):
                fingerprint ^= 1 << 8 * byte + rng.randrange(8)
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints = list(fingerprints | {rng.getrandbits(24) for _ in range(300)})
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        df = make_df(spark, zip(fingerprints), fingerprint="bigint")
        edges = find_near_duplicate_edges(df, max_distance, block_size).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, max_distance)
    )


def test_near_dedup_matches_reference_on_edge_cases_and_edited_copies(
    spark, spread_out
):
    edited_rows = [
        (100 + n, generate_text(n % 5, 400) + f" edit {n}" * (n // 5))
        for n in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *edited_rows,
        *((500 + n, generate_text(0, 400)) for n in range(40)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 4)
    )
    expected = []
    doc_fingerprints = [
        (doc_id, fingerprint)
        for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True)
    ]
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        min_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected.append((doc_id, fingerprint, min_id, len(member_ids)))
    assert max(map(len, components.values())) > 3
    result = find_near_duplicates(make_documents_df(spark, rows)).drop(
        "kept", "text_hash"
    )
    assert Counter(collect_sorted(result)) == Counter(expected)


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_keeps_one_row_per_group_and_preserves_columns(spark, drop):
    docs = make_documents_df(spark, [*EDGE_CASE_ROWS, (60, "one "), (None, "one")])
    dropped_rows = [
        (1, ""),
        (2, EDGE_CASE_TEXTS[2]),
        (None, None),
        (20, "a row that is repeated whole"),
    ]
    deduplicated_df = drop(docs)
    assert deduplicated_df.columns == docs.columns
    expected_rows = Counter(EDGE_CASE_ROWS) - Counter(dropped_rows)
    assert collect_sorted(deduplicated_df) == collect_sorted(
        make_documents_df(spark, expected_rows.elements())
    )
