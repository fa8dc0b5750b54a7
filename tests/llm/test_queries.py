"""Test the corpus queries and pipeline on sample tables, edge-case rows and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playworth.llm import queries
from playworth.llm.queries import read_corpus_table
from playworth.llm.simhash import find_near_duplicates
from tests.helpers import assert_same_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, run_corpus_sql, make_documents_df

LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.bpe_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.exact_copies: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean",
    queries.packed_pieces: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint",
    queries.stored_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.toxicity_scores: "doc_id bigint, score double, toxic boolean",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    corpus_pipeline.run: "doc_id bigint, start bigint, length bigint",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tiny_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings"):
        read_corpus_table(spark, tiny_dir, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus, query
):
    result_df = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["exact_copies", "archived_pages", "nearest_vectors"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    expected = run_corpus_sql(sql, sample_dir)
    assert_same_rows(
        collect_sorted(query(spark, sample_dir), *expected.columns), expected.fetchall()
    )


def test_token_counts_agree_across_queries(spark, tiny_dir):
    count_queries = (queries.bpe_digests, queries.token_counts, queries.stored_tokens)
    bpe_counts, prefix_counts, stored_counts = (
        collect_sorted(query(spark, tiny_dir), "doc_id", "n_tokens")
        for query in count_queries
    )
    assert (
        bpe_counts
        == prefix_counts
        == [(doc_id, count_with_eos - 1) for doc_id, count_with_eos in stored_counts]
    )


def test_pipeline_packs_clean_documents_once(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    packed_lengths_df = pieces_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("placed")
    )
    assert packed_lengths_df.where("placed <> doc_tokens").isEmpty()

    retained_df = docs_df.join(pieces_df, "doc_id", "left_semi")
    assert find_near_duplicates(retained_df).where("component_size > 1").isEmpty()
    counts_before = Counter(collect_sorted(labels_df, "quality", "toxic"))
    counts_after = Counter(
        collect_sorted(labels_df.join(retained_df, "doc_id"), "quality", "toxic")
    )
    assert (
        counts_after[1, 0] >= 0.85 * counts_before[1, 0]
        and counts_after.total() - counts_after[1, 0] <= 2
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, tiny_dir, name
):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tiny_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted(filtered_df)) <= Counter(collect_sorted(docs_df))
