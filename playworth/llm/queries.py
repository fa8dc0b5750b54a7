"""Queries that run each corpus operator with default settings, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Vocabularies are read from the ``TOKENIZER_DIR`` directory. Large outputs are reported as digests.
Queries that write files use a new directory under ``spark.checkpoint.dir``.

Each ``*_SQL`` constant is a DuckDB reference query for the leading columns of the query above it.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.llm import byte_bpe
from playworth.llm.arrays import TOKEN_ID_DTYPE
from playworth.llm.capture_index import build_capture_index
from playworth.llm.exact_dedup import find_exact_duplicates
from playworth.llm.packing import PackingConfig, pack
from playworth.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    score_quality,
    train_quality_model,
)
from playworth.llm.simhash import find_near_duplicates
from playworth.llm.token_counts import prefix_token_counts, total_tokens
from playworth.llm.token_files import read_token_files, write_token_files
from playworth.llm.tokenising import tokenise, tokenizer_path
from playworth.llm.top_k import quantise, top_k
from playworth.llm.toxicity import ToxicityChain, score_toxicity, train_toxicity
from playworth.llm.warc import read_archives, resolve_revisits, write_archives
from playworth.sources.scratch import new_scratch_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

EOS_TOKEN_ID = 2
PACKING_CONFIG = PackingConfig(end_id=EOS_TOKEN_ID, window=4096)
TOKEN_LIMIT = 512
NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100

# Pages have no timestamp, so their WARC records default to the Unix epoch.
DEFAULT_TIMESTAMP = datetime.fromtimestamp(0, UTC)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_toxicity_chain(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """Train the toxicity classifier chain on the labelled documents."""
    return train_toxicity(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents outside the holdout set."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return train_quality_model(read_corpus_table(spark, data_dir), train_labels_df)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        "text_hash"
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    ranks_path = tokenizer_path(BYTE_RANKS_FILE)
    return byte_bpe.decode(
        byte_bpe.encode(read_corpus_table(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), prefer_longest=True
    ).drop("text_hash")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content),
       ranked AS (PARTITION BY content ORDER BY chars DESC, doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    return pack(
        read_corpus_table(spark, data_dir),
        tokenizer_path(WORD_TOKENIZER_FILE),
        PACKING_CONFIG,
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return one row per document."""
    output_dir = new_scratch_path(spark, "token-files")
    tokens_df = tokenise(
        read_corpus_table(spark, data_dir),
        tokenizer_path(BYTE_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    write_token_files(tokens_df, output_dir)
    stored_df = read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = prefix_token_counts(
        read_corpus_table(spark, data_dir), tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    n_tokens = total_tokens(F.col("prefix_tokens"))
    return counts_df.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and per-category probabilities."""
    chain = build_toxicity_chain(spark, data_dir)
    *categories, _ = chain.links
    category_cols = {f"{name}_score": F.col("categories")[name] for name in categories}
    scores_df = score_toxicity(read_corpus_table(spark, data_dir), chain)
    return scores_df.withColumns(category_cols).drop("categories")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores_df = score_quality(
        read_corpus_table(spark, data_dir), build_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each record with its URL index position."""
    output_dir = new_scratch_path(spark, "web-archive")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), output_dir, DEFAULT_TIMESTAMP
    )
    return resolve_revisits(
        build_capture_index(read_archives(spark, output_dir))
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "visit",
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT *, CASE WHEN strlen(payload) >= 1000
                     THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors_df = quantise(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_k(
        vectors_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""
