"""Small test corpora. All texts, including the insults, are synthetic."""

import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "It's what we're told: they'll  pay\n\n  1,234.50\t€ … !!",
    "ÀÉÎ Straße ΣΟΦΟΣ e\u0301 \u0301x 日本語の文章。 👩\u200d👩\u200d👧"
    " \x00\x1c\x85 \u00a0 \u2003 \u3000 end ",
    "before<|endoftext|>after <|startoftext|> !<|endof",
    "a" * 30_000,
    " " * 5_000 + "x",
]

# Covers null and duplicate IDs, duplicate rows, and the minimum and maximum bigint values.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "a row without an id"),
    (None, None),
    (20, "a row that is repeated whole"),
    (20, "a row that is repeated whole"),
    (20, "another text under the same id"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key repeat column_0 score label tags toxic quality categories fingerprint text_hash kept "
    "content digest run group count ids pool start length n_tokens a.b"
).split()


def make_documents_df(spark, rows):
    """Build a ``doc_id`` and ``text`` DataFrame with extra columns that test name collisions."""
    docs = make_df(spark, rows, doc_id="bigint", text="string")
    return docs.select(
        "*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_text(seed, num_words):
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "mi", "tu", "ren", "sal", "vo", "é", "ing", "dor"]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() for i in range(0, num_words, 9)
    ]
    return ". ".join(sentences) + "."


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def run_corpus_sql(sql, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)
