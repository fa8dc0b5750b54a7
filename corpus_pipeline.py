"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory of input tables, including the labelled documents used to train the two
classifiers. Every stage except the last filters rows and preserves the input schema.

Null text is treated as empty, rows with a null ``doc_id`` are processed like any other, and empty
input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playworth.llm.exact_dedup import drop_exact_duplicates
from playworth.llm.packing import pack
from playworth.llm.quality import drop_low_quality
from playworth.llm.queries import (
    PACKING_CONFIG,
    WORD_TOKENIZER_FILE,
    read_corpus_table,
    build_quality_model,
    build_toxicity_chain,
)
from playworth.llm.simhash import drop_near_duplicates
from playworth.llm.staged_run import run_stages
from playworth.llm.tokenising import tokenizer_path
from playworth.llm.toxicity import drop_toxic
from playworth.session import job_session
from playworth.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifiers; duplicate rows get the same result."""
    return drop_toxic(docs, build_toxicity_chain(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model; duplicate rows get the same result."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts equal apart from white space keep one: the longest, then the smallest id."""
    return drop_exact_duplicates(docs, prefer_longest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of linked SimHash fingerprints keep one row: that with the smallest id."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its chunks into training sequences."""
    return pack(docs, tokenizer_path(WORD_TOKENIZER_FILE), PACKING_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packed chunks of the remaining documents.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back as the next stage's ``docs``.
    """
    return run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"))


def main(argv: Sequence[str] | None = None) -> None:
    """Filter, deduplicate and pack a corpus, and print how many rows each stage wrote."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--corpus", required=True, help="folder of the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)

    spark = job_session("corpus")
    try:
        run_stages(spark, STAGES, args.corpus, args.output)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{error}\n")
    for stage_name, _ in STAGES:
        print(stage_name, spark.read.parquet(f"{args.output}/{stage_name}").count())


if __name__ == "__main__":
    main()
