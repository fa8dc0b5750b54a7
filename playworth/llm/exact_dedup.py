"""Sort-based exact deduplication of documents.

Normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates
adjacent, and each text is compared in full with the previous one. Equality never relies on a hash.

The sort key is the text's prefix, then its digest, then its full content. Range boundaries need
only the first two, so the sample stays small regardless of text length. They also include the
``doc_id`` and source partition id, which spreads a very large duplicate group across partitions
even if its rows share one id. Texts at partition boundaries are then compared again to merge such
groups.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playworth.llm.documents import (
    document_id,
    filter_kept_documents,
    text_hash,
    sanitise_text,
)
from playworth.llm.tasks import Batches, map_batches
from playworth.operators.joins import join_dimension
from playworth.sources.scratch import materialise

# Removed during normalisation: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

_PREFIX_BYTES = 16
_RUN_SCHEMA = "doc_id long, text_hash long, chars int, digest binary, row long, run long, content binary"


def find_exact_duplicates(docs: DataFrame, prefer_longest: bool = False) -> DataFrame:
    """Group rows whose texts are equal ignoring ASCII whitespace, and mark one per group as kept.

    The smallest ``doc_id`` is kept. With ``prefer_longest``, the longest original text in
    characters is kept, with ties broken by ``doc_id``. Each row is returned with its group's
    ``keep_id`` and ``group_size``, a ``kept`` flag, the ``text_sha256`` of its normalised text and
    the ``text_hash`` of its original text.

    Null, empty and blank texts form one group. A null ``doc_id`` ranks last, and exactly one row
    per group is kept even among identical rows. See :mod:`.documents` for other edge cases.
    """
    return _verdicts(assign_content_groups(_build_sort_keys(docs)), prefer_longest)


def drop_exact_duplicates(docs: DataFrame, prefer_longest: bool = False) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, prefer_longest))


def assign_content_groups(df: DataFrame) -> DataFrame:
    """Replace each row's ``content`` with a ``group`` id; ``digest`` can be any content hash."""
    prefix = F.substring("content", 1, _PREFIX_BYTES)
    sorted_df = (
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(prefix, "digest", "doc_id", "origin")
        .sortWithinPartitions(prefix, "digest", "content")
        .select("doc_id", "text_hash", "chars", "digest", "content")
        .withColumn("row", F.monotonically_increasing_id())
    )
    runs_df = materialise(map_batches(sorted_df, _mark_runs, _RUN_SCHEMA))
    first_equal_run = F.min("run").over(Window.partitionBy("content"))
    run_mapping_df = runs_df.where(F.isnotnull("content")).select(
        "run", first_equal_run.alias("first_run")
    )
    return (
        join_dimension(runs_df.where(F.isnull("content")), run_mapping_df, ["run"])
        .withColumn("group", F.coalesce("first_run", "run"))
        .drop("content", "run", "first_run")
    )


def _verdicts(members_df: DataFrame, prefer_longest: bool) -> DataFrame:
    longest_first = -F.col("chars") if prefer_longest else F.lit(0)
    rank_key = F.struct(longest_first, F.isnull("doc_id"), "doc_id", "text_hash", "row")
    duplicate_groups_df = (
        members_df.groupBy("group")
        .agg(F.count("*").alias("size"), F.min(rank_key).alias("best"))
        .where(F.col("size") > 1)
    )
    canonical = F.coalesce("best", rank_key)
    return join_dimension(members_df, duplicate_groups_df, ["group"]).select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("row") == canonical["row"]).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def _build_sort_keys(docs: DataFrame) -> DataFrame:
    normalised_df = docs.select(
        document_id(),
        text_hash(),
        F.length(sanitise_text()).alias("chars"),
        _normalise_text(sanitise_text()).alias("content"),
    )
    return normalised_df.withColumn("digest", F.unhex(F.sha2("content", 256)))


def _normalise_text(text: Column) -> Column:
    for character in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text.cast("binary")


def _mark_runs(batches: Batches) -> Batches:
    """Set each row's ``run`` to the id of the first row with equal content, and null the content.

    A run can span partitions only if it shares its digest with this partition's first or last
    row. The first row of each such run is emitted a second time, with its content.
    """
    prev_row, first_digest, boundary_batches = None, None, []
    for batch in filter(len, batches):
        content = batch["content"]
        row_ids = batch["row"].to_numpy().copy()
        is_run_start = np.r_[True, pc.not_equal(content[1:], content[:-1])].astype(bool)
        continues_run = prev_row is not None and prev_row["content"][0] == content[0]
        if continues_run:
            row_ids[0] = prev_row["run"][0].as_py()
        run_ids = pa.array(np.maximum.accumulate(np.where(is_run_start, row_ids, 0)))
        marked = batch.drop_columns("content").append_column("run", run_ids)
        yield marked.append_column("content", pa.nulls(len(batch), content.type))

        marked = marked.append_column("content", content)
        prev_row, is_run_start[0] = marked.take([len(batch) - 1]), not continues_run
        first_digest = first_digest or batch["digest"][0].as_py()
        boundary_digests = pa.array(
            [first_digest, prev_row["digest"][0].as_py()], batch["digest"].type
        )
        candidates = [
            rows.filter(pc.is_in(rows["digest"], boundary_digests))
            for rows in boundary_batches
        ]
        candidates.append(
            marked.filter(
                pc.and_(is_run_start, pc.is_in(marked["digest"], boundary_digests))
            )
        )
        boundary_batches = list(filter(len, candidates))
    yield from boundary_batches
