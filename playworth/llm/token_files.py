"""Read and write a tokenised corpus as entropy-coded binary files sorted by ascending ``doc_id``.

A token folder contains:

``shard-*.rans``
    A sequence of *segments*. Each has a header, an index of document ids and sizes, and the
    documents' :mod:`.rans` blocks.
``checkpoints``
    A Parquet manifest of each segment's file, byte range and first token offset, which lets any
    number of tasks decode the corpus in parallel. Unlisted files are not part of the corpus.
``frequencies.json``
    The global frequency table over all token ids. It is written last and acts as a success marker.

Documents are encoded before sorting, so the only large shuffle moves compressed bytes.
"""

import math
import struct
import zlib
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.llm import rans
from playworth.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    bounded_slices,
    iter_chunks,
    to_values_and_offsets,
    split_batches_by_key,
    lengths_to_offsets,
)
from playworth.llm.documents import document_id
from playworth.llm.rans import CorruptTokensError, FrequencyTable
from playworth.llm.tasks import (
    Batches,
    task_attempt_filename,
    prepare_output_dir,
    create_file,
    map_batches,
    open_file,
    get_shuffle_partitions,
)
from playworth.operators.ordered import RangePartitionedRows
from playworth.sources import files
from playworth.sources.scratch import materialise, get_checkpoint_dir

MAX_SHARD_TOKENS = 2**30
SEGMENT_TOKENS = 2**22

_MAGIC = b"rANS\x00\x01\r\n"
# Magic bytes, frequency table checksum, document count, document index checksum.
_SEGMENT_HEADER = struct.Struct("<8sIII")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4"), ("words", "<u4")]
)
_SEGMENT_SCHEMA = (
    "shard int, file string, offset long, bytes long, n_docs long, n_tokens long"
)


def write_token_files(
    tokens_df: DataFrame,
    folder: str,
    max_shard_tokens: int = MAX_SHARD_TOKENS,
    segment_tokens: int = SEGMENT_TOKENS,
) -> None:
    """Write rows of ``doc_id`` and packed ``ids`` to a new folder accessible to all executors.

    Every row is stored, with null ``ids`` treated as empty. Null ``doc_id`` values sort first, and
    duplicates are ordered by their encoded bytes. Empty input produces a folder with no shards.
    ``tokens_df`` is evaluated once and staged in the checkpoint directory during the write.
    """
    spark = tokens_df.sparkSession
    folder_uri = prepare_output_dir(spark, folder)
    ids = F.coalesce("ids", F.lit(b""))
    sized_df = tokens_df.select(
        document_id(),
        (F.length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        ids.alias("ids"),
    )
    with files.temporary_folder(
        spark, get_checkpoint_dir(spark), "token-ids"
    ) as staging_dir:
        sized_df.write.parquet(f"{staging_dir}/ids", compression="zstd")
        staged_df = spark.read.schema(sized_df.schema).parquet(f"{staging_dir}/ids")
        table = _build_frequency_table(staged_df)
        last_ids = _compute_shard_boundaries(staged_df, max_shard_tokens)
        encode = partial(_encode_batches, table, last_ids)
        sorted_df = (
            map_batches(
                staged_df,
                encode,
                "shard int, doc_id long, n_tokens long, blocks binary",
            )
            .repartitionById(len(last_ids) + 1, "shard")
            .sortWithinPartitions("doc_id", "blocks")
        )
        write = partial(_write_shards, folder_uri, table.checksum, segment_tokens)
        segments_df = materialise(map_batches(sorted_df, write, _SEGMENT_SCHEMA))

    running_sums = RangePartitionedRows.of(
        segments_df, ["shard", "offset"]
    ).with_running_sums(end=F.col("n_tokens"))
    first_token = (F.col("end") - F.col("n_tokens")).alias("first_token")
    running_sums.rows.select(*segments_df.columns, first_token).write.parquet(
        f"{folder}/checkpoints"
    )
    files.write_json(spark, f"{folder}/frequencies.json", table.frequencies.tolist())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and packed ``ids``.

    On corrupt data, the task raises :class:`.rans.CorruptTokensError` with the file and offset.
    """
    table = FrequencyTable(files.read_json(spark, f"{folder}/frequencies.json"))
    segments_df = spark.read.parquet(f"{folder}/checkpoints")
    repartitioned_df = segments_df.repartitionByRange(
        get_shuffle_partitions(spark), "shard", "offset"
    )
    read = partial(_read_segments, files.get_qualified_uri(spark, folder), table)
    return map_batches(
        repartitioned_df, read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_frequency_table(staged_df: DataFrame) -> FrequencyTable:
    """Count token ids across the corpus. The collected result is bounded by the vocabulary size."""
    partial_counts_df = map_batches(
        staged_df.select("ids"), _count_token_ids, "id long, uses long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    return FrequencyTable.from_counts(np.bincount(totals["id"], totals["uses"]))


def _count_token_ids(batches: Batches) -> Batches:
    totals = np.zeros(0, np.int64)
    for chunk in iter_chunks(batches, "ids"):
        counts = np.bincount(
            to_values_and_offsets(chunk["ids"], TOKEN_ID_DTYPE)[0],
            minlength=len(totals),
        )
        counts[: len(totals)] += totals
        totals = counts
    yield pa.record_batch({"id": np.flatnonzero(totals), "uses": totals[totals > 0]})


def _compute_shard_boundaries(
    staged_df: DataFrame, max_shard_tokens: int
) -> np.ndarray:
    """Return the last ``doc_id`` of each non-final shard: one shard per task, or more if too large."""
    sizes_df = staged_df.groupBy("doc_id").agg(
        F.sum(F.greatest("n_tokens", F.lit(1))).alias("size")
    )
    (total_size,) = sizes_df.agg(F.sum("size")).first()
    num_partitions = get_shuffle_partitions(staged_df.sparkSession)
    shard_tokens = min(max_shard_tokens, math.ceil((total_size or 1) / num_partitions))
    cumulative_df = (
        RangePartitionedRows.of(sizes_df, ["doc_id"])
        .with_running_sums(end=F.col("size"))
        .rows
    )
    end = F.col("end")
    is_shard_boundary = (end % shard_tokens < F.col("size")) & (
        end < F.col("end_total")
    )
    return np.sort(
        cumulative_df.where(is_shard_boundary)
        .select("doc_id")
        .dropna()
        .toArrow()["doc_id"]
    )


def _encode_batches(
    table: FrequencyTable, last_ids: np.ndarray, batches: Batches
) -> Batches:
    for chunk in iter_chunks(batches, "ids", SEGMENT_TOKENS * TOKEN_ID_DTYPE.itemsize):
        doc_ids = chunk["doc_id"].fill_null(np.iinfo(np.int64).min)
        yield pa.record_batch(
            {
                "shard": np.searchsorted(last_ids, doc_ids).astype(np.int32),
                "doc_id": chunk["doc_id"],
                "n_tokens": chunk["n_tokens"],
                "blocks": to_binary_array(
                    *rans.encode(
                        *to_values_and_offsets(chunk["ids"], TOKEN_ID_DTYPE), table
                    )
                ),
            }
        )


def _write_shards(
    folder_uri: str, table_sum: int, segment_tokens: int, batches: Batches
) -> Batches:
    for shard, shard_batches in groupby(
        split_batches_by_key(batches, "shard"), itemgetter(0)
    ):
        filename = task_attempt_filename(f"shard-{shard:06d}", ".rans")
        segments = []
        with create_file(folder_uri, filename) as file:
            for _, batch in shard_batches:
                for row_slice in bounded_slices(
                    batch["n_tokens"].to_numpy(), segment_tokens
                ):
                    documents = batch[row_slice]
                    segments.append(
                        {
                            "shard": np.int32(shard),
                            "file": filename,
                            "offset": file.tell(),
                            "bytes": file.write(
                                _serialise_segment(documents, table_sum)
                            ),
                            "n_docs": len(documents),
                            "n_tokens": documents["n_tokens"].sum().as_py(),
                        }
                    )
        yield pa.RecordBatch.from_pylist(segments)


def _serialise_segment(documents: pa.RecordBatch, table_sum: int) -> bytes:
    words, offsets = to_values_and_offsets(documents["blocks"], rans.WORD_DTYPE)
    doc_ids = documents["doc_id"]
    columns = [
        doc_ids.fill_null(0),
        doc_ids.is_valid(),
        documents["n_tokens"],
        np.diff(offsets),
    ]
    doc_index = np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes()
    header = _SEGMENT_HEADER.pack(
        _MAGIC, table_sum, len(documents), zlib.crc32(doc_index)
    )
    return b"".join([header, doc_index, words])


def _read_segments(folder_uri: str, table: FrequencyTable, batches: Batches) -> Batches:
    for batch in batches:
        for segment in batch.to_pylist():
            with open_file(folder_uri, segment["file"]) as file:
                content = file.read_at(segment["bytes"], segment["offset"])
            try:
                if len(content) < segment["bytes"]:
                    raise CorruptTokensError("the file is cut short")
                yield _deserialise_segment(content, table, segment["first_token"])
            except CorruptTokensError as error:
                raise CorruptTokensError(
                    f"{segment['file']} at {segment['offset']}: {error}"
                ) from None


def _deserialise_segment(
    segment: bytes, table: FrequencyTable, first_token: int
) -> pa.RecordBatch:
    magic, table_checksum, n_docs, index_checksum = _SEGMENT_HEADER.unpack_from(segment)
    blocks_start = _SEGMENT_HEADER.size + n_docs * _DOCUMENT_DTYPE.itemsize
    doc_index = segment[_SEGMENT_HEADER.size : blocks_start]
    if (magic, table_checksum, index_checksum) != (
        _MAGIC,
        table.checksum,
        zlib.crc32(doc_index),
    ):
        raise CorruptTokensError("the segment header fails its checksums")
    documents = np.frombuffer(doc_index, _DOCUMENT_DTYPE)
    offsets = lengths_to_offsets(documents["n_tokens"])
    ids = rans.decode(
        np.frombuffer(segment, rans.WORD_DTYPE, offset=blocks_start), table
    )
    if len(ids) != offsets[-1]:
        raise CorruptTokensError("the blocks do not add up to the listed documents")
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["has_id"] == 0
            ),
            "start": first_token + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
    )
