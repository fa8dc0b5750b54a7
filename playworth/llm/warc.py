"""Write web pages to WARC archives, deduplicated with revisit records, and read them back.

An archive folder contains ``*.warc.gz`` files and ``manifest``, a Parquet table that lists them.
Files missing from the manifest are orphans of failed task attempts and are not part of the archive.
"""

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.llm.arrays import CHUNK_BYTES, iter_chunks
from playworth.llm.documents import sanitise_text
from playworth.llm.tasks import (
    Batches,
    task_attempt_filename,
    prepare_output_dir,
    create_file,
    map_batches,
    open_file,
)
from playworth.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    build_compressed_record,
    read_records,
)
from playworth.operators.joins import broadcast_if_small, join_dimension
from playworth.sources import files
from playworth.sources.scratch import materialise

MIN_REVISIT_BYTES = 1000
MAX_FILE_BYTES = 2**30

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_WARCINFO_BLOCK = b"software: playworth\r\nformat: WARC File Format 1.1\r\n"
# RFC 3986 reserved characters and the percent sign are not percent-encoded in URLs.
_URL_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_PLACEHOLDER_URL = "about:blank"
_COMPRESSION_LEVEL = 4

_CAPTURE_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_CAPTURE_SCHEMA = ", ".join(
    f"{field.name} {'long' if field.type == pa.int64() else 'string'}"
    for field in _CAPTURE_ARROW_SCHEMA
)


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new shared folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response and the others as revisits of it. Record timestamps come
    from ``time_column``, falling back to ``crawled_at``. Files roll over once they reach
    ``max_file_bytes``.

    Null html becomes an empty payload and a null url becomes ``about:blank``; invalid URL
    characters are percent-encoded. A null ``page_id`` sorts lowest. Duplicate rows are written as
    identical records. Other columns are ignored, and empty input produces no WARC files.
    """
    folder_uri = prepare_output_dir(pages.sparkSession, folder)
    page_seconds = (
        F.unix_seconds(F.col(time_column).cast("timestamp"))
        if time_column
        else F.lit(None)
    )
    normalised = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(
            F.make_valid_utf8(F.col("url").cast("string")), F.lit(_PLACEHOLDER_URL)
        ).alias("url"),
        F.coalesce(page_seconds, F.lit(int(crawled_at.timestamp()))).alias("seconds"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    key_cols = ("page_id", "url", "seconds")
    originals = materialise(
        normalised.where(F.length("payload") >= min_revisit_bytes)
        .select("content", *key_cols)
        .groupBy("content")
        .agg(F.max(F.struct(*key_cols)).alias("page"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            "content",
            *[F.col("page")[name].alias(f"original_{name}") for name in key_cols],
        )
    )
    with_originals = join_dimension(
        normalised, broadcast_if_small(originals), ["content"]
    ).drop("content")
    write_partition = partial(_write_files, folder_uri, max_file_bytes)
    manifest = map_batches(
        with_originals, write_partition, "file string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Read an archive folder as one *capture* per response or revisit record, with its byte range.

    Each response's payload is verified against ``payload_digest``, an unprefixed hex SHA-1;
    corruption raises :class:`.warc_records.CorruptArchiveError` in the task. Revisits have no
    ``payload_bytes`` or ``payload`` of their own; see :func:`resolve_revisits`.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    read_partition = partial(
        _read_files, files.get_qualified_uri(spark, folder), with_payload
    )
    captures = map_batches(
        partitioned_by_file,
        read_partition,
        _CAPTURE_SCHEMA + ", payload binary" * with_payload,
    )
    return captures.withColumn("captured_at", F.col("captured_at").cast("timestamp"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to the response it refers to. ``captures`` should be cheap to rescan.

    ``refers_to`` is that response's ``page_id``, and null for a response. ``payload_bytes`` becomes
    the size of the full payload, stored in the record at ``payload_file``, ``payload_offset`` and
    ``payload_length``. All of these are null for a revisit whose response is missing.
    """
    location_cols = ("file", "offset", "length")
    source_struct = F.struct("page_id", "payload_bytes", *location_cols)
    is_revisit = F.col("record_type") == REVISIT
    revisits = captures.where(is_revisit)
    responses = captures.where(~is_revisit)
    referenced_responses = (
        responses.select(
            F.col("record_id").alias("refers_to_record"), source_struct.alias("source")
        )
        .join(
            revisits.select("refers_to_record").distinct(),
            "refers_to_record",
            "left_semi",
        )
        .groupBy("refers_to_record")
        .agg(F.min("source").alias("source"))
    )
    with_source = responses.withColumn("source", source_struct).unionByName(
        join_dimension(revisits, referenced_responses, ["refers_to_record"])
    )
    return with_source.withColumns(
        {
            "payload_bytes": F.col("source.payload_bytes"),
            "refers_to": F.when(is_revisit, F.col("source.page_id")),
            **{f"payload_{name}": F.col("source")[name] for name in location_cols},
        }
    ).drop("source")


def fetch_payloads(resolved: DataFrame, folder: str) -> DataFrame:
    """Return ``record_id`` and the full ``payload`` of resolved captures, one range read each."""
    location_cols = ["payload_file", "payload_offset", "payload_length"]
    locations = (
        resolved.select("record_id", *location_cols)
        .dropna()
        .sortWithinPartitions(*location_cols)
    )
    fetch_partition = partial(
        _fetch_payload_batches, files.get_qualified_uri(resolved.sparkSession, folder)
    )
    return map_batches(locations, fetch_partition, "record_id string, payload binary")


def _write_files(folder_uri: str, max_file_bytes: int, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in iter_chunks(batches, "payload")
    )
    for file_index, first_page in zip(count(), pages):
        filename = task_attempt_filename(
            f"part-{TaskContext.get().partitionId():06d}-{file_index}", ".warc.gz"
        )
        with create_file(folder_uri, filename) as file:
            file.write(_build_warcinfo_record(filename, first_page["seconds"]))
            record_count = 0
            for page in chain([first_page], pages):
                file.write(_build_page_record(page))
                record_count += 1
                if file.tell() >= max_file_bytes:
                    break
            file_size = file.tell()
        yield pa.record_batch(
            {"file": [filename], "records": [record_count], "bytes": [file_size]}
        )


def _build_warcinfo_record(filename: str, epoch_seconds: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename, epoch_seconds),
        "WARC-Date": _format_warc_date(epoch_seconds),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return build_compressed_record(fields, _WARCINFO_BLOCK, _COMPRESSION_LEVEL)


def _build_page_record(page: dict) -> bytes:
    payload = page["payload"]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    page_key = (page["page_id"], page["url"], page["seconds"])
    original_key = (
        page["original_page_id"],
        page["original_url"],
        page["original_seconds"],
    )
    fields = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _make_record_id(*page_key, digest),
        "WARC-Date": _format_warc_date(page["seconds"]),
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if page["original_url"] is None or original_key == page_key:
        return build_compressed_record(
            fields, http_header + payload, _COMPRESSION_LEVEL
        )
    fields |= {
        "WARC-Type": REVISIT,
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*original_key, digest),
        "WARC-Refers-To-Target-URI": quote(page["original_url"], _URL_SAFE_CHARS),
        "WARC-Refers-To-Date": _format_warc_date(page["original_seconds"]),
    }
    return build_compressed_record(fields, http_header, _COMPRESSION_LEVEL)


def _make_record_id(*parts: object) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(parts))}>"


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _read_files(folder_uri: str, with_payload: bool, batches: Batches) -> Batches:
    schema = (
        _CAPTURE_ARROW_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _CAPTURE_ARROW_SCHEMA
    )
    for filename in chain.from_iterable(batch["file"].tolist() for batch in batches):
        with open_file(folder_uri, filename) as file:
            records = read_records(file)
            pages = (
                record
                for record in records
                if record.fields.get("warc-type") in (RESPONSE, REVISIT)
            )
            try:
                yield from _batch_rows(
                    (_parse_capture(filename, record) for record in pages), schema
                )
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{filename}: {error}") from None


def _parse_capture(filename: str, record: WarcRecord) -> dict:
    fields = record.fields
    payload = record.payload if fields["warc-type"] == RESPONSE else None
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise CorruptArchiveError(
            f"the payload at {record.offset} does not match its digest"
        )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "captured_at": fields["warc-date"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest.hex(),
        "payload_bytes": None if payload is None else len(payload),
        "file": filename,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }


def _fetch_payload_batches(folder_uri: str, batches: Batches) -> Batches:
    schema = pa.schema({"record_id": pa.string(), "payload": pa.binary()})
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, rows in groupby(locations, itemgetter("payload_file")):
        with open_file(folder_uri, filename) as file:
            yield from _batch_rows((_with_payload(file, row) for row in rows), schema)


def _with_payload(file: pa.NativeFile, row: dict) -> dict:
    (record,) = read_records(
        io.BytesIO(file.read_at(row["payload_length"], row["payload_offset"]))
    )
    return row | {"payload": record.payload}


def _batch_rows(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    """Batch rows to about ``CHUNK_BYTES``, estimating each row as its payload size plus 1 KiB."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 2**10
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
