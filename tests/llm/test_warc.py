"""Test WARC round trips and check the merged capture index against an in-memory sort."""

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playworth.llm.capture_index import build_capture_index, url_key
from playworth.llm.loser_tree import merge_sorted_runs
from playworth.llm.warc import (
    fetch_payloads,
    read_archives,
    resolve_revisits,
    write_archives,
)
from playworth.llm.warc_records import (
    CorruptArchiveError,
    build_compressed_record,
    read_records,
)
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import generate_text

CRAWL_TIME = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "x" * 999


def make_pages_df(spark, rows):
    pages_df = make_df(spark, rows, page_id="bigint", url="string", html="string")
    return pages_df.withColumns(
        dict.fromkeys(["content", "payload", "original_url"], F.lit("clash"))
    )


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=9))
def test_loser_tree_merge_matches_builtin_sort(runs):
    assert list(merge_sorted_runs([iter(run) for run in runs])) == sorted(
        item for run in runs for item in run
    )


def test_edge_case_pages_round_trip(spark, spread_out, tmp_path):
    # The WARC record embedded in a page and the line break in a URL are synthetic test cases.
    nested_record = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    expected = [
        *[
            (page_id, f"http://hot.example/{page_id}", LARGE, 99)
            for page_id in range(40, 99)
        ],
        *[(99, "http://hot.example/", LARGE, None)] * 2,
        (None, None, LARGE, 99),
        (1, "http://a.example/\r\nWARC-Type: x", SMALL, None),
        (2, "", SMALL, None),
        (3, "http://a.example/ü", None, None),
        (4, None, "", None),
        (5, "http://a.example/", nested_record, None),
        (6, "http://a.example/", generate_text(1, 600_000), None),
    ]
    archive_dir = str(tmp_path)
    write_archives(
        make_pages_df(spark, [row[:3] for row in expected]),
        archive_dir,
        CRAWL_TIME,
        max_file_bytes=2_000,
    )
    resolved_df = resolve_revisits(
        build_capture_index(read_archives(spark, archive_dir))
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    payloads = [(html or "").encode() for _, _, html, _ in expected]
    assert Counter(collect_sorted(resolved_df, *columns)) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, _, refers_to), payload in zip(expected, payloads, strict=True)
    )
    fetched_rows = fetch_payloads(resolved_df, archive_dir).collect()
    assert Counter(bytes(row.payload) for row in fetched_rows) == Counter(payloads)
    assert len(list(tmp_path.glob("*.warc.gz"))) > 8


def test_writes_standard_gzipped_warc(spark, tmp_path):
    rows = [(1, "http://a.example/1", LARGE), (2, "http://a.example/2", LARGE)]
    write_archives(make_pages_df(spark, rows).coalesce(1), str(tmp_path), CRAWL_TIME)
    (archive,) = tmp_path.glob("*.warc.gz")
    content = gzip.decompress(archive.read_bytes()).decode()
    _, warcinfo, revisit, response = content.split("WARC/1.1\r\n")
    assert warcinfo.startswith("WARC-Type: warcinfo\r\n")
    assert "WARC-Date: 2026-01-02T03:04:05Z\r\n" in response
    assert response.endswith(f"{LARGE}\r\n\r\n")
    assert (
        "WARC-Refers-To-Target-URI: http://a.example/2\r\n" in revisit
        and LARGE not in revisit
    )
    stored_rows = collect_sorted(
        read_archives(spark, str(tmp_path), with_payload=True), "page_id", "payload"
    )
    assert stored_rows == [(1, None), (2, LARGE.encode())]


def test_read_records_rejects_corrupt_records():
    record = build_compressed_record({"WARC-Type": "resource"}, b"block", level=1)
    # Simulate truncation, an invalid gzip trailer and an incorrect Content-Length.
    wrong_length_record = gzip.compress(
        b"WARC/1.1\r\nContent-Length: 9\r\n\r\nblock\r\n\r\n"
    )
    for corrupt_record in (record[:-3], record[:-6] + bytes(6), wrong_length_record):
        with pytest.raises(CorruptArchiveError, match=f"at {len(record)}"):
            list(read_records(io.BytesIO(record + corrupt_record)))


def test_surt_key_canonicalises_urls(spark):
    expected_keys = {
        "https://www.Example.org:443/a/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://someone@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org/a/b": "org,example)/a/b",
        "": ")/",
    }
    urls_df = make_df(spark, zip(expected_keys), url="string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_capture_index_matches_in_memory_sort_with_skewed_url(spark, spread_out):
    rng = random.Random(0)
    hosts = [rng.choice(["hot", f"site{rng.randrange(60)}"]) for _ in range(1_500)]
    rows = [
        (f"http://{host}.example/", rng.randrange(-50, 50) * 10**7) for host in hosts
    ]
    captures_df = make_df(
        spark, [*rows, (None, None)], url="string", seconds="bigint"
    ).withColumns(
        {"captured_at": F.timestamp_seconds("seconds"), "visit": F.lit("clash")}
    )
    index_df = build_capture_index(
        captures_df, run_lines=90, range_lines=100, block_lines=2
    )

    expected = [(0, ")/", None, 1)]
    visit_counts = Counter()
    for url_key, seconds in sorted(
        (f"example,{host})/", row[1]) for host, row in zip(hosts, rows, strict=True)
    ):
        visit_counts[url_key] += 1
        expected.append((len(expected), url_key, seconds, visit_counts[url_key]))
    assert (
        collect_sorted(index_df, "position", "url_key", "seconds", "visit") == expected
    )
    max_partition_rows = (
        index_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < visit_counts["example,hot)/"] / 3
