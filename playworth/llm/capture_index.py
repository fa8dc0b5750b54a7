"""Index captures by URL key and timestamp using an external merge sort.

Each task sorts its captures into bounded runs and splits them into blocks at sampled range
boundaries (splitters). A shuffle co-locates the blocks of each key range, and a :mod:`.loser_tree`
merges them with one block per run in memory. This requires blocks to arrive in the order the merge
needs them, so they are sorted by the last line of the preceding block (Knuth's *forecasting*).

Splitters are full index lines, so a heavily captured URL can span multiple ranges.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playworth.functions.frames import preceding_frame
from playworth.llm import loser_tree
from playworth.llm.tasks import Batches, map_batches, get_shuffle_partitions
from playworth.sources.scratch import materialise

RUN_LINES = 2**17
RANGE_LINES = 2**20
BLOCK_LINES = 64

_SAMPLES_PER_RANGE = 24
_OUTPUT_BATCH_SIZE = 4096
_BLOCK_SCHEMA = (
    "key_range int, needed_after binary, run long, continues boolean, lines binary"
)


def url_key(url: Column) -> Column:
    """Canonicalise a URL to a SURT key, so variants match and a domain's pages sort together.

    ``https://www.Example.org:443/a/?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.
    """
    url_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    authority, path, query = (
        F.regexp_extract(F.lower(url), url_pattern, group) for group in (1, 2, 3)
    )
    host = F.regexp_replace(authority, r":\d*$", "")
    port = F.regexp_extract(authority, r":(?!80$|443$)\d+$", 0)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def build_capture_index(
    captures_df: DataFrame,
    run_lines: int = RUN_LINES,
    range_lines: int = RANGE_LINES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Number the captures from :func:`.warc.read_archives` (without payloads) in index order.

    The order is ``url_key``, then timestamp, then the other columns as text. ``position`` is the
    0-based global row number and ``visit`` the 1-based row number per key. Duplicates are numbered
    separately, and null URLs or timestamps sort first. Existing ``url_key``, ``position`` and
    ``visit`` columns are replaced.
    """
    captures_df = captures_df.drop("url_key", "position", "visit")
    lines_df = materialise(captures_df.select(_format_index_line().alias("line")))
    splitters = _sample_range_boundaries(lines_df, range_lines)
    build_blocks = partial(_build_sorted_blocks, splitters, run_lines, block_lines)
    blocks_df = (
        map_batches(lines_df, build_blocks, _BLOCK_SCHEMA)
        .repartitionById(len(splitters) + 1, "key_range")
        .sortWithinPartitions("key_range", "needed_after", "run")
    )
    schema = "key_range int, position long, visit long, url_key string, capture string"
    merged_df = materialise(map_batches(blocks_df, _merge_ranges, schema))
    visit_offset = F.when(
        F.col("url_key") == F.col("open_key"), F.col("open_visits")
    ).otherwise(0)
    return (
        merged_df.join(F.broadcast(_compute_range_offsets(merged_df)), "key_range")
        .withColumn("capture", F.from_json("capture", captures_df.schema))
        .select(
            "url_key",
            (F.col("lines_before") + F.col("position")).alias("position"),
            (visit_offset + F.col("visit")).alias("visit"),
            "capture.*",
        )
    )


def _format_index_line() -> Column:
    """Format a capture as ``<url key> <timestamp> <JSON>``, which sorts bytewise in index order."""
    key = F.regexp_replace(url_key(F.coalesce("url", F.lit(""))), r"[\x00-\x20]", "%20")
    # Add an offset so that all timestamps, including pre-1970 ones, are positive and fixed-width.
    timestamp = F.coalesce(F.unix_micros("captured_at") + 2 * 10**18, F.lit(0))
    return F.concat_ws(
        " ", key, timestamp.cast("string"), F.to_json(F.struct("*"))
    ).cast("binary")


def _sample_range_boundaries(lines_df: DataFrame, range_lines: int) -> list[bytes]:
    """Sample boundaries for one range per task, or more if ranges would exceed ``range_lines``."""
    num_lines = lines_df.count()
    num_ranges = max(
        get_shuffle_partitions(lines_df.sparkSession),
        math.ceil(num_lines / range_lines),
    )
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(num_lines, 1))
    sample = sorted(lines_df.sample(fraction, seed=0).toArrow()["line"].to_pylist())
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _build_sorted_blocks(
    splitters: list[bytes], run_lines: int, block_lines: int, batches: Batches
) -> Batches:
    lines = chain.from_iterable(batch["line"].tolist() for batch in batches)
    first_run_id = TaskContext.get().partitionId() << 32
    for run_id, unsorted_lines in enumerate(batched(lines, run_lines), first_run_id):
        rows = []
        for key_range, lines_in_range in groupby(
            sorted(unsorted_lines), partial(bisect_right, splitters)
        ):
            blocks = list(batched(lines_in_range, block_lines))
            needed_after = [b"", *(block[-1] for block in blocks)]
            for i, block in enumerate(blocks):
                has_next = i + 1 < len(blocks)
                rows.append(
                    (key_range, needed_after[i], run_id, has_next, b"\n".join(block))
                )
        key_ranges, *columns = zip(*rows, strict=True)
        names = ["key_range", "needed_after", "run", "continues", "lines"]
        yield pa.record_batch(
            [pa.array(key_ranges, pa.int32()), *map(pa.array, columns)], names
        )


def _merge_ranges(batches: Batches) -> Batches:
    blocks = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for key_range, range_blocks in groupby(blocks, itemgetter("key_range")):
        for rows in batched(
            _number_captures(
                loser_tree.merge_sorted_runs(_build_run_iterators(range_blocks))
            ),
            _OUTPUT_BATCH_SIZE,
        ):
            positions, visits, keys, captures = zip(*rows, strict=True)
            yield pa.record_batch(
                {
                    "key_range": pa.array([key_range] * len(rows), pa.int32()),
                    "position": positions,
                    "visit": visits,
                    "url_key": pa.array(keys, pa.string()),
                    "capture": pa.array(captures, pa.string()),
                }
            )


def _build_run_iterators(blocks: Iterator[dict]) -> list[Iterator[bytes]]:
    """Return a line iterator for each run in a range.

    Blocks are in forecast order, so a run that exhausts its block finds its next one at the head
    of the stream.
    """
    first_blocks, remaining_blocks = [], iter(())
    for block in blocks:
        if block["needed_after"]:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run_lines(block: dict) -> Iterator[bytes]:
        yield from block["lines"].split(b"\n")
        while block["continues"]:
            block = next(remaining_blocks)
            yield from block["lines"].split(b"\n")

    return [iter_run_lines(block) for block in first_blocks]


def _number_captures(lines: Iterator[bytes]) -> Iterator[tuple[int, int, bytes, bytes]]:
    last_key, visit = None, 0
    for position, line in enumerate(lines):
        key, _, capture = line.split(b" ", 2)
        last_key, visit = key, visit + 1 if key == last_key else 1
        yield position, visit, key, capture


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's line offset, plus the preceding URL key and its running visit count."""
    last_row = F.max(F.struct("position", "url_key", "visit"))
    range_ends_df = merged_df.groupBy("key_range").agg(last_row.alias("last"))
    range_window = Window.orderBy("key_range")
    cumulative_visits = F.sum("last.visit").over(
        Window.partitionBy("last.url_key").orderBy("key_range")
    )
    lines_before = F.sum(F.col("last.position") + 1).over(preceding_frame(range_window))
    return range_ends_df.withColumn("visits", cumulative_visits).select(
        "key_range",
        F.coalesce(lines_before, F.lit(0)).alias("lines_before"),
        F.lag("last.url_key").over(range_window).alias("open_key"),
        F.lag("visits").over(range_window).alias("open_visits"),
    )
