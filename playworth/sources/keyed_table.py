"""A merge-on-read Parquet result table that supports upserts and deletes.

Parquet files are immutable, and rewriting a large table for every small batch is wasteful.
Instead, each batch is written to its own version directory, and reads merge these change sets
with the base snapshot. Rows are hash-partitioned by key into *buckets*, so a batch reads, and
eventually compacts, only the buckets that it affects.

A version is visible only once it is committed, so an interrupted write leaves the previous state
readable and the next write reuses its version number.
"""

import json
import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playworth.functions.literals import create_empty_df
from playworth.operators.joins import join_dimension
from playworth.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(snapshot|changes)")
_DEFAULT_NUM_BUCKETS = 32
_LARGE_BATCH_FRACTION = 0.25
_LAYOUT_FILE = "_layout.json"
_MANIFEST_FILE = "_live.json"
_VERSION = "_version"
_DELETED = "_deleted"
_BUCKET = "key_bucket"

# Maps each bucket subdirectory to the version directories holding its current rows, oldest first.
_Manifest = dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table with one row per key, using null-safe key equality.

    Rows are bucketed by ``bucket_by``, a subset of the keys, or by all keys if it is empty. A new
    table gets one bucket per core, at least 32, capped at the number of shuffle partitions. A
    bucket with ``max_change_sets`` change sets is compacted before the next upsert. Old versions
    are never deleted; :meth:`superseded` lists those that are safe to remove.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    max_change_sets: int = 16

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an existing table, loading its schema and keys from the layout file."""
        layout = files.read_json(spark, f"{folder}/{_LAYOUT_FILE}")
        schema = StructType.fromJson(layout["schema"])
        return cls(spark, folder, schema, layout["keys"], layout["bucket_by"])

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch."""
        _, manifest = self._state()
        return self._current_rows(manifest, manifest)

    def is_new(self) -> bool:
        """Return whether the table has no stored rows, not even tombstones."""
        _, manifest = self._state()
        return not manifest

    def is_worth_replacing(self, batch_df: DataFrame) -> bool:
        """Return whether a batch affects every bucket and has at least 25% of the stored row count.

        Merging such a batch on read would cost each reader about as much as one full rewrite.
        """
        _, manifest = self._state()
        bucket_counts = dict(batch_df.groupBy(self._bucket()).count().collect())
        if manifest.keys() - {f"{_BUCKET}={bucket_id}" for bucket_id in bucket_counts}:
            return False
        paths = [
            f"{self.folder}/{name}/{bucket}"
            for bucket in manifest
            for name in manifest[bucket]
        ]
        stored_count = (
            self.spark.read.schema(self.schema).parquet(*paths).count() if paths else 0
        )
        return sum(bucket_counts.values()) >= stored_count * _LARGE_BATCH_FRACTION

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``lookup_df``, scanning only the relevant buckets.

        ``lookup_df`` must include the bucketing columns. All of its columns are used as join
        keys, and it is evaluated twice.
        """
        _, manifest = self._state()
        bucket_ids = (
            lookup_df.select(self._bucket()).distinct().collect() if manifest else []
        )
        current_df = self._current_rows(
            manifest,
            manifest.keys() & {f"{_BUCKET}={bucket_id}" for (bucket_id,) in bucket_ids},
        )
        return join_dimension(
            current_df,
            lookup_df.distinct(),
            lookup_df.columns,
            "left_semi",
            null_safe=True,
        )

    def upsert(self, df: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Upsert a batch with one row per key, deleting the keys for which ``deleted`` is true.

        The operation is idempotent. Returns the batch read back from storage, so that callers
        can reuse it without recomputing it.
        """
        version, manifest = self._state()
        if buckets_to_compact := {
            bucket
            for bucket in manifest
            if len(manifest[bucket]) > self.max_change_sets
        }:
            base_manifest = {
                bucket: manifest[bucket]
                for bucket in manifest.keys() - buckets_to_compact
            }
            self._write(
                self._current_rows(manifest, buckets_to_compact),
                version + 1,
                "snapshot",
                base_manifest,
            )
            version, manifest = self._state()
        return self._write(
            df, version + 1, "changes" if manifest else "snapshot", manifest, deleted
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's contents with ``df``, which must have one row per key."""
        version, _ = self._state()
        return self._write(df, version + 1, "snapshot", {})

    def superseded(self) -> list[str]:
        """List the unreferenced version directories that a retention job may delete."""
        version, manifest = self._state()
        referenced_dirs = set(chain(*manifest.values()))
        older_dirs = [
            name for name in self._folders() if _parse_version(name) < version
        ]
        return [
            f"{self.folder}/{name}"
            for name in older_dirs
            if name not in referenced_dirs
        ]

    @cached_property
    def _buckets(self) -> int:
        """The number of buckets, which is fixed when the table is first written."""
        layout_path = f"{self.folder}/{_LAYOUT_FILE}"
        if not self._folders():
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            num_cores = self.spark.sparkContext.defaultParallelism
            layout = {
                "keys": list(self.keys),
                "bucket_by": list(self.bucket_by),
                "buckets": min(
                    shuffle_partitions, max(num_cores, _DEFAULT_NUM_BUCKETS)
                ),
                "schema": self.schema.jsonValue(),
            }
            files.write_json(self.spark, layout_path, layout)
        return files.read_json(self.spark, layout_path)["buckets"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.bucket_by or self.keys)), F.lit(self._buckets))

    def _folders(self) -> list[str]:
        return list(
            filter(
                _VERSION_FOLDER_PATTERN.fullmatch,
                files.list_child_names(self.spark, self.folder),
            )
        )

    def _state(self) -> tuple[int, _Manifest]:
        """Return the latest committed version number and its manifest."""
        for name in reversed(self._folders()):
            path = f"{self.folder}/{name}"
            with suppress(FileNotFoundError, json.JSONDecodeError):
                if files.exists(self.spark, f"{path}/_SUCCESS"):
                    return _parse_version(name), files.read_json(
                        self.spark, f"{path}/{_MANIFEST_FILE}"
                    )
        return 0, {}

    def _current_rows(self, manifest: _Manifest, buckets: Iterable[str]) -> DataFrame:
        bucket_paths = [
            [f"{self.folder}/{name}/{bucket}" for name in manifest[bucket]]
            for bucket in buckets
        ]
        if not bucket_paths:
            return create_empty_df(self.spark, self.schema)
        storage_schema = (
            StructType(list(self.schema)).add(_VERSION, "long").add(_DELETED, "boolean")
        )
        df = self.spark.read.schema(storage_schema).parquet(
            *[base_path for base_path, *_ in bucket_paths]
        )
        if change_paths := [
            path for _, *later_paths in bucket_paths for path in later_paths
        ]:
            changes_df = self.spark.read.schema(storage_schema).parquet(*change_paths)
            # Lead with the key hash: sorting is fast only if the first column has high cardinality.
            latest_changes_df = (
                changes_df.groupBy(F.hash(*self.keys), *self.keys)
                .agg(F.max_by(F.struct(*df.columns), _VERSION).alias("row"))
                .select("row.*")
            )
            unchanged_df = join_dimension(
                df,
                changes_df.select(*self.keys),
                self.keys,
                "left_anti",
                null_safe=True,
            )
            df = unchanged_df.unionByName(latest_changes_df)
        return df.where(~F.col(_DELETED)).drop(_VERSION, _DELETED)

    def _write(
        self,
        df: DataFrame,
        version: int,
        kind: str,
        base_manifest: _Manifest,
        deleted: Column | None = None,
    ) -> DataFrame:
        version_dir = f"{version:010d}-{kind}"
        path = f"{self.folder}/{version_dir}"
        metadata_columns = {
            _VERSION: F.lit(version).cast("bigint"),
            _DELETED: F.lit(False) if deleted is None else deleted.eqNullSafe(True),
            _BUCKET: self._bucket(),
        }
        # Rebalance so that a small bucket gets one file and a large one is split across tasks.
        writer = (
            df.withColumns(metadata_columns)
            .hint("rebalance", _BUCKET)
            .write.partitionBy(_BUCKET)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )
        written_buckets = [
            name
            for name in files.list_child_names(self.spark, path)
            if name.startswith(_BUCKET)
        ]
        manifest = base_manifest | {
            bucket: [*base_manifest.get(bucket, ()), version_dir]
            for bucket in written_buckets
        }
        files.write_json(self.spark, f"{path}/{_MANIFEST_FILE}", manifest)
        return self.spark.read.schema(self.schema).parquet(path).drop(_BUCKET)


def _parse_version(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])
