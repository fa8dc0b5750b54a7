"""File utilities for any Hadoop file system that Spark is configured for (HDFS, S3, local)."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import permutations
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a path's URI with scheme and authority, so it resolves identically on every node."""
    return _qualify_path(spark, path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file or has entries that Spark would not skip as hidden."""
    return is_file(spark, path) or _count_glob_matches(spark, f"{path}/[^_.]*") > 0


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if an output path holds anything but previous Spark output.

    Overwriting empties the directory, so a mistyped path could otherwise delete unrelated data.
    """
    unexpected_count = _count_glob_matches(spark, f"{folder}/*") - _count_glob_matches(
        spark, f"{folder}/{{part-,_,.}}*"
    )
    if unexpected_count or is_file(spark, folder):
        raise FileExistsError(f"{folder} holds files that are not an earlier output")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if paths are equal or nested, as one could overwrite another."""
    qualified_paths = [
        f"{_qualify_path(spark, path).toString().rstrip('/')}/" for path in paths
    ]
    for outer, inner in permutations(qualified_paths, 2):
        if inner.startswith(outer):
            raise FileExistsError(
                f"{inner} and {outer} overlap; each needs a place of its own"
            )


def require_valid_file_name(name: str) -> None:
    """Raise ``ValueError`` unless a name is a valid, non-hidden file or directory name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"a name has letters, digits, '_', '.' and '-': {name!r}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, such as run metadata or a model."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{source} could not be renamed to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def _qualify_path(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
