"""Helpers for running this package's code in Spark tasks and for task-side file I/O."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from playworth.sources import files
from playworth.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = "playworth-tasks.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once, so they run the same code as the driver.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    context = spark.sparkContext
    with _SHIP_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(files.get_qualified_uri(spark, path))


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``transform`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(transform, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_output_dir(spark: SparkSession, folder: str) -> str:
    """Return the URI of an output folder, which must be missing or empty to prevent overwrites."""
    if files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return files.get_qualified_uri(spark, folder)


def task_attempt_filename(stem: str, extension: str) -> str:
    """Return a file name unique to the current task attempt.

    This keeps retried and speculative tasks from overwriting another attempt's file. The valid
    files are those listed in the manifest table, to which Spark commits one attempt per task.
    """
    return f"{stem}-{TaskContext.get().taskAttemptId()}{extension}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing from a task."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    return file_system.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads from a task."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")
