"""Run a resumable sequence of pipeline stages over a corpus."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playworth.llm.queries import read_corpus_table
from playworth.sources import files

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


def run_stages(
    spark: SparkSession, stages: Stages, data_dir: str, folder: str
) -> DataFrame:
    """Apply the stages to the documents in ``data_dir`` and return the final stage's output.

    Each output is checkpointed as Parquet under its stage name in ``folder`` and read back, so an
    executor failure loses at most part of one stage. Outputs are renamed into place only when
    complete and are never recomputed, so a changed corpus needs a new folder. A folder containing
    unrelated files, or a run with different stages or ``data_dir``, raises ``FileExistsError``.
    """
    docs = read_corpus_table(spark, data_dir)
    stage_names = [name for name, _ in stages]
    _init_or_validate_run_dir(
        spark,
        folder,
        {"corpus": files.get_qualified_uri(spark, data_dir), "stages": stage_names},
    )
    for name, stage in stages:
        path = f"{folder}/{name}"
        if not files.exists(spark, path):
            with files.temporary_folder(spark, folder, "_unfinished") as staging_dir:
                stage(spark, docs, data_dir).write.parquet(
                    f"{staging_dir}/{name}", compression="zstd"
                )
                files.rename(spark, f"{staging_dir}/{name}", path)
        docs = spark.read.parquet(path)
    return docs


def _init_or_validate_run_dir(spark: SparkSession, folder: str, manifest: dict) -> None:
    manifest_path = f"{folder}/_run.json"
    if not files.has_data(spark, folder):
        files.write_json(spark, manifest_path, manifest)
    elif (
        not files.exists(spark, manifest_path)
        or files.read_json(spark, manifest_path) != manifest
    ):
        raise FileExistsError(f"{folder} holds files that are not from this run")
