"""Test resuming a staged run after a failure."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playworth.llm.staged_run import run_stages
from tests.helpers import collect_sorted
from tests.llm.corpora import run_corpus_sql


def even_ids(spark, docs, data_dir):
    return docs.where("doc_id % 2 = 0")


def ids_alone(spark, docs, data_dir):
    return docs.select("doc_id")


def failing(spark, docs, data_dir):
    return docs.select(F.raise_error(F.lit("stopped")).cast("long").alias("doc_id"))


def test_failed_run_resumes_at_first_incomplete_stage(spark, tiny_dir, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark, [("first", even_ids), ("second", failing)], tiny_dir, str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == ["first"]

    result_df = run_stages(
        spark, [("first", failing), ("second", ids_alone)], tiny_dir, str(tmp_path)
    )
    expected = run_corpus_sql(
        "SELECT doc_id FROM documents WHERE doc_id % 2 = 0 ORDER BY 1", tiny_dir
    )
    assert collect_sorted(result_df) == expected.fetchall()


def test_rejects_output_directory_of_another_run(spark, tiny_dir, sample_dir, tmp_path):
    stages = [("first", ids_alone)]
    run_dir = str(tmp_path / "run")
    run_stages(spark, stages, tiny_dir, run_dir)
    for conflicting_args in [
        (stages, sample_dir, run_dir),
        ([("earlier", even_ids), *stages], tiny_dir, run_dir),
        (stages, tiny_dir, str(tmp_path)),
    ]:
        with pytest.raises(FileExistsError, match="not from this run"):
            run_stages(spark, *conflicting_args)
