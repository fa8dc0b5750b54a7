"""Shared classifier utilities: bounded sampling, the logistic function and executor scoring."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playworth.llm.arrays import chunk_slices, iter_chunks
from playworth.llm.documents import document_id, sanitise_text
from playworth.llm.features import CsrMatrix
from playworth.llm.tasks import Batches, map_batches, ship_package
from playworth.sources.scratch import materialise


@dataclass(frozen=True)
class TrainingSample:
    """Sampled training rows, and the fraction of positives among all labelled rows."""

    rows: DataFrame
    positive_share: float

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the original class distribution."""
        positive_weight = self.positive_share / max(np.count_nonzero(labels), 1)
        negative_weight = (1 - self.positive_share) / max(np.count_nonzero(~labels), 1)
        return np.where(labels, positive_weight, negative_weight) * len(labels)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    *doc_cols: Column,
    **extra_cols: Column,
) -> TrainingSample:
    """Sample at most ``max_rows`` documents with a 0/1 ``label_col``, up to half from each class.

    The result has ``doc_id``, ``text``, a boolean ``label``, ``doc_cols`` from ``docs`` and
    ``extra_cols`` from ``labels``. Rows are sampled by a hash of the id, so the result does not
    depend on partitioning. Both tables are deduplicated on ``doc_id``, keeping the greatest row.
    """
    if max_rows < 2:
        raise ValueError("a sample needs room for both classes")
    label_struct = F.struct(
        (F.col(label_col).cast("int") == 1).alias("label"),
        *[extra_cols[name].alias(name) for name in extra_cols],
    )
    valid_labels = materialise(
        labels.where(F.col(label_col).cast("int").isin(0, 1))
        .groupBy(document_id())
        .agg(F.max(label_struct).alias("marks"))
        .join(docs.select(document_id()), "doc_id", "left_semi")
        .select("doc_id", "marks.*")
    )
    (positive_share,) = valid_labels.agg(F.avg(F.col("label").cast("int"))).first()
    positives, negatives = (
        valid_labels.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for value in (True, False)
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    sampled = (
        docs.select(document_id(), sanitise_text().alias("text"), *doc_cols)
        .join(F.broadcast(positives.union(negatives)), "doc_id")
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where(F.col("repeat") == 1)
        .drop("repeat")
    )
    return TrainingSample(sampled, positive_share or 0.0)


def collect_examples(
    sampled: DataFrame, featurise: Callable[[pa.RecordBatch], CsrMatrix]
) -> tuple[CsrMatrix, list]:
    """Collect the features and ``label`` of a bounded sample to the driver, sorted by id."""

    def featurise_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "text"):
            features = featurise(chunk).to_arrow()
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "label": chunk["label"], **features}
            )

    label_type = sampled.schema["label"].dataType.simpleString()
    schema = f"doc_id long, label {label_type}, columns array<int>, values array<float>"
    table = map_batches(sampled, featurise_batches, schema).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    return CsrMatrix.from_arrow(table, order), table["label"].take(order).to_pylist()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def score_column(
    spark: SparkSession,
    score_fn: Callable[..., pa.Array],
    result_type: str,
    *input_cols: Column,
) -> Column:
    """Apply ``score_fn(texts, *input_cols)`` as an Arrow UDF, on bounded chunks of whole texts."""

    def score_batch(*columns: pa.Array) -> pa.Array:
        slices = chunk_slices(columns[0])
        return pa.concat_arrays(
            [score_fn(*[column[rows] for column in columns]) for rows in slices]
        )

    ship_package(spark)
    return F.arrow_udf(score_batch, result_type)(sanitise_text(), *input_cols)
