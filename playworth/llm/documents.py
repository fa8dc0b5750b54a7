"""Helpers for reading ``doc_id`` and ``text`` and joining filter decisions back to documents.

Unless an operator documents otherwise:

* Null text is treated as empty, and invalid UTF-8 bytes become U+FFFD. Text is never truncated.
* Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
* Other columns are ignored regardless of their names. Filters pass them through unchanged.
* Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(sanitise_text()).alias("text_hash")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitised ``text``."""
    return docs.select(document_id(), sanitise_text().alias("text"))


def filter_kept_documents(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` and ``text_hash`` are marked ``kept`` in ``decisions_df``.

    Rows with the same id and text are deduplicated, keeping the first when ordered by the other
    columns cast to string.
    """
    columns = docs.columns
    # Positional aliases avoid name collisions between the caller's columns and those added here.
    aliases = [f"column_{i}" for i in range(len(columns))]
    tiebreak_cols = [
        alias for alias, name in zip(aliases, columns, strict=True) if name != "text"
    ]
    # A non-null string join key lets the window and the join share one shuffle.
    keyed_df = docs.select(F.concat_ws(":", document_id(), text_hash()), "*").toDF(
        "key", *aliases
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.struct(*tiebreak_cols).cast("string")
    )
    kept_keys_df = decisions_df.where("kept").select(
        F.concat_ws(":", "doc_id", "text_hash").alias("key")
    )
    return (
        keyed_df.withColumn("repeat", F.row_number().over(dedup_window))
        .where(F.col("repeat") == 1)
        .join(kept_keys_df, "key", "left_semi")
        .select(*aliases)
        .toDF(*columns)
    )
