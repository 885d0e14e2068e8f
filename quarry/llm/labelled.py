"""Training a text classifier on labelled documents and scoring all documents with it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import bound_batches, utf8


def held_out(id_col: str, folds: int):
    """Whether a row's labels are kept from training: one fold of ``folds``, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))


def sample(
    docs: DataFrame, labels: DataFrame, label_col: str, rows: int, folds: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[bytes], list[int]]:
    """Texts and labels (0 or 1) of at most ``rows`` labelled documents that aren't held out.

    Which ones is decided by a hash of their ids, so it is the same in every run. Null
    labels and labels of missing documents are passed over.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1)).where(~held_out("id", folds))
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = texts.join(F.broadcast(known), "id").select("id", "text", "label").toArrow().sort_by("id")
    return utf8(found.column("text").combine_chunks()), found.column("label").to_pylist()


def with_scores(
    docs: DataFrame,
    train: Callable[[Sequence[bytes], Sequence[int]], tuple[Any, ...]],
    score: Callable[..., float],
    examples: tuple[list[bytes], list[int]],
    name: str,
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with a column ``name``: the score (0 to 1) of each whole text, and of nothing else.

    Null texts are scored as empty ones. Without examples of both classes there is nothing
    to tell apart, and every score is the share of class 1 among the examples, or 0.5.
    """
    texts, labels = examples
    if len(set(labels)) < 2:
        return docs.withColumn(name, F.lit(float(labels[0]) if labels else 0.5))
    model = train(texts, labels)
    bound_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        return pa.array([score(text, *model) for text in utf8(column)], pa.float64())

    return docs.withColumn(name, scores(F.coalesce(text_col, F.lit(""))))
