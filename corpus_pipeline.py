"""The documents of a corpus made ready for training, stage by stage.

Each stage takes the rows that the one before it kept. All but the last return the columns
of ``documents``; the last returns the texts of the mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import labelled, line_dedup, mixing, phrase_index, set_join, toxicity
from quarry.llm.queries import LABEL_FOLDS, TOXIC_FROM
from quarry.llm.staging import fresh_name, stored
from quarry.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    labels = read_table(spark, base_dir, "labels")
    examples = labelled.sample(docs, labels, "toxic", toxicity.SAMPLE_ROWS, LABEL_FOLDS)
    score = fresh_name(docs, "toxicity")
    scored = labelled.with_scores(docs, toxicity.train, toxicity.score, examples, score)
    return scored.where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that earlier documents have, and drop documents of which nothing is left."""
    removed = fresh_name(docs, "lines_removed")
    kept = line_dedup.drop_repeated_lines(docs).where((F.col(removed) == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    groups = set_join.similar_documents(docs)
    others = stored(groups.where("id != component").select(F.col("id").alias("doc_id")), "near_duplicates")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark."""
    found = phrase_index.find_phrases(docs, read_table(spark, base_dir, "benchmark"))
    tainted = stored(found.where("size(hits) > 0").select(F.col("id").alias("doc_id")), "contaminated")
    return docs.join(tainted, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mix the sources to their target weights, as texts of equally many words."""
    _, spans = mixing.mix_sources(docs)
    return mixing.mixed_texts(docs, spans)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next starts."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
