"""The corpus operators applied with production parameters to a folder of tables.

Each query takes ``(spark, base_dir)``, where ``base_dir`` holds the tables ``documents``,
``pages``, ``benchmark`` and ``labels`` as ``{name}.parquet``, and returns one row per row of
the table it judges.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    collocations,
    exact_dedup,
    html_text,
    labelled,
    lattice_lm,
    line_dedup,
    mixing,
    packing,
    phrase_index,
    quality,
    set_join,
    toxicity,
    url_rules,
)
from quarry.sources.tables import read_table

#: Which parts of the web the corpus leaves out, and exceptions from that.
URL_RULES = (
    url_rules.Rule("net", "/", block=True),
    url_rules.Rule("example.net", "/en/", block=False),
    url_rules.Rule("example.com", "/de/", block=True),
    url_rules.Rule("org", "/fr/", block=False),
)
#: One in so many labelled documents is kept from training the classifiers.
LABEL_FOLDS = 5
#: Scores from which on a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the url rules let into the corpus."""
    judged = url_rules.judge_urls(read_table(spark, base_dir, "pages"), URL_RULES)
    verdict = F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict")
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", verdict)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_text(read_table(spark, base_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark, and of which items."""
    documents, benchmark = (read_table(spark, base_dir, name) for name in ("documents", "benchmark"))
    found = phrase_index.find_phrases(documents, benchmark)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines that earlier text has."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "lines_removed", "text")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is under a subword model of the corpus."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = lattice_lm.score_corpus(read_table(spark, base_dir, "documents"), vocabulary)
    return found.withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probably each document is toxic."""
    return _classified(spark, base_dir, toxicity, "toxic", TOXIC_FROM)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probably each document is good text."""
    return _classified(spark, base_dir, quality, "quality", GOOD_FROM)


def _classified(spark: SparkSession, base_dir: str, model, label: str, least: float) -> DataFrame:
    documents, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    examples = labelled.sample(documents, labels, label, model.SAMPLE_ROWS, LABEL_FOLDS)
    scored = labelled.with_scores(documents.select("doc_id", "text"), model.train, model.score, examples, "score")
    return scored.select(
        "doc_id",
        labelled.held_out("doc_id", LABEL_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    found = set_join.similar_documents(read_table(spark, base_dir, "documents"), shingle_words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    sized, spans = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    taken = spans.groupBy("id").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the tokens of each document stand in training sequences of 4096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(read_table(spark, base_dir, "documents"), vocabulary, end_id=2)
    return packed.select(
        F.col("id").alias("doc_id"),
        "start",
        F.expr("octet_length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        F.col("sequence").alias("sequence_id"),
        "offset",
    )


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))
