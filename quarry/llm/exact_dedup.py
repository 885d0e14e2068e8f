"""Exact deduplication of documents by recipes of content-defined chunks.

A text is cut where its own bytes say so, which gives equal texts equal chunks. Each
chunk's content crosses the network once, to verify that its short identifier names that
content alone. After that only the ordered identifier lists, the recipes, are compared.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import steps, stored, utf8

#: Chunk sizes in bytes: least, most, and the binary logarithm of the usual distance of cuts.
LEAST, MOST, USUAL_LOG2 = 512, 16_384, 11
_BLANKS = bytes(0x20 if b == 0x20 or 0x09 <= b <= 0x0D else b for b in range(256))
_RUN = re.compile(rb"  +")


def normalised(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    text = text.translate(_BLANKS)
    return _RUN.sub(b" ", text) if b"  " in text else text


def chunks(text: bytes) -> list[bytes]:
    """Cut ``text`` where the hash of eight consecutive bytes is small, within the size limits."""
    if len(text) <= LEAST + 8:
        return [text]
    windows = np.ndarray((len(text) - 7,), "<u8", buffer=text, strides=(1,))
    small = (windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - USUAL_LOG2) == 0
    out, at = [], 0
    for cut in [*(np.flatnonzero(small) + 8).tolist(), len(text)]:
        while cut - at > MOST:
            out.append(text[at : at + MOST])
            at += MOST
        if cut - at >= LEAST or cut == len(text):
            out.append(text[at:cut])
            at = cut
    return out


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identifier_bytes: int = 16
) -> DataFrame:
    """Group documents whose texts are equal up to the length of white-space runs.

    Returns, for every row of ``docs``: ``id``, ``keep_id`` (the smallest id with that
    text), ``group_size``, ``kept`` (whether the row has the id that stays) and
    ``text_sha256`` of the normalised text. Null counts as an empty text. Rows that repeat
    an id count one by one, and are kept or dropped together; a null id is never chosen
    unless all ids of its group are null, and then ``keep_id`` is null and the rows stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def name(chunk: bytes) -> bytes:
        return hashlib.blake2b(chunk, digest_size=identifier_bytes).digest()

    def write_recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = [normalised(t) for t in utf8(batch.column(1))]
            digests = [hashlib.sha256(t).hexdigest() for t in texts]
            recipes = [b"".join(map(name, chunks(t))) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests), pa.array(recipes, pa.binary())], ["id", "text_sha256", "recipe"]
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = {chunk: None for t in utf8(batch.column(0)) for chunk in chunks(normalised(t))}
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(name, found), pa.binary()), pa.array(found, pa.binary())], ["identifier", "chunk"]
            )

    recipes = stored(rows.mapInArrow(write_recipes, f"id {id_type}, text_sha256 string, recipe binary"), "recipes")
    contents = rows.select("text").mapInArrow(cut, "identifier binary, chunk binary").distinct()
    ambiguous = stored(
        contents.groupBy("identifier").count().where("count > 1").select("identifier"), "ambiguous_identifiers"
    )
    if not ambiguous.isEmpty():
        unclear = _using(recipes, ambiguous, identifier_bytes)
        same_space = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
        by_text = rows.select("id", same_space.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
        by_text = by_text.join(unclear, "text_sha256", "left_semi")
        whole = by_text.select("id", "text_sha256", F.concat(F.lit("text:"), "text").cast("binary").alias("recipe"))
        recipes = stored(recipes.join(unclear, "text_sha256", "left_anti").unionByName(whole), "recipes")
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "groups")
    single = F.col("group_size").isNull()
    return recipes.join(groups, "recipe", "left").select(
        "id",
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(single, True).otherwise(F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def _using(recipes: DataFrame, identifiers: DataFrame, identifier_bytes: int) -> DataFrame:
    """The digests of texts whose recipes use one of ``identifiers``; these compare by whole text."""
    starts = F.sequence(F.lit(1), F.length("recipe"), F.lit(identifier_bytes))
    parts = F.transform(starts, lambda at: F.substring(F.col("recipe"), at, F.lit(identifier_bytes)))
    used = recipes.select("text_sha256", F.explode(parts).alias("identifier"))
    return stored(used.join(identifiers, "identifier", "left_semi").select("text_sha256").distinct(), "unclear")
