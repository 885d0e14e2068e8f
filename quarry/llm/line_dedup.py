"""Removal of repeated passages, found as overlapping windows of three lines."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import fresh_name, steps, stored, utf8

#: Consecutive lines that make a window.
WINDOW_LINES = 3


def windows(text: bytes) -> tuple[list[bytes], list[int], list[bytes]]:
    """A text's lines, the places of those that aren't blank, and a digest per window of them.

    Lines count as equal when they differ only in white space around them.
    """
    lines = text.split(b"\n")
    stripped = [line.strip() for line in lines]
    filled = [k for k, line in enumerate(stripped) if line]
    digests = [
        hashlib.blake2b(b"\n".join([stripped[k] for k in filled[at : at + WINDOW_LINES]]), digest_size=16).digest()
        for at in range(len(filled) - WINDOW_LINES + 1)
    ]
    return lines, filled, digests


def without_windows(text: bytes, repeated: set[int]) -> tuple[bytes, int]:
    """``text`` without the lines of the windows at ``repeated`` and of those that it repeats itself.

    Returns the rest and the number of lines removed. Overlapping windows are merged before
    lines go, and blank lines between two removed lines go with them.
    """
    lines, filled, digests = windows(text)
    seen: set[bytes] = set()
    covered: set[int] = set()
    for at, digest in enumerate(digests):
        if digest in seen or at in repeated:
            covered.update(range(at, at + WINDOW_LINES))
        seen.add(digest)
    if not covered:
        return text, 0
    gone = {filled[k] for k in covered}
    for k in covered:
        if k + 1 in covered:
            gone.update(range(filled[k], filled[k + 1]))
    return b"\n".join([line for k, line in enumerate(lines) if k not in gone]), len(covered)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every later occurrence of a window of three lines from the corpus.

    The first occurrence, by document id and then place in the text, stays. Each line that
    is removed still stands somewhere earlier in the corpus, so no wording is lost. Returns
    ``docs`` with all its columns, the text replaced, plus ``lines_removed`` (with
    underscores appended if ``docs`` has such a column).

    Texts of fewer than three lines have no window and stay as they are, as do null texts.
    A document whose lines all repeat ends up with an empty text. Rows that repeat an id,
    or have none, lose only what repeats within them or in documents of smaller ids.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    id_type = rows.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = [windows(text)[2] for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["id", "windows"])

    found = stored(rows.mapInArrow(find, f"id {id_type}, windows array<binary>").where("size(windows) > 0"), "windows")
    each = found.select("id", F.posexplode("windows").alias("at", "window"))
    repeats = each.groupBy("window").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    repeats = stored(repeats.where("n > 1").select("window", "first_id"), "repeated_windows")
    later = each.join(repeats, "window").where("id > first_id")

    key, places = fresh_name(docs, "repeats_of"), fresh_name(docs, "repeats_at")
    later = later.groupBy(F.col("id").alias(key)).agg(F.collect_set("at").alias(places))

    @F.arrow_udf("struct<text string, removed int>")
    def rewrite(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        done = []
        for text, places in zip(texts.cast(pa.binary()), repeated, strict=True):
            rest, removed = without_windows(text.as_py() or b"", set(places.as_py() or ()))
            done.append({"text": rest.decode() if text.is_valid else None, "removed": removed})
        return pa.array(done, pa.struct([("text", pa.string()), ("removed", pa.int32())]))

    result, count = fresh_name(docs, "rewritten"), fresh_name(docs, "lines_removed")
    rewritten = docs.join(later, docs[id_col] == F.col(key), "left").withColumn(result, rewrite(docs[text_col], places))
    return rewritten.select(
        *[F.col(f"{result}.text").alias(c) if c == text_col else docs[c] for c in docs.columns],
        F.col(f"{result}.removed").alias(count),
    )
