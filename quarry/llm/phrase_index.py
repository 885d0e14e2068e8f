"""Benchmark passages in a corpus, found through a positional inverted index.

The index stores, for each document, the places of every word that the benchmark uses, list
by list. A phrase is looked up from its rarest word: that word's list, shifted by its place
in the phrase, gives the possible starts, and each further word's shifted list thins them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import steps, stored, utf8
from quarry.llm.words import ALPHANUMERIC, words

#: Bytes of benchmark text that are looked up at once; more is looked up part by part.
PART_BYTES = 8 << 20


class Phrases(NamedTuple):
    """Phrases as rows of term numbers, -1 beyond a phrase's end; ``items`` tells whose they are."""

    terms: np.ndarray
    items: np.ndarray
    vocabulary: np.ndarray


def phrases(texts: list[bytes], length: int) -> Phrases:
    """All windows of ``length`` words of each text; of a shorter text, all its words."""
    found = words(texts, ALPHANUMERIC)
    vocabulary, terms = np.unique(found.hashes, return_inverse=True)
    terms = np.concatenate([terms, np.full(length, -1)])
    rows, items = [np.empty((0, length), np.int64)], []
    for item, (start, end) in enumerate(zip(found.offsets[:-1], found.offsets[1:], strict=True)):
        if end > start:
            starts = np.arange(start, max(end - length, start) + 1)
            window = terms[starts[:, None] + np.arange(length)]
            window[:, max(0, end - start) :] = -1
            rows.append(window)
            items += [item] * len(starts)
    return Phrases(np.concatenate(rows), np.array(items, np.int64), vocabulary)


def find_phrases(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    length: int = 10,
    near: int = 15,
) -> DataFrame:
    """Find where windows of ``length`` consecutive words of ``items`` occur in ``docs``.

    Words are runs of ASCII letters and digits and of anything beyond ASCII, with A-Z
    lower-cased. Returns one row per row of ``docs``: ``id``, ``n_words``, ``hits`` (places
    of the words inside an exact occurrence, in order), ``items`` (ids, as strings, of the
    items with an exact occurrence) and ``near_items`` (those with a window all of whose
    words stand, in any order, within ``near`` words of its rarest one).

    Null and empty texts have no words and match nothing, on either side. An item whose id
    is null hits words but is not listed; items that share an id are listed once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tests = items.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    tests = tests.where("length(text) > 0")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    found = None
    for part in range(parts):
        chosen = tests.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()  # about PART_BYTES
        one = _find_part(rows, [r.id for r in chosen], phrases([r.text.encode() for r in chosen], length), near)
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        merged = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))) for c in ("hits", "items", "near_items")}
        found = found.groupBy("row", "id", "n_words").agg(*[v.alias(k) for k, v in merged.items()])
    return found.drop("row")


def _find_part(rows: DataFrame, names: list[str | None], sought: Phrases, near: int) -> DataFrame:
    id_type = rows.schema["id"].dataType.simpleString()
    vocabulary = sought.vocabulary

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = words(utf8(batch.column(1)), ALPHANUMERIC)
            term = np.searchsorted(vocabulary, found.hashes)
            known = np.flatnonzero(vocabulary[np.minimum(term, len(vocabulary) - 1)] == found.hashes) if len(vocabulary) else []
            known = np.asarray(known, np.int64)
            doc = np.searchsorted(found.offsets, known, side="right") - 1
            order = np.lexsort((known, term[known], doc))
            known, doc = known[order], doc[order]
            ends = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [(term[known]).astype(np.int32), (known - found.offsets[doc]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(found.offsets))]
                + [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in lists],
                ["id", "n_words", "terms", "places"],
            )

    schema = f"id {id_type}, n_words long, terms array<int>, places array<int>"
    index = stored(rows.mapInArrow(post, schema).withColumn("row", F.monotonically_increasing_id()), "postings")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n  # a row per word of this part of the benchmark
    rarest = np.argsort(np.where(sought.terms >= 0, np.append(counts, 0)[sought.terms], np.iinfo(np.int64).max), axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            lengths = batch.column(1).to_numpy()
            hit, exact, close = match(sought, rarest, lengths, *_flat(batch), near)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(4), hit, *(_named(x, names, len(lengths)) for x in (exact, close))],
                ["id", "n_words", "row", "hits", "items", "near_items"],
            )

    return index.mapInArrow(
        search, f"id {id_type}, n_words long, row long, hits array<int>, items array<string>, near_items array<string>"
    )


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The postings of a batch of documents: document, term and place."""
    terms, places = batch.column(2), batch.column(3)
    doc = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(terms).to_numpy())
    return doc, terms.flatten().to_numpy().astype(np.int64), places.flatten().to_numpy()


def _named(pairs: np.ndarray, names: list[str | None], rows: int) -> pa.Array:
    out: list[set[str]] = [set() for _ in range(rows)]
    for doc, item in pairs.tolist():
        if names[item] is not None:
            out[doc].add(names[item])
    return pa.array([sorted(x) for x in out], pa.list_(pa.string()))


def match(
    sought: Phrases,
    rarest: np.ndarray,
    lengths: np.ndarray,
    doc: np.ndarray,
    term: np.ndarray,
    place: np.ndarray,
    near: int,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Look all phrases up in the postings of some documents.

    ``rarest`` orders each phrase's words by how rare they are. Returns the words hit, by
    document, and the (document, item) pairs of exact and of near occurrences.
    """
    room = sought.terms.shape[1] + near + 1  # between documents, so that no match spans two
    base = np.concatenate(([0], np.cumsum(lengths + room)))
    at = base[doc] + place
    # A list per term, one after the other; a place in the whole is found by binary search.
    width = np.int64(base[-1] + room)
    lists = np.sort(term * width + at)
    phrase = np.arange(len(sought.terms))
    first = sought.terms[phrase, rarest[:, 0]] if len(phrase) else phrase
    low, high = np.searchsorted(lists, first * width), np.searchsorted(lists, (first + 1) * width)
    phrase = np.repeat(phrase, high - low)
    anchor = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - high, high - low)
    anchor = lists[anchor] - sought.terms[phrase, rarest[phrase, 0]] * width

    close, centre = phrase, anchor
    start = anchor - rarest[phrase, 0]
    for k in range(1, sought.terms.shape[1]):
        offset = rarest[phrase, k]
        wanted = sought.terms[phrase, offset]
        keep = (wanted < 0) | _contains(lists, wanted * width + start + offset, 0)
        phrase, start = phrase[keep], start[keep]
        wanted = sought.terms[close, rarest[close, k]]
        keep = (wanted < 0) | _contains(lists, wanted * width + centre - near, 2 * near)
        close, centre = close[keep], centre[keep]

    inside = np.zeros(base[-1] + room, bool)
    for k in range(sought.terms.shape[1]):
        inside[start[sought.terms[phrase, k] >= 0] + k] = True
    hits = np.flatnonzero(inside)
    owner = np.searchsorted(base, hits, side="right") - 1
    ends = np.searchsorted(owner, np.arange(len(lengths) + 1)).astype(np.int32)
    places = pa.ListArray.from_arrays(pa.array(ends), pa.array((hits - base[owner]).astype(np.int32)))
    pair = lambda where, which: np.unique(
        np.stack([np.searchsorted(base, where, side="right") - 1, sought.items[which]], axis=1), axis=0
    )
    return places, pair(start, phrase), pair(centre, close)


def _contains(lists: np.ndarray, low: np.ndarray, span: int) -> np.ndarray:
    """For each value of ``low``, whether ``lists`` has a number from it to ``low + span``."""
    if not len(lists):
        return np.zeros(len(low), bool)
    found = lists[np.minimum(np.searchsorted(lists, low), len(lists) - 1)]
    return (found >= low) & (found <= low + span)
