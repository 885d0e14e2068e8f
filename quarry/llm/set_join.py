"""Exact set-similarity join of documents on word shingles, by universe partition.

Two sets of similarity ``percent`` / 100 or more differ in at most ``H`` elements, where
``H`` follows from their sizes. Hash all possible shingles into more than ``H`` segments:
by the pigeonhole principle, two such sets hold the very same elements in some segment. So
each set is indexed by the content of its segments, only sets that share one are compared,
and no linked pair is missed.

Segments in which a set has no element are worthless as keys, since unrelated sets share
them. A size band therefore gets a few spare segments (``slack``), and a set with more empty
segments than that is indexed a second time on a partition half as fine, with every segment
and all its one-deletion variants: there each segment forgives one difference, so half as
many are enough. ``slack`` is the number that makes the expected count of keys least.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import steps, stored, utf8
from quarry.llm.words import SPACED, mix, shingles, words

#: Shingles of one block of sets that a task compares at a time: 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000
_ODD = np.uint64(0x9FB21C651E98DF25)


class Band(NamedTuple):
    """How sets of up to ``largest`` elements are indexed."""

    index: int
    largest: int
    segments: int
    slack: int
    coarse: int


@cache
def bands(percent: int) -> list[Band]:
    """Size bands such that linked sets lie in one band or in neighbouring ones."""
    out, largest = [], 1
    while largest < 1 << 40:
        differ = 2 * largest * (100 - percent) // (100 + percent)
        # Sets of this band and of the one below are indexed alike, so look at all their sizes.
        sizes = [largest * (percent / 100) ** k for k in (0, 0.5, 1, 1.5, 2)]
        slack = min(_slacks(sizes, differ + 1), key=lambda k: _expected_keys(sizes, differ + 1 + k, k)) if differ else 0
        out.append(Band(len(out), largest, differ + 1 + slack, slack, differ // 2 + 1))
        largest = max(largest + 1, largest * 100 // percent)
    return out


def _empty(elements: float, segments: int) -> float:
    """The expected number of segments without an element; the actual one is about Poisson."""
    return segments * math.exp(-elements / segments)


def _slacks(sizes: list[float], segments: int) -> list[int]:
    """Numbers of spare segments worth a look: few, and those around the numbers of empty ones."""
    means = [_empty(n, segments) for n in sizes]
    return [*range(8), *(math.ceil(1.1 * m + k * math.sqrt(m)) for m in means for k in range(7))]


def _expected_keys(sizes: list[float], segments: int, slack: int) -> float:
    """The mean number of keys over sets of these sizes."""
    total = 0.0
    for elements in sizes:
        empty = _empty(elements, segments)
        if empty < 30:
            more = 1 - sum(math.exp(-empty) * empty**k / math.factorial(k) for k in range(min(slack, 150) + 1))
        else:
            more = math.erfc((slack + 0.5 - empty) / math.sqrt(2 * empty)) / 2
        total += segments + more * elements
    return total / len(sizes)


def set_key(elements: np.ndarray) -> int:
    """One number for a whole set: equal for equal sets."""
    return int(mix(np.array([elements.sum(dtype=np.uint64) ^ np.uint64(len(elements))]))[0].view(np.int64))


def segment_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set is indexed, for its own size band and the next one."""
    table = bands(percent)
    own = _band_of(len(elements), percent)
    content = mix(elements ^ _ODD)
    return np.concatenate([_keys(content, table[own]), _keys(content, table[own + 1])])


@cache
def _limits(percent: int) -> np.ndarray:
    return np.array([b.largest for b in bands(percent)])


def _band_of(size: int, percent: int) -> int:
    return int(np.searchsorted(_limits(percent), size))


def _keys(content: np.ndarray, band: Band) -> np.ndarray:
    segment, sums, filled = _split(content, band.segments)
    fine, coarse = np.uint64(band.index << 33), np.uint64(band.index << 33 | 1 << 32)
    keys = mix(sums[filled] + (np.flatnonzero(filled).astype(np.uint64) + fine) * _ODD)
    if band.segments - int(filled.sum()) <= band.slack:
        return keys
    segment, sums, filled = _split(content, band.coarse)
    whole = mix(sums + (np.arange(band.coarse, dtype=np.uint64) + coarse) * _ODD)
    variants = mix(sums[segment] - content + (segment.astype(np.uint64) + coarse) * _ODD)
    return np.concatenate([keys, whole, variants])


def _split(content: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each element's segment, and of each segment the sum of its elements and if it has any."""
    segment = ((content >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    sums = np.zeros(segments, np.uint64)
    filled = np.bincount(segment, minlength=segments) > 0
    sums[filled] = np.add.reduceat(content[order], np.searchsorted(segment[order], np.flatnonzero(filled)))
    return segment, sums, filled


def _sets(batches: Iterator[pa.RecordBatch], column: int, size: int):
    """Each step's batch with the shingle sets of its texts."""
    for batch in steps(batches):
        yield batch, shingles(words(utf8(batch.column(column)), SPACED), size)


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose sets of word shingles are alike.

    Words are runs of anything but white space, with A-Z lower-cased. A document's set are
    its distinct ``shingle_words``-word shingles; with fewer words, the whole sequence. Two
    documents link when ``100 * intersection >= percent * union``. Returns ``id``,
    ``n_shingles`` and ``component``, the smallest id reachable by links, itself included.

    Null and empty texts have an empty set and link with nothing. Equal sets are one node
    of the graph, however many documents share them, so copies are never compared in pairs.
    Rows that repeat an id are separate documents. One with a null id belongs to the group
    of a document with an equal set, if there is one, and has no group otherwise.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, 1, shingle_words):
            keys = [set_key(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64())],
                ["id", "n_shingles", "set_key"],
            )

    described = stored(rows.mapInArrow(describe, f"id {id_type}, n_shingles long, set_key long"), "sets")
    classes = stored(
        described.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id")), "classes"
    )
    near = _neighbourhoods(rows, shingle_words, percent)
    links = _links(rows, classes, near, shingle_words, percent)
    components = connected_components(links).toDF("set_key", "component_key")
    # Components are labelled by set key; name them by the smallest document id instead.
    labelled = classes.join(components, "set_key", "left").select(
        "set_key", F.coalesce("component_key", "set_key").alias("component_key"), "first_id"
    )
    names = labelled.groupBy("component_key").agg(F.min("first_id").alias("component"))
    named = stored(labelled.join(names, "component_key").select("set_key", "component"), "components")
    return described.join(named, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def _neighbourhoods(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(centre, set_key)``: sets that share a segment with the smallest set key that has it.

    Whatever two sets share a segment, both are in the neighbourhood of that segment's
    centre, so comparing within neighbourhoods finds all links. Segments are read as sorted
    runs, of which only the first key is kept in memory.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of this task are indexed once
        for _, sets in _sets(batches, 0, shingle_words):
            segments, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for elements in sets:
                if len(elements) and (key := set_key(elements)) not in seen:
                    seen.add(key)
                    segments.append(segment_keys(elements, percent))
                    owners.append(np.full(len(segments[-1]), key))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(segments).view(np.int64)), pa.array(np.concatenate(owners))],
                ["segment", "set_key"],
            )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            segment, key = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            first = np.flatnonzero(np.concatenate(([segment[0] != last], segment[1:] != segment[:-1])))
            if not len(first) or first[0]:
                first = np.concatenate(([0], first))
                heads = np.concatenate(([centre], key[first[1:]]))
            else:
                heads = key[first]
            centres = np.repeat(heads, np.diff(np.concatenate((first, [len(key)]))))
            last, centre = segment[-1], centres[-1]
            pairs = np.unique(np.stack([centres, key])[:, centres != key], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["centre", "set_key"])

    sharing = (
        rows.select("text")
        .mapInArrow(index, "segment long, set_key long")
        .repartition("segment")
        .sortWithinPartitions("segment", "set_key")
        .mapInArrow(gather, "centre long, set_key long")
        .distinct()
    )
    sharing = stored(sharing, "neighbours")
    return sharing.union(sharing.select("centre", "centre").distinct())


def _links(rows: DataFrame, classes: DataFrame, near: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links that connect all sets of each neighbourhood that are connected within it.

    Large neighbourhoods are cut into blocks of bounded size, and each pair of blocks is
    one group of its own.
    """
    texts = rows.join(near.join(classes, "set_key"), F.col("id") == F.col("first_id")).select(
        "centre", "set_key", "text"
    )
    texts = stored(texts, "compared")
    sizes = texts.groupBy("centre").agg(
        F.ceil(F.sum(F.length("text")) / (5 * BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    sizes = stored(sizes, "blocks")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        texts.join(sizes, "centre")
        .withColumn("own", F.pmod("set_key", "blocks").cast("int"))
        .withColumn("other", other)
        .select("centre", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "set_key", "text")
    )

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_pylist()
        texts = utf8(table.column("text").combine_chunks())
        sets = [s for at in range(0, len(texts), 500) for s in shingles(words(texts[at : at + 500]), shingle_words)]
        # Rows that repeat an id bring other texts along; the key tells which one is meant.
        chosen = {key: s for key, s in zip(keys, sets, strict=True) if len(s) and set_key(s) == key}
        found = spanning_links(list(chosen.values()), percent)
        names = list(chosen)
        return pa.table(
            {"a": pa.array([names[i] for i, _ in found], pa.int64()), "b": pa.array([names[j] for _, j in found], pa.int64())}
        )

    return blocks.groupBy("centre", "a", "b").applyInArrow(compare, "a long, b long")


def sharing_rare(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones that have one of its rarest elements among their own rarest.

    Of sets this similar, each lacks so few elements of the other that its rarest ones, one
    more than it may lack, can't all be missing there.
    """
    n = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), n)
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((element, counts[element], owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(n) - n, n)
    rare = place <= (n - -(-percent * n // 100))[owner]  # rows stay with their owner
    element, owner = element[order][rare], owner[rare]
    by_element = np.lexsort((owner, element))
    having, sorted_elements = owner[by_element], element[by_element]
    first, after = (np.searchsorted(sorted_elements, element, side) for side in ("left", "right"))
    shared = after - first > 1
    owner, first, after = owner[shared], first[shared], after[shared]
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    for a, b in pairwise([*starts.tolist(), len(owner)]):
        others = np.unique(np.concatenate([having[x:y] for x, y in zip(first[a:b].tolist(), after[a:b].tolist(), strict=True)]))
        yield int(owner[a]), others[others > owner[a]]


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` that connect everything that links connect, and no more.

    Linked sets share one of their rarest elements, so only sets that do are looked at. Such
    a pair is compared exactly unless it is connected already or too different: each
    element that only one of two sets has flips one bit of their parity sketches, so the
    sketches' distance never exceeds that of the sets.
    """
    n = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2:
        return []
    bits = max(64, 1 << int(4 * n.max()).bit_length())
    sketches = np.zeros((len(sets), bits // 8), np.uint8)
    for k, elements in enumerate(sets):
        flips = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        sketches[k] = np.packbits(flips.astype(np.uint8))
    sketches = sketches.view(np.uint64)
    group, found = np.arange(len(sets)), []
    for i, rest in sharing_rare(sets, percent):
        rest = rest[group[rest] != group[i]]
        most = (n[rest] + n[i]) * (100 - percent) // (100 + percent)
        rest = rest[np.abs(n[rest] - n[i]) <= most]
        most = (n[rest] + n[i]) * (100 - percent) // (100 + percent)
        apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in rest[apart <= most].tolist():
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (n[i] + n[j] - shared):
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found
