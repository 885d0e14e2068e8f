"""Packing documents into fixed-length token sequences that all have the same mixture of sources.

Sources are queues served by deficit round-robin. In each round a source earns a sequence's
length times its share, sends the whole tokens it has earned and keeps the rest as a deficit
for the next round; one that earns little waits until it can send a piece worth having. The
pieces, one after the other, fill the sequences.

What a source has sent before a given round follows from its share alone. So every document
finds its own places from its position in its queue, and deficits carry on over sequences,
tasks and machines without any of them waiting for another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.staging import steps, stored, utf8
from quarry.llm.words import SPACED_AS_WRITTEN, Words, words

#: Tokens of a sequence, the fewest that a source sends at a time, and the different words
#: whose tokens a Python worker remembers.
SEQUENCE_TOKENS, LEAST_PIECE, REMEMBERED = 4096, 256, 1 << 20


class Queues(NamedTuple):
    """Tokens of each queue and what it earns per round."""

    sizes: np.ndarray
    quanta: np.ndarray
    length: int

    @property
    def units(self) -> np.ndarray:
        """Tokens that a queue's pieces are counted in."""
        return np.where(self.quanta < LEAST_PIECE, LEAST_PIECE, 1)

    def sent(self, rounds: np.ndarray, queue: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Tokens that a queue has sent before each round."""
        size, quantum, unit = self.sizes[queue], self.quanta[queue], self.units[queue]
        earned = np.floor(rounds * quantum / unit).astype(np.int64) * unit
        return np.where(rounds * quantum >= size, size, np.minimum(earned, size))

    def round_of(self, places: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """The round in which the token at each place of a queue is sent."""
        quantum, unit = self.quanta[queue], self.units[queue]
        last = np.ceil(self.sizes[queue] / quantum) - 1
        rounds = np.minimum(np.ceil((places // unit + 1) * unit / quantum) - 1, last).astype(np.int64)
        # Floating-point division may be off by one round.
        while (early := self.sent(rounds, queue) > places).any():
            rounds -= early
        while (late := self.sent(rounds + 1, queue) <= places).any():
            rounds += late
        return rounds

    def sequence_ends(self) -> np.ndarray:
        """Where the sequences after the last full one end: each is a power of two long."""
        total = int(self.sizes.sum())
        rest = total % self.length
        parts = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
        return total - rest + np.cumsum([0, *parts])


def pieces(queues: Queues, queue: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where documents go: ``(document, start, length, sequence, offset)`` arrays, a column per piece.

    Document k has the ``size[k]`` tokens from ``place[k]`` on of queue ``queue[k]``.
    """
    unit, quantum = queues.units[queue], queues.quanta[queue]
    # A queue sends from one of these steps to the next in one go.
    step = np.where(unit > 1, unit, quantum)
    first, last = (np.floor(x / step).astype(np.int64) for x in (place, place + size - 1))
    counts = last - first + 3
    row = np.repeat(np.arange(len(queue)), counts)
    number = np.repeat(first, counts) + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    edge = np.floor(number * step[row]).astype(np.int64)
    start = np.clip(edge, place[row], (place + size)[row])
    end = np.empty_like(start)
    end[:-1] = start[1:]
    end[np.cumsum(counts) - 1] = place + size
    keep = end > start
    row, start, end = row[keep], start[keep], end[keep]

    rounds = queues.round_of(start, queue[row])
    known, which = np.unique(rounds, return_inverse=True)
    before, after = (queues.sent((known + k)[:, None]) for k in (0, 1))
    ahead = np.cumsum(after - before, axis=1) - (after - before)  # sent by earlier queues in the round
    at = before.sum(axis=1)[which] + ahead[which, queue[row]] + start - before[which, queue[row]]

    tail, out = queues.sequence_ends(), []
    while len(row):  # what crosses the end of a sequence goes on in the next
        late = at >= tail[0]
        index = np.searchsorted(tail, at, "right") - 1
        sequence = np.where(late, tail[0] // queues.length + index, at // queues.length)
        opens = np.where(late, tail[np.maximum(index, 0)], sequence * queues.length)
        closes = np.where(late, tail[np.minimum(index + 1, len(tail) - 1)], opens + queues.length)
        fits = np.minimum(end - start, closes - at)
        out.append(np.stack([row, start - place[row], fits, sequence, at - opens]))
        more = start + fits < end
        row, start, end, at = row[more], (start + fits)[more], end[more], (at + fits)[more]
    return np.concatenate(out, axis=1) if out else np.zeros((5, 0), np.int64)


class WordIds:
    """Token ids of words, remembered from one batch of texts to the next."""

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # a text that spells one is ordinary text
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes, sorted, and which of the words they belong to
        self.word = np.empty(0, np.int64)
        self.lengths, self.flat = np.ones(1, np.int64), np.array([self.end_id], np.uint32)  # word 0 ends a text

    def _number(self, found: Words) -> np.ndarray:
        """Which of the remembered words each word is, after those that are new were encoded."""
        hashes, example, code = np.unique(found.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, hashes[-1:])[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        new |= at == len(self.known)
        spelled = [found.buffer[found.starts[k] : found.ends[k]].decode() for k in example[new].tolist()]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False)]
        self.known = np.insert(self.known, at[new], hashes[new])
        self.word = np.insert(self.word, at[new], len(self.lengths) + np.arange(len(encoded)))
        self.lengths = np.append(self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded)))
        self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(encoded), np.uint32))
        return self.word[np.searchsorted(self.known, hashes)][code]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all ``texts``, each followed by the end token, and where each text's begin.

        Each different word is encoded once, so the tokenizer must treat the words between
        white space separately and drop the white space.
        """
        found = words(texts, SPACED_AS_WRITTEN)
        code = np.insert(self._number(found), found.offsets[1:], 0)
        sizes = self.lengths[code]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        first = np.cumsum(self.lengths) - self.lengths
        index = np.arange(offsets[-1]) + np.repeat(first[code] - offsets[:-1], sizes)
        return self.flat[index], offsets[found.offsets + np.arange(len(found.offsets))]


@cache
def _word_ids(definition: str, end_id: int) -> WordIds:
    return WordIds(definition, end_id)


def _binary(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of an array of token ids as binary values."""
    raw = memoryview(np.ascontiguousarray(values, "<u4")).cast("B")
    return pa.array([bytes(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())


def tokenized(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``(id, source, ids, task, place)`` of ``docs(id, source, text)``, stored.

    ``ids`` are little-endian 32-bit numbers. ``place`` counts the tokens of the same source
    that the task found before.
    """
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sent = TaskContext.get().partitionId(), {}
        for batch in steps(batches):
            ids, offsets = _word_ids(definition, end_id).encode(utf8(batch.column(2)))
            places = []
            for source, size in zip(batch.column(1).to_pylist(), np.diff(offsets).tolist(), strict=True):
                places.append(sent.get(source, 0))
                sent[source] = places[-1] + size
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    _binary(ids, offsets[:-1], offsets[1:]),
                    pa.array(np.full(len(places), task)),
                    pa.array(places, pa.int64()),
                ],
                ["id", "source", "ids", "task", "place"],
            )

    schema = f"id {kinds['id']}, source {kinds['source']}, ids binary, task long, place long"
    return stored(docs.select("id", "source", "text").mapInArrow(encode, schema), "tokens")


def _queues(sizes: DataFrame, weights: Mapping[str, float] | None, length: int) -> tuple[Queues, DataFrame]:
    """The queues, and ``(source, queue)`` of the sources that have one of their own.

    A source whose share is under one token a sequence shares the last queue with all others
    of its kind. So there are at most ``length`` others, however many sources there are.
    """
    weight = F.col("size").cast("double")
    if weights is not None:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map()
        weight = F.coalesce(given[F.col("source").cast("string")] if weights else F.lit(None), F.lit(1.0))
    weighed = sizes.select("source", "size", weight.alias("weight"))
    all_size, all_weight = weighed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    own = weighed.where(F.col("weight") * length >= all_weight).orderBy("source").collect() if all_size else []
    amounts = [(r["size"], r["weight"]) for r in own]
    rest = all_size - sum(size for size, _ in amounts)
    if rest:
        amounts.append((rest, max(all_weight - sum(w for _, w in amounts), all_weight / length)))
    size, share = np.array(amounts or [(0, 1.0)]).T
    schema = f"source {sizes.schema['source'].dataType.simpleString()}, queue int"
    numbered = sizes.sparkSession.createDataFrame([(r["source"], k) for k, r in enumerate(own)], schema)
    return Queues(size.astype(np.int64), length * share / share.sum(), length), numbered


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_TOKENS,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pack all tokens of ``docs`` into sequences; one row per piece of a document.

    Every sequence is ``length`` tokens long; what is left at the very end makes sequences
    of falling powers of two, so nothing is padded. Each sequence has the sources in the
    proportions of ``weights`` (1 for sources that it doesn't name) until one runs dry, whose
    place the others take; without ``weights``, in those of the whole corpus, so that all
    last to the end.

    Returns ``id``, ``source``, ``start`` (the document's tokens before the piece), ``ids``
    (little-endian 32-bit numbers), ``doc_tokens``, ``sequence`` and ``offset`` in it. A null
    or empty text is the single token ``end_id``, with which every document ends. Rows that
    repeat an id, or have none, are packed like all others; a null source is a source.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    tokens = tokenized(rows, Path(tokenizer_file).read_text(), end_id)
    size = (F.octet_length("ids") / 4).cast("long")
    parts = stored(tokens.groupBy("source", "task").agg(F.sum(size).alias("size")), "source_sizes")
    queues, numbered = _queues(parts.groupBy("source").agg(F.sum("size").alias("size")), weights, length)

    numbered = F.broadcast(numbered.withColumnRenamed("source", "own"))  # at most one row per token of a sequence
    parts = parts.join(numbered, F.col("source").eqNullSafe(F.col("own")), "left")
    parts = parts.withColumn("queue", F.coalesce("queue", F.lit(len(queues.sizes) - 1)))
    before = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("of"), F.col("task").alias("by"), "queue", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")
    )
    parts = stored(parts, "queue_places")  # so that Spark knows its size, and moves the tokens only if it is large
    placed = tokens.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("task") == F.col("by")))
    placed = placed.select("id", "source", "ids", "queue", (F.col("base") + F.col("place")).alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            raw = batch.column(2).to_pylist()
            sizes = np.fromiter((len(x) // 4 for x in raw), np.int64, len(raw))
            row, start, n, sequence, offset = pieces(queues, *(batch.column(k).to_numpy() for k in (3, 4)), sizes)
            spans = zip(row.tolist(), start.tolist(), (start + n).tolist(), strict=True)
            ids = pa.array([raw[k][4 * a : 4 * b] for k, a, b in spans], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(start), ids]
                + [pa.array(x) for x in (sizes[row], sequence, offset)],
                ["id", "source", "start", "ids", "doc_tokens", "sequence", "offset"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in placed.schema}
    schema = f"id {kinds['id']}, source {kinds['source']}, start long, ids binary, doc_tokens long, sequence long, offset long"
    return placed.mapInArrow(cut, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences of :func:`pack`, ready for training.

    One row per sequence: ``sequence``, ``ids`` (little-endian 32-bit numbers) and ``starts``
    (where a new piece begins, for attention that doesn't cross documents).
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda done, more: F.concat(done, more))
    return joined.select("sequence", ids.alias("ids"), F.col("parts.offset").alias("starts"))
