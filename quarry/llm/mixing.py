"""Mixing sources to target weights, by drawing fixed-length blocks of words.

The words of each source, in document order, are packed into blocks. The mix is a row of
output shards of equally many slots. For each shard a multinomial draw says how many slots
each source gets; the slots of a source are numbered through all shards, and a pseudorandom
permutation of the source's blocks says which block goes into which slot. When a source's
blocks are used up, its next permutation starts, so all its blocks are used equally often,
give or take one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import steps, stored, utf8
from quarry.llm.words import SPACED, words

#: Words of a block, slots of an output shard, most uses of a block, documents of a group
#: whose words are counted through in one task, shards that one task fills with slots.
BLOCK_WORDS, SHARD_SLOTS, MOST_USES, GROUP_ROWS, TASK_SHARDS = 128, 4096, 3, 2_000, 512


def targets(sizes: list[tuple[str | None, int]], cycle: tuple[int, ...] = (1, 2, 3)) -> list[float]:
    """The words each source shall give, for sources in order and their sizes.

    Weights repeat ``cycle``. The targets add up to all sources' sizes but stop at
    ``MOST_USES`` times a source's own; what is cut off goes to the others by weight.
    """
    weights = [cycle[k % len(cycle)] for k in range(len(sizes))]
    out, left, open_ = [0.0] * len(sizes), float(sum(n for _, n in sizes)), set(range(len(sizes)))
    while open_:
        share = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * share > MOST_USES * sizes[k][1]}
        for k in full or open_:
            out[k] = float(MOST_USES * sizes[k][1]) if full else weights[k] * share
        left -= sum(out[k] for k in full)
        open_ -= full or open_
    return out


def permuted(slots: np.ndarray, blocks: int, seed: int) -> np.ndarray:
    """The block of each slot: slot k takes one of the (k // blocks)-th permutation of the blocks.

    A Feistel network permutes the numbers below a power of four; numbers beyond ``blocks``
    are put through it again until they fall below. Nothing is stored or shuffled.
    """
    half = max(1, (int(blocks - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    turn = (slots // blocks).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    x = (slots % blocks).astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        high, low = x[todo] >> np.uint64(half), x[todo] & mask
        for k in range(4):
            mixed = (low + turn[todo] + np.uint64(k + 1)) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            high, low = low, high ^ ((mixed >> np.uint64(40)) & mask)
        x[todo] = high << np.uint64(half) | low
        todo = todo[x[todo] >= blocks]
    return x.astype(np.int64)


def shard_counts(shard: int, slots: int, shares: np.ndarray, seed: int) -> np.ndarray:
    """How many of a shard's ``slots`` each source gets.

    Every source gets the whole part of its expected number; a multinomial draw by the
    remaining fractions deals out the rest, which keeps sources near their shares.
    """
    expected = shares * slots
    sure = np.floor(expected + 1e-9).astype(np.int64)
    rest = np.maximum(expected - sure, 0)
    left = slots - int(sure.sum())
    if left > 0:
        sure += np.random.default_rng([seed, shard]).multinomial(left, rest / rest.sum())
    return sure


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of all sources; returns the sized documents and the spans of the mix.

    The first result has one row per row of ``docs``: ``id``, ``source``, ``size`` (words
    between white space, 0 for a null text), ``source_size`` and ``target`` (words the mix
    shall take of the source). The second has one row for each document's part of a slot:
    ``shard``, ``slot``, ``id``, ``first_word``, ``n_words``. A span is at most
    ``block_words`` long, and no word is in more than three slots.

    Sources are ordered by code point; null is a source of its own, the last. Documents
    without words are in no span. Ids order the documents of a source; ties and nulls are
    told apart by the size only, so rows that repeat an id should be dropped before.
    The result depends on the rows and ``seed`` alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            sizes = np.diff(words(utf8(batch.column(2)), SPACED).offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes)], ["id", "source", "size"])

    sized = stored(rows.mapInArrow(measure, f"id {kinds['id']}, source {kinds['source']}, size long"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()  # a row per source
    totals = sorted(((r.source, r.size) for r in totals), key=lambda x: (x[0] is None, str(x[0]).encode()))
    wanted = targets(totals)
    spark = docs.sparkSession
    plan = [(k, s, n, t) for k, ((s, n), t) in enumerate(zip(totals, wanted, strict=True))]
    plan = spark.createDataFrame(plan, f"number int, source {kinds['source']}, source_size long, target double")
    same_source = F.col("sized.source").eqNullSafe(F.col("plan.source"))
    sized = sized.alias("sized").join(F.broadcast(plan.alias("plan")), same_source).select("sized.*", "number", "source_size", "target")

    blocks = np.array([-(-n // block_words) for _, n in totals], np.int64)
    # Blocks are full but for a source's last one, so slots are counted by the mean length.
    lengths = np.array([n for _, n in totals]) / np.maximum(blocks, 1)
    expected = np.array(wanted) / np.maximum(lengths, 1)
    # Spark can't foresee how many slots a range of shards becomes, so give it the real size.
    slots = stored(_slots(spark, expected, blocks, seed), "slots")
    pieces = _pieces(sized, block_words)
    spans = slots.join(pieces, ["number", "block"]).select("shard", "slot", "id", "first_word", "n_words")
    return sized.drop("number"), spans


def _slots(spark, expected: np.ndarray, blocks: np.ndarray, seed: int) -> DataFrame:
    """``(shard, slot, number, block)``: which source's which block fills each slot."""
    total = int(round(expected.sum()))
    shards = -(-total // SHARD_SLOTS)
    shares = expected / max(expected.sum(), 1)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = shard_counts(shard, min(SHARD_SLOTS, total - shard * SHARD_SLOTS), shares, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), shard)), pa.array(np.arange(len(counts), dtype=np.int32)), pa.array(counts)],
                    ["shard", "number", "n"],
                )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, number, n, before, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                uses = np.arange(before, min(before + n, MOST_USES * int(blocks[number])))
                block = permuted(uses, int(blocks[number]), zlib.crc32(b"%d %d" % (seed, number)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(uses), shard)),
                        pa.array(at + uses - before),
                        pa.array(np.full(len(uses), number, np.int32)),
                        pa.array(block),
                    ],
                    ["shard", "slot", "number", "block"],
                )

    counts = spark.range(shards).mapInArrow(draw, "shard long, number int, n long")
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # Each of these few rows becomes thousands of slots, so their number sets that of the tasks.
    counts = counts.repartition(-(-shards // TASK_SHARDS) or 1, "shard")
    counts = counts.withColumn("at", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return counts.where("n > 0").mapInArrow(fill, "shard long, slot long, number int, block long")


def _pieces(sized: DataFrame, block_words: int) -> DataFrame:
    """``(number, block, id, first_word, n_words)``: each document's part of each block.

    Words are counted through a source group by group, so that no task needs a whole source.
    """
    groups = max(1, sized.count() // GROUP_ROWS)
    grouped = sized.where("size > 0").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)))
    parts = grouped.groupBy("number", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("number", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        grouped.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(parts, ["number", "part"])
        .withColumn("start", F.col("base") + F.col("offset"))
        .withColumn("end", F.col("start") + F.col("size"))
    )
    blocks = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}"))
    first = F.greatest("start", F.col("block") * block_words)
    last = F.least("end", (F.col("block") + 1) * block_words)
    return placed.withColumn("block", F.explode(blocks)).select(
        "number", "block", "id", (first - F.col("start")).alias("first_word"), (last - first).alias("n_words")
    )


def mixed_texts(
    docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The words of ``spans`` joined to one text per slot of the mix.

    Returns ``shard``, ``slot``, ``source``, ``doc_ids`` (whose words it holds, in order),
    ``n_words`` and ``text``, in which words are separated by single spaces.
    """
    wanted = spans.groupBy("id").agg(F.collect_list(F.struct("shard", "slot", "first_word", "n_words")).alias("spans"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema}
    schema = f"shard long, slot long, source {kinds['source']}, id {kinds['id']}, first_word long, n_words long, text string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, 200):
            out = []
            for id_, source, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                all_words = (text or "").encode().split()
                for s in spans:
                    part = all_words[s["first_word"] : s["first_word"] + s["n_words"]]
                    out.append((s["shard"], s["slot"], source, id_, s["first_word"], len(part), b" ".join(part).decode()))
            types = [pa.int64(), pa.int64(), batch.column(1).type, batch.column(0).type, pa.int64(), pa.int64(), pa.string()]
            columns = zip(*out, strict=True) if out else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["shard", "slot", "source", "id", "first_word", "n_words", "text"],
            )

    parts = texts.join(wanted, "id").select("id", "source", "text", "spans").mapInArrow(cut, schema)
    ordered = F.array_sort(F.collect_list(F.struct("id", "first_word", "n_words", "text", "source")))
    return (
        parts.groupBy("shard", "slot")
        .agg(ordered.alias("parts"))
        .select(
            "shard",
            "slot",
            F.col("parts")[0]["source"].alias("source"),
            F.col("parts.id").alias("doc_ids"),
            F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["n_words"]).alias("n_words"),
            F.array_join("parts.text", " ").alias("text"),
        )
    )
