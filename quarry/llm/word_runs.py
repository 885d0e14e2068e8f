"""Periodic runs: stretches of a text that say the same words over and over.

A run with period p is a stretch in which every word equals the one p words later. Runs are
searched octave by octave of their periods (1, 2-3, 4-7, ...), in overlapping tiles whose
length grows with the octave, so the work per octave is in proportion to the text and a
very long text is spread over many tasks. Inside a tile, boundaries are set so closely that
every run of the octave holds one; the Z-values there, which say how far the words after
(and before) a boundary agree with those p words on, give the run's ends. The fragments of
neighbouring tiles are then shuffled by document and period and stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.staging import bound_batches, fresh_name, steps, utf8
from quarry.llm.words import SPACED_AS_WRITTEN, mix, words

#: Words of a tile of the short periods, and the fewest words that make a run.
TILE_WORDS, LEAST_WORDS = 16384, 12
_NO_LIMIT = 1 << 40


def tiles(n: int, tile_words: int) -> list[tuple[int, int, int, int]]:
    """``(first word, end, least period, end of periods)`` of the tiles of a text of ``n`` words.

    Neighbouring tiles overlap by twice the longest run that must not be missed, that is by
    at least two periods: what a tile cuts off, the next one holds whole or continues.
    """
    if n <= tile_words:
        return [(0, n, 1, _NO_LIMIT)]
    out, low, high, size, overlap = [], 1, tile_words // 8, tile_words, tile_words // 4
    while 2 * low <= n:
        step = size - overlap
        out += [(at, min(at + size, n), low, high) for at in range(0, max(n - overlap, 1), step)]
        low, high = high, 2 * high
        size, overlap = 8 * low, 4 * low
    return out


def _levels(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... words from each place on."""
    level = mix(codes.astype(np.uint64) + np.uint64(1))
    out = [level]
    while 2 << (len(out) - 1) <= longest:
        later = np.zeros_like(level)
        half = 1 << (len(out) - 1)
        later[:-half] = level[half:]
        level = mix(level * np.uint64(0x9E3779B97F4A7C15) + later * np.uint64(0xD6E8FEB86659FD93))
        out.append(level)
    return out


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are the same, at most ``room``."""
    same = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        size = 1 << k
        fits = same + size <= room
        shift = -(same + size) if back else same
        i, j = np.where(fits, a + shift, 0), np.where(fits, b + shift, 0)
        same += np.where(fits & (levels[k][i] == levels[k][j]), size, 0)
    return same


def stretches(codes: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray, least: int = LEAST_WORDS):
    """Maximal periodic stretches of many tiles at once: ``(tile, start, end, period)`` arrays.

    Tile k is ``codes[offsets[k]:offsets[k + 1]]`` and is searched for periods from
    ``low[k]`` on and below ``high[k]``. Stretches are at least ``least`` words and two
    periods long; of equal stretches, that of the smallest period is given.
    """
    sizes = np.diff(offsets)
    longest = int(sizes.max(initial=0))
    found = []
    levels = _levels(codes, longest) if longest >= least else []
    octave = 1
    while levels and 2 * octave <= longest:
        # Words p apart agree over at least this many places in a row, for each p of the octave.
        agreeing = min(max(p, least - p) for p in range(octave, min(2 * octave, octave + least)))
        block = (agreeing + 1) // 2
        k = block.bit_length() - 1
        block = 1 << k
        spacing = min(block, agreeing - block + 1)
        fitting = np.flatnonzero((sizes >= max(least, 2 * octave)) & (low <= octave) & (octave < high))
        counts = -(-sizes[fitting] // spacing)
        tile = np.repeat(fitting, counts)
        ordinal = np.arange(len(tile)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = offsets[tile] + ordinal * spacing
        room = offsets[tile + 1] - block - at  # the largest period whose block still fits
        keep = room >= octave
        tile, ordinal, at, room = tile[keep], ordinal[keep], at[keep], room[keep]
        if len(at):
            hashes = np.append(levels[k], np.zeros(2 * octave, np.uint64))
            ahead = np.lib.stride_tricks.sliding_window_view(hashes, octave)[at + octave]
            agree = ahead == levels[k][at][:, None]
            agree &= np.arange(octave, 2 * octave) <= room[:, None]
            # Where the boundary before agrees as well, it is the same stretch.
            agree[1:] &= ~(agree[:-1] & (ordinal[1:] > 0)[:, None])
            row, column = np.nonzero(agree)
            c, t, period = at[row], tile[row], column + octave
            after = _agreement(levels, c, c + period, offsets[t + 1] - c - period, back=False)
            before = _agreement(levels, c, c + period, c - offsets[t], back=True)
            start, end = c - before - offsets[t], c + period + after - offsets[t]
            whole = end - start >= np.maximum(2 * period, least)
            found.append(np.stack([t, start, end, period])[:, whole])
        octave *= 2
    if not found:
        return np.zeros((4, 0), np.int64)
    tile, start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, end, start, tile))
    tile, start, end, period = tile[order], start[order], end[order], period[order]
    first = np.ones(len(tile), bool)
    first[1:] = (tile[1:] != tile[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return np.stack([tile, start, end, period])[:, first]


def _cut(tile_words: int):
    """Arrow batches of ``(id, key, text)`` to batches of ``(id, key, at, low, high, codes)``, a row per tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = words(utf8(batch.column(2)), SPACED_AS_WRITTEN)
            # Small numbers for the words keep the tiles small when they are shuffled.
            codes = np.unique(found.hashes, return_inverse=True)[1].astype(np.int32)
            rows, parts = [], []
            for k, (start, end) in enumerate(zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True)):
                for at, stop, low, high in tiles(end - start, tile_words) if end - start >= 2 else ():
                    rows.append((k, at, low, high))
                    parts.append(codes[start + at : start + stop])
            if not rows:
                continue
            row, at, low, high = np.array(rows, np.int64).T
            bounds = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    batch.column(1).take(pa.array(row)),
                    *(pa.array(x) for x in (at, low, high)),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(parts))),
                ],
                ["id", "key", "at", "low", "high", "codes"],
            )

    return run


def _solve(least: int):
    """Batches of tiles to batches of ``(id, key, period, start, end)``, a row per stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            at, low, high = (batch.column(k).to_numpy() for k in (2, 3, 4))
            lists = batch.column(5)
            offsets = lists.offsets.to_numpy().astype(np.int64)
            codes = lists.values.to_numpy()[offsets[0] : offsets[-1]]
            tile, start, end, period = stretches(codes, offsets - offsets[0], low, high, least)
            row = pa.array(tile)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(row),
                    batch.column(1).take(row),
                    *(pa.array(x) for x in (period, at[tile] + start, at[tile] + end)),
                ],
                ["id", "key", "period", "start", "end"],
            )

    return run


def _fragments(rows: DataFrame, tile_words: int, least: int) -> DataFrame:
    """All stretches found in tiles of ``rows``. Tiles of long texts are spread over the cluster."""
    spark, id_type = rows.sparkSession, rows.schema["id"].dataType.simpleString()
    tile_schema = f"id {id_type}, key long, at long, low long, high long, codes array<int>"
    schema = f"id {id_type}, key long, period long, start long, end long"
    cut, solve = _cut(tile_words), _solve(least)
    long = F.octet_length("text") > 2 * tile_words  # shorter texts have one tile
    near = rows.where(~long).mapInArrow(lambda batches: solve(cut(batches)), schema)
    spread = rows.where(long).mapInArrow(cut, tile_schema)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(parts, "key", "at", "low").mapInArrow(solve, schema)
    return near.union(spread)


def _stitched(fragments: DataFrame) -> DataFrame:
    """Join fragments of one document and period that overlap by a period; a row per run.

    A run also shows with multiples of its period; it is given once, with the smallest.
    """
    one = ["id", "key", "period"]
    earlier = Window.partitionBy(*one).orderBy("start", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(reach - F.col("start") < F.col("period"), F.lit(True))
    numbered = fragments.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(earlier))
    joined = numbered.groupBy(*one, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.groupBy("id", "key", "start", "end").agg(F.min("period").alias("period"))


def with_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = LEAST_WORDS,
    tile_words: int = TILE_WORDS,
) -> tuple[DataFrame, str]:
    """``docs`` with a column of each text's periodic runs, and that column's name.

    The name is ``runs``, with underscores appended if ``docs`` has such a column. Its values
    are arrays of ``(start, length, period)`` in words between white space, by start and then
    period: every stretch of at least ``least_words`` words (at most an eighth of
    ``tile_words``) and two of its smallest period that can't be extended. Null, empty and
    short texts have an empty array. Rows may repeat an id or have none: a row's runs belong
    to its id and text together.
    """
    if not 2 <= least_words <= tile_words // 8:
        raise ValueError("least_words must be from 2 to an eighth of tile_words")
    bound_batches(docs.sparkSession)
    key, runs = fresh_name(docs, "text_key"), fresh_name(docs, "runs")
    text_key = F.xxhash64(docs[text_col])
    rows = docs.select(docs[id_col].alias("id"), text_key.alias("key"), docs[text_col].alias("text"))
    each = _stitched(_fragments(rows.where("text is not null"), tile_words, least_words))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    found = each.groupBy(F.col("id").alias("run_id"), F.col("key").alias("run_key")).agg(
        F.array_sort(F.collect_list(run)).alias("found")
    )
    here = docs.withColumn(key, text_key)
    same = here[id_col].eqNullSafe(found["run_id"]) & (here[key] == found["run_key"])
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    joined = here.join(found, same, "left")
    return joined.select(*[here[c] for c in docs.columns], F.coalesce(found["found"], none).alias(runs)), runs


@F.arrow_udf(StringType())
def without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Texts whose runs say their words only once, with single spaces between words.

    A word goes if any run holds it after that run's first period. Null texts become empty.
    """
    out = []
    for text, found in zip(utf8(texts), runs.to_pylist(), strict=True):
        kept = text.split()
        if found:
            gone = np.zeros(len(kept), bool)
            for run in found:
                gone[run["start"] + run["period"] : run["start"] + run["length"]] = True
            kept = [word for word, drop in zip(kept, gone.tolist(), strict=True) if not drop]
        out.append(b" ".join(kept))
    return pa.array(out, pa.binary()).cast(pa.string())


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How repetitive each document is; one row per row of ``docs``.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times length by period,
    rounded down) describe the longest run, of equally long ones the first, and are null
    without runs. ``runs_sha256`` is the digest of all runs, each written as
    ``start,length,period`` and a line feed; ``collapsed_sha256`` that of the text in which
    every run says its words once.
    """
    found, runs = with_runs(docs.select(id_col, text_col), id_col, text_col)
    # The greatest of these: the longest run, then the smallest start, then the smallest period.
    best = F.array_max(F.transform(runs, lambda r: F.struct(r["length"], (-r["start"]).alias("first"), (-r["period"]).alias("least"))))
    found = found.withColumn("best", best).withColumn("collapsed", without_repeats(F.col(text_col), F.col(runs)))
    length, period = F.col("best")["length"], -F.col("best")["least"]
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        id_col,
        F.size(runs).cast("long").alias("n_runs"),
        (-F.col("best")["first"]).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("(best.length * 1000) div -best.least").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
