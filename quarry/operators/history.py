"""Record history: newest record per key and validity ranges of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import OrderSpec, ranking_key
from quarry.operators.joins import left_lookup


def first_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """Keep, per key, the row that sorts first under ``order``.

    Runs as ``min`` over a struct ranking key, a partial aggregate: each task
    reduces its rows to one per key before the shuffle, so a key that holds a
    large share of all rows costs no more than any other (no window buffers
    a whole key group in one task). Rows equal under ``order`` are decided by
    the remaining columns, so the result is deterministic.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    winner = F.min(F.struct(ranking_key(df, order).alias("rank"), row.alias("row")))
    return (
        df.groupBy(*keys)
        .agg(winner.alias("_winner"))
        .select(*[F.col(f"_winner.row.{c}").alias(c) for c in cols])
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tie_cols: Sequence[str] = (),
    undated_wins: bool = True,
) -> DataFrame:
    """Drop rows with a NULL key and keep the newest row per key.

    Newest means the largest ``version_col``; with ``undated_wins`` a NULL
    version counts as newer than every value. Remaining ties go to the
    smallest ``tie_cols`` in order, NULLs last.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    direction = "desc_nulls_first" if undated_wins else "desc_nulls_last"
    order = [(version_col, direction)] + [(c, "asc_nulls_last") for c in tie_cols]
    return first_per_key(df.filter(not_null), keys, order)


def close_validity(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    tie_cols: Sequence[str] = (),
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Rebuild each version's end date from the next version's start.

    Within a group (NULL group values form one group), versions are ordered
    by ``start_col`` then ``tie_cols``, ascending with NULLs last. A version
    ends the day before the next one starts; the last version, or one whose
    successor has no start, stays open (NULL). Any existing end date is
    replaced. Versions sharing a start date give an end the day before it.

    The result equals ``lead(start) over (partition by group order by ...)``
    minus one day, but no window holds a group's rows:

    - exact copies collapse into one row with a count (partial aggregate);
    - per (group, start) only the last version in tie order matters, found
      by a partial ``max`` over the tie order;
    - the next start is a ``lead`` over the *distinct* start dates of a
      group, whose number the calendar bounds, whatever the group's size;
    - every version gets its block's figures through a join, and
      copies are expanded again in chunks of at most ``chunk_rows``.
    """
    cols = df.columns
    tie_spec = [(c, "asc_nulls_last") for c in tie_cols]
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.withColumn("_tie", ranking_key(copies, tie_spec) if tie_spec else F.lit(0))

    blocks = copies.groupBy(*group_cols, start_col).agg(F.max("_tie").alias("_last_tie"))
    by_start = Window.partitionBy(*group_cols).orderBy(F.col(start_col).asc_nulls_last())
    blocks = blocks.select(
        F.struct(*[F.col(c) for c in group_cols], F.col(start_col)).alias("_block"),
        "_last_tie",
        F.lead(F.col(start_col)).over(by_start).alias("_next_start"),
    )
    keyed = copies.withColumn("_row_block", F.struct(*[F.col(c) for c in group_cols], F.col(start_col)))
    joined = left_lookup(keyed, blocks, "_row_block", "_block")

    is_last = F.col("_tie") == F.col("_last_tie")
    inside_end = F.date_sub(F.col(start_col), 1)
    last_end = F.date_sub(F.col("_next_start"), 1)
    parts = F.array(
        F.struct(inside_end.alias("end"), F.when(is_last, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("n")),
        F.struct(last_end.alias("end"), F.when(is_last, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n")),
    )
    pieces = joined.select(*cols, F.explode(parts).alias("_p")).filter(F.col("_p.n") > 0)
    return expand_counts(pieces.select(*cols, F.col("_p.end").alias(end_col), F.col("_p.n").alias("_n")), "_n", chunk_rows)


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int = 10_000, number: str | None = None) -> DataFrame:
    """Repeat each row ``count_col`` times (then drop the column); ``number`` numbers the copies from 0.

    Counts are split into chunks of at most ``chunk_rows`` first, so no
    array larger than a chunk is ever built, however many copies a row has.
    """
    low = F.col("_chunk") * F.lit(chunk_rows).cast("bigint")
    chunks = F.sequence(F.lit(0), ((F.col(count_col) - 1) / F.lit(chunk_rows)).cast("bigint"))
    chunked = df.select("*", F.explode(chunks).alias("_chunk"))
    copies = F.sequence(low, F.least(low + chunk_rows, F.col(count_col)) - 1)
    repeated = chunked.select("*", F.explode(copies).alias(number or "_copy")).drop(count_col, "_chunk")
    return repeated if number else repeated.drop("_copy")


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the open-ended (current) versions."""
    return df.filter(F.col(end_col).isNull())


def valid_on(version_start: Column, version_end: Column, day: Column) -> Column:
    """True when ``day`` lies in the inclusive range; a NULL end is open-ended."""
    return (version_start <= day) & (version_end.isNull() | (version_end >= day))


def overlapping_versions(df: DataFrame, key: str, start: str, end: str, name: str = "versions") -> DataFrame:
    """The longest runs of days on which equally many, and at least two, versions of a key are valid.

    Columns: ``key``, ``overlap_start``, ``overlap_end`` (NULL if the run never ends) and ``name``,
    the number of versions. Ranges include both days and a NULL ``end`` is open; rows without a key
    or start, or with an end before the start, are never valid.

    No versions are paired. Each adds one on its first day and takes one off after its last; a
    partial aggregate leaves one row per key and day, so the running total sorts no more rows of
    a key than the calendar has days, however many versions there are.
    """
    valid = df.filter(F.col(key).isNotNull() & valid_on(F.col(start), F.col(end), F.col(start)))
    limits = F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("change")),
    )
    changes = valid.select(key, F.inline(limits)).filter("day IS NOT NULL").groupBy(key, "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy(key).orderBy("day")
    runs = changes.filter("change != 0").select(
        key,
        F.col("day").alias("overlap_start"),
        F.date_sub(F.lead("day").over(days), 1).alias("overlap_end"),
        F.sum("change").over(days).alias(name),
    )
    return runs.filter(F.col(name) > 1)
