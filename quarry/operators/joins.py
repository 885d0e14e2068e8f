"""Joins of the star schema: key lookup and reference checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import hash_joins


def _distinct_keys(parent: DataFrame, parent_col: str, copied: bool) -> DataFrame:
    """The non-NULL values of ``parent_col`` as ``_parent``; ``copied`` is that of :func:`left_lookup`."""
    keys = parent.select(F.col(parent_col).alias("_parent")).filter(F.col("_parent").isNotNull()).distinct()
    return keys if copied else keys.hint("merge")


def not_in(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, copied: bool = True) -> DataFrame:
    """Rows of ``child`` for which ``child_col NOT IN (SELECT parent_col FROM parent)``.

    Follows SQL's three-valued logic: one NULL in the parent set makes the
    result empty, an empty parent set returns every child row (NULLs too),
    and otherwise a child row is kept when its value is not NULL and not in
    the set. The parent is reduced to its distinct keys before the shuffle;
    the two set-wide conditions are scalar subqueries evaluated once.
    ``copied`` is that of :func:`left_lookup`.
    """
    parent_keys = _distinct_keys(parent, parent_col, copied)
    parent_has_null = parent.filter(F.col(parent_col).isNull()).exists()
    parent_is_empty = ~parent.exists()
    value = F.col(child_col)
    missing = child.join(parent_keys, value == parent_keys["_parent"], "left_anti")
    return missing.filter(parent_is_empty | (~parent_has_null & value.isNotNull()))


def missing_reference(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, copied: bool = True
) -> DataFrame:
    """Child rows whose non-NULL value matches no non-NULL parent value.

    Unlike :func:`not_in`, a NULL in the parent never hides an orphan. ``copied`` is that of :func:`left_lookup`.
    """
    parent_keys = _distinct_keys(parent, parent_col, copied)
    value = F.col(child_col)
    return child.filter(value.isNotNull()).join(parent_keys, value == parent_keys["_parent"], "left_anti")


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """The fact joined (left) to each dimension on its surrogate key column.

    Each dimension's key column is renamed on the way in, so repeated key
    names never clash; unmatched fact rows keep NULL attributes.
    """
    hash_joins(fact.sparkSession)
    out = fact
    for i, (dim, key) in enumerate(dims):
        renamed = dim.withColumnRenamed(key, f"_dim{i}_{key}")
        out = out.join(renamed, out[key] == renamed[f"_dim{i}_{key}"], "left").drop(f"_dim{i}_{key}")
    return out


#: Up to how many rows :func:`copied_if_small` copies to every executor.
COPIED_ROWS = 2_000_000


def copied_if_small(keys: DataFrame) -> DataFrame:
    """A table of a few narrow columns, marked to be copied to every executor unless it has too many rows.

    A join with it then leaves the other side where it is. Spark can't tell this itself before it
    has moved both sides, as it doesn't know how many rows a computed table will have.
    """
    return F.broadcast(keys) if keys.count() <= COPIED_ROWS else keys


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    condition: Callable[[DataFrame, DataFrame], Column] | None = None,
    copied: bool = True,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key`` [AND ``condition``].

    Spark picks the strategy from the sides' sizes, doesn't sort the left side if the right
    one is small per partition, and splits partitions that a hot key makes large. Column names of the two sides must not clash; ``condition`` receives the
    sides under the names ``_l`` and ``_r``.

    Turn ``copied`` off if ``right`` grows with ``left``. Spark judges a stored table by its compressed
    files and would copy 10 MB of them to every executor, where each task holds twenty times as much.
    """
    hash_joins(left.sparkSession)
    if not copied:
        right = right.hint("merge")
    left, right = left.alias("_l"), right.alias("_r")
    on = F.col(f"_l.{left_key}") == F.col(f"_r.{right_key}")
    if condition is not None:
        on = on & condition(left, right)
    return left.join(right, on, "left")
